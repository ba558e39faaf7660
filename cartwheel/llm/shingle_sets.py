"""Build each document's shingle set, ordered by ascending corpus frequency.

Counting with one row per shingle would shuffle many times the size of the corpus. Instead, each cell of documents
pre-aggregates its shingles, sends them as packed arrays to hash buckets that sum the counts, and receives one byte per
shingle. Even a shingle that occurs in every document is sent to its bucket only once per cell.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from cartwheel.llm.batches import (
    binary_slices,
    lengths_to_offsets,
    concat_binary_values,
    text_slices,
)
from cartwheel.llm.cells import partition_into_cells
from cartwheel.llm.token_groups import least_overlap
from cartwheel.llm.words import Alphabet, Words
from cartwheel.session import materialize, get_shuffle_partitions

WORD_CHARACTERS = r"[^\x20\x09-\x0D]"

# Counts are quantized on a log scale with this many levels per doubling. Level 0 is a count of one.
_LEVELS_PER_DOUBLING = 4
_REQUEST_SCHEMA = "cell int, bucket int, codes binary, counts binary"
_RESPONSE_SCHEMA = "cell int, bucket int, levels binary"
_SHINGLE_SET_SCHEMA = (
    "document struct<doc_id bigint, text_hash bigint>, set_id binary, size bigint, copied boolean, anchor bigint, "
    "shared binary"
)


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, percent: int, cell_bytes: int
) -> DataFrame:
    """Materialize one row per document: ``document``, ``set_id``, ``size``, ``copied``, ``anchor``, ``shared``.

    ``set_id`` is a 128-bit digest of the shingle set, or null if the set is empty. ``copied`` is true if another
    document in the cell has the same digest; such duplicates are counted once. ``anchor`` is a shingle likely to be
    selected for near-duplicates too. ``shared`` holds the 64-bit hashes of shingles that also occur elsewhere, rarest
    first, and is populated only for the first document of each set in a cell. ``anchor`` and ``shared`` are null when
    too many shingles are unique to the document for it to reach the ``percent`` similarity threshold.
    """
    cells = partition_into_cells(
        docs, cell_bytes, fewest=get_shuffle_partitions(docs.sparkSession)
    )
    counter = _ShingleCounter(shingle_words, percent, buckets=cells.count)
    by_cell = cells.grouped(cells.rows)
    requests = by_cell.applyInArrow(lambda cell: counter.ask(cell), _REQUEST_SCHEMA)
    cogrouped = by_cell.cogroup(
        cells.grouped(
            cells.grouped(requests, "bucket").applyInArrow(
                _compute_frequency_levels, _RESPONSE_SCHEMA
            )
        )
    )
    return materialize(
        cogrouped.applyInArrow(
            lambda cell, responses: counter.describe(cell, responses),
            _SHINGLE_SET_SCHEMA,
        )
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles, using the high 32 bits of each hash to select a bucket and the low 32 bits as the key within it.

    A key collision overcounts both shingles. This can add work but never causes a missed match.
    """

    shingle_words: int
    percent: int
    buckets: int
    alphabet: Alphabet = field(
        default_factory=partial(Alphabet, WORD_CHARACTERS, lowered="[A-Z]")
    )

    def ask(self, cell: pa.Table) -> pa.Table:
        tokens, counts = np.unique(
            np.concatenate(self._distinct_sets(cell)), return_counts=True
        )
        buckets, sizes = np.unique(
            (tokens >> 32) * self.buckets >> 32, return_counts=True
        )
        offsets = lengths_to_offsets(sizes)
        capped_counts = np.minimum(counts, np.iinfo(np.uint16).max).astype(np.uint16)
        columns = {
            "cell": pa.repeat(cell["cell"][0], len(buckets)),
            "bucket": buckets.astype(np.int32),
        }
        columns |= {"codes": binary_slices(tokens.astype(np.uint32), offsets)}
        return pa.table(columns | {"counts": binary_slices(capped_counts, offsets)})

    def describe(self, cell: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_sets = list(self._sets(cell))
        inverse_indices = np.unique(np.concatenate(shingle_sets), return_inverse=True)[
            1
        ]
        all_levels = concat_binary_values(
            responses.sort_by("bucket")["levels"], np.uint8
        )[inverse_indices]
        sizes = np.array([len(tokens) for tokens in shingle_sets])
        set_ids, anchors, shared = [], {}, []
        for tokens, levels in zip(
            shingle_sets, np.split(all_levels, np.cumsum(sizes[:-1]))
        ):
            set_id = xxhash.xxh3_128_digest(tokens) if len(tokens) else None
            shared_count = np.count_nonzero(levels)
            rarest_first = None
            if (
                set_id
                and set_id not in anchors
                and shared_count >= least_overlap(len(tokens), self.percent)
            ):
                anchors[set_id] = _select_anchor(tokens, levels)
                rarest_first = tokens[
                    np.argsort(levels, kind="stable")[-shared_count:]
                ].tobytes()
            set_ids.append(set_id)
            shared.append(rarest_first)
        document = cell["document"].cast(
            pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
        )
        set_counts = Counter(filter(None, set_ids))
        columns = {
            "document": document,
            "set_id": pa.array(set_ids, pa.binary()),
            "size": sizes,
        }
        columns |= {
            "copied": pa.array(
                [set_counts[set_id] > 1 for set_id in set_ids], pa.bool_()
            )
        }
        columns |= {"anchor": pa.array(map(anchors.get, set_ids), pa.int64())}
        return pa.table(columns | {"shared": pa.array(shared, pa.binary())})

    def _distinct_sets(self, cell: pa.Table) -> list[np.ndarray]:
        return list(
            {
                xxhash.xxh3_128_digest(tokens): tokens for tokens in self._sets(cell)
            }.values()
        )

    def _sets(self, cell: pa.Table) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each document."""
        for texts in cell["text"].chunks:
            for batch_slice in text_slices(texts):
                shingles, offsets = Words(texts[batch_slice], self.alphabet).shingles(
                    self.shingle_words
                )
                for start, end in pairwise(offsets.tolist()):
                    hashes = np.sort(shingles[start:end])
                    yield np.concatenate(
                        [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
                    )


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    inverse_indices = np.unique(
        concat_binary_values(bucket["codes"], np.uint32), return_inverse=True
    )[1]
    totals = np.bincount(
        inverse_indices, concat_binary_values(bucket["counts"], np.uint16)
    )
    levels = np.rint(_LEVELS_PER_DOUBLING * np.log2(totals)).astype(np.uint8)[
        inverse_indices
    ]
    offsets = lengths_to_offsets(pc.binary_length(bucket["codes"]).to_numpy() // 4)
    return pa.table(
        {
            "cell": bucket["cell"],
            "bucket": bucket["bucket"],
            "levels": binary_slices(levels, offsets),
        }
    )


def _select_anchor(tokens: np.ndarray, levels: np.ndarray) -> int:
    """Return the minimum hash among shingles whose frequency is near the median of the document's shared shingles.

    This keeps rare shingles from a near-duplicate's edits and frequent ones from boilerplate from deciding its group.
    """
    shared_levels = np.sort(levels[levels > 0])
    is_near_median = (
        np.abs(levels.astype(int) - int(shared_levels[len(shared_levels) // 2]))
        < _LEVELS_PER_DOUBLING
    )
    return int(tokens.view(np.int64)[is_near_median.argmax()])
