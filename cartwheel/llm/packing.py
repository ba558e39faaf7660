"""Hierarchical packing of documents into training sequences of several lengths (based on Yao et al., 2025).

Attention cost is quadratic in piece length, so short documents are cheaper in short sequences. Each document is
assigned to the shortest tier it fits in. Tiers are packed longest first, and leftover capacity is filled from shorter
tiers. Sequences of the same tier and similar cost are then batched into training steps to balance load across devices.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import batched
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from cartwheel.llm.batches import binary_slices, lengths_to_offsets
from cartwheel.llm.cells import partition_into_cells
from cartwheel.llm.tokenizing import TextEncoder

# Sequences and steps are numbered per cell. The cell id is shifted left by this many bits to make their ids unique.
_CELL_SHIFT = 32
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, tier bigint, step_id bigint, device bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens from a document, beginning at token offset ``start``."""

    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    tiers: Sequence[int] = (1024, 2048, 4096),
    num_devices: int = 8,
    cell_bytes: int = 20 * 2**20,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence and its ``token_ids`` (32-bit little-endian).

    ``eos_token_id`` is appended to each document, so a null or empty text yields only that token. Each token is in
    exactly one piece. Every row is packed, even with a null or duplicate id; only ``doc_id`` and ``text`` are read.
    Documents are hash-partitioned into cells of about ``cell_bytes``, which is the only shuffle of text. At most one
    sequence per cell is shorter than its ``tier``. Each device's token budget per step is the longest tier's length.
    """
    tiers, encoder = sorted(set(tiers)), TextEncoder(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    if not tiers or tiers[0] < 1 or num_devices < 1:
        raise ValueError("Packing needs tiers of positive length and a device.")

    def pack_cell(cell: pa.Table) -> pa.Table:
        documents = pa.table(
            {
                "doc_id": pc.struct_field(cell["document"], "doc_id"),
                "text": cell["text"],
            }
        )
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, lengths = encoder.encode(
            documents["text"].combine_chunks(), eos_token_id
        )
        assignments = np.array(
            sorted(_assign_to_devices(fill_tiers(lengths.tolist(), tiers), num_devices))
        )
        doc_idx, start, length, tier, step, device, sequence, offset = assignments.T
        base_id = cell["cell"][0].as_py() << _CELL_SHIFT
        columns = {
            "doc_id": documents["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
        }
        columns |= {
            "doc_tokens": lengths[doc_idx],
            "tier": tier,
            "step_id": base_id + step,
            "device": device,
        }
        columns |= {"sequence_id": base_id + sequence, "offset": offset}
        return pa.table(
            columns
            | {"token_ids": binary_slices(token_ids, lengths_to_offsets(length))}
        )

    cells = partition_into_cells(docs, cell_bytes)
    return cells.grouped(cells.rows).applyInArrow(pack_cell, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` padded to its tier and ``piece_lengths`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "length", "token_ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = call_function(
        "rpad",
        token_ids,
        (col("tier") * 4).cast("int"),
        lit(pad_id.to_bytes(4, "little")),
    )
    keys = ["step_id", "device", "sequence_id", "tier"]
    sequences = pieces.groupBy(*keys).agg(parts)
    return sequences.select(
        *keys, col("parts.length").alias("piece_lengths"), padded.alias("token_ids")
    )


def fill_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Bin-pack documents of the given lengths and return the sequences by tier. ``tiers`` must be sorted ascending.

    Each sequence starts with its tier's longest pending piece, then greedily adds the longest that fits from that tier
    or a shorter one. Only if none fits is the shortest split to fill the sequence, and its remainder is requeued.
    """
    pending = {tier: [] for tier in tiers}
    sequences = {tier: [] for tier in tiers}

    def enqueue(piece: Piece) -> None:
        insort(pending[tiers[bisect_left(tiers, piece.length)]], piece)

    def pop_best_fit(capacity: int) -> Piece:
        for queue in reversed(pending.values()):
            if num_fitting := bisect_right(queue, capacity, key=attrgetter("length")):
                return queue.pop(num_fitting - 1)
        length, doc_idx, start = next(queue for queue in pending.values() if queue).pop(
            0
        )
        enqueue(Piece(length - capacity, doc_idx, start + capacity))
        return Piece(capacity, doc_idx, start)

    for doc_idx, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            enqueue(Piece(min(tiers[-1], length - start), doc_idx, start))
    for tier in reversed(tiers):
        while pending[tier]:
            sequence, capacity = [], tier
            while capacity and any(pending.values()):
                sequence.append(pop_best_fit(capacity))
                capacity -= sequence[-1].length
            sequences[tier].append(sequence)
    return sequences


def attention_cost(sequence: Sequence[Piece]) -> int:
    return sum(piece.length**2 for piece in sequence)


def _assign_to_devices(
    sequences: dict[int, list[list[Piece]]], num_devices: int
) -> Iterator[tuple[int, ...]]:
    """Batch each tier's sequences into steps by descending attention cost and assign devices in snake order."""
    steps = [
        (tier, step)
        for tier, tier_seqs in sequences.items()
        for step in batched(
            sorted(tier_seqs, key=attention_cost, reverse=True),
            num_devices * (max(sequences) // tier),
        )
    ]
    sequence_id = 0
    for step_id, (tier, step) in enumerate(steps):
        for index, sequence in enumerate(step):
            round_idx, position = divmod(index, num_devices)
            device = num_devices - 1 - position if round_idx % 2 else position
            offset = 0
            for length, doc_idx, start in sequence:
                yield doc_idx, start, length, tier, step_id, device, sequence_id, offset
                offset += length
            sequence_id += 1
