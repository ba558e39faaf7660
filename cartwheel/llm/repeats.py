"""Deduplicate lines, paragraphs and passages across a corpus using digests of normalised units.

Each unit is normalised to its lowercased words, ignoring case, whitespace and punctuation. Only the earliest unit with
a given digest is kept. Text pasted into the middle of a line shares no complete line with its source, so every passage
(a sliding window of a fixed number of words) is also a unit.

Emitting every passage would take one row per word. Instead, winnowing selects a shorter n-gram in each passage as its
content-defined seed, and consecutive passages with the same seed are emitted as one run. If all runs with a seed are
identical, they are deduplicated whole. If not, as at the edges of a duplicate, their passages are compared one by one.
"""

import re
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    inline,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cartwheel.llm.batches import (
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    text_slices,
)
from cartwheel.llm.corpus import document_key, to_keyed_rows, sanitized_text
from cartwheel.llm.spans import merge_spans
from cartwheel.llm.words import GOLDEN_GAMMA, Alphabet, Words, mix64
from cartwheel.operators.joins import hot_key_join, lookup_join
from cartwheel.session import materialize

LINE_BREAK = r"\n"
PARAGRAPH_BREAK = r"\n\s*\n"

_SPANS_TYPE = "array<struct<start bigint, end bigint, source_id bigint>>"
# The ``high`` half of a run's digest comes from its seed. ``tail`` is set only for runs and holds the number of
# characters after the first passage.
_UNITS_TYPE = "array<struct<high bigint, low bigint, start int, end int, tail int>>"


@dataclass(frozen=True)
class DedupUnits:
    """Splits text into deduplication units: segments delimited by ``breaks`` that contain at least one word.

    Duplicates of ``passage_words`` or more words are also detected in full, wherever they start. Set it to None to
    compare only whole lines or paragraphs.
    """

    breaks: str = LINE_BREAK
    passage_words: int | None = 50
    alphabet: Alphabet = field(default_factory=Alphabet)

    def of(self, texts: pa.Array) -> list[pa.Array]:
        """Return the lines and runs of each text, as two halves of a 128-bit digest and offsets into the original."""
        words = Words(texts, self.alphabet)
        hashes = words.hashes()
        first, stop, start, end = self._lines(texts, words)
        # A line includes its delimiter while a passage ends at its last letter, so they use different hash seeds.
        units = np.array(
            [
                first,
                *_compute_digests(hashes, first, stop, kind=1),
                start,
                end,
                np.full_like(end, -1),
            ]
        )
        if self.passage_words and len(hashes) >= self.passage_words:
            units = np.concatenate([units, self._stretches(words, hashes)], axis=1)
        first, *columns = units[:, np.argsort(units[0], kind="stable")]
        return [_build_unit_lists(np.searchsorted(first, words.bounds), *columns)]

    def passages(self, texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        """Expand the runs at the given offsets into individual passages, returning one list per text."""
        unit_lists = []
        for chunk in text_slices(texts):
            words, text_idx = (
                Words(texts[chunk], self.alphabet),
                starts[chunk].value_parent_indices().to_numpy(),
            )
            first, stop = (
                words.first_from(text_idx, pos[chunk].flatten().to_numpy())
                for pos in (starts, ends)
            )
            first = concat_ranges(first, stop - first - self.passage_words + 1)
            stop = first + self.passage_words
            bounds = lengths_to_offsets(
                np.bincount(words.text[first], minlength=len(words.counts))
            )
            digests = _compute_digests(words.hashes(), first, stop)
            unit_lists.append(
                _build_unit_lists(
                    bounds, *digests, *words.span(first, stop), np.full_like(stop, -1)
                )
            )
        return pa.concat_arrays(unit_lists)

    def _lines(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return rows of first word index, stop index, start offset and end offset. A line includes its delimiter."""
        lines = []
        for index, text in enumerate(texts.to_pylist()):
            bounds = [
                0,
                *(match.end() for match in re.finditer(self.breaks, text)),
                len(text),
            ]
            lines += zip([index] * len(bounds), bounds, bounds[1:])
        text, start, end = np.array(lines).T
        first = words.first_from(text, start)
        stop = words.first_from(text, end)
        return np.array([first, stop, start, end])[:, stop > first]

    def _stretches(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the first word index and unit fields of each run. A passage's seed is its minimum-hash n-gram."""
        window_size = max(1, 2 * self.passage_words // 5)
        seed_words = self.passage_words - window_size + 1
        fingerprints = mix64(
            hashes[: len(hashes) - seed_words + 1] * GOLDEN_GAMMA
            + hashes[seed_words - 1 :]
        )
        num_passages = len(hashes) - self.passage_words + 1
        minimizers = sliding_window_view(fingerprints, window_size).argmin(
            axis=1
        ) + np.arange(num_passages)
        valid_starts = np.flatnonzero(
            words.text[:num_passages] == words.text[-num_passages:]
        )
        seeds, run_offsets, run_lengths = np.unique(
            minimizers[valid_starts], return_index=True, return_counts=True
        )
        first = valid_starts[run_offsets]
        stop = first + run_lengths + self.passage_words - 1
        high = _compute_digests(hashes, seeds, seeds + seed_words)[0]
        low = _compute_digests(hashes, first, stop)[1]
        start, end = words.span(first, stop)
        return np.array(
            [
                first,
                high,
                low,
                start,
                end,
                end - words.span(first, first + self.passage_words)[1],
            ]
        )


def find_repeats(
    docs: DataFrame, units: DedupUnits = DedupUnits(), rank: Column | None = None
) -> DataFrame:
    """Return ``removed_spans``, sorted by offset, for each distinct ``document`` (id and text hash) with duplicates.

    Occurrences are ordered by ``rank`` (such as a crawl date), then by id (nulls last), text hash and offset.
    Overlapping spans are merged, and ``source_id`` is the smallest id of a document that retains part of the span.
    """
    rank_cols = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    keyed_docs = docs.select(document_key().alias("document"), *rank_cols, "text")
    keys = ["high", "low"]
    occurrences = materialize(
        _explode_units(
            keyed_docs, apply_text_udf(units.of, f"units {_UNITS_TYPE}")["units"]
        )
    )
    # Most units are unique, so filter them out with a cheap count on half of the digest before ranking.
    counts = materialize(occurrences.groupBy("high").count().filter(col("count") > 1))
    repeated = materialize(
        hot_key_join(occurrences, counts, ["high"], matches="count").drop("count")
    )
    if units.passage_words:
        repeated = _split_mismatched_runs(repeated, keyed_docs, units)
    order = [
        *(["unranked", "rank"] if rank_cols else []),
        col("document.doc_id").isNull().alias("no_id"),
        "document",
    ]
    earliest = F.min(
        struct(*order, "start", (col("end") - zeroifnull("tail")).alias("end"))
    ).alias("kept")
    sources = materialize(
        repeated.groupBy(*keys)
        .agg(earliest, count("*").alias("count"))
        .filter(col("count") > 1)
    )
    # Within one document, a later occurrence may overlap the retained passage.
    is_same_doc = col("document") == col("kept.document")
    start = greatest("start", when(is_same_doc, col("kept.end")))
    duplicates = materialize(
        hot_key_join(repeated, sources, keys, matches="count")
        .filter(~is_same_doc | (col("start") != col("kept.start")))
        .select(
            "document",
            start.alias("start"),
            "end",
            col("kept.document.doc_id").alias("source_id"),
        )
        .filter(col("start") < col("end"))
    )
    spans = sort_array(collect_list(struct("start", "end", "source_id"))).cast(
        _SPANS_TYPE
    )
    merged = merge_spans(
        duplicates, "start", "end", F.min("source_id").alias("source_id")
    )
    return materialize(merged.groupBy("document").agg(spans.alias("removed_spans")))


def remove_repeats(
    docs: DataFrame, units: DedupUnits = DedupUnits(), rank: Column | None = None
) -> DataFrame:
    """Remove later occurrences from ``text`` and add ``removed_spans`` with their offsets in the original text.

    No rows are dropped: a copy of an earlier document is left with little or no text. Null text stays null. Rows with
    the same id and text are treated as one document and get the same result, so they do not remove each other's text.
    """
    with_spans = lookup_join(
        to_keyed_rows(docs), find_repeats(docs, units, rank), ["document"], "left"
    )
    spans = coalesce("removed_spans", array().cast(_SPANS_TYPE))
    text = arrow_udf(_remove_spans, "string")(
        make_valid_utf8("row.text"), spans["start"], spans["end"]
    )
    row = col("row").withField("text", text).withField("removed_spans", spans)
    return with_spans.select(row.alias("row")).select("row.*")


def _split_mismatched_runs(
    repeated: DataFrame, keyed_docs: DataFrame, units: DedupUnits
) -> DataFrame:
    """Replace runs with their individual passages wherever the runs sharing a seed are not all identical."""

    def extract_passages(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return units.passages(texts, starts, ends)

    is_run = col("tail").isNotNull()
    mismatched_seeds = materialize(
        repeated.filter(is_run)
        .groupBy("high")
        .agg(count("*").alias("count"), (F.min("low") < F.max("low")).alias("differs"))
        .filter("differs")
        .drop("differs")
    )
    flagged = lookup_join(repeated, mismatched_seeds, ["high"], "left", matches="count")
    needs_split = is_run & col("count").isNotNull()
    run_spans = collect_set(struct("start", "end")).alias("stretches")
    runs = materialize(flagged.filter(needs_split).groupBy("document").agg(run_spans))
    passages = arrow_udf(extract_passages, _UNITS_TYPE)(
        sanitized_text(), "stretches.start", "stretches.end"
    )
    split = materialize(
        _explode_units(lookup_join(keyed_docs, runs, ["document"]), passages).select(
            repeated.columns
        )
    )
    return flagged.filter(~needs_split).select(repeated.columns).union(split)


def _explode_units(keyed_docs: DataFrame, units: Column) -> DataFrame:
    return keyed_docs.select("*", inline(units)).drop("text")


def _compute_digests(
    hashes: np.ndarray, first: np.ndarray, stop: np.ndarray, kind: int = 0
) -> np.ndarray:
    """Return the high and low halves of the 128-bit digest of each word range ``[first, stop)``."""
    segments = map(hashes.__getitem__, map(slice, first.tolist(), stop.tolist()))
    return (
        np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, segments, repeat(kind))), np.int64
        )
        .reshape(-1, 2)
        .T
    )


def _build_unit_lists(
    bounds: np.ndarray, high: np.ndarray, low: np.ndarray, *offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow list array of units, split at ``bounds``. A negative ``tail`` becomes null."""
    columns = [
        high,
        low,
        *(pa.array(values.astype(np.int32), mask=values < 0) for values in offsets),
    ]
    structs = pa.StructArray.from_arrays(
        columns, ["high", "low", "start", "end", "tail"]
    )
    return pa.ListArray.from_arrays(bounds, structs)


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove(text: str | None, starts: list[int], ends: list[int]) -> str | None:
        return text and "".join(
            text[start:stop] for start, stop in zip([0, *ends], [*starts, len(text)])
        )

    return pa.array(
        map(
            remove,
            (text.as_py() for text in texts),
            starts.to_pylist(),
            ends.to_pylist(),
        ),
        pa.string(),
    )
