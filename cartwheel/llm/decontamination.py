"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Documents and benchmark items are tokenised into words: A-Z is lower-cased, and non-alphanumeric ASCII characters are
separators. The automaton indexes items in half-window blocks, so it is only as large as the benchmark. Every window
(word n-gram) contains a complete block, so a single scan of a document finds the blocks, and the surrounding windows
are then looked up. Matches are mapped back to offsets in the original text.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cartwheel.functions.columns import total
from cartwheel.llm.batches import apply_text_udf
from cartwheel.llm.corpus import document_key, to_keyed_rows, sanitized_text
from cartwheel.llm.spans import total_span_length, merge_spans
from cartwheel.operators.joins import lookup_join
from cartwheel.session import materialize

# The automaton and its window index use about 80 bytes per benchmark character in each task.
AUTOMATON_CHARACTERS = 2_500_000

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPANS_TYPE = (
    "array<struct<first_word bigint, end_word bigint, start bigint, end bigint>>"
)
_MATCHES_SCHEMA = f"n_words bigint, item_ids array<string>, hit_spans {_SPANS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    automaton_characters: int = AUTOMATON_CHARACTERS,
) -> DataFrame:
    """Annotate documents with benchmark matches, adding ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans``.

    ``benchmark`` has ``item_id`` and ``text``; pass a question and its answer as one text or as two rows with the same
    id. An item shorter than ``window_words`` forms a single window, and items with no words are ignored. A word is a
    hit if it falls within any matched window. Spans are maximal runs of hits, given as word indices and character
    offsets. ``item_ids`` holds the distinct matched ids as sorted strings; items with a null id produce hits but are
    not listed. Null text has no words, and duplicate rows get identical results.

    The benchmark size is computed first. If it exceeds ``automaton_characters``, the benchmark is split into shards of
    about that size, the corpus is scanned once per shard, and the matches are merged. The result is the same.
    """
    row = (
        col("row")
        .withField("n_words", col("found.n_words"))
        .withField(
            "n_hit", total_span_length("found.hit_spans", "first_word", "end_word")
        )
        .withField("item_ids", col("found.item_ids"))
        .withField("hit_spans", col("found.hit_spans"))
    )
    return (
        _scan_documents(docs, benchmark, window_words, automaton_characters)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    automaton_characters: int = AUTOMATON_CHARACTERS,
) -> DataFrame:
    """Drop documents with any ``find_contamination`` match and return the rest unchanged."""
    scanned = _scan_documents(docs, benchmark, window_words, automaton_characters)
    return scanned.filter(F.size("found.hit_spans") == 0).select("row.*")


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, automaton_characters: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``found``."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = items.agg(total(octet_length("text") + 1)).first()[0]
    num_shards = max(1, math.ceil(total_bytes / automaton_characters))
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    shards = (items.filter(shard_id == i).collect() for i in range(num_shards))
    scans = (
        apply_text_udf(
            _Matcher(list(map(tuple, shard)), window_words).scan_all, _MATCHES_SCHEMA
        )
        for shard in shards
    )
    if num_shards == 1:
        return docs.select(struct("*").alias("row"), next(scans).alias("found"))
    results = [
        materialize(docs.select(document_key().alias("document"), scan.alias("found")))
        for scan in scans
    ]
    merged = _merge_findings(
        reduce(lambda acc, df: acc.union(df), results).select("document", "found.*")
    )
    return lookup_join(
        to_keyed_rows(docs), materialize(merged), ["document"], matches="rows"
    )


def _merge_findings(findings: DataFrame) -> DataFrame:
    offsets = F.min("start").alias("start"), F.max("end").alias("end")
    merged_spans = merge_spans(
        findings.select("document", inline("hit_spans")),
        "first_word",
        "end_word",
        *offsets,
    )
    sorted_spans = sort_array(
        collect_list(struct("first_word", "end_word", "start", "end"))
    )
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    spans = coalesce("hit_spans", array().cast(_SPANS_TYPE)).alias("hit_spans")
    return (
        findings.groupBy("document")
        .agg(
            F.max("n_words").alias("n_words"),
            item_ids.alias("item_ids"),
            count("*").alias("rows"),
        )
        .join(
            merged_spans.groupBy("document").agg(sorted_spans.alias("hit_spans")),
            "document",
            "left",
        )
        .select("document", "rows", struct("n_words", "item_ids", spans).alias("found"))
    )


@dataclass(frozen=True)
class _Matcher:
    """Benchmark matcher. Only the items are serialized; each task builds the much larger automaton once."""

    items: list[tuple[str | None, str]]
    window_words: int

    def scan_all(self, texts: pa.Array) -> list[list]:
        return [
            list(column)
            for column in zip(*map(self._scan, texts.cast(pa.binary()).to_pylist()))
        ]

    def _scan(
        self, text: bytes
    ) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
        words = _split_words(text)
        blocks = (
            list(self._automaton.iter(_to_match_string(words)))
            if len(self._automaton)
            else []
        )
        spans, matched_windows = [], set()
        for start, end in self._windows_around(blocks, words) if blocks else ():
            if (window := b" ".join(words[start:end])) not in self._owners:
                continue
            matched_windows.add(window)
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        offsets = (
            [word.span() for word in _WORD.finditer(text.decode())] if spans else []
        )
        item_ids = {
            item_id for window in matched_windows for item_id in self._owners[window]
        } - {None}
        return (
            len(words),
            sorted(item_ids),
            [
                (start, end, offsets[start][0], offsets[end - 1][1])
                for start, end in spans
            ],
        )

    def _windows_around(
        self, blocks: list[tuple[int, int]], words: list[bytes]
    ) -> list[tuple[int, int]]:
        """Return the (start, end) word indices of every window that contains a matched block.

        The blocks themselves are included too, since a block may be an entire short item.
        """
        word_index = {
            offset: index
            for index, offset in enumerate(
                accumulate(len(word) + 1 for word in words), 1
            )
        }
        spans = {
            (word_index[offset] - size, word_index[offset]) for offset, size in blocks
        }
        width = self.window_words
        max_start = len(words) - self.window_words
        starts = {
            start
            for first, end in spans
            for start in range(max(0, end - width), min(first, max_start) + 1)
        }
        return sorted(spans | {(start, start + width) for start in starts})

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each block to its word count. An item shorter than a window forms a single block."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for _, words in self._worded_items():
            size = (
                len(words)
                if len(words) < self.window_words
                else (self.window_words + 1) // 2
            )
            for start in range(0, len(words) - size + 1, size):
                automaton.add_word(_to_match_string(words[start : start + size]), size)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _owners(self) -> dict[bytes, list[str | None]]:
        """Inverted index from each window to the ids of the items that contain it."""
        item_ids_by_window = defaultdict(list)
        for item_id, words in self._worded_items():
            starts = range(max(len(words) - self.window_words + 1, 1))
            for window in {
                b" ".join(words[start : start + self.window_words]) for start in starts
            }:
                item_ids_by_window[window].append(item_id)
        return item_ids_by_window

    def _worded_items(self) -> Iterator[tuple[str | None, list[bytes]]]:
        return (
            (item_id, words)
            for item_id, text in self.items
            if (words := _split_words(text.encode()))
        )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _to_match_string(words: list[bytes]) -> str:
    """Join words with surrounding spaces so that only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")
