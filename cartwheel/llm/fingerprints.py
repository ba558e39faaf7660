"""FracMinHash document sketches, implemented with native Spark expressions.

A sketch keeps every shingle hash in the lowest 1/scale of the hash range, so its size grows with the text. Unlike
fixed-size sketches, any two sample the same shingles regardless of text length. The fraction of a paragraph's sketch
found in a book's sketch therefore estimates the paragraph's containment in the book, and the union of two sketches is
the sketch of both texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cartwheel.functions.columns import as_column, evaluate_once
from cartwheel.llm.corpus import document_key
from cartwheel.operators.joins import hot_key_join
from cartwheel.session import materialize

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches from shingles of ``shingle_words`` lower-cased words, sampling one hash in ``scale``."""

    shingle_words: int = 5
    scale: int = 8

    def sketch(self, text: Column | str) -> Column:
        """Return the sorted, distinct shingle hashes at or below the threshold.

        If no hash qualifies, the minimum is kept so that short texts do not all get the same sketch. A text shorter
        than ``shingle_words`` forms a single shingle. The sketch is empty only if the text is null or has no words.
        """
        words = regexp_extract_all(
            lower(coalesce(as_column(text), lit(""))), lit(r"\S+"), 0
        )
        return evaluate_once(evaluate_once(words, self._hashes), self._retained)

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of the union of their texts' shingles."""
        return evaluate_once(concat(left, right), self._retained)

    def fingerprint(self, sketch: Column | str) -> Column:
        """Serialize a sketch as a string: its parameters followed by 16 hex digits per hash."""
        digits = array_join(
            transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), ""
        )
        return concat(lit(f"{self.shingle_words}/{self.scale}:"), digits)

    def _hashes(self, words: Column) -> Column:
        size = self.shingle_words
        starts = sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: shiftrightunsigned(xxhash64(F.slice(words, start, size)), 1),
        )
        return when(F.size(words) > 0, hashes).otherwise(array().cast("array<bigint>"))

    def _retained(self, hashes: Column) -> Column:
        threshold = greatest(lit(_MAX_HASH // self.scale), array_min(hashes))
        return sort_array(
            array_distinct(
                evaluate_once(
                    threshold, lambda limit: F.filter(hashes, lambda h: h <= limit)
                )
            )
        )


def with_fingerprints(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add ``sketch`` and ``fingerprint`` columns computed from the full text. Identical texts get identical values."""
    return docs.withColumn("sketch", sketcher.sketch("text")).withColumn(
        "fingerprint", sketcher.fingerprint("sketch")
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the query's shingles found in the reference. Returns 1 if the query sketch is empty."""
    return coalesce(
        try_divide(F.size(array_intersect(query, reference)), F.size(query)), lit(1.0)
    )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Returns 1 if both sketches are empty."""
    intersection_size = F.size(array_intersect(left, right))
    union_size = F.size(array_union(left, right))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def build_corpus_sketch(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Merge all document sketches. The result grows with the corpus, so it is returned as one row per ``hash``."""
    return docs.select(explode(sketcher.sketch("text")).alias("hash")).distinct()


def containment_in_corpus(
    docs: DataFrame, corpus_sketch: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return each distinct document's ``doc_id`` and its ``containment`` in a ``build_corpus_sketch`` result.

    Empty documents have a containment of 1.
    """
    doc_hashes = docs.select(
        document_key().alias("document"),
        explode_outer(sketcher.sketch("text")).alias("hash"),
    )
    corpus_hashes = materialize(corpus_sketch.select("hash", lit(True).alias("known")))
    match_ratio = coalesce(try_divide(count("known"), count("hash")), lit(1.0))
    joined = hot_key_join(materialize(doc_hashes), corpus_hashes, ["hash"], "left")
    return (
        joined.groupBy("document")
        .agg(match_ratio.alias("containment"))
        .select("document.doc_id", "containment")
    )
