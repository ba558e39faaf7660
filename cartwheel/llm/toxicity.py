"""Compression-based toxicity classifier: compare how well two Zstandard dictionaries compress each text window.

Toxic text is mostly ordinary words, so dictionaries built from raw term frequency would be nearly identical. Each
dictionary instead holds the terms that are significantly overrepresented in its class. Words are encoded as fixed-width
hashes of the stem and the full word, so the compressor matches whole stems and words rather than arbitrary substrings.

A window's gain is its compressed size with the ordinary dictionary minus its size with the toxic one. The gain
threshold for flagging a window and the resulting toxicity probability are calibrated on out-of-fold scores of the
labelled documents.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    desc,
    expm1,
    inline,
    lit,
    log,
    log1p,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cartwheel.functions.columns import total
from cartwheel.llm.batches import (
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    text_slices,
    with_text_columns,
)
from cartwheel.llm.corpus import sanitized_text
from cartwheel.llm.jaccard_join import JaccardJoin
from cartwheel.llm.shingle_sets import WORD_CHARACTERS
from cartwheel.llm.words import GOLDEN_GAMMA, Alphabet, Words, mix64
from cartwheel.operators.joins import lookup_join
from cartwheel.session import materialize

WINDOW_WORDS = 32
STEM_LETTERS = 5
NUM_FOLDS = 4
# Candidate gain thresholds for calibration, in bytes. A stem match saves about 2 bytes and a word match about 10.
THRESHOLDS = (1, 6, 14, 24)
# Minimum class frequency ratio and G statistic for a term to enter a dictionary. For large vocabularies the G threshold
# grows with the log of the number of terms tested, so that at most ``CHANCE_TERMS`` pass by chance.
MIN_RATIO = 4.0
MIN_EVIDENCE = 15.0
CHANCE_TERMS = 50
# A document counts once per distinct word form of a stem, up to this cap. A single document can never qualify a term.
MAX_VOTES = 3

# Zstandard stores a block uncompressed unless it saves enough bytes. This padding guarantees that, so every match
# affects the size. It must not occur in either dictionary, or that dictionary would sometimes save an extra byte.
_PADDING = b"\xff" * 64
# An example's slot encodes its fold and label as 2 * fold + toxic. Term counts have one column per slot.
_SLOT_COLUMNS = [f"in_{slot}" for slot in range(2 * NUM_FOLDS)]
# Prior for the ``_build_features`` weights when labels are scarce: toxicity is rare, and flagged windows indicate it.
_PRIOR_WEIGHTS = np.array([-3.0, 2.0, 2.0, -0.5])
_PRIOR_STRENGTH = 0.25
_FIT_ITERATIONS = 2000
_RESULT_SCHEMA = "score double, toxic_spans array<struct<start bigint, end bigint>>"


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the toxic and ordinary compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's compression gain and the window boundaries as word offsets, including the final end."""
        window_counts = -(-words.counts // WINDOW_WORDS)
        window_starts = (
            np.repeat(words.bounds[:-1], window_counts)
            + concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_WORDS
        )
        window_bounds, (stem_hashes, word_hashes) = np.append(
            window_starts, words.bounds[-1]
        ), _encode_terms(words)
        codes = np.column_stack([stem_hashes, word_hashes, mix64(word_hashes)])
        encoded = codes.tobytes()
        bytes_per_word = codes.itemsize * codes.shape[1]
        padded = [
            encoded[start:stop] + _PADDING
            for start, stop in pairwise((window_bounds * bytes_per_word).tolist())
        ]
        ordinary_sizes, toxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, padded)), int)
            for compressor in self._compressors
        )
        return ordinary_sizes - toxic_sizes, window_bounds

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, target_length=1, hash_log=18, min_match=5
        )
        contents = [
            bytes(16) + content + bytes(16) for content in (self.ordinary, self.toxic)
        ]
        zstd_dicts = [
            zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            for content in contents
        ]
        return [
            zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
            for zstd_dict in zstd_dicts
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the gain threshold for flagging windows, and logistic weights for scoring documents."""

    dictionaries: Dictionaries
    threshold: int
    weights: np.ndarray
    alphabet: Alphabet = field(default_factory=Alphabet)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words = Words(texts, self.alphabet)
        gains, window_bounds = self.dictionaries.gains(words)
        flagged = np.flatnonzero(gains >= self.threshold)
        flagged_counts = np.bincount(
            words.text[window_bounds[flagged]], minlength=len(texts)
        )
        spans = pa.StructArray.from_arrays(
            words.span(window_bounds[flagged], window_bounds[flagged + 1]),
            ["start", "end"],
        )
        scores = _sigmoid(
            _build_features(flagged_counts, -(-words.counts // WINDOW_WORDS))
            @ self.weights
        )
        return scores, pa.ListArray.from_arrays(
            lengths_to_offsets(flagged_counts), spans
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, dictionary_terms: int = 8192
) -> ToxicityModel:
    """Train on all documents with a ``toxic`` label of 0 or 1 in ``labels``. Conflicting labels resolve to 1.

    Null ids and labels are ignored, and exact and near duplicates count once. Term counts and calibration bins are
    aggregated in Spark; only the bins and ``dictionary_terms`` terms per dictionary are collected to the driver. If
    either class has no labels, the dictionaries are empty and every text gets the same score.
    """
    examples = _build_training_examples(docs, labels)
    term_counts = examples.mapInArrow(
        _count_terms, "term bigint, slot int, votes bigint"
    )
    slot_aggs = [
        total(when(col("slot") == slot, col("votes"))).alias(name)
        for slot, name in enumerate(_SLOT_COLUMNS)
    ]
    *fold_dicts, final_dicts = _build_dictionaries(
        materialize(term_counts.groupBy("term").agg(*slot_aggs)), dictionary_terms
    )
    fold_scores = examples.mapInArrow(
        partial(_score_out_of_fold, fold_dicts),
        "toxic int, threshold int, flagged long, windows long",
    )
    bins = fold_scores.groupBy(
        "threshold", "toxic", _log_bin("flagged"), _log_bin("windows")
    ).count()
    histogram = np.array(sorted(bins.collect()), float).reshape(-1, 5)
    fits = {
        threshold: _fit_logistic_regression(
            *histogram[histogram[:, 0] == threshold, 1:].T
        )
        for threshold in THRESHOLDS
    }
    best_threshold = max(fits, key=lambda threshold: fits[threshold][0])
    return ToxicityModel(final_dicts, best_threshold, fits[best_threshold][1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``toxic_spans`` (the flagged windows) to each document.

    Each row is scored independently, using only its full text. Null or empty text gets the same score as text with no
    flagged windows.
    """
    return with_text_columns(docs, model.judge, _RESULT_SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float) -> DataFrame:
    """Keep the documents that score below ``cutoff``, leaving their columns unchanged."""
    return docs.filter(apply_text_udf(model.judge, _RESULT_SCHEMA)["score"] < cutoff)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the deduplicated labelled texts with their ``slot``.

    Many duplicates of one toxic text would make all its words look toxic. Texts are therefore clustered transitively
    at 80% Jaccard similarity of their five-word shingles, and one per cluster is kept, preferring a toxic one.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("toxic")
        )
    )
    # Deduplication keeps the smallest id, so give toxic texts negative ids.
    toxic_first_id = (
        shiftrightunsigned("example", 2) - col("toxic").cast("bigint") * 2**62
    )
    labelled = materialize(
        lookup_join(
            docs.select("doc_id", sanitized_text().alias("text")),
            doc_labels,
            ["doc_id"],
        )
        .withColumn("example", xxhash64("text"))
        .withColumns(
            {"doc_id": toxic_first_id, "has_words": col("text").rlike(WORD_CHARACTERS)}
        )
        .filter(arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()("doc_id"))
    )
    deduplicated = JaccardJoin(
        labelled.filter("has_words"), shingle_words=5, percent=80
    ).deduplicated()
    # The Jaccard join also drops exact duplicates, so only texts without words need a separate shuffle.
    without_words = (
        labelled.filter(~col("has_words"))
        .groupBy("example", "text")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = deduplicated.select(without_words.columns).union(without_words)
    slot = (pmod("example", lit(NUM_FOLDS)) * 2 + col("toxic")).cast("int")
    return examples.select("text", slot.alias("slot"))


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    """Flag the first row for each id in a batch, so that frequent duplicates can be dropped before any shuffle."""
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
    return pa.array(is_first)


def _encode_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the stem hash and full-word hash of each word. They differ even when the stem is the whole word."""
    return words.hashes(STEM_LETTERS), mix64(words.hashes() + GOLDEN_GAMMA)


def _iter_words_by_slot(
    batch: pa.RecordBatch, alphabet: Alphabet
) -> Iterator[tuple[int, Words]]:
    slots = batch["slot"].to_numpy()
    for slot in np.unique(slots).tolist():
        texts = batch["text"].filter(slots == slot)
        for text_slice in text_slices(texts):
            yield slot, Words(texts[text_slice], alphabet)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term counts per slot, capped per document. A word repeated within a document counts once."""
    alphabet = Alphabet()
    for batch in batches:
        for slot, words in _iter_words_by_slot(batch, alphabet):
            unique_indices = np.unique(
                words.text * len(words.spelled_bounds) + words.spelling,
                return_index=True,
            )[1]
            term_hashes = np.concatenate(
                [hashes[unique_indices] for hashes in _encode_terms(words)]
            ).view(np.int64)
            occurrences = pa.table(
                {"text": np.tile(words.text[unique_indices], 2), "term": term_hashes}
            )
            per_text = occurrences.group_by(
                ["text", "term"], use_threads=False
            ).aggregate([([], "count_all")])
            capped_terms = np.repeat(
                per_text["term"].to_numpy(),
                np.minimum(per_text["count_all"].to_numpy(), MAX_VOTES),
            )
            terms, counts = np.unique(capped_terms, return_counts=True)
            yield pa.record_batch(
                {
                    "term": terms,
                    "slot": np.full(len(terms), slot, np.int32),
                    "votes": counts,
                }
            )


def _build_dictionaries(counts: DataFrame, size: int) -> list[Dictionaries]:
    """Build one dictionary pair per held-out fold, followed by a pair trained on all folds."""
    is_repeated = sum(map(col, _SLOT_COLUMNS)) > 1
    class_stats = []
    *slot_totals, num_tested = counts.agg(
        *map(total, _SLOT_COLUMNS), count_if(is_repeated)
    ).first()
    for held_out in range(NUM_FOLDS + 1):
        class_slots = [
            [2 * fold + toxic for fold in range(NUM_FOLDS) if fold != held_out]
            for toxic in (0, 1)
        ]
        class_counts = [
            sum(col(_SLOT_COLUMNS[slot]) for slot in slots) for slots in class_slots
        ]
        class_totals = [
            sum(slot_totals[slot] for slot in slots) for slots in class_slots
        ]
        for toxic in (0, 1) if all(class_totals) else ():
            fields = {
                "left_out": held_out,
                "toxic": toxic,
                "share": class_totals[toxic] / sum(class_totals),
            }
            fields |= {"own": class_counts[toxic], "other": class_counts[1 - toxic]}
            class_stats.append(
                struct(*[lit(value).alias(name) for name, value in fields.items()])
            )
    min_g_statistic = max(MIN_EVIDENCE, 2 * math.log1p(num_tested / CHANCE_TERMS))
    top_terms = (
        _select_top_terms(
            counts.filter(is_repeated), class_stats, min_g_statistic, size
        )
        if class_stats
        else []
    )

    def serialize_terms(held_out: int, toxic: int) -> bytes:
        terms = np.array(
            sorted(
                row.term
                for row in top_terms
                if (row.left_out, row.toxic) == (held_out, toxic)
            ),
            np.int64,
        )
        return np.column_stack(
            [terms.view(np.uint64), mix64(terms.view(np.uint64))]
        ).tobytes()

    return [
        Dictionaries(serialize_terms(held_out, 1), serialize_terms(held_out, 0))
        for held_out in range(NUM_FOLDS + 1)
    ]


def _select_top_terms(
    counts: DataFrame, class_stats: Sequence[Column], min_g_statistic: float, size: int
) -> list[Row]:
    """Return the top ``size`` qualifying terms for each dictionary, ranked by G statistic."""
    own_count = col("own")
    other_count = col("other")
    share = col("share")

    def g_test_term(observed: Column, expected_share: Column) -> Column:
        return when(
            observed > 0,
            observed * log(observed / ((own_count + other_count) * expected_share)),
        ).otherwise(0)

    rank_window = Window.partitionBy("left_out", "toxic").orderBy(
        desc("evidence"), "term"
    )
    return (
        counts.select("term", inline(array(*class_stats)))
        .filter(
            (own_count > MAX_VOTES)
            & (own_count * (1 - share) >= MIN_RATIO * other_count * share)
        )
        .withColumn(
            "evidence",
            2 * (g_test_term(own_count, share) + g_test_term(other_count, 1 - share)),
        )
        .filter(col("evidence") >= min_g_statistic)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= size)
        .select("left_out", "toxic", "term")
        .collect()
    )


def _score_out_of_fold(
    without_fold: list[Dictionaries], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield flagged and total window counts per example and threshold, using dictionaries from the other folds."""
    alphabet = Alphabet()
    for batch in batches:
        for slot, words in _iter_words_by_slot(batch, alphabet):
            gains, window_bounds = without_fold[slot // 2].gains(words)
            text_indices, num_texts = words.text[window_bounds[:-1]], len(words.counts)
            for threshold in THRESHOLDS:
                key_columns = [
                    np.full(num_texts, value, np.int32)
                    for value in (slot % 2, threshold)
                ]
                counts = [
                    np.bincount(indices, minlength=num_texts)
                    for indices in (text_indices[gains >= threshold], text_indices)
                ]
                yield pa.record_batch(
                    [*key_columns, *counts],
                    ["toxic", "threshold", "flagged", "windows"],
                )


def _log_bin(count: str) -> Column:
    """Round a count column on a log scale, so that the number of bins does not grow with the corpus."""
    return expm1(F.round(log1p(count) * 8) / 8).alias(count)


def _build_features(flagged: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(flagged)),
            flagged > 0,
            np.log1p(flagged),
            (flagged > 0) * np.log1p(windows),
        ]
    )


def _fit_logistic_regression(
    toxic: np.ndarray, flagged: np.ndarray, windows: np.ndarray, count: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression on the bins and return its log likelihood and weights.

    Each step uses an upper bound on the curvature of the likelihood, so unlike Newton's method it cannot overshoot.
    """
    features = _build_features(flagged, windows)
    weights = _PRIOR_WEIGHTS
    inv_hessian_bound = np.linalg.inv(
        features.T * count / 4 @ features + _PRIOR_STRENGTH * np.eye(len(weights))
    )
    for _ in range(_FIT_ITERATIONS):
        gradient = features.T @ (count * (toxic - _sigmoid(features @ weights)))
        weights = weights + inv_hessian_bound @ (
            gradient - _PRIOR_STRENGTH * (weights - _PRIOR_WEIGHTS)
        )
    return -count @ np.logaddexp(0, (1 - 2 * toxic) * (features @ weights)), weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
