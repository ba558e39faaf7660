"""Language identification that labels the spans of mixed-language text.

A word's candidate languages are those seen with its script during training. The word is scored against each candidate
using character n-grams, and Viterbi decoding picks the best label sequence, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartwheel.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    text_slices,
    with_text_columns,
)
from cartwheel.llm.corpus import sanitized_text
from cartwheel.llm.words import (
    CODE_POINT_BITS,
    NUM_CODE_POINTS,
    GOLDEN_GAMMA,
    Alphabet,
    Words,
)
from cartwheel.session import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 17
MAX_LANGUAGES = 256
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02
# Cap on one word's penalty against a candidate, so that a name or loanword does not start a new span.
WORD_SCORE_LIMIT = 5.0
EXCLUDED_SCORE = -1000.0

# Unicode blocks per script. Kana is grouped with Han, as Japanese words mix them. Other letters share a fallback class.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3005, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_NGRAM_BUCKETS = 2**NGRAM_HASH_BITS
_NUM_FEATURES = _NUM_NGRAM_BUCKETS + len(SCRIPT_RANGES) + 1
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start bigint, end bigint, lang string>>"
# Chunk size, in text bytes times languages. Chunks are large because Viterbi steps are vectorized across documents.
_SCORES_PER_CHUNK = 12 * 2**20


def _build_script_lookup() -> np.ndarray:
    script_ids = np.full(NUM_CODE_POINTS, len(SCRIPT_RANGES), np.uint32)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    return script_ids


def _letter_alphabet() -> Alphabet:
    return Alphabet(r"[\p{L}\p{M}]", kinds=_build_script_lookup)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors, hashed n-gram log probabilities and allowed scripts."""

    languages: list[str]
    prior: np.ndarray
    gram_scores: np.ndarray
    candidates: np.ndarray
    alphabet: Alphabet = field(default_factory=_letter_alphabet)

    def word_scores(self, words: Words) -> np.ndarray:
        """Return the log likelihood for each language and word, relative to the word's best candidate."""
        ngrams, bounds = _hash_ngrams(words)
        likelihoods = [
            np.add.reduceat(sum(map(table.take, ngrams)), bounds[:-1])
            for table in self.gram_scores
        ]
        is_candidate = self.candidates[:, _get_script_ids(words)]
        scores = np.where(is_candidate, likelihoods, -np.inf) / MAX_NGRAM_LENGTH
        relative_scores = np.maximum(scores - scores.max(axis=0), -WORD_SCORE_LIMIT)
        return (
            np.where(is_candidate, relative_scores, EXCLUDED_SCORE)
            .astype(np.float32)
            .take(words.spelling, axis=1)
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and script counts of documents with a ``lang``. Duplicate rows all count.

    Counts are pre-aggregated per task. The model has a fixed size per language, and more than ``MAX_LANGUAGES`` raise
    ``ValueError``. With no labelled words, the model has no languages and labels every text as undetermined.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature bigint, count bigint"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang for row in totals.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    table = totals.toArrow()
    counts = np.zeros((len(languages), _NUM_FEATURES))
    lang_indices = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), table["feature"].to_numpy()] = table[
        "count"
    ].to_numpy()

    ngrams = counts[:, :_NUM_NGRAM_BUCKETS]
    scripts = counts[:, _NUM_NGRAM_BUCKETS:]
    candidates = scripts >= MIN_SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)
    candidates[:, ~candidates.any(axis=0)] = True
    # Use the same smoothing floor for all languages, or low-resource ones would score highest on every unseen n-gram.
    ngram_scores = np.log(
        ngrams / ngrams.sum(axis=1, keepdims=True) + 0.1 / _NUM_NGRAM_BUCKETS
    ).astype(np.float32)
    return LanguageModel(
        languages, np.log(scripts.sum(axis=1) / scripts.sum()), ngram_scores, candidates
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, computed from the text alone.

    ``lang_pred`` is the language whose spans cover the most letters, with ties broken alphabetically. ``score`` is its
    fraction of the letters times the model's confidence in them. A null text or one without letters gets ``und``, 0
    and no spans. Each row is classified independently, without truncation.
    """
    chunk_bytes = _SCORES_PER_CHUNK // max(len(model.languages), 4)
    return with_text_columns(
        docs,
        partial(_predict_languages, model, switch_penalty),
        _RESULT_SCHEMA,
        chunk_bytes,
    )


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the state (row) per column that maximizes each sequence's total score minus ``penalty`` per switch.

    ``bounds`` splits the columns into sequences. Steps are vectorized across them, so the longest sets the loop length.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = bounds[longest_first]
    totals = scores.copy()
    steps = list(
        enumerate(
            np.searchsorted(
                -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
            ).tolist()
        )
    )
    for step, num_active in steps:
        positions = starts[:num_active] + step
        prev_totals = totals.take(positions, axis=1)
        totals[:, positions + 1] += np.maximum(
            prev_totals - prev_totals.max(axis=0), -penalty
        )
    path = totals.argmax(axis=0)
    keep_state = totals - totals.max(axis=0) >= -penalty
    for step, num_active in reversed(steps):
        positions = starts[:num_active] + step
        next_states = path[positions + 1]
        path[positions] = np.where(
            keep_state[next_states, positions], next_states, path[positions]
        )
    return path


def _predict_languages(model: LanguageModel, penalty: float, texts: pa.Array) -> tuple:
    words = Words(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, ""), model.alphabet
    )
    if not model.languages or not len(words.spelling):
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
    has_words = words.counts > 0
    n_langs = len(model.languages)
    first_words = words.bounds[:-1][has_words]
    scores = model.word_scores(words)
    scores[:, first_words] += model.prior[:, None]
    path = viterbi_decode(scores, words.bounds, penalty)

    letter_counts = np.bincount(
        words.text * n_langs + path, words.lengths, len(texts) * n_langs
    ).reshape(-1, n_langs)
    top_lang = letter_counts.argmax(axis=1)
    logits = np.add.reduceat(
        scores * (path == top_lang[words.text]), first_words, axis=1
    ).astype(float)
    odds = np.exp(logits - logits.max(axis=0))
    confidence = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)
    confidence[has_words] *= odds[
        top_lang[has_words], np.arange(len(first_words))
    ] / odds.sum(axis=0)

    labels = pa.array([*model.languages, UNDETERMINED])
    span_starts = np.union1d(first_words, np.flatnonzero(np.diff(path)) + 1)
    start, end = words.span(span_starts, np.append(span_starts[1:], len(path)))
    spans = pa.StructArray.from_arrays(
        [start, end, labels.take(path[span_starts])], ["start", "end", "lang"]
    )
    spans_per_text = pa.ListArray.from_arrays(
        np.searchsorted(span_starts, words.bounds), spans
    )
    return (
        labels.take(np.where(has_words, top_lang, n_langs)),
        confidence,
        spans_per_text,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabet = _letter_alphabet()
    counts = defaultdict(partial(np.zeros, _NUM_FEATURES))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in text_slices(texts):
                words = Words(texts[chunk], alphabet)
                (ngrams, bounds), word_freqs = _hash_ngrams(words), np.bincount(
                    words.spelling
                )
                weights = np.tile(
                    np.repeat(word_freqs, np.diff(bounds)), MAX_NGRAM_LENGTH
                )
                counts[language] += np.bincount(ngrams.ravel(), weights, _NUM_FEATURES)
                counts[language] += np.bincount(
                    _NUM_NGRAM_BUCKETS + _get_script_ids(words),
                    word_freqs,
                    _NUM_FEATURES,
                )
    for language, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        columns = [
            pa.repeat(language, len(feature_ids)),
            feature_ids,
            feature_counts[feature_ids].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "feature", "count"])


def _hash_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each n, the n-gram hashes ending at each spelling's letters and end marker, plus spelling offsets."""
    lengths = np.diff(words.spelled_bounds)
    bounds = lengths_to_offsets(lengths + 1)
    symbols = np.ones(bounds[-1], np.uint64)
    symbols[concat_ranges(bounds[:-1], lengths)] = words.spelled
    ngrams = np.empty((MAX_NGRAM_LENGTH, len(symbols)), np.int32)
    prefix_hashes = np.zeros_like(symbols)
    for size, buckets in enumerate(ngrams, 1):
        hashes = (prefix_hashes + symbols) * GOLDEN_GAMMA
        buckets[:] = hashes >> 64 - NGRAM_HASH_BITS
        prefix_hashes[1:] = hashes[:-1]
        prefix_hashes[bounds[:-1]] = size << 32
    return ngrams, bounds


def _get_script_ids(words: Words) -> np.ndarray:
    return (words.spelled[words.spelled_bounds[:-1]] >> CODE_POINT_BITS).astype(
        np.int64
    ) - 1
