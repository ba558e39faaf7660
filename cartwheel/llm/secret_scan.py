"""Detect credentials in text using three regex patterns and a compression-based novelty score.

Code and prose are repetitive, so an ordinary identifier near ``password`` or ``auth`` adds few bytes when it is
compressed after its context with a dictionary of identifiers. A generated secret adds roughly one byte per character.
This marginal cost per character is the novelty score.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, when

from cartwheel.llm.batches import with_text_columns
from cartwheel.llm.corpus import sanitized_text

SECRET_KINDS = ("assign", "access", "hex", "novel")
MASK = "[SECRET]"
MIN_ASSIGNED_LENGTH = 6
# Maximum distance from a sensitive keyword to a candidate's start, and the context size on each side, in characters.
MAX_KEYWORD_DISTANCE = 48
CONTEXT_CHARS = 400

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
# Keywords that typically precede a credential.
_SENSITIVE_KEYWORDS = "password|passwd|passphrase|pwd|secret|token|key|credential|authorization|auth|bearer|cookie|signature"
_KEYWORD_PATTERN = re.compile(f"(?i:(?:{_SENSITIVE_KEYWORDS})s?)(?![a-z])", re.ASCII)
_PREFILTER_PATTERN = "|".join(
    [
        f"(?i:{_SENSITIVE_KEYWORDS})",
        *(pattern.pattern for pattern in _SECRET_PATTERNS.values()),
    ]
)
_SECRET_CHAR_CLASS = "[A-Za-z0-9+/_~!#$%^*-]"
# The lookbehind prevents a candidate from starting at the "n" of an escaped newline.
_CANDIDATE_PATTERN = re.compile(
    rf"{_SECRET_CHAR_CLASS}(?<!\\n){_SECRET_CHAR_CLASS}{{15,}}=*"
)
# Literal or escaped line breaks, including the indentation and quotes of a multiline string.
_LINE_BREAK_PATTERN = r"""(?:["'][ \t]*+[+,]?)?[ \t]*+\\?(?:\r?\n|\\[rn])(?:[\s"'>]|[+#](?=[\s"'])|\\[rn])*+"""
_CONTINUATION_PATTERN = re.compile(
    rf"\.(?:{_SECRET_CHAR_CLASS}*=*\.)*|{_LINE_BREAK_PATTERN}"
)
# The opening delimiter of a PEM or PGP key, plus any headers before the body.
_PEM_HEADER_PATTERN = re.compile(r"KEY(?: BLOCK)?-----\s*(?:[\w-]+: .*\s*)*")
# The short last line of wrapped base64 is padded, precedes the END delimiter, or is a multiple of four characters.
_WRAPPED_WIDTHS = range(60, 81)
_LAST_LINE_PATTERN = re.compile(
    rf"{_LINE_BREAK_PATTERN}(?:[A-Za-z0-9+/=]{{1,15}}(?={_LINE_BREAK_PATTERN}-----END)"
    r"""|(?:[A-Za-z0-9+/]{1,15}==?|(?:[A-Za-z0-9+/]{4}){1,3})(?=["',;)]*(?:[\r\n\\]|$)))"""
)
_IDENTIFIER_PART_PATTERN = re.compile(
    "(?<![0-9A-Z])[A-Z][a-z]{3,19}(?![0-9a-z])|(?<![0-9A-Za-z])[a-z]{4,15}(?![0-9a-z])"
)

# Words commonly used in identifiers.
_COMMON_WORDS = """
access account address admin application array authentication authorization backend bearer bucket buffer builder
cache callback certificate change client cluster column config configuration connection content context controller
cookie create credentials current customer database default delete development directory element enabled encoded
encryption endpoint environment example exception expiration factory false field file filter format from function
generate handler hash header here identifier identity index information insert instance interface internal length
loader local login manager message method module name none null number object options parameter password path
placeholder prefix private process production profile properties provider public random read reference refresh
registry replace repository request required reset resolver resource response result secret security server service
session settings signature signing source storage store string system temporary test timeout token true type
undefined update user username validate validation value variable verification version with your
""".split()
_COMMON_PREFIXES = ("get", "set", "api_key", "app", "db", "id", "max", "new")
# Zstandard skips entropy coding when there are very few literals and builds a new Huffman table when there are many.
# To avoid both, always prepend some plain text and score long candidates in chunks.
_COMPRESSION_PREFIX = (
    "these are ten or so letters in a line that need no coin toss to read"
)
_NOVELTY_CHUNK_SIZE = 128
# When the context holds other segments of a secret, coding may adapt to base64 (6 bits/char). Scale the threshold to match.
_BASE64_COST = 6 / 8
_FINDINGS_SCHEMA = "secrets array<struct<kind string, start bigint, end bigint, value_start bigint, novelty double>>"


class Finding(NamedTuple):
    """A detected span. The secret value begins at ``value_start``, which for an assignment is after the name."""

    kind: str
    start: int
    end: int
    value_start: int
    novelty: float


@dataclass(frozen=True)
class SecretScanner:
    """Flags strings in a sensitive context that cost at least ``threshold`` compressed bytes per character."""

    identifiers: tuple[str, ...] = ()
    threshold: float = 0.8

    def scan(self, text: str) -> list[Finding]:
        """Return all findings sorted by start, then kind. Pattern matches are reported regardless of novelty."""
        assignments = (
            match
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= MIN_ASSIGNED_LENGTH
        )
        spans = [("assign", *match.span(), match.start(2)) for match in assignments]
        spans += [
            (kind, *match.span(), match.start())
            for kind, pattern in _SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
        ]
        covered = bytearray(len(text))
        for _, start, end, _ in spans:
            covered[start:end] = b"\1" * (end - start)
        findings = [
            Finding(kind, start, end, value_start, self.novelty(text, value_start, end))
            for kind, start, end, value_start in spans
        ]
        for segments in _find_candidates(text):
            uncovered = [
                (start, end) for start, end in segments if not all(covered[start:end])
            ]
            candidates = [
                Finding("novel", start, end, start, self.novelty(text, start, end))
                for start, end in uncovered
            ]
            if any(candidate.novelty >= self.threshold for candidate in candidates):
                findings += [
                    candidate
                    for candidate in candidates
                    if candidate.novelty >= _BASE64_COST * self.threshold
                ]
        return sorted(
            findings,
            key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind)),
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the bytes per character a span adds to its compressed context, with its other occurrences removed.

        ``UPPER_SNAKE_CASE`` names are lowercased first, because capitalization alone would inflate their score.
        """
        candidate = text[start:end]
        surrounding_text = (
            text[max(0, start - CONTEXT_CHARS) : start]
            + " "
            + text[end : end + CONTEXT_CHARS]
        )
        context = f"{_COMPRESSION_PREFIX} {surrounding_text.replace(candidate, ' ')} "
        normalized = (
            candidate.lower() if candidate.isupper() and "_" in candidate else candidate
        )
        chunks = (
            normalized[offset : offset + _NOVELTY_CHUNK_SIZE]
            for offset in range(0, len(normalized), _NOVELTY_CHUNK_SIZE)
        )
        baseline_size = self._compressed_size(context)
        return sum(
            self._compressed_size(context + chunk) - baseline_size for chunk in chunks
        ) / len(candidate)

    def scan_all(self, texts: pa.Array) -> list[list[Finding]]:
        """Scan each text, prefiltering in Arrow so texts that cannot match are never converted to Python strings."""
        prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        return [
            self.scan(texts[index].as_py()) if should_scan else []
            for index, should_scan in enumerate(prefilter_mask)
        ]

    def _compressed_size(self, text: str) -> int:
        # Pad with zeros: Zstandard skips matching in the final bytes and stores a block raw unless it shrinks.
        return len(self._compressor.compress(text.encode() + bytes(256)))

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        """Build a compressor whose dictionary has entropy tables trained on common names, with the identifiers appended.

        The greedy strategy reuses those tables. Other strategies rebuild them per input, adding a few bytes of noise.
        """
        compound_names = [
            f"{first}_{second} {first}{second.title()}/{second}-"
            for first, second in pairwise(_COMMON_WORDS)
        ]
        samples = [name.encode() for name in [*compound_names, *_COMMON_WORDS * 4]]
        trained_dict = zstandard.train_dictionary(512, samples, k=32, d=8).as_bytes()
        names = " ".join(
            [
                *reversed(self.identifiers),
                *compound_names,
                *(f"_{prefix}_" for prefix in _COMMON_PREFIXES),
            ]
        )
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=4, search_log=6
        )
        dictionary = zstandard.ZstdCompressionDict(trained_dict + names.encode())
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def learn_identifiers(
    docs: DataFrame, vocab_size: int = 4096, min_documents: int = 3
) -> tuple[str, ...]:
    """Return the top ``vocab_size`` words near sensitive keywords by document frequency, with ties in lexical order.

    Only plain words are counted, never digits or mixed-case runs, so a secret duplicated across many documents is not
    learned as an identifier.
    """
    counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count_identifiers, "word string, documents bigint"
    )
    totals = counts.groupBy("word").agg(F.sum("documents").alias("documents"))
    frequent_words = totals.filter(col("documents") >= min_documents).orderBy(
        desc("documents"), "word"
    )
    return tuple(row.word for row in frequent_words.take(vocab_size))


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a ``secrets`` column holding an array of ``Finding`` structs, which is empty for null or empty text.

    Findings of different kinds may overlap. Each row is scanned independently and without truncation.
    """
    return with_text_columns(
        docs, lambda texts: [scanner.scan_all(texts)], _FINDINGS_SCHEMA
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = MASK
) -> DataFrame:
    """Replace each secret value in ``text`` with ``mask``, preserving variable names and null texts."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), scanner.scan_all(texts)), pa.string()
        )

    def redact_text(text: str, findings: list[Finding]) -> str:
        parts, position = [], 0
        for finding in sorted(findings, key=lambda finding: finding.value_start):
            if finding.value_start >= position:
                parts += [text[position : finding.value_start], mask]
            position = max(position, finding.end)
        return "".join([*parts, text[position:]])

    return docs.withColumn(
        "text",
        when(
            col("text").isNotNull(), arrow_udf(redact_batch, "string")(sanitized_text())
        ),
    )


def _find_candidates(text: str) -> list[list[tuple[int, int]]]:
    """Return spans of long strings that start shortly after a sensitive keyword, grouped with their continuations.

    Leading whitespace does not count toward the distance. A candidate continues across dots and line breaks at any
    distance from the keyword, so every segment of a JWT or private key is scored.
    """
    pem_body_starts = {header.end() for header in _PEM_HEADER_PATTERN.finditer(text)}
    groups, prev_end, is_sensitive = [], 0, False
    while candidate := _CANDIDATE_PATTERN.search(text, prev_end):
        start, end = candidate.span()
        prefix_end = prev_end + len(text[prev_end:start].rstrip())
        is_continuation = is_sensitive and _CONTINUATION_PATTERN.fullmatch(
            text, prev_end, start
        )
        is_sensitive = (
            is_continuation
            or start in pem_body_starts
            or _KEYWORD_PATTERN.search(
                text[max(0, prefix_end - MAX_KEYWORD_DISTANCE) : prefix_end]
            )
        )
        if is_sensitive:
            if end - start in _WRAPPED_WIDTHS and (
                last_line := _LAST_LINE_PATTERN.match(text, end)
            ):
                end = last_line.end()
            if not is_continuation:
                groups.append([])
            groups[-1].append((start, end))
        prev_end = end
    return groups


def _count_identifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in (
            batch["text"]
            .filter(pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN))
            .to_pylist()
        ):
            identifiers, window_end = set(), 0
            for keyword in _KEYWORD_PATTERN.finditer(text):
                window_start = max(window_end, keyword.start() - CONTEXT_CHARS)
                window_end = keyword.end() + CONTEXT_CHARS
                identifiers.update(
                    _IDENTIFIER_PART_PATTERN.findall(text, window_start, window_end)
                )
            counts.update(identifiers)
        columns = [
            pa.array(counts.keys(), pa.string()),
            pa.array(counts.values(), pa.int64()),
        ]
        yield pa.record_batch(columns, ["word", "documents"])
