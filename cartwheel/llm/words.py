"""Vectorized word tokenization for batches of texts, preserving each word's offset."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from cartwheel.llm.batches import binary_slices, lengths_to_offsets, concat_ranges

NUM_CODE_POINTS = 0x110000
CODE_POINT_BITS = 21
# The odd constants of the SplitMix64 generator: its increment and the two multipliers of its finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Alphabet:
    """Regex character classes that define the word characters and which of them are lower-cased.

    ``kinds`` optionally maps each code point to a small category id, such as its script. A change of id ends a word.
    """

    characters: str = r"[\p{L}\p{M}\p{N}]"
    lowered: str = r"[\p{Lu}\p{Lt}]"
    kinds: Callable[[], np.ndarray] | None = None

    @cached_property
    def symbols(self) -> np.ndarray:
        """Lookup table by code point: 0 for separators, else the lower-cased value with 1 + kind in the high bits."""
        folded = np.arange(NUM_CODE_POINTS, dtype="<u4")
        all_chars = folded.tobytes().decode("utf-32-le", "surrogatepass")
        for upper_match in regex.finditer(self.lowered, all_chars):
            folded[upper_match.start()] = ord(upper_match[0].lower()[0])
        folded |= (
            (self.kinds() if self.kinds else 0) + np.uint32(1)
        ) << CODE_POINT_BITS
        symbols = np.zeros_like(folded)
        for match in regex.finditer(f"{self.characters}+", all_chars):
            symbols[match.start() : match.end()] = folded[match.start() : match.end()]
        return symbols


class Words:
    """A tokenized batch of texts, in reading order. The words of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``.

    Most words repeat, so they are dictionary-encoded and expensive work runs once per distinct word. ``spelling`` holds
    each word's dictionary index. The symbols of entry ``s`` are ``spelled[spelled_bounds[s]:spelled_bounds[s + 1]]``.
    """

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        joined = " ".join(["", *texts.to_pylist(), ""])
        symbols = alphabet.symbols.take(
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        )
        kinds = (symbols >> CODE_POINT_BITS).astype(np.uint8)
        boundaries = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        start_indices = np.flatnonzero(kinds[boundaries] != 0)
        self._text_starts = text_starts
        self._starts = boundaries[start_indices]
        self.lengths = boundaries[start_indices + 1] - self._starts
        self.bounds = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.bounds)

        encoded = binary_slices(
            symbols[kinds != 0], lengths_to_offsets(self.lengths)
        ).dictionary_encode()
        self.spelling = encoded.indices.to_numpy()
        self.spelled_bounds = lengths_to_offsets(
            pc.binary_length(encoded.dictionary).to_numpy() // symbols.itemsize
        )
        self.spelled = np.frombuffer(
            encoded.dictionary.buffers()[2], "<u4", self.spelled_bounds[-1]
        )

    @cached_property
    def text(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def span(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each word range ``[start, stop)``, relative to its text."""
        text_start = self._text_starts[self.text[start]]
        return (
            self._starts[start] - text_start,
            self._starts[stop - 1] + self.lengths[stop - 1] - text_start,
        )

    def first_from(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the first word that starts at or after each offset in the corresponding text."""
        return np.searchsorted(self._starts, self._text_starts[text_indices] + offsets)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        lengths = np.diff(self.spelled_bounds)
        positions = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
        char_hashes = mix64(positions << 32 | self.spelled)
        if prefix_length is not None:
            char_hashes[positions >= prefix_length] = 0
        return mix64(np.add.reduceat(char_hashes, self.spelled_bounds[:-1]))[
            self.spelling
        ]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and their offsets per text.

        A shorter text produces a single shingle, or none if it has no words.
        """
        shingle_counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        word_counts = np.repeat(self.counts, shingle_counts)
        word_hashes = self.hashes()
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(size):
            shingles *= GOLDEN_GAMMA
            shingles += word_hashes.take(starts + offset, mode="clip") * (
                word_counts > offset
            )
        return mix64(shingles), lengths_to_offsets(shingle_counts)
