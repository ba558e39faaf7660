"""Batch-encode texts to token IDs using a serialized tokenizer from the ``tokenizers`` library."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from cartwheel.llm.batches import lengths_to_offsets, text_slices

# Matches Latin letters unaffected by normalization, plus trailing punctuation. Any other word is captured as ``other``.
_WORD_PARTS_PATTERN = (
    r"(?s)^(?:(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<stop>[.,;:!?]*)|(?P<other>.*))$"
)
# Word-level encoding is enabled only if it reproduces the tokenizer's own IDs for this text.
_PROBE_TEXT = "The  unbelievably QUICK fox's\tÉlan,\n\nstraße 1984... é naïve!? (so) ΟΔΟΣ 語 a b <|endoftext|> "
_BYTE_LEVEL_SPACE = "Ġ"
_ENCODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class TextEncoder:
    """Encodes texts with the tokenizer serialized as JSON in ``definition``, without adding special tokens.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a word's IDs do not depend on context. Each
    distinct word is then encoded once per call, which is several times faster. Otherwise, each text is encoded whole.
    """

    definition: str

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``eos_id`` after each text, and per-text counts including it."""
        batches = [texts[batch_slice] for batch_slice in text_slices(texts)]
        encoded = (
            self._by_word(batches)
            if self._encodes_by_word
            else map(self._by_text, batches)
        )
        ids, counts = [], []
        for id_lists in encoded:
            ids.append(
                np.insert(
                    id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:], eos_id
                )
            )
            counts.append(id_lists.value_lengths().to_numpy().astype(np.int64) + 1)
        return np.concatenate(ids), np.concatenate(counts)

    def _by_text(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            list(batch) for batch in batched(texts.to_pylist(), _ENCODE_BATCH_SIZE)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encoded)],
            pa.list_(pa.uint32()),
        )

    def _by_word(self, batches: list[pa.Array]) -> Iterator[pa.ListArray]:
        split_batches = [pc.ascii_split_whitespace(batch) for batch in batches]
        word_offsets = [batch.offsets for batch in split_batches]
        words = pa.chunked_array(
            [batch.flatten() for batch in split_batches]
        ).dictionary_encode()
        split_batches.clear()
        encoded_words = self._of_words(words.chunk(0).dictionary.cast(pa.string()))
        for batch, offsets in zip(words.chunks, word_offsets, strict=True):
            yield _concat_lists(encoded_words.take(batch.indices), offsets)

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a lowercased stem followed by a remainder, either of which may be empty."""
        stem, punctuation, other = pc.extract_regex(
            words, _WORD_PARTS_PATTERN
        ).flatten()
        stems = pc.utf8_lower(stem).dictionary_encode()
        remainders = pc.binary_join_element_wise(
            punctuation, other, ""
        ).dictionary_encode()
        encoded = pa.concat_arrays(
            [self._of_stems(stems.dictionary), self._by_text(remainders.dictionary)]
        )
        part_indices = np.column_stack(
            [
                stems.indices.to_numpy(),
                remainders.indices.to_numpy() + len(stems.dictionary),
            ]
        )
        return _concat_lists(
            encoded.take(part_indices.ravel()), np.arange(len(words) + 1) * 2
        )

    def _of_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode stems in space-joined batches, then split the IDs at end-of-word tokens."""
        lines = (
            " ".join(batch)
            for batch in batched(
                stems.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE
            )
        )
        encoded = (
            self._stem_tokenizer.encode_batch_fast([line], add_special_tokens=False)[
                0
            ].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        counts = np.zeros(len(stems), np.int64)
        counts[pc.binary_length(stems).to_numpy() > 0] = np.diff(
            np.flatnonzero(self._ends_word[ids]), prepend=-1
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _stem_tokenizer(self) -> Tokenizer:
        """Wrap the same model without normalization, regex splitting or caching, which distinct stems do not need."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.model._resize_cache(0)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [byte_level, pre_tokenizers.CharDelimiterSplit(_BYTE_LEVEL_SPACE)]
        )
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    @cached_property
    def _encodes_by_word(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return self._ends_word.any() and np.array_equal(
            next(self._by_word([probe]))[0], self._by_text(probe)[0]
        )


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
