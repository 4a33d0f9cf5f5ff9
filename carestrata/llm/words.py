"""Tokenize and hash batches of text. Words are delimited by ASCII whitespace (space, and tab through carriage return)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carestrata.llm.arrays import (
    sliding_uint64,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)

# Bits to discard from an 8-byte read, indexed by the number of bytes remaining in the word.
_PADDING_BITS = 64 - 8 * np.arange(9, dtype=np.uint64)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    empty_indices = np.flatnonzero(~is_word)
    return (
        words.filter(is_word) if len(empty_indices) else words
    ), offsets - np.searchsorted(empty_indices, offsets)


@dataclass(frozen=True)
class Words:
    """Texts dictionary-encoded as ``codes`` into the batch's ``vocabulary``, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, offsets = _split(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rewritten(self, *replacements: tuple[str, str]) -> "Words":
        """Apply regex replacements to each word and retokenize, which may split or remove words."""
        vocabulary = self.vocabulary
        for pattern, replacement in replacements:
            vocabulary = pc.replace_substring_regex(vocabulary, pattern, replacement)
        retokenized = Words.of(vocabulary)
        counts = retokenized.lengths[self.codes]
        codes = retokenized.codes[
            concat_ranges(retokenized.offsets[self.codes], counts)
        ]
        return Words(
            retokenized.vocabulary, codes, lengths_to_offsets(counts)[self.offsets]
        )


def lookup_indices(vocabulary: pa.Array, strings: pa.Array) -> np.ndarray:
    """Return the index of each string in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(strings, vocabulary.cast(strings.type)).fill_null(-1).to_numpy()


def _find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word in a byte buffer, which must end with a space."""
    in_word = np.zeros(len(data) + 1, bool)
    # Unsigned subtraction wraps byte values below tab around to large numbers.
    np.logical_and(
        data != ord(" "), data - ord("\t") > ord("\r") - ord("\t"), out=in_word[1:]
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word, stable across batches, and each text's offset into the hashes."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    data, text_offsets = get_string_buffers(
        pc.binary_join_element_wise(texts, empty, space)
    )
    byte_windows, (starts, lengths) = sliding_uint64(data), _find_word_spans(data)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        values = byte_windows[positions].astype(np.uint64)
        values >>= _PADDING_BITS.take(remaining_bytes, mode="clip")
        return splitmix64(values)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        word_indices,
        splitmix64(
            hash_chunks(
                starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
            + chunk_offsets.view(np.uint64)
        ),
    )
    hashes += lengths.view(np.uint64)
    return splitmix64(hashes), np.searchsorted(starts, text_offsets)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the input."""
    padded = np.concatenate([hashes, np.zeros(ngram_size, np.uint64)])
    ngram_hashes = hashes.copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes += padded[offset : offset + len(hashes)]
    return ngram_hashes
