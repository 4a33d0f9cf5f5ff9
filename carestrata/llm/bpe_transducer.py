"""Byte-pair encoding as a streaming transducer with bounded lookahead, plus an incremental decoder.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import codecs
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from carestrata.llm.arrays import lengths_to_offsets, get_string_buffers, to_list_array

# Byte-level vocabularies map these bytes to the same code points, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHAR = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}

# Sentinel that separates words and replaces a token merged into its predecessor. It is never part of a merge.
_GAP = -1


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token string to the raw bytes it represents."""
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


class MergeTransducer:
    """Encodes the bytes of a word as token ids, merging at most ``window`` bytes at a time.

    A token is stable once ``lookahead`` bytes follow it. Both values depend only on the merge list.
    ``word_suffix`` is the vocabulary's end-of-word suffix, if any, which marks the last token of a word.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ):
        self._inner = [vocabulary[char] for char in BYTE_TO_CHAR]
        self._final = [vocabulary[char + word_suffix] for char in BYTE_TO_CHAR]
        self._sizes = dict.fromkeys(self._inner + self._final, 1)
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(vocabulary.values()) + 1)
        ]
        self._results: list[int] = []
        # Unread bytes can change a token only through a chain of merges, each further left and later in the list
        # than the previous one. Track the maximum number of bytes such a chain spans back to each token's start.
        max_span: dict[int, int] = defaultdict(int)
        for first, second in merges:
            left = vocabulary[first]
            right = vocabulary[second]
            merged = vocabulary[first + second]
            if (
                left not in self._sizes
                or right not in self._sizes
                or merged in self._sizes
            ):
                raise ValueError(
                    f"The merge of {first!r} and {second!r} doesn't make a new token from earlier ones"
                )
            self._ranks[left][right] = len(self._results)
            self._results.append(merged)
            self._sizes[merged] = self._sizes[left] + self._sizes[right]
            max_span[merged] = max_span[left] = max(
                max_span[left], self._sizes[left] + max_span[right]
            )
        self.lookahead = max(max_span.values(), default=0)
        self.window = 2 * self.lookahead + max(self._sizes.values())
        self._pairs = pd.Index(
            [vocabulary[first] << 32 | vocabulary[second] for first, second in merges],
            np.int64,
        )

    def transduce(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Encode one word streamed in chunks of any size, yielding each token once later bytes can't change it."""
        buffer, window = b"", self.window
        for chunk in chunks:
            for start in range(0, len(chunk), window):
                buffer += chunk[start : start + window]
                # At least one byte follows the window, so the window never contains the word's last byte.
                while len(buffer) > window:
                    consumed = 0
                    for token in self._merge(
                        [self._inner[byte] for byte in buffer[:window]]
                    ):
                        if consumed + self._sizes[token] > window - self.lookahead:
                            break
                        yield token
                        consumed += self._sizes[token]
                    buffer = buffer[consumed:]
        if buffer:
            yield from self._merge(
                [*map(self._inner.__getitem__, buffer[:-1]), self._final[buffer[-1]]]
            )

    def transduce_all(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word. Words must be non-empty; those that fit in one window are batched."""
        is_long = pc.binary_length(words).to_numpy() > self.window
        streamed = [
            list(self.transduce([word])) for word in words.filter(is_long).to_pylist()
        ]
        tokens = [
            self._merge_last_windows(words.filter(~is_long)),
            pa.array(streamed, pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(tokens).take(
            pc.rank(pa.array(is_long), tiebreaker="first").to_numpy() - 1
        )

    def _merge_last_windows(self, windows: pa.Array) -> pa.ListArray:
        """Run a vectorized :meth:`_merge` on end-of-word windows, with one merge per active window per iteration."""
        data, offsets = get_string_buffers(windows)
        tokens = np.take(self._inner, data)
        merged_ids = np.array(self._results, np.int64)
        tokens[offsets[1:] - 1] = np.take(self._final, data[offsets[1:] - 1])
        tokens = np.insert(tokens, offsets[1:], _GAP)
        lengths = np.diff(offsets) + 1
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(len(tokens))
        ranks = self._rank(tokens, np.roll(tokens, -1))
        while len(lengths):
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), lengths_to_offsets(lengths)[:-1]
            )
            has_merge = best >> 32 != len(merged_ids)
            left = best[has_merge] & 0xFFFFFFFF
            merged = tokens[positions[left]] = merged_ids[ranks[left]]
            tokens[positions[left + 1]] = _GAP
            ranks[left - 1] = self._rank(tokens[positions[left - 1]], merged)
            ranks[left] = self._rank(merged, tokens[positions[left + 2]])
            is_active = np.repeat(has_merge, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            lengths = lengths[has_merge] - 1
        is_token = tokens != _GAP
        return to_list_array(
            tokens[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each token pair's index in the merge list, or the length of the list if the pair has no merge."""
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def _merge(self, tokens: list[int]) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until no merge applies."""
        ranks = self._ranks
        merged_ids = self._results
        no_merge = len(self._results)
        pair_ranks = [
            ranks[left].get(right, no_merge) for left, right in zip(tokens, tokens[1:])
        ]
        while pair_ranks and (rank := min(pair_ranks)) != no_merge:
            position = pair_ranks.index(rank)
            merged = tokens[position] = merged_ids[rank]
            del tokens[position + 1], pair_ranks[position]
            if position:
                pair_ranks[position - 1] = ranks[tokens[position - 1]].get(
                    merged, no_merge
                )
            if position < len(pair_ranks):
                pair_ranks[position] = ranks[merged].get(tokens[position + 1], no_merge)
        return tokens


class IncrementalDecoder:
    """Decodes a stream of token ids to text.

    A token may end mid-character, so the decoder buffers up to three trailing bytes. It also tracks whether a token
    has been seen, since ``separator`` only goes between tokens. Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, token_bytes: Sequence[bytes], separator: bytes = b""):
        self._spellings = pa.array(
            [separator + token for token in token_bytes], pa.large_binary()
        )
        self._separator = separator
        self._incomplete = b""
        self._has_begun = False

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode the next token ids and return the complete characters, buffering any trailing partial one."""
        if not len(ids):
            return ""
        token_bytes = get_string_buffers(self._spellings.take(ids))[0]
        data = (
            self._incomplete
            + token_bytes[0 if self._has_begun else len(self._separator) :].tobytes()
        )
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._incomplete, self._has_begun = data[consumed:], True
        return text

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remainder = self._incomplete.decode(errors="replace")
        self._incomplete, self._has_begun = b"", False
        return remainder
