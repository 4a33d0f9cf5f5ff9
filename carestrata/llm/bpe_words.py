"""Apply a tokenizer file's normalizer and pre-tokenizer to split text into words, as bytes for BPE merging."""

import json
import re
import unicodedata
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from carestrata.llm.arrays import get_string_buffers
from carestrata.llm.bpe_transducer import token_to_bytes

# The word pattern that the byte-level pre-tokenizer uses when ``use_regex`` is enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The Latin, Greek and Cyrillic blocks and general punctuation are stable across Unicode versions; other characters
# fall back to ``tokenizers``. So does capital sigma, because Python lowercases it based on its position in the word.
_FALLBACK_CHAR_PATTERN = re.compile(r"[^\x00-\u03a2\u03a4-\u052f\u2010-\u2027]")


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable chunks. Return the chunks and each text's offset into them.

    Splitting before a space that follows a visible character is safe because no word spans that boundary. Multi-byte
    whitespace starts with byte C2, E1, E2 or E3, so never split after a character with one of those lead bytes.
    """
    data, offsets = get_string_buffers(texts)
    spaces = 3 + np.flatnonzero(data[3:] == ord(" "))
    can_split = (
        (data[spaces - 1] > ord(" "))
        & (data[spaces - 2] != 0xC2)
        & (data[spaces - 3] - np.uint8(0xE1) > 2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[can_split]] = is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(bounds, offsets)


class PreTokenizer:
    """Normalizes and splits text according to a tokenizer definition.

    Falls back to the ``tokenizers`` package for steps that aren't implemented here, and for characters whose case,
    category or composition depends on the Unicode tables the package was built with.
    """

    def __init__(self, definition: Mapping):
        normalizer = definition["normalizer"]
        pre_tokenizer = definition["pre_tokenizer"]
        self._steps = (
            list(map(_build_normalizer, normalizer.get("normalizers", [normalizer])))
            if normalizer
            else []
        )
        self._pattern = _build_word_pattern(
            pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        )
        self._is_known = self._pattern is not None and None not in self._steps
        minimal_definition = {
            **definition,
            "added_tokens": [],
            "model": {**definition["model"], "vocab": {}, "merges": []},
        }
        fallback_tokenizer = Tokenizer.from_str(json.dumps(minimal_definition))
        self._normalize_by_package = (
            fallback_tokenizer.normalizer.normalize_str if normalizer else str
        )
        self._split_by_package = fallback_tokenizer.pre_tokenizer.pre_tokenize_str

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Normalize each text and split it into words."""
        return pa.array(
            list(map(self._split, texts.to_numpy(zero_copy_only=False))),
            pa.list_(pa.large_binary()),
        )

    def _split(self, text: str) -> list[bytes] | list[str]:
        if not self._is_known or _FALLBACK_CHAR_PATTERN.search(text):
            return [
                token_to_bytes(word)
                for word, _ in self._split_by_package(self._normalize_by_package(text))
            ]
        for step in self._steps:
            text = step(text)
        return self._pattern.findall(text)


def _build_normalizer(step: Mapping) -> Callable[[str], str] | None:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", "\\\\"))
    return None


def _build_word_pattern(steps: list[Mapping]) -> regex.Pattern | None:
    match steps:
        case [{"use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"use_regex": False},
        ]:
            return regex.compile(pattern)
    return None
