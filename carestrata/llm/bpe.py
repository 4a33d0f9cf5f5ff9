"""Encode documents to token ids and decode them, using a byte-level BPE vocabulary in the ``tokenizers`` format.

``bpe_words`` handles pre-tokenization, and ``bpe_transducer`` handles streaming merges and decoding. The tokenizer
file is read once and broadcast. There is no shuffle, and task memory doesn't grow with partition size.
"""

import json
import re
from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact
from pyspark.sql.types import StructType

from carestrata.filesystem import FileSystem
from carestrata.llm.arrays import from_list_array, to_list_array
from carestrata.llm.bpe_transducer import (
    IncrementalDecoder,
    MergeTransducer,
    token_to_bytes,
)
from carestrata.llm.bpe_words import PreTokenizer, split_into_chunks
from carestrata.llm.documents import unique_column_name, valid_utf8_text
from carestrata.llm.tasks import Batches, map_partitions

# Limits for each worker's cache of its most frequently encoded text chunks: number of entries and bytes per chunk.
REMEMBERED_STRETCHES = 1 << 18
MAX_CACHED_CHUNK_BYTES = 48

_DECODE_CHUNK_SIZE = 1 << 14


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, matching the ``tokenizers`` package with no special tokens added.

    Texts are never truncated or padded. A special token that appears literally in a text is encoded as that token.
    Null or empty text gives an empty array. Other columns are preserved, but an existing ``ids`` column is replaced.
    """
    return _apply_codec(
        docs, "text", valid_utf8_text(), tokenizer_file, "ids array<int>", _encode_texts
    )


def decode(
    encoded: DataFrame, tokenizer_file: str, readable: bool = False
) -> DataFrame:
    """Replace ``ids`` with decoded ``text``, matching the ``tokenizers`` package with special tokens kept.

    If the tokenizer file defines no decoder, the result is the token strings joined by spaces; set ``readable`` to
    get the text they represent instead. Unknown and null ids are skipped, and a null array gives an empty string.
    """
    return _apply_codec(
        encoded,
        "ids",
        array_compact("ids"),
        tokenizer_file,
        "text string",
        _decode_ids,
        readable,
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, readable: bool = False
) -> DataFrame:
    """Encode and decode in one pass, returning ``ids`` and the ``text`` a model trained on them will reproduce."""
    schema = "ids array<int>, text string"
    return _apply_codec(
        docs,
        "text",
        valid_utf8_text(),
        tokenizer_file,
        schema,
        _encode_and_decode,
        readable,
    )


def _apply_codec(
    df: DataFrame,
    replaced: str,
    source: Column,
    tokenizer_file: str,
    result_ddl: str,
    work: Callable,
    *arguments,
) -> DataFrame:
    spark = df.sparkSession
    result_schema = StructType.fromDDL(result_ddl)
    definition = FileSystem(spark).read_text(tokenizer_file)
    _check_supported(json.loads(definition))
    temp_column = unique_column_name(df, "converted")
    input_df = df.withColumn(temp_column, source).drop(replaced, *result_schema.names)
    schema = StructType([*input_df.drop(temp_column).schema, *result_schema])
    # Rename columns by position because Spark can't pass a column with a dot in its name to Python.
    renamed_df = input_df.toDF(*(f"column_{i}" for i in range(len(input_df.columns))))
    definition_bc = spark.sparkContext.broadcast(definition)
    return map_partitions(
        renamed_df,
        schema,
        _apply_codec_to_batches,
        definition_bc,
        schema.names,
        work,
        *arguments,
    )


def _apply_codec_to_batches(
    batches: Batches,
    definition: Broadcast,
    names: list[str],
    work: Callable,
    *arguments,
) -> Batches:
    codec = load_codec(definition.value)
    for batch in batches:
        *passthrough_columns, source = batch.columns
        yield pa.record_batch(
            [*passthrough_columns, *work(codec, source, *arguments)], names
        )


def _encode_texts(codec: "Codec", texts: pa.Array) -> list[pa.Array]:
    return [codec.encode(texts)]


def _decode_ids(codec: "Codec", lists: pa.Array, readable: bool) -> list[pa.Array]:
    ids, offsets = from_list_array(lists)
    return [
        pa.array(
            [
                codec.decode(ids[start:stop], readable)
                for start, stop in pairwise(offsets)
            ],
            pa.string(),
        )
    ]


def _encode_and_decode(
    codec: "Codec", texts: pa.Array, readable: bool
) -> list[pa.Array]:
    [ids] = _encode_texts(codec, texts)
    return [ids, *_decode_ids(codec, ids, readable)]


def _check_supported(definition: Mapping) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        "normalized" if definition["normalizer"] else None,
    )
    checks = {
        "isn't byte-level BPE": model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel",
        "adds a space before the text": last_step.get("add_prefix_space"),
        "changes how merges apply": any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "has an unknown decoder": definition["decoder"]
        and definition["decoder"]["type"] != "ByteLevel",
        "has special tokens that depend on their surroundings": any(
            " " in token["content"] or any(map(token.get, token_options))
            for token in definition["added_tokens"]
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"This tokenizer isn't supported: it {' and '.join(errors)}")


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    values, value_offsets = from_list_array(lists)
    return to_list_array(values, value_offsets[np.asarray(offsets)])


class _CachingEncoder:
    """Deduplicates chunks, encodes only the cache misses, and caches the most frequently used short chunks."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]):
        self._encode_new = encode_fn
        self._uses = np.zeros(0, np.int64)
        self._stretches = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, chunks: pa.Array) -> pa.ListArray:
        num_cached = len(self._stretches)
        distinct = pa.concat_arrays([self._stretches, chunks]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_new(distinct.dictionary[num_cached:])]
        )
        counts = np.bincount(
            distinct.indices[num_cached:].to_numpy(), minlength=len(ids)
        )
        counts[:num_cached] += self._uses
        cacheable = np.flatnonzero(
            pc.binary_length(distinct.dictionary).to_numpy() <= MAX_CACHED_CHUNK_BYTES
        )
        top_k = cacheable[
            np.argsort(counts[cacheable], kind="stable")[-REMEMBERED_STRETCHES:]
        ]
        self._stretches, self._ids, self._uses = (
            distinct.dictionary.take(top_k),
            ids.take(top_k),
            counts[top_k],
        )
        return ids.take(distinct.indices[num_cached:])


class Codec:
    """Encoder and decoders for one vocabulary, built from the JSON contents of a tokenizer file."""

    def __init__(self, file_text: str):
        definition = json.loads(file_text)
        model = definition["model"]
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.transducer = MergeTransducer(vocabulary, merges, word_suffix)
        self._splitter = PreTokenizer(definition)
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        special_patterns = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._split_at_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._memory = _CachingEncoder(self._encode_stretches)

        vocab_size = max([*vocabulary.values(), *self._special.values()]) + 1
        self._is_known = np.zeros(vocab_size + 1, bool)
        raw_tokens = [b""] * vocab_size
        decoded_tokens = [b""] * vocab_size
        for token, token_id in {**vocabulary, **self._special}.items():
            self._is_known[token_id] = True
            raw_tokens[token_id] = decoded_tokens[token_id] = token.encode()
            if token not in self._special:
                stripped = token.removesuffix(word_suffix)
                decoded_tokens[token_id] = token_to_bytes(stripped) + (
                    b" " if stripped != token else b""
                )
        self._readable = IncrementalDecoder(decoded_tokens)
        self._declared = (
            self._readable
            if definition["decoder"]
            else IncrementalDecoder(raw_tokens, b" ")
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Repeated chunks are encoded only once."""
        chunks, text_offsets = split_into_chunks(texts)
        return _concat_lists(self._memory.encode(chunks), text_offsets)

    def decode(self, ids: np.ndarray, readable: bool = False) -> str:
        decoder = self._readable if readable else self._declared
        known = ids[self._is_known[ids.clip(-1, len(self._is_known) - 1)]]
        parts = [
            decoder.feed(known[i : i + _DECODE_CHUNK_SIZE])
            for i in range(0, len(known), _DECODE_CHUNK_SIZE)
        ]
        return "".join([*parts, decoder.finish()])

    def _encode_stretches(self, chunks: pa.Array) -> pa.ListArray:
        parts = pa.array(
            list(map(self._split_at_special, chunks.to_numpy(zero_copy_only=False))),
            pa.list_(chunks.type),
        )
        special_idx = pc.index_in(
            parts.values, pa.array(list(self._special), chunks.type)
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        ).take(special_idx)
        words = self._splitter.words(
            pc.if_else(special_idx.is_null(), parts.values, "")
        )
        word_ids = _concat_lists(
            self.transducer.transduce_all(words.values), words.offsets
        )
        return _concat_lists(pc.coalesce(special_ids, word_ids), parts.offsets)


@lru_cache(1)
def load_codec(file_text: str) -> Codec:
    """Return the codec, cached per worker so that its chunk cache is reused across tasks."""
    return Codec(file_text)
