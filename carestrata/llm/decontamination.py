"""Detect benchmark contamination in training documents, including approximate matches.

An item that allows ``k`` edits is split into ``k + 1`` segments. By the pigeonhole principle, any match within that
edit distance contains at least one segment unchanged. Documents are scanned for segments, and the text around each
hit is verified with the bit-parallel edit distance of Myers (1999). No match within ``k`` edits is missed.

The segment index is broadcast, so documents are scanned without a shuffle. A benchmark too large for one broadcast is
hash-partitioned into blocks, with one scan per block.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from carestrata.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    get_parent_indices,
    slice_by_weight,
    concat_ranges,
    find_run_offsets,
    to_list_array,
)
from carestrata.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    valid_utf8_text,
    join_results,
)
from carestrata.llm.tasks import Batches, make_batch_udf, map_partitions
from carestrata.llm.words import Words, hash_ngrams, hash_words
from carestrata.sources.literals import create_empty_df
from carestrata.workspace import (
    materialize,
    materialize_with_metric,
    materialize_with_cleanup,
)

# Approximate number of benchmark words per broadcast, at roughly 20 bytes per word.
BLOCK_WORDS = 4_000_000

# Maximum number of leading words in a segment's lookup key.
_KEY_WORDS = 5
_HITS_PER_BATCH = 1 << 18

# Scripts written without spaces between words. Each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)
_MATCH_SCHEMA = "doc bigint, variant bigint, item_id bigint, distance int"


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2, min_words: int = 5
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the ``item_id`` and minimum ``distance`` of each matched item.

    A ``benchmark`` item (``item_id``, ``text``) matches a document if its word-level edit distance to some passage is
    at most ``error_rate`` times the item's word count. Case, punctuation and whitespace are ignored.
    Items with fewer than ``min_words`` words, including null and empty ones, are skipped to avoid chance matches.
    If the benchmark has a boolean ``verbatim`` column, items where it is true must match with no edits.
    Duplicate items are reported once, and items without an id get a null id. Null or empty documents never match.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "The error rate must be from 0 to below 1, and items need at least one word"
        )
    spark = docs.sparkSession
    is_verbatim = (
        col("verbatim") if ("verbatim", "boolean") in benchmark.dtypes else lit(False)
    )
    rate = when(is_verbatim, 0.0).otherwise(error_rate).alias("error_rate")

    def find_matches() -> DataFrame:
        words = make_batch_udf(spark, "array<bigint>", _to_word_hash_lists)(
            valid_utf8_text()
        ).alias("words")
        items = benchmark.select(col("item_id").cast("bigint"), words, rate).filter(
            size("words") >= min_words
        )
        items, total_words = materialize_with_metric(
            items.distinct(), "benchmark-items", F.sum(size("words"))
        )
        num_blocks = math.ceil((total_words or 0) / BLOCK_WORDS)
        matches = create_empty_df(spark, _MATCH_SCHEMA)
        for block in range(num_blocks):
            block_items = items.filter(
                pmod(xxhash64("item_id", "words"), num_blocks) == block
            ).toArrow()
            index = spark.sparkContext.broadcast(
                SegmentIndex(block_items, block_items["error_rate"].to_numpy())
            )
            matches = matches.union(
                materialize(
                    map_partitions(
                        select_keyed_texts(docs), _MATCH_SCHEMA, _scan, index
                    ),
                    "hits",
                )
            )
            index.destroy()
        best_matches = matches.groupBy(*DOCUMENT_KEY_COLUMNS, "item_id").agg(
            F.min("distance").alias("distance")
        )
        return best_matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            sort_array(collect_list(struct("item_id", "distance"))).alias("matches")
        )

    joined_df = join_results(
        docs, materialize_with_cleanup(spark, "benchmark-matches", find_matches)
    )
    return joined_df.withColumns(
        {"contaminated": isnotnull("matches"), "matches": coalesce("matches", array())}
    )


def add_line_items(benchmark: DataFrame, min_fuzzy_words: int = 10) -> DataFrame:
    """Return the benchmark items plus each line of a multi-line item as a separate item with the same id.

    Use this after line-level filtering, which may leave only part of an item in a document. Lines with fewer than
    ``min_fuzzy_words`` words are marked ``verbatim``, since fuzzy matching them would produce false positives.
    """
    items = benchmark.select(
        "item_id", valid_utf8_text().alias("text"), lit(False).alias("verbatim")
    )
    lines = items.filter(col("text").contains("\n")).withColumn(
        "text", explode(split("text", "\n"))
    )
    is_short = regexp_count("text", lit(r"[\p{L}\p{M}\p{N}]+")) < min_fuzzy_words
    return items.union(lines.withColumn("verbatim", is_short))


def least_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    The current column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) >> 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_bit) - bool(h_neg & last_row_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


class SegmentIndex:
    """Index of benchmark item segments, sorted by the hash of their leading words."""

    def __init__(self, items: pa.Table, error_rate: float | np.ndarray):
        self.item_ids = items["item_id"].combine_chunks()
        words, self.offsets = from_list_array(items["words"].combine_chunks())
        self.words, lengths = words.view(np.uint64), np.diff(self.offsets)
        self.budgets = np.minimum(
            (lengths * error_rate + 1e-9).astype(np.int64), lengths - 1
        )

        item = get_parent_indices(lengths_to_offsets(self.budgets + 1))
        segment = concat_ranges(0, self.budgets + 1)
        start, stop = (
            lengths[item] * boundary // (self.budgets[item] + 1)
            for boundary in (segment, segment + 1)
        )
        key_lengths = np.minimum(stop - start, _KEY_WORDS)
        keys = np.zeros(len(item), np.uint64)
        self._key_lengths = np.unique(key_lengths).tolist()
        for length in self._key_lengths:
            mask = key_lengths == length
            keys[mask] = hash_ngrams(self.words, length)[
                (self.offsets[item] + start)[mask]
            ]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = item[order]
        self._starts = start[order]
        # Prefilter on the high bits of the hash: a single lookup rejects almost every text position.
        self._shift = 64 - int(np.clip(len(keys).bit_length() + 8, 8, 24))
        self._may_be_key = np.zeros(2 ** (64 - self._shift), bool)
        self._may_be_key[keys >> self._shift] = True

    def matches(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return (text index, item index, edit distance) for each match in a batch of texts."""
        distances: dict[tuple[int, int], int] = {}
        for text, item, start, stop in self._windows(words, offsets):
            if distances.get((text, item)) != 0:
                pattern = self.words[self.offsets[item] : self.offsets[item + 1]]
                distance = least_distance(pattern.tolist(), words[start:stop].tolist())
                if distance <= distances.get((text, item), self.budgets[item]):
                    distances[text, item] = distance
        return [(text, item, distance) for (text, item), distance in distances.items()]

    def _windows(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
        """Yield candidate windows around segment hits as [text index, item index, start word, stop word]."""
        positions = [np.zeros(0, np.int64)]
        keys = [np.zeros(0, np.uint64)]
        for length in self._key_lengths:
            hashes = hash_ngrams(words, length)
            positions.append(
                np.flatnonzero(self._may_be_key[(hashes >> self._shift).view(np.int64)])
            )
            keys.append(hashes[positions[-1]])
        positions = np.concatenate(positions)
        keys = np.concatenate(keys)
        first = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - first
        for batch in slice_by_weight(counts, _HITS_PER_BATCH):
            segment = concat_ranges(first[batch], counts[batch])
            position = np.repeat(positions[batch], counts[batch])
            item = self._items[segment]
            text = np.searchsorted(offsets, position, "right") - 1
            item_start = position - self._starts[segment]
            max_edits = self.budgets[item]
            start = np.maximum(item_start - max_edits, offsets[text])
            stop = np.minimum(
                item_start + self.offsets[item + 1] - self.offsets[item] + max_edits,
                offsets[text + 1],
            )
            yield from _merge_overlapping_windows(text, item, start, stop).tolist()


def _merge_overlapping_windows(
    text: np.ndarray, item: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Merge each item's overlapping windows to avoid re-verifying repetitive text at every word."""
    order = np.lexsort((start, item))
    starts = (item << 32 | start)[order]
    stops = np.maximum.accumulate((item << 32 | stop)[order])
    bounds = find_run_offsets(item[order], 1 + np.flatnonzero(starts[1:] >= stops[:-1]))
    first_idx = order[bounds[:-1]]
    return np.column_stack(
        [
            text[first_idx],
            item[first_idx],
            start[first_idx],
            stops[bounds[1:] - 1] & 0xFFFFFFFF,
        ]
    )


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased alphanumeric words in the texts, and each text's offset into them."""
    words = Words.of(pc.utf8_lower(texts)).rewritten(
        (r"[^\pL\pM\pN]+", " "), (_UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )
    return hash_words(words.vocabulary)[0][words.codes], words.offsets


def _to_word_hash_lists(texts: pa.Array) -> pa.Array:
    hashes, offsets = _hash_normalized_words(texts)
    return to_list_array(hashes.view(np.int64), offsets)


def _scan(batches: Batches, index: Broadcast) -> Batches:
    for batch in batches:
        text, item, distance = (
            np.array(
                index.value.matches(*_hash_normalized_words(batch["text"])), np.int32
            )
            .reshape(-1, 3)
            .T
        )
        keys = {name: batch[name].take(text) for name in DOCUMENT_KEY_COLUMNS}
        yield pa.record_batch(
            {**keys, "item_id": index.value.item_ids.take(item), "distance": distance}
        )
