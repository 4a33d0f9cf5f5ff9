"""Remove exact and near-duplicate lines across a corpus using an exact set-similarity join.

The join is PPJoin (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008):

1. Count words over the whole corpus and sort each line's distinct words by ascending frequency.
2. Drop exact duplicates, keeping the first occurrence. This starts within each task, before the shuffle.
3. Apply the *prefix filter*: similar lines share one of their rarest words, so index a line only under those.
4. Apply the *length filter*, the *positional filter* and a word bitmap filter to lines in the same posting
   list. None of the filters produces false negatives.
5. Verify the remaining candidates by computing the Jaccard similarity of their actual words.

One earlier match is enough to remove a line, so matching pairs aren't all enumerated. The first pass verifies
only each line's best candidate, which resolves a cluster of near duplicates in linear time. The second pass
verifies all candidates of the lines that are still unmatched.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    ltrim,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from carestrata.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    get_parent_indices,
    slice_by_weight,
    concat_ranges,
    find_run_offsets,
    get_string_buffers,
    to_binary_array,
    to_list_array,
    to_string_array,
)
from carestrata.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    join_results_as_struct,
    select_keyed_bytes,
    restore_doc_id,
    unique_column_name,
    valid_utf8_text,
)
from carestrata.llm.tasks import (
    Batches,
    make_batch_udf,
    coalesce_batches,
    map_groups,
    map_partitions,
    sum_partitions,
)
from carestrata.llm.words import hash_words
from carestrata.operators.dedup import top_n_per_key
from carestrata.operators.joins import KeyFilter, skew_safe_join
from carestrata.session import preferred_settings
from carestrata.workspace import (
    materialize,
    materialize_with_metric,
    materialize_with_cleanup,
)

# Number of hash buckets for word counts, which bounds the broadcast size. Collisions overestimate a word's
# frequency, but the join is exact under any token ordering that is consistent across lines.
COUNT_CELLS = 1 << 21

# A word with more postings than this is a hot key and is sharded across tasks.
SHARD_POSTINGS = 16_384
# Number of postings a line scans in the first pass. The window is widened only if it contains no candidate.
GLANCE_POSTINGS = 256
# Words too rare to be hot keys are hashed into bins of up to roughly this many postings, with several bins per task.
BIN_POSTINGS, BINS_PER_TASK = 65_536, 16

# A token packs a word's frequency class above its hash. The spare high bits let many lines be sorted in one call.
_HASH_BITS, _TOKEN_BITS = 48, 54
_LINES_PER_SORT = 1 << (64 - _TOKEN_BITS)
_PAIRS_AT_ONCE = 1 << 16
_POSTINGS_AT_ONCE = 1 << 19
_ROUNDING_TOLERANCE = 1e-9
_WHITE_SPACE = " \t\n\v\f\r"
# Hashes rarely repeat, so Parquet would build dictionaries only to fall back to plain encoding.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

# A line's key is its document ID and ``place``, which packs the document variant above the 32-bit line number.
_LINE = ("doc", "place")
_MATCH = ("match_doc", "match_place")
_DIGEST_COLUMNS = ("digest_a", "digest_b")
_LINE_SCHEMA = (
    "doc bigint, place bigint, size int, bitmap_low bigint, bitmap_high bigint"
)
_POSTING_COLUMNS = (*_LINE, "size", "bitmap_low", "bitmap_high", "position")
_PACKED_POSTING_DTYPE = np.dtype(
    [
        *((name, "<i8") for name in ("group", *_LINE, "bitmap_low", "bitmap_high")),
        ("size", "<i4"),
        ("position", "<i4"),
    ]
)


def deduplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove each line whose set of lowercased words has a Jaccard similarity of at least ``threshold`` with
    that of an earlier line, in the same document or in one with a smaller ID.

    Lines are split on line feeds and compared against the input, so a removed line can still match later ones. Blank
    lines are always kept. A null text is one blank line and is returned empty. Duplicate rows don't match each other.

    Replaces ``text`` and adds ``n_lines`` (before deduplication), ``n_removed`` and ``near_matches``. For each
    removed line that isn't an exact duplicate, ``near_matches`` lists its zero-based ``line`` number and
    the ``match_doc_id``, ``match_line`` and ``jaccard`` of one earlier match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    results = materialize_with_cleanup(
        docs.sparkSession,
        "line-verdicts",
        lambda: _classify_lines(select_keyed_bytes(docs), threshold),
    )

    result_col, lines_col, kept_col = (
        unique_column_name(docs, name) for name in ("verdict", "lines", "kept")
    )
    blank_lines = transform(
        lines_col, lambda line, index: when(ltrim(line, lit(_WHITE_SPACE)) == "", index)
    )
    kept_lines = concat(
        coalesce(col(result_col)["kept"], array()), array_compact(blank_lines)
    )
    joined = join_results_as_struct(docs, results, result_col).withColumn(
        lines_col, split(valid_utf8_text(), "\n")
    )
    output_columns = {
        "text": array_join(
            transform(kept_col, lambda index: get(lines_col, index)), "\n"
        ),
        "n_lines": F.size(lines_col),
        "n_removed": F.size(lines_col) - F.size(kept_col),
        "near_matches": coalesce(col(result_col)["matches"], array()),
    }
    return (
        joined.withColumn(kept_col, sort_array(kept_lines))
        .withColumns(output_columns)
        .drop(result_col, lines_col, kept_col)
    )


def _classify_lines(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each document's retained non-blank line numbers (``kept``) and near-duplicate ``matches``."""
    counts = sum_partitions(texts.select("text"), COUNT_CELLS, _count_words)
    classes = texts.sparkSession.sparkContext.broadcast(_frequency_class(counts))
    first_common = int(_frequency_class(np.array(SHARD_POSTINGS))) << _HASH_BITS
    schema = f"digest_a bigint, digest_b bigint, {_LINE_SCHEMA}, rare_count int, rare binary, common array<bigint>"
    all_lines = map_partitions(
        texts, schema, _compute_line_signatures, classes, threshold, first_common
    )
    unique_lines = top_n_per_key(all_lines, _DIGEST_COLUMNS, _LINE, 1, "copy").drop(
        *_DIGEST_COLUMNS, "copy"
    )
    with preferred_settings(texts.sparkSession, _NO_DICTIONARY_OPTIONS):
        lines, n_rare_postings = materialize_with_metric(
            unique_lines, "lines", F.sum("rare_count")
        )
        postings = materialize(
            _prune_postings(lines, n_rare_postings or 0, threshold), "postings"
        )

    line_words = materialize(_get_line_words(postings, texts), "wording")
    candidates = postings.filter(col("match_doc").isNotNull())
    best_candidates = top_n_per_key(
        candidates, _LINE, ["difference", *_MATCH], 1, "rank"
    )
    first_matches = materialize(
        _verify_candidates(best_candidates, line_words, threshold), "matches"
    )
    matches = first_matches.union(
        _verify_candidates(
            _find_remaining_candidates(postings, first_matches, threshold),
            line_words,
            threshold,
        )
    )

    match = struct(
        _extract_line_number("place").alias("line"),
        restore_doc_id("match_doc").alias("match_doc_id"),
        _extract_line_number("match_place").alias("match_line"),
        "jaccard",
    )
    line_results = lines.select(
        *_LINE, _extract_line_number("place").alias("first")
    ).unionByName(
        matches.select(*_LINE, match.alias("match")), allowMissingColumns=True
    )
    return (
        line_results.groupBy("doc", _extract_variant("place"))
        .agg(
            collect_list("first").alias("firsts"),
            sort_array(collect_list("match")).alias("matches"),
        )
        .select(
            *DOCUMENT_KEY_COLUMNS,
            array_except("firsts", "matches.line").alias("kept"),
            "matches",
        )
    )


def _prune_postings(
    lines: DataFrame, n_rare_postings: int, threshold: float
) -> DataFrame:
    """Return the postings that could be part of a match, each with the best earlier candidate in its shard, if any.

    Nearly all postings belong to words whose counts are too low for them to be hot keys. These skip the hot-key
    lookup and are packed into one row per bin for the shuffle.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bins = n_rare_postings // BIN_POSTINGS + BINS_PER_TASK * n_partitions
    rare_postings = map_partitions(
        lines.drop("common"), "bin bigint, postings binary", _pack_postings, bins
    )
    common_postings = _shard_common_postings(lines)
    schema = (
        f"group bigint, crowded_token bigint, {_LINE_SCHEMA}, position int, "
        "match_doc bigint, match_place bigint, difference bigint"
    )
    return map_groups(
        rare_postings,
        "bin",
        schema,
        _select_candidates_in_bins,
        threshold,
        GLANCE_POSTINGS,
    ).union(
        map_groups(
            common_postings,
            "group",
            schema,
            _select_best_candidates,
            threshold,
            GLANCE_POSTINGS,
        )
    )


def _shard_common_postings(lines: DataFrame) -> DataFrame:
    """Explode ``common`` tokens into postings, salting hot keys so that ``group`` identifies a token's shard."""
    postings = lines.select("*", posexplode("common").alias("position", "token")).drop(
        "rare", "common"
    )
    postings = postings.withColumn("position", col("rare_count") + col("position"))
    shard_counts = postings.groupBy("token").agg(
        ceil(count("*") / SHARD_POSTINGS).alias("shards")
    )
    hot_tokens = materialize(shard_counts.filter(col("shards") > 1), "crowded-words")
    shard = pmod(xxhash64("token", *_LINE), "shards")
    # An unsharded token is its own group key, so only hot tokens need to be stored in a separate column.
    return skew_safe_join(postings, hot_tokens, ["token"], "left").select(
        when(shard.isNull(), col("token"))
        .otherwise(xxhash64("token", shard))
        .alias("group"),
        when(shard.isNotNull(), col("token")).alias("crowded_token"),
        *_POSTING_COLUMNS,
    )


def _find_remaining_candidates(
    postings: DataFrame, matches: DataFrame, threshold: float
) -> DataFrame:
    """Return all earlier candidates for the lines that are still unmatched.

    Each token's join is partitioned into a grid of tiles, with postings hashed to rows and unmatched lines (probes)
    to columns. When there are few probes, they are cheap to replicate, so the grid uses more, smaller rows.
    """
    columns = (coalesce("crowded_token", "group").alias("token"), *_POSTING_COLUMNS)
    eligible_postings = postings.filter(
        col("match_doc").isNotNull() | col("crowded_token").isNotNull()
    )
    probes = materialize(
        eligible_postings.select(*columns).join(matches, list(_LINE), "left_anti"),
        "open-postings",
    )
    token_filter = KeyFilter(probes.select("token").distinct())
    build_side = materialize(
        token_filter.listed(postings.select(*columns)), "open-words"
    )
    tagged = build_side.withColumn("is_probe", lit(False)).unionByName(
        probes.withColumn("is_probe", lit(True))
    )
    n_postings = count_if(~col("is_probe"))
    n_probes = count_if("is_probe")
    target_rows = least(
        ceil(n_postings / GLANCE_POSTINGS), floor(try_divide(n_postings, n_probes))
    )
    grids = tagged.groupBy("token").agg(
        greatest(ceil(n_postings / SHARD_POSTINGS), target_rows).alias("rows"),
        ceil(n_probes / SHARD_POSTINGS).alias("columns"),
    )

    def make_tile_keys(count_col: str, get_coords) -> Column:
        return transform(
            sequence(lit(0), col(count_col) - 1),
            lambda index: xxhash64("token", *get_coords(index)),
        )

    row, column = (
        pmod(xxhash64(*_LINE), count_col) for count_col in ("rows", "columns")
    )
    build_tiles = make_tile_keys("columns", lambda index: (row, index))
    probe_tiles = make_tile_keys("rows", lambda index: (index, column))
    tiles = explode(when(col("is_probe"), probe_tiles).otherwise(build_tiles))
    tiled = skew_safe_join(tagged, grids, ["token"]).select(
        tiles.alias("group"), "is_probe", *_POSTING_COLUMNS
    )
    schema = "doc bigint, place bigint, match_doc bigint, match_place bigint"
    return map_groups(tiled, "group", schema, _list_candidates, threshold).distinct()


def _get_line_words(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the lines' lowercased ``words``. Documents are filtered before the shuffle unless there are too many IDs."""
    places = lines.groupBy("doc", _extract_variant("place")).agg(
        collect_set("place").alias("places")
    )
    requested_lines = materialize(places, "wanted-lines")
    doc_filter = KeyFilter(requested_lines.select("doc"))
    source_docs = skew_safe_join(
        texts if doc_filter.shuffles else doc_filter.listed(texts),
        requested_lines,
        DOCUMENT_KEY_COLUMNS,
    )
    # Deduplicate, since duplicate input rows emit the same lines.
    return map_partitions(
        source_docs, "doc bigint, place bigint, words binary", _extract_lines
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, line_words: DataFrame, threshold: float
) -> DataFrame:
    """Return each line's earliest candidate that meets the threshold, with their ``jaccard`` similarity."""
    # Renaming all columns on both sides gives the two joins the same input, so Spark reuses the shuffle.
    left_words = line_words.toDF(*_LINE, "own_words")
    right_words = line_words.toDF(*_MATCH, "match_words")
    pairs = skew_safe_join(
        skew_safe_join(candidates, left_words, _LINE), right_words, _MATCH
    )
    jaccard = make_batch_udf(line_words.sparkSession, "double", _jaccard)(
        "own_words", "match_words"
    )
    matches = pairs.withColumn("jaccard", jaccard).filter(col("jaccard") >= threshold)
    earliest = F.min(struct(*_MATCH, "jaccard")).alias("earliest")
    return matches.groupBy(*_LINE).agg(earliest).select(*_LINE, "earliest.*")


def _extract_variant(place: str) -> Column:
    return shiftright(place, 32).alias("variant")


def _extract_line_number(place: str) -> Column:
    return col(place).bitwiseAND(0xFFFFFFFF).cast("int")


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(
        1.5 * np.log2(counts + 1), 2 ** (_TOKEN_BITS - _HASH_BITS) - 1
    ).astype(np.uint8)


def _hash_to_cell_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (COUNT_CELLS - 1)


def _count_words(batches: Batches) -> np.ndarray:
    counts = np.zeros(COUNT_CELLS, np.uint32)
    for batch in batches:
        np.add.at(
            counts,
            _hash_to_cell_indices(
                hash_words(pc.utf8_lower(to_string_array(batch["text"])))[0]
            ),
            np.uint32(1),
        )
    return counts


def _sort_tokens_by_frequency(
    lines: pa.Array, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct tokens, rarest first, and the line offsets."""
    hashes, offsets = hash_words(lines)
    line_numbers = np.arange(len(lines)).astype(np.uint16) << (_TOKEN_BITS - _HASH_BITS)
    keys = (
        np.repeat(line_numbers, np.diff(offsets))
        | classes.take(_hash_to_cell_indices(hashes))
    ).astype(np.uint64)
    keys <<= _HASH_BITS
    hashes >>= 64 - _HASH_BITS
    keys |= hashes
    for start, stop in pairwise([*offsets[::_LINES_PER_SORT], len(keys)]):
        keys[start:stop].sort()
    run_offsets = find_run_offsets(keys, offsets)
    return keys[run_offsets[:-1]].view(np.int64) & (
        2**_TOKEN_BITS - 1
    ), np.searchsorted(run_offsets, offsets)


def _compute_line_signatures(
    batches: Batches, classes: Broadcast, threshold: float, first_common: int
) -> Batches:
    """Yield one signature per non-blank line, with its prefix split into rare and common tokens at ``first_common``.

    Only Python tasks read ``rare``, so it is packed into a binary value, which Spark transfers much faster than an array.
    """
    for batch in batches:
        doc_lines = pc.split_pattern(
            pc.utf8_lower(to_string_array(batch["text"])), "\n"
        )
        lines = doc_lines.flatten()
        line_offsets = doc_lines.offsets.to_numpy()
        tokens, offsets = _sort_tokens_by_frequency(lines, classes.value)
        non_blank = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_blank]
        sizes = np.diff(offsets)[non_blank]
        doc_indices = get_parent_indices(line_offsets)[non_blank]
        # Each token flips one of 128 bits, so the Hamming distance is a lower bound on the number of differing tokens.
        bit = tokens.astype(np.uint8) & 63
        is_high = tokens.astype(np.uint8) >> 6 & 1
        prefix_sizes = (
            sizes
            - np.ceil(threshold * sizes - _ROUNDING_TOLERANCE).astype(np.int64).clip(1)
            + 1
        )
        prefixes = tokens[concat_ranges(starts, prefix_sizes)]
        is_rare = prefixes < first_common
        rare_counts = list_sums(is_rare, lengths_to_offsets(prefix_sizes))
        line_bytes = lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False)[
            non_blank
        ]
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, line_bytes)), np.int64
        )
        yield pa.record_batch(
            {
                "digest_a": digests[::2],
                "digest_b": digests[1::2],
                "doc": batch["doc"].to_numpy()[doc_indices],
                "place": batch["variant"].to_numpy()[doc_indices] << 32
                | (non_blank - line_offsets[doc_indices]),
                "size": sizes.astype(np.int32),
                "bitmap_low": np.bitwise_xor.reduceat(
                    np.left_shift(1 - is_high, bit, dtype=np.int64), starts
                ),
                "bitmap_high": np.bitwise_xor.reduceat(
                    np.left_shift(is_high, bit, dtype=np.int64), starts
                ),
                "rare_count": rare_counts.astype(np.int32),
                "rare": to_binary_array(
                    prefixes[is_rare], lengths_to_offsets(rare_counts)
                ),
                "common": to_list_array(
                    prefixes[~is_rare], lengths_to_offsets(prefix_sizes - rare_counts)
                ),
            }
        )


def _pack_postings(batches: Batches, bins: int) -> Batches:
    for batch in coalesce_batches(
        batches, lambda lines: lines["rare_count"].to_numpy().sum(), _POSTINGS_AT_ONCE
    ):
        tokens = get_string_buffers(batch["rare"])[0].view(np.int64)
        offsets = lengths_to_offsets(batch["rare_count"].to_numpy())
        keys = np.sort(tokens % bins << 32 | np.arange(len(tokens)))
        bin_ids = keys >> 32
        token_indices = keys & 0xFFFFFFFF
        lines, line_indices = (
            np.zeros(len(batch), _PACKED_POSTING_DTYPE),
            get_parent_indices(offsets)[token_indices],
        )
        for name in batch.drop_columns(["rare_count", "rare"]).column_names:
            lines[name] = batch[name].to_numpy()
        postings = lines.take(line_indices)
        bin_offsets = find_run_offsets(bin_ids)
        postings["group"], postings["position"] = (
            tokens[token_indices],
            token_indices - offsets[line_indices],
        )
        yield pa.record_batch(
            {
                "bin": bin_ids[bin_offsets[:-1]],
                "postings": to_binary_array(postings, bin_offsets),
            }
        )


def _unpack_postings(bins: pa.RecordBatch) -> pa.RecordBatch:
    postings = get_string_buffers(bins["postings"])[0].view(_PACKED_POSTING_DTYPE)
    postings = postings.take(np.argsort(postings["group"]))
    token_columns = {
        "group": postings["group"],
        "crowded_token": pa.nulls(len(postings), pa.int64()),
    }
    return pa.record_batch(
        token_columns | {name: postings[name] for name in _POSTING_COLUMNS}
    )


class _Postings:
    """Postings for complete groups, sorted by group, size and line, with filters for generating candidate pairs.

    The positional filter assumes the group's token is the first one two lines share. If it isn't, the pair is also
    compared in the group of their first shared token.
    """

    def __init__(self, batch: pa.RecordBatch, threshold: float):
        keys = (
            get_parent_indices(find_run_offsets(batch["group"].to_numpy())) << 32
            | batch["size"].to_numpy()
        )
        order = np.argsort(keys)
        # A multi-key sort is slow, so use it only to break ties.
        run_lengths = np.diff(find_run_offsets(keys[order]))
        is_tied = np.repeat(run_lengths > 1, run_lengths)
        tied = order[is_tied]
        order[is_tied] = tied[
            np.lexsort(
                (
                    batch["place"].to_numpy()[tied],
                    batch["doc"].to_numpy()[tied],
                    keys[tied],
                )
            )
        ]
        self.rows = batch.take(order)
        self._keys = keys[order]
        self._threshold = threshold
        self._overlap_share = threshold / (1 + threshold)

    def fitting_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per posting, the [start, stop) range of postings whose size passes its length and positional filters."""
        size = self.rows["size"].to_numpy()
        position = self.rows["position"].to_numpy()
        min_size = np.ceil(self._threshold * size - _ROUNDING_TOLERANCE).astype(
            np.int64
        )
        max_size = (
            ((size - position) / self._overlap_share - size + _ROUNDING_TOLERANCE)
            .clip(0, 2**31)
            .astype(np.int64)
        )
        start = np.searchsorted(self._keys, self._keys - size + min_size)
        return start, np.maximum(
            start, np.searchsorted(self._keys, self._keys - size + max_size, "right")
        )

    def candidates(
        self, start: np.ndarray, stop: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield probe indices, earlier candidate indices and Hamming distances for in-range pairs that pass the filters."""
        doc, place, size, low, high, position = (
            self.rows[name].to_numpy() for name in _POSTING_COLUMNS
        )
        low = low.view(np.uint64)
        high = high.view(np.uint64)
        counts = stop - start
        # The low 64 bits prune most pairs, even with the looser distance bound of the largest line in range.
        max_distance = (
            (
                (size + size[stop - 1]) * (1 - 2 * self._overlap_share)
                + _ROUNDING_TOLERANCE
            )
            .clip(0, 64)
            .astype(np.uint8)
        )
        for chunk in slice_by_weight(counts, _PAIRS_AT_ONCE):
            repeats = counts[chunk]
            candidate = concat_ranges(start[chunk], counts[chunk])
            low_distance = np.bitwise_count(
                low[chunk].repeat(repeats) ^ low.take(candidate)
            )
            remaining = np.flatnonzero(
                low_distance <= max_distance[chunk].repeat(repeats)
            )
            probe = chunk.start + np.searchsorted(
                np.cumsum(repeats), remaining, "right"
            )
            candidate = candidate[remaining]
            distance = np.bitwise_count(low[probe] ^ low[candidate]) + np.bitwise_count(
                high[probe] ^ high[candidate]
            )
            within_bound = np.flatnonzero(
                distance
                <= (size[probe] + size[candidate]) * (1 - 2 * self._overlap_share)
                + _ROUNDING_TOLERANCE
            )
            probe = probe[within_bound]
            candidate = candidate[within_bound]
            distance = distance[within_bound]
            passed = np.where(
                doc[candidate] == doc[probe],
                place[candidate] < place[probe],
                doc[candidate] < doc[probe],
            )
            passed &= (
                size[candidate] - position[candidate]
                >= (size[probe] + size[candidate]) * self._overlap_share
                - _ROUNDING_TOLERANCE
            )
            yield probe[passed], candidate[passed], distance[passed]


def _select_best_candidates(batches: Batches, threshold: float, glance: int) -> Batches:
    no_candidate = np.iinfo(np.int64).max
    for batch in batches:
        postings, best = _Postings(batch, threshold), np.full(len(batch), no_candidate)
        keep_mask = (
            postings.rows["crowded_token"].is_valid().to_numpy(zero_copy_only=False)
        )

        def scan_candidates(start: np.ndarray, stop: np.ndarray) -> None:
            for probe, candidate, distance in postings.candidates(start, stop):
                np.minimum.at(best, probe, distance.astype(np.int64) << 32 | candidate)
                keep_mask[probe] = keep_mask[candidate] = True

        start, stop = postings.fitting_sizes()
        window_start = np.maximum(
            start, np.minimum(np.arange(len(batch)), stop) - glance
        )
        scan_candidates(window_start, np.minimum(window_start + glance, stop))
        exceeds_window, has_candidate = stop - start > glance, best != no_candidate
        scan_candidates(start, np.where(exceeds_window & ~has_candidate, stop, start))
        # Retain unscanned postings for the second pass, in case a line's best candidate fails verification.
        start_counts, stop_counts = (
            np.bincount(bound[exceeds_window & has_candidate], minlength=len(batch) + 1)
            for bound in (start, stop)
        )
        keep_mask |= np.cumsum(start_counts - stop_counts)[:-1] > 0

        retained = postings.rows.filter(keep_mask)
        retained_best = best[keep_mask]
        match = postings.rows.select(_LINE).take(
            pa.array(retained_best & 0xFFFFFFFF, mask=retained_best == no_candidate)
        )
        names = [*retained.column_names, *_MATCH, "difference"]
        yield pa.record_batch(
            [*retained.columns, *match.columns, pa.array(retained_best >> 32)], names
        )


def _select_candidates_in_bins(
    batches: Batches, threshold: float, glance: int
) -> Batches:
    return _select_best_candidates(map(_unpack_postings, batches), threshold, glance)


def _list_candidates(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        postings = _Postings(batch, threshold)
        lines = postings.rows.select(_LINE)
        is_probe = postings.rows["is_probe"].to_numpy(zero_copy_only=False)
        start, stop = postings.fitting_sizes()
        for probe, candidate, _ in postings.candidates(
            start, np.where(is_probe, stop, start)
        ):
            pairs = pa.record_batch(
                [*lines.take(probe).columns, *lines.take(candidate).columns],
                [*_LINE, *_MATCH],
            )
            yield pairs.filter(~is_probe[candidate])


def _extract_lines(batches: Batches) -> Batches:
    for batch in batches:
        doc_lines = pc.split_pattern(to_string_array(batch["text"]), "\n")
        places = batch["places"].flatten().to_numpy()
        doc_indices = batch["places"].value_parent_indices().to_numpy()
        lines = doc_lines.flatten().take(
            doc_lines.offsets.to_numpy()[doc_indices] + (places & 0xFFFFFFFF)
        )
        words = pc.utf8_lower(lines).cast(pa.binary())
        yield pa.record_batch(
            {"doc": batch["doc"].take(doc_indices), "place": places, "words": words}
        )


def _jaccard(lines: pa.Array, others: pa.Array) -> pa.Array:
    pairs = (
        (set(line.split()), set(other.split()))
        for line, other in zip(lines.to_pylist(), others.to_pylist())
    )
    return pa.array(
        [len(left & right) / len(left | right) for left, right in pairs], pa.float64()
    )
