"""Edit-distance similarity self-join that avoids comparing every pair in a block.

Two lossless filters generate candidate pairs, which are verified by the edit distance of the full strings.

* Segments (Li et al., "Pass-Join", 2011). Split a string into ``k + 1`` segments: ``k`` edits leave at
  least one intact and shift it by a bounded offset. This needs only a few join keys per string.
* Deletions (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Strings within ``k``
  edits become equal after at most ``k`` deletions from each. This needs many keys, but only nearly
  identical strings share one. It is the fallback for hot segments, such as a common first name, that
  are shared by more strings than a string has deletion keys.
"""

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    xxhash64,
)

from carestrata.operators.joins import skew_safe_join
from carestrata.workspace import materialize, materialize_with_metric


def _probe_placements(max_distance: int) -> Iterator[tuple[int, int, int]]:
    """Yield (length difference, segment, shift) for each position to probe for a shorter or equal-length match."""
    for length_diff in range(max_distance + 1):
        for segment in range(max_distance + 1):
            suffix_edits = max_distance - segment
            min_shift = max(-segment, length_diff - suffix_edits)
            max_shift = min(segment, length_diff + suffix_edits)
            for shift in range(min_shift, max_shift + 1):
                yield length_diff, segment, shift


def _segment_keys(
    texts: DataFrame, placements: Iterable[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    placement_array = array(*(struct(*map(lit, placement)) for placement in placements))
    exploded = texts.select(
        "block", "text", inline(placement_array).alias("shortfall", "segment", "shift")
    )
    length = F.length("text") - col("shortfall")
    segment = col("segment")
    start, end = (
        floor(index * length / num_segments).cast("int")
        for index in (segment, segment + 1)
    )
    segment_text = substring("text", start + col("shift") + 1, end - start)
    return exploded.select(
        "block", "text", xxhash64("block", length, segment, segment_text).alias("key")
    )


def _deletion_keys(texts: DataFrame, max_distance: int) -> DataFrame:
    variants = texts.select(
        "block", "text", col("text").alias("variant"), lit(1).alias("cut")
    )
    for _ in range(max_distance):
        # Deletion positions advance from left to right; a position past the last character is a no-op.
        variants = variants.withColumn(
            "cut", explode(sequence("cut", F.length("variant") + 1))
        )
        variants = variants.withColumn("variant", overlay("variant", lit(""), "cut", 1))
    return variants.select(
        "block", "text", xxhash64("block", "variant").alias("key")
    ).distinct()


def _deletion_key_count(length: Column, max_distance: int) -> Column:
    return math.prod(
        ((length + step) / step for step in range(1, max_distance + 1)), start=lit(1.0)
    )


def _verify_candidates(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    candidates = skew_safe_join(
        probes, index.withColumnRenamed("text", "partner"), ["key", "block"]
    )
    return (
        candidates.filter(col("text") != col("partner"))
        .select(
            "block",
            least("text", "partner").alias("text_a"),
            greatest("text", "partner").alias("text_b"),
            levenshtein("text", "partner", max_distance).alias("distance"),
        )
        .filter(col("distance") > 0)
    )


def find_similar_text_pairs(
    df: DataFrame, block_col: str, text_col: str, max_distance: int
) -> DataFrame:
    """Return all pairs of distinct strings in the same block that are at most ``max_distance`` edits apart.

    The result has the blocking column, ``text_a`` < ``text_b`` and ``distance``. Strings are deduplicated
    within each block, and rows with a null block or text are ignored.
    """
    texts = materialize(
        df.select(block_col, text_col).toDF("block", "text").dropna().distinct(),
        "texts",
    )
    num_segments = max_distance + 1
    index = _segment_keys(
        texts, [(0, segment, 0) for segment in range(num_segments)], num_segments
    )
    probes = _segment_keys(texts, _probe_placements(max_distance), num_segments)

    is_hot_key = count("*") > _deletion_key_count(F.max(F.length("text")), max_distance)
    hot_keys = (
        index.groupBy("key")
        .agg(is_hot_key.alias("crowded"))
        .filter("crowded")
        .select("key")
    )
    hot_keys, hot_key_count = materialize_with_metric(hot_keys, "crowded", count("*"))
    if hot_key_count:
        hot_key_texts = (
            skew_safe_join(probes, hot_keys, ["key"], "left_semi")
            .select("block", "text")
            .distinct()
        )
        variants = _deletion_keys(hot_key_texts, max_distance)
        pruned_index = skew_safe_join(index, hot_keys, ["key"], "left_anti")
        pairs = _verify_candidates(probes, pruned_index, max_distance).unionByName(
            _verify_candidates(variants, variants, max_distance)
        )
    else:
        pairs = _verify_candidates(probes, index, max_distance)
    return pairs.distinct().withColumnRenamed("block", block_col)
