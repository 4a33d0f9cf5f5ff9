"""Exact and approximate column profiling. Each profile covers all columns in a single table scan."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from carestrata.functions.measures import coalesce_zero, percent, sum_where
from carestrata.functions.text import MISSING_MARKERS, as_column, is_missing
from carestrata.session import preferred_settings
from carestrata.sources.literals import create_literal_df

# A sketch of 2**14 entries has a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14

# Merge sketches in two stages, first within buckets, so no single task receives a sketch from every other task.
_MERGE_BUCKETS = 64

# Sets the initial number of shuffle partitions, before AQE coalesces the small ones.
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(as_column(name).cast("string") for name in columns))


def _pad_with_zero_counts(
    df: DataFrame, columns: Sequence[str], count_col: str
) -> DataFrame:
    """Add a row with ``count_col`` set to 0 for each column, so an empty table still has a profile."""
    zeros = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        f"column_name string, {count_col} bigint",
    )
    return df.unionByName(zeros, allowMissingColumns=True)


def profile_columns(
    df: DataFrame, columns: Sequence[str], markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Compute exact row, null, missing and distinct counts per column, ranked by missing count.

    Values are pre-aggregated before the shuffle, so a frequent value costs no more than a rare one.
    Every distinct value is still shuffled, so the shuffle uses at least as many partitions as the input.
    If that exceeds the session setting, the profile is computed eagerly with the higher partition count.
    """
    spark = df.sparkSession
    string_df = _cast_to_string(df, columns)
    profile = _compute_exact_profile(string_df, columns, markers)
    num_partitions = string_df.rdd.getNumPartitions()
    if num_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return profile
    with preferred_settings(spark, {_INITIAL_PARTITIONS_CONF: str(num_partitions)}):
        profile_rows = profile.collect()
    return create_literal_df(
        spark,
        profile_rows,
        ", ".join(f"{name} {dtype}" for name, dtype in profile.dtypes),
    )


def _compute_exact_profile(
    string_df: DataFrame, columns: Sequence[str], markers: Sequence[str]
) -> DataFrame:
    unpivoted = string_df.unpivot([], None, "column_name", "value")
    missing = is_missing("value", markers)
    # This unpartitioned window only processes one row per profiled column.
    rank_window = Window.orderBy(desc("missing_count"), "column_name")
    return (
        _pad_with_zero_counts(
            unpivoted.groupBy("column_name", "value").count(), columns, "count"
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(F.col("value").isNull(), "count").alias("null_count"),
            sum_where(missing, "count").alias("missing_count"),
            percent(sum_where(missing, "count"), F.sum("count")).alias("missing_pct"),
            count_if(~missing).alias("distinct_count"),
        )
        .withColumn("missing_rank", row_number().over(rank_window))
    )


def _build_partial_sketches(
    df: DataFrame, sketch_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return ``column_name``, ``row_count``, ``value_count`` and ``sketch`` per column and merge bucket.

    All columns are sketched in one aggregation and unpivoted afterwards, when few rows remain.
    """
    summaries = [
        struct(
            lit(name), count("*"), count(as_column(name)), sketch_fn(as_column(name))
        )
        for name in df.columns
    ]
    per_bucket = df.groupBy(spark_partition_id() % _MERGE_BUCKETS).agg(
        array(*summaries).alias("summaries")
    )
    return per_bucket.select(
        inline("summaries").alias("column_name", "row_count", "value_count", "sketch")
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``approx_distinct`` and an exact ``value_count`` per column, excluding missing-value markers.

    A theta sketch keeps the smallest hashes it has seen. It is exact for low-cardinality columns, and its
    estimate is unaffected by duplicates or row order.
    """
    dtypes = dict(df.dtypes)

    def hash_non_missing(name: str) -> Column:
        missing = (
            is_missing(name) if dtypes[name] == "string" else as_column(name).isNull()
        )
        return when(~missing, xxhash64(as_column(name))).alias(name)

    hashes = df.select(*map(hash_non_missing, columns))
    sketches = _build_partial_sketches(
        hashes, lambda value: theta_sketch_agg(value, SKETCH_SIZE_LOG2)
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_SIZE_LOG2))
    return (
        _pad_with_zero_counts(sketches, columns, "value_count")
        .groupBy("column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            coalesce_zero(estimate).alias("approx_distinct"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return non-null values found in at least a ``min_support`` fraction of rows, with ``approx_count``.

    Values below half of ``min_support`` are never reported. A frequent-items sketch has a count error of
    at most 3.5 * rows / counters. It is sized to keep that error under an eighth of the support threshold,
    and values are reported once their estimate reaches three quarters of the threshold.
    """
    capacity = lit(math.ceil(8 * 3.5 / min_support))
    top_k = lit(math.ceil(2 / min_support))
    string_df = _cast_to_string(df, columns)
    sketches = _build_partial_sketches(
        string_df, lambda col: call_function("approx_top_k_accumulate", col, capacity)
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", capacity)
    frequent_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        sketches.groupBy("column_name")
        .agg(F.sum("row_count").alias("row_count"), frequent_items.alias("frequent"))
        .select(
            "column_name",
            inline("frequent").alias("value", "approx_count"),
            "row_count",
        )
        .filter(
            F.col("value").isNotNull()
            & (F.col("approx_count") >= 0.75 * min_support * F.col("row_count"))
        )
    )
