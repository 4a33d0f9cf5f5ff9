"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, when

from carestrata.operators.joins import skew_safe_join

# Bins per natural log unit. At this resolution, values in a bin differ by about 0.1%.
_BINS_PER_LOG_UNIT = 1000


def _log_bin(value: Column) -> Column:
    return floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``value_count`` and ``median`` per group for a column of finite numbers. Null keys form groups.

    Spark's ``median`` holds all values of a group in one task's memory. Here, the first pass builds a
    logarithmic histogram to find the one or two bins containing the middle values, and the second pass
    ranks only the distinct values in those bins. ``df`` is scanned twice.
    """
    binned = df.select(
        *keys, col(column).alias("value"), _log_bin(col(column)).alias("bin")
    ).dropna(subset="value")
    count = col("count")
    group_size = col("value_count")
    lower_rank = floor((group_size + 1) / 2)
    upper_rank = floor(group_size / 2) + 1

    group_window = Window.partitionBy(*keys)
    median_bins = (
        binned.groupBy(*keys, "bin")
        .count()
        .withColumn("value_count", F.sum(count).over(group_window))
        .withColumn("below", F.sum(count).over(group_window.orderBy("bin")) - count)
        .filter((col("below") < upper_rank) & (col("below") + count >= lower_rank))
        .drop("count")
    )
    ranked = (
        skew_safe_join(binned, median_bins, [*keys, "bin"], nulls_match=True)
        .groupBy(*keys, "bin", "value_count", "below", "value")
        .count()
        .withColumn(
            "last_rank",
            col("below")
            + F.sum(count).over(Window.partitionBy(*keys, "bin").orderBy("value")),
        )
    )
    lower, upper = (
        F.min(when(col("last_rank") >= rank, col("value")))
        for rank in (lower_rank, upper_rank)
    )
    return ranked.groupBy(*keys, "value_count").agg(
        (lower / 2 + upper / 2).alias("median")
    )
