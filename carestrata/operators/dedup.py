"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, max_by, row_number, struct

from carestrata.functions.text import as_column


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_column``.

    Spark applies limits of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` before and after
    the shuffle, so even a heavily skewed key shuffles at most ``limit`` rows from each task.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_column) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], break_ties: bool = False
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Null keys are grouped together.

    If distinct rows can tie on ``order``, set ``break_ties`` to use all other columns as tiebreakers, so
    the result doesn't depend on how the input is partitioned.
    """
    if break_ties:
        order = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    return top_n_per_key(
        df, keys, [as_column(name).desc() for name in order], 1, "_recency"
    ).drop("_recency")


def latest_per_key_with_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count_column: str
) -> DataFrame:
    """Like :func:`latest_per_key`, but also add each key's row count as ``count_column``."""
    value_columns = [as_column(name) for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            max_by(struct(*value_columns), struct(*order)).alias("_latest"),
            count("*").alias(count_column),
        )
        .select(*keys, "_latest.*", count_column)
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are exact duplicates.

    On text data this takes about half the time of ``dropDuplicates``, which aggregates every column.
    """
    return latest_per_key(df, keys, order=keys)
