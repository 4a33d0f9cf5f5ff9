"""Profile the raw claims feed, including duplicates."""

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators.profiles import (
    estimate_distinct,
    estimate_frequent_values,
    profile_columns,
)
from carestrata.sources.tables import FEED_TEXT_COLUMNS, load_table


def profile_claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of nulls, missing-value markers and distinct values for each text column of the feed."""
    return profile_columns(load_table(spark, data_dir, "claim_feed"), FEED_TEXT_COLUMNS)


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed column's distinct count. Only sketches are shuffled, so it is cheap enough to run daily."""
    return estimate_distinct(
        load_table(spark, data_dir, "claim_feed"),
        ("record_id", "claim_id", *FEED_TEXT_COLUMNS),
    )


def profile_frequent_values_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate the most frequent values of each text column, such as high-volume facilities and placeholder ids."""
    return estimate_frequent_values(
        load_table(spark, data_dir, "claim_feed"), FEED_TEXT_COLUMNS, min_share
    )
