"""Monitor source deliveries for late arrivals, duplicate files, gaps and null-rate drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)

from carestrata.functions.dates import delay_days
from carestrata.functions.measures import coalesce_zero, percent, sum_where
from carestrata.functions.text import is_missing
from carestrata.operators.columns import union_by_name
from carestrata.sources.bronze import Bronze
from carestrata.sources.tables import FEED_TEXT_COLUMNS, FILE_TABLES, load_table


def null_drift(
    feed: DataFrame, columns: Sequence[str], drift_threshold: float
) -> DataFrame:
    """Compute the daily percentage of missing values per column and flag drift.

    A day is flagged if it exceeds the baseline of all other days by more than ``drift_threshold`` percentage points.
    """
    window = Window.partitionBy("column_name")
    total = col("row_count")
    missing = col("missing_count")
    # Round so that floating-point error doesn't flag an increase exactly equal to the threshold.
    increase = F.round(col("missing_pct") - col("baseline_pct"), 9)
    return (
        feed.groupBy("drop_date")
        .agg(
            count("*").alias("row_count"),
            *(count_if(is_missing(name)).alias(name) for name in columns)
        )
        .unpivot(
            ["drop_date", "row_count"], list(columns), "column_name", "missing_count"
        )
        .select(
            "drop_date",
            "column_name",
            total,
            missing,
            percent(missing, total).alias("missing_pct"),
            percent(
                F.sum(missing).over(window) - missing, F.sum(total).over(window) - total
            ).alias("baseline_pct"),
        )
        .withColumn("drifted", coalesce(increase > drift_threshold, lit(False)))
    )


def delivery_gaps(feed: DataFrame, min_days: int) -> DataFrame:
    """Find each facility's delivery gaps of at least ``min_days``, up to the latest drop date in the feed."""
    delivery_dates = feed.select("facility_id", "drop_date").dropna().distinct()
    next_delivery = lead("drop_date").over(
        Window.partitionBy("facility_id").orderBy("drop_date")
    )
    max_drop_date = feed.agg(F.max("drop_date")).scalar()
    return (
        delivery_dates.withColumn("next_delivery", next_delivery)
        .select(
            "facility_id",
            date_add("drop_date", 1).alias("gap_start"),
            coalesce(date_sub("next_delivery", 1), max_drop_date).alias("gap_end"),
            col("next_delivery").isNull().alias("still_open"),
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("gap_days") >= max(min_days, 1))
        .select("facility_id", "gap_start", "gap_end", "gap_days", "still_open")
    )


def file_arrivals(files: DataFrame) -> DataFrame:
    """Count files, late files, duplicates of earlier files, and bytes per ``table_name`` and delivery date.

    File bodies are compared by SHA-256 hash and never shuffled. Files are pre-aggregated by hash and day to
    limit skew, so even the most frequently resent content has at most one row per day in its window partition.
    """
    content_hash = when(col("body") != "", unhex(sha2("body", 256)))
    delay = delay_days("received_at", "drop_date")
    daily_hash_stats = files.groupBy(
        "table_name", content_hash.alias("content"), "drop_date"
    ).agg(
        count("*").alias("files"),
        count_if(delay > 0).alias("late"),
        F.max(delay).alias("delay"),
        F.sum(octet_length("body")).alias("bytes"),
        F.min(struct("received_at", "file_id")).alias("first_arrival"),
    )
    has_original = (
        row_number().over(
            Window.partitionBy("table_name", "content").orderBy("first_arrival")
        )
        == 1
    )
    return (
        daily_hash_stats.withColumn("copies", col("files") - has_original.cast("int"))
        .groupBy("table_name", "drop_date")
        .agg(
            F.sum("files").alias("file_count"),
            F.sum("late").alias("late_files"),
            F.max("delay").alias("max_delay_days"),
            sum_where(col("content").isNotNull(), "copies").alias("resent_files"),
            coalesce_zero(F.sum("bytes")).alias("body_bytes"),
        )
    )


def claims_daily_null_drift(
    spark: SparkSession, data_dir: str, drift_threshold: float = 10
) -> DataFrame:
    """Flag the delivery dates on which a feed column's missing-value rate is well above its baseline."""
    return null_drift(
        load_table(spark, data_dir, "claim_feed"), FEED_TEXT_COLUMNS, drift_threshold
    )


def facility_delivery_gaps(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Find gaps in which a facility sent no claims (default: three days or more)."""
    return delivery_gaps(load_table(spark, data_dir, "claim_feed"), min_days)


def late_and_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and resent files per source table and delivery date."""
    bronze = Bronze(spark, data_dir)
    files = union_by_name(
        bronze.files(table).withColumn("table_name", lit(table))
        for table in FILE_TABLES
    )
    return file_arrivals(files)
