"""Write, refresh, read and compact the monthly partitions of the claim records table."""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, count_distinct, lit

from carestrata.functions.dates import month_index
from carestrata.functions.measures import sum_positive
from carestrata.operators.columns import filter_without_pushdown
from carestrata.operators.compaction import (
    TARGET_FILE_BYTES,
    compact,
    get_partition_file_stats,
)
from carestrata.operators.joins import skew_safe_join
from carestrata.plans.silver.claims import deduplicate_records, standardize_claims
from carestrata.sinks.tables import YEAR_MONTH, Layer
from carestrata.sinks.versioned import VersionedTable
from carestrata.sources.tables import load_table
from carestrata.workspace import make_unique_path, get_observed_metrics

RECORDS_TABLE = "claim_records"


def month_partition_filter(start_date: date, end_date: date) -> Column:
    """Return a predicate for the monthly partitions from ``start_date`` to ``end_date``, inclusive.

    It references only partition columns, so partition pruning skips the files of all other months.
    """
    month = month_index(col("year"), col("month"))
    return month.between(
        month_index(start_date.year, start_date.month),
        month_index(end_date.year, end_date.month),
    )


def write_claim_records(feed: DataFrame, silver: Layer) -> None:
    """Overwrite ``claim_records`` with the deduplicated, standardized feed."""
    silver.overwrite(
        RECORDS_TABLE, standardize_claims(deduplicate_records(feed)), YEAR_MONTH
    )


def refresh_months(
    feed: DataFrame, silver: Layer, start_date: date, end_date: date
) -> None:
    """Overwrite only the ``claim_records`` partitions in the range, dropping those with no rows in the feed."""
    records = deduplicate_records(
        filter_without_pushdown(
            standardize_claims(feed), month_partition_filter(start_date, end_date)
        )
    )
    observation = Observation()
    records = records.observe(
        observation, collect_set(month_index(col("year"), col("month"))).alias("months")
    )
    silver.overwrite_partitions(RECORDS_TABLE, records, YEAR_MONTH)
    requested_months = range(
        month_index(start_date.year, start_date.month),
        month_index(end_date.year, end_date.month) + 1,
    )
    stale_months = set(requested_months) - set(
        get_observed_metrics(observation).get("months") or ()
    )
    silver.drop_partitions(
        RECORDS_TABLE,
        YEAR_MONTH,
        lambda year, month: bool(year)
        and month_index(int(year), int(month)) in stale_months,
    )


def read_date_range(silver: Layer, start_date: date, end_date: date) -> DataFrame:
    """Read the records whose period ends within the inclusive date range, scanning only the matching partitions."""
    return silver.read(RECORDS_TABLE).filter(
        month_partition_filter(start_date, end_date)
        & col("standardized_date").between(start_date, end_date)
    )


def append_deliveries(feed: DataFrame, table: VersionedTable) -> None:
    """Append standardized feed rows in separate files per delivery date, simulating daily appends."""
    table.append(standardize_claims(feed), apart_by=col("drop_date"))


def claims_partition_refresh(
    spark: SparkSession,
    data_dir: str,
    initial_load_cutoff: datetime = datetime(2026, 3, 23, tzinfo=timezone.utc),
    start_date: date = date(2025, 10, 1),
    end_date: date = date(2026, 2, 28),
) -> DataFrame:
    """Write an initial load, refresh the partitions in the date range, and return monthly totals."""
    feed = load_table(spark, data_dir, "claim_feed")
    silver = Layer.scratch(spark, "silver")
    write_claim_records(feed.filter(col("received_at") < initial_load_cutoff), silver)
    refresh_months(feed, silver, start_date, end_date)
    return (
        silver.read(RECORDS_TABLE)
        .groupBy(*YEAR_MONTH)
        .agg(
            count("*").alias("row_count"),
            sum_positive("avg_spending_hospital").alias("total_spending"),
            F.max("ingestion_timestamp").alias("last_received"),
        )
        .withColumn(
            "refreshed",
            coalesce(month_partition_filter(start_date, end_date), lit(False)),
        )
    )


def claims_time_range_read(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 11, 15),
    end_date: date = date(2025, 2, 14),
) -> DataFrame:
    """Write all claim records partitioned by month, then read a date range from the stored table."""
    silver = Layer.scratch(spark, "silver")
    write_claim_records(load_table(spark, data_dir, "claim_feed"), silver)
    return read_date_range(silver, start_date, end_date).select(
        "record_id",
        "claim_id",
        "facility_id",
        "patient_id",
        "standardized_date",
        "avg_spending_hospital",
        *YEAR_MONTH
    )


def claims_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files from daily appends, and return monthly totals with file counts before and after."""
    table = VersionedTable(
        spark, make_unique_path(spark, "claim-deliveries"), YEAR_MONTH
    )
    append_deliveries(load_table(spark, data_dir, "claim_feed"), table)
    files_before = compact(table, target_bytes).select(
        *YEAR_MONTH, col("files").alias("files_before")
    )
    files_after = get_partition_file_stats(table).select(
        *YEAR_MONTH, col("files").alias("files_after")
    )
    monthly_stats = (
        table.read()
        .groupBy(*YEAR_MONTH)
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_id").alias("record_count"),
            sum_positive("avg_spending_hospital").alias("total_spending"),
        )
    )
    for file_counts in (files_before, files_after):
        monthly_stats = skew_safe_join(
            monthly_stats, file_counts, YEAR_MONTH, nulls_match=True
        )
    return monthly_stats
