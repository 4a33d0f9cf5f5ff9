"""Streaming claims jobs: extract ingestion into silver, feed deduplication and hourly feed statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from carestrata.functions.dates import delay_days, utc_hour_start
from carestrata.functions.text import is_missing
from carestrata.plans.bronze.claim_files import OTHER_COLUMNS
from carestrata.plans.silver.claims import (
    SPENDING_COLUMNS,
    deduplicate_records,
    standardize_claims,
)
from carestrata.session import preferred_settings
from carestrata.sinks.keyed import KeyedTable
from carestrata.sinks.tables import YEAR_MONTH, Layer, parallel_write_settings
from carestrata.sinks.versioned import VersionedTable
from carestrata.sources.bronze import list_delivery_dates
from carestrata.sources.csv_files import csv_records
from carestrata.sources.literals import create_empty_df
from carestrata.sources.tables import EXTRACT_COLUMNS, FEED_TEXT_COLUMNS, SCHEMAS
from carestrata.streaming.inputs import replay
from carestrata.streaming.runner import start

EXTRACT_RECORDS_TABLE = "extract_records"
FEED_RECORDS_TABLE = "feed_records"
FEED_AUDIT_TABLE = "feed_audit"

# The audit state has one row per hour regardless of feed size, and each state partition adds checkpoint files.
_AUDIT_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def ingest_claim_files(
    files: DataFrame, silver: Layer, interval: str | None = None
) -> StreamingQuery:
    """Append the cleaned records of each incoming CSV file exactly once. Invalid files yield no records."""
    records = csv_records(files.drop("file_path"), EXTRACT_COLUMNS, rest=OTHER_COLUMNS)
    writer = silver.stream_writer(
        EXTRACT_RECORDS_TABLE, standardize_claims(records), YEAR_MONTH
    )
    with parallel_write_settings(silver.spark, YEAR_MONTH):
        return start(writer, silver, EXTRACT_RECORDS_TABLE, interval)


def read_feed_records(silver: Layer) -> DataFrame:
    """Return the cleaned, deduplicated feed records as of the last completed batch."""
    table = VersionedTable(silver.spark, silver.path(FEED_RECORDS_TABLE))
    return (
        table.read()
        if table.exists
        else standardize_claims(create_empty_df(silver.spark, SCHEMAS["claim_feed"]))
    )


def deduplicate_feed(
    feed: DataFrame, silver: Layer, interval: str | None = None
) -> StreamingQuery:
    """Clean and append the first occurrence of each feed record.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would need unbounded state, and would shuffle
    all duplicates of a record to one task. Instead, each batch is anti-joined with the target table. A duplicate
    has the same delivery date as its original, so only the partitions for the batch's dates are scanned.
    """
    table = VersionedTable(silver.spark, silver.path(FEED_RECORDS_TABLE), ["drop_date"])

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        records = deduplicate_records(batch_df)
        if table.exists:
            existing_df = table.read(
                table.folders_of(
                    [(drop_date,) for drop_date in list_delivery_dates(batch_df)]
                )
            )
            records = records.join(existing_df, "record_id", "left_anti")
        table.append(standardize_claims(records), {"batch_id": batch_id})

    return start(
        feed.writeStream.foreachBatch(append_new_records),
        silver,
        FEED_RECORDS_TABLE,
        interval,
    )


def get_feed_audit_table(layer: Layer) -> KeyedTable:
    """Return the hourly statistics table. ``row_count`` only increases, so it also orders each hour's updates."""
    schema = "hour_start timestamp_ltz, row_count bigint, null_count bigint, null_keys bigint, late_rows bigint"
    return KeyedTable(
        layer.spark, layer.path(FEED_AUDIT_TABLE), schema, ["hour_start"], ["row_count"]
    )


def audit_feed(
    feed: DataFrame, layer: Layer, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of rows, missing values, null facility ids and late rows per UTC hour of arrival."""
    hourly_stats = feed.groupBy(utc_hour_start("received_at").alias("hour_start")).agg(
        count("*").alias("row_count"),
        F.sum(sum(is_missing(name).cast("int") for name in FEED_TEXT_COLUMNS)).alias(
            "null_count"
        ),
        count_if(col("facility_id").isNull()).alias("null_keys"),
        count_if(delay_days("received_at", "drop_date") > 0).alias("late_rows"),
    )
    audit_table = get_feed_audit_table(layer)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if audit_table.has_batch(batch_id):
            # The state store only commits if the batch is evaluated, so run it even though it was already written.
            batch_df.write.save(format="noop", mode="append")
        else:
            audit_table.upsert(batch_df, batch_id)

    with preferred_settings(layer.spark, _AUDIT_SETTINGS):
        return start(
            hourly_stats.writeStream.outputMode("update").foreachBatch(upsert_batch),
            layer,
            FEED_AUDIT_TABLE,
            interval,
        )


def stream_claim_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all claim files through the ingestion stream and return the silver records."""
    silver = Layer.scratch(spark, "silver")
    ingest_claim_files(
        replay(spark, data_dir, "claim_files"), silver
    ).awaitTermination()
    return silver.read(EXTRACT_RECORDS_TABLE).select(
        "file_id",
        "record_no",
        "facility_id",
        "facility_name",
        "claim_type",
        "period",
        "standardized_date",
        *SPENDING_COLUMNS,
        "ingestion_timestamp",
        *YEAR_MONTH,
    )


def stream_claims_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through the deduplication stream and return one cleaned row per record."""
    silver = Layer.scratch(spark, "silver")
    deduplicate_feed(replay(spark, data_dir, "claim_feed"), silver).awaitTermination()
    return read_feed_records(silver).select(
        "record_id",
        "claim_id",
        "facility_id",
        "patient_id",
        "standardized_date",
        *SPENDING_COLUMNS,
        "ingestion_timestamp",
    )


def stream_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through the audit stream and return the hourly statistics."""
    layer = Layer.scratch(spark, "audit")
    audit_feed(replay(spark, data_dir, "claim_feed"), layer).awaitTermination()
    return get_feed_audit_table(layer).read()
