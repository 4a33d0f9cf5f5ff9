"""Upsert the claim feed, one week at a time, into a table with one row per claim.

Each merge adds a load with one folder per month. Existing folders are rewritten only if they contain a
restated claim, which is removed from them; other loads are untouched, even within the same month.
Restated claims are matched by id alone; if those ids can be broadcast, the other stored rows aren't shuffled.
Each week is checkpointed with its row count in the same commit that publishes its rows, so a restart resumes
from the first unfinished week and a week that has since grown is merged again. Each claim stores its
version count per week, which makes the merge idempotent.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    create_map,
    greatest,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    struct,
    trunc,
)

from carestrata.operators.joins import KeyFilter
from carestrata.plans.silver.claims import deduplicate_records, standardize_claims
from carestrata.sinks.tables import (
    YEAR_MONTH,
    repartition_for_write,
    frequent_rewrite_settings,
)
from carestrata.sinks.versioned import VersionedTable
from carestrata.sources.tables import load_table
from carestrata.workspace import materialize, make_unique_path, scratch_scope

# Number of weeks prepared per scan of the feed. This also bounds the work lost if a run is interrupted.
WEEKS_PER_SCAN = 8

# Fields of a claim version struct. The first two define the sort order, so the greatest struct is the latest.
_CLAIM_VERSION_COLUMNS = (
    "ingestion_timestamp",
    "record_id",
    "facility_id",
    "patient_id",
    "standardized_date",
    "avg_spending_hospital",
    *YEAR_MONTH,
)


def _with_week(feed: DataFrame) -> DataFrame:
    return feed.filter(col("claim_id").isNotNull()).withColumn(
        "week", trunc("drop_date", "week")
    )


def weekly_batches(feed: DataFrame, weeks: Collection[date]) -> DataFrame:
    """Return the ``latest`` version and version count (``statements``) per claim and ``week`` (keyed by its Monday)."""
    days = [monday + timedelta(days=offset) for monday in weeks for offset in range(7)]
    records = _with_week(feed.filter(col("drop_date").isin(days)))
    key_cols = ["week", "claim_id"]
    latest = (
        standardize_claims(records)
        .groupBy(key_cols)
        .agg(F.max(struct(*_CLAIM_VERSION_COLUMNS)).alias("latest"))
    )
    # Duplicates can't change which version is the latest, so only the ids being counted are deduplicated.
    counts = (
        deduplicate_records(records.select(*key_cols, "record_id"))
        .groupBy(key_cols)
        .agg(F.count("*").alias("statements"))
    )
    return latest.join(counts.filter(col("statements") > 1), key_cols, "left").fillna(
        {"statements": 1}
    )


def merge_batch(
    table: VersionedTable, batch: DataFrame, progress: dict | None = None
) -> None:
    """Merge one week of :func:`weekly_batches` into a table partitioned by year and month."""
    incoming = batch.select(
        "claim_id",
        "latest",
        create_map("week", "statements").alias("statements_by_week"),
    )
    version_count = aggregate(
        map_values("statements_by_week"), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    columns = [
        "claim_id",
        "latest.*",
        "statements_by_week",
        version_count.alias("version_count"),
    ]
    if not table.version.folders:
        table.append(incoming.select(columns), progress)
        return
    with scratch_scope(table.spark):
        claim_folders = table.read().select(
            "claim_id", table.folder_of_row().alias("folder")
        )
        restated_keys = KeyFilter(
            materialize(
                claim_folders.select("claim_id").join(batch, "claim_id", "left_semi"),
                "restated",
            )
        )
        # Collects at most one row per current folder to the driver.
        affected_folders = [
            row.folder
            for row in restated_keys.listed(claim_folders)
            .select("folder")
            .distinct()
            .collect()
        ]
        stored = table.read(affected_folders)
        updated = _merge_claim_versions(
            restated_keys.listed(stored), restated_keys.listed(incoming)
        )
        upserts = restated_keys.unlisted(incoming).unionByName(updated).select(columns)
        if not restated_keys.shuffles:
            upserts = repartition_for_write(upserts, table.partition_by)
        merged = upserts.unionByName(restated_keys.unlisted(stored))
        # Split rewritten claims by their last week, or one restatement would permanently mix old loads with the newest.
        last_week = array_max(map_keys("statements_by_week"))
        table.replace(
            affected_folders,
            merged,
            progress,
            apart_by=last_week,
            cluster=restated_keys.shuffles,
        )


def _merge_claim_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """For each claim present in both inputs, keep the later version and merge the weekly version counts."""
    existing = stored.select(
        "claim_id",
        struct(*_CLAIM_VERSION_COLUMNS).alias("kept"),
        col("statements_by_week").alias("earlier"),
    )
    incoming_counts = col("statements_by_week")
    other_week_counts = map_filter(
        "earlier", lambda week, _: ~map_contains_key(incoming_counts, week)
    )
    return incoming.join(existing, "claim_id").select(
        "claim_id",
        greatest("kept", "latest").alias("latest"),
        map_concat(other_week_counts, incoming_counts).alias("statements_by_week"),
    )


def merge_feed(feed: DataFrame, table: VersionedTable) -> list[date]:
    """Merge the weeks that aren't fully applied yet, oldest first, and return them."""
    # Collects one row per calendar week to the driver.
    row_counts = dict(_with_week(feed).groupBy("week").count().collect())
    pending_weeks = sorted(
        week
        for week, count in row_counts.items()
        if table.version.progress.get(str(week)) != count
    )
    for start in range(0, len(pending_weeks), WEEKS_PER_SCAN):
        weeks = pending_weeks[start : start + WEEKS_PER_SCAN]
        with scratch_scope(table.spark), frequent_rewrite_settings(table.spark):
            batches = materialize(
                weekly_batches(feed, weeks), "weekly-batches", partition_by=["week"]
            )
            for week in weeks:
                merge_batch(
                    table,
                    batches.filter(col("week") == week),
                    {str(week): row_counts[week]},
                )
    if not table.exists:
        merge_batch(table, weekly_batches(feed, []))
    return pending_weeks


def claims_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all weekly deliveries, including restatements and late-arriving rows, and return the claims table."""
    table = VersionedTable(spark, make_unique_path(spark, "claims"), YEAR_MONTH)
    merge_feed(load_table(spark, data_dir, "claim_feed"), table)
    return table.read().select(
        "claim_id",
        "record_id",
        "facility_id",
        "patient_id",
        "standardized_date",
        "avg_spending_hospital",
        "ingestion_timestamp",
        *YEAR_MONTH,
        "version_count",
    )
