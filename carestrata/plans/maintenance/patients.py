"""Patient change tracking: upserts into the stored table, diffs between loads, and SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when

from carestrata.functions.dates import utc_date
from carestrata.operators.dedup import latest_per_key
from carestrata.operators.timelines import find_change_points
from carestrata.plans.silver.patients import (
    PATIENT_ATTRIBUTE_COLUMNS,
    read_patient_versions,
    load_patients,
)
from carestrata.sinks.tables import Layer
from carestrata.sinks.versioned import VersionedTable
from carestrata.sources.bronze import landed_files
from carestrata.sources.literals import create_literal_df
from carestrata.sources.tables import load_table
from carestrata.workspace import make_unique_path

HISTORY_TABLE = "patient_history"


def _drop_null_patient_ids(patients: DataFrame) -> DataFrame:
    return patients.filter(col("patient_id").isNotNull())


def merge_patients(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two DataFrames that are each unique on ``patient_id``, recording the ``action`` taken per row.

    All columns come from the newer row; on a timestamp tie, the incoming row takes precedence.
    """
    version = struct(*PATIENT_ATTRIBUTE_COLUMNS, "ingestion_timestamp")
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(new["ingestion_timestamp"] >= old["ingestion_timestamp"], "updated")
        .otherwise("stale")
    )
    return (
        stored.select("patient_id", version.alias("old"))
        .join(incoming.select("patient_id", version.alias("new")), "patient_id", "full")
        .withColumn("action", action)
        .withColumn(
            "kept", when(col("action").isin("inserted", "updated"), new).otherwise(old)
        )
        .select("patient_id", "kept.*", "action")
    )


def upsert_patients(table: VersionedTable, incoming: DataFrame) -> None:
    """Upsert patients into a stored table. Readers see the previous version until the merge commits."""
    stored = table.read() if table.exists else incoming.filter(lit(False))
    table.overwrite(merge_patients(stored, incoming))


def diff_loads(stored: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes of each load, where a load is all rows ingested on one UTC date.

    A self-join compares each load's snapshot with the next one. The load calendar has at most one row
    per day, so it is collected to the driver and broadcast.
    """
    loads = stored.withColumn("load_date", utc_date("ingestion_timestamp"))
    dates = sorted(
        row.load_date for row in loads.select("load_date").distinct().collect()
    )
    calendar = create_literal_df(
        stored.sparkSession,
        zip(dates, dates[1:]),
        "load_date date, next_load_date date",
    )

    key_columns = ["load_date", "patient_id"]
    snapshots = latest_per_key(
        _drop_null_patient_ids(loads), key_columns, ["ingestion_timestamp"]
    )
    attributes = struct(*PATIENT_ATTRIBUTE_COLUMNS)
    current = snapshots.select(*key_columns, attributes.alias("new"))
    previous = snapshots.join(broadcast(calendar), "load_date").select(
        col("next_load_date").alias("load_date"), "patient_id", attributes.alias("old")
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        current.join(previous, key_columns, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *key_columns, change_type.alias("change"), coalesce(new, old).alias("shown")
        )
        .select(*key_columns, "change", "shown.*")
    )


def build_scd2_history(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 patient history, collapsing consecutive versions with identical attributes.

    Each row is valid from the time it was first received until the next change.
    """
    deduped = latest_per_key(
        _drop_null_patient_ids(versions),
        ["patient_id", "received_at"],
        ["file_id", "position"],
    )
    return find_change_points(
        deduped, "patient_id", ["received_at"], PATIENT_ATTRIBUTE_COLUMNS
    ).select(
        "patient_id",
        col("change_no").alias("version_no"),
        *PATIENT_ATTRIBUTE_COLUMNS,
        col("changed_at").alias("valid_from"),
        col("next_change_at").alias("valid_to"),
    )


def patients_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly delivered patients into the stored patients and return each row with its merge action."""
    table = VersionedTable(spark, make_unique_path(spark, "patients"))
    stored = _drop_null_patient_ids(load_table(spark, data_dir, "stored_patients"))
    table.overwrite(latest_per_key(stored, ["patient_id"], ["ingestion_timestamp"]))
    upsert_patients(table, load_patients(spark, data_dir))
    return table.read()


def patients_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level changes made by each full overwrite of the patients table."""
    return diff_loads(load_table(spark, data_dir, "stored_patients"))


def patients_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the history table: every version of each patient with its validity interval."""
    history = build_scd2_history(
        read_patient_versions(landed_files(spark, data_dir, "patient_bundles"))
    )
    return Layer.scratch(spark, "silver").publish(HISTORY_TABLE, history)
