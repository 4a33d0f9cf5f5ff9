"""Persistent audit log of ingestion statistics per source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from carestrata.plans.bronze.validation import ingestion_validation_run
from carestrata.sinks.versioned import VersionedTable
from carestrata.sources.tables import load_table
from carestrata.workspace import materialize_with_metric, make_unique_path

AUDIT_LOG_SCHEMA = "source_name string, run_date date, row_count bigint, null_count bigint, logged_at string"

# Run timestamp logged by the queries, fixed so that their results are reproducible.
EXAMPLE_RUN_TIME = datetime(2026, 4, 5)

_STATISTICS_COLUMNS = ["source_name", "run_date", "row_count", "null_count"]
_RUN_ENTRY_KEY = ["source_name", "run_date", "run_id"]


def _read_stored_entries(audit_log: VersionedTable) -> DataFrame:
    entries = audit_log.read_or_empty(AUDIT_LOG_SCHEMA)
    return (
        entries
        if "run_id" in entries.columns
        else entries.withColumn("run_id", lit(None).cast("string"))
    )


def read_audit_log(audit_log: VersionedTable) -> DataFrame:
    """Return the audit log entries, or an empty DataFrame if the log doesn't exist yet."""
    return _read_stored_entries(audit_log).drop("run_id")


def seed_audit_log(audit_log: VersionedTable, history: DataFrame) -> None:
    """Initialize the log from historical entries if it doesn't exist. Missing columns are filled with nulls."""
    if not audit_log.exists:
        audit_log.append(
            _read_stored_entries(audit_log).unionByName(
                history, allowMissingColumns=True
            )
        )


def append_statistics(
    audit_log: VersionedTable,
    validation_results: DataFrame,
    run_time: datetime,
    run_id: str | None = None,
) -> int:
    """Append statistics for sources with status ``passed`` or ``empty``, and return the number of entries added.

    Each entry stores its run ID, which defaults to the run time. Appends are idempotent per source, date and run ID,
    even if a retry produces different counts; other runs add their own entries. The append is atomic.
    """
    logged_at = when(
        col("status") == "passed", run_time.strftime("%Y-%m-%dT%H:%M:%S")
    ).alias("logged_at")
    stats = validation_results.filter(col("status").isin("passed", "empty"))
    entries = stats.select(
        *_STATISTICS_COLUMNS,
        logged_at,
        lit(run_id or run_time.isoformat()).alias("run_id")
    )
    if audit_log.exists and "run_id" not in audit_log.schema.names:
        audit_log.overwrite(_read_stored_entries(audit_log))
    new_entries = entries.join(
        _read_stored_entries(audit_log), _RUN_ENTRY_KEY, "left_anti"
    )
    new_entries, count = materialize_with_metric(
        new_entries.select(entries.columns), "audit-entries", F.count("*")
    )
    if count:
        audit_log.append(new_entries)
    return count


def audit_log_append(
    spark: SparkSession, data_dir: str, run_time: datetime = EXAMPLE_RUN_TIME
) -> DataFrame:
    """Seed an audit log from its history, append statistics for all delivery dates, and return the log."""
    audit_log = VersionedTable(spark, make_unique_path(spark, "audit_log"))
    seed_audit_log(audit_log, load_table(spark, data_dir, "audit_history"))
    append_statistics(audit_log, ingestion_validation_run(spark, data_dir), run_time)
    return read_audit_log(audit_log)
