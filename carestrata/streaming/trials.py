"""Streaming job that maintains each trial's status history from trial documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from carestrata.functions.text import coalesce_unknown
from carestrata.operators.timelines import find_change_points
from carestrata.sinks.keyed import KeyedTable
from carestrata.sinks.tables import Layer
from carestrata.sources.fhir import DELIVERY_ORDER
from carestrata.sources.trials import read_studies
from carestrata.streaming.inputs import replay
from carestrata.streaming.runner import start
from carestrata.workspace import materialize, scratch_scope

STATUS_CHANGES_TABLE = "trial_status_changes"

_REPORTS_SCHEMA = "nct_id string, status string, received_at timestamp_ltz, file_id bigint, position int"
_CHANGES_SCHEMA = "nct_id string, change_no int, from_status string, to_status string, changed_at timestamp_ltz, batch_id bigint"


def extract_status_reports(documents: DataFrame) -> DataFrame:
    """Extract the status and delivery order columns of every study with a non-null id."""
    studies = read_studies(documents, ("nct_id", "status")).filter(
        col("nct_id").isNotNull()
    )
    return studies.select(
        "nct_id", coalesce_unknown("status").alias("status"), *DELIVERY_ORDER
    )


def detect_status_changes(reports: DataFrame) -> DataFrame:
    """Return each trial's initial status and subsequent status changes, numbered from 1."""
    return find_change_points(reports, "nct_id", DELIVERY_ORDER, ["status"]).select(
        "nct_id",
        "change_no",
        col("previous.status").alias("from_status"),
        col("status").alias("to_status"),
        "changed_at",
    )


def _get_changes_table(gold: Layer) -> KeyedTable:
    keys = ["nct_id", "change_no"]
    return KeyedTable(
        gold.spark,
        gold.path(STATUS_CHANGES_TABLE),
        _CHANGES_SCHEMA,
        keys,
        order=["batch_id"],
    )


def read_status_changes(gold: Layer) -> DataFrame:
    return _get_changes_table(gold).read().drop("batch_id")


def track_trial_statuses(
    documents: DataFrame, gold: Layer, interval: str | None = None
) -> StreamingQuery:
    """Store each micro-batch's status reports and recompute the history of the affected trials.

    All reports are retained because a late-arriving document can fall between two existing ones. Late data
    can add changes and renumber later ones but never reduces the change count, so upserting the new history
    overwrites every row of the old one.
    """
    report_keys = ["nct_id", *DELIVERY_ORDER]
    reports_path = gold.path(f"{STATUS_CHANGES_TABLE}_reports")
    reports_table = KeyedTable(
        gold.spark,
        reports_path,
        _REPORTS_SCHEMA,
        report_keys,
        order=["status"],
        lookup="nct_id",
    )
    changes_table = _get_changes_table(gold)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(gold.spark):
            new_reports = materialize(batch_df, "reports")
            reports_table.upsert(new_reports, batch_id)
            affected_reports = materialize(
                reports_table.read(new_reports.select("nct_id")), "reports"
            )
            changes_table.upsert(
                detect_status_changes(affected_reports).withColumn(
                    "batch_id", lit(batch_id)
                ),
                batch_id,
            )

    return start(
        extract_status_reports(documents).writeStream.foreachBatch(process_batch),
        gold,
        STATUS_CHANGES_TABLE,
        interval,
    )


def stream_trial_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trial documents as a stream and return every trial's status changes."""
    gold = Layer.scratch(spark, "gold")
    track_trial_statuses(
        replay(spark, data_dir, "trial_documents"), gold
    ).awaitTermination()
    return read_status_changes(gold)
