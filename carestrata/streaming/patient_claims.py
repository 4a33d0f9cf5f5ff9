"""The patient-claims table, kept current while both claims and patients stream in.

A stream-stream join can only append, but here a restatement must replace or withdraw a row, and a
corrected patient must change all of theirs. So each batch joins its own claims, and the stored claims of
its own patients, with the current patients, and upserts the outcome.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from carestrata.operators.columns import union_by_name
from carestrata.operators.joins import skew_safe_join
from carestrata.plans.silver.claims import is_reportable, standardize_claims
from carestrata.plans.silver.patients import read_patient_versions
from carestrata.sinks.keyed import KeyedTable
from carestrata.sinks.tables import Layer
from carestrata.streaming.inputs import replay
from carestrata.streaming.patients import get_patients_table
from carestrata.streaming.runner import start
from carestrata.workspace import cached

LIVE_VIEW_TABLE = "live_patient_claims"

_ID_COLUMNS = ("claim_id", "record_id", "patient_id")
_PATIENT_VALUE_COLUMNS = ("last_name", "gender", "birth_date")
_CLAIM_VALUE_COLUMNS = ("facility_id", "service_date", "avg_spending_hospital")
_CLAIM_VERSION_COLUMNS = (*_ID_COLUMNS, *_CLAIM_VALUE_COLUMNS, "ingestion_timestamp")
_VIEW_SCHEMA = (
    "claim_id bigint, record_id bigint, patient_id string, last_name string, gender string, birth_date date, "
    "facility_id string, service_date date, avg_spending_hospital double, ingestion_timestamp timestamp_ltz, "
    "has_patient boolean, batch_id bigint"
)


def _get_view_table(gold: Layer) -> KeyedTable:
    """Return the table of each claim's latest joined version, including withdrawn and unmatched claims."""
    order_by = ["ingestion_timestamp", "record_id", "batch_id"]
    return KeyedTable(
        gold.spark,
        gold.path(LIVE_VIEW_TABLE),
        _VIEW_SCHEMA,
        ["claim_id"],
        order_by,
        lookup="patient_id",
    )


def read_live_view(gold: Layer) -> DataFrame:
    """Return the current reportable claims that have a matching patient, as of the last completed batch."""
    reportable_df = (
        _get_view_table(gold).read().filter(is_reportable() & col("has_patient"))
    )
    return reportable_df.select(
        *_ID_COLUMNS, *_PATIENT_VALUE_COLUMNS, *_CLAIM_VALUE_COLUMNS
    )


def maintain_live_view(
    feed: DataFrame, bundles: DataFrame, gold: Layer, interval: str | None = None
) -> StreamingQuery:
    """Apply both streams, in whatever order they deliver, to the stored patient-claims table."""
    view_table = _get_view_table(gold)
    patients_table = get_patients_table(gold, f"{LIVE_VIEW_TABLE}_patients")
    is_claim = col("claim_id").isNotNull()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_claims = batch_df.filter(is_claim)
            new_patients = batch_df.filter(~is_claim)
            patients_table.upsert(new_patients, batch_id)
            # Superseded claim versions may be rejoined here, but newer versions still take precedence in the upsert.
            affected_df = view_table.versions(new_patients.select("patient_id"))
            claims = new_claims.select(*_CLAIM_VERSION_COLUMNS).union(
                affected_df.select(*_CLAIM_VERSION_COLUMNS)
            )
            patients = patients_table.read(batch_df.select("patient_id")).withColumn(
                "has_patient", lit(True)
            )
            joined_df = skew_safe_join(claims, patients, ["patient_id"], "left")
            view_table.upsert(joined_df.withColumn("batch_id", lit(batch_id)), batch_id)

    updates = union_by_name(
        [
            standardize_claims(feed.filter(is_claim))
            .withColumnRenamed("standardized_date", "service_date")
            .select(*_CLAIM_VERSION_COLUMNS),
            read_patient_versions(bundles)
            .filter(col("patient_id").isNotNull())
            .select(*patients_table.columns),
        ]
    )
    return start(
        updates.writeStream.foreachBatch(upsert_batch), gold, LIVE_VIEW_TABLE, interval
    )


def stream_patient_claims_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and the bundles as two streams and return each current claim joined with its patient."""
    gold = Layer.scratch(spark, "gold")
    feed = replay(spark, data_dir, "claim_feed")
    bundles = replay(spark, data_dir, "patient_bundles")
    maintain_live_view(feed, bundles, gold).awaitTermination()
    return read_live_view(gold)
