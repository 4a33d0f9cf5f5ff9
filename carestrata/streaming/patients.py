"""Streaming jobs that maintain current patients and cohort counts from FHIR bundles."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from carestrata.functions.cohorts import REPORT_DATE, age_group, calendar_age
from carestrata.functions.measures import coalesce_zero
from carestrata.operators.columns import union_by_name
from carestrata.plans.gold.cohorts import COHORT_COLUMNS, assign_cohorts
from carestrata.plans.silver.patients import (
    PATIENT_ATTRIBUTE_COLUMNS,
    read_patient_versions,
)
from carestrata.sinks.keyed import KeyedTable
from carestrata.sinks.tables import Layer
from carestrata.sinks.versioned import VersionedTable
from carestrata.sources.fhir import DELIVERY_ORDER
from carestrata.streaming.inputs import replay
from carestrata.streaming.runner import start
from carestrata.workspace import cached, materialize

CURRENT_PATIENTS_TABLE = "current_patients"
COHORT_COUNTS_TABLE = "cohort_counts"

_PATIENT_SCHEMA = (
    "patient_id string, birth_date date, gender string, last_name string, first_name string, "
    "received_at timestamp_ltz, file_id bigint, position int"
)


def get_patients_table(layer: Layer, name: str = CURRENT_PATIENTS_TABLE) -> KeyedTable:
    """Return the table of latest patient records, which stores delivery order to reject stale updates."""
    return KeyedTable(
        layer.spark,
        layer.path(name),
        _PATIENT_SCHEMA,
        ["patient_id"],
        DELIVERY_ORDER,
        "patient_id",
    )


def read_current_patients(silver: Layer) -> DataFrame:
    """Return one row per patient id, as of the last completed micro-batch."""
    patients = get_patients_table(silver).read()
    return patients.select(
        "patient_id",
        *PATIENT_ATTRIBUTE_COLUMNS,
        col("received_at").alias("ingestion_timestamp"),
    )


def upsert_patient_stream(
    bundles: DataFrame, silver: Layer, interval: str | None = None
) -> StreamingQuery:
    """Upsert the Patient resources in each micro-batch of bundles into the current patients table."""
    writer = read_patient_versions(bundles).writeStream.foreachBatch(
        get_patients_table(silver).upsert
    )
    return start(writer, silver, CURRENT_PATIENTS_TABLE, interval)


def get_cohort_members_table(gold: Layer) -> KeyedTable:
    """Return the table of patients included in the cohort counts."""
    return get_patients_table(gold, f"{COHORT_COUNTS_TABLE}_members")


def read_cohort_counts(gold: Layer) -> DataFrame:
    counts_table = VersionedTable(gold.spark, gold.path(COHORT_COUNTS_TABLE))
    return counts_table.read_or_empty(
        "age_group string, gender string, patient_count bigint"
    )


def count_cohort_stream(
    bundles: DataFrame,
    gold: Layer,
    interval: str | None = None,
    as_of: date | None = None,
) -> StreamingQuery:
    """Incrementally maintain patient counts by age group and gender, reassigning patients on corrections.

    Each micro-batch subtracts its patients from their previous cohorts and adds them to their current ones;
    other patients are not recounted. Counts are committed before the members table, because a batch that is
    retried after an interruption must still see the previous patient records. Ages are computed as of the
    current UTC date unless ``as_of`` is given. If the year has changed at startup or between batches, all
    counts are recomputed, since every patient's age has changed.
    """
    members_table = get_cohort_members_table(gold)
    counts_table = VersionedTable(gold.spark, gold.path(COHORT_COUNTS_TABLE))

    def get_report_date() -> date:
        return as_of or datetime.now(timezone.utc).date()

    def to_deltas(patients: DataFrame, sign: int, report_date: date) -> DataFrame:
        return assign_cohorts(patients, report_date).select(
            *COHORT_COLUMNS, lit(sign).alias("patient_count")
        )

    def write_counts(deltas: DataFrame, **progress: int) -> None:
        totals = deltas.groupBy(*COHORT_COLUMNS).agg(
            F.sum("patient_count").alias("patient_count")
        )
        counts_table.remove_own_replaced()
        counts_table.overwrite(totals.filter(col("patient_count") > 0), progress)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_date = get_report_date()
        is_same_year = counts_table.version.progress.get("year") == report_date.year
        with cached(batch_df.select(members_table.columns)) as updates:
            if not (counts_table.has_batch(batch_id) and is_same_year):
                before = members_table.read(updates.select("patient_id"))
                after = members_table.latest_of(updates.unionByName(before))
                base_counts = (
                    counts_table.read()
                    if is_same_year
                    else to_deltas(members_table.read(), 1, report_date)
                )
                deltas = base_counts.union(to_deltas(after, 1, report_date)).union(
                    to_deltas(before, -1, report_date)
                )
                write_counts(deltas, batch_id=batch_id, year=report_date.year)
            members_table.upsert(updates, batch_id)

    # Skip the startup recount if a batch was interrupted between its two commits: its retry does the full recount.
    progress = counts_table.version.progress
    if (
        counts_table.exists
        and progress["year"] != get_report_date().year
        and members_table.has_batch(progress["batch_id"])
    ):
        write_counts(
            to_deltas(members_table.read(), 1, get_report_date()),
            year=get_report_date().year,
        )

    patients_with_id = read_patient_versions(bundles).filter(
        col("patient_id").isNotNull()
    )
    return start(
        patients_with_id.writeStream.foreachBatch(process_batch),
        gold,
        COHORT_COUNTS_TABLE,
        interval,
    )


def roll_cohorts_forward(
    bundles: DataFrame, gold: Layer, as_of: date | None = None
) -> DataFrame:
    """Run the cohort job on pending input and attribute count changes to new patients, ageing or corrections."""

    def read_snapshot(count_column: str) -> tuple[DataFrame, DataFrame]:
        year = VersionedTable(
            gold.spark, gold.path(COHORT_COUNTS_TABLE)
        ).version.progress.get("year", date.min.year)
        cohort = struct(
            age_group(calendar_age("birth_date", date(year, 1, 1))).alias("age_group"),
            "gender",
        )
        members = (
            get_cohort_members_table(gold)
            .read()
            .select("patient_id", cohort, struct("birth_date", "gender"))
        )
        return (
            read_cohort_counts(gold).withColumnRenamed("patient_count", count_column),
            members,
        )

    opening_counts, before = (
        materialize(df, "opening") for df in read_snapshot("opening_count")
    )
    count_cohort_stream(bundles, gold, as_of=as_of).awaitTermination()
    closing_counts, after = read_snapshot("closing_count")

    joined = after.toDF("id", "cohort", "record").join(
        before.toDF("id", "old_cohort", "old_record"), "id", "left"
    )
    is_new = col("old_cohort").isNull()
    is_unchanged = col("record") == col("old_record")
    cohort_changes = joined.filter(~col("cohort").eqNullSafe(col("old_cohort")))
    reason_counts = [count_if(is_new), count_if(is_unchanged), count_if(~is_unchanged)]
    inflows = (
        cohort_changes.groupBy("cohort")
        .agg(*reason_counts)
        .toDF("cohort", "new_patients", "aged_in", "corrected_in")
    )
    outflows = (
        cohort_changes.filter(~is_new).groupBy("old_cohort").agg(*reason_counts[1:])
    )
    movements = union_by_name(
        [inflows, outflows.toDF("cohort", "aged_out", "corrected_out")]
    )
    count_columns = (
        "opening_count",
        "new_patients",
        "aged_in",
        "aged_out",
        "corrected_in",
        "corrected_out",
        "closing_count",
    )
    combined = union_by_name(
        [opening_counts, movements.select("cohort.*", "*"), closing_counts]
    )
    return combined.groupBy(*COHORT_COLUMNS).agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in count_columns)
    )


def stream_patients_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bundles through the upsert stream and return the current patients."""
    silver = Layer.scratch(spark, "silver")
    upsert_patient_stream(
        replay(spark, data_dir, "patient_bundles"), silver
    ).awaitTermination()
    return read_current_patients(silver)


def stream_cohort_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Replay all bundles through the cohort stream and return patient counts by age group and gender."""
    gold = Layer.scratch(spark, "gold")
    count_cohort_stream(
        replay(spark, data_dir, "patient_bundles"), gold, as_of=as_of
    ).awaitTermination()
    return read_cohort_counts(gold)
