"""Inpatient stays, readmission flags and facility readmission rates."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    timestamp_micros,
    unix_micros,
)

from carestrata.operators.timelines import aggregate_as_of
from carestrata.plans.silver.clinical import current_encounters
from carestrata.sources.bronze import landed_files
from carestrata.sources.fhir import ENCOUNTER_FIELDS, read_resources
from carestrata.workspace import materialize

INPATIENT_CLASS = "IMP"
READMISSION_WINDOW = timedelta(hours=720)


def inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Return inpatient encounters that have a patient id, a start time, and an end time at or after the start."""
    is_stay = (col("class_code") == INPATIENT_CLASS) & (
        col("ended_at") >= col("started_at")
    )
    stays = encounters.filter(is_stay & col("patient_id").isNotNull())
    return stays.select(
        "encounter_id", "patient_id", "facility_id", "started_at", "ended_at"
    )


def flag_readmissions(
    stays: DataFrame, window: timedelta = READMISSION_WINDOW
) -> DataFrame:
    """Add the patient's next admission after each discharge, and flag whether it falls within the window.

    A stay that begins at or before the end of another is a transfer or an overlap, not a readmission.
    """
    stays = materialize(stays, "stays")
    start = col("started_at")
    end_us = unix_micros("ended_at")
    admissions = stays.select(
        "patient_id", start.alias("at"), start.alias("next_admission_at")
    )
    with_next_admission = aggregate_as_of(
        stays,
        admissions,
        "patient_id",
        timestamp_micros(end_us + 1),
        {"next_admission_at": "min"},
        look_ahead=True,
    )
    in_window = unix_micros("next_admission_at") - end_us <= window // timedelta(
        microseconds=1
    )
    return with_next_admission.withColumn("readmitted", coalesce(in_window, lit(False)))


def readmission_rates(
    flagged_stays: DataFrame,
    observed_until: Column | datetime,
    window: timedelta = READMISSION_WINDOW,
    z: float = 2,
) -> DataFrame:
    """Compute readmission rates by discharging facility. ``stands_out`` flags those significantly above the overall rate.

    Stays whose window extends past ``observed_until`` are excluded because their follow-up is incomplete.
    ``lowest_plausible_rate`` is the lower bound of the Wilson score interval at ``z`` standard errors,
    so low-volume facilities aren't flagged by chance. ``flagged_stays`` is read twice.
    """
    stays = col("stay_count")
    readmissions = col("readmission_count")
    rate = col("readmission_rate")
    cutoff_us = unix_micros(lit(observed_until))
    has_full_follow_up = (
        unix_micros("ended_at") + window // timedelta(microseconds=1) <= cutoff_us
    )
    facility_counts = (
        flagged_stays.filter(col("facility_id").isNotNull() & has_full_follow_up)
        .groupBy("facility_id")
        .agg(
            count("*").alias("stay_count"),
            count_if("readmitted").alias("readmission_count"),
        )
    )
    lower_bound = (
        readmissions + z**2 / 2 - z * sqrt(readmissions * (1 - rate) + z**2 / 4)
    ) / (stays + z**2)
    overall_rate = facility_counts.agg(F.sum(readmissions) / F.sum(stays)).scalar()
    return (
        facility_counts.withColumn("readmission_rate", readmissions / stays)
        .withColumns(
            {"lowest_plausible_rate": lower_bound, "overall_rate": overall_rate}
        )
        .withColumn("stands_out", col("lowest_plausible_rate") > col("overall_rate"))
    )


def inpatient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inpatient stay, flagged if the patient was readmitted to any facility within 30 days."""
    resources = read_resources(
        landed_files(spark, data_dir, "patient_bundles"), *ENCOUNTER_FIELDS
    )
    return flag_readmissions(inpatient_stays(current_encounters(resources)))


def facility_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's 30-day readmission rate and flag those significantly above the overall rate."""
    last_received_at = (
        landed_files(spark, data_dir, "patient_bundles")
        .agg(F.max("received_at"))
        .scalar()
    )
    return readmission_rates(inpatient_readmissions(spark, data_dir), last_received_at)
