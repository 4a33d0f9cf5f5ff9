"""A wide table with one row per patient and no nulls, for reports and models that must retain every patient."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from carestrata.functions.cohorts import REPORT_DATE, calendar_age
from carestrata.functions.measures import coalesce_zero
from carestrata.functions.text import coalesce_sentinel, coalesce_unknown
from carestrata.plans.gold.readmissions import INPATIENT_CLASS
from carestrata.plans.silver.claims import claims_current
from carestrata.plans.silver.clinical import (
    current_encounters,
    latest_results,
    materialize_resources,
)
from carestrata.plans.silver.patients import latest_patients_with_id
from carestrata.sinks.tables import Layer
from carestrata.sources.fhir import (
    ENCOUNTER_FIELDS,
    OBSERVATION_FIELDS,
    PATIENT_FIELDS,
    patient_versions,
)

SUMMARY_TABLE = "patient_summary"
SUMMARY_MEASUREMENTS = ("hba1c", "bmi")


def summarize_patients(
    patients: DataFrame,
    claims: DataFrame,
    encounters: DataFrame,
    results: DataFrame,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Summarize each patient's claims, encounters and latest results. Missing counts are 0, missing values -1.0.

    Each input is pre-aggregated to one row per patient, so the joins are one-to-one and share the same
    partitioning.
    """
    claim_stats = claims.groupBy("patient_id").agg(
        count("*").alias("claim_count"),
        count_distinct("facility_id").alias("facility_count"),
        avg("avg_spending_hospital").alias("mean_spending"),
    )
    encounter_stats = encounters.groupBy("patient_id").agg(
        count("*").alias("encounter_count"),
        count_if(col("class_code") == INPATIENT_CLASS).alias("inpatient_count"),
    )
    measurements = (
        results.filter(col("code").isin(*SUMMARY_MEASUREMENTS))
        .groupBy("patient_id")
        .agg(
            *(
                F.max(when(col("code") == code, col("value"))).alias(code)
                for code in SUMMARY_MEASUREMENTS
            )
        )
    )
    joined = patients
    for patient_stats in (claim_stats, encounter_stats, measurements):
        joined = joined.join(patient_stats, "patient_id", "left")
    return joined.select(
        "patient_id",
        coalesce_unknown("gender").alias("gender"),
        coalesce_sentinel(calendar_age("birth_date", as_of)).alias("age"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("claim_count", "facility_count")
        ),
        coalesce_sentinel("mean_spending").alias("mean_spending"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("encounter_count", "inpatient_count")
        ),
        *(
            coalesce_sentinel(code).alias(f"latest_{code}")
            for code in SUMMARY_MEASUREMENTS
        ),
    )


def patient_summary_table(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write and return the summary table of each patient's age, claims, encounters and latest measurements."""
    resources = materialize_resources(
        spark,
        data_dir,
        Patient=PATIENT_FIELDS,
        Encounter=ENCOUNTER_FIELDS,
        Observation=OBSERVATION_FIELDS,
    )
    summary = summarize_patients(
        latest_patients_with_id(patient_versions(resources)),
        claims_current(spark, data_dir),
        current_encounters(resources),
        latest_results(resources),
        as_of,
    )
    return Layer.scratch(spark, "gold").publish(SUMMARY_TABLE, summary)
