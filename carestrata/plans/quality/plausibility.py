"""Detect FHIR dates that parse successfully but are implausible.

Silver stores them unchanged, so the cohorts classify a future birth date as a child and the placeholder
1900-01-01 as a senior. This module lists such records so their senders can correct them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from carestrata.functions.cohorts import calendar_age
from carestrata.functions.dates import utc_date
from carestrata.operators.joins import skew_safe_join
from carestrata.plans.silver.clinical import current_encounters, materialize_resources
from carestrata.plans.silver.patients import latest_patients_with_id
from carestrata.sources.fhir import ENCOUNTER_FIELDS, PATIENT_FIELDS, patient_versions


def _find_rule_violations(
    df: DataFrame, resource_type: str, id_column: str, **rules: Column
) -> DataFrame:
    violations = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    key_columns = lit(resource_type).alias("resource_type"), col(id_column).alias(
        "resource_id"
    )
    return df.select(*key_columns, explode(violations).alias("finding"))


def implausible_dates(
    patients: DataFrame, encounters: DataFrame, max_age: int
) -> DataFrame:
    """Return one row per ``finding`` for each patient or encounter. Null dates never violate a rule."""
    birth_date = col("birth_date")
    ingested_at = col("ingestion_timestamp")
    started_at = col("started_at")
    patient_violations = _find_rule_violations(
        patients,
        "Patient",
        "patient_id",
        born_after_delivery=birth_date > utc_date(ingested_at),
        impossibly_old=calendar_age(birth_date, utc_date(ingested_at)) > max_age,
    )
    encounter_violations = _find_rule_violations(
        skew_safe_join(
            encounters,
            patients.select("patient_id", birth_date),
            ["patient_id"],
            "left",
        ),
        "Encounter",
        "encounter_id",
        ends_before_start=col("ended_at") < started_at,
        starts_before_birth=utc_date(started_at) < birth_date,
    )
    return patient_violations.unionByName(encounter_violations)


def fhir_implausible_dates(
    spark: SparkSession, data_dir: str, max_age: int = 120
) -> DataFrame:
    """Find future or implausibly old birth dates, and encounters that end before they start or start before birth."""
    resources = materialize_resources(
        spark, data_dir, Patient=PATIENT_FIELDS, Encounter=ENCOUNTER_FIELDS
    )
    patients = latest_patients_with_id(patient_versions(resources))
    return implausible_dates(patients, current_encounters(resources), max_age)
