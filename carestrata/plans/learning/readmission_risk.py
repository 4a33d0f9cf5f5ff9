"""Predict 30-day readmission risk from features available at discharge."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p, unix_seconds, when

from carestrata.functions.cohorts import calendar_age
from carestrata.functions.dates import SECONDS_PER_DAY, utc_date
from carestrata.operators.columns import union_by_name
from carestrata.operators.joins import skew_safe_join
from carestrata.operators.timelines import aggregate_as_of
from carestrata.plans.gold.readmissions import (
    INPATIENT_CLASS,
    inpatient_stays,
    flag_readmissions,
)
from carestrata.plans.learning.classifier import (
    holdout_quality,
    report_metrics,
    train_and_score,
)
from carestrata.plans.silver.clinical import (
    current_conditions,
    current_encounters,
    materialize_resources,
)
from carestrata.plans.silver.patients import latest_patients_with_id
from carestrata.sources.fhir import (
    CONDITION_FIELDS,
    ENCOUNTER_FIELDS,
    PATIENT_FIELDS,
    patient_versions,
)
from carestrata.workspace import make_unique_path

HISTORY_COUNT_COLUMNS = ("admissions", "other_visits", "conditions")
FEATURES = (
    "relative_age",
    "log_days",
    *(f"log_{column}" for column in HISTORY_COUNT_COLUMNS),
)

HOLDOUT_FROM = datetime(2025, 1, 1, tzinfo=timezone.utc)
# Stays ending on or after this date lack a full 30 days of follow-up data, so their labels are unknown.
CENSORED_FROM = datetime(2026, 1, 29, tzinfo=timezone.utc)

# Age is centred on the typical age, so a missing age is treated as the typical age.
_TYPICAL_AGE = 55
_AGE_SPREAD = 20
_GREATEST_AGE = 110


def medical_history(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """Build each patient's event history, timestamping visits at their end and conditions at their first onset."""
    is_admission = col("class_code").eqNullSafe(INPATIENT_CLASS)
    visits = encounters.select(
        "patient_id",
        greatest("started_at", "ended_at").alias("at"),
        is_admission.cast("int").alias("admissions"),
        (~is_admission).cast("int").alias("other_visits"),
    )
    onsets = conditions.groupBy("patient_id", "condition_name").agg(
        F.min("onset_at").alias("at")
    )
    return union_by_name(
        [visits, onsets.select("patient_id", "at", lit(1).alias("conditions"))]
    )


def readmission_examples(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    holdout_from: datetime,
    unobserved_from: datetime,
) -> DataFrame:
    """Build the role, label and features for each inpatient stay. Features are as of discharge to avoid leakage."""
    ended_at = col("ended_at")
    stays = flag_readmissions(inpatient_stays(encounters))
    history = medical_history(encounters, conditions)
    enriched = aggregate_as_of(
        stays,
        history,
        "patient_id",
        ended_at,
        dict.fromkeys(HISTORY_COUNT_COLUMNS, "sum"),
    )
    age = calendar_age("birth_date", utc_date(ended_at))
    role = (
        when(ended_at < holdout_from, "train")
        .when(ended_at < unobserved_from, "holdout")
        .otherwise("score")
    )
    return skew_safe_join(
        enriched, patients.select("patient_id", "birth_date"), ["patient_id"], "left"
    ).select(
        "encounter_id",
        role.alias("role"),
        when(role != "score", col("readmitted").cast("int")).alias("label"),
        when(age.between(0, _GREATEST_AGE), (age - _TYPICAL_AGE) / _AGE_SPREAD).alias(
            "relative_age"
        ),
        log1p(
            (unix_seconds(ended_at) - unix_seconds("started_at")) / SECONDS_PER_DAY
        ).alias("log_days"),
        *(log1p(column).alias(f"log_{column}") for column in HISTORY_COUNT_COLUMNS),
    )


def predict_readmissions(examples: DataFrame, model_dir: str) -> DataFrame:
    """Predict each stay's readmission probability, saving the model and its holdout metrics to ``model_dir``."""
    scored = train_and_score(examples, FEATURES, model_dir)
    report_metrics(examples.sparkSession, model_dir, holdout_quality(scored))
    return scored.select("encounter_id", "role", "label", "probability")


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    holdout_from: datetime = HOLDOUT_FROM,
    unobserved_from: datetime = CENSORED_FROM,
) -> DataFrame:
    """Train a readmission model on stays ending before the holdout period (2025 by default), and score every stay."""
    resources = materialize_resources(
        spark,
        data_dir,
        Patient=PATIENT_FIELDS,
        Encounter=ENCOUNTER_FIELDS,
        Condition=CONDITION_FIELDS,
    )
    patients = latest_patients_with_id(patient_versions(resources))
    encounters = current_encounters(resources)
    conditions = current_conditions(resources)
    examples = readmission_examples(
        patients, encounters, conditions, holdout_from, unobserved_from
    )
    return predict_readmissions(
        examples, model_dir or make_unique_path(spark, "readmission-risk")
    )
