"""Spending and condition prevalence by cohort (age group and gender)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from carestrata.functions.cohorts import REPORT_DATE, age_group, calendar_age
from carestrata.functions.measures import coalesce_zero
from carestrata.operators.joins import skew_safe_join
from carestrata.plans.silver.claims import claims_current
from carestrata.plans.silver.clinical import current_conditions, materialize_resources
from carestrata.plans.silver.patients import latest_patients_with_id, load_patients
from carestrata.sources.fhir import CONDITION_FIELDS, PATIENT_FIELDS, patient_versions

COHORT_COLUMNS = ("age_group", "gender")


def assign_cohorts(patients: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Return each patient's ``patient_id``, ``age_group`` and ``gender``."""
    return patients.select(
        "patient_id",
        age_group(calendar_age("birth_date", as_of)).alias("age_group"),
        "gender",
    )


def join_conditions(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join patients to their conditions, returning one row per patient and distinct ``condition_name``."""
    return skew_safe_join(
        conditions.select("patient_id", "condition_name").distinct(),
        patients,
        ["patient_id"],
    )


def cohort_spending(
    claims: DataFrame, patients: DataFrame, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate patients, claims and spending by cohort. Claims are pre-aggregated so the join is one-to-one."""
    patient_totals = (
        claims.filter(col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            count("*").alias("claims"), F.sum("avg_spending_hospital").alias("spending")
        )
    )
    return (
        assign_cohorts(patients, as_of)
        .join(patient_totals, "patient_id", "left")
        .groupBy(*COHORT_COLUMNS)
        .agg(
            count("*").alias("patient_count"),
            count("claims").alias("patients_with_claims"),
            coalesce_zero(F.sum("claims")).alias("claim_count"),
            coalesce_zero(F.sum("spending")).alias("total_spending"),
        )
        .withColumn(
            "spending_per_patient", col("total_spending") / col("patient_count")
        )
    )


def condition_prevalence(
    patients: DataFrame, conditions: DataFrame, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the fraction of patients in each cohort who have each condition."""
    cohort_members = assign_cohorts(patients, as_of)
    cohort_sizes = cohort_members.groupBy(*COHORT_COLUMNS).agg(
        count("*").alias("cohort_patients")
    )
    cases = join_conditions(cohort_members, conditions)
    affected = cases.groupBy(*COHORT_COLUMNS, "condition_name").agg(
        count("*").alias("affected_patients")
    )
    prevalence = col("affected_patients") / col("cohort_patients")
    return skew_safe_join(
        affected, cohort_sizes, COHORT_COLUMNS, nulls_match=True
    ).withColumn("prevalence", prevalence)


def cohort_spending_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute spending by age group and gender, end to end from the raw claims feed and FHIR bundles."""
    return cohort_spending(
        claims_current(spark, data_dir), load_patients(spark, data_dir), as_of
    )


def condition_prevalence_by_cohort(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the prevalence of each condition by age group and gender."""
    resources = materialize_resources(
        spark, data_dir, Patient=PATIENT_FIELDS, Condition=CONDITION_FIELDS
    )
    return condition_prevalence(
        latest_patients_with_id(patient_versions(resources)),
        current_conditions(resources),
        as_of,
    )
