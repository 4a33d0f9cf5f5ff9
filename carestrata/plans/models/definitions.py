"""Model definitions. Staging models decouple the gold models from the silver table schemas."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lit,
    year,
)

from carestrata.functions.cohorts import (
    OLDEST_AGE_GROUP,
    REPORT_DATE,
    age_group,
    calendar_age,
)
from carestrata.functions.dates import TRIAL_DATE_FORMATS, parse_date
from carestrata.functions.text import UNKNOWN, coalesce_unknown
from carestrata.plans.silver.claims import SPENDING_COLUMNS, reportable_claims


def stage_patients(patients: DataFrame) -> DataFrame:
    """Stage all silver patients, renaming the partition columns to ``birth_year`` and ``birth_month``."""
    return patients.select(
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        "birth_date",
        col("year").alias("birth_year"),
        col("month").alias("birth_month"),
        col("ingestion_timestamp").alias("processed_at"),
    )


def stage_claims(claims: DataFrame) -> DataFrame:
    """Stage the silver claims that have a facility and positive spending."""
    return reportable_claims(claims).select(
        "facility_id",
        "facility_name",
        "period",
        "service_date",
        *SPENDING_COLUMNS,
        "year",
        "month",
        "processed_at"
    )


def stage_trials(trials: DataFrame, delivered_status: bool = False) -> DataFrame:
    """Stage all silver trials with a parsed start date. Status is ``Unknown`` unless ``delivered_status`` is set."""
    return trials.select(
        "nct_id",
        col("start_date").alias("start_date_raw"),
        parse_date("start_date", TRIAL_DATE_FORMATS).alias("start_date"),
        (coalesce_unknown("status") if delivered_status else lit(UNKNOWN)).alias(
            "status"
        ),
    )


def count_cohorts(
    patients: DataFrame,
    as_of: date = REPORT_DATE,
    unknown_label: str = OLDEST_AGE_GROUP,
) -> DataFrame:
    """Count distinct patients, grouped and sorted by age group and gender."""
    return (
        patients.groupBy(
            age_group(calendar_age("birth_date", as_of), unknown_label).alias(
                "age_group"
            ),
            "gender",
        )
        .agg(count_distinct("patient_id").alias("patient_count"))
        .orderBy("age_group", asc_nulls_last("gender"))
    )


def count_trials(trials: DataFrame) -> DataFrame:
    """Count trials that have a start date by status and start year, sorted by descending count."""
    return (
        trials.filter(col("start_date").isNotNull())
        .groupBy("status", year("start_date").cast("bigint").alias("trial_year"))
        .agg(count("nct_id").alias("trial_count"))
        .orderBy(desc("trial_count"), "status", "trial_year")
    )


def starter_rows(spark: SparkSession) -> DataFrame:
    """Return example rows as a template for new models. The null id is deliberate: it demonstrates a failing test."""
    return spark.sql("VALUES (1), (NULL) AS starter(id)")


def first_starter_row(starter: DataFrame) -> DataFrame:
    """Select the starter row with id 1, as a template for a model that depends on another."""
    return starter.filter(col("id") == 1)
