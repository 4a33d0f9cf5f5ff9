"""Reconcile claim counts across the raw feed, the staged claims and the join with patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from carestrata.functions.measures import sum_where
from carestrata.operators.joins import skew_safe_join
from carestrata.plans.silver.claims import (
    claims_current,
    is_reportable,
    latest_statements,
    standardize_claims,
)
from carestrata.plans.silver.patients import load_patients
from carestrata.sources.tables import load_table


def reconcile_feed(feed: DataFrame) -> DataFrame:
    """Count the rows dropped at each step and the rows staged, per delivery date.

    The counts sum to the raw row count. Superseded records are counted by subtraction rather than looked
    up individually: a date's distinct records with a claim id, minus its latest claim versions.
    """
    raw_counts = (
        feed.groupBy(
            "drop_date", "record_id", col("claim_id").isNotNull().alias("has_claim")
        )
        .count()
        .groupBy("drop_date")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            count_if(~col("has_claim")).alias("no_claim_id"),
            count_if("has_claim").alias("statements"),
        )
    )
    has_facility = col("facility_id").isNotNull()
    latest_stats = (
        standardize_claims(latest_statements(feed))
        .groupBy("drop_date")
        .agg(
            count("*").alias("latest_statements"),
            count_if(~has_facility).alias("no_facility"),
            count_if(has_facility & ~is_reportable()).alias("no_spending"),
            count_if(is_reportable()).alias("staged_rows"),
            sum_where(is_reportable(), "avg_spending_hospital").alias(
                "staged_spending"
            ),
        )
    )
    superseded = col("statements") - col("latest_statements")
    return (
        raw_counts.join(latest_stats, "drop_date", "left")
        .fillna(0)
        .select(
            "drop_date",
            "raw_rows",
            "repeated_rows",
            "no_claim_id",
            superseded.alias("superseded"),
            "no_facility",
            "no_spending",
            "staged_rows",
            "staged_spending",
        )
    )


def patient_match_rates(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute the claim-to-patient match rate and the spending on unmatched claims, per facility."""
    patient_keys = patients.select("patient_id", lit(True).alias("known"))
    has_id = col("patient_id").isNotNull()
    is_unmatched = col("known").isNull()
    return (
        skew_safe_join(claims, patient_keys, ["patient_id"], "left")
        .groupBy("facility_id")
        .agg(
            count("*").alias("claim_count"),
            count_if(~has_id).alias("no_patient_id"),
            count_if(has_id & is_unmatched).alias("unmatched"),
            count("known").alias("matched"),
            (count("known") / count("*")).alias("match_rate"),
            sum_where(is_unmatched, "avg_spending_hospital").alias("lost_spending"),
        )
    )


def claims_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw claim feed and the staged claims."""
    return reconcile_feed(load_table(spark, data_dir, "claim_feed"))


def claims_patient_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the claims and spending that an inner join with patients would drop, per facility."""
    return patient_match_rates(
        claims_current(spark, data_dir), load_patients(spark, data_dir)
    )
