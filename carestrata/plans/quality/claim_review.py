"""Select claims for manual review: spending outliers and a stratified random sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from carestrata.operators.joins import skew_safe_join
from carestrata.operators.medians import exact_medians
from carestrata.operators.sampling import sample_per_stratum
from carestrata.plans.silver.claims import claims_current
from carestrata.workspace import materialize


def spending_outliers(claims: DataFrame, low: float, high: float) -> DataFrame:
    """Return claims with spending below ``low`` or above ``high`` times the exact median for their type and year."""
    peer_group = ["claim_type", "year"]
    amounts = materialize(
        claims.select("claim_id", "facility_id", *peer_group, "avg_spending_hospital"),
        "amounts",
    )
    medians = exact_medians(amounts, peer_group, "avg_spending_hospital").toDF(
        *peer_group, "peer_count", "peer_median"
    )
    return (
        skew_safe_join(amounts, medians, peer_group, nulls_match=True)
        .withColumn("ratio", try_divide("avg_spending_hospital", "peer_median"))
        .filter(~col("ratio").between(low, high))
    )


def review_sample(claims: DataFrame, per_facility: int, seed: int) -> DataFrame:
    """Draw a random sample of claims stratified by facility, with sampling weights. Deterministic for a given seed."""
    population = materialize(
        claims.select(
            "claim_id", "facility_id", "service_date", "avg_spending_hospital"
        ),
        "frame",
    )
    sample = sample_per_stratum(
        population, "facility_id", "claim_id", per_facility, seed
    )
    return sample.select(
        *population.columns, col("stratum_size").alias("facility_claims"), "weight"
    )


def claims_spending_outliers(
    spark: SparkSession, data_dir: str, low: float = 0.1, high: float = 10
) -> DataFrame:
    """Find claims far above or below the peer median (default: tenfold), e.g. due to a dropped decimal point."""
    return spending_outliers(claims_current(spark, data_dir), low, high)


def claims_review_sample(
    spark: SparkSession, data_dir: str, per_facility: int = 20, seed: int = 1
) -> DataFrame:
    """Randomly sample claims for manual review (default: 20 per facility)."""
    return review_sample(claims_current(spark, data_dir), per_facility, seed)
