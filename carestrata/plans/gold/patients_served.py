"""Approximate distinct counts of patients served, from stored, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from carestrata.functions.text import coalesce_unknown
from carestrata.operators.profiles import SKETCH_SIZE_LOG2
from carestrata.plans.silver.claims import claims_current
from carestrata.sinks.tables import Layer

SKETCH_TABLE = "patient_sketches"


def patient_sketches(claims: DataFrame) -> DataFrame:
    """Return the claim count and a HyperLogLog sketch of patient ids (at most 16 KB) per state and year."""
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    sketch = hll_sketch_agg(xxhash64("patient_id"), SKETCH_SIZE_LOG2)
    return (
        claims.filter(col("patient_id").isNotNull())
        .groupBy(coalesce_unknown("state").alias("state"), "year")
        .agg(count("service_date").alias("claim_count"), sketch.alias("patients"))
        .filter(col("claim_count") > 0)
    )


def estimate_patients_served(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per state and year, per state and overall. Each total counts a patient once."""
    level = (
        when(grouping("state") == 1, "all")
        .when(grouping("year") == 1, "state")
        .otherwise("state_year")
    )
    return (
        sketches.rollup("state", "year")
        .agg(
            level.alias("level"),
            F.sum("claim_count").alias("claim_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
        .select("level", "state", "year", "claim_count", "approx_patients")
    )


def patients_served_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per state and year, and estimate distinct patients from the stored sketches alone."""
    sketches = patient_sketches(claims_current(spark, data_dir))
    return estimate_patients_served(
        Layer.scratch(spark, "gold").publish(SKETCH_TABLE, sketches)
    )
