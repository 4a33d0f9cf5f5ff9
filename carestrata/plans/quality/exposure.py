"""Measure the re-identification risk from quasi-identifiers in the masked claims.

Tokenization hides names, but a facility's only female patient born in 1931 is still identifiable.
This measures k-anonymity as defined in Sweeney, "k-Anonymity: A Model for Protecting Privacy" (2002).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
)

from carestrata.functions.measures import sum_where
from carestrata.plans.gold.patient_claims import patient_claims_masked

# Attributes an attacker may know about a patient, ordered from easiest to hardest to obtain.
QUASI_IDENTIFIERS = ("gender", "birth_year", "facility_id", "service_year")


def reidentification_risk(
    masked: DataFrame,
    quasi_ids: Sequence[str] = QUASI_IDENTIFIERS,
    min_patients: int = 5,
) -> DataFrame:
    """Return one row of k-anonymity metrics per prefix of ``quasi_ids``. Null is treated as a regular value.

    Claims with the same values in ``known_columns`` form a group, which is small if it has fewer than
    ``min_patients`` distinct patients. ``exposed_claims`` counts the claims in small groups.
    """
    prefix_labels = [
        ",".join(quasi_ids[:length]) for length in range(len(quasi_ids), 0, -1)
    ]
    prefix_label = get(lit(prefix_labels), bit_count(grouping_id()))
    is_small_group = col("patients") < min_patients
    return (
        masked.groupingSets(
            [list(quasi_ids[:length]) for length in range(1, len(quasi_ids) + 1)],
            *quasi_ids
        )
        .agg(
            prefix_label.alias("known_columns"),
            count_distinct("patient_token").alias("patients"),
            count("*").alias("claims"),
        )
        .groupBy("known_columns")
        .agg(
            count("*").alias("group_count"),
            count_if(is_small_group).alias("small_groups"),
            F.min("patients").alias("fewest_patients"),
            sum_where(is_small_group, "claims").alias("exposed_claims"),
            (sum_where(is_small_group, "claims") / F.sum("claims")).alias(
                "exposed_share"
            ),
        )
    )


def masked_claims_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count masked claims in groups of fewer than five patients by gender, birth year, facility and service year."""
    return reidentification_risk(patient_claims_masked(spark, data_dir))
