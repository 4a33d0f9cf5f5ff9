"""Patients joined with their claims."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from carestrata.functions.cohorts import calendar_age
from carestrata.functions.text import salted_hash
from carestrata.operators.joins import (
    add_synthetic_join_keys,
    skew_safe_join,
    drop_overlapping_columns,
)
from carestrata.plans.silver.build import build_temp_silver
from carestrata.plans.silver.claims import (
    CLAIMS_TABLE,
    SPENDING_COLUMNS,
    claims_current,
    write_silver_claims_from_feed,
)
from carestrata.plans.silver.patients import (
    PATIENTS_TABLE,
    load_patients,
    write_silver_patients,
)
from carestrata.session import side_by_side
from carestrata.sinks.tables import Layer
from carestrata.sources.bronze import landed_files
from carestrata.sources.tables import load_table

log = logging.getLogger(__name__)

VIEW_TABLE = "patient_claims_view"
DETAIL_TABLE = "patient_claims_detail"
MASKED_TABLE = "patient_claims_masked"
PREVIEW_ROWS = 5

# Placeholder only. Tokens protect patient identity only if the real salt is long, random and kept secret.
EXAMPLE_SALT = "example-salt"

_JOIN_KEYS = ["patient_id"]
_PATIENT_COLUMNS = (
    "patient_id",
    "birth_date_raw",
    "gender",
    "last_name",
    "first_name",
    "birth_date",
    "ingestion_timestamp",
    "year",
    "month",
)
_CLAIM_COLUMNS = (
    "facility_id",
    "facility_name",
    "period",
    "standardized_date",
    *SPENDING_COLUMNS,
)


def build_unified_view(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Join each claim to its patient, keeping the patient's columns where names overlap.

    If the claims have no ``patient_id`` column, a synthetic join key is used instead. The result then
    only illustrates the schema for downstream consumers; the matches don't describe real patients.
    """
    if "patient_id" not in claims.columns:
        log.warning(
            "The claims have no patient_id. They are joined on a made-up key; the matches aren't real."
        )
        patients, claims = add_synthetic_join_keys(
            patients, claims, "patient_id", bucket_by="facility_id"
        )
    return skew_safe_join(
        patients, drop_overlapping_columns(claims, patients, _JOIN_KEYS), _JOIN_KEYS
    )


def write_unified_view(silver: Layer, gold: Layer) -> None:
    """Overwrite ``patient_claims_view`` from the silver patients and claims tables."""
    gold.overwrite(
        VIEW_TABLE,
        build_unified_view(silver.read(PATIENTS_TABLE), silver.read(CLAIMS_TABLE)),
    )


def preview_unified_view(gold: Layer, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return a few rows of the materialized view without recomputing the join."""
    return gold.read(VIEW_TABLE).limit(num_rows)


def claims_with_patients(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient's name, gender and birth date to each claim, dropping claims with no matching patient."""
    demographics = patients.select(
        "patient_id", "first_name", "last_name", "gender", "birth_date"
    )
    return skew_safe_join(claims, demographics, _JOIN_KEYS)


def claim_details(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per current claim with a matching patient, including the patient's age in the service year."""
    return claims_with_patients(claims, patients).select(
        "claim_id",
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        "birth_date",
        "facility_id",
        "claim_type",
        "service_date",
        *SPENDING_COLUMNS,
        calendar_age("birth_date", col("service_date")).alias("age_at_service"),
    )


def mask(details: DataFrame, salt: str) -> DataFrame:
    """Mask claim details by tokenizing the patient id and reducing dates to years. Keeps only allowlisted columns."""
    return details.select(
        "claim_id",
        salted_hash("patient_id", salt).alias("patient_token"),
        "gender",
        year("birth_date").alias("birth_year"),
        "facility_id",
        "claim_type",
        year("service_date").alias("service_year"),
        "avg_spending_hospital",
    )


def write_masked_claims(
    claims: DataFrame, patients: DataFrame, gold: Layer, salt: str
) -> None:
    """Overwrite ``patient_claims_masked``. The salt is not stored in the table."""
    if not salt:
        raise ValueError(
            "Without a salt, anyone who knows a patient id could work out its token"
        )
    gold.overwrite(MASKED_TABLE, mask(claim_details(claims, patients), salt))


def unified_patient_claims_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each facility's latest claim in the feed to its patient on the real patient id."""
    silver = Layer.scratch(spark, "silver")
    gold = Layer.scratch(spark, "gold")
    side_by_side(
        spark,
        [
            lambda: write_silver_patients(
                landed_files(spark, data_dir, "patient_bundles"), silver
            ),
            lambda: write_silver_claims_from_feed(
                load_table(spark, data_dir, "claim_feed"), silver
            ),
        ],
    )
    write_unified_view(silver, gold)
    return gold.read(VIEW_TABLE).select(
        *_PATIENT_COLUMNS, "record_id", "claim_id", *_CLAIM_COLUMNS
    )


def unified_view_bridged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient-claims table for the CSV extracts, which have no patient id and so get a made-up one."""
    gold = Layer.scratch(spark, "gold")
    write_unified_view(
        build_temp_silver(spark, data_dir, PATIENTS_TABLE, CLAIMS_TABLE), gold
    )
    return gold.read(VIEW_TABLE).select(*_PATIENT_COLUMNS, *_CLAIM_COLUMNS)


def patient_claims_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of current claims joined to their patients."""
    details = claim_details(
        claims_current(spark, data_dir), load_patients(spark, data_dir)
    )
    return Layer.scratch(spark, "gold").publish(DETAIL_TABLE, details)


def patient_claims_masked(
    spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Write and return the masked claims table for users without access to patient names, ids or birth dates."""
    gold = Layer.scratch(spark, "gold")
    write_masked_claims(
        claims_current(spark, data_dir), load_patients(spark, data_dir), gold, salt
    )
    return gold.read(MASKED_TABLE)
