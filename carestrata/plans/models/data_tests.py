"""Declare and run column-level data tests for the models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carestrata.operators.column_tests import (
    ColumnTest,
    accepted_values,
    find_failing_values,
    count_failures,
    not_null,
    unique,
)
from carestrata.operators.columns import union_by_name
from carestrata.plans.models.project import run_models
from carestrata.plans.silver.build import build_temp_silver
from carestrata.plans.silver.claims import CLAIMS_TABLE
from carestrata.plans.silver.patients import PATIENTS_TABLE
from carestrata.sinks.tables import Layer
from carestrata.sources.tables import load_table

# The FHIR AdministrativeGender value set.
GENDERS = ("male", "female", "other", "unknown")

DECLARED_TESTS = {
    "stg_patients": (
        not_null("patient_id"),
        unique("patient_id"),
        accepted_values("gender", GENDERS),
    ),
    "stg_claims": (not_null("facility_id"),),
    "starter_first": (not_null("id"), unique("id")),
    "starter_second": (not_null("id"), unique("id")),
}


def run_model_tests(
    spark: SparkSession,
    model_tests: Mapping[str, Sequence[ColumnTest]] = DECLARED_TESTS,
) -> DataFrame:
    """Return one row per declared test of the built models. Failures don't raise, so every test runs."""
    return union_by_name(
        count_failures(spark.table(model_name), tests).select(
            lit(model_name).alias("model_name"), "*"
        )
        for model_name, tests in model_tests.items()
    )


def model_tests_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models that have declared tests, and count the failures of each test."""
    silver = build_temp_silver(spark, data_dir, CLAIMS_TABLE, PATIENTS_TABLE)
    run_models(silver, Layer.scratch(spark, "gold"), DECLARED_TESTS)
    return run_model_tests(spark)


def stored_patients_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the patient tests when superseded loads are read along with the current one."""
    return find_failing_values(
        load_table(spark, data_dir, "stored_patients"), DECLARED_TESTS["stg_patients"]
    )
