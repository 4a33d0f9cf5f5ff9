"""Build the core silver tables from a bronze location."""

from collections.abc import Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from carestrata.plans.silver.claims import CLAIMS_TABLE, write_silver_claims
from carestrata.plans.silver.patients import PATIENTS_TABLE, write_silver_patients
from carestrata.plans.silver.trials import TRIALS_TABLE, write_silver_trials
from carestrata.session import side_by_side
from carestrata.sinks.tables import Layer
from carestrata.sources.bronze import Bronze

# Maps each silver table to its source file kind and writer function.
SILVER_TABLES = {
    CLAIMS_TABLE: ("claim_files", write_silver_claims),
    PATIENTS_TABLE: ("patient_bundles", write_silver_patients),
    TRIALS_TABLE: ("trial_documents", write_silver_trials),
}


def require_files(
    bronze: Bronze, tables: Iterable[str], run_dates: Collection[date] | None = None
) -> None:
    """Raise if any table has no source files, so a wrong path or date can't overwrite it with an empty result."""
    tables_without_files = [
        table
        for table in tables
        if bronze.files(SILVER_TABLES[table][0], run_dates).isEmpty()
    ]
    if tables_without_files:
        raise FileNotFoundError(
            f"{bronze.location} has no files for: {', '.join(tables_without_files)}"
        )


def build_table(
    bronze: Bronze, silver: Layer, table: str, run_dates: Collection[date] | None = None
) -> None:
    """Overwrite one silver table from the files for ``run_dates`` (all dates by default)."""
    file_kind, write_table = SILVER_TABLES[table]
    write_table(bronze.files(file_kind, run_dates), silver)


def build_silver(
    bronze: Bronze,
    silver: Layer,
    tables: Iterable[str] = tuple(SILVER_TABLES),
    run_dates: Collection[date] | None = None,
) -> None:
    """Overwrite the given silver tables concurrently."""
    side_by_side(
        bronze.spark,
        [partial(build_table, bronze, silver, table, run_dates) for table in tables],
    )


def build_temp_silver(spark: SparkSession, data_dir: str, *tables: str) -> Layer:
    """Build the given silver tables in a new layer under the shared scratch directory and return the layer."""
    silver = Layer.scratch(spark, "silver")
    build_silver(Bronze(spark, data_dir), silver, tables)
    return silver
