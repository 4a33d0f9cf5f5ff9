"""Silver clinical trials, built from the studies in trial documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carestrata.operators.dedup import latest_per_key
from carestrata.sinks.tables import Layer
from carestrata.sources.bronze import landed_files
from carestrata.sources.fhir import DELIVERY_ORDER
from carestrata.sources.trials import CORE_COLUMNS, read_studies

TRIALS_TABLE = "clinical_trials"


def latest_trials(
    studies: DataFrame, columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    """Return the latest study per ``nct_id``. Missing fields are not filled from older versions."""
    latest = latest_per_key(studies, ["nct_id"], DELIVERY_ORDER)
    return latest.select(*columns, col("received_at").alias("ingestion_timestamp"))


def load_trials(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    """Load the latest version of each trial with a non-null id directly from the landed documents."""
    studies = read_studies(landed_files(spark, data_dir, "trial_documents"), columns)
    return latest_trials(studies.filter(col("nct_id").isNotNull()), columns)


def write_silver_trials(documents: DataFrame, silver: Layer) -> None:
    """Overwrite ``clinical_trials``, unpartitioned."""
    silver.overwrite(TRIALS_TABLE, latest_trials(read_studies(documents)))


def trials_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver trials table: the id, title, status and start date of each trial's latest version."""
    silver = Layer.scratch(spark, "silver")
    write_silver_trials(landed_files(spark, data_dir, "trial_documents"), silver)
    return silver.read(TRIALS_TABLE)
