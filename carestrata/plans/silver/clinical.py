"""Encounters, observations and conditions extracted from FHIR bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from carestrata.functions.dates import utc_date, year_month_columns
from carestrata.operators.dedup import latest_per_key
from carestrata.sinks.tables import YEAR_MONTH, Layer
from carestrata.sources.bronze import landed_files
from carestrata.sources.fhir import (
    DELIVERY_ORDER,
    ENCOUNTER_FIELDS,
    OBSERVATION_FIELDS,
    condition_versions,
    encounter_versions,
    observation_versions,
    read_resources,
)
from carestrata.workspace import materialize

ENCOUNTERS_TABLE = "encounters"


def materialize_resources(
    spark: SparkSession, data_dir: str, **fields_by_type: tuple[str, ...]
) -> DataFrame:
    """Parse the given resource types once and materialize them for reuse across branches of a job."""
    fields = [field for fields in fields_by_type.values() for field in fields]
    resources = read_resources(
        landed_files(spark, data_dir, "patient_bundles").drop("file_path"), *fields
    )
    return materialize(
        resources.filter(col("resourceType").isin(*fields_by_type)), "resources"
    )


def latest_by_id(versions: DataFrame, id_column: str) -> DataFrame:
    """Return the latest version of each resource with a non-null id."""
    return latest_per_key(
        versions.filter(col(id_column).isNotNull()), [id_column], DELIVERY_ORDER
    )


def current_encounters(resources: DataFrame) -> DataFrame:
    """Return the latest version of each encounter, with the UTC year and month of its start time."""
    return (
        latest_by_id(encounter_versions(resources), "encounter_id")
        .drop("drop_date", "file_id", "position")
        .withColumnRenamed("received_at", "ingestion_timestamp")
        .withColumns(year_month_columns(utc_date("started_at")))
    )


def current_conditions(resources: DataFrame) -> DataFrame:
    """Return the patient id, name and onset time of conditions whose latest version has a subject and a name."""
    conditions = latest_by_id(condition_versions(resources), "condition_id")
    return conditions.dropna(subset=["patient_id", "condition_name"]).select(
        "patient_id", "condition_name", "onset_at"
    )


def numeric_results(resources: DataFrame) -> DataFrame:
    """Return observations whose latest version has a patient, a code, a timestamp and a numeric value."""
    observations = latest_by_id(observation_versions(resources), "observation_id")
    return observations.dropna(subset=["patient_id", "code", "observed_at", "value"])


def latest_results(resources: DataFrame) -> DataFrame:
    """Return the latest numeric result and the result count per patient and code. Units aren't converted."""
    latest_result = F.max(
        struct("observed_at", "observation_id", "value", "unit")
    ).alias("newest")
    return (
        numeric_results(resources)
        .groupBy("patient_id", "code")
        .agg(latest_result, count("*").alias("observation_count"))
        .select("patient_id", "code", "newest.*", "observation_count")
        .select(
            "patient_id",
            "code",
            "observation_id",
            "observed_at",
            "value",
            "unit",
            "observation_count",
        )
    )


def write_silver_encounters(bundles: DataFrame, silver: Layer) -> None:
    """Overwrite ``encounters``, partitioned by start year and month."""
    silver.overwrite(
        ENCOUNTERS_TABLE,
        current_encounters(read_resources(bundles, *ENCOUNTER_FIELDS)),
        YEAR_MONTH,
    )


def fhir_encounters_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver encounters table, with timestamps in UTC."""
    silver = Layer.scratch(spark, "silver")
    write_silver_encounters(landed_files(spark, data_dir, "patient_bundles"), silver)
    return silver.read(ENCOUNTERS_TABLE)


def fhir_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest numeric result for each observation code."""
    return latest_results(
        read_resources(
            landed_files(spark, data_dir, "patient_bundles"), *OBSERVATION_FIELDS
        )
    )
