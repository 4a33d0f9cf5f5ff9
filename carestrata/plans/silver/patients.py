"""Silver patients, built from the Patient resources in FHIR bundles."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from carestrata.functions.dates import year_month_columns
from carestrata.operators.dedup import latest_per_key
from carestrata.operators.schema_check import checking_fields
from carestrata.sinks.tables import YEAR_MONTH, Layer
from carestrata.sources.bronze import landed_files
from carestrata.sources.fhir import (
    DELIVERY_ORDER,
    PATIENT_FIELDS,
    patient_versions,
    read_resources,
)
from carestrata.sources.json_files import log_parse_errors

PATIENTS_TABLE = "patients"

PATIENT_ATTRIBUTE_COLUMNS = ("birth_date", "gender", "last_name", "first_name")


def read_patient_versions(bundles: DataFrame) -> DataFrame:
    """Read all Patient resources from the parseable bundles, including old versions and duplicates."""
    return patient_versions(read_resources(bundles, *PATIENT_FIELDS))


def silver_patients(versions: DataFrame) -> DataFrame:
    """Convert patient versions to the silver schema."""
    return (
        versions.drop("drop_date", "file_id", "position")
        .withColumnRenamed("received_at", "ingestion_timestamp")
        .withColumns(year_month_columns("birth_date"))
    )


def latest_patients(versions: DataFrame) -> DataFrame:
    """Return the latest version per patient id in the silver schema. Null ids are treated as a single key."""
    return silver_patients(latest_per_key(versions, ["patient_id"], DELIVERY_ORDER))


def latest_patients_with_id(versions: DataFrame) -> DataFrame:
    """Return the latest version of each patient, excluding null ids, which other records can't reference."""
    return latest_patients(versions.filter(col("patient_id").isNotNull()))


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each patient with a non-null id directly from the landed bundles."""
    return latest_patients_with_id(
        read_patient_versions(landed_files(spark, data_dir, "patient_bundles"))
    )


def write_silver_patients(bundles: DataFrame, silver: Layer) -> None:
    """Overwrite ``patients``, partitioned by birth year and month, and report missing fields and type mismatches."""
    parse_errors = Observation()
    versions = patient_versions(
        read_resources(bundles, *PATIENT_FIELDS, faults=parse_errors)
    )
    with checking_fields(
        latest_patients(versions),
        ("patient_id", *PATIENT_ATTRIBUTE_COLUMNS),
        PATIENTS_TABLE,
    ) as patients:
        silver.overwrite(PATIENTS_TABLE, patients, YEAR_MONTH)
    log_parse_errors(parse_errors, PATIENTS_TABLE)


def patients_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver patients table: one flattened row per Patient id, from its latest version."""
    silver = Layer.scratch(spark, "silver")
    write_silver_patients(landed_files(spark, data_dir, "patient_bundles"), silver)
    return silver.read(PATIENTS_TABLE)
