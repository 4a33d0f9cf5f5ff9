"""Schemas and readers for the Parquet landing tables stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from carestrata.operators.schema_check import check_schema

FILE_TABLES = ("claim_files", "patient_bundles", "trial_documents")

RAW_SPENDING_COLUMNS = (
    "avg_spndg_per_ep_hospital",
    "avg_spndg_per_ep_state",
    "avg_spndg_per_ep_national",
)
CLAIM_TEXT_COLUMNS = (
    "facility_id",
    "facility_name",
    "state",
    "claim_type",
    "period",
    *RAW_SPENDING_COLUMNS,
    "episode_count",
    "footnote",
)
EXTRACT_COLUMNS = (*CLAIM_TEXT_COLUMNS, "share_of_spndg_%")
FEED_TEXT_COLUMNS = (*CLAIM_TEXT_COLUMNS, "patient_id")

LANDED_FILE_SCHEMA = "file_id bigint, file_path string, drop_date date, received_at timestamp_ltz, body string"

SCHEMAS = {
    **dict.fromkeys(FILE_TABLES, LANDED_FILE_SCHEMA),
    "claim_feed": (
        "record_id bigint, claim_id bigint, "
        + "".join(f"{name} string, " for name in FEED_TEXT_COLUMNS)
        + "drop_date date, received_at timestamp_ltz"
    ),
    "stored_patients": (
        "patient_id string, birth_date date, gender string, last_name string, first_name string, "
        "ingestion_timestamp timestamp_ltz"
    ),
    "source_registry": (
        "source_name string, source_format string, path_template string, schema_check boolean, "
        "partition_by string"
    ),
    "audit_history": "source_name string, row_count bigint, null_count bigint, logged_at string",
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or folder. Using the declared schema avoids inferring it from the footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def load_table_with_schema_check(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with its inferred schema, report any schema drift, and cast it to the declared schema.

    Missing columns and values that can't be cast to the declared type become null.
    """
    raw_df = spark.read.parquet(get_table_path(data_dir, name))
    schema = StructType.fromDDL(SCHEMAS[name])
    columns = {field.name: col(field.name) for field in schema}
    for mismatch in check_schema(
        raw_df, {field.name: field.dataType.simpleString() for field in schema}, name
    ):
        string_value = (
            columns[mismatch.column] if mismatch.actual_type else lit(None)
        ).cast("string")
        columns[mismatch.column] = string_value.try_cast(
            schema[mismatch.column].dataType
        )
    return raw_df.select(
        *(column.alias(column_name) for column_name, column in columns.items())
    )
