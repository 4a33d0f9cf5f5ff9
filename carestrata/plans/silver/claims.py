"""Silver claims, built from the CSV extracts and the record-level feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from carestrata.functions.dates import (
    CLAIM_DATE_FORMATS,
    parse_date,
    period_end_text,
    year_month_columns,
)
from carestrata.functions.text import (
    is_missing,
    null_if_missing,
    coalesce_sentinel,
    coalesce_unknown,
    parse_number,
)
from carestrata.operators.dedup import deduplicate_by_key, latest_per_key
from carestrata.operators.schema_check import check_schema
from carestrata.plans.bronze.claim_files import (
    OTHER_COLUMNS,
    SPENDING_RENAMES,
    write_header_audit,
)
from carestrata.sinks.tables import YEAR_MONTH, Layer
from carestrata.sources.bronze import landed_files
from carestrata.sources.csv_files import latest_csv_records
from carestrata.sources.tables import (
    EXTRACT_COLUMNS,
    load_table_with_schema_check,
    load_table,
)

CLAIMS_TABLE = "hospital_claims"
HEADERS_TABLE = "claim_file_headers"

SPENDING_COLUMNS = tuple(SPENDING_RENAMES.values())

# Columns and types that downstream consumers of silver claims depend on.
EXPECTED_CLAIM_COLUMNS = {
    "facility_id": "string",
    "facility_name": "string",
    "period": "string",
    "standardized_date": "date",
    **dict.fromkeys(SPENDING_COLUMNS, "double"),
    "ingestion_timestamp": "timestamp",
}

# Ordering columns for deduplication: the row that sorts highest is the latest.
FEED_ORDER = ("received_at", "record_id")

_DERIVED_COLUMNS = (
    "end_date_raw",
    "standardized_date",
    *SPENDING_COLUMNS,
    "ingestion_timestamp",
    *YEAR_MONTH,
)
_FEED_IDS = ("record_id", "claim_id", "patient_id")
_DESCRIPTIVE_COLUMNS = ("facility_id", "facility_name", "state", "claim_type", "period")


def standardize_claims(raw_claims: DataFrame) -> DataFrame:
    """Parse the spending amounts and period end date of raw claims, and derive the year and month.

    Unparseable dates become null and unparseable amounts become the sentinel -1.0. ``received_at`` is renamed
    to ``ingestion_timestamp``. No rows are dropped and all other columns pass through.
    """
    return (
        raw_claims.withColumnsRenamed(
            {**SPENDING_RENAMES, "received_at": "ingestion_timestamp"}
        )
        .withColumns(
            {name: coalesce_sentinel(parse_number(name)) for name in SPENDING_COLUMNS}
        )
        .withColumn("end_date_raw", period_end_text("period"))
        .withColumn("standardized_date", parse_date("end_date_raw", CLAIM_DATE_FORMATS))
        .withColumns(year_month_columns("standardized_date"))
    )


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Drop redelivered records from the feed. Rows that share a ``record_id`` are duplicates."""
    return deduplicate_by_key(feed, ["record_id"])


def latest_statements(feed: DataFrame) -> DataFrame:
    """Return the latest raw record for each claim, dropping rows with a null claim id."""
    return latest_per_key(
        feed.filter(col("claim_id").isNotNull()), ["claim_id"], FEED_ORDER
    )


def is_reportable() -> Column:
    """Return a predicate matching standardized claims that have a facility and positive spending."""
    return col("facility_id").isNotNull() & (col("avg_spending_hospital") > 0)


def reportable_claims(claims: DataFrame) -> DataFrame:
    """Filter standardized claims to the reportable ones and apply the reporting column names."""
    renames = {
        "standardized_date": "service_date",
        "ingestion_timestamp": "processed_at",
    }
    return claims.filter(is_reportable()).withColumnsRenamed(renames)


def current_claims(feed: DataFrame) -> DataFrame:
    """Return the latest version of each claim if it is reportable, with no fallback to older versions."""
    current = reportable_claims(standardize_claims(latest_statements(feed)))
    return current.select(
        *_FEED_IDS,
        *_DESCRIPTIVE_COLUMNS,
        "service_date",
        *SPENDING_COLUMNS,
        *YEAR_MONTH,
        "processed_at"
    )


def fill_unknown(feed: DataFrame) -> DataFrame:
    """Apply the null policy: missing categories become ``Unknown``, missing ids and footnotes become null.

    ``filled_cells`` counts the imputed categories in each row, to distinguish them from source values.
    """
    category_columns = ("facility_name", "state", "claim_type")
    nullable_columns = ("facility_id", "patient_id", "footnote")
    return feed.withColumns(
        {
            "filled_cells": sum(
                is_missing(name).cast("int") for name in category_columns
            ),
            **{
                name: coalesce_unknown(null_if_missing(name))
                for name in category_columns
            },
            **{name: null_if_missing(name) for name in nullable_columns},
        }
    )


def silver_claims(raw_claims: DataFrame) -> DataFrame:
    """Standardize raw claims and check the result against the expected schema."""
    claims = standardize_claims(raw_claims)
    check_schema(claims, EXPECTED_CLAIM_COLUMNS, CLAIMS_TABLE)
    return claims


def write_silver_claims(
    files: DataFrame, silver: Layer, keys: Sequence[str] = ("facility_id",)
) -> None:
    """Overwrite ``hospital_claims`` with the latest record per facility in the CSV files.

    Standard extract columns become table columns. Any additional columns are stored in the map column
    ``other_columns``.
    """
    records_with_headers = latest_csv_records(
        files, EXTRACT_COLUMNS, keys, rest=OTHER_COLUMNS, with_headers=True
    )
    records = write_header_audit(records_with_headers, silver, HEADERS_TABLE).drop(
        "file_path"
    )
    silver.overwrite(CLAIMS_TABLE, silver_claims(records), YEAR_MONTH)


def write_silver_claims_from_feed(
    feed: DataFrame, silver: Layer, keys: Sequence[str] = ("facility_id",)
) -> None:
    """Overwrite ``hospital_claims`` with the latest feed row per facility, including its patient id."""
    silver.overwrite(
        CLAIMS_TABLE, silver_claims(latest_per_key(feed, keys, FEED_ORDER)), YEAR_MONTH
    )


def claims_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed row, including duplicates, with parsed dates and amounts."""
    claims = standardize_claims(load_table(spark, data_dir, "claim_feed"))
    return claims.select(*_FEED_IDS, *_DESCRIPTIVE_COLUMNS, *_DERIVED_COLUMNS)


def claims_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each claim if it has a facility and positive spending."""
    return current_claims(load_table(spark, data_dir, "claim_feed"))


def claims_fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's ids, categories and footnotes with missing values normalized to null or ``Unknown``."""
    return fill_unknown(load_table(spark, data_dir, "claim_feed")).select(
        "record_id",
        "facility_id",
        "patient_id",
        "facility_name",
        "state",
        "claim_type",
        "footnote",
        "filled_cells",
    )


def claims_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver claims table from the CSV extracts, with one typed row per facility."""
    silver = Layer.scratch(spark, "silver")
    write_silver_claims(landed_files(spark, data_dir, "claim_files"), silver)
    return silver.read(CLAIMS_TABLE).select(*_DESCRIPTIVE_COLUMNS, *_DERIVED_COLUMNS)


def claims_latest_per_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver claims table from the feed, deduplicated to one typed row per facility."""
    silver = Layer.scratch(spark, "silver")
    write_silver_claims_from_feed(
        load_table_with_schema_check(spark, data_dir, "claim_feed"), silver
    )
    return (
        silver.read(CLAIMS_TABLE)
        .select(*_FEED_IDS, *_DESCRIPTIVE_COLUMNS, *_DERIVED_COLUMNS)
        .drop("end_date_raw")
    )
