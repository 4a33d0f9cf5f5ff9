"""Validate, profile or load one delivery by path, such as a bulk export or a single file."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    regexp_extract,
)

from carestrata.filesystem import FileSystem
from carestrata.functions.text import as_column, is_missing
from carestrata.operators.columns import sanitize_columns
from carestrata.operators.dedup import latest_per_key
from carestrata.operators.profiles import profile_columns
from carestrata.operators.schema_check import check_schema
from carestrata.plans.bronze.claim_files import EXPECTED_NAMES
from carestrata.plans.bronze.validation import RECORD_ARRAY_FIELDS, verdicts
from carestrata.plans.profiling.claim_files import summarize_profile
from carestrata.plans.profiling.documents import count_resource_types, profile_studies
from carestrata.plans.silver.claims import CLAIMS_TABLE, silver_claims
from carestrata.plans.silver.patients import write_silver_patients
from carestrata.plans.silver.trials import write_silver_trials
from carestrata.sinks.tables import YEAR_MONTH, Layer
from carestrata.sources.bronze import Bronze
from carestrata.sources.fhir import read_resources
from carestrata.sources.json_files import COUNT_ONLY_ARRAY_TYPE, parse_documents
from carestrata.sources.literals import create_literal_df, create_empty_df
from carestrata.sources.plain_files import (
    FILE_PATH,
    arrival_time,
    read_csv_text,
    read_json_bodies,
    with_inferred_types,
)
from carestrata.sources.registry import Source, require_known_format
from carestrata.sources.trials import read_studies


def validate_export(
    bronze: Bronze,
    source: Source,
    run_date: date,
    one_per_line: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Validate a source's delivery for a date and return the result for the audit log. CSVs must share a header."""
    spark = bronze.spark
    path = bronze.location + source.path_for(run_date).removeprefix(bronze.path_prefix)
    file_count = FileSystem(spark).count_files(path)
    counts = create_literal_df(
        spark, [(file_count, 0, 0)], "files bigint, records bigint, nulls bigint"
    )
    if file_count and source.format == "csv":
        raw_df = read_csv_text(spark, path, multi_line)
        null_count = sum(
            (is_missing(name).cast("int") for name in raw_df.columns), lit(0)
        )
        counts = counts.union(raw_df.select(lit(0), lit(1), null_count))
    elif file_count and source.format in RECORD_ARRAY_FIELDS:
        field = RECORD_ARRAY_FIELDS[source.format]
        documents = parse_documents(
            read_json_bodies(spark, path, one_per_line),
            f"{field}: {COUNT_ONLY_ARRAY_TYPE}",
        )
        counts = counts.union(
            documents.select(lit(0), array_size(f"document.{field}"), lit(0))
        )
    metadata = {
        "source_name": source.name,
        "source_format": source.format,
        "run_date": run_date,
    }
    return verdicts(
        counts.withColumns({name: lit(value) for name, value in metadata.items()})
    )


def summarize_dated_exports(
    spark: SparkSession, folders: str, text_columns: Sequence[str]
) -> DataFrame:
    """Summarize the CSV exports in date-suffixed folders matching a glob. Fields may contain line breaks.

    Returns row, missing value and multiline record counts and the total length of ``text_columns`` per ``drop_date``.
    These act as control totals: a reader that splits multiline records or trims fields won't reproduce them.
    """
    if not FileSystem(spark).count_files(folders):
        metrics = ("row_count", "null_count", "multiline_records", "text_length")
        return create_empty_df(
            spark,
            ", ".join(["drop_date date", *(f"{name} bigint" for name in metrics)]),
        )
    raw_df = read_csv_text(spark, folders, multi_line=True, with_path=True)
    data_columns = [as_column(name) for name in raw_df.columns if name != FILE_PATH]
    drop_date = regexp_extract(FILE_PATH, r"(\d{4}-\d\d-\d\d)/[^/]+$", 1).try_cast(
        "date"
    )
    return raw_df.groupBy(drop_date.alias("drop_date")).agg(
        count("*").alias("row_count"),
        F.sum(sum(is_missing(column).cast("int") for column in data_columns)).alias(
            "null_count"
        ),
        count_if(concat_ws("", *data_columns).contains("\n")).alias(
            "multiline_records"
        ),
        F.sum(length(concat_ws("", *map(as_column, text_columns)))).alias(
            "text_length"
        ),
    )


def write_silver_claims_from_export(
    text: DataFrame, silver: Layer, received_at: datetime | None = None
) -> None:
    """Overwrite ``hospital_claims`` with one export row per facility. Missing columns are reported and set to null.

    All rows share an arrival time, so deduplication keeps the latest period end and breaks ties on column values.
    """
    sanitized_df = sanitize_columns(text)
    schema_findings = check_schema(
        sanitized_df, dict.fromkeys(EXPECTED_NAMES, "string"), "The export"
    )
    null_columns = {
        finding.column: lit(None).cast("string") for finding in schema_findings
    }
    claims = silver_claims(
        sanitized_df.withColumns(
            {**null_columns, "received_at": arrival_time(received_at)}
        )
    )
    latest_claims = latest_per_key(
        claims, ["facility_id"], ["standardized_date"], break_ties=True
    )
    silver.overwrite(CLAIMS_TABLE, latest_claims, YEAR_MONTH)


def load_export(
    path: str,
    source_format: str,
    silver: Layer,
    one_per_line: bool = False,
    received_at: datetime | None = None,
    multi_line: bool = False,
) -> None:
    """Overwrite the silver table for the given format: claims (csv), patients (fhir_json) or trials (json)."""
    require_known_format(source_format)
    if source_format == "csv":
        write_silver_claims_from_export(
            read_csv_text(silver.spark, path, multi_line), silver, received_at
        )
    else:
        write = (
            write_silver_patients
            if source_format == "fhir_json"
            else write_silver_trials
        )
        write(read_json_bodies(silver.spark, path, one_per_line, received_at), silver)


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's row count, null rate, type and distinct count, in the same layout as a file profile."""
    columns = create_literal_df(
        df.sparkSession,
        [
            (position, name, dtype)
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ],
        "column_no int, column_name string, inferred_type string",
    )
    return columns.join(profile_columns(df, df.columns), "column_name").select(
        "column_no",
        col("column_name").alias("header"),
        "row_count",
        col("missing_pct").alias("null_pct"),
        col("missing_rank").alias("null_rank"),
        "inferred_type",
        "distinct_count",
    )


def profile_export(
    spark: SparkSession,
    path: str,
    source_format: str,
    one_per_line: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Return a format-specific summary profile of an export."""
    require_known_format(source_format)
    if source_format == "csv":
        return summarize_profile(
            profile_table(with_inferred_types(read_csv_text(spark, path, multi_line)))
        )
    bodies = read_json_bodies(spark, path, one_per_line)
    if source_format == "json":
        return profile_studies(read_studies(bodies))
    return count_resource_types(read_resources(bodies))
