"""Ingest claims extracts: CSV files whose headers vary by sender and drift over time."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from carestrata.functions.csv_text import csv_cells
from carestrata.functions.text import is_missing, parse_number, sanitized
from carestrata.sinks.tables import Layer
from carestrata.sources.bronze import landed_files
from carestrata.sources.csv_files import csv_records, position_of, split_csv_files
from carestrata.sources.tables import CLAIM_TEXT_COLUMNS
from carestrata.workspace import materialize

log = logging.getLogger(__name__)

# Maps source spending column names to the names used from the silver layer onward.
SPENDING_RENAMES = {
    "avg_spndg_per_ep_hospital": "avg_spending_hospital",
    "avg_spndg_per_ep_state": "avg_spending_state",
    "avg_spndg_per_ep_national": "avg_spending_national",
}
REQUIRED_TEXT_COLUMNS = ("facility_id", "facility_name", "period")
EXPECTED_NAMES = (*REQUIRED_TEXT_COLUMNS, *SPENDING_RENAMES)

OTHER_COLUMNS = "other_columns"


def write_header_audit(
    lines: DataFrame, layer: Layer, table: str, expected: Sequence[str] = EXPECTED_NAMES
) -> DataFrame:
    """Write a header audit table for CSV records read ``with_headers``, and return the data records.

    A file is ``rejected`` if its sanitized column names collide. Files with ``absent`` columns are still read. The
    number of files with each issue is logged. File contents are read once for both outputs.
    """
    lines = materialize(lines, "csv-records")
    missing_cols = when(
        size("names") > 0,
        array_except(lit(list(expected)).cast("array<string>"), "names"),
    )
    headers = (
        lines.filter(col("record_no") == 0)
        .select(
            "file_id",
            "file_path",
            "drop_date",
            "header",
            transform("header", sanitized).alias("names"),
        )
        .withColumns(
            {
                "rejected": size(array_distinct("names")) < size("names"),
                "absent": missing_cols,
            }
        )
    )
    observation = Observation()
    counts = [
        count_if("rejected").alias("rejected"),
        count_if(array_size("absent") > 0).alias("incomplete"),
    ]
    layer.overwrite(table, headers.observe(observation, *counts))
    if rejected := observation.get["rejected"]:
        log.warning(
            "Rejected %d files whose column names collide; they are listed in %s",
            rejected,
            layer.path(table),
        )
    if incomplete := observation.get["incomplete"]:
        log.warning(
            "%d files lack an expected column; they are listed in %s",
            incomplete,
            layer.path(table),
        )
    return lines.filter(col("record_no") > 0).drop("header")


def _count_name_occurrences(name: Column) -> Column:
    return size(F.filter("names", lambda other: other == name))


def summarize_header_variants(files: DataFrame) -> DataFrame:
    """Return each raw header name with its sanitized name, file and collision counts, and first and last drop date."""
    header_mappings = zip_with(
        "header",
        "names",
        lambda raw, clean: struct(
            raw.alias("raw_name"),
            clean.alias("clean_name"),
            (_count_name_occurrences(clean) > 1).alias("collides"),
        ),
    )
    return (
        split_csv_files(files)
        .select("drop_date", inline(array_distinct(header_mappings)))
        .groupBy("raw_name", "clean_name")
        .agg(
            count("*").alias("file_count"),
            count_if("collides").alias("collision_files"),
            F.min("drop_date").alias("first_drop"),
            F.max("drop_date").alias("last_drop"),
        )
    )


def build_schema_report(files: DataFrame) -> DataFrame:
    """Report, per file, whether each expected column appears exactly once and has values of the expected type."""

    def build_check(
        source_col: str, name: str, expected_type: str, invalid_count: Column
    ) -> Column:
        occurrences = _count_name_occurrences(lit(source_col))
        return struct(
            lit(name).alias("column_name"),
            lit(expected_type).alias("expected_type"),
            occurrences.alias("uses"),
            when(occurrences == 1, invalid_count).cast("bigint").alias("bad_cells"),
        )

    def count_non_numeric(source_col: str) -> Column:
        values = transform(
            "records", lambda record: get(record, col(f"at_{source_col}"))
        )
        return size(
            F.filter(
                values, lambda value: ~is_missing(value) & parse_number(value).isNull()
            )
        )

    checks = [
        build_check(name, name, "string", lit(0)) for name in REQUIRED_TEXT_COLUMNS
    ]
    checks += [
        build_check(raw, name, "double", count_non_numeric(raw))
        for raw, name in SPENDING_RENAMES.items()
    ]
    finding = (
        when(col("uses") == 0, "missing_column")
        .when(col("uses") > 1, "ambiguous")
        .when(col("bad_cells") > 0, "type_mismatch")
        .otherwise("ok")
    )
    return (
        split_csv_files(files)
        .withColumn("records", transform("lines", csv_cells))
        .withColumns({f"at_{raw}": position_of(raw) for raw in SPENDING_RENAMES})
        .select("file_id", inline(array(*checks)))
        .select(
            "file_id",
            "column_name",
            "expected_type",
            finding.alias("finding"),
            "bad_cells",
        )
    )


def claim_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all claims files into one DataFrame of string values, matching columns by sanitized name."""
    lines = csv_records(
        landed_files(spark, data_dir, "claim_files"),
        CLAIM_TEXT_COLUMNS,
        with_headers=True,
    )
    records = write_header_audit(
        lines, Layer.scratch(spark, "bronze"), "claim_file_headers"
    )
    return records.select("file_id", "record_no", *CLAIM_TEXT_COLUMNS)


def claim_headers_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw header name and the column it maps to, for tracking schema drift."""
    return summarize_header_variants(landed_files(spark, data_dir, "claim_files"))


def claim_files_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, ambiguous and mistyped columns in each claims file, without rejecting or modifying data."""
    return build_schema_report(landed_files(spark, data_dir, "claim_files"))
