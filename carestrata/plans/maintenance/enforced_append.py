"""Append claims extracts to a table with schema enforcement. Each file is appended atomically or rejected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, exists, size, when

from carestrata.functions.csv_text import csv_cells
from carestrata.sinks.versioned import VersionedTable
from carestrata.sources.bronze import landed_files
from carestrata.sources.csv_files import (
    cell_at,
    csv_records,
    position_of,
    split_csv_files,
)
from carestrata.sources.tables import EXTRACT_COLUMNS
from carestrata.workspace import materialize, make_unique_path


def validate_files(
    files: DataFrame,
    allowed_cols: Sequence[str] = EXTRACT_COLUMNS,
    key_col: str = "facility_id",
) -> DataFrame:
    """Return each file's ``record_count`` and ``outcome``: the first validation rule it fails, or ``appended``."""
    has_null_key = exists(
        "lines", lambda line: cell_at(csv_cells(line), position_of(key_col)).isNull()
    )
    outcome = (
        when(size("lines") == 0, "no_records")
        .when(col("header_collision"), "header_collision")
        .when(exists("names", lambda name: ~name.isin(*allowed_cols)), "unknown_column")
        .when(has_null_key, "null_key")
        .otherwise("appended")
    )
    record_count = size("lines").cast("bigint")
    return split_csv_files(files).select(
        "file_id", outcome.alias("outcome"), record_count.alias("record_count")
    )


def append_extracts(files: DataFrame, table: VersionedTable) -> DataFrame:
    """Append the valid files that aren't in the table yet, and return the outcome for every file.

    All files in a call are committed together, so an interrupted run never leaves a file partially appended.
    """
    validation_results = materialize(validate_files(files), "verdicts")
    skipped_ids = validation_results.filter(col("outcome") != "appended").select(
        "file_id"
    )
    if table.exists:
        skipped_ids = skipped_ids.union(
            validation_results.join(
                table.read().select("file_id").distinct(), "file_id"
            ).select("file_id")
        )
    records = csv_records(
        files.join(skipped_ids, "file_id", "left_anti"), EXTRACT_COLUMNS
    )
    table.append(records.select("file_id", *EXTRACT_COLUMNS))
    stored_counts = (
        table.read().groupBy("file_id").agg(count("*").alias("rows_appended"))
    )
    return validation_results.join(stored_counts, "file_id", "left").fillna(
        {"rows_appended": 0}
    )


def claim_files_enforced_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid claims files, and return each file's validation outcome and stored row count."""
    table = VersionedTable(spark, make_unique_path(spark, "claim-extracts"))
    return append_extracts(landed_files(spark, data_dir, "claim_files"), table)
