"""Daily validation that every registered source delivered readable data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_size,
    col,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from carestrata.functions.csv_text import csv_cells
from carestrata.functions.measures import coalesce_zero
from carestrata.functions.text import is_missing
from carestrata.sources.bronze import Bronze, list_delivery_dates
from carestrata.sources.csv_files import split_csv_files
from carestrata.sources.json_files import COUNT_ONLY_ARRAY_TYPE, parse_documents
from carestrata.sources.literals import create_literal_df
from carestrata.sources.registry import KNOWN_FORMATS, Source, registry_from_table

# The array field that holds the records in each JSON format.
RECORD_ARRAY_FIELDS = {"json": "studies", "fhir_json": "entry"}


def _match_source(source: Source) -> Column:
    """Return the source name, format and run date for a matching file. An undated template matches every date."""
    path = col("file_path")
    run_date = source.date_in(path) if source.is_dated else lit(None).cast("date")
    matches = (
        source.owns(path, run_date)
        if source.is_dated
        else path.startswith(source.path_template)
    )
    return when(matches, struct(lit(source.name), lit(source.format), run_date))


def _file_statistics(files: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Count records and missing values per file and matching source, parsing the file in that source's format."""
    match_type = "struct<source_name: string, source_format: string, run_date: date>"
    matches = [_match_source(source).cast(match_type) for source in sources] or [
        lit(None).cast(match_type)
    ]
    matched_files = files.select(
        col("body").alias("text"), inline(array_compact(array(*matches)))
    )

    source_format = col("source_format")
    num_cols = size("header")

    def count_missing(line: Column) -> Column:
        return num_cols - size(
            F.filter(
                F.slice(csv_cells(line), 1, num_cols), lambda cell: ~is_missing(cell)
            )
        )

    csv_parsed = split_csv_files(
        matched_files.withColumn("body", when(source_format == "csv", col("text")))
    )
    parsed = parse_documents(
        csv_parsed.withColumn(
            "body", when(source_format.isin(*RECORD_ARRAY_FIELDS), col("text"))
        ),
        ", ".join(
            f"{name}: {COUNT_ONLY_ARRAY_TYPE}" for name in RECORD_ARRAY_FIELDS.values()
        ),
    )
    records = when(source_format == "csv", size("lines"))
    for json_format, name in RECORD_ARRAY_FIELDS.items():
        records = records.when(
            source_format == json_format, array_size(f"document.{name}")
        )
    nulls = aggregate(
        "lines", lit(0).cast("bigint"), lambda acc, line: acc + count_missing(line)
    )
    return parsed.select(
        "source_name",
        "source_format",
        "run_date",
        records.alias("records"),
        nulls.alias("nulls"),
    )


def verdicts(counts: DataFrame) -> DataFrame:
    """Sum ``files``, ``records`` and ``nulls`` per source and run date, and derive the validation status."""
    totals = counts.groupBy("source_name", "source_format", "run_date").agg(
        *(
            coalesce_zero(F.sum(name)).alias(name)
            for name in ("files", "records", "nulls")
        )
    )
    has_files = col("files") > 0
    is_known_format = col("source_format").isin(*KNOWN_FORMATS)
    status = (
        when(~has_files, "missing")
        .when(~is_known_format, "unknown_format")
        .when(col("records") == 0, "empty")
        .otherwise("passed")
    )
    return totals.select(
        "source_name",
        "run_date",
        col("files").alias("file_count"),
        when(has_files & is_known_format, col("records")).alias("row_count"),
        when(has_files & is_known_format, col("nulls")).alias("null_count"),
        status.alias("status"),
    )


def validate_sources(
    bronze: Bronze, sources: Sequence[Source], run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Return one result per source and run date: ``missing``, ``unknown_format``, ``empty`` or ``passed``.

    ``run_dates`` defaults to every date that has a delivery. All sources and dates share one
    scan, and failures are returned as rows, so one bad source doesn't block the others.
    """
    files = bronze.all_files(run_dates)
    dates = lit(
        list_delivery_dates(files) if run_dates is None else sorted(set(run_dates))
    ).cast("array<date>")
    expected_sources = create_literal_df(
        bronze.spark,
        [(source.name, source.format) for source in sources],
        "source_name string, source_format string",
    )
    file_stats = _file_statistics(files, sources).withColumn("files", lit(1))
    run_date = col("run_date")
    return verdicts(
        file_stats.unionByName(expected_sources, allowMissingColumns=True)
        .withColumn(
            "run_date",
            explode(when(run_date.isNull(), dates).otherwise(array(run_date))),
        )
        .filter(array_contains(dates, run_date))
    )


def ingestion_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, row and null counts and a validation status per registered source and delivery date."""
    return validate_sources(
        Bronze(spark, data_dir), registry_from_table(spark, data_dir)
    )
