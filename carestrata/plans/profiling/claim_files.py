"""Per-file profiling of the claims extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    forall,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from carestrata.functions.csv_text import csv_cells
from carestrata.functions.measures import percent
from carestrata.functions.text import is_missing, parse_integer, parse_number
from carestrata.sources.bronze import landed_files
from carestrata.sources.csv_files import split_csv_files


def inferred_type(
    row_count: Column, value_count: Column, all_integers: Column, all_numbers: Column
) -> Column:
    """Infer the pandas-style dtype of a text column. Integer columns with missing values are promoted to float."""
    return (
        when(row_count == 0, "object")
        .when((value_count == row_count) & all_integers, "int64")
        .when(all_numbers, "float64")
        .otherwise("object")
    )


def profile_csv_files(files: DataFrame) -> DataFrame:
    """Return the null percentage, null rank, inferred type and distinct count for each file and header column.

    Each file is profiled within the task that reads it, which avoids a shuffle.
    """
    row_count = col("row_count")

    def get_column_values(_: Column, index: Column) -> Column:
        return F.filter(
            transform("records", lambda record: get(record, index)),
            lambda cell: ~is_missing(cell),
        )

    def compute_stats(values: Column, index: Column) -> Column:
        all_integers = forall(values, lambda cell: parse_integer(cell).isNotNull())
        all_numbers = forall(values, lambda cell: parse_number(cell).isNotNull())
        return struct(
            size(values).alias("value_count"),
            (index + 1).alias("column_no"),
            get("header", index).alias("header"),
            inferred_type(row_count, size(values), all_integers, all_numbers).alias(
                "inferred_type"
            ),
            size(array_distinct(values)).cast("bigint").alias("distinct_count"),
        )

    stats_by_null_rank = sort_array(
        transform(transform("header", get_column_values), compute_stats)
    )
    return (
        split_csv_files(files)
        .withColumns(
            {
                "records": transform("lines", csv_cells),
                "row_count": size("lines").cast("bigint"),
            }
        )
        .select(
            "file_id",
            row_count,
            posexplode(stats_by_null_rank).alias("emptier_columns", "column"),
        )
        .select(
            "file_id",
            "column.column_no",
            "column.header",
            row_count,
            percent(row_count - col("column.value_count"), row_count).alias("null_pct"),
            (col("emptier_columns") + 1).alias("null_rank"),
            "column.inferred_type",
            "column.distinct_count",
        )
    )


def summarize_profile(
    profile: DataFrame,
    null_limit: int = 10,
    type_limit: int = 10,
    distinct_limit: int = 5,
) -> DataFrame:
    """Summarize a profile in long format, as ``measure`` and ``value`` rows.

    Includes null percentages for the ``null_limit`` columns with the most nulls, inferred types for the first
    ``type_limit`` columns, and distinct counts for the first ``distinct_limit`` columns.
    """
    measure_filters = {
        "null_pct": col("null_rank") <= null_limit,
        "inferred_type": col("column_no") <= type_limit,
        "distinct_count": col("column_no") <= distinct_limit,
    }
    rounded = profile.withColumn("null_pct", col("null_pct").cast("decimal(5, 2)"))
    entries = [
        when(
            condition,
            struct(lit(name).alias("measure"), col(name).cast("string").alias("value")),
        )
        for name, condition in measure_filters.items()
    ]
    return rounded.select("*", inline(array_compact(array(*entries)))).drop(
        "null_rank", *measure_filters
    )


def profile_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null percentage, inferred type and distinct count for each column of each claims file."""
    return profile_csv_files(landed_files(spark, data_dir, "claim_files"))


def profile_claim_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each claims file: ten sparsest columns, types of the first ten, distinct counts of the first five."""
    return summarize_profile(profile_claim_files(spark, data_dir))
