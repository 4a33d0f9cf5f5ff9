"""Declarative column tests: not null, unique and accepted values. All tests on a table run in a single scan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from carestrata.functions.text import as_column
from carestrata.sources.literals import create_literal_df


@dataclass(frozen=True)
class ColumnTest:
    """A test that fails values matching the ``suspect`` predicate that occur in at least ``min_records`` rows."""

    name: str
    column: str
    suspect: Callable[[Column], Column]
    min_records: int = 1


def not_null(column: str) -> ColumnTest:
    return ColumnTest("not_null", column, isnull)


def unique(column: str) -> ColumnTest:
    """Require the column to have no duplicate values. Nulls are ignored."""
    return ColumnTest("unique", column, isnotnull, min_records=2)


def accepted_values(column: str, values: Sequence) -> ColumnTest:
    """Require each value to exactly match one of ``values``. Nulls are ignored."""
    return ColumnTest(
        "accepted_values", column, lambda value: ~value.isin(list(values))
    )


def find_failing_values(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return ``test_name``, ``column_name``, ``failing_value`` and ``n_records`` for each failing value."""
    test_structs = [
        struct(
            lit(test.name).alias("test_name"),
            lit(test.column).alias("column_name"),
            as_column(test.column).cast("string").alias("failing_value"),
            lit(test.min_records).alias("min_records"),
            test.suspect(as_column(test.column)).alias("suspect"),
        )
        for test in tests
    ]
    return (
        df.select(inline(array(*test_structs)))
        .filter("suspect")
        .groupBy("test_name", "column_name", "failing_value", "min_records")
        .agg(count("*").alias("n_records"))
        .filter(col("n_records") >= col("min_records"))
        .drop("min_records")
    )


def count_failures(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return one row per test. ``failures`` counts distinct failing values, except that failing nulls count per row."""
    failure_count = when(col("failing_value").isNull(), col("n_records")).otherwise(1)
    failures = find_failing_values(df, tests).select(
        "column_name", "test_name", failure_count.alias("failures")
    )
    zero_counts = create_literal_df(
        df.sparkSession,
        [(test.column, test.name, 0) for test in tests],
        "column_name string, test_name string, failures bigint",
    )
    return (
        failures.unionByName(zero_counts)
        .groupBy("column_name", "test_name")
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )
