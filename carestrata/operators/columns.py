"""DataFrame operations that span multiple columns."""

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when

from carestrata.functions.text import sanitize_name


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Sanitize all column names in one projection. Raise ``ValueError`` if the sanitized names collide."""
    names = [sanitize_name(name) for name in df.columns]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"Several columns would be named: {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown moves an ordinary filter below a projection by inlining the projection's
    expressions, so text would be parsed again for each reference. A generator is not pushed down.
    """
    return df.select("*", explode(when(condition, array(lit(0)))).alias("_kept")).drop(
        "_kept"
    )
