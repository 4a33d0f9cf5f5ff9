"""Skew-safe equi-joins, and synthetic join keys for tables with no common key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from carestrata.functions.text import as_column

# Number of distinct values in a synthetic join key.
BRIDGE_BUCKETS = 10

# Per-executor memory limit for a filter's broadcast keys, and the overhead per key on top of its text.
MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_KEY = 48


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner or left (outer, semi or anti) join that lets AQE split skewed partitions.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle. An input that
    was just deduplicated or aggregated by the join key has its partitioning reused instead, so a hot key
    ends up in one task. Adding a hash of the keys to the join condition prevents that reuse.
    No join hint is set, so a side is broadcast only when Spark finds it small enough.
    """
    renames = {key: f"_right_{key}" for key in keys}
    # Equal numbers of different types hash differently, so widen each pair of keys to a common type.
    left_keys = [
        coalesce(key, lit(None).cast(right.schema[key].dataType)) for key in keys
    ]
    right_keys = [
        coalesce(renames[key], lit(None).cast(left.schema[key].dataType))
        for key in keys
    ]
    conditions = [xxhash64(*left_keys) == xxhash64(*right_keys)]
    conditions += [
        lhs.eqNullSafe(rhs) if nulls_match else lhs == rhs
        for lhs, rhs in zip(left_keys, right_keys)
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


class KeyFilter:
    """Filters large tables with a semi or anti join against a materialized key set. Null keys never match.

    The key set's size is estimated once. If it fits within ``MAX_BROADCAST_BYTES``, it is broadcast to avoid
    shuffling the filtered table. Larger key sets use a shuffle join, with the same result.
    """

    def __init__(self, keys_df: DataFrame):
        size_bytes = keys_df.agg(
            F.sum(octet_length(concat_ws("", *keys_df.columns)) + _BYTES_PER_KEY)
        ).first()[0]
        self._keys = keys_df
        self.shuffles = (size_bytes or 0) > MAX_BROADCAST_BYTES

    def listed(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.shuffles:
            return skew_safe_join(df, self._keys, self._keys.columns, how)
        return df.join(broadcast(self._keys), self._keys.columns, how).select(
            *map(as_column, df.columns)
        )


def drop_overlapping_columns(
    right: DataFrame, left: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the non-key columns of ``right`` that a join with ``left`` would duplicate."""
    return right.drop(*(name for name in left.columns if name not in keys))


def add_synthetic_join_keys(
    numbered_df: DataFrame,
    bucketed_df: DataFrame,
    key: str,
    bucket_by: str,
    buckets: int = BRIDGE_BUCKETS,
) -> tuple[DataFrame, DataFrame]:
    """Add a synthetic string join key, in the column ``key``, to two tables with no common key.

    Rows of ``numbered_df`` are numbered from 1, ordered by their original ``key``. Rows of ``bucketed_df``
    get a number below ``buckets`` from the MD5 of ``bucket_by``, independent of partitioning. Only the
    first ``buckets - 1`` numbered rows can match, so they are selected with a distributed top-k and
    broadcast, which avoids a global sort.
    """
    top_k_df = numbered_df.orderBy(key).limit(buckets - 1)
    row_number = F.row_number().over(Window.orderBy(key))
    digest = conv(substring(md5(col(bucket_by).cast("string")), 1, 8), 16, 10).cast(
        "bigint"
    )
    return (
        broadcast(top_k_df.withColumn(key, row_number.cast("string"))),
        bucketed_df.withColumn(key, pmod(digest, lit(buckets)).cast("string")),
    )
