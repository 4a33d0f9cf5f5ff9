"""A table with one row per key that supports frequent small upserts without a full rewrite."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from carestrata.operators.dedup import latest_per_key
from carestrata.operators.joins import skew_safe_join
from carestrata.sinks.versioned import VersionedTable

# Session config key and default for a new table's bucket count. Existing tables keep their original count.
BUCKETS_SETTING = "spark.carestrata.state.buckets"
DEFAULT_BUCKETS = 16


class KeyedTable:
    """A merge-on-read table that keeps the latest row per key, ranked by the ``order`` columns.

    Each upsert compacts the most recent loads together with its own rows, following a binary counter
    schedule: every second upsert merges one earlier load, every fourth merges two, and so on. After ``n``
    upserts, a row has been rewritten at most ``log2(n)`` times, and a read merges at most that many loads.
    Loads that this instance wrote and compacted are deleted on the next upsert.

    If a ``lookup`` column is given, the table is hash-bucketed and sorted by it, so a lookup scans only
    the buckets of the requested values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        lookup: str = "",
    ):
        self._stored = (
            VersionedTable(spark, path, ["bucket"], [lookup])
            if lookup
            else VersionedTable(spark, path)
        )
        configured_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        self._buckets = self._stored.version.progress.get("buckets", configured_buckets)
        self._schema, self._lookup = schema, lookup
        self._row_type = StructType.fromDDL(schema)
        self.columns = self._row_type.names
        self.keys = list(keys)
        self.order = list(order)

    def latest_of(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and return the latest row per key."""
        return latest_per_key(df.to(self._row_type), self.keys, self.order)

    def has_batch(self, batch_id: int) -> bool:
        return self._stored.has_batch(batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, skipping it if it was already committed before a restart."""
        if self.has_batch(batch_id):
            return
        self._stored.remove_own_replaced()
        next_version = self._stored.version.number + 1
        folders_to_compact = self._stored.folders_after(
            next_version - (next_version & -next_version)
        )
        if folders_to_compact:
            df = (
                self._stored.read(folders_to_compact)
                .select(self.columns)
                .union(df.to(self._row_type))
            )
        latest_df = self.latest_of(df)
        if self._stored.partition_by:
            latest_df = latest_df.withColumn("bucket", self._bucket())
        self._stored.replace(
            folders_to_compact,
            latest_df,
            {"batch_id": batch_id, "buckets": self._buckets},
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the keys in ``keys_df``."""
        return self.latest_of(self.versions(keys_df))

    def versions(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return current and uncompacted superseded rows, optionally only those matching a row of ``filter_df``."""
        if filter_df is None or not self._stored.exists:
            return self._stored.read_or_empty(self._schema).select(self.columns)
        folders = None
        if self._stored.partition_by and self._lookup in filter_df.columns:
            # Collects at most one row per bucket to the driver.
            folders = self._stored.folders_of(
                filter_df.select(self._bucket()).distinct().collect()
            )
        df = self._stored.read(folders).select(self.columns)
        return skew_safe_join(df, filter_df.distinct(), filter_df.columns, "left_semi")

    def _bucket(self) -> Column:
        lookup_value = col(self._lookup).cast(self._row_type[self._lookup].dataType)
        return pmod(xxhash64(lookup_value), self._buckets).cast("int")
