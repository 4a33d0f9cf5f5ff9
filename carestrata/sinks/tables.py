"""Read and write named tables under a base folder.

An overwrite goes to a staging folder, which is swapped in only once the write completes. The previous data moves to
``_replaced`` and is never deleted here, so a bad load can be rolled back; cleanup is left to a retention job.
"""

import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from carestrata.filesystem import FileSystem
from carestrata.session import preferred_settings
from carestrata.workspace import make_unique_path

YEAR_MONTH = ("year", "month")

# On a mounted file system, Hadoop writes a checksum file next to each data file, doubling the file
# count. Parquet pages have their own checksums. HDFS and object stores ignore these options.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_SCHEMA_FILE = "_schema.json"
_COMPLETION_MARKERS = (_SCHEMA_FILE, "_SUCCESS", "_delta_log")
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parallel_write_settings(
    spark: SparkSession, partition_by: Sequence[str]
) -> AbstractContextManager:
    """Limit AQE coalescing so small partitioned writes stay parallel, since file count dominates their cost."""
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    return preferred_settings(spark, settings if partition_by else {})


def frequent_rewrite_settings(spark: SparkSession) -> AbstractContextManager:
    """Tune for frequent rewrites: use zstd, and skip the sort in tasks that write only a few partitions."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.maxConcurrentOutputFileWriters": "8",
    }
    return preferred_settings(spark, settings)


def batched_listing_settings(spark: SparkSession) -> AbstractContextManager:
    """Run partition discovery with one task per core instead of one per folder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return preferred_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files; skewed partitions are split across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


@dataclass(frozen=True)
class Layer:
    """A folder of tables, such as the silver or the gold layer."""

    spark: SparkSession
    location: str
    table_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Layer":
        """Create an empty layer in the cluster's shared folder."""
        return cls(spark, make_unique_path(spark, label))

    def path(self, name: str) -> str:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(
                f"{name!r} can't name a table: it must be one folder inside the layer"
            )
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table has a completed write."""
        return self._complete_folder(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read a table with partition discovery. Raise if it is missing or only partially written."""
        fs = FileSystem(self.spark)
        folder = self._complete_folder(name)
        if folder is None:
            raise FileNotFoundError(
                f"There is no completely written table at {self.path(name)}"
            )
        reader = self.spark.read.format(self.table_format)
        if fs.exists(f"{folder}/{_SCHEMA_FILE}"):
            reader = reader.schema(
                StructType.fromJson(fs.read_json(f"{folder}/{_SCHEMA_FILE}"))
            )
        with batched_listing_settings(self.spark):
            return reader.load(folder)

    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the whole table. If the write fails, the previous data stays readable."""
        fs, path = FileSystem(self.spark), self.path(name)
        if self.table_format == "delta":
            self._write(path, df, partition_by, "static")
            return
        staging_path = f"{self.location}/_drafts/{name}-{uuid.uuid4().hex}"
        self._write(staging_path, df, partition_by, "static")
        if fs.exists(path):
            fs.rename(path, f"{self.location}/_replaced/{name}/{time.time_ns()}")
        fs.rename(staging_path, path)
        self.spark.catalog.refreshByPath(path)

    def overwrite_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Raise if the table is partitioned differently, since a mixed layout would be unreadable.
        """
        fs, current_path = FileSystem(self.spark), self.path(name)
        for column in (*partition_by, None):
            entries = [
                entry.rpartition("/")[2] for entry in fs.glob(f"{current_path}/[!_.]*")
            ]
            if any(
                (entry.partition("=")[0] if "=" in entry else None) != column
                for entry in entries
            ):
                raise ValueError(
                    f"{self.path(name)} isn't partitioned by {', '.join(partition_by)}"
                )
            current_path = f"{current_path}/{min(entries, default='*')}"
        self._write(self.path(name), df, partition_by, "dynamic")

    def drop_partitions(
        self, name: str, partition_by: Sequence[str], should_drop: Callable[..., bool]
    ) -> None:
        """Drop the partitions matching ``should_drop``, which receives each partition value as a string or None."""
        fs = FileSystem(self.spark)
        table_path = self.path(name)
        backup_path = f"{self.location}/_replaced/{name}/partitions-{time.time_ns()}"
        for folder in fs.glob(
            "/".join([table_path, *(f"{column}=*" for column in partition_by)])
        ):
            levels = folder.split("/")[-len(partition_by) :]
            if should_drop(
                *(
                    (
                        None
                        if level.endswith(HIVE_DEFAULT_PARTITION)
                        else level.partition("=")[2]
                    )
                    for level in levels
                )
            ):
                if self.table_format == "delta":
                    raise ValueError(
                        f"{folder} must be removed through its table's own DELETE"
                    )
                fs.rename(folder, "/".join([backup_path, *levels]))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self.overwrite(name, df, partition_by)
        return self.read(name)

    def save_in_catalog(self, name: str, df: DataFrame) -> None:
        """Overwrite the whole table and register it in the session catalog so SQL can query it by name."""
        path = FileSystem(self.spark).absolute(self.path(name))
        df.write.saveAsTable(name, self.table_format, "overwrite", path=path)

    def stream_writer(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Return a writer that appends a stream to the table. Readers see only committed batches."""
        self._keep_schema(self.path(name), df)
        writer = repartition_for_write(df, partition_by).writeStream.format(
            self.table_format
        )
        return writer.option("path", self.path(name)).partitionBy(*partition_by)

    def _complete_folder(self, name: str) -> str | None:
        """Return the fully written table's folder, if any. Use the latest backup if a swap stopped between renames."""
        fs, folder = FileSystem(self.spark), self.path(name)
        if not fs.exists(folder) and fs.glob(
            f"{self.location}/_drafts/{name}-*/{_SCHEMA_FILE}"
        ):
            folder = max(
                fs.glob(f"{self.location}/_replaced/{name}/[0-9]*"), default=folder
            )
        return (
            folder
            if any(fs.exists(f"{folder}/{marker}") for marker in _COMPLETION_MARKERS)
            else None
        )

    def _write(
        self,
        folder: str,
        df: DataFrame,
        partition_by: Sequence[str],
        overwrite_mode: str,
    ) -> None:
        writer = repartition_for_write(df, partition_by).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        if self.table_format == "parquet":
            writer = writer.options(**NO_CHECKSUM_OPTIONS)
        with parallel_write_settings(self.spark, partition_by):
            writer.save(
                folder, self.table_format, "overwrite", list(partition_by) or None
            )
        self._keep_schema(folder, df)

    def _keep_schema(self, folder: str, df: DataFrame) -> None:
        """Write a schema sidecar file, since partition paths are untyped and an empty table has no data files."""
        fs = FileSystem(self.spark)
        if self.table_format != "delta" and not fs.exists(f"{folder}/{_SCHEMA_FILE}"):
            fs.publish_json(f"{folder}/{_SCHEMA_FILE}", df.schema.jsonValue())
