"""Crash-safe Parquet tables with atomic commits, for jobs that read and update the same table.

Spark can't overwrite files it is reading, and its overwrite isn't atomic. Instead, each commit writes
to a new ``load=<id>`` folder and then publishes a small manifest listing the active folders. Readers
use the latest manifest, so they always see a consistent snapshot. Only one writer per table is
supported at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, substring_index
from pyspark.sql.types import StructType

from carestrata.filesystem import FileSystem
from carestrata.sinks.tables import (
    NO_CHECKSUM_OPTIONS,
    HIVE_DEFAULT_PARTITION,
    Layer,
    batched_listing_settings,
    repartition_for_write,
    parallel_write_settings,
)
from carestrata.sources.literals import create_empty_df

# Sequence column that orders the rows of a merged table by recency.
MERGE_ORDER = "_merge_order"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


@dataclass(frozen=True)
class Version:
    """A table manifest: the active folders, oldest first, and the writer's progress metadata."""

    number: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A table at ``path``, optionally partitioned by integer or date columns. The first write fixes the partitioning.

    If ``sort_by`` is given, rows are sorted by those columns within each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._system = FileSystem(spark)
        self.path = self._system.absolute(path)
        latest = self._newest_number()
        self.version = (
            Version(**self._system.read_json(self._list_file(latest)))
            if latest
            else Version()
        )
        self.partition_by = tuple(self.version.partition_by if latest else partition_by)
        self._sort_by = tuple(sort_by)
        self._own_folders: set[str] = set()

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return StructType.fromJson(self.version.schema)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the progress metadata records this micro-batch as already committed.

        A stream replays at most its last batch. A lower ID means its checkpoint was lost, so this raises:
        skipping the batch would silently drop new rows.
        """
        last_id = self.version.progress.get("batch_id", -1)
        if batch_id < last_id:
            raise ValueError(
                f"{self.path} has batch {last_id} of another checkpoint and can't take batch {batch_id}"
            )
        return batch_id == last_id

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to a subset of its folders."""
        return self._scan(
            "parquet", self.schema, self.version.folders if folders is None else folders
        )

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame with ``schema`` if the table doesn't exist yet."""
        return self.read() if self.exists else create_empty_df(self.spark, schema)

    def files(self) -> DataFrame:
        """Return the ``path``, ``length`` and partition columns of each active data file."""
        schema = StructType(
            [
                *StructType.fromDDL(_LISTING_SCHEMA),
                *(self.schema[name] for name in self.partition_by),
            ]
        )
        return self._scan("binaryFile", schema, self.version.folders).select(
            "path", "length", *self.partition_by
        )

    def folders_of(self, partitions: Collection[Sequence]) -> list[str]:
        """Return the active folders of the given partitions, each a sequence of ``partition_by`` values."""
        partition_paths = {
            "/".join(
                f"{column}={HIVE_DEFAULT_PARTITION if value is None else value}"
                for column, value in zip(self.partition_by, values, strict=True)
            )
            for values in partitions
        }
        return [
            name
            for name in self.version.folders
            if name.partition("/")[2] in partition_paths
        ]

    def folders_after(self, version: int) -> list[str]:
        """Return the active folders written after ``version``."""
        return [
            name
            for name in self.version.folders
            if int(name.removeprefix("load=v").partition("-")[0]) > version
        ]

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted folders, which a retention job may delete between runs."""
        unreferenced = set(self._written_folders("*")) - set(self.version.folders)
        return [f"{self.path}/{name}" for name in sorted(unreferenced)]

    def remove_own_replaced(self) -> None:
        """Delete superseded folders written by this instance. Only safe once no reader still needs them."""
        for name in self._own_folders - set(self.version.folders):
            fs, folder_path = self._system.resolve(f"{self.path}/{name}")
            fs.delete(folder_path, True)
            self._own_folders.remove(name)

    def folder_of_row(self) -> Column:
        """Return an expression for the source folder of each row from :meth:`read`."""
        depth = 1 + len(self.partition_by)
        return substring_index(
            substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )

    def append(
        self,
        df: DataFrame,
        progress: Mapping | None = None,
        apart_by: Column | None = None,
    ) -> None:
        """Append rows. If ``apart_by`` is given (e.g. a delivery date), each value is written to separate files."""
        self._commit(df, (), progress, apart_by=apart_by)

    def overwrite(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Overwrite the whole table."""
        self._commit(df, self.version.folders, progress)

    def replace(
        self,
        folders: Collection[str],
        df: DataFrame,
        progress: Mapping | None = None,
        apart_by: Column | None = None,
        cluster: bool = True,
    ) -> None:
        """Atomically replace ``folders`` with ``df``. Set ``cluster=False`` to write without repartitioning."""
        self._commit(df, folders, progress, apart_by, cluster)

    def _list_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        upper = 1
        while self._system.exists(self._list_file(upper)):
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates, True, key=lambda n: not self._system.exists(self._list_file(n))
        )

    def _scan(
        self, file_format: str, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.path}/{name}" for name in folders]
        with batched_listing_settings(self.spark):
            df = self.spark.read.load(
                paths, file_format, schema.add("load", "string"), basePath=self.path
            )
        return df.drop("load")

    def _written_folders(self, load_pattern: str) -> list[str]:
        pattern = "/".join(
            [
                f"{self.path}/load={load_pattern}",
                *(f"{name}=*" for name in self.partition_by),
            ]
        )
        depth = 1 + len(self.partition_by)
        return [
            "/".join(path.split("/")[-depth:]) for path in self._system.glob(pattern)
        ]

    def _enforce_schema(self, df: DataFrame) -> None:
        expected_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        mismatched_columns = sorted(
            {name for name, _ in set(expected_types.items()) ^ set(df.dtypes)}
        )
        if mismatched_columns:
            raise ValueError(
                f"The rows don't fit the schema of {self.path} in: {', '.join(mismatched_columns)}"
            )

    def _commit(
        self,
        df: DataFrame,
        replaced_folders: Collection[str],
        progress: Mapping | None,
        apart_by: Column | None = None,
        cluster: bool = True,
    ) -> None:
        replaced_folders = set(replaced_folders)
        retained_folders = [
            name for name in self.version.folders if name not in replaced_folders
        ]
        if retained_folders:
            self._enforce_schema(df)
        version_number = self.version.number + 1
        load_id = f"v{version_number}-{uuid.uuid4().hex[:12]}"
        load_col = (
            lit(load_id)
            if apart_by is None
            else concat_ws("-", lit(load_id), apart_by.cast("string"))
        )
        partition_cols = ["load", *self.partition_by]
        output_df = df.withColumn("load", load_col)
        if cluster and self.partition_by:
            output_df = repartition_for_write(output_df, partition_cols)
        if self._sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *self._sort_by)
        with parallel_write_settings(df.sparkSession, self.partition_by):
            output_df.write.options(**NO_CHECKSUM_OPTIONS).parquet(
                self.path, mode="append", partitionBy=partition_cols
            )
        version = Version(
            version_number,
            df.schema.jsonValue(),
            list(self.partition_by),
            retained_folders + self._written_folders(f"{load_id}*"),
            {**self.version.progress, **(progress or {})},
        )
        self._system.publish_json(self._list_file(version_number), asdict(version))
        self._own_folders.update(version.folders[len(retained_folders) :])
        self.version = version


class MergedLayer(Layer):
    """A layer that exposes versioned (updated in place) and full-refresh tables through one read interface."""

    def merged_table(
        self, name: str, partition_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Open or create a versioned table. Raise for a full-refresh table, as a mixed layout would be unreadable."""
        if self.table_format != "parquet":
            raise ValueError(
                f"Tables that are changed in place are Parquet, not {self.table_format}"
            )
        entries = FileSystem(self.spark).glob(f"{self.path(name)}/[!_.]*")
        if not all(entry.rpartition("/")[2].startswith("load=") for entry in entries):
            raise ValueError(
                f"{self.path(name)} holds a table that is rebuilt whole and can't be changed in place"
            )
        return VersionedTable(self.spark, self.path(name), partition_by)

    def read(self, name: str) -> DataFrame:
        if self._is_merged(name):
            return VersionedTable(self.spark, self.path(name)).read().drop(MERGE_ORDER)
        return super().read(name)

    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table. Raise for a versioned table, since that would undo its merges or erasures."""
        if self._is_merged(name):
            raise ValueError(
                f"{self.path(name)} is changed in place and can't be rebuilt"
            )
        super().overwrite(name, df, partition_by)

    def _is_merged(self, name: str) -> bool:
        return bool(
            FileSystem(self.spark).glob(f"{self.path(name)}/{{_versions,load=v1-*}}")
        )
