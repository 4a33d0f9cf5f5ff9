"""Read landed files as rows of ``file_id``, ``file_path``, ``drop_date``, ``received_at`` and ``body``.

A bronze location uses one of two layouts, and every job supports both:

* dated folders, ``<location>/<folder>/<yyyy-MM-dd>/<file>``, as delivered by the source systems;
* landing tables, ``<location>/<kind>.parquet``, with one row per file. This layout suits large
  volumes, where listing and opening small files would cost more than parsing them.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    replace,
    split,
    substring_index,
    timestamp_seconds,
    unix_date,
    url_decode,
    xxhash64,
)

from carestrata.filesystem import FileSystem
from carestrata.sources.literals import create_empty_df
from carestrata.sources.tables import (
    FILE_TABLES,
    LANDED_FILE_SCHEMA,
    load_table,
    get_table_path,
)

# Folder glob patterns for each file kind, matching e.g. both claims and partner_claims.
DEFAULT_FOLDERS = {
    "claim_files": ("*claims",),
    "patient_bundles": ("*patients",),
    "trial_documents": ("*trials",),
}
ANY_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


def _landed_file_columns(
    uri: Column, modified_at: Column, body: Column, path_prefix: str
) -> list[Column]:
    relative_path = substring_index(
        url_decode(replace(uri, lit("+"), lit("%2B"))), "/", -3
    )
    return [
        xxhash64(relative_path).alias("file_id"),
        concat_ws("/", lit(path_prefix), relative_path).alias("file_path"),
        get(split(relative_path, "/"), 1).try_cast("date").alias("drop_date"),
        modified_at.alias("received_at"),
        body.alias("body"),
    ]


def as_landed_files(text_df: DataFrame, path_prefix: str) -> DataFrame:
    """Map a batch or streaming ``wholetext`` scan of dated folders to the landed file schema.

    ``received_at`` is the file's modification time, and ``file_id`` is a hash of its path relative to the location.
    """
    uri = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    return text_df.select(
        _landed_file_columns(uri, modified_at, col("value"), path_prefix)
    )


@dataclass(frozen=True)
class Bronze:
    """Reader for a bronze location.

    ``folders`` and ``path_prefix`` apply to dated folders: ``folders`` maps each file kind to its folder globs,
    and ``path_prefix`` names the location at the start of ``file_path`` and of the registry's path templates.
    """

    spark: SparkSession
    location: str
    folders: Mapping[str, Sequence[str]] = field(default_factory=DEFAULT_FOLDERS.copy)
    path_prefix: str = "bronze"

    def files(self, kind: str, run_dates: Collection[date] | None = None) -> DataFrame:
        """Read the files of one kind, optionally filtered to ``run_dates``."""
        if self.has_table(kind):
            return self._from_table(kind, run_dates)
        return self._from_folders(self.folders[kind], run_dates)

    def all_files(self, run_dates: Collection[date] | None = None) -> DataFrame:
        """Read the files of all kinds. If the location has no landing tables, read every dated folder."""
        if not any(map(self.has_table, FILE_TABLES)):
            return self._from_folders(["*"], run_dates)
        return reduce(
            DataFrame.unionByName, (self.files(kind, run_dates) for kind in FILE_TABLES)
        )

    def files_under(self, prefix: str) -> DataFrame:
        """Read files whose path starts with ``prefix``, loading bodies only from tables or folders that can match."""
        matches_prefix = col("file_path").startswith(prefix)
        source_dfs = [
            self._from_table(kind, None)
            for kind in FILE_TABLES
            if self.has_table(kind)
            and not load_table(self.spark, self.location, kind)
            .filter(matches_prefix)
            .isEmpty()
        ]
        if not source_dfs:
            folder_prefix = re.match(
                r"\w*", prefix[len(self.path_prefix) + 1 :]
            ).group()
            source_dfs = [self._from_folders([f"{folder_prefix}*"], None)]
        return reduce(DataFrame.unionByName, source_dfs).filter(matches_prefix)

    def has_table(self, kind: str) -> bool:
        """Return whether the location has a landing table for ``kind``."""
        return FileSystem(self.spark).exists(get_table_path(self.location, kind))

    def _from_table(self, kind: str, run_dates: Collection[date] | None) -> DataFrame:
        files_df = load_table(self.spark, self.location, kind)
        return (
            files_df
            if run_dates is None
            else files_df.filter(col("drop_date").isin(list(run_dates)))
        )

    def _from_folders(
        self, folders: Sequence[str], run_dates: Collection[date] | None
    ) -> DataFrame:
        fs = FileSystem(self.spark)
        if not fs.exists(self.location):
            raise FileNotFoundError(f"There is no bronze location at {self.location}")
        days = (
            [ANY_DATE_GLOB]
            if run_dates is None
            else sorted({str(day) for day in run_dates})
        )
        paths = [
            path
            for folder in folders
            for day in days
            for path in fs.glob(f"{self.location}/{folder}/{day}")
        ]
        if not paths:
            return create_empty_df(self.spark, LANDED_FILE_SCHEMA)
        scanned_df = as_landed_files(
            self.spark.read.text(paths, wholetext=True), self.path_prefix
        )
        return scanned_df.union(self._empty_files(paths))

    def _empty_files(self, paths: Sequence[str]) -> DataFrame:
        """Return the zero-byte files that Spark's scans skip, to distinguish an empty delivery from a missing one.

        They are found by anti-joining the listing against the scan. ``received_at`` is midnight UTC on the drop date.
        """
        binary_df = self.spark.read.load(list(paths), "binaryFile")
        jvm = self.spark.sparkContext._jvm
        # Build the listing DataFrame in the JVM; fetching it into Python would take one Py4J call per file.
        uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            binary_df._jdf.inputFiles()
        )
        listing_jdf = self.spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF()
        listed_df, scanned_df = (
            df.select(
                _landed_file_columns(col(uri_col), lit(None), lit(""), self.path_prefix)
            )
            for df, uri_col in (
                (DataFrame(listing_jdf, self.spark), "value"),
                (binary_df, "_metadata.file_path"),
            )
        )
        midnight = timestamp_seconds(unix_date("drop_date").cast("bigint") * 86_400)
        return listed_df.join(scanned_df, "file_id", "left_anti").withColumn(
            "received_at", midnight
        )


def landed_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read all files of one kind from a bronze location."""
    return Bronze(spark, data_dir).files(kind)


def list_delivery_dates(deliveries_df: DataFrame) -> list[date]:
    """Return the distinct delivery dates, oldest first. Collects at most one row per calendar day."""
    return sorted(
        row.drop_date
        for row in deliveries_df.select("drop_date").dropna().distinct().collect()
    )
