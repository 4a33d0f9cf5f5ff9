"""Read files by path or glob from outside the bronze layer.

A landed file is read whole by one task, which suits many small files. Bulk exports consist of a few
large files, so CSV and line-delimited JSON are read here through Spark's splittable readers.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_timestamp,
    lit,
    when,
    xxhash64,
)

from carestrata.filesystem import FileSystem
from carestrata.functions.dates import utc_date
from carestrata.functions.text import (
    MISSING_MARKERS,
    as_column,
    null_if_missing,
    parse_integer,
    parse_number,
)
from carestrata.sources.csv_parts import (
    LineEnds,
    file_key,
    file_key_from_part,
    write_parts,
)
from carestrata.workspace import make_unique_path

FILE_PATH = "_file_path"

_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


def _require_source_path(spark: SparkSession, path: str) -> None:
    if not FileSystem(spark).glob(path):
        raise FileNotFoundError(f"There is no source file at {path}")


def arrival_time(received_at: datetime | None) -> Column:
    """Return ``received_at`` as a literal, defaulting to the current timestamp."""
    return current_timestamp() if received_at is None else lit(received_at)


def read_csv_text(
    spark: SparkSession, path: str, multi_line: bool = False, with_path: bool = False
) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings. A mismatched header is an error.

    ``multi_line`` allows line breaks in quoted fields. Spark reads each such file in one task, so uncompressed
    files larger than ``spark.sql.files.maxPartitionBytes`` are first split into parts in the shared folder.
    ``with_path`` adds the ``FILE_PATH`` column with each record's original source file.
    """
    _require_source_path(spark, path)
    raw_df = _csv_reader(spark, multi_line).csv(path)
    path_columns = {FILE_PATH: _file_path(raw_df)} if with_path else {}
    large_files = _large_files(spark, path) if multi_line else {}
    if not large_files:
        return raw_df.withColumns(path_columns)
    small_df = raw_df.filter(~_file_path(raw_df).isin(*large_files)).withColumns(
        path_columns
    )
    return small_df.union(
        _read_in_parts(spark, path, large_files).select(
            *map(as_column, small_df.columns)
        )
    )


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(
        header=True, escape='"', enforceSchema=False, multiLine=multi_line
    )


def _file_path(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["file_path"]


def _large_files(spark: SparkSession, path: str) -> dict[str, LineEnds]:
    """Map the path of each uncompressed file that is too large for one task to its line endings."""
    parse_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    max_bytes = parse_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    files = spark.read.load(path, "binaryFile").filter(
        col("_metadata.file_size") > max_bytes
    )
    return {
        file_path: LineEnds.of(FileSystem(spark), fs_path)
        for fs_path, file_path in files.select("path", _file_path(files)).collect()
        if not fs_path.lower().endswith(_COMPRESSED_EXTENSIONS)
    }


def _read_in_parts(
    spark: SparkSession, path: str, large_files: dict[str, LineEnds]
) -> DataFrame:
    """Split and read large files, adding ``FILE_PATH`` and partition columns from folders like ``year=2026``."""
    files = spark.read.load(path, "binaryFile")
    partition_columns = files.drop(
        "path", "modificationTime", "length", "content"
    ).columns
    schema = (
        _csv_reader(spark, True)
        .csv(path, recursiveFileLookup=bool(partition_columns))
        .schema
    )
    parts_dir = make_unique_path(spark, "parts")
    for line_ends in set(large_files.values()):
        matching_paths = [
            file_path
            for file_path in large_files
            if large_files[file_path] == line_ends
        ]
        lines = spark.read.text(path, lineSep=line_ends.kind)
        write_parts(
            lines.filter(_file_path(lines).isin(matching_paths)),
            line_ends,
            schema.names,
            parts_dir,
        )
    parts = _csv_reader(spark, True).csv(parts_dir, schema, recursiveFileLookup=True)
    records = parts.withColumn("_file_key", file_key_from_part(_file_path(parts))).drop(
        *partition_columns
    )
    metadata = files.select(
        _file_path(files).alias(FILE_PATH), *map(as_column, partition_columns)
    )
    metadata = metadata.filter(col(FILE_PATH).isin(*large_files)).withColumn(
        "_file_key", file_key(col(FILE_PATH))
    )
    return records.join(broadcast(metadata), "_file_key")


def with_inferred_types(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with nulls and cast all-numeric columns to ``bigint`` or ``double``.

    All column types are inferred in a single aggregation over all rows.
    """
    cleaned_df = df.select(
        *(null_if_missing(name, markers).alias(name) for name in df.columns)
    )

    def infer_type(column: Column) -> Column:
        non_null_count = count(column)
        return (
            when(non_null_count == 0, "double")
            .when(count(parse_integer(column)) == non_null_count, "bigint")
            .when(count(parse_number(column)) == non_null_count, "double")
            .otherwise("string")
        )

    dtypes = cleaned_df.agg(
        *(infer_type(as_column(name)) for name in df.columns)
    ).first()
    return cleaned_df.select(
        *(
            as_column(name).cast(dtype)
            for name, dtype in zip(df.columns, dtypes, strict=True)
        )
    )


def read_json_bodies(
    spark: SparkSession,
    path: str,
    line_delimited: bool = False,
    received_at: datetime | None = None,
) -> DataFrame:
    """Read JSON documents, one per file or one per line, into the landed-file schema with a shared arrival time."""
    _require_source_path(spark, path)
    file_path = col("_metadata.file_path")
    return spark.read.text(path, wholetext=not line_delimited).select(
        xxhash64(file_path, "value").alias("file_id"),
        file_path.alias("file_path"),
        utc_date(arrival_time(received_at)).alias("drop_date"),
        arrival_time(received_at).alias("received_at"),
        col("value").alias("body"),
    )
