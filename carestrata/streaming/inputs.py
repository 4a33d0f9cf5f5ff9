"""Streaming readers for bronze data."""

import math

from pyspark.sql import DataFrame, SparkSession

from carestrata.filesystem import FileSystem
from carestrata.sinks.tables import repartition_for_write, parallel_write_settings
from carestrata.sources.bronze import ANY_DATE_GLOB, Bronze, as_landed_files
from carestrata.sources.tables import FILE_TABLES, SCHEMAS, load_table, get_table_path
from carestrata.workspace import make_unique_path

# Maximum input bytes per micro-batch. Replays also cap each batch at this fraction of the historical data.
BATCH_BYTES = 32 << 30
REPLAY_FRACTION = 0.4


def _uses_dated_folders(bronze: Bronze, name: str) -> bool:
    return name in FILE_TABLES and not bronze.has_table(name)


def _get_source_path(bronze: Bronze, name: str) -> str:
    if _uses_dated_folders(bronze, name):
        return f"{bronze.location}/{{{','.join(bronze.folders[name])}}}/{ANY_DATE_GLOB}"
    return get_table_path(bronze.location, name)


def read_bronze_stream(
    bronze: Bronze,
    name: str,
    files_per_batch: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the feed or one type of landed file with its declared schema as new files are discovered.

    The stream watches the landing table's folder if it exists, otherwise the dated folders. Each micro-batch is
    limited by ``files_per_batch`` if set, otherwise by ``batch_bytes``.
    """
    # By default Spark ignores files whose timestamp is over a week older than the newest file it has seen.
    reader = bronze.spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if _uses_dated_folders(bronze, name):
        return as_landed_files(
            reader.text(_get_source_path(bronze, name), wholetext=True),
            bronze.path_prefix,
        )
    return reader.schema(SCHEMAS[name]).parquet(_get_source_path(bronze, name))


def replay(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay historical data in bounded micro-batches to backfill a streaming job.

    Folders are streamed in place regardless of size. Spark can't stream from a path to a single file, so
    a single-file table is first copied, with its rows unchanged, into a folder partitioned by delivery date.
    """
    fs = FileSystem(spark)
    bronze = Bronze(spark, data_dir)
    if fs.is_file(get_table_path(data_dir, name)):
        bronze = Bronze(spark, make_unique_path(spark, "replay"))
        partitioned_df = repartition_for_write(
            load_table(spark, data_dir, name), ["drop_date"]
        )
        with parallel_write_settings(spark, ["drop_date"]):
            partitioned_df.write.parquet(
                get_table_path(bronze.location, name), partitionBy="drop_date"
            )
    total_bytes = sum(map(fs.size, fs.glob(_get_source_path(bronze, name))))
    return read_bronze_stream(
        bronze,
        name,
        batch_bytes=min(batch_bytes, 1 + math.floor(total_bytes * REPLAY_FRACTION)),
    )
