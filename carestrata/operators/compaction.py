"""Compact the small files of a partitioned table into fewer, larger files without changing its data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from carestrata.functions.measures import coalesce_zero
from carestrata.operators.joins import skew_safe_join
from carestrata.sinks.versioned import VersionedTable
from carestrata.sources.literals import create_literal_df

TARGET_FILE_BYTES = 128 << 20


def get_partition_file_stats(table: VersionedTable) -> DataFrame:
    """Return ``files`` and ``bytes`` per partition of the current version. Files are listed but not opened."""
    aggregations = count("*").alias("files"), coalesce_zero(F.sum("length")).alias(
        "bytes"
    )
    return table.files().groupBy(*table.partition_by).agg(*aggregations)


def _repartition_by_plan(
    df: DataFrame, plan: DataFrame, partition_columns: Sequence[str], num_tasks: int
) -> DataFrame:
    """Distribute each table partition's rows across its planned ``_tasks`` tasks, starting at ``_first_task``."""
    # Salting by file path and row index spreads even duplicate rows evenly and is deterministic across task retries.
    salted = df.withColumn(
        "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    if partition_columns:
        salted = skew_safe_join(
            salted,
            broadcast(plan.drop("files", "bytes")),
            partition_columns,
            nulls_match=True,
        )
        task_id = col("_first_task") + pmod("_place", "_tasks")
    else:
        task_id = pmod("_place", lit(num_tasks))
    return salted.repartitionById(num_tasks, task_id.cast("int")).drop(
        "_place", "_first_task", "_tasks"
    )


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite only the partitions that have more files than needed for the target file size.

    Each output file has its own task, so large partitions are written in parallel. The new files
    replace the old ones atomically. Planning uses one row of statistics per partition. Returns
    those rows, with the ``files`` and ``bytes`` from before compaction.
    """
    file_stats = get_partition_file_stats(table)
    plan_rows = []
    partitions_to_compact = []
    num_tasks = 0
    for *partition, num_files, size_bytes in file_stats.collect():
        target_files = max(1, round(size_bytes / target_bytes))
        plan_rows.append((*partition, num_files, size_bytes, num_tasks, target_files))
        if target_files < num_files:
            partitions_to_compact.append(partition)
            num_tasks += target_files
    plan_schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in file_stats.dtypes)
        + ", _first_task int, _tasks int"
    )
    plan = create_literal_df(table.spark, plan_rows, plan_schema)

    if partitions_to_compact:
        partition_dirs = table.folders_of(partitions_to_compact)
        table.replace(
            partition_dirs,
            _repartition_by_plan(
                table.read(partition_dirs), plan, table.partition_by, num_tasks
            ),
            cluster=False,
        )
    return plan.select(*file_stats.columns)
