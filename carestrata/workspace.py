"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from carestrata.filesystem import FileSystem
from carestrata.session import preferred_settings

# Once a DataFrame is materialized, its upstream shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carestrata-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory and register it with the active scratch scope, if any."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths that :func:`make_unique_path` generated inside the block.

    Results that are needed afterwards must be written elsewhere before the block exits. Paths generated outside
    any scope are not deleted, because a DataFrame returned to the caller may still read from them.
    """
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            fs, resolved_path = FileSystem(spark).resolve(path)
            fs.delete(resolved_path, True)


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so it is computed only once.

    This truncates the lineage, and gives downstream steps column pruning and accurate sizes for join planning.
    """
    return _write_and_reload(
        rows, make_unique_path(rows.sparkSession, prefix), partition_by
    )


def materialize_with_cleanup(
    spark: SparkSession, prefix: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it wrote."""
    path = make_unique_path(spark, prefix)
    with scratch_scope(spark):
        return _write_and_reload(build_df(), path)


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    with preferred_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute one aggregate metric in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, metric.alias("measure")), prefix
    )
    return materialized, observation.get["measure"]


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return a completed job's observed metrics, or ``{}`` if Spark pruned the observed plan node as empty."""
    return observation.get if observation._jo.getRow().length() else {}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
