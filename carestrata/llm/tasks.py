"""Run Python functions in Spark tasks, one Arrow batch at a time. Spark handles reading, shuffling and sorting."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode, lit, sequence
from pyspark.sql.types import StructType

from carestrata.filesystem import FileSystem
from carestrata.llm.arrays import find_run_offsets, get_string_buffers
from carestrata.workspace import get_shared_dir

Batches = Iterator[pa.RecordBatch]

# A task's working memory is about 30 times its batch size, so Spark's 64 MB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_NUMBERS_PER_BLOCK = 2048

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext, and lower the Arrow batch size unless it is already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs, path = FileSystem(spark).resolve(
        f"{get_shared_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    stream = fs.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _initialized_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame, schema: str | StructType, func: Callable[..., Batches], *args
) -> DataFrame:
    """Apply ``func(batches, *args)`` to each partition and return the output as a DataFrame."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(
        _copy_function_name(func, lambda batches: func(batches, *args)), schema
    )


def map_groups(
    df: DataFrame, key: str, schema: str, func: Callable[..., Batches], *args
) -> DataFrame:
    """Like :func:`map_partitions`, but batches are sorted by an integer ``key`` and never split a group.

    Each batch holds many groups to avoid per-group call overhead. The caller must bound the group size.
    """
    grouped_func = _copy_function_name(
        func, lambda batches: func(_rebatch_by_group(batches, key), *args)
    )
    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), schema, grouped_func
    )


def make_batch_udf(
    spark: SparkSession, result_type: str, func: Callable[..., pa.Array], *args
):
    """Create an Arrow UDF that calls ``func(*arrays, *args)`` on each batch."""
    prepare_session(spark)
    udf = arrow_udf(
        _copy_function_name(func, lambda *arrays: func(*arrays, *args)), result_type
    )
    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    return udf.asNondeterministic()


def sum_partitions(
    df: DataFrame, length: int, func: Callable[..., np.ndarray], *args
) -> np.ndarray:
    """Return the element-wise sum of the ``length``-element arrays that ``func(batches, *args)`` returns per partition.

    The arrays are summed block by block across tasks, and only the total is collected to the driver. Unsigned
    integer blocks are downcast to the smallest dtype that fits before the shuffle.
    """

    def cast_for_shuffle(block: np.ndarray) -> np.ndarray:
        return block.astype(
            np.min_scalar_type(block.max()) if block.dtype.kind == "u" else np.float64
        )

    def serialize_blocks(
        starts: Sequence[int], blocks: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        dtypes = [block.dtype.str for block in blocks]
        buffers = [block.tobytes() for block in blocks]
        return pa.record_batch({"start": starts, "kind": dtypes, "numbers": buffers})

    def compute_blocks(batches: Batches) -> Batches:
        values = func(batches, *args)
        starts = range(0, length, _NUMBERS_PER_BLOCK)
        yield serialize_blocks(
            starts,
            [
                cast_for_shuffle(values[start : start + _NUMBERS_PER_BLOCK])
                for start in starts
            ],
        )

    def sum_blocks(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        blocks = (
            np.frombuffer(row["numbers"], row["kind"])
            for batch in batches
            for row in batch.to_pylist()
        )
        yield serialize_blocks([key[0].as_py()], [sum(blocks, np.float64(0))])

    schema = "start bigint, kind string, numbers binary"
    totals = (
        map_partitions(df, schema, _copy_function_name(func, compute_blocks))
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
    )
    blocks = totals.toArrow().sort_by("start")["numbers"].combine_chunks()
    return (
        get_string_buffers(blocks)[0].view(np.float64)
        if len(blocks)
        else np.zeros(length)
    )


def coalesce_batches(
    batches: Batches, size_func: Callable[[pa.RecordBatch], int], target_size: int
) -> Batches:
    """Concatenate consecutive batches to about ``target_size``, as measured by ``size_func``."""
    buffered, buffered_size = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_size += size_func(batch)
        if buffered_size >= target_size:
            yield pa.concat_batches(buffered)
            buffered, buffered_size = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def explode_range(count: Column | int) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``."""
    return explode(sequence(lit(0).cast("bigint"), lit(count) - 1))


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _copy_function_name(original: Callable, wrapper: Callable) -> Callable:
    """Copy the original function's name to the wrapper so it appears in Spark query plans."""
    wrapper.__name__ = original.__name__
    return wrapper
