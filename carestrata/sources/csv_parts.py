"""Split large multiline CSV files on record boundaries, without any single task reading a whole file.

Spark can split such a file into blocks of lines, but a block may start inside a quoted field. Each block's final quote
state is therefore computed for both possible initial states, and the results, one row per block, are combined in file
order to locate the first record of each block. Parsing the resulting parts is left to Spark's CSV reader.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from carestrata.filesystem import FileSystem
from carestrata.session import preferred_settings
from carestrata.workspace import materialize_with_metric, scratch_scope

# A field is quoted only if it starts with a quote. Text after the closing quote is literal. In a file with non-LF
# line endings, Spark's reader also treats LF as a line ending, unless it occurs within an unquoted field.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"[^,\n]*+)?[,\n]|[^"][^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'

# Number of leading bytes Spark's CSV reader inspects to detect the line separator.
_HEAD_BYTES = 1 << 20

_BEFORE_FIRST_LINE = -1
_QUOTE_STATES = ("from_outside", "from_inside")


@dataclass(frozen=True)
class LineEnds:
    """A file's line separator, and whether the file ends with it."""

    kind: str
    on_last_line: bool

    @classmethod
    def of(cls, fs: FileSystem, path: str) -> "LineEnds":
        first_break = re.search(rb"\r\n?|\n", fs.read_bytes(path, 0, _HEAD_BYTES))
        line_sep = first_break[0] if first_break else b"\n"
        return cls(
            line_sep.decode(),
            fs.read_bytes(path, max(fs.size(path) - 2, 0), 2).endswith(line_sep),
        )


def file_key(file_path: Column) -> Column:
    """Hash a file path into the partition key under which its parts are stored."""
    return xxhash64(file_path)


def file_key_from_part(part_path: Column) -> Column:
    """Extract the source file's :func:`file_key` from a part's path."""
    return regexp_extract(part_path, r"/file=(-?\d+)/[^/]+/[^/]+$", 1).cast("bigint")


def write_parts(
    text_df: DataFrame, line_ends: LineEnds, header: Sequence[str], output_dir: str
) -> None:
    """Append one CSV file to ``output_dir`` for each block of ``text_df``, which comes from Spark's text reader.

    The lines must be split on ``line_ends.kind``. Each file's first part keeps its original header, and
    ``header`` is prepended to the other parts.
    """
    spark = text_df.sparkSession
    lines_df = text_df.select(
        file_key(col("_metadata.file_path")).alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        "value",
    )
    # Lead with an empty line: the reader skips it, but infers the separator from the first break, even in a field.
    header_line = line_ends.kind + ",".join(
        '"' + name.replace('"', '""') + '"' for name in header
    )
    # If a file was truncated inside a quoted field, close the quote so the writer's separator isn't read as data.
    is_truncated = (col("line") == col("unclosed_line")) & lit(
        not line_ends.on_last_line
    )
    value = when(is_truncated, concat("value", lit('"'))).otherwise(col("value"))
    part = when(col("line") <= col("cut_after"), col("part") - 1).otherwise(col("part"))
    # Both scans must produce the same blocks and line numbers, even if executors are added or removed in between.
    split_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with preferred_settings(spark, split_settings), scratch_scope(spark):
        splits_df, num_blocks = materialize_with_metric(
            _find_split_points(lines_df), "cuts", count("*")
        )
        headers_df = splits_df.filter(col("cut_after").isNotNull() & (col("part") > 1))
        (
            lines_df.join(splits_df, ["file", "block"])
            .select("file", part.alias("part"), "block", "line", value.alias("value"))
            .union(
                headers_df.select(
                    "file", "part", "block", lit(_BEFORE_FIRST_LINE), lit(header_line)
                )
            )
            .repartitionById(
                num_blocks,
                pmod(F.hash("file") + col("part"), lit(num_blocks)).cast("int"),
            )
            .sortWithinPartitions("file", "part", "block", "line")
            .select("file", "part", "value")
            .write.options(
                maxRecordsPerFile=0, compression="snappy", lineSep=line_ends.kind
            )
            .save(output_dir, "text", "append", ["file", "part"])
        )


def _find_split_points(lines_df: DataFrame) -> DataFrame:
    """Find the line in each block after which a new ``part`` starts; ``cut_after`` is null if one record spans it.

    ``unclosed_line`` is the last line of a file that ends inside a quoted field.
    """
    value = col("value")
    states_df = lines_df.withColumns(
        {
            "from_outside": value.contains('"') & value.rlike(_ENDS_IN_QUOTES_PATTERN),
            "from_inside": ~value.contains('"')
            | concat(lit('"'), value).rlike(_ENDS_IN_QUOTES_PATTERN),
        }
    )
    # Most lines leave either quote state unchanged; collapse them to one row per block before the shuffle.
    line = when(
        col("from_inside") & ~col("from_outside"), _BEFORE_FIRST_LINE
    ).otherwise(col("line"))
    transitions_df = states_df.groupBy(
        "file", "block", line.alias("line"), *_QUOTE_STATES
    ).agg(F.max("line").alias("last_line"))
    blocks_df = (
        _accumulate_quote_states(
            transitions_df, Window.partitionBy("file", "block").orderBy("line")
        )
        .groupBy("file", "block")
        .agg(
            *(max_by(name, "line").alias(name) for name in _QUOTE_STATES),
            F.min(when(~col("from_inside"), col("line"))).alias("closing_line"),
            F.max("last_line").alias("last_line"),
        )
    )
    file_window = Window.partitionBy("file").orderBy("block")
    cut_after = when(
        lag("from_outside").over(file_window), col("closing_line")
    ).otherwise(_BEFORE_FIRST_LINE)
    unclosed_line = when(
        col("from_outside") & lead("block").over(file_window).isNull(), col("last_line")
    )
    splits_df = _accumulate_quote_states(blocks_df, file_window).select(
        "file",
        "block",
        cut_after.alias("cut_after"),
        unclosed_line.alias("unclosed_line"),
    )
    return splits_df.withColumn("part", count("cut_after").over(file_window))


def _accumulate_quote_states(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose each quote state transition with all preceding ones in the window (a prefix scan).

    ``from_outside`` and ``from_inside`` indicate whether a transition ends inside quotes, given its initial state.
    Each transition preserves, flips or resets the state, so the last reset and the flips since determine the result.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    flipped = col("flipped")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_reset = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(running_window)
    return (
        transitions_df.withColumn(
            "flipped", count_if(outside & ~inside).over(running_window) % 2 == 1
        )
        .withColumn("last_set", last_reset)
        .withColumn("from_outside", coalesce("last_set", lit(False)) != flipped)
        .withColumn("from_inside", coalesce("last_set", lit(True)) != flipped)
        .drop("flipped", "last_set")
    )
