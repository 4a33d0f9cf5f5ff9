"""Parse each CSV file by its own header to handle schema drift in column names, order and count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_prepend,
    coalesce,
    col,
    create_map,
    get,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    posexplode,
    size,
    transform,
    transform_values,
    when,
)

from carestrata.functions.csv_text import csv_cells, csv_header_line, split_csv_lines
from carestrata.functions.text import sanitized
from carestrata.operators.dedup import latest_per_key_with_count, latest_per_key

# Ordering columns for deduplication; the record that sorts highest is the latest.
RECORD_ORDER = ("received_at", "file_id", "record_no")


def _or_empty_array(array_col: Column) -> Column:
    return coalesce(array_col, array().cast("array<string>"))


def split_csv_files(files_df: DataFrame) -> DataFrame:
    """Split each ``body`` into its header and record lines.

    Adds ``header`` (raw header cells), ``names`` (sanitized column names) and ``lines`` (raw text of
    each record). All three are empty for an empty file. ``header_collision`` flags duplicate sanitized
    names, in which case the file's cells can't be reliably mapped to columns.
    """
    body = col("body")
    all_lines = col("all_lines")
    return (
        files_df.withColumns(
            {
                "header_line": csv_header_line(body),
                "all_lines": _or_empty_array(split_csv_lines(body)),
            }
        )
        .withColumns(
            {
                "header": _or_empty_array(csv_cells(col("header_line"))),
                "lines": F.slice(all_lines, 2, size(all_lines)),
            }
        )
        .withColumn("names", transform("header", sanitized))
        .withColumn("header_collision", size(array_distinct("names")) < size("names"))
        .drop("header_line", "all_lines")
    )


def position_of(name: Column | str) -> Column:
    """Return the zero-based index of a sanitized name in a split file's header, or -1 if it is absent."""
    return (array_position("names", name) - 1).cast("int")


def cell_at(cells: Column, position: Column) -> Column:
    """Return the cell at ``position``, or null if it is empty, the record is too short or the position is -1."""
    return nullif(get(cells, position), lit(""))


def _explode_record_lines(
    files_df: DataFrame, columns: Sequence[str], with_headers: bool = False
) -> DataFrame:
    """Explode files into one unparsed ``line`` per record, with the positions of the requested and extra columns.

    ``with_headers`` adds a record 0 for each file, with a null ``line`` and the file's ``header``.
    """
    file_columns = [name for name in files_df.columns if name != "body"]
    requested_names = lit(list(columns)).cast("array<string>")
    extra_names = array_except("names", requested_names)
    position_cols = {
        "positions": transform(requested_names, position_of),
        "other_positions": map_from_arrays(
            extra_names, transform(extra_names, position_of)
        ),
    }
    # Check for collisions inside the generator: a filter would be pushed down below the split,
    # causing every body to be split twice.
    lines = when(~col("header_collision"), col("lines"))
    record_no, header_cols = col("index") + 1, []
    if with_headers:
        lines = array_prepend(_or_empty_array(lines), lit(None).cast("string"))
        record_no = col("index")
        header_cols = [when(record_no == 0, col("header")).alias("header")]
    return (
        split_csv_files(files_df)
        .withColumns(position_cols)
        .select("*", posexplode(lines).alias("index", "line"))
        .select(
            *file_columns,
            record_no.cast("bigint").alias("record_no"),
            *header_cols,
            "line",
            *position_cols,
        )
    )


def _with_cells(
    lines_df: DataFrame, columns: Sequence[str], rest: str | None
) -> DataFrame:
    cells = col("cells")
    positions = col("positions")
    value_cols = [
        cell_at(cells, get(positions, index)).alias(name)
        for index, name in enumerate(columns)
    ]
    if rest:
        extra_cells = transform_values(
            "other_positions", lambda _, position: cell_at(cells, position)
        )
        non_empty = when(
            size("other_positions") > 0,
            map_filter(extra_cells, lambda _, cell: cell.isNotNull()),
        )
        value_cols.append(non_empty.otherwise(create_map()).alias(rest))
    passthrough_cols = [
        name
        for name in lines_df.columns
        if name not in ("line", "positions", "other_positions")
    ]
    return lines_df.withColumn("cells", csv_cells(col("line"))).select(
        *passthrough_cols, *value_cols
    )


def csv_records(
    files_df: DataFrame,
    columns: Sequence[str],
    rest: str | None = None,
    with_headers: bool = False,
) -> DataFrame:
    """Return one row per record: the file's columns, a one-based ``record_no``, and ``columns`` as strings.

    Files with duplicate column names yield no records. If ``rest`` is given, a map column of that name holds
    the non-empty cells of all other columns. Headers are resolved once per file, and no shuffle is needed.
    ``with_headers`` adds a record 0 containing each file's ``header``, in the same pass.
    """
    return _with_cells(
        _explode_record_lines(files_df, columns, with_headers), columns, rest
    )


def latest_csv_records(
    files_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    rest: str | None = None,
    count: str | None = None,
    with_headers: bool = False,
) -> DataFrame:
    """Deduplicate :func:`csv_records` to the latest record per key. ``keys`` may be CSV or file-level columns.

    If ``count`` is given, a column of that name holds the number of records per key. Deduplication runs on
    unparsed lines, so only the key cells are extracted from discarded records.
    """
    cells = csv_cells(col("line"))
    key_exprs = {
        f"key_{index}": (
            cell_at(cells, get("positions", columns.index(key)))
            if key in columns
            else col(key)
        )
        for index, key in enumerate(keys)
    }
    if with_headers:
        key_exprs["key_of_header"] = when(col("record_no") == 0, col("file_id"))
    df = _explode_record_lines(files_df, columns, with_headers).withColumns(key_exprs)
    key_cols = list(key_exprs)
    latest_df = (
        latest_per_key_with_count(df, key_cols, RECORD_ORDER, count)
        if count
        else latest_per_key(df, key_cols, RECORD_ORDER)
    )
    return _with_cells(latest_df.drop(*key_cols), columns, rest)
