"""Expressions for splitting CSV text into lines and fields.

Spark's CSV reader and ``from_csv`` apply one schema to all input. Source files each have their own
columns, so these expressions split text into arrays that can be matched against each file's header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    instr,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'


def split_csv_lines(body: Column) -> Column:
    """Split file contents on LF or CRLF, dropping the byte order mark and blank lines."""
    text = when(body.startswith(BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return F.filter(lines, lambda line: trim(line) != "")


def csv_header_line(body: Column) -> Column:
    """Return the first line of :func:`split_csv_lines`. The rest is split only if the file starts with a blank line."""
    first_line = left(body, instr(body, "\n"))
    return coalesce(get(split_csv_lines(first_line), 0), get(split_csv_lines(body), 0))


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (octet_length(cell) > 1)
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(cell)


def csv_cells(line: Column) -> Column:
    """Split a line into fields, unquoted but otherwise unchanged. The field regex runs only on lines with quotes."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )
