"""Helpers for cleaning and parsing missing values, numbers, column names and identifiers in raw text."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    sha2,
    substring_index,
    translate,
    trim,
    when,
)

# Strings that represent a missing value in source files. They are matched exactly.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Fill values for missing amounts and categories, so that reports and models don't drop rows.
NUMBER_SENTINEL = -1.0
UNKNOWN = "Unknown"

# In a column name, spaces and hyphens become underscores and parentheses are removed.
_NAME_SEPARATORS = " -"
_NAME_BRACKETS = "()"

_PLAIN_AMOUNT_PATTERN = r"\A\d{1,18}+(?:\.\d++)?+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"


def as_column(column: Column | str) -> Column:
    """Return a Column as is, or resolve an exact column name, which may contain dots, spaces or backticks."""
    if isinstance(column, Column):
        return column
    return col("`" + column.replace("`", "``") + "`")


def is_missing(text: Column | str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return whether the value is null or a missing-value marker. The result is never null."""
    return coalesce(as_column(text).isin(*markers), lit(True))


def null_if_missing(
    text: Column | str, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    return when(~is_missing(text, markers), as_column(text))


def coalesce_unknown(text: Column | str) -> Column:
    return coalesce(as_column(text), lit(UNKNOWN))


def coalesce_sentinel(number: Column | str) -> Column:
    return coalesce(as_column(number).cast("double"), lit(NUMBER_SENTINEL))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal as a double, allowing a sign, exponent and surrounding spaces. Return null if invalid.

    A cast alone would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats. Nearly all values are
    plain amounts, which can't overflow and take a fast path that skips the finiteness check.
    """
    text = as_column(text)
    number = text.try_cast("double")
    is_finite_decimal = text.rlike(_DECIMAL_PATTERN) & (
        F.abs(number) <= sys.float_info.max
    )
    return when(text.rlike(_PLAIN_AMOUNT_PATTERN), number).when(
        is_finite_decimal, number
    )


def parse_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces. Return null if invalid."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def sanitize_name(name: str) -> str:
    """Convert a header to a column name: ``Avg Spndg Per-EP (State)`` becomes ``avg_spndg_per_ep_state``."""
    return name.translate(str.maketrans(_NAME_SEPARATORS, "__", _NAME_BRACKETS)).lower()


def sanitized(name: Column) -> Column:
    """Apply the :func:`sanitize_name` rules to headers stored as column values."""
    return lower(translate(name, _NAME_SEPARATORS + _NAME_BRACKETS, "__"))


def folded(text: Column | str) -> Column:
    """Trim and lowercase text to normalize person and condition names for comparison."""
    return lower(trim(as_column(text)))


def target_id(reference: Column | str) -> Column:
    """Extract the resource ID from a FHIR reference such as ``Patient/<id>`` or ``urn:uuid:<id>``."""
    return substring_index(substring_index(reference, "/", -1), ":", -1)


def salted_hash(identifier: Column | str, salt: str) -> Column:
    """Return a deterministic pseudonym: the SHA-256 hex digest of ``<salt>:<identifier>``."""
    return sha2(concat(lit(f"{salt}:"), as_column(identifier)), 256)
