"""Date and timestamp parsing that is independent of the session time zone and time parser policy."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    date_from_unix_date,
    datediff,
    floor,
    greatest,
    instr,
    lit,
    lower,
    replace,
    split,
    substr,
    substring_index,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
)

from carestrata.functions.text import as_column

# Date formats used by each source, and the separator between a claim period's start and end dates.
CLAIM_DATE_FORMATS = ("M/d/yyyy", "yyyy-M-d")
BIRTH_DATE_FORMATS = ("yyyy-M-d",)
TRIAL_DATE_FORMATS = ("yyyy-M-d", "yyyy-M", "MMMM yyyy")
PERIOD_SEPARATOR = " - "

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_MONTH_NAMES = "january february march april may june july august september october november december"
_YEAR_PATTERN = r"(?!0000)\d{4}"


def _normalize_slash_date(text: Column) -> Column:
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    return concat_ws("-", substring_index(text, "/", -1), month_and_day)


def _normalize_month_name_date(text: Column) -> Column:
    month = array_position(
        split(lit(_MONTH_NAMES), " "), lower(substring_index(text, " ", 1))
    )
    return concat_ws("-", substring_index(text, " ", -1), month.cast("string"))


# Maps each format to a validation regex and a function that normalizes the text to year-first form for casting.
_DATE_FORMATS = {
    "yyyy-M-d": (rf"{_YEAR_PATTERN}-\d\d?-\d\d?", as_column),
    "yyyy-M": (rf"{_YEAR_PATTERN}-\d\d?", as_column),
    "M/d/yyyy": (rf"\d\d?/\d\d?/{_YEAR_PATTERN}", _normalize_slash_date),
    "MMMM yyyy": (rf"[A-Za-z]++ {_YEAR_PATTERN}", _normalize_month_name_date),
}


def parse_date(text: Column | str, formats: Sequence[str]) -> Column:
    """Parse a date using the first matching format, ignoring leading and trailing spaces.

    Formats without a day default to the first of the month. Unmatched text and invalid dates return null.
    """
    trimmed = trim(as_column(text))
    candidates = []
    for date_format in formats:
        pattern, normalize = _DATE_FORMATS[date_format]
        candidates.append(when(trimmed.rlike(rf"\A{pattern}\z"), normalize(trimmed)))
    return coalesce(*candidates).try_cast("date")


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or an offset as a timestamp. Return null for other input."""
    is_timestamp = text.rlike(
        rf"\A{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
    )
    return when(is_timestamp, text.try_cast("timestamp_ltz"))


def period_end_text(period: Column | str) -> Column:
    """Extract the unparsed end of ``<start> - <end>``, or null if the separator is missing."""
    remainder = substr(period, instr(period, PERIOD_SEPARATOR) + len(PERIOD_SEPARATOR))
    return when(
        as_column(period).contains(PERIOD_SEPARATOR),
        substring_index(remainder, PERIOD_SEPARATOR, 1),
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour_start(timestamp: Column | str) -> Column:
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def delay_days(received_at: Column | str, drop_date: Column | str) -> Column:
    """Return the number of days from the delivery date to the UTC arrival date, or 0 for early arrivals."""
    return greatest(datediff(utc_date(received_at), drop_date), lit(0))


def year_month_columns(date_col: Column | str) -> dict[str, Column]:
    """Return the ``year`` and ``month`` partition columns for a date."""
    return {"year": F.year(date_col), "month": F.month(date_col)}


def month_index(year: Column | int, month: Column | int) -> Column | int:
    """Return an index that increases by one with each calendar month."""
    return year * 12 + month
