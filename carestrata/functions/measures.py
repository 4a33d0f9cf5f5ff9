"""Aggregates and ratios with a defined value for empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from carestrata.functions.text import as_column


def coalesce_zero(number: Column | str) -> Column:
    return coalesce(as_column(number), lit(0))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``. Return 0 if no rows match."""
    return coalesce_zero(F.sum(when(condition, as_column(amount))))


def sum_positive(amount: Column | str) -> Column:
    """Sum the positive amounts, which excludes the missing-value sentinel."""
    return sum_where(as_column(amount) > 0, amount)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, as_column(denominator))
