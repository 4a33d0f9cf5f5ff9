"""Age and age group expressions for segmenting reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, when, year

# Default as-of date for reports. A fixed date keeps reruns reproducible.
REPORT_DATE = date(2026, 3, 29)

# Published age group labels with their inclusive upper bounds, and the fallback label.
AGE_GROUPS = (
    ("Pediatric (0-17)", 17),
    ("Young Adult (18-35)", 35),
    ("Adult (35-65)", 65),
)
OLDEST_AGE_GROUP = "Senior (65+)"


def calendar_age(birth_date: Column | str, as_of: Column | date) -> Column:
    """Return the ``as_of`` year minus the birth year, ignoring month and day."""
    return year(lit(as_of)) - year(birth_date)


def age_group(age: Column, unknown_label: str = OLDEST_AGE_GROUP) -> Column:
    """Return the age group label. Null ages get ``unknown_label``, which defaults to the oldest group."""
    label = when(age.isNull(), unknown_label)
    for name, max_age in AGE_GROUPS:
        label = label.when(age <= max_age, name)
    return label.otherwise(OLDEST_AGE_GROUP)
