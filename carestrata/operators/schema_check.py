"""Compare a table's columns with the expected ones. No job runs for it."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from carestrata.workspace import get_observed_metrics

log = logging.getLogger(__name__)


class SchemaMismatchError(ValueError):
    """A table lacks an expected column or holds it with another type."""


@dataclass(frozen=True)
class SchemaViolation:
    column: str
    expected_type: str
    actual_type: str | None

    def __str__(self) -> str:
        if self.actual_type is None:
            return f"Missing column: {self.column}"
        return f"Type mismatch: {self.column} is {self.actual_type}, not {self.expected_type}"


def check_schema(
    rows: DataFrame, expected: Mapping[str, str], name: str, strict: bool = False
) -> list[SchemaViolation]:
    """Log and return the expected columns that are missing or mistyped.

    ``expected`` maps names to types as ``DataFrame.dtypes`` spells them. Extra columns, order and
    nullability are never findings. The check is advisory unless ``strict`` is set.
    """
    actual = dict(rows.dtypes)
    findings = [
        SchemaViolation(column, wanted, actual.get(column))
        for column, wanted in expected.items()
        if actual.get(column) != wanted
    ]
    if not findings:
        log.info("%s has the expected schema", name)
        return findings
    message = f"{name} doesn't have the expected schema. " + "; ".join(
        map(str, findings)
    )
    if strict:
        raise SchemaMismatchError(message)
    log.warning(message)
    return findings


@contextmanager
def checking_fields(
    records: DataFrame, expected: Sequence[str], name: str
) -> Iterator[DataFrame]:
    """Count, while the block stores the records, how many lack each expected field, and log that afterwards.

    Fields that were parsed under a declared schema always exist as columns, so only the data can show their absence.
    """
    absent = Observation()
    yield records.observe(
        absent, *(count_if(col(field).isNull()).alias(field) for field in expected)
    )
    if findings := [
        f"{field} in {count}"
        for field, count in get_observed_metrics(absent).items()
        if count
    ]:
        log.warning(
            "%s has records with absent or mistyped fields: %s",
            name,
            ", ".join(findings),
        )
