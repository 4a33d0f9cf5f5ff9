"""Profile the date formats that senders use and identify those the silver layer can't parse.

An unparseable date silently becomes null, so an upstream format change would otherwise only show up
as a gradual loss of rows in downstream reports.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    regexp_replace,
    struct,
    translate,
    when,
)

from carestrata.functions.dates import (
    BIRTH_DATE_FORMATS,
    CLAIM_DATE_FORMATS,
    TRIAL_DATE_FORMATS,
    parse_date,
    parse_instant,
    period_end_text,
)
from carestrata.operators.columns import union_by_name
from carestrata.sources.bronze import landed_files
from carestrata.sources.fhir import read_resources
from carestrata.sources.tables import load_table
from carestrata.sources.trials import read_studies

TIMESTAMP_FIELDS = (
    "Encounter.period.start",
    "Encounter.period.end",
    "Observation.effectiveDateTime",
    "Condition.onsetDateTime",
)


def to_format_pattern(text: Column) -> Column:
    """Replace each digit with 9 and each run of two or more letters with ``word``, masking the actual date."""
    return regexp_replace(translate(text, "012345678", "9" * 9), r"\p{L}{2,}+", "word")


def count_format_patterns(
    df: DataFrame, fields: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Count values and parse failures per field and format. ``fields`` maps each name to (raw, parsed) columns."""
    entries = [
        when(
            raw.isNotNull(), struct(lit(name), to_format_pattern(raw), parsed.isNull())
        )
        for name, (raw, parsed) in fields.items()
    ]
    return (
        df.select(inline(array(*entries)).alias("field", "layout", "unreadable"))
        .filter(col("field").isNotNull())
        .groupBy("field", "layout")
        .agg(
            count("*").alias("value_count"),
            count_if("unreadable").alias("unreadable_count"),
        )
    )


def profile_date_formats(
    feed: DataFrame, bundles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Profile the formats of every date field that silver parses, across all deliveries. Each input is scanned once."""

    def get_field(name: str) -> Column:
        resource_type, _, path = name.partition(".")
        return when(col("resourceType") == resource_type, col(path))

    period = col("period")
    start = col("start_date")
    birth_date = get_field("Patient.birthDate")
    fhir_fields = {
        name: (get_field(name), parse_instant(get_field(name)))
        for name in TIMESTAMP_FIELDS
    }
    fhir_fields["Patient.birthDate"] = birth_date, parse_date(
        birth_date, BIRTH_DATE_FORMATS
    )
    resources = read_resources(
        bundles, "birthDate", "period", "effectiveDateTime", "onsetDateTime"
    )
    studies = read_studies(documents, ["start_date"])
    return union_by_name(
        [
            count_format_patterns(
                feed,
                {
                    "claim.period": (
                        period,
                        parse_date(period_end_text(period), CLAIM_DATE_FORMATS),
                    )
                },
            ),
            count_format_patterns(resources, fhir_fields),
            count_format_patterns(
                studies,
                {"trial.start_date": (start, parse_date(start, TRIAL_DATE_FORMATS))},
            ),
        ]
    )


def date_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every format found in claim periods, FHIR dates and trial start dates, with parse failure counts."""
    bundles, documents = (
        landed_files(spark, data_dir, table)
        for table in ("patient_bundles", "trial_documents")
    )
    return profile_date_formats(
        load_table(spark, data_dir, "claim_feed"), bundles, documents
    )
