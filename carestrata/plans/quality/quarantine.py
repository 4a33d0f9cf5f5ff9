"""Quarantine invalid rows and files, preserving the raw data and the rejection reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, concat_ws, lit, ltrim, when

from carestrata.functions.csv_text import BYTE_ORDER_MARK
from carestrata.functions.dates import CLAIM_DATE_FORMATS, parse_date, period_end_text
from carestrata.functions.measures import coalesce_zero
from carestrata.functions.text import parse_number
from carestrata.operators.columns import filter_without_pushdown, union_by_name
from carestrata.plans.silver.claims import deduplicate_records, standardize_claims
from carestrata.session import side_by_side
from carestrata.sinks.tables import YEAR_MONTH, Layer
from carestrata.sources.bronze import Bronze
from carestrata.sources.csv_files import split_csv_files
from carestrata.sources.json_files import COUNT_ONLY_ARRAY_TYPE, parse_documents
from carestrata.sources.tables import load_table
from carestrata.workspace import materialize, scratch_scope

ACCEPTED_CLAIMS_TABLE = "accepted_claims"
QUARANTINED_CLAIMS_TABLE = "quarantined_claims"
QUARANTINED_FILES_TABLE = "quarantined_files"


def with_rejection_reasons(feed: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the checks each raw row fails (empty for valid rows)."""
    rejection_rules = {
        "no_facility": col("facility_id").isNull(),
        "bad_period": parse_date("period_end", CLAIM_DATE_FORMATS).isNull(),
        "bad_spending": col("amount").isNull(),
        "nonpositive_spending": col("amount") <= 0,
    }
    temp_columns = {
        "period_end": period_end_text("period"),
        "amount": parse_number("avg_spndg_per_ep_hospital"),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in rejection_rules.items())
    )
    return (
        feed.withColumns(temp_columns)
        .withColumn("reasons", reasons)
        .drop(*temp_columns)
    )


def quarantine_claims(feed: DataFrame, layer: Layer) -> None:
    """Deduplicate the feed and write each record to either the accepted or the quarantine table.

    Valid records are standardized. Invalid records are written raw, with their rejection reasons.
    """
    is_valid = col("is_sound") == 1
    validated = with_rejection_reasons(deduplicate_records(feed)).withColumn(
        "is_sound", (col("reasons") == "").cast("int")
    )
    with scratch_scope(layer.spark):
        # Scan and validate the feed once; each write then reads only its own partition.
        validated = materialize(validated, "checked-claims", partition_by=["is_sound"])
        accepted = standardize_claims(
            validated.filter(is_valid).drop("is_sound", "reasons")
        )
        side_by_side(
            layer.spark,
            [
                lambda: layer.overwrite(ACCEPTED_CLAIMS_TABLE, accepted, YEAR_MONTH),
                lambda: layer.overwrite(
                    QUARANTINED_CLAIMS_TABLE,
                    validated.filter(~is_valid).drop("is_sound"),
                ),
            ],
        )


def _filter_invalid_files(
    files: DataFrame,
    file_kind: str,
    error_reason: str,
    has_error: Column,
    records: Column,
) -> DataFrame:
    is_blank = coalesce(ltrim("body", lit(f" \r\n{BYTE_ORDER_MARK}")), lit("")) == ""
    has_no_records = coalesce_zero(array_size(records)) == 0
    reason = (
        when(is_blank, "empty_file")
        .when(has_error, error_reason)
        .when(has_no_records, "no_records")
    )
    validated = files.select(
        lit(file_kind).alias("table_name"),
        "file_id",
        "file_path",
        reason.alias("reason"),
        "received_at",
        "body",
    )
    return filter_without_pushdown(validated, col("reason").isNotNull())


def find_invalid_files(bronze: Bronze) -> DataFrame:
    """Return landed files that yield no records, with their contents and the first matching rejection reason."""
    extracts = split_csv_files(bronze.files("claim_files"))
    bundles = parse_documents(
        bronze.files("patient_bundles"), f"entry: {COUNT_ONLY_ARRAY_TYPE}"
    )
    trials = parse_documents(
        bronze.files("trial_documents"), f"studies: {COUNT_ONLY_ARRAY_TYPE}"
    )
    is_malformed = col("document").isNull()
    return union_by_name(
        [
            _filter_invalid_files(
                extracts,
                "claim_files",
                "header_collision",
                col("header_collision"),
                col("lines"),
            ),
            _filter_invalid_files(
                bundles,
                "patient_bundles",
                "unreadable",
                is_malformed,
                col("document.entry"),
            ),
            _filter_invalid_files(
                trials,
                "trial_documents",
                "unreadable",
                is_malformed,
                col("document.studies"),
            ),
        ]
    )


def quarantine_files(bronze: Bronze, layer: Layer) -> None:
    """Overwrite the quarantined files table. The source files are not moved or deleted."""
    layer.overwrite(QUARANTINED_FILES_TABLE, find_invalid_files(bronze))


def claims_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into accepted and quarantined records, and return the quarantined ones."""
    layer = Layer.scratch(spark, "quarantine")
    quarantine_claims(load_table(spark, data_dir, "claim_feed"), layer)
    return layer.read(QUARANTINED_CLAIMS_TABLE).select(
        "record_id",
        "claim_id",
        "facility_id",
        "period",
        "avg_spndg_per_ep_hospital",
        "received_at",
        "reasons",
    )


def documents_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy invalid files to a quarantine table and list them with their rejection reasons."""
    layer = Layer.scratch(spark, "quarantine")
    quarantine_files(Bronze(spark, data_dir), layer)
    return layer.read(QUARANTINED_FILES_TABLE).select(
        "table_name", "file_id", "file_path", "reason"
    )
