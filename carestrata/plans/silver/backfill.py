"""Resumable backfill of silver claims and patients by run date.

``hospital_claims_by_date`` and ``patients_by_date`` can share a layer with the current-state tables.
They are partitioned by ``run_date`` and keep the latest row per key within each date. A ledger table
checkpoints each completed date with its source file count. Dates whose file count is unchanged are
skipped, so a restart reprocesses only incomplete dates and those with late-arriving files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from carestrata.functions.measures import coalesce_zero
from carestrata.operators.columns import union_by_name
from carestrata.operators.dedup import latest_per_key_with_count
from carestrata.plans.bronze.claim_files import OTHER_COLUMNS
from carestrata.plans.silver.claims import CLAIMS_TABLE, silver_claims
from carestrata.plans.silver.patients import (
    PATIENTS_TABLE,
    read_patient_versions,
    silver_patients,
)
from carestrata.session import side_by_side
from carestrata.sinks.tables import Layer
from carestrata.sinks.versioned import VersionedTable
from carestrata.sources.bronze import Bronze, list_delivery_dates
from carestrata.sources.csv_files import latest_csv_records
from carestrata.sources.fhir import DELIVERY_ORDER
from carestrata.sources.literals import create_literal_df
from carestrata.sources.tables import EXTRACT_COLUMNS

DATES_PER_JOB = 31

_COUNTS = ("file_count", "input_rows", "silver_rows", "undated_rows")
_LEDGER_SCHEMA = "run_date date, " + ", ".join(f"{name} bigint" for name in _COUNTS)


def _claims_by_date(files: DataFrame) -> DataFrame:
    dated_files = files.drop("file_path").withColumnRenamed("drop_date", "run_date")
    keys = ["run_date", "facility_id"]
    # All partitions must share one schema, so non-standard columns are stored in a map column.
    return silver_claims(
        latest_csv_records(
            dated_files, EXTRACT_COLUMNS, keys, rest=OTHER_COLUMNS, count="input_rows"
        )
    )


def _patients_by_date(bundles: DataFrame) -> DataFrame:
    versions = read_patient_versions(bundles).withColumnRenamed("drop_date", "run_date")
    return silver_patients(
        latest_per_key_with_count(
            versions, ["run_date", "patient_id"], DELIVERY_ORDER, "input_rows"
        )
    )


@dataclass(frozen=True)
class DatedTable:
    """Definition of a silver table partitioned by run date.

    ``to_silver`` transforms files into rows whose ``input_rows`` is the key's record count before deduplication.
    """

    name: str
    file_kind: str
    date_column: str
    to_silver: Callable[[DataFrame], DataFrame]

    @property
    def stored_as(self) -> str:
        return f"{self.name}_by_date"


DATED_TABLES = (
    DatedTable(CLAIMS_TABLE, "claim_files", "standardized_date", _claims_by_date),
    DatedTable(PATIENTS_TABLE, "patient_bundles", "birth_date", _patients_by_date),
)


def _overwrite_date_partitions(
    bronze: Bronze, silver: Layer, table: DatedTable, file_counts: dict[date, int]
) -> DataFrame:
    """Overwrite the given date partitions in one pass over their files and return their ledger entries."""
    dates = list(file_counts)
    silver.overwrite_partitions(
        table.stored_as,
        table.to_silver(bronze.files(table.file_kind, dates)),
        ["run_date"],
    )

    written_rows = silver.read(table.stored_as).filter(col("run_date").isin(dates))
    null_date_flag = col(table.date_column).isNull().cast("int")
    counts = union_by_name(
        [
            create_literal_df(
                bronze.spark, file_counts.items(), "run_date date, file_count bigint"
            ),
            written_rows.select(
                "run_date",
                "input_rows",
                lit(1).alias("silver_rows"),
                null_date_flag.alias("undated_rows"),
            ),
        ]
    )
    return counts.groupBy("run_date").agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in _COUNTS)
    )


def _backfill_table(
    bronze: Bronze,
    silver: Layer,
    table: DatedTable,
    run_dates: Sequence[date],
    dates_per_job: int,
) -> DataFrame:
    ledger = VersionedTable(bronze.spark, silver.path(f"{table.stored_as}_ledger"))
    # Both results have one row per date, so they are safe to collect to the driver.
    landed_counts = dict(
        bronze.files(table.file_kind, run_dates).groupBy("drop_date").count().collect()
    )
    processed_counts = (
        dict(ledger.read().select("run_date", "file_count").collect())
        if ledger.exists
        else {}
    )
    pending_dates = [
        day
        for day in run_dates
        if processed_counts.get(day) != landed_counts.get(day, 0)
    ]
    for start in range(0, len(pending_dates), dates_per_job):
        dates = pending_dates[start : start + dates_per_job]
        new_entries = _overwrite_date_partitions(
            bronze, silver, table, {day: landed_counts.get(day, 0) for day in dates}
        )
        unchanged_entries = ledger.read_or_empty(_LEDGER_SCHEMA).filter(
            ~col("run_date").isin(dates)
        )
        ledger.overwrite(new_entries.unionByName(unchanged_entries))

    status = when(col("file_count") == 0, "missing").otherwise("done")
    requested_entries = ledger.read_or_empty(_LEDGER_SCHEMA).filter(
        col("run_date").isin(list(run_dates))
    )
    return requested_entries.select(
        "run_date",
        lit(table.name).alias("table_name"),
        *_COUNTS,
        status.alias("status"),
    )


def backfill(
    bronze: Bronze,
    silver: Layer,
    run_dates: Sequence[date] | None = None,
    dates_per_job: int = DATES_PER_JOB,
) -> DataFrame:
    """Backfill the given dates (by default, every date with files) and return counts per date and table.

    Each Spark job processes a batch of up to ``dates_per_job`` dates, so an interruption loses at most one
    batch per table.
    """
    if run_dates is None:
        run_dates = list_delivery_dates(
            union_by_name(bronze.files(table.file_kind) for table in DATED_TABLES)
        )
    dates = sorted(set(run_dates))
    jobs = [
        partial(_backfill_table, bronze, silver, table, dates, dates_per_job)
        for table in DATED_TABLES
    ]
    return union_by_name(side_by_side(bronze.spark, jobs))


def bronze_to_silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every delivery date and return its file, input row and output row counts."""
    return backfill(Bronze(spark, data_dir), Layer.scratch(spark, "silver-by-date"))
