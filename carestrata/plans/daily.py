"""Daily incremental load of a persistent lakehouse: validate the sources, merge those that pass, and refresh gold.

Each silver row stores its delivery order and is only replaced by a later record, so merges are idempotent and dates
can be merged in any order. Each table is updated atomically, so an interrupted run leaves all tables readable.
Rerunning it completes the load and also picks up files that have landed in the meantime.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from carestrata.functions.cohorts import REPORT_DATE
from carestrata.operators.columns import union_by_name
from carestrata.operators.joins import skew_safe_join
from carestrata.plans.bronze.audit import EXAMPLE_RUN_TIME, append_statistics
from carestrata.plans.bronze.claim_files import OTHER_COLUMNS
from carestrata.plans.bronze.validation import validate_sources
from carestrata.plans.gold.patient_claims import VIEW_TABLE, build_unified_view
from carestrata.plans.models.definitions import (
    count_cohorts,
    count_trials,
    stage_patients,
    stage_trials,
)
from carestrata.plans.silver.claims import CLAIMS_TABLE, silver_claims
from carestrata.plans.silver.patients import (
    PATIENTS_TABLE,
    read_patient_versions,
    latest_patients,
)
from carestrata.plans.silver.trials import TRIALS_TABLE, latest_trials
from carestrata.session import side_by_side
from carestrata.sinks.tables import YEAR_MONTH, Layer
from carestrata.sinks.versioned import MERGE_ORDER, MergedLayer, VersionedTable
from carestrata.sources.bronze import Bronze, list_delivery_dates
from carestrata.sources.csv_files import RECORD_ORDER, latest_csv_records
from carestrata.sources.fhir import DELIVERY_ORDER
from carestrata.sources.literals import create_literal_df
from carestrata.sources.registry import Source, registry_from_table
from carestrata.sources.tables import EXTRACT_COLUMNS
from carestrata.sources.trials import CORE_COLUMNS, read_studies
from carestrata.workspace import materialize, make_unique_path, scratch_scope

_REPORT_SCHEMA = "run_date date, table_name string, row_count bigint, inserted bigint, replaced bigint"


def _build_claims(files: DataFrame) -> DataFrame:
    records = latest_csv_records(
        files.drop("file_path"), EXTRACT_COLUMNS, ["facility_id"], rest=OTHER_COLUMNS
    )
    return silver_claims(records.withColumn(MERGE_ORDER, struct(*RECORD_ORDER)))


def _patients(files: DataFrame) -> DataFrame:
    return latest_patients(
        read_patient_versions(files).withColumn(MERGE_ORDER, struct(*DELIVERY_ORDER))
    )


def _build_trials(files: DataFrame) -> DataFrame:
    studies = read_studies(files).withColumn(MERGE_ORDER, struct(*DELIVERY_ORDER))
    return latest_trials(studies, (*CORE_COLUMNS, MERGE_ORDER))


@dataclass(frozen=True)
class MergeTarget:
    """The target silver table for a source format. ``latest_rows`` parses files into the latest row per ``key``."""

    source_format: str
    table: str
    key: str
    latest_rows: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ()


MERGE_TARGETS = (
    MergeTarget("csv", CLAIMS_TABLE, "facility_id", _build_claims, YEAR_MONTH),
    MergeTarget("fhir_json", PATIENTS_TABLE, "patient_id", _patients, YEAR_MONTH),
    MergeTarget("json", TRIALS_TABLE, "nct_id", _build_trials),
)


@dataclass(frozen=True)
class DailyReport:
    """A run's source validation results (``verdicts``) and per-table row and change counts (``tables``)."""

    verdicts: DataFrame
    tables: DataFrame


def merge_latest(
    table: VersionedTable, incoming: DataFrame, key: str, run_id: str
) -> tuple[int, int]:
    """Upsert rows with unique keys (null counts as a key) and return the run's inserted and replaced counts.

    A row replaces an existing one only if its ``MERGE_ORDER`` is greater. Matching reads just that column and the key,
    and only folders containing a replaced row are rewritten. The counts are committed together with the rows and
    accumulate across retries of a run.
    """
    incoming = materialize(incoming, "incoming")
    if table.version.folders:
        existing = table.read().select(
            key, col(MERGE_ORDER).alias("_held"), table.folder_of_row().alias("_folder")
        )
        matched = skew_safe_join(
            existing, incoming.select(key), [key], "left_semi", nulls_match=True
        )
        joined = skew_safe_join(incoming, matched, [key], "left", nulls_match=True)
        upserts = materialize(
            joined.filter(isnull("_held") | (col(MERGE_ORDER) > col("_held"))),
            "winners",
        )
    else:
        upserts = incoming.withColumn("_folder", lit(None).cast("string"))

    # Collects at most one row per current folder, plus one for inserts.
    counts_by_folder = dict(upserts.groupBy("_folder").count().collect())
    inserted, replaced = table.version.progress.get(run_id, (0, 0))
    if counts_by_folder or not table.exists:
        inserted += counts_by_folder.pop(None, 0)
        replaced += sum(counts_by_folder.values())
        folders = sorted(counts_by_folder)
        output_df = upserts.drop("_held", "_folder")
        if folders:
            output_df = output_df.unionByName(
                skew_safe_join(
                    table.read(folders),
                    upserts.select(key),
                    [key],
                    "left_anti",
                    nulls_match=True,
                )
            )
        table.replace(folders, output_df, {run_id: (inserted, replaced)})
    return inserted, replaced


def _source_file_filter(source: Source, dates: Collection[date]) -> Column:
    """Build a filter for the source's files on the given dates. The literal prefix lets the scan skip other sources."""
    path = col("file_path")
    file_date = source.date_in(path)
    in_dates = (
        file_date.isin(list(dates)) & source.owns(path, file_date)
        if source.is_dated
        else lit(bool(dates))
    )
    return path.startswith(source.fixed_prefix) & in_dates


def _passed_validation(
    sources: Sequence[Source], validation_rows: Sequence[Row], source_format: str
) -> Column:
    """Build a filter for files from deliveries in the given format that passed validation."""
    passed_rows = [row for row in validation_rows if row.status == "passed"]
    source_filters = (
        _source_file_filter(
            source,
            [row.run_date for row in passed_rows if row.source_name == source.name],
        )
        for source in sources
        if source.format == source_format
    )
    return reduce(or_, source_filters, lit(False))


def _build_gold_tables(silver: Layer, as_of: date) -> dict[str, DataFrame]:
    patients = silver.read(PATIENTS_TABLE)
    return {
        "patient_cohort_summary": count_cohorts(stage_patients(patients), as_of),
        "trial_completion_rates": count_trials(stage_trials(silver.read(TRIALS_TABLE))),
        VIEW_TABLE: build_unified_view(patients, silver.read(CLAIMS_TABLE)),
    }


def daily_run(
    run_date: date,
    bronze: Bronze,
    sources: Sequence[Source],
    silver: MergedLayer,
    gold: Layer,
    audit_log: VersionedTable,
    run_time: datetime,
    dates: Sequence[date] | None = None,
    as_of: date = REPORT_DATE,
) -> DailyReport:
    """Validate and log the run date's deliveries, merge those that pass into silver, and rebuild gold from silver.

    To backfill, pass all the ``dates`` to process. Files for other dates aren't read. A source that fails
    validation is skipped and doesn't block the others.
    """
    spark, run_id = bronze.spark, f"daily-{run_date}"
    dates = [run_date] if dates is None else dates
    tables = {
        target.table: silver.merged_table(target.table, target.partition_by)
        for target in MERGE_TARGETS
    }
    validation = validate_sources(bronze, sources, dates)
    files = bronze.all_files(dates)
    # Collects one row per source and date.
    results = validation.collect()
    results_df = create_literal_df(spark, results, validation.schema.toDDL())

    def merge(target: MergeTarget) -> tuple:
        table = tables[target.table]
        incoming = files.filter(
            _passed_validation(sources, results, target.source_format)
        )
        change_counts = merge_latest(
            table, target.latest_rows(incoming), target.key, run_id
        )
        return run_date, target.table, table.read().count(), *change_counts

    def refresh(name: str, df: DataFrame) -> tuple:
        return run_date, name, gold.publish(name, df).count(), None, None

    with scratch_scope(spark):
        append_statistics(audit_log, results_df, run_time, run_id)
        report = side_by_side(
            spark, [partial(merge, target) for target in MERGE_TARGETS]
        )
    report += side_by_side(
        spark,
        [
            partial(refresh, *table)
            for table in _build_gold_tables(silver, as_of).items()
        ],
    )
    return DailyReport(results_df, create_literal_df(spark, report, _REPORT_SCHEMA))


def medallion_daily_run(
    spark: SparkSession, data_dir: str, daily_from: date = date(2026, 3, 29)
) -> DataFrame:
    """Backfill a new lakehouse, run daily loads from ``daily_from`` onward, and return each run's table metrics."""
    bronze = Bronze(spark, data_dir)
    sources = registry_from_table(spark, data_dir)
    root = make_unique_path(spark, "daily")
    silver = MergedLayer(spark, f"{root}/silver")
    gold = Layer(spark, f"{root}/gold")
    audit_log = VersionedTable(spark, f"{root}/audit_log")
    delivery_dates = list_delivery_dates(bronze.all_files())
    runs = {
        daily_from
        - timedelta(days=1): [day for day in delivery_dates if day < daily_from]
    }
    runs |= {day: [day] for day in delivery_dates if day >= daily_from}
    return union_by_name(
        daily_run(
            run_date, bronze, sources, silver, gold, audit_log, EXAMPLE_RUN_TIME, dates
        ).tables
        for run_date, dates in runs.items()
    )
