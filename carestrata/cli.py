"""Command-line interface: ``python -m carestrata <command>``.

The exit code is 0 on success, 1 on error, 2 on invalid usage and 3 if a check ran and failed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from carestrata.catalog import discover_queries
from carestrata.filesystem import FileSystem
from carestrata.operators.columns import union_by_name
from carestrata.operators.compaction import TARGET_FILE_BYTES, compact
from carestrata.plans.bronze.audit import append_statistics
from carestrata.plans.bronze.packing import pack_files
from carestrata.plans.bronze.registry_load import load_sources
from carestrata.plans.bronze.validation import validate_sources
from carestrata.plans.bulk_exports import load_export, profile_export, validate_export
from carestrata.plans.daily import daily_run
from carestrata.plans.gold.patient_claims import (
    preview_unified_view,
    write_masked_claims,
    write_unified_view,
)
from carestrata.plans.gold.reports import write_claim_reports
from carestrata.plans.identity.patients import patient_link_clusters
from carestrata.plans.learning.readmission_risk import readmission_risk_model
from carestrata.plans.learning.record_linkage import patient_record_linkage_model
from carestrata.plans.learning.spending_imputation import spending_imputation_model
from carestrata.plans.learning.trial_completion import trial_completion_model
from carestrata.plans.maintenance.claim_merge import merge_feed
from carestrata.plans.maintenance.claim_partitions import (
    refresh_months,
    write_claim_records,
)
from carestrata.plans.maintenance.enforced_append import append_extracts
from carestrata.plans.maintenance.erasure import RESOURCE_FIELDS, ErasableTables
from carestrata.plans.maintenance.patients import upsert_patients
from carestrata.plans.models.data_tests import DECLARED_TESTS, run_model_tests
from carestrata.plans.models.project import model_row_counts, run_models
from carestrata.plans.profiling.claim_files import profile_csv_files, summarize_profile
from carestrata.plans.profiling.documents import count_resource_types, profile_studies
from carestrata.plans.quality.gate import check_tables
from carestrata.plans.quality.quarantine import quarantine_claims, quarantine_files
from carestrata.plans.refresh import Lakehouse, full_refresh
from carestrata.plans.silver.backfill import backfill
from carestrata.plans.silver.build import SILVER_TABLES, build_silver, require_files
from carestrata.plans.silver.claims import claims_current, claims_standardize
from carestrata.plans.silver.clinical import materialize_resources
from carestrata.plans.silver.patients import (
    read_patient_versions,
    latest_patients_with_id,
    load_patients,
)
from carestrata.session import DELTA_SETTINGS, create_session
from carestrata.sinks.tables import YEAR_MONTH
from carestrata.sinks.versioned import MergedLayer, VersionedTable
from carestrata.sources.bronze import Bronze, list_delivery_dates
from carestrata.sources.fhir import read_resources
from carestrata.sources.registry import Source, registry_from_file, registry_from_table
from carestrata.sources.tables import load_table
from carestrata.sources.trials import read_studies
from carestrata.streaming.jobs import STREAMING_JOBS, start_job
from carestrata.workspace import cached, scratch_scope

log = logging.getLogger(__name__)

ERROR, CHECK_FAILED = 1, 3

MODEL_JOBS = {
    "readmission-risk": readmission_risk_model,
    "record-linkage": patient_record_linkage_model,
    "spending": spending_imputation_model,
    "trial-completion": trial_completion_model,
}

CLI_OPTIONS = {
    "bronze": dict(
        required=True, help="location of the dated folders or the landing tables"
    ),
    "silver": dict(required=True, help="folder of the silver tables"),
    "gold": dict(required=True, help="folder of the gold tables"),
    "records": dict(required=True, help="folder for one table per source"),
    "lakehouse": dict(required=True, help="folder for the audit log, silver and gold"),
    "audit-log": dict(required=True, help="folder of the audit log"),
    "table": dict(required=True, help="folder of a table that is changed in place"),
    "target": dict(required=True, help="folder for the job's tables"),
    "file-bytes": dict(
        type=int, default=TARGET_FILE_BYTES, help="size that files should have"
    ),
    "job": dict(required=True, choices=STREAMING_JOBS, help="what to keep current"),
    "interval": dict(
        help="how often to look for new files, such as '5 minutes' (default: catch up and end)"
    ),
    "files-per-batch": dict(
        type=int, help="how many new files a batch takes (default: up to 32 GiB)"
    ),
    "months": dict(
        nargs=2,
        type=date.fromisoformat,
        help="a day each of the first and last month (default: all)",
    ),
    "salt-file": dict(required=True, help="file that holds the secret salt"),
    "learner": dict(required=True, choices=MODEL_JOBS, help="what to learn"),
    "run-id": dict(required=True, help="name of the run; give it again to resume"),
    "run-name": dict(
        help="name of the run; give it again in a retry, which then logs no source twice"
    ),
    "registry": dict(
        help="YAML or JSON file of sources (default: the table source_registry in bronze)"
    ),
    "path-prefix": dict(
        default="bronze", help="what the registry's paths call the bronze location"
    ),
    "dates": dict(
        nargs="+",
        type=date.fromisoformat,
        help="run dates (default: every date that has files)",
    ),
    "run-date": dict(
        required=True, type=date.fromisoformat, help="the date of the delivery"
    ),
    "catch-up": dict(
        action="store_true", help="also take every earlier date that has files"
    ),
    "requests": dict(
        required=True, help="Parquet table with the patient_id of each person to erase"
    ),
    "as-of": dict(
        type=date.fromisoformat, help="the day that ages refer to (default: today)"
    ),
    "tables": dict(
        nargs="+",
        choices=SILVER_TABLES,
        default=list(SILVER_TABLES),
        help="tables to build",
    ),
    "select": dict(nargs="+", help="names of models (default: all)"),
    "sql": dict(help="a query over the models to show instead of their row counts"),
    "input": dict(required=True, help="path or glob of the files"),
    "format": dict(
        required=True, help="csv (claims), fhir_json (patients) or json (trials)"
    ),
    "one-per-line": dict(
        action="store_true", help="each line of a JSON file is a document"
    ),
    "multi-line": dict(
        action="store_true", help="quoted cells of a CSV file may hold line breaks"
    ),
    "name": dict(
        required=True, help="name of the query, as listed by the command 'queries'"
    ),
    "parameters": dict(
        nargs="+",
        default=(),
        metavar="NAME=VALUE",
        help="parameters of the job; times are UTC",
    ),
    "output": dict(
        help="new folder to write the result to (default: show its first rows)"
    ),
}


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def _get_optional_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.default is not parameter.empty
    }


def _parse_job_arguments(
    job: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments, using the job's type annotations."""
    parsers = {int: int, float: float, datetime: _utc_time}
    parsers |= dict.fromkeys((date, date | None), date.fromisoformat)
    parameters = _get_optional_parameters(job)
    arguments = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no parameter {name}. It has: {', '.join(parameters) or 'none'}"
            )
        arguments[name] = parsers.get(parameters[name].annotation, str)(raw_value)
    return arguments


class Commands:
    """CLI subcommands. Each public method is a subcommand, and its parameter names map to CLI options."""

    def __init__(self, spark: SparkSession, table_format: str, shown_rows: int):
        self._spark = spark
        self._table_format = table_format
        self._shown_rows = shown_rows
        self._now = datetime.now(timezone.utc)

    def _layer(self, location: str) -> MergedLayer:
        return MergedLayer(self._spark, location, self._table_format)

    def _sources(self, bronze: str, registry: str | None) -> list[Source]:
        return (
            registry_from_file(self._spark, registry)
            if registry
            else registry_from_table(self._spark, bronze)
        )

    def _show(self, df: DataFrame) -> None:
        df.show(self._shown_rows, truncate=False)

    def _verdict(self, checks: DataFrame, passed: Column) -> int:
        with cached(checks):
            self._show(checks.orderBy(passed))
            return 0 if checks.filter(~passed).isEmpty() else CHECK_FAILED

    def _audit(self, results: DataFrame, audit_log: str, run_name: str | None) -> int:
        with cached(results):
            append_statistics(
                VersionedTable(self._spark, audit_log), results, self._now, run_name
            )
            return self._verdict(results, col("status") == "passed")

    def validate(self, bronze, audit_log, registry, path_prefix, dates, run_name):
        """Validate each registered source's delivery and append its statistics to the audit log."""
        location = Bronze(self._spark, bronze, path_prefix=path_prefix)
        return self._audit(
            validate_sources(location, self._sources(bronze, registry), dates),
            audit_log,
            run_name,
        )

    def validate_exports(
        self,
        bronze,
        audit_log,
        registry,
        path_prefix,
        run_date,
        run_name,
        one_per_line,
        multi_line,
    ):
        """Validate and audit sources whose files are too large for whole-file reads."""
        location = Bronze(self._spark, bronze, path_prefix=path_prefix)
        sources = self._sources(bronze, registry)
        results = [
            validate_export(location, source, run_date, one_per_line, multi_line)
            for source in sources
        ]
        return self._audit(union_by_name(results), audit_log, run_name)

    def pack(self, bronze, target, dates):
        """Append files from dated directories to landing tables, skipping files already ingested."""
        pack_files(Bronze(self._spark, bronze), Bronze(self._spark, target), dates)

    def profile(self, bronze, dates):
        """Profile the claims files, trial documents and FHIR bundles, skipping datasets with no files."""
        profilers = {
            "claim_files": lambda files: summarize_profile(profile_csv_files(files)),
            "trial_documents": lambda files: profile_studies(read_studies(files)),
            "patient_bundles": lambda files: count_resource_types(
                read_resources(files)
            ),
        }
        for dataset, profiler in profilers.items():
            files = Bronze(self._spark, bronze).files(dataset, dates)
            if files.isEmpty():
                log.warning("There are no %s to profile", dataset)
            else:
                self._show(profiler(files))

    def profile_export(self, input, format, one_per_line, multi_line):
        """Profile the files matching a path or glob."""
        self._show(profile_export(self._spark, input, format, one_per_line, multi_line))

    def load_export(self, input, format, one_per_line, multi_line, silver):
        """Overwrite a silver table from the files matching a path or glob."""
        load_export(
            input, format, self._layer(silver), one_per_line, multi_line=multi_line
        )

    def load_records(self, bronze, records, registry, path_prefix):
        """Load each registered source into a records table, partitioned as configured in the registry."""
        location = Bronze(self._spark, bronze, path_prefix=path_prefix)
        load_sources(location, self._sources(bronze, registry), self._layer(records))

    def silver(self, bronze, silver, tables, dates):
        """Overwrite the silver claims, patients and trials from the bronze files; fail if there are none."""
        location = Bronze(self._spark, bronze)
        require_files(location, tables, dates)
        build_silver(location, self._layer(silver), tables, dates)

    def backfill(self, bronze, silver, dates):
        """Backfill silver claims and patients by run date, skipping completed dates."""
        self._show(
            backfill(Bronze(self._spark, bronze), self._layer(silver), dates).orderBy(
                "run_date"
            )
        )

    def gate(self, silver):
        """Check that each stored silver table is non-empty and has no null keys."""
        return self._verdict(check_tables(self._layer(silver)), col("passed"))

    def unified_view(self, silver, gold):
        """Join silver patients and claims into the gold patient-claims table, and preview it."""
        write_unified_view(self._layer(silver), self._layer(gold))
        self._show(preview_unified_view(self._layer(gold)))

    def models(self, silver, gold, select, as_of, sql):
        """Build the staging and gold models from the stored silver tables."""
        built_models = run_models(
            self._layer(silver), self._layer(gold), select, as_of or self._now.date()
        )
        self._show(
            self._spark.sql(sql) if sql else model_row_counts(self._spark, built_models)
        )

    def test_models(self, silver, gold, select):
        """Run the models' declared column tests."""
        tests_by_model = {
            model: DECLARED_TESTS[model] for model in select or DECLARED_TESTS
        }
        run_models(self._layer(silver), self._layer(gold), tests_by_model)
        return self._verdict(
            run_model_tests(self._spark, tests_by_model), col("passed")
        )

    def refresh(self, bronze, lakehouse, run_id, registry, path_prefix, as_of):
        """Run or resume a full refresh from bronze files to gold."""
        location = Bronze(self._spark, bronze, path_prefix=path_prefix)
        require_files(location, SILVER_TABLES)
        target = Lakehouse(self._spark, lakehouse, self._table_format)
        sources = self._sources(bronze, registry)
        self._show(
            full_refresh(
                location, sources, target, run_id, self._now, as_of or self._now.date()
            )
        )

    def daily(
        self,
        run_date,
        bronze,
        silver,
        gold,
        audit_log,
        registry,
        path_prefix,
        catch_up,
        as_of,
    ):
        """Validate a run date's sources, merge the valid ones into silver, and refresh gold; rerun to resume."""
        location = Bronze(self._spark, bronze, path_prefix=path_prefix)
        sources = self._sources(bronze, registry)
        prior_dates = (
            [day for day in list_delivery_dates(location.all_files()) if day < run_date]
            if catch_up
            else []
        )
        tables = (
            self._layer(silver),
            self._layer(gold),
            VersionedTable(self._spark, audit_log),
        )
        dates = [*prior_dates, run_date]
        as_of = as_of or self._now.date()
        report = daily_run(
            run_date, location, sources, *tables, self._now, dates, as_of
        )
        self._show(report.tables)
        return self._verdict(report.verdicts, col("status") == "passed")

    def load_erasable(self, bronze, silver, gold):
        """Overwrite patients, encounters, claims and patient claims, excluding erased patients."""
        tables = ErasableTables(self._layer(silver), self._layer(gold))
        resources = materialize_resources(self._spark, bronze, **RESOURCE_FIELDS)
        tables.load(
            resources,
            claims_standardize(self._spark, bronze),
            claims_current(self._spark, bronze),
        )

    def erase(self, requests, bronze, silver, gold):
        """Erase people from the tables of load-erasable; fail and list the old folders that still hold them."""
        tables = ErasableTables(self._layer(silver), self._layer(gold))
        report = tables.erase(
            self._spark.read.parquet(requests),
            patient_link_clusters(self._spark, bronze),
        )
        self._show(report.orderBy(desc("rows_erased"), "table_name", *YEAR_MONTH))
        if stale_dirs := tables.leftovers():
            print(
                "The erasure is complete once these replaced folders are deleted:",
                *stale_dirs,
                sep="\n",
            )
        return CHECK_FAILED if stale_dirs else 0

    def reports(self, bronze, silver, gold, as_of):
        """Write the feed's current claims and the spending reports built from them and the silver patients."""
        feed = load_table(self._spark, bronze, "claim_feed")
        report_date = as_of or self._now.date()
        log.info(
            "Wrote %s",
            ", ".join(
                write_claim_reports(
                    feed, self._layer(silver), self._layer(gold), report_date
                )
            ),
        )

    def mask(self, bronze, gold, salt_file):
        """Publish masked patient claims without names, IDs or birth dates."""
        salt = FileSystem(self._spark).read_text(salt_file).strip()
        claims = claims_current(self._spark, bronze)
        patients = load_patients(self._spark, bronze)
        write_masked_claims(claims, patients, self._layer(gold), salt)

    def load_feed(self, bronze, silver, months):
        """Write all feed records partitioned by month, or overwrite only the partitions in a month range."""
        feed = load_table(self._spark, bronze, "claim_feed")
        if months:
            refresh_months(feed, self._layer(silver), *months)
        else:
            write_claim_records(feed, self._layer(silver))

    def merge_claims(self, bronze, table):
        """Merge unprocessed weeks of the feed into a table with one row per claim."""
        feed = load_table(self._spark, bronze, "claim_feed")
        log.info(
            "Merged %d weeks",
            len(merge_feed(feed, VersionedTable(self._spark, table, YEAR_MONTH))),
        )

    def merge_patients(self, bronze, table, dates):
        """Upsert incoming patients into a table with one row per patient."""
        bundles = Bronze(self._spark, bronze).files("patient_bundles", dates)
        upsert_patients(
            VersionedTable(self._spark, table),
            latest_patients_with_id(read_patient_versions(bundles)),
        )

    def append_extracts(self, bronze, table, dates):
        """Append claims files that conform to the table's schema, skipping files already ingested."""
        files = Bronze(self._spark, bronze).files("claim_files", dates)
        self._show(
            append_extracts(files, VersionedTable(self._spark, table))
            .groupBy("outcome")
            .count()
        )

    def compact(self, table, file_bytes):
        """Compact the small files of a versioned table."""
        self._show(compact(VersionedTable(self._spark, table), file_bytes))

    def quarantine(self, bronze, target):
        """Quarantine invalid files and split the feed, if present, into accepted and quarantined rows."""
        location = Bronze(self._spark, bronze)
        quarantine_files(location, self._layer(target))
        if location.has_table("claim_feed"):
            quarantine_claims(
                load_table(self._spark, bronze, "claim_feed"), self._layer(target)
            )

    def stream(self, job, bronze, target, interval, files_per_batch, parameters):
        """Run a streaming job that updates a table as files arrive, resuming from its last checkpoint."""
        location = Bronze(self._spark, bronze)
        arguments = _parse_job_arguments(STREAMING_JOBS[job][0], parameters)
        start_job(
            job, location, self._layer(target), interval, files_per_batch, **arguments
        ).awaitTermination()

    def train(self, learner, bronze, target, parameters):
        """Train a model and save it to a new directory with its holdout metrics and scores."""
        layer = self._layer(target)
        job = MODEL_JOBS[learner]
        layer.overwrite(
            "scores",
            job(
                self._spark,
                bronze,
                layer.path("model"),
                **_parse_job_arguments(job, parameters),
            ),
        )

    def query(self, name, bronze, output, parameters):
        """Run a named query against a landing zone."""
        query = discover_queries()[name]
        result = query(self._spark, bronze, **_parse_job_arguments(query, parameters))
        if output:
            result.write.save(output, self._table_format)
        else:
            self._show(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carestrata", description=__doc__)
    parser.add_argument("--master", help="Spark master (default: as configured)")
    parser.add_argument(
        "--table-format", default="parquet", help="format of silver and gold tables"
    )
    parser.add_argument(
        "--show", type=int, default=100, help="how many rows of a report to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the queries.")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            for parameter in list(inspect.signature(method).parameters)[1:]:
                option = parameter.replace("_", "-")
                subparser.add_argument(f"--{option}", **CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    command, master, table_format, shown_rows = map(
        options.pop, ("command", "master", "table_format", "show")
    )
    if command == "queries":
        for name, query in discover_queries().items():
            defaults = [
                f"{key}={parameter.default}"
                for key, parameter in _get_optional_parameters(query).items()
            ]
            print(f"{name}: {inspect.getdoc(query)}", *defaults, sep="\n    ")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        spark = create_session(
            f"carestrata-{command}",
            master,
            DELTA_SETTINGS if table_format == "delta" else None,
        )
        with scratch_scope(spark):
            return (
                getattr(
                    Commands(spark, table_format, shown_rows), command.replace("-", "_")
                )(**options)
                or 0
            )
    except Exception:
        log.exception("The command %s failed", command)
        return ERROR
