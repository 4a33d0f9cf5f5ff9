"""Resumable full refresh of the pipeline, from landed files to gold.

Each completed step writes a completion marker under the run id, and a restart with that id skips those steps.
An interrupted step has no marker, so it reruns before any downstream step reads its table.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from carestrata.filesystem import FileSystem
from carestrata.functions.cohorts import REPORT_DATE
from carestrata.operators.columns import union_by_name
from carestrata.plans.bronze.audit import (
    EXAMPLE_RUN_TIME,
    append_statistics,
    read_audit_log,
)
from carestrata.plans.bronze.validation import validate_sources
from carestrata.plans.gold.patient_claims import VIEW_TABLE, write_unified_view
from carestrata.plans.models.project import run_models
from carestrata.plans.silver.build import SILVER_TABLES, build_table
from carestrata.session import side_by_side
from carestrata.sinks.tables import Layer
from carestrata.sinks.versioned import VersionedTable
from carestrata.sources.bronze import Bronze
from carestrata.sources.registry import Source, registry_from_table
from carestrata.workspace import make_unique_path

log = logging.getLogger(__name__)

STAGING_MODELS = ("stg_claims", "stg_patients", "stg_trials")
GOLD_MODELS = ("patient_cohort_summary", "trial_completion_rates")


@dataclass(frozen=True)
class Lakehouse:
    """Root directory for the audit log, the silver and gold layers, and step completion markers."""

    spark: SparkSession
    location: str
    table_format: str = "parquet"

    @property
    def silver(self) -> Layer:
        return Layer(self.spark, f"{self.location}/silver", self.table_format)

    @property
    def gold(self) -> Layer:
        return Layer(self.spark, f"{self.location}/gold", self.table_format)

    @property
    def audit_log(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.location}/audit_log")

    def run_steps(self, run_id: str, steps: Mapping[str, Callable[[], object]]) -> None:
        """Run independent steps concurrently, skipping those already completed for ``run_id``."""

        def run_step(name: str) -> None:
            fs = FileSystem(self.spark)
            marker_path = f"{self.location}/runs/{run_id}/{name}.json"
            if fs.exists(marker_path):
                log.info("Step %s of run %s is already finished", name, run_id)
                return
            steps[name]()
            fs.publish_json(marker_path, {"run_id": run_id, "step": name})

        side_by_side(self.spark, [partial(run_step, name) for name in steps])


def full_refresh(
    bronze: Bronze,
    sources: Sequence[Source],
    lakehouse: Lakehouse,
    run_id: str,
    run_time: datetime,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Audit the sources, rebuild silver, staging and gold, and return the row count of each table.

    Source validation failures don't stop the run, and silver reads all files, including unregistered ones.
    """
    spark = bronze.spark
    silver = lakehouse.silver
    gold = lakehouse.gold
    lakehouse.run_steps(
        run_id,
        {
            "audit_log": lambda: append_statistics(
                lakehouse.audit_log, validate_sources(bronze, sources), run_time, run_id
            ),
            **{
                table: partial(build_table, bronze, silver, table)
                for table in SILVER_TABLES
            },
        },
    )
    # Views are session-scoped and cheap to define, so always recreate them, even when resuming.
    run_models(silver, gold, (*STAGING_MODELS, *GOLD_MODELS), as_of)
    lakehouse.run_steps(
        run_id,
        {
            **{
                model: partial(gold.overwrite, model, spark.table(model))
                for model in GOLD_MODELS
            },
            VIEW_TABLE: partial(write_unified_view, silver, gold),
        },
    )

    layers = {
        "bronze": {"audit_log": read_audit_log(lakehouse.audit_log)},
        "silver": {table: silver.read(table) for table in SILVER_TABLES},
        "staging": {model: spark.table(model) for model in STAGING_MODELS},
        "gold": {table: gold.read(table) for table in (*GOLD_MODELS, VIEW_TABLE)},
    }
    return union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
        )
        for layer, tables in layers.items()
        for name, df in tables.items()
    )


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the raw files to gold and return row counts for all ten tables."""
    lakehouse = Lakehouse(spark, make_unique_path(spark, "lakehouse"))
    sources = registry_from_table(spark, data_dir)
    return full_refresh(
        Bronze(spark, data_dir), sources, lakehouse, "first", EXAMPLE_RUN_TIME
    )
