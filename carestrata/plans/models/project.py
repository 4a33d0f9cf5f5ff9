"""Build the models on a silver layer and register them so they can be queried by name in SQL."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from carestrata.functions.cohorts import REPORT_DATE
from carestrata.operators.columns import union_by_name
from carestrata.plans.models import definitions
from carestrata.plans.silver.build import SILVER_TABLES, build_temp_silver
from carestrata.plans.silver.claims import CLAIMS_TABLE
from carestrata.plans.silver.patients import PATIENTS_TABLE
from carestrata.plans.silver.trials import TRIALS_TABLE
from carestrata.sinks.tables import Layer


@dataclass(frozen=True)
class Model:
    """A model definition. ``build`` receives the silver tables in ``sources``, then the models in ``refers_to``."""

    build: Callable[..., DataFrame]
    sources: tuple[str, ...] = ()
    refers_to: tuple[str, ...] = ()
    materialized: str = "view"


def declared_models(spark: SparkSession, as_of: date = REPORT_DATE) -> dict[str, Model]:
    return {
        "stg_patients": Model(definitions.stage_patients, sources=(PATIENTS_TABLE,)),
        "stg_claims": Model(definitions.stage_claims, sources=(CLAIMS_TABLE,)),
        "stg_trials": Model(definitions.stage_trials, sources=(TRIALS_TABLE,)),
        "patient_cohort_summary": Model(
            partial(definitions.count_cohorts, as_of=as_of), refers_to=("stg_patients",)
        ),
        "trial_completion_rates": Model(
            definitions.count_trials, refers_to=("stg_trials",)
        ),
        "starter_first": Model(
            partial(definitions.starter_rows, spark), materialized="table"
        ),
        "starter_second": Model(
            definitions.first_starter_row, refers_to=("starter_first",)
        ),
    }


def run_models(
    silver: Layer,
    gold: Layer,
    names: Iterable[str] | None = None,
    as_of: date = REPORT_DATE,
) -> dict[str, Model]:
    """Create or replace the named models (default: all), building dependencies first, and return the built models.

    Views are session-scoped. Tables are written to the gold layer and registered in the session catalog.
    """
    spark = silver.spark
    models = declared_models(spark, as_of)
    built_models: dict[str, Model] = {}

    def build_model(name: str) -> DataFrame:
        if name not in built_models:
            model = models[name]
            df = model.build(
                *map(silver.read, model.sources), *map(build_model, model.refers_to)
            )
            if model.materialized == "table":
                gold.save_in_catalog(name, df)
            else:
                df.createOrReplaceTempView(name)
            built_models[name] = model
        return spark.table(name)

    for name in models if names is None else names:
        build_model(name)
    return built_models


def model_row_counts(spark: SparkSession, models: dict[str, Model]) -> DataFrame:
    """Return the materialization type and row count of each built model."""
    return union_by_name(
        spark.table(name).agg(
            lit(name).alias("model_name"),
            lit(model.materialized).alias("materialized"),
            count("*").alias("row_count"),
        )
        for name, model in models.items()
    )


def _build_model_from_landing(
    spark: SparkSession,
    data_dir: str,
    table: str,
    model: str,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    run_models(
        build_temp_silver(spark, data_dir, table),
        Layer.scratch(spark, "gold"),
        [model],
        as_of,
    )
    return spark.table(model)


def stg_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_patients`` view on a newly written silver patients table."""
    return _build_model_from_landing(spark, data_dir, PATIENTS_TABLE, "stg_patients")


def stg_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_claims`` view: silver claims that have a facility and positive spending."""
    return _build_model_from_landing(spark, data_dir, CLAIMS_TABLE, "stg_claims")


def stg_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_trials`` view: silver trials with the start date parsed from its three supported formats."""
    return _build_model_from_landing(spark, data_dir, TRIALS_TABLE, "stg_trials")


def patient_cohort_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count patients by age group and gender."""
    return _build_model_from_landing(
        spark, data_dir, PATIENTS_TABLE, "patient_cohort_summary", as_of
    )


def trial_completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged trials by status and start year."""
    return _build_model_from_landing(
        spark, data_dir, TRIALS_TABLE, "trial_completion_rates"
    )


def models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, build every model on them, and count each model's rows."""
    silver = build_temp_silver(spark, data_dir, *SILVER_TABLES)
    return model_row_counts(spark, run_models(silver, Layer.scratch(spark, "gold")))
