"""Predict from a trial's design whether it will complete or stop early."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    log,
    log1p,
    sort_array,
    when,
)

from carestrata.functions.dates import TRIAL_DATE_FORMATS, parse_date
from carestrata.plans.learning.classifier import (
    holdout_quality,
    report_metrics,
    train_and_score,
)
from carestrata.plans.silver.trials import load_trials
from carestrata.workspace import make_unique_path

DESIGN_COLUMNS = (
    "nct_id",
    "status",
    "start_date",
    "phases",
    "enrollment",
    "sponsor_class",
    "locations",
)
FEATURES = ("phase", "sponsor_class", "log_size", "log_sites")
HOLDOUT_FROM = date(2018, 1, 1)

# Enrollment is scaled by this typical trial size, which is also the value assumed when enrollment is missing.
_TYPICAL_ENROLLMENT = 100


def completion_examples(
    trials: DataFrame, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return each trial's role, label and features. Ended trials are split by start date; the rest are only scored."""
    status = col("status")
    start_date = parse_date("start_date", TRIAL_DATE_FORMATS)
    label = when(status == "COMPLETED", 1).when(
        status.isin("TERMINATED", "WITHDRAWN"), 0
    )
    role = (
        when(label.isNull() | start_date.isNull(), "score")
        .when(start_date < holdout_from, "train")
        .otherwise("holdout")
    )
    return trials.select(
        "nct_id",
        role.alias("role"),
        label.alias("label"),
        array_join(sort_array("phases"), "+").alias("phase"),
        "sponsor_class",
        log((col("enrollment") + 1.0) / _TYPICAL_ENROLLMENT).alias("log_size"),
        log1p(array_size("locations")).alias("log_sites"),
    )


def predict_completion(
    trials: DataFrame, model_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict each trial's completion probability. The model and its holdout metrics are saved to ``model_dir``."""
    scored = train_and_score(
        completion_examples(trials, holdout_from), FEATURES, model_dir
    )
    report_metrics(trials.sparkSession, model_dir, holdout_quality(scored))
    return scored.select("nct_id", "role", "label", "probability")


def trial_completion_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Train a completion classifier on trials that started before ``holdout_from``, and score every trial."""
    trials = load_trials(spark, data_dir, DESIGN_COLUMNS)
    return predict_completion(
        trials, model_dir or make_unique_path(spark, "trial-completion"), holdout_from
    )
