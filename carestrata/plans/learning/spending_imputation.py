"""Estimate claim spending to impute sentinel amounts.

Log spending is modelled as a sum of effects for the claim type, its national benchmark, the state, the
facility and the patient. Each effect is the mean residual after the preceding effects, shrunk toward zero
for levels with few claims. The number of facilities and patients grows with the data, so the model is
stored as tables that are joined to the claims rather than as a weight vector on one machine.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
)

from carestrata.functions.measures import coalesce_zero
from carestrata.functions.text import NUMBER_SENTINEL
from carestrata.operators.joins import skew_safe_join
from carestrata.plans.learning.classifier import report_metrics
from carestrata.plans.silver.claims import latest_statements, standardize_claims
from carestrata.sinks.tables import Layer
from carestrata.sources.tables import load_table
from carestrata.workspace import materialize, make_unique_path

HOLDOUT_FROM = datetime(2026, 3, 23, tzinfo=timezone.utc)

# Factors in fitting order, mapped to their shrinkage: the number of claims at which a level
# gets half of its observed effect. The first two make up the baseline, the geometric mean per claim type.
BASELINE_FACTORS = {"overall": 0, "claim_type": 0}
FACTORS = {
    **BASELINE_FACTORS,
    "benchmark_band": 2,
    "state": 5,
    "facility_id": 2,
    "patient_id": 5,
}

_BANDS_PER_LOG_UNIT = 50
_MAX_LOG_VALUE = 700.0


def spending_examples(
    feed: DataFrame, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Return the role and factors of claims whose latest version has a facility and a positive or sentinel amount."""
    spending = col("avg_spending_hospital")
    is_before_holdout = col("ingestion_timestamp") < holdout_from
    role = (
        when(spending == NUMBER_SENTINEL, "impute")
        .when(is_before_holdout, "train")
        .otherwise("holdout")
    )
    band = floor(log("avg_spending_national") * _BANDS_PER_LOG_UNIT).cast("string")
    return (
        standardize_claims(latest_statements(feed))
        .filter(
            col("facility_id").isNotNull()
            & ((spending > 0) | (spending == NUMBER_SENTINEL))
        )
        .withColumns(
            {
                "role": role,
                "overall": lit("all"),
                "benchmark_band": concat_ws("/", "claim_type", band),
            }
        )
        .select("claim_id", "role", spending, *FACTORS)
    )


def _add_effect(claims: DataFrame, model: Layer, factor: str) -> DataFrame:
    joined = skew_safe_join(
        claims, model.read(factor), [factor], "left", nulls_match=True
    )
    return joined.withColumn("fitted", col("fitted") + coalesce_zero("effect")).drop(
        "effect"
    )


def fit_spending(examples: DataFrame, model: Layer) -> None:
    """Fit and save a table of effects for each factor. Null is treated as its own level."""
    fitted = examples.withColumn("fitted", lit(0.0))
    for factor, shrinkage in FACTORS.items():
        effect = F.sum(log("avg_spending_hospital") - col("fitted")) / (
            count("*") + shrinkage
        )
        model.overwrite(factor, fitted.groupBy(factor).agg(effect.alias("effect")))
        fitted = _add_effect(fitted, model, factor)


def predict_spending(examples: DataFrame, model: Layer) -> DataFrame:
    """Add ``predicted_spending`` and ``baseline_spending`` using a saved model. Unseen levels have zero effect."""
    amount = exp(least(greatest("fitted", lit(-_MAX_LOG_VALUE)), lit(_MAX_LOG_VALUE)))
    claims = examples.withColumn("fitted", lit(0.0))
    for factor in FACTORS:
        claims = _add_effect(claims, model, factor)
        if factor in BASELINE_FACTORS:
            claims = claims.withColumn("baseline_spending", amount)
    return claims.withColumn("predicted_spending", amount).drop("fitted")


def impute_spending(
    feed: DataFrame, model: Layer, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Fit on the training rows and score every claim. The model and its holdout metrics are saved to the layer."""

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log(prediction_col) - log("avg_spending_hospital")))

    examples = materialize(spending_examples(feed, holdout_from), "examples")
    fit_spending(examples.filter(col("role") == "train"), model)
    scored = materialize(predict_spending(examples, model).drop(*FACTORS), "estimates")
    metrics = scored.filter(col("role") == "holdout").agg(
        count("*").alias("claims"),
        mean_abs_log_error("predicted_spending").alias("log_error"),
        mean_abs_log_error("baseline_spending").alias("baseline_log_error"),
    )
    report_metrics(model.spark, model.location, metrics.first().asDict())
    return scored.drop("baseline_spending")


def spending_imputation_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Train on claims ingested before ``holdout_from`` and score all claims, including those with no amount."""
    model = Layer(spark, model_dir or make_unique_path(spark, "spending-model"))
    return impute_spending(
        load_table(spark, data_dir, "claim_feed"), model, holdout_from
    )
