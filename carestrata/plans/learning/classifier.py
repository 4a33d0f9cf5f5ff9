"""Train, save, apply and evaluate a binary classifier.

Examples have a ``role`` (``train``, ``holdout`` or anything else for rows that are only scored), a
``label`` of 0 or 1 where known, and feature columns: strings for categorical features, doubles for numeric ones.
An optional ``weight`` column defaults to 1.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, floor

from carestrata.filesystem import FileSystem
from carestrata.sources.literals import create_literal_df
from carestrata.workspace import materialize_with_metric

log = logging.getLogger(__name__)

_HASHED_FEATURES = 1 << 12
_PROBABILITY_BINS = 10_000


def report_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's holdout metrics and save them in ``model_dir``."""
    log.info("Holdout quality of %s: %s", model_dir, dict(metrics))
    FileSystem(spark).publish_json(f"{model_dir}/holdout_quality.json", dict(metrics))


def read_metrics(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    return FileSystem(spark).read_json(f"{model_dir}/holdout_quality.json")


def _hash_features(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Hash features into a vector. Hashing uses no vocabulary, so null and unseen values need no special handling."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    return hasher.transform(examples)


def train(
    examples: DataFrame, example_count: int, feature_cols: Sequence[str], model_dir: str
) -> None:
    """Fit a logistic regression with a standard normal prior on its weights, and save it to a new directory.

    Laplace smoothing adds one featureless pseudo-example per class, which keeps the model well defined
    when the training set is empty or contains only one class.
    """
    pseudo_examples = create_literal_df(
        examples.sparkSession, [(0, 1.0), (1, 1.0)], "label int, weight double"
    )
    train_df = examples.unionByName(pseudo_examples, allowMissingColumns=True).fillna(
        {"weight": 1.0}
    )
    estimator = LogisticRegression(
        regParam=1 / (example_count + 2),
        weightCol="weight",
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    estimator.fit(_hash_features(train_df, feature_cols)).save(
        f"{model_dir}/classifier"
    )


def score(
    examples: DataFrame, feature_cols: Sequence[str], model_dir: str
) -> DataFrame:
    """Add the ``probability`` of label 1 predicted by a saved model."""
    model = LogisticRegressionModel.load(f"{model_dir}/classifier").setProbabilityCol(
        "chances"
    )
    scored = model.transform(_hash_features(examples, feature_cols))
    return scored.select(
        *examples.columns, vector_to_array(col("chances"))[1].alias("probability")
    )


def holdout_quality(scored: DataFrame) -> dict[str, float | None]:
    """Compute class counts and ROC AUC for the holdout set from a fixed-size histogram."""
    histogram = (
        scored.filter(col("role") == "holdout")
        .groupBy(floor(col("probability") * _PROBABILITY_BINS))
        .agg(count_if(col("label") == 1), count_if(col("label") == 0))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}


def train_and_score(
    examples: DataFrame, feature_cols: Sequence[str], model_dir: str
) -> DataFrame:
    """Fit on the training rows only, then score all rows with the saved model."""
    is_train = col("role") == "train"
    examples, train_count = materialize_with_metric(
        examples, "examples", count_if(is_train)
    )
    train(examples.filter(is_train), train_count, feature_cols, model_dir)
    return score(examples, feature_cols, model_dir)
