"""Logistic regression on boolean features.

Each example has a feature array, ``evidence``, and a boolean ``label`` that is null if unknown.
Examples with the same features and label are aggregated into counts before training. The input is
read once regardless of its size, and the optimiser iterates over at most ``2 ** (n_features + 1)``
weighted rows in a fixed order, which also makes training deterministic.
"""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, lit

from rostermend.concurrency import run_concurrently
from rostermend.operators.rows import union_by_name
from rostermend.storage.scratch import materialize
from rostermend.storage.versions import VersionedFolder

log = logging.getLogger(__name__)

REGULARIZATION = 0.001


def evidence(features: Mapping[str, Column]) -> Column:
    """Assemble the features, in order, into the ``evidence`` array. Nulls become false."""
    return array(*(feature.eqNullSafe(True) for feature in features.values())).alias(
        "evidence"
    )


def train(example_counts: DataFrame, n_features: int) -> LogisticRegressionModel:
    """Fit a model on example counts grouped by ``evidence`` and numeric ``label``."""
    # One all-false pseudo-example per class keeps the odds finite if a class is absent.
    prior = example_counts.sparkSession.range(0, 2, 1, 1).select(
        array_repeat(lit(False), n_features).alias("evidence"),
        col("id").cast("double").alias("label"),
        lit(1).alias("count"),
    )
    # A single partition is safe: the feature count bounds the row count, regardless of input size.
    train_df = (
        union_by_name([example_counts, prior])
        .coalesce(1)
        .sortWithinPartitions(*prior.columns)
    )
    estimator = LogisticRegression(weightCol="count", regParam=REGULARIZATION, tol=1e-4)
    return estimator.fit(_with_features(train_df))


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add a ``score`` column with the predicted probability of the positive class."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(_with_features(examples)).select(
        *examples.columns, probability.alias("score")
    )


def quality(
    model: LogisticRegressionModel, example_counts: DataFrame
) -> dict[str, Any]:
    """Return the class counts and, if both classes are present, the area under the ROC curve."""
    totals = dict(example_counts.groupBy("label").sum("count").collect())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    )
    return {
        "n_true": totals.get(1.0, 0),
        "n_false": totals.get(0.0, 0),
        "area_under_roc": (
            evaluator.evaluate(score(model, example_counts))
            if len(totals) == 2
            else None
        ),
    }


def train_and_score(
    examples: DataFrame, feature_names: list[str], is_holdout: Column, model_dir: str
) -> DataFrame:
    """Fit on the training set, save the model with holdout metrics, and score the holdout set."""
    spark = examples.sparkSession
    examples = materialize(examples, "cases")
    labelled = examples.withColumn("label", col("label").cast("double")).dropna(
        subset="label"
    )
    group_cols = is_holdout.alias("is_held_out"), "evidence", "label"
    example_counts = materialize(labelled.groupBy(*group_cols).count(), "case-counts")
    model = train(example_counts.filter(~col("is_held_out")), len(feature_names))
    with VersionedFolder(spark, model_dir).publishing(flags=feature_names) as version:
        version.notes["held_out"], _ = run_concurrently(
            spark,
            lambda: quality(model, example_counts.filter("is_held_out")),
            lambda: model.save(f"{version.path}/model"),
        )
    log.info(
        "stored the model in %s; held out: %s", version.path, version.notes["held_out"]
    )
    return score(model, examples.filter(is_holdout))


def load_model(
    spark: SparkSession, model_dir: str
) -> tuple[LogisticRegressionModel, dict[str, Any]]:
    """Load the model and its metadata: feature names (``flags``) and metrics (``held_out``)."""
    version = VersionedFolder(spark, model_dir).current()
    if version is None:
        raise FileNotFoundError(f"no model is stored in {model_dir}")
    return LogisticRegressionModel.load(f"{version.path}/model"), version.notes


def score_with_stored_model(
    examples: DataFrame, feature_names: list[str], model_dir: str
) -> DataFrame:
    """Score examples with the saved model, which must have been trained on the same features."""
    model, metadata = load_model(examples.sparkSession, model_dir)
    if metadata["flags"] != feature_names:
        raise ValueError(
            f"the model in {model_dir} was trained on other evidence; train it again"
        )
    return score(model, examples)


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "features", array_to_vector(col("evidence").cast("array<double>"))
    )
