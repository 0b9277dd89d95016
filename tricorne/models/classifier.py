"""Train, save and evaluate the binary classifier shared by the link and spam models."""

import json
import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tricorne.plans.materialize import materialize
from tricorne.sources.filesystem import Folder

HOLD_OUT_EVERY = 5

log = logging.getLogger(__name__)


def fit_and_score(
    examples: DataFrame,
    key_col: str,
    label_col: str,
    features: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Fit a logistic regression, and return ``<key_col>, trained_on, score`` for every example.

    ``label_col`` is a nullable boolean column, and ``features`` are SQL expressions. Examples whose ``key_col`` is a
    multiple of ``HOLD_OUT_EVERY`` form the holdout set, whose labels are used only for evaluation. The model is saved
    to ``<output_dir>/model`` and its holdout metrics to ``<output_dir>/quality.json``.
    """
    train_filter = f"{label_col} IS NOT NULL AND {key_col} % {HOLD_OUT_EVERY} <> 0"
    data = materialize(
        examples.selectExpr(
            "*", f"{train_filter} AS trained_on", f"double({label_col}) AS label"
        ),
        base_rate="coalesce(avg(if(trained_on, label, NULL)), 0.5D)",
        has_both_classes="bool_or(trained_on AND label = 1) AND bool_or(trained_on AND label = 0)",
    )
    base_rate = data.metrics["base_rate"]
    pipeline = (
        _build_regression_pipeline(features)
        if data.metrics["has_both_classes"]
        else _build_constant_pipeline(base_rate)
    )
    folder = Folder(examples.sparkSession, output_dir)
    pipeline.fit(data.df.filter("trained_on")).save(folder.child("model"))
    # A freshly fitted model references the SparkSession, which cannot be serialized to tasks. A reloaded one does not.
    model = PipelineModel.load(folder.child("model"))

    holdout_filter = "NOT trained_on AND label IS NOT NULL"
    scored = materialize(
        apply_model(model, data.df).select(key_col, "trained_on", "score", "label"),
        positives=f"count_if({holdout_filter} AND label = 1)",
        negatives=f"count_if({holdout_filter} AND label = 0)",
        mean_squared_error=f"avg(if({holdout_filter}, pow(score - label, 2), NULL))",
        base_rate_squared_error=f"avg(if({holdout_filter}, pow({base_rate}D - label, 2), NULL))",
    )
    metrics = {**scored.metrics, "area_under_roc": None}
    if metrics["positives"] and metrics["negatives"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        metrics["area_under_roc"] = evaluator.evaluate(scored.df.filter(holdout_filter))
    folder.write_text("quality.json", json.dumps(metrics))
    log.info("held-out quality: %s", metrics)
    return scored.df.drop("label")


def apply_model(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``score``, the positive-class probability, using a model saved by ``fit_and_score``."""
    predictions = model.transform(examples)
    probability = (
        vector_to_array(col("probability"))[1]
        if "probability" in predictions.columns
        else col("base_rate")
    )
    return predictions.select(*examples.columns, probability.alias("score"))


def _build_constant_pipeline(base_rate: float) -> Pipeline:
    """Build a fallback pipeline that predicts the base rate, for training data that is missing a class."""
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {base_rate}D AS base_rate FROM __THIS__"
            )
        ]
    )


def _build_regression_pipeline(features: Sequence[str]) -> Pipeline:
    feature_exprs = {f"feature_{i}": sql for i, sql in enumerate(features)}
    select_list = ", ".join(
        f"double({sql}) AS {name}" for name, sql in feature_exprs.items()
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
            LogisticRegression(regParam=1e-3, tol=1e-4),
        ]
    )
