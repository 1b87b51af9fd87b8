"""Train, save, apply and evaluate a binary classifier on a feature DataFrame."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.sources.files import HadoopPath
from wedgework.sources.scratch import save

MODEL_DIR = "model"
METRICS_FILE = "quality.json"


def is_held_out(key_col: str) -> Column:
    """Flag keys divisible by 5 as the held-out test set (about 20% of keys)."""
    return (F.pmod(key_col, F.lit(5)) == 0).alias("held_out")


def train_and_score(
    examples: DataFrame, features: Sequence[str], output_path: str
) -> DataFrame:
    """Fit a logistic regression and add a ``score`` between 0 and 1 to every example.

    ``examples`` has the numeric ``features`` columns, a nullable boolean ``label`` and
    ``held_out``. Training uses only labelled rows that are not held out. The model and its
    evaluation metrics on the held-out labels are saved to the new directory ``output_path``.
    """
    df = save(examples).frame
    has_label = F.col("label").isNotNull()
    with HadoopPath(examples.sparkSession, output_path).published() as staging:
        _fit_model(df.filter(has_label & ~F.col("held_out")), features).save(
            str(staging / MODEL_DIR)
        )
        scored = score(df, str(staging))
        metrics = _evaluate_model(scored.filter(has_label & F.col("held_out")))
        (staging / METRICS_FILE).write_text(json.dumps(metrics, indent=1))
    return scored


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``score`` using a model saved by :func:`train_and_score`. Labels are not required."""
    predictions = PipelineModel.load(f"{model_path}/{MODEL_DIR}").transform(examples)
    probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(*examples.columns, probability.alias("score"))


def read_model_metrics(spark: SparkSession, model_path: str) -> dict:
    """Read a saved model's held-out ``positives``, ``negatives`` and ``area_under_roc``."""
    return json.loads((HadoopPath(spark, model_path) / METRICS_FILE).read_text())


def _fit_model(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    train_df = examples.select(F.col("label").cast("double"), *features)
    # Add one all-zero example per class so the fit is defined even if a class has no examples.
    classes = examples.sparkSession.range(0, 2, numPartitions=1)
    dummy_df = classes.select("id", *(F.lit(0) for _ in features))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=30, tol=1e-5
    )
    return Pipeline(stages=[assembler, regression]).fit(train_df.union(dummy_df))


def _evaluate_model(test_df: DataFrame) -> dict:
    positives, negatives = test_df.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    auc = None
    if positives and negatives:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(test_df.select("score", F.col("label").cast("double")))
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}
