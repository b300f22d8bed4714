"""Shared model utilities: feature arrays, a classifier that tolerates a missing class, and persistence."""

from __future__ import annotations

from datetime import date
from typing import TypeVar

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketbars.functions.numeric import finite_or_null
from marketbars.sources.versions import VersionLog

Model = TypeVar("Model", bound=MLReadable)


def feature_array(features: dict[str, Column]) -> Column:
    """Build the ``features`` array, imputing null and non-finite values with 0, which is neutral by design."""
    values = [
        F.coalesce(finite_or_null(value.cast("double")), F.lit(0.0))
        for value in features.values()
    ]
    return F.array(*values).alias("features")


def train_test_split_by_date(
    examples: DataFrame, cutoff: date, outcome_date_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (outcome known before the cutoff) and a test set (dated on or after it)."""
    return examples.filter(F.col(outcome_date_col) < cutoff), examples.filter(
        F.col("date") >= cutoff
    )


def prepare_training_data(
    examples: DataFrame,
    label: Column,
    num_features: int,
    prior_labels: tuple[float, ...],
) -> DataFrame:
    """Return feature vectors and labels for an estimator, adding one all-zero pseudo-observation per prior label.

    As in Laplace smoothing, the prior's influence shrinks as examples are added, and it keeps the fit
    well defined when a class is missing or the input is empty.
    """
    prior_df = examples.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), num_features), F.explode(F.lit(list(prior_labels)))
    )
    training_df = examples.select(
        "features", label.cast("double").alias("label")
    ).union(prior_df)
    return training_df.withColumn("features", array_to_vector(F.col("features")))


def fit_logistic(
    examples: DataFrame, label_col: str, num_features: int, reg_param: float
) -> LogisticRegressionModel:
    training_df = prepare_training_data(
        examples, F.col(label_col), num_features, prior_labels=(0.0, 1.0)
    )
    return LogisticRegression(
        family="binomial", regParam=reg_param, maxIter=50, tol=1e-5
    ).fit(training_df)


def linear_score(model) -> Column:
    """Return a linear model's output as a native expression over ``features``, so it stays in whole-stage codegen."""
    weights = model.coefficients.toArray().tolist()
    terms = [F.col("features")[index] * weight for index, weight in enumerate(weights)]
    return sum(terms, F.lit(model.intercept))


def probability(model: LogisticRegressionModel) -> Column:
    return 1 / (1 + F.exp(-linear_score(model)))


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Publish a model as the latest version under ``path``."""
    with VersionLog(spark, path).publish(
        StructType(), model=type(model).__name__
    ) as version:
        model.save(f"{version.path}/model")


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    return model_class.load(f"{VersionLog(spark, path).require_latest().path}/model")
