"""Model explainability: feature importances and logistic regression coefficients."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.domain import CHURN
from churnforge.ml.baselines import ClassBalance
from churnforge.ml.models import LOGISTIC, ChurnModel, with_features
from churnforge.operators.ordering import descending, number_few_rows
from churnforge.operators.reshape import create_literal_df


def _ranked_weights(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Rank features in descending order of absolute coefficient, or of impurity-based importance for tree models."""
    weights = (
        model.classifier.coefficients
        if model.name == LOGISTIC
        else model.classifier.featureImportances
    )
    # The weights already fit in one in-memory vector, so they are small enough to broadcast and rank.
    weights_df = create_literal_df(
        spark, enumerate(weights.toArray().tolist()), "position int, coefficient double"
    )
    feature_weights = model.preprocessor.columns(spark).join(
        F.broadcast(weights_df), "position"
    )
    importances = feature_weights.selectExpr(
        "name AS feature", "coefficient", "abs(coefficient) AS importance"
    )
    return number_few_rows(importances, [descending("importance"), "feature"])


def feature_importance(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return `feature, importance, sort_order` for every feature matrix column, including unused ones."""
    return _ranked_weights(spark, model).drop("coefficient")


def logistic_objective(model: ChurnModel, train_df: DataFrame) -> float:
    """Compute the training objective: total class-weighted log loss plus half the sum of squared coefficients."""
    scored = model.classifier.transform(
        with_features(ClassBalance.of(train_df).weigh(train_df), model.preprocessor)
    )
    # x is the margin toward the wrong class; log(1 + e^x) uses a numerically stable form to avoid overflow.
    margins = scored.select(
        "weight",
        (vector_to_array("rawPrediction")[1] * (1 - F.col(CHURN) * 2)).alias("x"),
    )
    loss = margins.selectExpr(
        "sum(weight * (greatest(x, 0) + log1p(exp(-abs(x)))))"
    ).first()[0]
    return loss + float(np.square(model.classifier.coefficients.toArray()).sum()) / 2


def logistic_coefficients(model: ChurnModel, train_df: DataFrame) -> DataFrame:
    """Return the coefficients ranked by magnitude, the intercept, and the `objective` value on `train_df`."""
    spark = train_df.sparkSession
    intercept = create_literal_df(
        spark,
        [("intercept", model.classifier.intercept)],
        "feature string, coefficient double",
    )
    coefficients = _ranked_weights(spark, model).unionByName(
        intercept, allowMissingColumns=True
    )
    return coefficients.withColumn(
        "objective", F.lit(logistic_objective(model, train_df))
    )
