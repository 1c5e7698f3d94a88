"""Prediction evaluation and customer risk ranking. Churn is the positive class."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.functions.values import null_as_false, is_binary, ratio_or_zero, row_sum
from churnforge.ml.baselines import (
    BASELINE,
    HAND_RULE,
    ClassBalance,
    heuristic_prediction,
)
from churnforge.operators.checks import Check, raise_on_failed_checks, run_checks
from churnforge.operators.duplicates import duplicate_key_count
from churnforge.operators.ordering import SORT_ORDER, descending, number_rows
from churnforge.operators.reshape import create_literal_df

# Maps each confusion matrix cell to its (actual, predicted) labels.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# The recall a model must exceed to be useful for retention campaigns.
RECALL_GOAL = 0.8

_NON_BLOCKING_CHECKS = (
    "list_empty",
    "baseline_finds_churners",
    "models_above_recall_goal",
)


def format_predictions(
    scored: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project scored customers to the prediction output schema, with `extra_columns` after the customer ID."""
    correct = "churn = predicted_churn AS prediction_correct"
    actual = "churn AS actual_churn"
    return scored.selectExpr(
        CUSTOMER_ID,
        *extra_columns,
        actual,
        "churn_probability",
        "predicted_churn",
        correct,
    )


def unpivot_predictions(
    customers: DataFrame,
    labels_by_model: Mapping[str, Column | int],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per customer and model: `extra_columns`, then `actual_churn, model, predicted_churn`."""
    wide_df = customers.select(
        *extra_columns,
        F.col(CHURN).alias("actual_churn"),
        *(F.lit(label).alias(name) for name, label in labels_by_model.items()),
    )
    return wide_df.unpivot(
        [*extra_columns, "actual_churn"],
        list(labels_by_model),
        "model",
        "predicted_churn",
    )


def confusion_counts(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count the four `OUTCOMES` and their `total` per group. Rows with non-binary labels are not counted."""
    count_exprs = [
        F.expr(
            f"count_if(actual_churn = {actual} AND predicted_churn = {predicted}) AS {name}"
        )
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    return (
        predictions.groupBy(*group_by)
        .agg(*count_exprs)
        .withColumn("total", row_sum(map(F.col, OUTCOMES)))
    )


def with_metrics(confusion: DataFrame) -> DataFrame:
    """Add classification metrics to the output of `confusion_counts`. A ratio with a zero denominator is 0."""
    tn, fp, fn, tp = map(F.col, OUTCOMES)
    return confusion.withColumns(
        {
            "predicted_churn_count": fp + tp,
            "accuracy": ratio_or_zero(tn + tp, F.col("total")),
            "precision": ratio_or_zero(tp, tp + fp),
            "churn_recall": ratio_or_zero(tp, tp + fn),
        }
    )


def evaluate_heuristic(customers: DataFrame) -> DataFrame:
    """Apply the heuristic to each customer, flagging correct predictions and true positives."""
    predictions = customers.select(
        CUSTOMER_ID,
        F.col(CHURN).alias("actual_churn"),
        heuristic_prediction().alias("predicted_churn"),
    )
    return predictions.selectExpr(
        "*",
        "actual_churn = predicted_churn AS prediction_correct",
        "actual_churn = 1 AND predicted_churn = 1 AS churner_found",
    )


def evaluate_baselines(train_df: DataFrame, eval_df: DataFrame) -> DataFrame:
    """Evaluate the majority-class baseline from `train_df` and the heuristic on the labelled rows of `eval_df`."""
    balance = ClassBalance.of(train_df)
    labels_by_model = {BASELINE: balance.majority, HAND_RULE: heuristic_prediction()}
    placeholders = create_literal_df(
        eval_df.sparkSession, [(name,) for name in labels_by_model], "model string"
    )
    predictions = unpivot_predictions(eval_df, labels_by_model).unionByName(
        placeholders, allowMissingColumns=True
    )
    metrics = with_metrics(confusion_counts(predictions, ["model"]))
    prior = F.when(F.col("model") == BASELINE, balance.prior).alias("prior")
    return metrics.select("model", prior, *metrics.columns[1:])


def build_risk_list(predictions: DataFrame) -> DataFrame:
    """Return the customers predicted to churn, with a `risk_rank` by descending probability.

    Ranking scans its input twice, so pass materialized predictions to avoid rerunning the model.
    """
    at_risk = predictions.filter("predicted_churn = 1")
    ranked = number_rows(
        at_risk, [descending("churn_probability"), CUSTOMER_ID], name="risk_rank"
    )
    return ranked.select(
        CUSTOMER_ID,
        "risk_rank",
        "actual_churn",
        "predicted_churn",
        "churn_probability",
        "prediction_correct",
    )


def scoring_checks(predictions: DataFrame, at_risk: DataFrame) -> DataFrame:
    """Run data quality checks on predictions and their risk list, including its `risk_rank` ordering."""
    actual, predicted, probability = map(
        F.col, ("actual_churn", "predicted_churn", "churn_probability")
    )
    prediction_checks = [
        Check("repeated_ids", duplicate_key_count(CUSTOMER_ID)),
        Check("bad_probability", F.count_if(~null_as_false(probability.between(0, 1)))),
        Check(
            "outside_confusion_matrix",
            F.count_if(~(is_binary(actual) & is_binary(predicted))),
        ),
    ]
    risk_list_checks = [
        Check("list_empty", F.count("*") == 0),
        Check("list_not_positive", F.count_if(~null_as_false(predicted == 1))),
        Check(
            "list_out_of_order", F.count_if(probability > F.col("probability_before"))
        ),
    ]
    # Self-join on rank to get the previous row without a single-partition window.
    previous_rows = at_risk.selectExpr(
        "risk_rank + 1 AS risk_rank", "churn_probability AS probability_before"
    )
    lagged = at_risk.join(previous_rows, "risk_rank", "left")
    return run_checks(predictions, prediction_checks).union(
        run_checks(lagged, risk_list_checks)
    )


def comparison_checks(comparison: DataFrame, test_rows: int) -> DataFrame:
    """Check that all models scored every test row, baseline recall is 0, and some model exceeds `RECALL_GOAL`."""
    exceeds_recall_goal = (F.col("model") != BASELINE) & (
        F.col("churn_recall") > RECALL_GOAL
    )
    return run_checks(
        comparison,
        [
            Check(
                "incomplete_confusion_matrices",
                F.count_if(row_sum(map(F.col, OUTCOMES)) != test_rows),
            ),
            Check(
                "baseline_finds_churners",
                F.count_if((F.col("model") == BASELINE) & (F.col("churn_recall") > 0)),
            ),
            Check(
                "models_above_recall_goal",
                F.count_if(exceeds_recall_goal),
                lambda count: count > 0,
            ),
        ],
    )


def importance_checks(importances: DataFrame) -> DataFrame:
    """Check that importances (one row per feature matrix column) are non-increasing by `sort_order`."""
    lagged = importances.withColumn(
        "before", F.lag("importance").over(Window.orderBy(SORT_ORDER))
    )
    return run_checks(
        lagged,
        [Check("importance_out_of_order", F.expr("count_if(importance > before)"))],
    )


def enforce_blocking_checks(checks: DataFrame, subject: str) -> None:
    """Raise on failed scoring or comparison checks, except data-dependent ones that do not indicate a defect."""
    raise_on_failed_checks(
        checks.filter(~F.col("check_name").isin(*_NON_BLOCKING_CHECKS)), subject
    )
