"""Jobs that train and compare the churn models, and score customers with them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from churnforge import domain
from churnforge.ml import evaluation
from churnforge.ml.cutoff import PROBABILITY, selected_customers, precision_recall_table
from churnforge.ml.experiment import Experiment
from churnforge.ml.explain import feature_importance
from churnforge.ml.models import FOREST, ChurnModel, validate_model_name
from churnforge.ml.split import SEED
from churnforge.operators.cleaning import replace_synonyms
from churnforge.operators.joins import join_lookup
from churnforge.operators.ordering import SORT_ORDER, descending
from churnforge.reports.audit import validate_for_training
from churnforge.runtime.parallel import run_concurrently
from churnforge.runtime.scratch import checkpoint
from churnforge.sources.runs import Run, publish


def _write_risk_list(run: Run, predictions: DataFrame) -> DataFrame:
    high_risk_df = evaluation.build_risk_list(predictions)
    run.write_csv("high_risk_customers", high_risk_df.orderBy("risk_rank"))
    return high_risk_df


def _write_importance(run: Run, model: ChurnModel) -> DataFrame:
    """Write the feature importances. Raise if they are not in descending order."""
    importances = run.write_csv(
        "feature_importance", feature_importance(run.spark, model)
    )
    evaluation.enforce_blocking_checks(
        evaluation.importance_checks(importances), "the importances"
    )
    return importances


def _publish_model(
    run: Run, experiment: Experiment, name: str, *extra_tasks: Callable[[], object]
) -> None:
    """Write a model with its feature importances, test predictions and risk list. Raise if a blocking check fails."""
    predictions = experiment.held_out_predictions(name)

    def write_and_validate_predictions() -> None:
        _, high_risk_df = run_concurrently(
            run.spark,
            [
                lambda: run.write_csv("predictions", predictions),
                lambda: _write_risk_list(run, predictions),
            ],
        )
        checks = run.write_csv(
            "scoring_checks", evaluation.scoring_checks(predictions, high_risk_df)
        )
        evaluation.enforce_blocking_checks(checks, "the predictions")

    run_concurrently(
        run.spark,
        [
            lambda: experiment.save_verified(name, run),
            write_and_validate_predictions,
            lambda: _write_importance(run, experiment.models[name]),
            *extra_tasks,
        ],
    )


def _write_comparison(run: Run, experiment: Experiment) -> None:
    """Write the metrics for all models. Raise if any confusion matrix does not sum to the test set size."""
    comparison = run.write_csv(
        "model_comparison", experiment.comparison().orderBy(SORT_ORDER)
    )
    run.write_csv(
        "confusion_summary",
        comparison.selectExpr("model", *evaluation.OUTCOMES, "test_rows AS total"),
    )
    checks = evaluation.comparison_checks(comparison, experiment.test_rows)
    evaluation.enforce_blocking_checks(
        run.write_csv("comparison_checks", checks), "the comparison"
    )


def compare_models(
    snapshot: DataFrame, output: str, chosen: str = FOREST, seed: int = SEED
) -> DataFrame:
    """Compare a baseline and three classifiers on the same test set, then publish the chosen model and its outputs."""
    validate_model_name(chosen)
    validate_for_training(snapshot)
    experiment = Experiment.train(snapshot, seed=seed)
    with publish(snapshot.sparkSession, output) as run:
        _publish_model(
            run, experiment, chosen, partial(_write_comparison, run, experiment)
        )
    return run.read_csv("model_comparison")


def train_model(
    snapshot: DataFrame, output: str, chosen: str = FOREST, seed: int = SEED
) -> None:
    """Train one classifier and publish it with its test predictions, risk list and feature importances.

    The predictions are also written to the Parquet table `predictions_table` for downstream jobs.
    """
    validate_for_training(snapshot)
    experiment = Experiment.train(snapshot, [chosen], seed)
    with publish(snapshot.sparkSession, output) as run:
        predictions = experiment.held_out_predictions(chosen)
        _publish_model(
            run,
            experiment,
            chosen,
            partial(run.write_table, "predictions_table", predictions),
        )


def list_high_risk(snapshot: DataFrame, output: str, chosen: str = FOREST) -> DataFrame:
    """Train one classifier and list the test customers predicted to churn, ranked by descending probability."""
    predictions = Experiment.train(snapshot, [chosen]).held_out_predictions(chosen)
    with publish(snapshot.sparkSession, output) as run:
        return _write_risk_list(run, predictions)


def rank_features(snapshot: DataFrame, output: str, chosen: str = FOREST) -> DataFrame:
    """Train one classifier and rank its features by importance."""
    model = Experiment.train(snapshot, [chosen]).models[chosen]
    with publish(snapshot.sparkSession, output) as run:
        return _write_importance(run, model)


def score_customers(customers: DataFrame, model_run: Run, output: str) -> DataFrame:
    """Score every distinct customer row with a saved model, without retraining or rejecting any rows."""
    scored = ChurnModel.load(model_run).score(
        replace_synonyms(customers.distinct(), domain.SYNONYMS)
    )
    with publish(customers.sparkSession, output) as run:
        return run.write_table(
            "predictions",
            evaluation.format_predictions(scored).drop("prediction_correct"),
        )


def select_threshold(
    predictions: DataFrame, output: str, recall_target: float = evaluation.RECALL_GOAL
) -> DataFrame:
    """Find the highest probability threshold at which recall on the test predictions exceeds the target.

    Writes the precision-recall table `trade_off` and the contact list `selected_customers`. Returns every test
    customer with the metrics obtained by using their churn probability as the threshold.
    """
    customers = checkpoint(
        predictions.select(domain.CUSTOMER_ID, "actual_churn", PROBABILITY)
    )
    threshold_metrics = precision_recall_table(customers, recall_target)
    customers_with_metrics = join_lookup(
        customers, threshold_metrics.drop("is_cutoff"), [PROBABILITY]
    )
    selected = selected_customers(customers, threshold_metrics)
    with publish(predictions.sparkSession, output) as run:
        run.write_reports(
            {
                "trade_off": threshold_metrics.orderBy(descending(PROBABILITY)),
                "selected_customers": selected.orderBy(
                    descending(PROBABILITY), domain.CUSTOMER_ID
                ),
            }
        )
    return customers_with_metrics
