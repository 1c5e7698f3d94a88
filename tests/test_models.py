"""Tests for trained models, using held-out customers and NumPy reference implementations."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnforge.jobs import modelling as jobs
from churnforge.ml import evaluation, explain
from churnforge.ml.experiment import Experiment
from churnforge.ml.models import (
    FOREST,
    LOGISTIC,
    MODEL_NAMES,
    TREE,
    ChurnModel,
    read_model_metadata,
    with_features,
)
from churnforge.operators.checks import ChecksFailed, get_failed_checks
from churnforge.plans import modelling
from churnforge.schema import CUSTOMERS
from churnforge.sources.runs import get_current_run, publish, require_current_run
from churnforge.sources.tables import load
from tests.support import learning
from tests.support.compare import assert_same_rows, rows_of
from tests.support.files import read_csv_output


@pytest.fixture(scope="module")
def experiment(spark, medium_dir):
    return Experiment.train(load(spark, medium_dir, "customer_snapshot"))


@pytest.fixture(scope="module")
def predictions(experiment):
    return {
        name: experiment.predictions(name)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
        for name in MODEL_NAMES
    }


@pytest.mark.parametrize(
    ("name", "least_recall"), [(LOGISTIC, 0.80), (TREE, 0.80), (FOREST, 0.78)]
)
def test_held_out_metrics_meet_thresholds(predictions, name, least_recall):
    scored = predictions[name]
    assert scored.churn_probability.between(0, 1).all()
    assert (scored.predicted_churn == (scored.churn_probability > 0.5)).all()
    assert (
        scored.prediction_correct == (scored.predicted_churn == scored.actual_churn)
    ).all()
    held_out = scored[scored.split == "test"]
    assert learning.roc_auc(held_out.actual_churn, held_out.churn_probability) >= 0.90
    assert held_out.predicted_churn[held_out.actual_churn == 1].mean() > least_recall
    assert held_out.actual_churn[held_out.predicted_churn == 1].mean() > 0.40


def test_logistic_probabilities_match_reference_solution(predictions, medium_dir):
    scored = predictions[LOGISTIC]
    customers = learning.read_snapshot(medium_dir)
    train = customers[scored.split == "train"]
    matrix = learning.matrix(customers, train)
    margins = learning.compute_margins(
        matrix, learning.fit_coefficients(matrix.loc[train.index], train.churn)
    )
    assert (scored.churn_probability - 1 / (1 + np.exp(-margins))).abs().mean() < 0.005


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_logistic_coefficients_minimize_objective(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = (
        modelling.logistic_coefficients(spark, data_dir).toPandas().set_index("feature")
    )
    customers = learning.read_snapshot(data_dir)
    matrix = learning.matrix(customers, customers)
    objective_value = learning.objective(matrix, customers.churn, actual.coefficient)
    assert actual.objective.tolist() == [pytest.approx(objective_value, rel=1e-9)] * (
        matrix.shape[1] + 1
    )
    optimal_coefficients = learning.fit_coefficients(matrix, customers.churn)
    assert objective_value < 1.001 * learning.objective(
        matrix, customers.churn, optimal_coefficients
    )
    assert (
        actual.drop("intercept")
        .sort_values("sort_order")
        .importance.is_monotonic_decreasing
    )
    assert actual.loc["intercept", ["importance", "sort_order"]].isna().all()


def test_tree_leaf_probability_equals_weighted_churn_rate(predictions):
    train = predictions[TREE].query("split == 'train'")
    train = train.assign(weight=learning.balanced_weights(train.actual_churn))
    assert train.churn_probability.nunique() <= 32
    for probability, leaf in train.groupby("churn_probability"):
        assert len(leaf) >= 20
        assert probability == pytest.approx(
            np.average(leaf.actual_churn, weights=leaf.weight), abs=1e-9
        )


def test_forest_is_independent_of_partitioning_and_test_rows(spark, small_dir):
    first = Experiment.train(load(spark, small_dir, "customer_snapshot"), [FOREST])
    perturbed = F.when(F.col("split") == "test", 1e6).otherwise(F.col("tenure"))
    second = Experiment.train(
        first.customers.withColumn("tenure", perturbed).drop("split").repartition(3),
        [FOREST],
    )
    scores = [
        rows_of(trained.models[FOREST].score(first.customers))
        for trained in (first, second)
    ]
    assert_same_rows(*scores, tolerance=0)


def test_forest_importances_are_ranked_and_sum_to_one(spark, experiment):
    ranking = (
        explain.feature_importance(spark, experiment.models[FOREST])
        .toPandas()
        .sort_values("sort_order")
    )
    assert ranking.sort_order.tolist() == list(range(1, 37))
    assert ranking.feature.iloc[0] == "num__tenure"
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)


def test_errors_by_stage_match_confusion_counts_from_predictions(
    experiment, predictions, medium_dir
):
    stages = learning.read_snapshot(medium_dir).tenure.map(learning.stage_of)
    expected = []
    for name, scored in {
        "baseline": predictions[TREE].assign(predicted_churn=0),
        **predictions,
    }.items():
        for stage, rows in scored.groupby(stages):
            held_out = rows[rows.split == "test"]
            confusion_counts = np.bincount(
                2 * held_out.actual_churn + held_out.predicted_churn, minlength=4
            )
            expected.append(
                (name, stage, len(rows), len(held_out), *confusion_counts.tolist())
            )
    assert_same_rows(
        rows_of(experiment.errors_by_stage().drop("precision", "churn_recall")),
        expected,
    )


def test_errors_by_stage_includes_stages_without_test_rows(experiment):
    filtered_experiment = replace(
        experiment,
        customers=experiment.customers.where("split = 'train' OR tenure <> 0"),
    )
    new_customer_errors = filtered_experiment.errors_by_stage().where(
        "stage = '新用户'"
    )
    assert (
        rows_of(new_customer_errors.select("test_rows", "tp", "precision"))
        == [(0, 0, 0.0)] * 4
    )


def test_saved_model_scores_raw_data(spark, experiment, medium_dir, tmp_path):
    with publish(spark, str(tmp_path / "model")) as run:
        verification = experiment.save_verified(FOREST, run).first()
    assert verification[:3] == (FOREST, 42, -(-experiment.customers.count() // 5))
    assert (verification.compared_rows, verification.mismatches) == (
        verification.test_rows,
        0,
    )
    assert verification.feature_columns.split(",") == [
        *CUSTOMERS.names[2:],
        "tenure_group",
        "is_mobile_login",
    ]

    raw = load(spark, medium_dir, "raw_customers")
    scored = jobs.score_customers(raw, run, str(tmp_path / "scores")).toPandas()
    assert len(scored) == raw.distinct().count()
    assert scored.churn_probability.between(0, 1).all()
    labelled = scored[scored.actual_churn.isin([0, 1])]
    assert learning.roc_auc(labelled.actual_churn, labelled.churn_probability) >= 0.87


def test_model_is_not_published_when_reloaded_predictions_differ(
    spark, experiment, output, monkeypatch
):
    monkeypatch.setattr(ChurnModel, "load", lambda run: experiment.models[LOGISTIC])
    with pytest.raises(ChecksFailed, match="mismatches"), publish(spark, output) as run:
        experiment.save_verified(TREE, run)
    assert get_current_run(spark, output) is None


def test_compare_models_publishes_selected_model(spark, awkward_dir, output):
    comparison = jobs.compare_models(
        load(spark, awkward_dir, "customer_snapshot"), output, TREE
    ).toPandas()
    assert comparison.sort_values("sort_order").model.tolist() == [
        "baseline",
        *MODEL_NAMES,
    ]
    assert set(zip(comparison.test_rows, comparison.test_churners)) == {(40, 10)}

    run = require_current_run(spark, output)
    assert read_model_metadata(run)["selected_model"] == TREE
    scored = pd.DataFrame(read_csv_output(run.path("predictions"))).astype(
        {"churn_probability": float}
    )
    at_risk = scored[scored.predicted_churn == "1"]
    expected = at_risk.sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    )
    actual = read_csv_output(run.path("high_risk_customers"))
    assert [(int(row["risk_rank"]), row["customer_id"]) for row in actual] == list(
        enumerate(expected.customer_id, 1)
    )
    assert len(actual) == comparison.set_index("model").predicted_churn_count[TREE]


def test_compare_models_rejects_baseline_as_selected_model(spark, small_dir, output):
    with pytest.raises(ValueError, match="the model must be one of"):
        jobs.compare_models(
            load(spark, small_dir, "customer_snapshot"), output, "baseline"
        )


def test_scoring_checks_count_each_violation(spark):
    columns = [
        "customer_id",
        "actual_churn",
        "predicted_churn",
        "churn_probability",
        "risk_rank",
    ]
    rows = [
        (1, 1, 1, 0.9, 1),
        (1, 2, 1, 1.5, 2),
        (None, 0, None, None, 3),
        (None, 0, 0, 0.2, 4),
        (5, 0, 1, 0.3, 5),
    ]
    df = spark.createDataFrame(rows, columns)
    assert get_failed_checks(evaluation.scoring_checks(df, df)) == {
        "repeated_ids": 2,
        "bad_probability": 2,
        "outside_confusion_matrix": 2,
        "list_not_positive": 2,
        "list_out_of_order": 2,
    }
    assert get_failed_checks(
        evaluation.scoring_checks(df.where("risk_rank = 1"), df.limit(0))
    ) == {"list_empty": 1}


def test_model_with_high_cardinality_feature_fits_saves_and_scores(
    spark, small_dir, output
):
    snapshot = load(spark, small_dir, "customer_snapshot")
    replicated = snapshot.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(64_000 // snapshot.count())))
    )
    hashed_id = F.xxhash64("customer_id", "copy")
    customers = replicated.withColumns(
        {"customer_id": hashed_id, "marital_status": F.hex(hashed_id)}
    ).drop("copy")
    with publish(spark, output) as run:
        Experiment.train(customers, [LOGISTIC]).save_verified(LOGISTIC, run)

    model = ChurnModel.load(run)
    assert (
        model.preprocessor.width
        == explain.feature_importance(spark, model).count()
        > 50_000
    )
    assert len(model.preprocessor.names) == 14
    assert (
        len(with_features(customers, model.preprocessor).first().features.indices) <= 20
    )
    scored = model.score(snapshot).toPandas()
    assert learning.roc_auc(scored.churn, scored.churn_probability) > 0.9


def test_checks_detect_nonzero_baseline_recall_and_unsorted_importances(spark):
    columns = ["model", "churn_recall", *evaluation.OUTCOMES]
    comparison = spark.createDataFrame(
        [("baseline", 1.0, 0, 2, 0, 3), (TREE, 1.0, 2, 0, 0, 3)], columns
    )
    assert get_failed_checks(evaluation.comparison_checks(comparison, 5)) == {
        "baseline_finds_churners": 1
    }
    importances = spark.createDataFrame(
        [(3, 0.3), (1, 0.5), (2, 0.2), (4, 0.3)], ["sort_order", "importance"]
    )
    assert get_failed_checks(evaluation.importance_checks(importances)) == {
        "importance_out_of_order": 1
    }


def test_risk_list_and_feature_ranking_match_trained_model(
    spark, experiment, predictions, medium_dir, output
):
    snapshot = load(spark, medium_dir, "customer_snapshot")
    at_risk = predictions[TREE].query("split == 'test' and predicted_churn == 1")
    expected = at_risk.sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    ).index
    actual = jobs.list_high_risk(snapshot, output, TREE).select(
        "risk_rank", "customer_id"
    )
    assert sorted(rows_of(actual)) == list(enumerate(expected, 1))

    tree = experiment.models[TREE]
    ranking = jobs.rank_features(snapshot, output, TREE).select("feature", "importance")
    importances = tree.classifier.featureImportances.toArray().tolist()
    assert_same_rows(rows_of(ranking), zip(tree.preprocessor.names, importances))
    output_rows = read_csv_output(
        require_current_run(spark, output).path("feature_importance")
    )
    assert [int(row["sort_order"]) for row in output_rows] == list(range(1, 37))
