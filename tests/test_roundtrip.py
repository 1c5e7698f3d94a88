"""Tests for verifying that a saved model reproduces the original scores, using synthetic customers."""

from churnforge.ml import experiment
from churnforge.ml.models import FOREST, ChurnModel
from churnforge.runtime.scratch import materialize
from churnforge.sources.runs import publish
from tests.support.newcomers import make_new_customers


def test_save_verified_materializes_no_predictions_but_reuses_existing_ones(
    spark, output, monkeypatch
):
    trained = experiment.Experiment.train(make_new_customers(spark, 500), [FOREST])
    calls = []
    original_score = ChurnModel.score

    def score_spy(model, customers_df):
        calls.append("original" if model is trained.models[FOREST] else "copy")
        return original_score(model, customers_df)

    def verify():
        calls.clear()
        with publish(spark, output) as run:
            assert trained.save_verified(FOREST, run).first()[-3:] == (100, 0, 20)
        return calls

    monkeypatch.setattr(ChurnModel, "score", score_spy)
    monkeypatch.setattr(
        experiment,
        "materialize",
        lambda *args: calls.append("store") or materialize(*args),
    )
    assert verify() == ["original", "copy"]
    trained.held_out_predictions(FOREST)
    assert verify() == ["copy"]
