"""Tests that training limits per-row memory usage on large tables, using synthetic customers."""

import time

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression

from churnforge.ml import models
from churnforge.ml.baselines import ClassBalance
from tests.support.newcomers import make_new_customers


def test_cached_feature_matrix_is_under_half_its_dense_size(spark, monkeypatch):
    def get_cache_sizes():
        return {
            info.id(): info.memSize() + info.diskSize()
            for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    customers_df = make_new_customers(spark, 5000)
    sizes_before = get_cache_sizes()
    sizes_during_fit = {}
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda *_: sizes_during_fit.update(get_cache_sizes())
    )
    trained_models = models.train_models(
        customers_df, ClassBalance.of(customers_df), [models.LOGISTIC]
    )
    (size,) = (
        size for rdd_id, size in sizes_during_fit.items() if rdd_id not in sizes_before
    )
    assert size < 5000 * trained_models[models.LOGISTIC].preprocessor.width * 8 / 2


def test_estimators_fit_sequentially_without_memory_cache_on_large_table(
    spark, monkeypatch
):
    active_estimators, fit_calls = set(), []

    def fake_fit(estimator, features_df):
        active_estimators.add(estimator.uid)
        time.sleep(0.5)
        fit_calls.append(
            (
                len(active_estimators),
                features_df.storageLevel.useMemory,
                features_df.count(),
            )
        )
        active_estimators.remove(estimator.uid)

    monkeypatch.setattr(models, "_ROWS_PER_TRAINING_TASK", 50)
    monkeypatch.setattr(LogisticRegression, "fit", fake_fit)
    monkeypatch.setattr(DecisionTreeClassifier, "fit", fake_fit)
    customers_df = make_new_customers(spark, 500)
    models.train_models(
        customers_df, ClassBalance.of(customers_df), [models.LOGISTIC, models.TREE]
    )
    assert fit_calls == [(1, False, 500)] * 2
