"""Tests that validation, training and scoring avoid per-row overhead on large tables. Customer data is synthetic."""

import pytest
from pyspark.sql import functions as F

from churnforge.jobs.cleaning import accept_customers
from churnforge.ml import experiment, models
from churnforge.ml.features import with_derived_features
from churnforge.runtime.scratch import materialize
from churnforge.schema import TABLE_SCHEMAS
from churnforge.sources.runs import require_current_run


@pytest.fixture(scope="module")
def customers(spark):
    exprs = {
        "customer_id": "id",
        "churn": "id % 5 = 0",
        "tenure": "id % 5 * 7",
        "gender": "nullif(id % 4, 0)",
    }
    schema = TABLE_SCHEMAS["customer_snapshot"]
    columns = [
        F.expr(exprs.get(field.name, "id % 7")).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return materialize(spark.range(200, numPartitions=1).select(*columns), "customers")


def test_accept_customers_splits_valid_and_quarantined_rows_without_caching(
    spark, customers, output, monkeypatch
):
    monkeypatch.setattr(
        type(customers), "persist", lambda *_: pytest.fail("every row was cached")
    )
    accepted = accept_customers(
        customers.union(customers.filter("customer_id = 3")), output
    )
    quarantine = require_current_run(spark, output).read_table("quarantine")
    assert sorted(row.customer_id for row in accepted.collect()) == [
        0,
        1,
        2,
        *range(4, 200),
    ]
    assert (
        quarantine.select("customer_id", "reason").collect() == [(3, "repeated_id")] * 2
    )


def test_multi_model_scoring_temporarily_limits_codegen_method_size(
    spark, customers, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = []
    original_limit = spark.conf.get(conf_key)

    def materialize_spy(df, label):
        observed_limits.append(spark.conf.get(conf_key))
        return materialize(df, label)

    monkeypatch.setattr(experiment, "materialize", materialize_spy)
    comparison = experiment.Experiment.train(
        customers, [models.LOGISTIC, models.TREE]
    ).comparison()
    assert comparison.orderBy("sort_order").select("tn", "tp").collect() == [
        (32, 0),
        (32, 8),
        (32, 8),
    ]
    assert (observed_limits, spark.conf.get(conf_key)) == (["8000"], original_limit)


def test_dense_vector_matches_feature_matrix_row_and_is_built_as_one_array(
    customers, capsys
):
    preprocessor = models.fit_preprocessor(customers.filter("NOT gender <=> '2'"))
    vectors = models.with_features(customers, preprocessor).select(
        "customer_id", "features"
    )
    matrix = preprocessor.matrix(with_derived_features(customers), ["customer_id"])
    assert sorted((key, *vector) for key, vector in vectors.collect()) == sorted(
        matrix.collect()
    )
    vectors.explain()
    plan = capsys.readouterr().out
    assert "concat(" not in plan and "array_position(" not in plan
