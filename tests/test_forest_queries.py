"""Tests for random forest queries on the large-table code path, using synthetic data in which new customers churn."""

import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import functions as F

from churnforge.plans import feeds, modelling
from churnforge.runtime import limits
from churnforge.schema import TABLE_SCHEMAS
from churnforge.sources.tables import table_path
from tests.support.settings import session_settings

# 100 of the 500 customers churn, including 20 of the 100 in the test split.
CASES = [
    (modelling.high_risk_customers, "sum(actual_churn) = 20 AND max(risk_rank) = 20"),
    (
        modelling.model_errors_by_lifecycle,
        "sum(if(model = 'random_forest', tp + tn, 0)) = 100",
    ),
    (
        modelling.model_comparison_job,
        "count(*) = 4 AND any(model = 'random_forest' AND sort_order = 4 AND tp = 20)",
    ),
    (modelling.score_raw_customers, "count_if(predicted_churn = actual_churn) = 500"),
    (
        modelling.feature_importance,
        "round(sum(importance), 9) = 1 AND min_by(feature, sort_order) LIKE '%tenure%'",
    ),
    (
        modelling.retention_cutoff_job,
        "count(*) = 100 AND count_if(selected) BETWEEN 17 AND 20",
    ),
    (
        feeds.stream_score_updates,
        "count_if(predicted_churn = int(customer_id % 5 = 0)) = 500",
    ),
    (
        modelling.churn_workflow_job,
        "sum(users) = 500 AND sum(churners_found) = 20 AND sum(high_risk_users) = 20",
    ),
    (
        modelling.model_roundtrip,
        "every(compared_rows = 100 AND mismatches = 0 AND predicted_churn_count = 20)",
    ),
    (
        modelling.model_output_audit_job,
        "count_if(passed AND check_name <> 'importance_rows') = 14",
    ),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    base_dir = str(tmp_path_factory.mktemp("newcomers"))
    exprs = {
        "customer_id": "id",
        "update_id": "id",
        "churn": "id % 5 = 0",
        "tenure": "id % 5 * 7",
    }
    exprs |= dict.fromkeys(["exported_at", "received_at"], "'2024-01-01'")
    for table in ("customer_snapshot", "raw_customers", "customer_updates"):
        columns = [
            F.expr(exprs.get(f.name, "id % 2")).cast(f.dataType).alias(f.name)
            for f in TABLE_SCHEMAS[table]
        ]
        spark.range(1, 501, numPartitions=1).select(*columns).write.parquet(
            table_path(base_dir, table)
        )
    return base_dir


@pytest.mark.parametrize(
    ("query", "condition"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_large_table_queries_bypass_mllib_forest_fit_and_transform(
    spark, data_dir, monkeypatch, query, condition
):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("grown row by row")
    )
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "transform",
        lambda *_: pytest.fail("scored row by row"),
    )
    with session_settings(spark, {limits.MLLIB_FOREST_ROWS_KEY: "0"}):
        assert query(spark, data_dir).selectExpr(condition).first()[0]
