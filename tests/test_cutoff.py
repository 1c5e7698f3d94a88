"""Tests for the retention campaign contact list, using synthetic predictions."""

import pytest

from churnforge.jobs.modelling import select_threshold
from churnforge.sources.runs import Run


@pytest.mark.parametrize(
    ("churners", "listed"), [("id IN (2, 5, 7)", [6, 7, 4, 5]), ("false", [])]
)
def test_contact_list_is_built_without_a_join(
    spark, output, monkeypatch, capsys, churners, listed
):
    probability = "nullif(id DIV 2, 0) / 4 AS churn_probability"
    predictions = spark.range(8).selectExpr(
        "id AS customer_id", f"bigint({churners}) AS actual_churn", probability
    )
    reports = {}
    monkeypatch.setattr(
        Run, "write_reports", lambda _, new_reports: reports.update(new_reports)
    )
    result_df = select_threshold(predictions, output, 0.5)
    assert [
        row.customer_id for row in reports["selected_customers"].collect()
    ] == listed
    assert {row.customer_id for row in result_df.collect() if row.selected} == set(
        listed
    )
    reports["selected_customers"].explain()
    assert "Join" not in capsys.readouterr().out
