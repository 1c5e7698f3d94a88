"""Tests for auditing model run artifacts and selecting a decision threshold. All data corruption is simulated."""

import shutil
from pathlib import Path

import pandas as pd
import pytest

from churnforge import cli
from churnforge.jobs.model_audit import audit_model_run
from churnforge.jobs.modelling import select_threshold, compare_models
from churnforge.operators.checks import ChecksFailed, get_failed_checks
from churnforge.sources.runs import Run, require_current_run
from churnforge.sources.tables import load, table_path
from tests.support.compare import rows_of
from tests.support.files import read_csv_output

PREDICTIONS_SCHEMA = "customer_id bigint, actual_churn bigint, churn_probability double"


@pytest.fixture(scope="module")
def snapshot(spark, medium_dir):
    return load(spark, medium_dir, "customer_snapshot")


@pytest.fixture(scope="module")
def location(snapshot, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("comparison"))
    compare_models(snapshot, output_dir)
    return output_dir


def test_valid_run_passes_strict_audit(location, medium_dir, output, capsys):
    input_path = table_path(medium_dir, "customer_snapshot")
    assert (
        cli.main(
            [
                "audit-model",
                "--input",
                input_path,
                "--model",
                location,
                "--output",
                output,
                "--strict",
            ]
        )
        == 0
    )
    audit = {
        row["check_name"]: row
        for row in read_csv_output(capsys.readouterr().out.strip() + "/audit")
    }
    assert [row["passed"] for row in audit.values()] == ["true"] * 15
    assert audit["importance_rows"]["observed"] == "36.0"


def test_corrupted_artifacts_fail_only_related_checks(
    spark, snapshot, location, tmp_path, output
):
    copy_dir = tmp_path / "copy"
    ignore = shutil.ignore_patterns("confusion_summary", "treesMetadata", "*.crc")
    shutil.copytree(
        require_current_run(spark, location).folder, copy_dir, ignore=ignore
    )

    def add_record(dataset: str, record: str) -> None:
        header = (
            next((copy_dir / dataset).glob("part-*"))
            .read_text(encoding="utf-8")
            .partition("\n")[0]
        )
        (copy_dir / dataset / "part-100000.csv").write_text(
            f"{header}\n{record}\n", encoding="utf-8"
        )

    add_record("high_risk_customers", "1,0,1,0,0.99,false")
    add_record("predictions", "1,1,1.5,1,true\n1,1,,1,true")
    add_record("model_comparison", "oracle,5,1,1,1,1,1,1,1,1,1,1")
    Path(copy_dir, "feature_importance", "part-100000.csv").write_text(
        "another,header,altogether\n1,2,3\n"
    )
    Path(copy_dir, "model", "metadata.json").write_text(
        '{"selected_model": "random_forest", "random_state": 7}'
    )

    expected = {
        **dict.fromkeys(
            ["missing_outputs", "model_names", "repeated_ids", "model_unloadable"], 1
        ),
        **dict.fromkeys(["list_not_positive", "list_out_of_order"], 1),
        **dict.fromkeys(["bad_probability", "metadata_faults"], 2),
        **dict.fromkeys(
            ["confusion_totals", "importance_out_of_order", "importance_rows"]
        ),
        "prediction_rows": -(-snapshot.count() // 5) + 2,
    }
    report = audit_model_run(Run(spark, str(copy_dir)), snapshot.count(), output)
    assert (report.count(), get_failed_checks(report)) == (15, expected)
    with pytest.raises(ChecksFailed) as exc_info:
        audit_model_run(Run(spark, str(tmp_path / "nothing")), 100, output, strict=True)
    assert len(exc_info.value.failures) == 15


def test_cutoff_from_existing_run_selects_fewest_customers_above_target_recall(
    spark, location, output, capsys
):
    assert (
        cli.main(
            [
                "retention-cutoff",
                "--input",
                location,
                "--trained",
                "--recall",
                "0.8",
                "--output",
                output,
            ]
        )
        == 0
    )
    run_dir = capsys.readouterr().out.strip()
    scored = require_current_run(spark, location).read_csv("predictions").toPandas()
    ranked = scored.sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    )
    cutoff = ranked.churn_probability[
        ranked.actual_churn.cumsum() / ranked.actual_churn.sum() > 0.8
    ].iloc[0]
    selected_ids = [
        int(row["customer_id"])
        for row in read_csv_output(f"{run_dir}/selected_customers")
    ]
    assert (
        selected_ids == ranked.customer_id[ranked.churn_probability >= cutoff].tolist()
    )
    pr_table = pd.DataFrame(read_csv_output(f"{run_dir}/trade_off"))
    [cutoff_row] = pr_table[pr_table.is_cutoff == "true"].itertuples()
    assert (len(pr_table), float(cutoff_row.churn_probability)) == (
        scored.churn_probability.nunique(),
        cutoff,
    )
    assert float(cutoff_row.precision) > 0.4


@pytest.mark.usefixtures("beyond_limits")
def test_tied_scores_share_metrics_and_recall_must_exceed_target(spark, output):
    predictions = spark.createDataFrame(
        [(1, 1, 0.9), (2, 0, 0.5), (3, 1, 0.5), (4, 0, 0.1)], PREDICTIONS_SCHEMA
    )
    assert sorted(rows_of(select_threshold(predictions, output, 0.5))) == [
        (1, 1, 0.9, 1, 1, 0, 1, 1.0, 0.5, True),
        (2, 0, 0.5, 3, 2, 1, 0, 2 / 3, 1.0, True),
        (3, 1, 0.5, 3, 2, 1, 0, 2 / 3, 1.0, True),
        (4, 0, 0.1, 4, 2, 2, 0, 0.5, 1.0, False),
    ]
    without_churners = select_threshold(predictions.where("actual_churn = 0"), output)
    assert (
        rows_of(without_churners.select("churn_recall", "selected"))
        == [(0.0, False)] * 2
    )
