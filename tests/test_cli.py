"""End-to-end CLI tests, including pipelines where each job reads an upstream job's published output."""

from pathlib import Path

import pytest

from churnforge import cli
from churnforge.operators.checks import ChecksFailed
from churnforge.plans.index import QUERIES
from churnforge.sources.tables import table_path
from tests.support.files import list_datasets, read_csv_output, read_uploads


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    """Provide a CLI runner that fills in the `{data}` and `{out}` directories and returns the printed output path."""

    def invoke(command):
        assert (
            cli.main(
                [arg.format(data=small_dir, out=tmp_path) for arg in command.split()]
            )
            == 0
        )
        return capsys.readouterr().out.strip()

    return invoke


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert "--output" in capsys.readouterr().out


def test_raw_customers_to_scores_pipeline(run):
    run("audited-clean --input {data}/raw_customers.parquet --output {out}/clean")
    run(
        "accept --input {out}/clean/@current/customers --format csv --output {out}/accepted"
    )
    run(
        "train --input {out}/accepted/@current/accepted --choose decision_tree --output {out}/model"
    )
    scores_dir = run(
        "score --input {data}/customer_snapshot.parquet --model {out}/model --output {out}/scores"
    )
    assert list_datasets(scores_dir) == {"predictions"}
    risk_dir = run(
        "stream-risk --input {data}/customer_updates.parquet --model {out}/model --output {out}/risk"
    )
    assert "current_risk" in list_datasets(risk_dir)


def test_csv_folder_to_charts_pipeline(run, small_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file in read_uploads(small_dir, "csv_files"):
        (tmp_path / "inbox" / f"{file['file_id']}.csv").write_bytes(
            file["content"] or b""
        )
    landing_dir = run(
        "ingest-csv --input {out}/inbox --kind customers --output {out}/landed"
    )
    assert "missing_columns" in {
        file["reason"] for file in read_csv_output(f"{landing_dir}/refused_files")
    }
    charts_dir = run(
        "chart-datasets --input {out}/landed/@current/rows --output {out}/charts"
    )
    assert list_datasets(charts_dir) == {
        "stage_churn",
        "tenure_churn",
        "category_share",
        "order_cashback",
    }


def test_saved_preprocessing_encodes_updates(run):
    run(
        "learn-preprocessing --input {data}/customer_snapshot.parquet --output {out}/rules"
    )
    encoded_dir = run(
        "encode-updates --input {data}/customer_updates.parquet --preprocessing {out}/rules --output {out}/x"
    )
    assert list_datasets(encoded_dir) == {"matrix"}


def test_merge_into_previous_output_is_idempotent(run, spark):
    base_command = "merge-updates --input {data}/customer_updates.parquet --output {out}/merged --snapshot "
    first_dir = run(base_command + "{data}/customer_snapshot.parquet")
    second_dir = run(base_command + "{out}/merged/@current/customers")
    assert first_dir != second_dir
    assert (
        spark.read.parquet(f"{second_dir}/customers")
        .exceptAll(spark.read.parquet(f"{first_dir}/customers"))
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("line", "dataset"),
    [
        (
            "ingest-workbooks --input {data}/workbook_files.parquet --uploads-table --kind products",
            "rows",
        ),
        (
            "csv-schemas --input {data}/csv_files.parquet --uploads-table --kind customers",
            "schemas",
        ),
        (
            "workbook-lifecycle --input {data}/workbook_files.parquet --uploads-table",
            "churn_by_lifecycle",
        ),
        (
            "explore-catalogue --input {data}/product_listings.parquet",
            "category_prices",
        ),
        ("export-catalogue --input {data}/product_listings.parquet", "catalogue"),
        ("query --name repeated_customer_ids --input {data}", "repeated_customer_ids"),
        ("quick-clean --input {data}/raw_customers.parquet", "customers"),
        (
            "segment-reports --input {data}/customer_snapshot.parquet --strict",
            "churn_by_payment",
        ),
        (
            "topic-report --input {data}/customer_snapshot.parquet --topic e --cross stage city_tier",
            "cross_report",
        ),
        ("build-dashboard --input {data}/customer_snapshot.parquet", "cards"),
        ("export-category-slices --input {data}/customer_snapshot.parquet", "slices"),
        (
            "prepare-features --input {data}/customer_snapshot.parquet --seed 1",
            "matrix",
        ),
        (
            "compare-models --input {data}/customer_snapshot.parquet --choose logistic_regression",
            "model",
        ),
        (
            "retention-cutoff --input {data}/customer_snapshot.parquet --recall 0.5",
            "selected_customers",
        ),
        ("stream-workbooks --input {data}/workbook_files.parquet", "register"),
        ("stream-quality --input {data}/customer_updates.parquet", "daily_quality"),
        (
            "stream-lifecycle --input {data}/customer_updates.parquet",
            "churn_by_lifecycle",
        ),
        (
            "stream-intents --input {data}/assistant_questions.parquet --files-per-batch 1",
            "hourly_intents",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_single_input_job_publishes_dataset(run, line, dataset):
    assert dataset in list_datasets(run(line + " --output {out}/result"))


@pytest.mark.parametrize(
    ("line", "dataset"),
    [
        ("respond-to-requests --input {data}/dashboard_requests.parquet", "responses"),
        (
            "answer-questions --input {data}/assistant_questions.parquet --wording earlier",
            "answers",
        ),
        (
            "customer-history --input {data}/customer_updates.parquet",
            "unacceptable_updates",
        ),
        ("stream-clean --input {data}/customer_updates.parquet", "cleaned_updates"),
    ],
    ids=lambda value: value.split()[0],
)
def test_job_with_snapshot_publishes_dataset(run, line, dataset):
    assert dataset in list_datasets(
        run(line + " --snapshot {data}/customer_snapshot.parquet --output {out}/result")
    )


@pytest.mark.usefixtures("spark")
def test_failures_print_error_and_return_exit_code_one(small_dir, output, capsys):
    assert cli.main(["audited-clean", "--input", output, "--output", output]) == 1
    assert "does not exist" in capsys.readouterr().err
    raw_path = table_path(small_dir, "raw_customers")
    assert (
        cli.main(
            ["segment-reports", "--input", raw_path, "--output", output, "--strict"]
        )
        == 1
    )
    assert "duplicate_ids" in capsys.readouterr().err
    assert not Path(output).exists()


@pytest.mark.parametrize("name", ["acceptance_report", "post_clean_checks"])
def test_strict_query_reports_all_failed_checks_by_qualified_name(
    spark, small_dir, output, capsys, name
):
    expected_failures = {
        f"{row[0]}.{row[1]}": row[2]
        for row in QUERIES[name](spark, small_dir).collect()
        if not row.passed
    }
    assert len(expected_failures) == 5
    with pytest.raises(ChecksFailed) as exc_info:
        QUERIES[name](spark, small_dir, strict=True)
    assert exc_info.value.failures == expected_failures
    assert (
        cli.main(
            [
                "query",
                "--name",
                name,
                "--input",
                small_dir,
                "--output",
                output,
                "--strict",
            ]
        )
        == 1
    )
    assert str(exc_info.value) in capsys.readouterr().err
    assert not Path(output).exists()
