"""Tests for batch job side outputs, failure conditions and rerun behavior."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnforge.jobs import catalogue, cleaning, dashboard, modelling, reporting
from churnforge.jobs.workflow import run_workflow
from churnforge.operators import profiling
from churnforge.operators.checks import ChecksFailed
from churnforge.plans import cleaning_sql, segments_sql
from churnforge.plans.cleaning import iqr_outlier_report
from churnforge.plans.shared_sql import STAGE_EXPR
from churnforge.reports import audit, charts
from churnforge.reports.dashboard import get_requested_category_rows
from churnforge.reports.segments import SegmentReports
from churnforge.reports.topics import Topic
from churnforge.sources.runs import get_current_run, require_current_run, resolve_path
from churnforge.sources.tables import load, table_path
from tests.support.compare import assert_matches_sql, assert_same_rows, rows_of, run_sql
from tests.support.files import list_datasets, read_csv_output, read_json_output

RAW = "raw_customers"
SNAPSHOT = "customer_snapshot"


def test_catalogue_exploration_writes_all_reports(spark, small_dir, output):
    catalogue.explore_catalogue(load(spark, small_dir, "product_listings"), output)
    run = require_current_run(spark, output)
    assert {
        name: len(read_csv_output(run.path(name))) for name in list_datasets(run.folder)
    } == {
        "category_prices": 16,
        "price_statistics": 1,
        "province_prices": 2,
        "province_top_categories": 6,
        "overview": 7,
        "first_rows": 5,
        "dearest_listings": 10,
        "filter_counts": 4,
    }


def test_quick_clean_counts_duplicates_after_imputation_and_before_standardization(
    spark, small_dir, output
):
    base_df = load(spark, small_dir, SNAPSHOT).dropna().orderBy("customer_id").limit(1)
    credit_card_df = base_df.withColumn("preferred_payment_mode", F.lit("Credit Card"))
    null_tenure_df = credit_card_df.withColumn("tenure", F.lit(None).cast("double"))
    abbreviated_df = base_df.withColumn("preferred_payment_mode", F.lit("CC"))
    cleaning.quick_clean(
        credit_card_df.union(null_tenure_df).union(abbreviated_df), output
    )

    run = require_current_run(spark, output)
    assert rows_of(run.read_csv("duplicates")) == [(3, 1, 2, False)]
    nulls = [
        run.read_csv(name).agg(F.sum("null_count")).first()[0]
        for name in ("missing_before", "missing_after")
    ]
    assert nulls == [1, 0]
    assert ("preferred_payment_mode", "Credit Card", 3, 1) in rows_of(
        run.read_csv("frequencies")
    )
    assert len(read_csv_output(run.path("customers"))) == 3


def test_audited_clean_writes_table_and_reports(spark, awkward_dir, output):
    cleaning.audited_clean(load(spark, awkward_dir, RAW), output)
    run = require_current_run(spark, output)
    for name, sql in {
        "customers": cleaning_sql.AUDITED_CLEAN_JOB,
        "cleaning_log": cleaning_sql.CLEANING_LOG,
        "outliers": cleaning_sql.IQR_OUTLIER_REPORT,
        "business_rules": cleaning_sql.BUSINESS_RULE_REPORT,
    }.items():
        assert_matches_sql(run.read_csv(name), awkward_dir, sql)
    assert [
        len(read_csv_output(run.path(name)))
        for name in ("quality_before", "quality_after")
    ] == [20, 22]


def test_audited_clean_raises_on_null_labels_in_strict_mode(spark, awkward_dir, output):
    with pytest.raises(ChecksFailed, match=r"null_churn \(\d+\), null_complain"):
        cleaning.audited_clean(load(spark, awkward_dir, RAW), output, strict=True)


def test_audited_clean_raises_when_output_fails_validation(
    spark, awkward_dir, output, monkeypatch
):
    monkeypatch.setattr(cleaning, "repair", lambda df, config, medians: df)
    monkeypatch.setattr(audit, "with_derived_columns", lambda df: df)
    with pytest.raises(ChecksFailed) as exc_info:
        cleaning.audited_clean(load(spark, awkward_dir, RAW), output)
    assert len(exc_info.value.failures) == 5
    assert get_current_run(spark, output) is None


def test_snapshot_upsert_is_idempotent_and_independent_of_batch_order(
    spark, awkward_dir, output
):
    merged = load(spark, awkward_dir, SNAPSHOT)
    updates = load(spark, awkward_dir, "customer_updates")
    for batch_id in (2, 0, 1, 2):
        merged = cleaning.merge_snapshot(
            merged, updates.filter(F.col("update_id") % 3 == batch_id), output
        )
    assert_matches_sql(
        merged.drop("exported_at"), awkward_dir, cleaning_sql.SNAPSHOT_UPSERT
    )


def test_invalid_updates_are_quarantined_once_with_reason(spark, awkward_dir, output):
    cleaning.merge_snapshot(
        load(spark, awkward_dir, SNAPSHOT),
        load(spark, awkward_dir, "customer_updates"),
        output,
    )
    quarantine = require_current_run(spark, output).read_table("quarantine")
    reasons = quarantine.select("update_id", "customer_id", "reason")
    assert_matches_sql(reasons, awkward_dir, cleaning_sql.QUARANTINED_UPDATES)


def test_written_segment_reports_match_reference_sql(spark, awkward_dir, output):
    names = [
        row.report
        for row in reporting.report_segments(
            load(spark, awkward_dir, SNAPSHOT), output
        ).collect()
    ]
    run = require_current_run(spark, output)
    assert list_datasets(run.folder) == {*names, "acceptance", "distributions"}
    for name in names:
        assert_matches_sql(
            run.read_csv(name), awkward_dir, getattr(segments_sql, name.upper())
        )
    stages = [row["stage"] for row in read_csv_output(run.path("churn_by_lifecycle"))]
    assert stages == ["新用户", "0-6个月", "7-12个月", "13-24个月", "24个月以上"]


def test_segment_reports_count_duplicate_customers_once(spark, small_dir, output):
    snapshot = load(spark, small_dir, SNAPSHOT)
    summary = reporting.report_segments(snapshot.union(snapshot), output)
    assert {row.users_total for row in summary.collect()} == {snapshot.count()}


def test_strict_mode_raises_before_writing(spark, awkward_dir, output):
    with pytest.raises(ChecksFailed) as exc_info:
        reporting.report_segments(load(spark, awkward_dir, RAW), output, strict=True)
    assert set(exc_info.value.failures) == {"duplicate_ids", "bad_labels", "core_nulls"}
    with pytest.raises(ChecksFailed, match="core_nulls"):
        reporting.report_topic(
            load(spark, awkward_dir, SNAPSHOT), output, Topic.choose(), strict=True
        )
    assert not Path(output).exists()


def test_non_default_topic_passes_in_strict_mode(spark, small_dir, output):
    topic = Topic.choose(" b ", "satisfaction_score", ["city_tier", "complain"])
    report = reporting.report_topic(
        load(spark, small_dir, SNAPSHOT), output, topic, strict=True
    )
    actual = rows_of(report.select("sort_order", "satisfaction_score", "reconciled"))
    assert sorted(actual) == [(score, score, True) for score in range(1, 6)]
    cross_report = read_csv_output(
        require_current_run(spark, output).path("cross_report")
    )
    assert [row["sort_order"] for row in cross_report] == list("123456")


@pytest.mark.parametrize(
    "choice",
    [
        {"topic": "F"},
        {"dimension": "complain"},
        {"cross": ["stage", "stage"]},
        {"cross": ["stage", "gender"]},
    ],
)
def test_topics_and_dimensions_are_validated(choice):
    with pytest.raises(ValueError, match="topic|cross report"):
        Topic.choose(**choice)


def test_groups_below_thirty_are_flagged_as_small_samples(spark):
    customers = spark.range(59).selectExpr(
        "id AS customer_id",
        "0 AS churn",
        "0 AS tenure",
        "int(id < 29) AS complain",
        "1 AS order_count",
    )
    flags = (
        SegmentReports(customers)
        .lifecycle_by_complaint()
        .select("users", "sample_flag")
    )
    assert sorted(rows_of(flags)) == [(29, "小样本"), (30, "正常样本")]


def test_scatter_binning_can_be_disabled(spark):
    rows = [(2.0, 131.5, 0), (2.0, 131.5, 0), (2.0, 139.0, 0)]
    customers = spark.createDataFrame(rows, ["order_count", "cashback_amount", "churn"])
    assert rows_of(charts.bin_orders_and_cashback(customers)) == [
        (2.0, 130.0, 0, 3, 134.0)
    ]
    unbinned = charts.bin_orders_and_cashback(customers, cell_width=None)
    assert sorted(rows_of(unbinned.select("cashback_from", "points"))) == [
        (131.5, 2),
        (139.0, 1),
    ]


def test_dashboard_writes_cards_and_category_table_as_json(spark, small_dir, output):
    snapshot = load(spark, small_dir, SNAPSHOT)
    dashboard.build_dashboard(snapshot, output)
    run = require_current_run(spark, output)
    cards = read_json_output(run.path("cards"))
    assert len(cards) == 4
    assert cards[0] == {
        "label": "总用户数",
        "value": f"{snapshot.count():,}",
        "note": "人",
    }
    table = read_json_output(run.path("category_table"))
    assert [list(row) for row in table] == [
        ["偏好品类", "用户数", "流失率", "平均订单数"]
    ] * 5


def test_each_selection_is_exported_as_one_file(spark, small_dir, output):
    dashboard.export_category_slices(load(spark, small_dir, SNAPSHOT), output)
    run = require_current_run(spark, output)
    index = read_csv_output(run.path("index"))
    partition_dirs = {
        row["selection"]: run.path(f"slices/export={row['export']}") for row in index
    }
    assert [
        len(list(Path(path).glob("*.csv"))) for path in partition_dirs.values()
    ] == [1] * 6
    assert len(read_csv_output(partition_dirs["全部"])) == 5
    assert [row["偏好品类"] for row in read_csv_output(partition_dirs["Fashion"])] == [
        "Fashion"
    ]


def test_responses_and_answers_are_json_lines(spark, awkward_dir, tmp_path):
    snapshot = load(spark, awkward_dir, SNAPSHOT)
    dashboard.respond_to_requests(
        load(spark, awkward_dir, "dashboard_requests"),
        snapshot,
        str(tmp_path / "table"),
    )
    responses = read_json_output(
        resolve_path(spark, f"{tmp_path}/table/@current/responses")
    )
    assert sorted(record["request_id"] for record in responses) == list(range(100))
    assert all(
        record["response"]["ok"] and record["response"]["rows"] for record in responses
    )

    dashboard.answer_questions(
        load(spark, awkward_dir, "assistant_questions"),
        snapshot,
        str(tmp_path / "chat"),
    )
    answers = read_json_output(resolve_path(spark, f"{tmp_path}/chat/@current/answers"))
    assert {record["intent"] for record in answers if not record["ok"]} == {"rejected"}


def test_unknown_category_returns_no_rows_when_fallback_is_disabled(spark, small_dir):
    requests = spark.createDataFrame(
        [(1, None), (2, "Fashion"), (3, "fashion")],
        "request_id bigint, category string",
    )
    by_category = SegmentReports(load(spark, small_dir, SNAPSHOT)).by_category()
    result = get_requested_category_rows(requests, by_category, unknown_shows_all=False)
    assert sorted(rows_of(result.groupBy("request_id").count())) == [(1, 5), (2, 1)]


def test_workflow_resumes_from_failed_step(
    spark, small_dir, tmp_path, output, monkeypatch
):
    source = table_path(small_dir, RAW)
    reference = run_workflow(spark, source, str(tmp_path / "unbroken"))
    accepted = f"""(
        SELECT * FROM ({cleaning_sql.AUDITED_CLEAN_JOB})
        QUALIFY count(customer_id) OVER (PARTITION BY customer_id) = 1 AND churn IN (0, 1))"""
    _, expected = run_sql(
        small_dir,
        f"SELECT {STAGE_EXPR}, count(*), sum(churn)::BIGINT FROM {accepted} GROUP BY ALL",
    )
    assert_same_rows(rows_of(reference.select("stage", "users", "churned")), expected)
    users, test_users = reference.agg(F.sum("users"), F.sum("test_users")).first()
    assert test_users == -(-users // 5)

    def simulate_failure(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(modelling, "feature_importance", simulate_failure)
        with pytest.raises(OSError, match="made-up crash"):
            run_workflow(spark, source, output)
    assert get_current_run(spark, output) is None

    completed_jobs = {
        "audited_clean": cleaning,
        "accept_customers": cleaning,
        "report_segments": reporting,
    }
    for job_name, module in completed_jobs.items():
        monkeypatch.setattr(module, job_name, simulate_failure)
    assert_same_rows(rows_of(run_workflow(spark, source, output)), rows_of(reference))
    quarantine = spark.read.parquet(
        resolve_path(spark, f"{output}/@current/accept/@current/quarantine")
    )
    assert {row.reason for row in quarantine.collect()} == {
        "missing_id",
        "repeated_id",
        "bad_label",
    }


def test_workflow_meets_minimum_recall_and_precision(spark, medium_dir, output):
    summary = run_workflow(spark, table_path(medium_dir, RAW), output)
    churners, flagged, tp = summary.agg(
        *map(F.sum, ("test_churners", "high_risk_users", "churners_found"))
    ).first()
    assert tp >= 0.7 * churners
    assert tp >= 0.4 * flagged


def test_shared_pass_reports_match_standalone_reports(spark, awkward_dir, tmp_path):
    raw = load(spark, awkward_dir, RAW)
    snapshot = load(spark, awkward_dir, SNAPSHOT)
    cleaned = cleaning.audited_clean(raw, str(tmp_path / "clean"))
    reporting.report_segments(snapshot, str(tmp_path / "segments"))
    expected = {
        ("clean", "quality_before"): profiling.quality_report(raw),
        ("clean", "quality_after"): profiling.quality_report(cleaned),
        ("clean", "frequencies"): profiling.value_counts(raw, audit.SPELLING_COLUMNS),
        ("clean", "churn_rate"): raw.agg(F.bround(F.avg("churn"), 4)),
        ("clean", "outliers"): iqr_outlier_report(spark, awkward_dir),
        ("segments", "overall_metrics"): SegmentReports(snapshot).overall(),
        ("segments", "churn_by_category"): SegmentReports(snapshot).by_category(),
        ("segments", "distributions"): SegmentReports(snapshot).distributions(),
    }
    for (job, name), report in expected.items():
        assert_same_rows(
            rows_of(require_current_run(spark, str(tmp_path / job)).read_csv(name)),
            rows_of(report),
        )
