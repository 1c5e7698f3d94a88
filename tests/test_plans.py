"""Tests for the physical plan properties that queries rely on to scale to large tables."""

import re

import pytest

from churnforge.plans import (
    catalogue,
    cleaning,
    dashboard,
    ingestion,
    modelling,
    quality,
    segments,
)
from churnforge.reports.segments import SegmentReports
from churnforge.reports.updates import merge_updates
from churnforge.sources.tables import load


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def parse_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        catalogue.subcategory_price_outliers,
        cleaning.iqr_outlier_rows,
        dashboard.dashboard_category_rows,
        dashboard.earlier_assistant_answers,
        ingestion.infer_csv_schemas,
        modelling.encode_new_customers,
        quality.reconcile_totals,
        segments.chart_fill_and_stage,
        segments.riskiest_segments,
        segments.value_distribution,
    ],
)
def test_global_aggregates_are_applied_without_cross_joins_or_python_udfs(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|MapInArrow",
        " ".join(parse_plan_nodes(plan)),
    )


def test_lifecycle_report_prunes_columns_and_shuffles_partial_aggregates_once(
    spark, small_dir, plan_of
):
    plan = plan_of(segments.churn_by_lifecycle(spark, small_dir))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 6
    assert [
        node for node in parse_plan_nodes(plan) if node in ("HashAggregate", "Exchange")
    ] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_top_k_pushes_down_filters_and_avoids_shuffle(spark, small_dir, plan_of):
    plan = plan_of(catalogue.top_priced_products(spark, small_dir))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert "EqualTo(province" in pushed_filters
    assert "GreaterThanOrEqual(price" in pushed_filters
    assert "TakeOrderedAndProject" in parse_plan_nodes(plan)
    assert "Exchange" not in parse_plan_nodes(plan)


@pytest.mark.parametrize(
    "query", [modelling.stratified_split, modelling.balanced_class_weights]
)
def test_stratified_split_and_class_weights_avoid_shuffle(
    spark, small_dir, plan_of, query
):
    assert "Exchange" not in parse_plan_nodes(plan_of(query(spark, small_dir)))


@pytest.mark.parametrize(
    "query",
    [
        quality.quality_report,
        cleaning.cleaning_log,
        segments.all_topic_segments,
        segments.all_cross_segments,
    ],
)
def test_multi_column_report_scans_once(spark, small_dir, plan_of, query):
    assert parse_plan_nodes(plan_of(query(spark, small_dir))).count("Scan") == 1


def test_shared_pass_reports_do_not_rescan_source_table(spark, small_dir, plan_of):
    reports = SegmentReports(
        load(spark, small_dir, "customer_snapshot"), shared_pass=True
    )
    for report in (
        reports.by_lifecycle(),
        reports.behavior_by_churn(),
        reports.tenure_pivot(),
    ):
        assert "Scan parquet" not in plan_of(report)


def test_small_upsert_shuffles_only_updated_customers(spark, small_dir, plan_of):
    snapshot, updates = (
        load(spark, small_dir, table)
        for table in ("customer_snapshot", "customer_updates")
    )
    plan_tree = plan_of(merge_updates(snapshot, updates)).partition("\n\n")[0]
    merge_branch, _, unchanged_branch = plan_tree.partition(
        "BroadcastHashJoin LeftAnti"
    )
    assert "Scan parquet" in unchanged_branch and "- Exchange" not in unchanged_branch
    assert re.search(
        "- Exchange.*?BroadcastHashJoin LeftSemi",
        merge_branch.partition("Scan parquet")[0],
        re.DOTALL,
    )
