"""Queries for the dashboard and its assistant."""

from pyspark.sql import DataFrame, SparkSession

from churnforge.jobs import dashboard as jobs
from churnforge.reports import assistant, dashboard
from churnforge.reports.segments import SegmentReports
from churnforge.runtime.scratch import new_scratch_path
from churnforge.sources.tables import load

_SNAPSHOT = "customer_snapshot"
_REQUESTS = "dashboard_requests"
_QUESTIONS = "assistant_questions"


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard and return its KPI cards, filter options and risk summary."""
    return jobs.build_dashboard(
        load(spark, data_dir, _SNAPSHOT), new_scratch_path(spark, "dashboard")
    )


def metrics_api_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's JSON metrics response and return it with the metric values."""
    return jobs.publish_metrics_response(
        load(spark, data_dir, _SNAPSHOT), new_scratch_path(spark, "metrics-response")
    )


def dashboard_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category table rows for each dashboard request."""
    category_df = SegmentReports(load(spark, data_dir, _SNAPSHOT)).by_category()
    return dashboard.get_requested_category_rows(
        load(spark, data_dir, _REQUESTS), category_df
    )


def export_category_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the category table for each filter option and return the exported rows."""
    return jobs.export_category_slices(
        load(spark, data_dir, _SNAPSHOT), new_scratch_path(spark, "category-slices")
    )


def category_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON response for each category table request."""
    requests_df = load(spark, data_dir, _REQUESTS)
    snapshot_df = load(spark, data_dir, _SNAPSHOT)
    return jobs.respond_to_requests(
        requests_df, snapshot_df, new_scratch_path(spark, "category-responses")
    )


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each question's intent using both the current and legacy keywords."""
    return assistant.compare_routing(load(spark, data_dir, _QUESTIONS))


def answer_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assistant's answer to each question."""
    questions_df = load(spark, data_dir, _QUESTIONS)
    snapshot_df = load(spark, data_dir, _SNAPSHOT)
    return jobs.answer_questions(
        questions_df, snapshot_df, new_scratch_path(spark, "answers")
    )


def earlier_assistant_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question using the legacy assistant's keywords and response templates."""
    reports = dashboard.DashboardReports.of(load(spark, data_dir, _SNAPSHOT))
    return assistant.answer(
        load(spark, data_dir, _QUESTIONS), reports, assistant.LEGACY_INTENT_CONFIG
    )
