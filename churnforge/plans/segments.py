"""Queries for the segment reports, the topic reports and the charts."""

from pyspark.sql import DataFrame, SparkSession

from churnforge.domain import CUSTOMER_ID
from churnforge.jobs import reporting as jobs
from churnforge.jobs.custom import to_long_format, run_reports
from churnforge.operators.aggregation import summarize, unpivot_measures
from churnforge.reports import charts, custom, measures, segments, topics
from churnforge.reports.segments import SegmentReports
from churnforge.runtime.scratch import new_scratch_path
from churnforge.sources.tables import load

_RAW = "raw_customers"
_SNAPSHOT = "customer_snapshot"


def _build_snapshot_reports(spark: SparkSession, data_dir: str) -> SegmentReports:
    return SegmentReports(load(spark, data_dir, _SNAPSHOT))


def segment_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight segment reports and return one summary row per report."""
    return jobs.report_segments(
        load(spark, data_dir, _SNAPSHOT), new_scratch_path(spark, "segment-reports")
    )


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten overall KPIs for the customer base."""
    return _build_snapshot_reports(spark, data_dir).overall()


def churn_by_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn metrics by lifecycle stage."""
    return _build_snapshot_reports(spark, data_dir).by_lifecycle()


def churn_by_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn metrics by complaint status."""
    return _build_snapshot_reports(spark, data_dir).by_complaint()


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn and purchase metrics by preferred product category."""
    return _build_snapshot_reports(spark, data_dir).by_category()


def churn_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn and purchase metrics by payment mode."""
    return _build_snapshot_reports(spark, data_dir).by_payment()


def behavior_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare behavior metrics for churned and retained customers."""
    return _build_snapshot_reports(spark, data_dir).behavior_by_churn()


def lifecycle_complaint_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn metrics by lifecycle stage and complaint status."""
    return _build_snapshot_reports(spark, data_dir).lifecycle_by_complaint()


def tenure_complaint_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and churn rates by month of tenure, pivoted on complaint status."""
    return _build_snapshot_reports(spark, data_dir).tenure_pivot()


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value distributions of the five profile fields in the raw customer table."""
    return segments.profile_distribution(load(spark, data_dir, _RAW))


def metrics_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customer table's standard measures by city tier and login device, in long format."""
    dimensions = ["city_tier", "preferred_login_device"]
    return unpivot_measures(
        summarize(load(spark, data_dir, _RAW), dimensions, measures.STANDARD_MEASURES),
        dimensions,
    )


def approx_segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of customers and churners per category in the update feed."""
    return segments.approximate_category_users(
        load(spark, data_dir, "customer_updates")
    )


def topic_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lifecycle topic's reports and return its segment report."""
    snapshot = load(spark, data_dir, _SNAPSHOT)
    return jobs.report_topic(
        snapshot, new_scratch_path(spark, "topic-report"), topics.Topic.choose("A")
    )


def all_topic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment reports for all topic dimensions in one table."""
    return topics.build_stacked_segment_report(load(spark, data_dir, _SNAPSHOT))


def all_cross_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosstab reports for all allowed dimension pairs in one table."""
    return topics.build_crosstab_reports(load(spark, data_dir, _SNAPSHOT))


def riskiest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment with the highest churn rate in each topic dimension."""
    return topics.find_highest_churn_segments(load(spark, data_dir, _SNAPSHOT))


def chart_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four chart datasets and return the data points of the three series."""
    return jobs.report_charts(
        load(spark, data_dir, _RAW), new_scratch_path(spark, "chart-datasets")
    )


def chart_fill_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's tenure, app hours and lifecycle stage after imputation for the charts."""
    return charts.prepare_chart_data(load(spark, data_dir, _RAW)).select(
        CUSTOMER_ID, "tenure", "hour_spend_on_app", "stage"
    )


def order_cashback_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binned point counts for the scatter plot of orders against cashback."""
    return charts.bin_orders_and_cashback(load(spark, data_dir, _RAW))


def custom_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three example report definitions and return one row per report, group and metric."""
    reports = run_reports(
        spark,
        data_dir,
        custom.EXAMPLE_DEFINITIONS,
        new_scratch_path(spark, "custom-reports"),
    )
    return to_long_format(custom.EXAMPLE_DEFINITIONS, reports)
