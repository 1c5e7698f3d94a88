"""Queries that stream all available data from a table and return the stream's output."""

from pyspark.sql import DataFrame, SparkSession

from churnforge.plans.modelling import saved_forest
from churnforge.runtime.scratch import new_scratch_path
from churnforge.sources.tables import load, table_path
from churnforge.streaming import customers, intake, questions
from churnforge.streaming.runner import Streams, read_feed

_UPDATES = "customer_updates"


def _load_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, table), table)


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all workbooks and return the ingestion log."""
    with Streams(spark, new_scratch_path(spark, "workbook-intake")) as streams:
        intake.land_workbooks(_load_feed(spark, data_dir, "workbook_files"), streams)
    return spark.read.parquet(streams.path(intake.REGISTER)).drop("file_name")


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean updates, imputing nulls with the snapshot's medians."""
    with Streams(spark, new_scratch_path(spark, "clean-updates")) as streams:
        customers.clean_updates(
            _load_feed(spark, data_dir, _UPDATES),
            load(spark, data_dir, "customer_snapshot"),
            streams,
        )
    return spark.read.parquet(streams.path(customers.CLEANED_UPDATES))


def stream_lifecycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by lifecycle stage from each customer's latest record."""
    with Streams(spark, new_scratch_path(spark, "live-lifecycle")) as streams:
        report = customers.track_lifecycle(
            _load_feed(spark, data_dir, _UPDATES), streams
        )
    return report.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the update feed by export date."""
    with Streams(spark, new_scratch_path(spark, "quality-monitor")) as streams:
        daily_metrics = customers.monitor_quality(
            _load_feed(spark, data_dir, _UPDATES), streams
        )
    return daily_metrics.read()


def stream_question_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct questions and users by hour and intent."""
    with Streams(spark, new_scratch_path(spark, "question-intents")) as streams:
        hourly_counts = questions.count_intents(
            _load_feed(spark, data_dir, "assistant_questions"), streams
        )
    return hourly_counts.read()


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each updated customer's current churn risk with the saved random forest model."""
    model_run = saved_forest(spark, data_dir)
    with Streams(spark, new_scratch_path(spark, "live-risk")) as streams:
        risk_scores = customers.track_risk(
            _load_feed(spark, data_dir, _UPDATES), model_run, streams
        )
    return risk_scores.read()
