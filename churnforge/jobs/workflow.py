"""Resumable end-to-end pipeline from the raw customer sheet to the risk list."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.jobs import cleaning, modelling, reporting
from churnforge.operators.aggregation import Measure, summarize
from churnforge.reports import measures as m
from churnforge.runtime.parallel import run_concurrently
from churnforge.schema import CUSTOMERS
from churnforge.sources import inputs
from churnforge.sources.runs import (
    Run,
    begin_run,
    get_current_run,
    publish,
    require_current_run,
    list_runs,
)

_log = logging.getLogger(__name__)

_STAGE_MEASURES = (
    m.USERS,
    m.CHURNED,
    m.CHURN_RATE,
    Measure("test_users", "predicted_churn", "count"),
    Measure("test_churners", "actual_churn", "sum"),
    Measure("high_risk_users", "predicted_churn", "sum"),
    Measure("churners_found", "found", "sum"),
)


def run_workflow(
    spark: SparkSession, source: str, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Clean, validate, report, train and summarize, resuming the latest run if it is incomplete and has the same input.

    Each phase publishes to its own directory and reads only published upstream outputs, so completed
    phases are skipped and partial output is never read. Tables are passed between phases as Parquet;
    the CSV copies are for manual inspection. Returns the summary by lifecycle stage.
    """
    workflow_run = _resume_or_start_run(
        spark,
        output,
        _fingerprint_input(spark, inputs.resolve_input_path(spark, source)),
    )

    def run_phase(name: str, job: Callable[[str], object]) -> Run:
        phase_path = workflow_run.path(name)
        if get_current_run(spark, phase_path) is None:
            _log.info("running the phase %s", name)
            job(phase_path)
        return require_current_run(spark, phase_path)

    def clean_input(phase_path: str) -> None:
        cleaning.audited_clean(
            inputs.read_sheet(spark, source, CUSTOMERS, file_format),
            phase_path,
            as_table_too=True,
        )

    cleaned_df = run_phase("clean", clean_input).read_table("customers_table")
    acceptance_run = run_phase("accept", partial(cleaning.accept_customers, cleaned_df))
    customers = acceptance_run.read_table("accepted").select(*CUSTOMERS.names)
    training_run, _ = run_concurrently(
        spark,
        [
            lambda: run_phase("train", partial(modelling.train_model, customers)),
            lambda: run_phase("report", partial(reporting.report_segments, customers)),
        ],
    )
    summary_run = run_phase(
        "summarize",
        partial(
            _write_stage_summary,
            customers,
            training_run.read_table("predictions_table"),
        ),
    )
    workflow_run.mark_complete()
    return summary_run.read_csv("risk_by_lifecycle")


def _fingerprint_input(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the input files without reading their contents."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def _resume_or_start_run(spark: SparkSession, output: str, fingerprint: str) -> Run:
    marker = f"_INPUT-{fingerprint}"
    latest_run = next(list_runs(spark, output), None)
    if latest_run and not latest_run.is_complete() and latest_run.has(marker):
        _log.info("resuming %s", latest_run.folder)
        return latest_run
    workflow_run = begin_run(spark, output)
    workflow_run.mark(marker)
    return workflow_run


def _write_stage_summary(
    customers: DataFrame, predictions: DataFrame, output: str
) -> None:
    """Write churn metrics and test set prediction counts for each lifecycle stage."""
    outcomes = predictions.withColumn(
        "found", F.col("actual_churn") * F.col("predicted_churn")
    )
    customer_stages = domain.with_stage(customers).select(CUSTOMER_ID, CHURN, "stage")
    report = summarize(
        customer_stages.join(outcomes, CUSTOMER_ID, "left"), ["stage"], _STAGE_MEASURES
    )
    with publish(customers.sparkSession, output) as run:
        run.write_csv("risk_by_lifecycle", report.orderBy(domain.stage_sort_key()))
