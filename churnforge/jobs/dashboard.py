"""Jobs that prepare everything the dashboard serves: cards, tables, downloads, responses and answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.text import format_template
from churnforge.operators.ordering import SORT_ORDER
from churnforge.reports import assistant, dashboard
from churnforge.reports.assistant import IntentConfig
from churnforge.reports.dashboard import CATEGORY_HEADERS, DashboardReports
from churnforge.reports.segments import SegmentReports
from churnforge.runtime.parallel import run_concurrently
from churnforge.runtime.scratch import checkpoint
from churnforge.sources import exports
from churnforge.sources.runs import Run, publish


def _write_metrics_response(run: Run, overall_metrics: DataFrame) -> DataFrame:
    response_df = checkpoint(dashboard.metrics_response(overall_metrics))
    response_df.select("response").write.text(run.path("metrics_response"))
    return response_df


def publish_metrics_response(snapshot: DataFrame, output: str) -> DataFrame:
    """Publish only the JSON `metrics_response`, and return it with its unrounded metrics."""
    with publish(snapshot.sparkSession, output) as run:
        return _write_metrics_response(run, SegmentReports(snapshot).overall())


def build_dashboard(snapshot: DataFrame, output: str) -> DataFrame:
    """Publish the dashboard's three reports, and build its cards, filter options and risk summary from those files."""
    spark = snapshot.sparkSession
    with publish(spark, output) as run:
        reports = DashboardReports(
            **run.write_reports(vars(DashboardReports.of(snapshot)))
        )
        elements = checkpoint(dashboard.build_dashboard_elements(reports))
        category_table = dashboard.category_table(reports.churn_by_category).drop(
            SORT_ORDER
        )
        run_concurrently(
            spark,
            [
                lambda: run.write_json("elements", elements),
                lambda: run.write_json(
                    "cards",
                    elements.filter("section = 'card'").select(
                        "label", "value", "note"
                    ),
                ),
                lambda: run.write_json(
                    "category_table",
                    category_table.withColumnsRenamed(CATEGORY_HEADERS),
                ),
                lambda: _write_metrics_response(run, reports.overall_metrics),
            ],
        )
    return elements


def export_category_slices(snapshot: DataFrame, output: str) -> DataFrame:
    """Export the category table once per filter option, then read the exports back and return them.

    A category can be any string, so exports are partitioned by a hash of the selection. The `index` maps each
    hash to its selection and download file name.
    """
    spark = snapshot.sparkSession
    slices_df = dashboard.build_category_selections(
        SegmentReports(snapshot).by_category()
    ).withColumn("export", F.sha2("selection", 256))
    index_df = slices_df.filter(F.col(SORT_ORDER) == 1).select(
        "export", "selection", dashboard.download_file_name()
    )
    sorted_df = slices_df.repartition("export").sortWithinPartitions(
        "export", SORT_ORDER
    )
    export_df = sorted_df.select(*CATEGORY_HEADERS, "export")
    with publish(spark, output) as run:
        index_df, _ = run_concurrently(
            spark,
            [
                lambda: run.write_csv("index", index_df),
                lambda: exports.write_csv(
                    export_df,
                    run.path("slices"),
                    CATEGORY_HEADERS,
                    partition_by=["export"],
                ),
            ],
        )
    written_df = exports.read_export(spark, run.path("slices"), export_df.schema)
    joined_df = written_df.join(index_df, "export")
    return joined_df.select(
        "selection", "category", "file_name", "users", "churn_rate", "avg_orders"
    )


def respond_to_requests(
    requests: DataFrame, snapshot: DataFrame, output: str
) -> DataFrame:
    """Write a response to each category table request, as JSON Lines with `request_id` and `response`."""
    responses = dashboard.build_category_responses(
        requests, SegmentReports(snapshot).by_category()
    )
    json_line = format_template('{{"request_id":{request_id},"response":{response}}}')
    with publish(requests.sparkSession, output) as run:
        responses.select(json_line).write.text(run.path("responses"))
    return responses


def answer_questions(
    questions: DataFrame,
    snapshot: DataFrame,
    output: str,
    config: IntentConfig = assistant.CURRENT_INTENT_CONFIG,
) -> DataFrame:
    """Write an answer to each assistant question as JSON Lines, with `ok` set to false for blank questions."""
    answers = assistant.answer(questions, DashboardReports.of(snapshot), config)
    with publish(questions.sparkSession, output) as run:
        written_df = run.write_json(
            "answers", answers.withColumn("ok", F.col("intent") != assistant.REJECTED)
        )
    return written_df.drop("ok")
