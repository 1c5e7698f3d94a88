"""Jobs that publish segment reports, topic reports and chart datasets."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.functions.values import total
from churnforge.operators.checks import (
    Check,
    ChecksFailed,
    get_failed_checks,
    run_checks,
)
from churnforge.operators.ordering import SORT_ORDER
from churnforge.operators.reshape import create_literal_df, union_with_tag
from churnforge.reports import audit, charts, topics
from churnforge.reports.segments import SegmentReports
from churnforge.reports.topics import Topic
from churnforge.runtime.parallel import run_concurrently
from churnforge.runtime.scratch import checkpoint
from churnforge.sources.runs import Run, publish


@dataclass(frozen=True)
class _SegmentReportSpec:
    """A segment report's builder, sort keys, and SQL expressions for each row's customer count and churn rate."""

    build: Callable[[SegmentReports], DataFrame]
    order: tuple[str, ...]
    users: str = "users"
    rate: str = "churn_rate"

    def sorted(self, reports: SegmentReports) -> DataFrame:
        return self.build(reports).orderBy(
            *(domain.stage_sort_key() if key == "stage" else key for key in self.order)
        )

    def coverage(self, report: DataFrame) -> DataFrame:
        return report.selectExpr(
            "1 AS rows",
            f"bigint({self.users}) AS users",
            f"double({self.rate}) AS rate",
        )


_SEGMENT_REPORTS = {
    "overall_metrics": _SegmentReportSpec(
        SegmentReports.overall,
        (SORT_ORDER,),
        users="if(metric = 'users', value, NULL)",
        rate="if(metric = 'churn_rate', value, NULL)",
    ),
    "churn_by_lifecycle": _SegmentReportSpec(SegmentReports.by_lifecycle, ("stage",)),
    "churn_by_complaint": _SegmentReportSpec(
        SegmentReports.by_complaint, ("complain",)
    ),
    "churn_by_category": _SegmentReportSpec(SegmentReports.by_category, (SORT_ORDER,)),
    "churn_by_payment": _SegmentReportSpec(SegmentReports.by_payment, (SORT_ORDER,)),
    "behavior_by_churn": _SegmentReportSpec(
        SegmentReports.behavior_by_churn, ("churn",), rate="NULL"
    ),
    "lifecycle_complaint_cross": _SegmentReportSpec(
        SegmentReports.lifecycle_by_complaint, ("stage", "complain")
    ),
    "tenure_complaint_pivot": _SegmentReportSpec(
        SegmentReports.tenure_pivot,
        ("tenure",),
        users="users_no_complaint + users_complaint",
        rate="greatest(rate_no_complaint, rate_complaint)",
    ),
}


def _run_acceptance_checks(snapshot: DataFrame, strict: bool) -> DataFrame:
    acceptance_checks = checkpoint(audit.run_acceptance_checks(snapshot))
    if strict:
        audit.validate_for_reporting(acceptance_checks)
    return acceptance_checks


def report_segments(
    snapshot: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Validate the snapshot and publish the eight segment reports. Failed checks raise only in strict mode.

    Returns each written report's `row_count`, `users_total` and `top_churn_rate`.
    """
    spark = snapshot.sparkSession
    acceptance_checks = _run_acceptance_checks(snapshot, strict)
    reports = SegmentReports(
        snapshot,
        unique_ids="duplicate_ids" not in get_failed_checks(acceptance_checks),
        shared_pass=True,
    )
    with publish(spark, output) as run:
        written_reports = run.write_reports(
            {
                **{
                    name: partial(spec.sorted, reports)
                    for name, spec in _SEGMENT_REPORTS.items()
                },
                "distributions": reports.distributions().orderBy(
                    "field", F.desc("row_count"), "value"
                ),
                "acceptance": acceptance_checks,
            }
        )

    coverage = union_with_tag(
        {
            name: spec.coverage(written_reports[name])
            for name, spec in _SEGMENT_REPORTS.items()
        },
        "report",
    )
    report_names_df = create_literal_df(
        spark, [(name,) for name in _SEGMENT_REPORTS], "report string"
    )
    return (
        coverage.unionByName(report_names_df, allowMissingColumns=True)
        .groupBy("report")
        .agg(total("rows"), total("users"), F.max("rate"))
        .toDF("report", "row_count", "users_total", "top_churn_rate")
    )


def report_topic(
    snapshot: DataFrame, output: str, topic: Topic, strict: bool = False
) -> DataFrame:
    """Publish overall metrics and a topic's segment and crosstab reports, reconciling counts and verifying each write.

    Returns the segment report. Failed checks are recorded, and raise only in strict mode.
    """
    spark = snapshot.sparkSession
    acceptance_checks, overall_metrics, segments, crosstab = run_concurrently(
        spark,
        [
            lambda: _run_acceptance_checks(snapshot, strict),
            lambda: checkpoint(SegmentReports(snapshot).overall()),
            lambda: topics.build_segment_report(snapshot, topic.dimension),
            lambda: topics.build_crosstab_reports(snapshot, [topic.cross]),
        ],
    )
    source_row_count = (
        acceptance_checks.filter("check_name = 'row_count'").first().observed
    )
    missing_row_count = source_row_count - total("users")
    reconciliation = checkpoint(
        run_checks(segments, [Check("rows_outside_segments", missing_row_count)]).union(
            run_checks(crosstab, [Check("rows_outside_cross", missing_row_count)])
        )
    )
    failures = get_failed_checks(reconciliation)
    if strict and failures:
        raise ChecksFailed("the topic report", failures)

    reports = {
        "overall_metrics": overall_metrics,
        "segment_report": segments.withColumn(
            "reconciled", F.lit("rows_outside_segments" not in failures)
        ),
        "cross_report": crosstab,
        "checks": acceptance_checks.union(reconciliation),
    }
    with publish(spark, output) as run:
        run_concurrently(
            spark,
            [
                partial(_write_verified, run, name, report)
                for name, report in reports.items()
            ],
        )
    return reports["segment_report"]


def _write_verified(run: Run, name: str, report: DataFrame) -> None:
    run.write_csv(name, report)
    run.verify_csv(name, report.columns, report.count())


def report_charts(customers: DataFrame, output: str) -> DataFrame:
    """Publish the datasets for the four charts, and return the data points of the three series."""
    series = charts.build_chart_series(customers)
    with publish(customers.sparkSession, output) as run:
        written_reports = run.write_reports(
            {"order_cashback": charts.bin_orders_and_cashback(customers), **series}
        )
    points = union_with_tag({name: written_reports[name] for name in series}, "chart")
    return points.select("chart", "label", "tenure", "complain", "row_count", "percent")
