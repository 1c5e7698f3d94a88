"""Churn reports by topic: single-dimension breakdowns and two-dimension crosstabs."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from churnforge import domain
from churnforge.functions.labels import first_match
from churnforge.operators.aggregation import summarize, summarize_grouping_sets
from churnforge.operators.ordering import descending, number_report_rows, get_top_n_rows
from churnforge.operators.selection import get_columns_by_type
from churnforge.reports import measures as m
from churnforge.reports.segments import sample_flag

# Allowed dimensions for each topic and for crosstabs.
TOPICS = {
    "A": ("stage",),
    "B": ("complain", "satisfaction_score"),
    "C": ("prefered_order_cat",),
    "D": ("preferred_payment_mode",),
    "E": ("city_tier", "preferred_login_device"),
}
CROSS_DIMENSIONS = (
    "stage",
    "complain",
    "prefered_order_cat",
    "city_tier",
    "preferred_login_device",
)
TOPIC_DIMENSIONS = tuple(name for names in TOPICS.values() for name in names)

# Label for crosstab cells that meet the minimum sample size.
SUFFICIENT_SAMPLE_LABEL = "可观察"

_SEGMENT_MEASURES = (
    m.USERS,
    m.CHURNED,
    m.CHURN_RATE,
    m.AVG_ORDERS,
    m.AVG_SATISFACTION,
    m.AVG_DAYS_SINCE_ORDER,
)
_CROSS_MEASURES = (m.USERS, m.CHURNED, m.CHURN_RATE, m.AVG_SATISFACTION)


@dataclass(frozen=True)
class Topic:
    """The grouping dimensions of a topic report."""

    dimension: str
    cross: tuple[str, str]

    @classmethod
    def choose(
        cls,
        topic: str = "A",
        dimension: str | None = None,
        cross: Sequence[str] = CROSS_DIMENSIONS[:2],
    ) -> "Topic":
        """Build a validated `Topic`. `topic` is case-insensitive, and `dimension` defaults to its first dimension."""
        allowed = TOPICS.get(topic.strip().upper())
        if allowed is None:
            raise ValueError(
                f"the topic must be one of {', '.join(TOPICS)}, not {topic!r}"
            )
        if dimension not in (None, *allowed):
            raise ValueError(
                f"topic {topic.strip()} is reported by {' or '.join(allowed)}, not by {dimension}"
            )
        if len(cross) != 2 or len(set(cross) & set(CROSS_DIMENSIONS)) != 2:
            raise ValueError(
                f"a cross report takes two different dimensions of {', '.join(CROSS_DIMENSIONS)}"
            )
        return cls(dimension or allowed[0], tuple(cross))


def build_segment_report(customers: DataFrame, dimension: str) -> DataFrame:
    """Summarize churn and behavior by one dimension, numbering rows in that dimension's natural order."""
    report = summarize(domain.with_stage(customers), [dimension], _SEGMENT_MEASURES)
    return number_report_rows(
        report, [domain.stage_sort_key() if dimension == "stage" else dimension]
    )


def build_stacked_segment_report(
    customers: DataFrame, dimensions: Sequence[str] = TOPIC_DIMENSIONS
) -> DataFrame:
    """Compute the `build_segment_report` measures for every `dimension` and `segment` in a single pass."""
    report = summarize_grouping_sets(
        domain.with_stage(customers), [[name] for name in dimensions], _SEGMENT_MEASURES
    )
    measure_names = [measure.name for measure in _SEGMENT_MEASURES]
    return report.selectExpr(
        "dimensions[0] AS dimension", "segments[0] AS segment", *measure_names
    )


def build_crosstab_reports(
    customers: DataFrame, pairs: Sequence[Sequence[str]] | None = None
) -> DataFrame:
    """Build a crosstab for each dimension pair (default: all allowed pairs), ranking cells by descending churn rate."""
    pairs = list(combinations(CROSS_DIMENSIONS, 2)) if pairs is None else pairs
    cells = summarize_grouping_sets(
        domain.with_stage(customers), pairs, _CROSS_MEASURES
    ).selectExpr(
        "dimensions[0] AS dimension_1",
        "dimensions[1] AS dimension_2",
        "segments[0] AS segment_1",
        "segments[1] AS segment_2",
        *(measure.name for measure in _CROSS_MEASURES),
    )
    return number_report_rows(
        cells.withColumn("sample_flag", sample_flag(SUFFICIENT_SAMPLE_LABEL)),
        [descending("churn_rate"), "segment_1", "segment_2"],
        within=["dimension_1", "dimension_2"],
    )


def find_highest_churn_segments(
    customers: DataFrame, dimensions: Sequence[str] = TOPIC_DIMENSIONS
) -> DataFrame:
    """Return the segment with the highest churn rate in each dimension, with its `lift` over the overall rate.

    Ties are broken by the dimension's natural order.
    """
    dimension = F.col("dimension")
    natural_order = first_match(
        [
            (dimension == "stage", domain.stage_sort_key("segment")),
            (
                dimension.isin(get_columns_by_type(customers, IntegralType)),
                F.col("segment").try_cast("bigint"),
            ),
        ]
    )
    segments = build_stacked_segment_report(customers, dimensions).select(
        "dimension", "segment", "users", "churn_rate"
    )
    return (
        get_top_n_rows(
            segments,
            [descending("churn_rate"), natural_order, "segment"],
            1,
            within=["dimension"],
        )
        .select(
            *segments.columns,
            customers.agg(F.avg(domain.CHURN)).scalar().alias("overall_rate"),
        )
        .withColumn("lift", F.try_divide("churn_rate", "overall_rate"))
    )
