"""Standard churn reports by lifecycle stage, complaint status, category and payment mode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.functions.labels import map_labels
from churnforge.operators import sketches
from churnforge.operators.aggregation import (
    ROW_COUNT,
    Cube,
    Measure,
    pivot_measures,
    summarize,
    unpivot_measures,
)
from churnforge.operators.cleaning import replace_synonyms
from churnforge.operators.ordering import SORT_ORDER, descending, number_report_rows
from churnforge.operators.profiling import compute_relative_frequencies
from churnforge.operators.quantiles import MEDIAN, Histogram
from churnforge.operators.selection import filter_not_null
from churnforge.reports import measures as m

# Display labels for the complaint and churn codes and the sample size flag.
COMPLAINT_STATUS = {0: "无投诉", 1: "有投诉"}
CHURN_STATUS = {0: "未流失", 1: "已流失"}
SMALL_SAMPLE = "小样本"
NORMAL_SAMPLE = "正常样本"
MIN_SAMPLE_SIZE = 30

PROFILE_FIELDS = (
    "stage",
    "prefered_order_cat",
    "preferred_payment_mode",
    "preferred_login_device",
    "city_tier",
)

_DIMENSIONS = ("tenure", "complain", CHURN, *PROFILE_FIELDS)
_PURCHASE_MEASURES = (m.CHURN_RATE, m.AVG_ORDERS, m.AVG_COUPONS, m.AVG_CASHBACK)


def sample_flag(sufficient_label: str = NORMAL_SAMPLE) -> Column:
    """Return an expression that labels groups with fewer than `MIN_SAMPLE_SIZE` users as small samples."""
    return F.when(F.col("users") < MIN_SAMPLE_SIZE, SMALL_SAMPLE).otherwise(
        sufficient_label
    )


def _with_label(
    report: DataFrame, code_col: str, label_col: str, labels: dict[int, str]
) -> DataFrame:
    """Insert a display label column immediately after `code_col`."""
    index = report.columns.index(code_col) + 1
    return report.select(
        *report.columns[:index],
        map_labels(F.col(code_col), labels).alias(label_col),
        *report.columns[index:]
    )


class SegmentReports:
    """Segment reports for a customer table. Rows with a null dimension are excluded from that dimension's report.

    Set `unique_ids` to False if the table may contain duplicate IDs. Reports then use a distinct user count, which
    shuffles the IDs once per report. Set `shared_pass` when building several reports: if IDs are unique, they are
    rolled up from a cube computed in a single pass over the table.
    """

    def __init__(
        self, customers: DataFrame, unique_ids: bool = True, shared_pass: bool = False
    ) -> None:
        self._customers = domain.with_stage(customers)
        self._users = m.USERS if unique_ids else m.DISTINCT_USERS
        self._cube = None
        if shared_pass and unique_ids:
            self._cube = Cube.of(
                self._customers,
                _DIMENSIONS,
                [m.USERS, m.CHURN_RATE, *m.BEHAVIOR_MEASURES],
            ).computed()

    def _by(self, dimensions: Sequence[str], *measures: Measure) -> DataFrame:
        if self._cube:
            return self._cube.summarize(dimensions, [self._users, *measures])
        return summarize(self._customers, dimensions, [self._users, *measures])

    def overall(self) -> DataFrame:
        """Return the ten headline metrics as `metric, sort_order, value`."""
        measures = [
            self._users,
            m.CHURNED,
            m.CHURN_RATE,
            m.AVG_ORDERS,
            m.MEDIAN_ORDERS,
            *m.BEHAVIOR_MEASURES[1:],
        ]
        position = F.array_position(
            F.lit([measure.name for measure in measures]), F.col("metric")
        )
        if self._cube:
            rollup = self._cube.summarize(
                [], [measure for measure in measures if measure != m.MEDIAN_ORDERS]
            )
            median = (
                Histogram.of_groups(self._customers, m.MEDIAN_ORDERS.column)
                .summary(MEDIAN)
                .select("median")
            )
            metrics = unpivot_measures(
                rollup.withColumn(m.MEDIAN_ORDERS.name, median.scalar())
            )
        else:
            metrics = unpivot_measures(summarize(self._customers, [], measures))
        return metrics.select("metric", position.alias(SORT_ORDER), "value")

    def by_lifecycle(self, dimension: str = "stage") -> DataFrame:
        """Summarize churn by stage or another tenure grouping column, such as a cleaned sheet's `tenure_band`."""
        return self._by(
            [dimension],
            m.CHURNED,
            m.CHURN_RATE,
            m.AVG_ORDERS,
            m.AVG_CASHBACK,
            m.AVG_DAYS_SINCE_ORDER,
        )

    def by_complaint(self) -> DataFrame:
        report = self._by(
            ["complain"], m.CHURNED, m.CHURN_RATE, m.AVG_SATISFACTION, m.AVG_ORDERS
        )
        return _with_label(report, "complain", "complaint_status", COMPLAINT_STATUS)

    def by_category(self) -> DataFrame:
        """Rank categories by descending churn rate. The `user_share` denominator includes rows with a null category."""
        report = self._by(
            ["prefered_order_cat"], *_PURCHASE_MEASURES
        ).withColumnRenamed("prefered_order_cat", "category")
        share = F.col("users") / self._by([], ROW_COUNT).select(ROW_COUNT.name).scalar()
        order = [descending("churn_rate"), descending("users"), "category"]
        return number_report_rows(report.withColumn("user_share", share), order)

    def by_payment(self) -> DataFrame:
        """Summarize churn by payment mode, ranked by descending user count."""
        report = self._by(["preferred_payment_mode"], *_PURCHASE_MEASURES)
        report = report.withColumnRenamed("preferred_payment_mode", "payment_mode")
        return number_report_rows(report, [descending("users"), "payment_mode"])

    def behavior_by_churn(self) -> DataFrame:
        return _with_label(
            self._by([CHURN], *m.BEHAVIOR_MEASURES), CHURN, "churn_status", CHURN_STATUS
        )

    def lifecycle_by_complaint(self, dimension: str = "stage") -> DataFrame:
        report = self._by(
            [dimension, "complain"], m.CHURNED, m.CHURN_RATE, m.AVG_ORDERS
        )
        flagged = report.withColumn("sample_flag", sample_flag())
        return _with_label(flagged, "complain", "complaint_status", COMPLAINT_STATUS)

    def tenure_pivot(self) -> DataFrame:
        """Return the user count and churn rate for each month of tenure, pivoted by complaint status."""
        summary = self._by(["tenure", "complain"], m.CHURN_RATE).withColumnRenamed(
            "churn_rate", "rate"
        )
        return pivot_measures(
            summary,
            "tenure",
            "complain",
            {0: "no_complaint", 1: "complaint"},
            {"users": 0, "rate": None},
        )

    def distributions(self) -> DataFrame:
        """Return the table's `profile_distribution`, using the cube if available."""
        if not self._cube:
            return profile_distribution(self._customers)
        counts = self._cube.summarize(PROFILE_FIELDS, [ROW_COUNT], keep_null_keys=True)
        return compute_relative_frequencies(
            counts, PROFILE_FIELDS, ROW_COUNT.name
        ).withColumnRenamed("column_name", "field")


def profile_distribution(
    customers: DataFrame, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Compute the frequency distribution of each field, including nulls."""
    return compute_relative_frequencies(
        domain.with_stage(customers), fields
    ).withColumnRenamed("column_name", "field")


def approximate_category_users(updates: DataFrame) -> DataFrame:
    """Estimate distinct customers and churned customers per category, for a feed with many rows per customer."""
    normalized = replace_synonyms(
        filter_not_null(updates, ["prefered_order_cat"]), domain.SYNONYMS
    )
    aggregates = {
        "row_count": sketches.exact_count(),
        "approx_users": sketches.distinct_count(CUSTOMER_ID),
        "approx_churned_users": sketches.distinct_count(CUSTOMER_ID, where="churn = 1"),
    }
    return sketches.aggregate_two_phase(
        normalized.withColumnRenamed("prefered_order_cat", "category"),
        ["category"],
        aggregates,
    )
