"""Datasets for the four churn charts. Each stays small enough to plot regardless of input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.domain import CHURN
from churnforge.functions.labels import floor_to_multiple
from churnforge.functions.values import percentage
from churnforge.operators.aggregation import ROW_COUNT, Cube, Measure, summarize
from churnforge.operators.cleaning import fill_nulls, fill_with_mean
from churnforge.reports import measures as m

# The chart label states explicitly that new customers have a tenure of 0 months.
NEW_CUSTOMER_LABEL = "新用户(0月)"

CASHBACK_BIN_WIDTH = 10


def prepare_chart_data(customers: DataFrame) -> DataFrame:
    """Impute missing tenure with 0 and missing app hours with the mean, then add the lifecycle `stage`."""
    imputed = fill_nulls(
        fill_with_mean(customers, ["hour_spend_on_app"]), {"tenure": 0.0}
    )
    return imputed.withColumn("stage", domain.lifecycle_stage(NEW_CUSTOMER_LABEL))


def build_chart_series(customers: DataFrame) -> dict[str, DataFrame]:
    """Build the bar, line and donut chart series in one pass, with `row_count` and `percent` for each point."""
    dimensions = ["stage", "tenure", "complain", "prefered_order_cat"]
    cube = Cube.of(prepare_chart_data(customers), dimensions, [m.CHURN_RATE]).computed()

    def summarize_churn(*by: str) -> DataFrame:
        return cube.summarize(by, [ROW_COUNT, m.CHURN_RATE]).selectExpr(
            *by, "row_count", "churn_rate * 100 AS percent"
        )

    categories = cube.summarize(["prefered_order_cat"], [ROW_COUNT]).toDF(
        "label", "row_count"
    )
    share = percentage(F.col("row_count"), categories.agg(F.sum("row_count")).scalar())
    return {
        "stage_churn": summarize_churn("stage").withColumnRenamed("stage", "label"),
        "tenure_churn": summarize_churn("tenure", "complain"),
        "category_share": categories.withColumn("percent", share),
    }


def bin_orders_and_cashback(
    customers: DataFrame, cell_width: float | None = CASHBACK_BIN_WIDTH
) -> DataFrame:
    """Aggregate scatter plot points by order count, cashback bin and churn label.

    Without a `cell_width`, only identical points are grouped together.
    """
    cashback = F.col("cashback_amount")
    binned = customers.withColumn(
        "cashback_from",
        floor_to_multiple(cashback, cell_width) if cell_width else cashback,
    )
    return summarize(
        binned,
        ["order_count", "cashback_from", CHURN],
        [Measure("points", "*", "rows"), m.AVG_CASHBACK],
    )
