"""Dashboard datasets derived from three segment reports. Serving is handled elsewhere."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.functions.labels import first_match
from churnforge.functions.text import format_with_spec, format_template
from churnforge.functions.values import total
from churnforge.operators.joins import join_lookup
from churnforge.operators.ordering import SORT_ORDER
from churnforge.operators.reshape import union_with_tag
from churnforge.reports.segments import SegmentReports
from churnforge.runtime.scratch import checkpoint

# UI strings: the "all categories" filter option, each KPI card's label, value and note, the churn risk
# insight, the category table headers, and the table's download file names.
ALL_CATEGORIES = "全部"
CARDS = (
    ("总用户数", "{users:,}", "人"),
    ("流失用户", "{churned:,}", "人"),
    ("总体流失率", "{churn_rate:.1%}", "用户占比"),
    ("平均订单数", "{avg_orders:.2f}", "单/人"),
)
INSIGHT_TEMPLATE = "{riskiest.stage}的流失率最高，为{riskiest.churn_rate:.1%}。这是一项描述性观察，不能直接解释流失原因。"
CATEGORY_HEADERS = {
    "category": "偏好品类",
    "users": "用户数",
    "churn_rate": "流失率",
    "avg_orders": "平均订单数",
}
DOWNLOAD_ALL = "全品类用户数据.csv"
DOWNLOAD_ONE = "{selection}_品类筛选数据.csv"

_HEADLINE_METRICS = ("users", "churned", "churn_rate", "avg_orders", "median_orders")
_KEEP_NULLS_JSON_OPTIONS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class DashboardReports:
    """The three source reports for all dashboard and assistant metrics."""

    overall_metrics: DataFrame
    churn_by_category: DataFrame
    churn_by_lifecycle: DataFrame

    @classmethod
    def of(cls, snapshot: DataFrame) -> "DashboardReports":
        reports = SegmentReports(snapshot)
        return cls(
            reports.overall(),
            reports.by_category(),
            reports.by_lifecycle().orderBy(domain.stage_sort_key()),
        )

    def figures(self) -> DataFrame:
        """Return one row with the headline metrics, the `largest` category and the `riskiest` stage.

        Ties are broken by each report's sort order. Unavailable metrics are null.
        """
        combined = union_with_tag(vars(self), "report")
        return combined.agg(
            *_headline_metric_exprs(),
            _top_segment_expr("category", "users", F.col(SORT_ORDER)).alias("largest"),
            _top_segment_expr("stage", "churn_rate", domain.stage_sort_key()).alias(
                "riskiest"
            ),
        )


def _headline_metric_exprs() -> list[Column]:
    """Return aggregate expressions that pivot the overall report's rows into columns."""
    return [
        F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name)
        for name in _HEADLINE_METRICS
    ]


def _top_segment_expr(segment: str, measure: str, tiebreaker: Column) -> Column:
    """Return an aggregate expression for the (segment, measure) struct with the highest measure."""
    eligible = F.isnotnull(segment) & F.isnotnull(measure)
    return F.max_by(
        F.struct(segment, measure), F.when(eligible, F.struct(measure, -tiebreaker))
    )


def metrics_response(overall_metrics: DataFrame) -> DataFrame:
    """Return one row with the four `CARDS` metrics and the JSON `response` for the metrics endpoint."""
    cards = [
        F.struct(
            F.lit(label).alias("label"),
            format_template(value).alias("value"),
            F.lit(note).alias("note"),
        )
        for label, value, note in CARDS
    ]
    body = F.struct(F.lit(True).alias("ok"), F.array(*cards).alias("metrics"))
    response_df = overall_metrics.agg(*_headline_metric_exprs()).withColumn(
        "response", F.to_json(body, _KEEP_NULLS_JSON_OPTIONS)
    )
    counts = (F.col(name).cast("bigint") for name in ("users", "churned"))
    return response_df.select(*counts, "churn_rate", "avg_orders", "response")


def build_dashboard_elements(reports: DashboardReports) -> DataFrame:
    """Return the KPI cards, filter options and churn risk insight as `section, sort_order, label, value, note`."""

    def build_element(
        section: str,
        position: int,
        label: Column | str,
        value: Column | None = None,
        note: str | None = None,
    ):
        fields = {
            "section": section,
            SORT_ORDER: position,
            "label": label,
            "value": value,
            "note": note,
        }
        return F.struct(
            *(F.lit(field_value).alias(name) for name, field_value in fields.items())
        )

    fixed_elements = [
        *(
            build_element("card", position, label, format_template(value), note)
            for position, (label, value, note) in enumerate(CARDS, 1)
        ),
        build_element("option", 1, ALL_CATEGORIES),
        build_element(
            "insight", 1, F.col("riskiest.stage"), format_template(INSIGHT_TEMPLATE)
        ),
    ]
    options = reports.churn_by_category.selectExpr(
        "'option' AS section", "sort_order + 1 AS sort_order", "category AS label"
    )
    elements = (
        reports.figures()
        .select(F.inline(F.array(*fixed_elements)))
        .filter("label IS NOT NULL")
    )
    return elements.unionByName(options, allowMissingColumns=True)


def category_table(by_category: DataFrame) -> DataFrame:
    """Format the category report for display, with churn rate and average orders as strings."""
    return by_category.select(
        "category",
        "users",
        format_with_spec(F.col("churn_rate"), ".1%").alias("churn_rate"),
        format_with_spec(F.col("avg_orders"), ".2f").alias("avg_orders"),
        SORT_ORDER,
    )


def build_category_selections(by_category: DataFrame) -> DataFrame:
    """Return the formatted rows for each `selection`: all rows for `ALL_CATEGORIES`, and one for each category."""
    table = checkpoint(category_table(by_category))
    per_category = table.filter(F.col("category") != ALL_CATEGORIES).withColumns(
        {"selection": F.col("category"), SORT_ORDER: F.lit(1)}
    )
    return table.withColumn("selection", F.lit(ALL_CATEGORIES)).unionByName(
        per_category
    )


def download_file_name() -> Column:
    """Return an expression for the download `file_name` of each `selection`."""
    return (
        F.when(F.col("selection") == ALL_CATEGORIES, DOWNLOAD_ALL)
        .otherwise(format_template(DOWNLOAD_ONE))
        .alias("file_name")
    )


def _resolve_choices(requests: DataFrame, selections: DataFrame) -> DataFrame:
    """Deduplicate requests and resolve each `choice` to a `filter_mode` and the `selection` to display."""
    choices = requests.select(
        "request_id", F.coalesce("category", F.lit(ALL_CATEGORIES)).alias("choice")
    ).distinct()
    valid_choices = selections.filter(F.col("selection") != ALL_CATEGORIES).selectExpr(
        "selection AS choice", "selection"
    )
    mode = first_match(
        [
            (F.col("choice") == ALL_CATEGORIES, "all"),
            (F.isnotnull("selection"), "match"),
        ],
        "unknown",
    )
    resolved_cols = {
        "filter_mode": mode,
        "selection": F.coalesce("selection", F.lit(ALL_CATEGORIES)),
    }
    return join_lookup(choices, valid_choices, ["choice"], "left").withColumns(
        resolved_cols
    )


def get_requested_category_rows(
    requests: DataFrame, by_category: DataFrame, unknown_shows_all: bool = True
) -> DataFrame:
    """Return the category table rows for each request.

    An unknown category returns all rows, or none if `unknown_shows_all` is False.
    """
    selections = build_category_selections(by_category)
    resolved = _resolve_choices(requests, selections)
    if not unknown_shows_all:
        resolved = resolved.filter("filter_mode <> 'unknown'")
    joined = join_lookup(resolved, selections, ["selection"])
    return joined.select(
        "request_id",
        "category",
        "filter_mode",
        SORT_ORDER,
        "users",
        "churn_rate",
        "avg_orders",
    )


def build_category_responses(requests: DataFrame, by_category: DataFrame) -> DataFrame:
    """Build a JSON `response` for each request. Rows are serialized once per selection rather than per request."""
    selections = build_category_selections(by_category)
    record = F.struct(
        *(F.col(name).alias(header) for name, header in CATEGORY_HEADERS.items())
    )
    records = F.array_sort(
        F.collect_list(F.struct(SORT_ORDER, record.alias("record")))
    )["record"]
    payloads = selections.groupBy("selection").agg(
        F.count("*").alias("row_count"),
        total("users").alias("users_total"),
        F.to_json(records, _KEEP_NULLS_JSON_OPTIONS).alias("rows"),
    )
    joined = join_lookup(
        _resolve_choices(requests, selections), payloads, ["selection"], "left"
    )

    category = F.col("choice").alias("category")
    json_prefix = F.rtrim(
        F.to_json(F.struct(F.lit(True).alias("ok"), category)), F.lit("}")
    )
    response = F.concat(json_prefix, F.lit(',"rows":'), "rows", F.lit("}")).alias(
        "response"
    )
    with_defaults = joined.fillna({"row_count": 0, "users_total": 0, "rows": "[]"})
    return with_defaults.select(
        "request_id", category, "row_count", "users_total", response
    )
