"""Pieces of DuckDB SQL that several of the `_sql` modules use.

The SQL is there to test the queries, so it shares only column lists with them and spells out every rule.
"""

from collections.abc import Iterable

from churnforge.domain import IMPUTE_COLUMNS
from churnforge.schema import CUSTOMERS, DOUBLE, TABLE_SCHEMAS

CUSTOMER_COLUMNS = ", ".join(CUSTOMERS.names)


def render_per_column(
    template: str, names: Iterable[str], separator: str = ", "
) -> str:
    """The template once per name, with `{name}` and its position `{ordinal}` filled in."""
    return separator.join(
        template.format(name=name, ordinal=ordinal)
        for ordinal, name in enumerate(names)
    )


def union(template: str, names: Iterable[str]) -> str:
    return render_per_column(template, names, "\nUNION ALL ")


def nan_to_null_sql(table: str) -> str:
    doubles = [field.name for field in TABLE_SCHEMAS[table] if field.dataType == DOUBLE]
    replaced = render_per_column("if(isnan({name}), NULL, {name}) AS {name}", doubles)
    return f"(SELECT * REPLACE ({replaced}) FROM {table})"


def fill_with_median_sql(rows: str, source: str) -> str:
    """The rows with their gaps filled by the medians of `source`."""
    fills = render_per_column(
        f"coalesce({{name}}, (SELECT median({{name}}) FROM {source})) AS {{name}}",
        IMPUTE_COLUMNS,
    )
    return f"(SELECT * REPLACE ({fills}) FROM {rows})"


STAGE_EXPR = """CASE WHEN tenure = 0 THEN '新用户'
    WHEN tenure > 0 AND tenure <= 6 THEN '0-6个月'
    WHEN tenure > 6 AND tenure <= 12 THEN '7-12个月'
    WHEN tenure > 12 AND tenure <= 24 THEN '13-24个月'
    WHEN tenure IS NOT NULL THEN '24个月以上' END"""
STAGE_LIST = "['新用户', '0-6个月', '7-12个月', '13-24个月', '24个月以上']"

NORMALIZED_PAYMENT_EXPR = """CASE preferred_payment_mode WHEN 'COD' THEN 'Cash on Delivery'
    WHEN 'CC' THEN 'Credit Card' ELSE preferred_payment_mode END AS preferred_payment_mode"""
NORMALIZED_CATEGORY_EXPRS = f"""
    if(preferred_login_device = 'Phone', 'Mobile Phone', preferred_login_device) AS preferred_login_device,
    if(prefered_order_cat = 'Mobile', 'Mobile Phone', prefered_order_cat) AS prefered_order_cat,
    {NORMALIZED_PAYMENT_EXPR}"""
IS_MOBILE_LOGIN_EXPR = (
    "if(preferred_login_device = 'Mobile Phone', 1, 0)::BIGINT AS is_mobile_login"
)

RAW = nan_to_null_sql("raw_customers")
UPDATES = nan_to_null_sql("customer_updates")
LISTINGS = nan_to_null_sql("product_listings")
SNAPSHOT = nan_to_null_sql("customer_snapshot")
SNAPSHOT_WITH_STAGE = f"(SELECT *, {STAGE_EXPR} AS stage FROM {SNAPSHOT})"

IS_BLANK_QUESTION_EXPR = (
    r"coalesce(regexp_full_match(question, '[\t-\r\x{85}\pZ]*'), true)"
)
INTENT_EXPR = f"""CASE WHEN {IS_BLANK_QUESTION_EXPR} THEN 'rejected'
    WHEN regexp_matches(replace(question, ' ', ''), '多少用户|用户数|总用户') THEN 'users'
    WHEN regexp_matches(replace(question, ' ', ''), '流失率|流失比例') THEN 'churn'
    WHEN regexp_matches(replace(question, ' ', ''), '品类|类别|最受欢迎') THEN 'category'
    WHEN regexp_matches(replace(question, ' ', ''), '新用户|任期|生命周期|高风险') THEN 'lifecycle'
    WHEN regexp_matches(replace(question, ' ', ''), '订单|下单') THEN 'orders'
    ELSE 'fallback' END"""
