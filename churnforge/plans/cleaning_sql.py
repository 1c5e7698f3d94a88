"""DuckDB SQL equivalents of the `plans.cleaning` queries."""

from churnforge.domain import BUSINESS_RULES, IMPUTE_COLUMNS, OUTLIER_COLUMNS
from churnforge.plans.quality_sql import quality_report_sql
from churnforge.plans.shared_sql import (
    CUSTOMER_COLUMNS,
    IS_MOBILE_LOGIN_EXPR,
    RAW,
    SNAPSHOT,
    STAGE_EXPR,
    NORMALIZED_PAYMENT_EXPR,
    NORMALIZED_CATEGORY_EXPRS,
    UPDATES,
    render_per_column,
    fill_with_median_sql,
    union,
)
from churnforge.schema import CUSTOMERS

_WITH_FILLED = f"WITH raw AS {RAW}, filled AS {fill_with_median_sql('raw', 'raw')}"

_WITH_CLEANED = f"""
WITH raw AS {RAW}, distinct_rows AS (SELECT DISTINCT * FROM raw), cleaned AS (
    SELECT *, CASE WHEN tenure <= 0 THEN NULL WHEN tenure <= 10 THEN '0-10月' WHEN tenure <= 20 THEN '10-20月'
        WHEN tenure <= 30 THEN '20-30月' WHEN tenure <= 60 THEN '30-60月' WHEN tenure <= 100 THEN '60月以上'
        END AS tenure_band, {IS_MOBILE_LOGIN_EXPR}
    FROM (SELECT * REPLACE ({NORMALIZED_CATEGORY_EXPRS}) FROM {fill_with_median_sql("distinct_rows", "distinct_rows")})
)"""

QUICK_CLEAN_JOB = f"""{_WITH_FILLED}
SELECT * REPLACE (
    if(preferred_login_device IN ('Phone', 'Mobile'), 'Mobile Phone', preferred_login_device)
        AS preferred_login_device,
    {NORMALIZED_PAYMENT_EXPR}
) FROM filled
"""

AUDITED_CLEAN_JOB = f"{_WITH_CLEANED} SELECT * FROM cleaned"

_FILL_STEP = """SELECT {ordinal} + 2, 'fill_median', '{name}', 'fill gaps with the column''s median',
    count(*), count(*), count(*) - count({name})
FROM distinct_rows"""
CLEANING_LOG = f"""{_WITH_CLEANED}
SELECT 1::BIGINT AS step_number, 'drop_duplicates' AS action, NULL AS column_name,
    'keep one of the rows that are equal in every column' AS rule, (SELECT count(*) FROM raw) AS rows_before,
    count(*) AS rows_after, (SELECT count(*) FROM raw) - count(*) AS rows_affected
FROM distinct_rows
UNION ALL {union(_FILL_STEP, IMPUTE_COLUMNS)}
UNION ALL SELECT 9, 'standardize', 'preferred_login_device', 'Phone becomes Mobile Phone',
    count(*), count(*), count(*) FILTER (preferred_login_device = 'Phone') FROM distinct_rows
UNION ALL SELECT 10, 'standardize', 'preferred_payment_mode',
    'COD becomes Cash on Delivery; CC becomes Credit Card',
    count(*), count(*), count(*) FILTER (preferred_payment_mode IN ('COD', 'CC')) FROM distinct_rows
UNION ALL SELECT 11, 'standardize', 'prefered_order_cat', 'Mobile becomes Mobile Phone',
    count(*), count(*), count(*) FILTER (prefered_order_cat = 'Mobile') FROM distinct_rows
UNION ALL SELECT 12, 'cast_labels', NULL, 'store churn and complain as integers',
    count(*), count(*), 0 FROM distinct_rows
"""

QUALITY_BEFORE_AFTER = f"""{_WITH_CLEANED}
SELECT column_name, a.ordinal, b.null_count AS nulls_before, b.distinct_count AS distinct_before,
    a.null_count AS nulls_after, a.distinct_count AS distinct_after, a.null_pct AS null_pct_after
FROM ({quality_report_sql("cleaned", [*CUSTOMERS.names, "tenure_band", "is_mobile_login"])}) a
LEFT JOIN ({quality_report_sql("raw", CUSTOMERS.names)}) b USING (column_name)
"""

_LEFTOVERS = f"""SELECT '{{name}}' AS phase, {render_per_column("count(*) - count({name})", IMPUTE_COLUMNS, " + ")} AS gaps,
    count(*) FILTER (preferred_login_device = 'Phone') AS device_synonyms,
    count(*) FILTER (preferred_payment_mode IN ('COD', 'CC')) AS payment_synonyms,
    count(*) FILTER (prefered_order_cat = 'Mobile') AS category_synonyms,
    if('{{name}}' = 'raw', 2, 0)::BIGINT AS derived_columns
FROM {{name}}"""
POST_CLEAN_CHECKS = f"""{_WITH_CLEANED}, leftovers AS ({union(_LEFTOVERS, ["raw", "cleaned"])})
SELECT *, violations = 0 AS passed
FROM (UNPIVOT leftovers ON * EXCLUDE (phase) INTO NAME check_name VALUE violations)
"""


def _outlier_fences_sql(rows: str) -> str:
    unpivot_sql = union(
        f"SELECT customer_id, '{{name}}' AS column_name, {{name}} AS value FROM {rows}",
        OUTLIER_COLUMNS,
    )
    return f"""(
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence,
        CASE WHEN lower_fence - value > 1e-9 THEN 'low' WHEN value - upper_fence > 1e-9 THEN 'high' END AS side
    FROM (
        SELECT *, quantile_cont(value, 0.25) OVER whole AS q1, quantile_cont(value, 0.75) OVER whole AS q3
        FROM ({unpivot_sql}) WINDOW whole AS (PARTITION BY column_name)
    ))"""


IQR_OUTLIER_REPORT = f"""{_WITH_CLEANED}
SELECT column_name, q1, q3, iqr, lower_fence, upper_fence, count(side) AS outlier_count
FROM unnest({list(OUTLIER_COLUMNS)}) AS checked (column_name)
LEFT JOIN {_outlier_fences_sql("cleaned")} USING (column_name) GROUP BY ALL
"""

IQR_OUTLIER_ROWS = f"""{_WITH_FILLED}
SELECT customer_id, column_name, value, lower_fence, upper_fence, side
FROM {_outlier_fences_sql("filled")} WHERE side IS NOT NULL
"""

_JUDGED = """(
    SELECT *, tenure < 0 AS tenure_negative, hour_spend_on_app < 0 AS app_hours_negative,
        warehouse_to_home < 0 AS distance_negative, order_count <= 0 AS orders_not_positive,
        cashback_amount < 0 AS cashback_negative
    FROM cleaned
)"""
_VIOLATIONS = "SELECT '{name}' AS rule_name, count(*) FILTER ({name}) AS violations, count(*) AS rows_checked"
BUSINESS_RULE_REPORT = f"{_WITH_CLEANED}, judged AS {_JUDGED} {union(_VIOLATIONS + ' FROM judged', BUSINESS_RULES)}"

_BROKEN = render_per_column("CASE WHEN {name} THEN '{name}' END", BUSINESS_RULES)
RULE_REVIEW_QUEUE = f"""{_WITH_CLEANED}
SELECT customer_id, tenure, hour_spend_on_app, warehouse_to_home, order_count, cashback_amount,
    concat_ws(',', {_BROKEN}) AS broken_rules, list_count([{_BROKEN}]) AS rule_count
FROM {_JUDGED} WHERE rule_count > 0
"""

SNAPSHOT_UPSERT = f"""
WITH latest AS (
    SELECT * REPLACE ({NORMALIZED_CATEGORY_EXPRS}) FROM {UPDATES}
    WHERE customer_id IS NOT NULL AND exported_at IS NOT NULL AND complain IS NOT NULL AND churn IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, update_id DESC) = 1
)
SELECT {CUSTOMER_COLUMNS},
    if(customer_id IN (SELECT customer_id FROM customer_snapshot), 'updated', 'inserted') AS origin, update_id
FROM latest
UNION ALL SELECT *, 'kept', NULL FROM {SNAPSHOT} WHERE customer_id NOT IN (SELECT customer_id FROM latest)
"""

QUARANTINED_CUSTOMERS = f"""{_WITH_CLEANED}
SELECT {CUSTOMER_COLUMNS}, CASE WHEN customer_id IS NULL THEN 'missing_id'
    WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'repeated_id'
    WHEN (churn IN (0, 1)) IS NOT TRUE THEN 'bad_label' END AS reason
FROM cleaned QUALIFY reason IS NOT NULL
"""

QUARANTINED_UPDATES = """
SELECT DISTINCT update_id, customer_id, CASE WHEN customer_id IS NULL THEN 'missing_id'
    WHEN exported_at IS NULL THEN 'missing_export_time' WHEN (churn IN (0, 1)) IS NOT TRUE THEN 'bad_label'
    WHEN complain IS NULL THEN 'missing_complaint' END AS reason
FROM customer_updates WHERE reason IS NOT NULL
"""

CHURN_BY_TENURE_BAND = f"""{_WITH_CLEANED}
SELECT tenure_band, count(DISTINCT customer_id) AS users, coalesce(sum(churn), 0)::BIGINT AS churned,
    avg(churn) AS churn_rate, avg(order_count) AS avg_orders, avg(cashback_amount) AS avg_cashback,
    avg(day_since_last_order) AS avg_days_since_order
FROM cleaned WHERE tenure_band IS NOT NULL GROUP BY tenure_band
"""

TENURE_BAND_COMPLAINT_CROSS = f"""{_WITH_CLEANED}
SELECT tenure_band, complain, CASE complain WHEN 0 THEN '无投诉' WHEN 1 THEN '有投诉' END AS complaint_status,
    count(DISTINCT customer_id) AS users, coalesce(sum(churn), 0)::BIGINT AS churned, avg(churn) AS churn_rate,
    avg(order_count) AS avg_orders, if(users < 30, '小样本', '正常样本') AS sample_flag
FROM cleaned WHERE tenure_band IS NOT NULL AND complain IS NOT NULL GROUP BY tenure_band, complain
"""

_WITH_VERSIONS = f"""
WITH versions AS (
    SELECT customer_id, {STAGE_EXPR} AS stage, complain, churn, make_timestamp(epoch_us(exported_at)) AS moment
    FROM {UPDATES}
    WHERE customer_id IS NOT NULL AND exported_at IS NOT NULL AND complain IS NOT NULL AND churn IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id, exported_at ORDER BY update_id DESC) = 1
    UNION ALL SELECT customer_id, {STAGE_EXPR}, complain, churn, NULL FROM {SNAPSHOT}
)"""

CUSTOMER_HISTORY_JOB = f"""{_WITH_VERSIONS},
    marked AS (
        SELECT *, (stage, complain, churn)::VARCHAR AS state, state IS DISTINCT FROM lag(state) OVER along AS changed
        FROM versions WINDOW along AS (PARTITION BY customer_id ORDER BY moment NULLS FIRST)
    ),
    numbered AS (
        SELECT *, count_if(changed) OVER (PARTITION BY customer_id ORDER BY moment NULLS FIRST)::BIGINT AS period_number
        FROM marked
    ),
    periods AS (
        SELECT customer_id, period_number, stage, complain, churn,
            first(moment ORDER BY moment NULLS FIRST) AS valid_from, count(*) AS versions
        FROM numbered GROUP BY ALL
    )
SELECT * EXCLUDE (versions), lead(valid_from) OVER along AS valid_to, versions,
    coalesce(churn = 1 AND lag(churn) OVER along = 0, false) AS newly_churned
FROM periods WINDOW along AS (PARTITION BY customer_id ORDER BY period_number)
"""

DAILY_CHURN_TREND = f"""{_WITH_VERSIONS},
    timed AS (SELECT * REPLACE (coalesce(moment, TIMESTAMP '0001-01-01') AS moment) FROM versions),
    days AS (SELECT DISTINCT moment::DATE AS report_day FROM versions WHERE moment IS NOT NULL),
    standing AS (
        SELECT report_day, arg_max_null(stage, moment) AS stage, arg_max(churn, moment) AS churn,
            arg_max(churn, moment) FILTER (moment::DATE < report_day) AS churn_before
        FROM days JOIN timed ON moment::DATE <= report_day GROUP BY report_day, customer_id
    )
SELECT report_day, stage, count(*) AS users, sum(churn)::BIGINT AS churned, avg(churn) AS churn_rate,
    count(*) FILTER (churn = 1 AND churn_before = 0) AS newly_churned
FROM standing WHERE stage IS NOT NULL GROUP BY ALL
"""
