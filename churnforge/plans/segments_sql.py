"""DuckDB SQL equivalents of the `plans.segments` queries."""

from itertools import combinations

from churnforge.plans.shared_sql import (
    LISTINGS,
    RAW,
    SNAPSHOT,
    STAGE_EXPR,
    STAGE_LIST,
    SNAPSHOT_WITH_STAGE,
    union,
)
from churnforge.reports.segments import PROFILE_FIELDS
from churnforge.reports.topics import CROSS_DIMENSIONS, TOPIC_DIMENSIONS

_USERS = "count(DISTINCT customer_id) AS users"
_CHURN = f"{_USERS}, sum(churn)::BIGINT AS churned, avg(churn) AS churn_rate"
_ORDERS = "avg(order_count) AS avg_orders"
_BUYING = (
    f"{_ORDERS}, avg(coupon_used) AS avg_coupons, avg(cashback_amount) AS avg_cashback"
)
_APP_HOURS = "avg(hour_spend_on_app) AS avg_app_hours"
_SATISFACTION = "avg(satisfaction_score) AS avg_satisfaction"
_RECENCY = "avg(day_since_last_order) AS avg_days_since_order"
_COMPLAINT = "complain, CASE complain WHEN 0 THEN '无投诉' WHEN 1 THEN '有投诉' END AS complaint_status"

OVERALL_METRICS = f"""
SELECT unnest(['users', 'churned', 'churn_rate', 'avg_orders', 'median_orders', 'avg_coupons', 'avg_cashback',
        'avg_app_hours', 'avg_satisfaction', 'avg_days_since_order']) AS metric,
    unnest(range(1, 11)) AS sort_order,
    unnest([count(*), coalesce(sum(churn), 0), avg(churn), avg(order_count), median(order_count),
        avg(coupon_used), avg(cashback_amount), avg(hour_spend_on_app), avg(satisfaction_score),
        avg(day_since_last_order)]::DOUBLE[]) AS value
FROM {SNAPSHOT}
"""

CHURN_BY_LIFECYCLE = f"""
SELECT stage, {_CHURN}, {_ORDERS}, avg(cashback_amount) AS avg_cashback, {_RECENCY}
FROM {SNAPSHOT_WITH_STAGE} WHERE stage IS NOT NULL GROUP BY stage
"""

CHURN_BY_COMPLAINT = f"SELECT {_COMPLAINT}, {_CHURN}, {_SATISFACTION}, {_ORDERS} FROM {SNAPSHOT} GROUP BY complain"

CHURN_BY_CATEGORY = f"""
SELECT *, row_number() OVER (ORDER BY churn_rate DESC, users DESC, category) AS sort_order FROM (
    SELECT prefered_order_cat AS category, {_USERS}, avg(churn) AS churn_rate, {_BUYING},
        count(*) / (SELECT count(*) FROM customer_snapshot) AS user_share
    FROM {SNAPSHOT} WHERE prefered_order_cat IS NOT NULL GROUP BY prefered_order_cat
)
"""

CHURN_BY_PAYMENT = f"""
SELECT *, row_number() OVER (ORDER BY users DESC, payment_mode) AS sort_order FROM (
    SELECT preferred_payment_mode AS payment_mode, {_USERS}, avg(churn) AS churn_rate, {_BUYING}
    FROM {SNAPSHOT} WHERE preferred_payment_mode IS NOT NULL GROUP BY preferred_payment_mode
)
"""

BEHAVIOR_BY_CHURN = f"""
SELECT churn, CASE churn WHEN 0 THEN '未流失' WHEN 1 THEN '已流失' END AS churn_status,
    {_USERS}, {_BUYING}, {_APP_HOURS}, {_SATISFACTION}, {_RECENCY}
FROM {SNAPSHOT} GROUP BY churn
"""

LIFECYCLE_COMPLAINT_CROSS = f"""
SELECT stage, {_COMPLAINT}, {_CHURN}, {_ORDERS}, if(users < 30, '小样本', '正常样本') AS sample_flag
FROM {SNAPSHOT_WITH_STAGE} WHERE stage IS NOT NULL GROUP BY stage, complain
"""

TENURE_COMPLAINT_PIVOT = f"""
SELECT tenure,
    count(*) FILTER (complain = 0) AS users_no_complaint, count(*) FILTER (complain = 1) AS users_complaint,
    avg(churn) FILTER (complain = 0) AS rate_no_complaint, avg(churn) FILTER (complain = 1) AS rate_complaint
FROM {SNAPSHOT} WHERE tenure IS NOT NULL GROUP BY tenure
"""

_COVERAGE = "count(*), coalesce(sum(users), 0)::BIGINT"
SEGMENT_REPORTS_JOB = f"""
SELECT 'overall_metrics' AS report, 10::BIGINT AS row_count, count(*) AS users_total,
    avg(churn) AS top_churn_rate
FROM customer_snapshot
UNION ALL SELECT 'churn_by_lifecycle', {_COVERAGE}, max(churn_rate) FROM ({CHURN_BY_LIFECYCLE})
UNION ALL SELECT 'churn_by_complaint', {_COVERAGE}, max(churn_rate) FROM ({CHURN_BY_COMPLAINT})
UNION ALL SELECT 'churn_by_category', {_COVERAGE}, max(churn_rate) FROM ({CHURN_BY_CATEGORY})
UNION ALL SELECT 'churn_by_payment', {_COVERAGE}, max(churn_rate) FROM ({CHURN_BY_PAYMENT})
UNION ALL SELECT 'behavior_by_churn', {_COVERAGE}, NULL FROM ({BEHAVIOR_BY_CHURN})
UNION ALL SELECT 'lifecycle_complaint_cross', {_COVERAGE}, max(churn_rate) FROM ({LIFECYCLE_COMPLAINT_CROSS})
UNION ALL SELECT 'tenure_complaint_pivot', {_COVERAGE}, max(greatest(rate_no_complaint, rate_complaint))
FROM (SELECT *, users_no_complaint + users_complaint AS users FROM ({TENURE_COMPLAINT_PIVOT}))
"""

_SHARES = """SELECT '{name}' AS field, {name}::VARCHAR AS value, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM sheet) AS share
FROM sheet GROUP BY {name}"""
VALUE_DISTRIBUTION = f"WITH sheet AS (SELECT *, {STAGE_EXPR} AS stage FROM {RAW}) {union(_SHARES, PROFILE_FIELDS)}"

METRICS_FROM_SPEC = f"""
SELECT city_tier, preferred_login_device,
    unnest(['users', 'churned', 'churn_rate', 'avg_orders', 'avg_coupons', 'avg_cashback', 'avg_app_hours',
        'avg_days_since_order']) AS metric,
    unnest([count(DISTINCT customer_id), coalesce(sum(churn), 0), avg(churn), avg(order_count),
        avg(coupon_used), avg(cashback_amount), avg(hour_spend_on_app),
        avg(day_since_last_order)]::DOUBLE[]) AS value
FROM {RAW} WHERE city_tier IS NOT NULL AND preferred_login_device IS NOT NULL
GROUP BY city_tier, preferred_login_device
"""

TOPIC_REPORT_JOB = f"""
SELECT *, row_number() OVER (ORDER BY list_position({STAGE_LIST}, stage)) AS sort_order,
    sum(users) OVER () = (SELECT count(*) FROM customer_snapshot) AS reconciled
FROM (
    SELECT stage, {_CHURN}, {_ORDERS}, {_SATISFACTION}, {_RECENCY}
    FROM {SNAPSHOT_WITH_STAGE} WHERE stage IS NOT NULL GROUP BY stage
)
"""

_SEGMENTS = f"""SELECT '{{name}}' AS dimension, {{name}}::VARCHAR AS segment,
    {_CHURN}, {_ORDERS}, {_SATISFACTION}, {_RECENCY}
FROM staged WHERE {{name}} IS NOT NULL GROUP BY {{name}}"""
ALL_TOPIC_SEGMENTS = (
    f"WITH staged AS {SNAPSHOT_WITH_STAGE} {union(_SEGMENTS, TOPIC_DIMENSIONS)}"
)

_CROSS_CELLS = "\nUNION ALL ".join(
    f"""SELECT '{first}' AS dimension_1, '{second}' AS dimension_2,
        {first}::VARCHAR AS segment_1, {second}::VARCHAR AS segment_2, {_CHURN}, {_SATISFACTION}
    FROM staged WHERE {first} IS NOT NULL AND {second} IS NOT NULL GROUP BY {first}, {second}"""
    for first, second in combinations(CROSS_DIMENSIONS, 2)
)
ALL_CROSS_SEGMENTS = f"""
WITH staged AS {SNAPSHOT_WITH_STAGE}
SELECT *, if(users < 30, '小样本', '可观察') AS sample_flag,
    row_number() OVER (PARTITION BY dimension_1, dimension_2 ORDER BY churn_rate DESC, segment_1, segment_2)
        AS sort_order
FROM ({_CROSS_CELLS})
"""

RISKIEST_SEGMENTS = f"""
SELECT *, churn_rate / overall_rate AS lift FROM (
    SELECT dimension, segment, users, churn_rate, (SELECT avg(churn) FROM customer_snapshot) AS overall_rate
    FROM ({ALL_TOPIC_SEGMENTS})
    QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY churn_rate DESC,
        CASE WHEN dimension = 'stage' THEN list_position({STAGE_LIST}, segment)
            WHEN dimension IN ('complain', 'satisfaction_score', 'city_tier') THEN segment::BIGINT END,
        segment) = 1
)
"""

_CHART_ROWS = f"""(
    SELECT *, replace({STAGE_EXPR}, '新用户', '新用户(0月)') AS stage FROM (
        SELECT * REPLACE (
            coalesce(tenure, 0) AS tenure,
            coalesce(hour_spend_on_app, avg(hour_spend_on_app) OVER ()) AS hour_spend_on_app
        ) FROM {RAW}
    )
)"""

CHART_FILL_AND_STAGE = (
    f"SELECT customer_id, tenure, hour_spend_on_app, stage FROM {_CHART_ROWS}"
)

CHART_DATASETS_JOB = f"""
WITH charted AS {_CHART_ROWS}
SELECT 'stage_churn' AS chart, stage AS label, NULL::DOUBLE AS tenure, NULL::BIGINT AS complain,
    count(*) AS row_count, 100 * avg(churn) AS percent
FROM charted GROUP BY stage
UNION ALL SELECT 'tenure_churn', NULL, tenure, complain, count(*), 100 * avg(churn)
FROM charted WHERE complain IS NOT NULL GROUP BY tenure, complain
UNION ALL SELECT 'category_share', prefered_order_cat, NULL, NULL, count(*),
    100 * count(*) / sum(count(*)) OVER ()
FROM charted WHERE prefered_order_cat IS NOT NULL GROUP BY prefered_order_cat
"""

ORDER_CASHBACK_POINTS = f"""
SELECT order_count, floor(cashback_amount / 10) * 10 AS cashback_from, churn, count(*) AS points,
    avg(cashback_amount) AS avg_cashback
FROM {RAW} WHERE order_count IS NOT NULL AND cashback_amount IS NOT NULL AND churn IS NOT NULL GROUP BY ALL
"""

CUSTOM_REPORT_JOB = f"""
WITH groups(report, segment_1, segment_2, metrics, figures) AS (
    SELECT 'premium_prices', province, category, ['products', 'avg_price', 'median_price'],
        [count(product_id), avg(price), median(price)]
    FROM {LISTINGS} WHERE province IN ('浙江', '江苏') AND price >= 1000 AND category IS NOT NULL
    GROUP BY province, category
    UNION ALL SELECT 'early_complainers', city_tier::VARCHAR, NULL, ['users', 'churned', 'churn_rate'],
        [count(DISTINCT customer_id), sum(churn), avg(churn)]
    FROM {SNAPSHOT} WHERE tenure <= 3 AND complain = 1 AND city_tier IS NOT NULL GROUP BY city_tier
    UNION ALL SELECT 'price_spread', NULL, NULL, ['prices', 'min_price', 'max_price', 'std_price'],
        [count(price), min(price), max(price), stddev_samp(price)]
    FROM {LISTINGS}
)
SELECT report, segment_1, segment_2, unnest(metrics) AS metric, unnest(figures) AS value,
    row_number() OVER (PARTITION BY report ORDER BY figures[1] DESC, segment_1, segment_2) AS sort_order
FROM groups
"""
