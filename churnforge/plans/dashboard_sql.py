"""DuckDB reference queries for `plans.dashboard`."""

from churnforge.plans.segments_sql import CHURN_BY_CATEGORY, CHURN_BY_LIFECYCLE
from churnforge.plans.shared_sql import (
    IS_BLANK_QUESTION_EXPR,
    INTENT_EXPR,
    SNAPSHOT,
    STAGE_LIST,
)

_WITH_FIGURES = f"""
WITH overall AS (
    SELECT printf('%,d', count(*)) AS users, printf('%,d', count(*) FILTER (churn = 1)) AS churned,
        printf('%.1f%%', avg(churn) * 100) AS rate, printf('%.2f', avg(order_count)) AS mean_orders,
        printf('%.0f', median(order_count)) AS median_orders
    FROM {SNAPSHOT}
), riskiest AS (
    SELECT stage, printf('%.1f%%', churn_rate * 100) AS rate FROM ({CHURN_BY_LIFECYCLE})
    ORDER BY churn_rate DESC, list_position({STAGE_LIST}, stage) LIMIT 1
), categories AS (
    SELECT category, users, printf('%.1f%%', churn_rate * 100) AS churn_rate,
        printf('%.2f', avg_orders) AS avg_orders, sort_order
    FROM ({CHURN_BY_CATEGORY})
), selections AS (
    SELECT '全部' AS selection, * FROM categories
    UNION ALL SELECT category, * REPLACE (1 AS sort_order) FROM categories WHERE category <> '全部'
), requests AS (
    SELECT *, if(filter_mode = 'match', choice, '全部') AS selection FROM (
        SELECT *, CASE WHEN choice = '全部' THEN 'all'
            WHEN choice IN (SELECT category FROM categories) THEN 'match' ELSE 'unknown' END AS filter_mode
        FROM (SELECT DISTINCT request_id, coalesce(category, '全部') AS choice FROM dashboard_requests)
    )
)"""

DASHBOARD_JOB = f"""{_WITH_FIGURES}
SELECT 'card' AS section, 1::BIGINT AS sort_order, '总用户数' AS label, users AS value, '人' AS note
FROM overall
UNION ALL SELECT 'card', 2, '流失用户', churned, '人' FROM overall
UNION ALL SELECT 'card', 3, '总体流失率', rate, '用户占比' FROM overall
UNION ALL SELECT 'card', 4, '平均订单数', mean_orders, '单/人' FROM overall
UNION ALL SELECT 'option', 1, '全部', NULL, NULL
UNION ALL SELECT 'option', sort_order + 1, category, NULL, NULL FROM categories
UNION ALL SELECT 'insight', 1, stage,
    stage || '的流失率最高，为' || rate || '。这是一项描述性观察，不能直接解释流失原因。', NULL
FROM riskiest
"""

DASHBOARD_CATEGORY_ROWS = f"""{_WITH_FIGURES}
SELECT request_id, category, filter_mode, sort_order, users, churn_rate, avg_orders
FROM requests JOIN selections USING (selection)
"""

EXPORT_CATEGORY_SLICES = f"""{_WITH_FIGURES}
SELECT selection, category,
    if(selection = '全部', '全品类用户数据.csv', selection || '_品类筛选数据.csv') AS file_name,
    users, churn_rate, avg_orders
FROM selections
"""

CATEGORY_API_RESPONSES = f"""{_WITH_FIGURES}, bodies AS (
    SELECT selection, count(*) AS row_count, sum(users)::BIGINT AS users_total,
        list(json_object('偏好品类', category, '用户数', users, '流失率', churn_rate, '平均订单数', avg_orders)
            ORDER BY sort_order) AS records
    FROM selections GROUP BY selection
)
SELECT request_id, choice AS category, coalesce(row_count, 0) AS row_count,
    coalesce(users_total, 0) AS users_total,
    json_object('ok', true, 'category', choice, 'rows', coalesce(records, []))::VARCHAR AS response
FROM requests LEFT JOIN bodies USING (selection)
"""

ROUTE_QUESTIONS = f"""
SELECT DISTINCT question_id, {INTENT_EXPR} AS intent,
    CASE WHEN {IS_BLANK_QUESTION_EXPR} THEN 'rejected'
        WHEN regexp_matches(replace(question, ' ', ''), '多少用户|用户数|总用户') THEN 'users'
        WHEN contains(replace(question, ' ', ''), '流失') THEN 'churn'
        WHEN contains(replace(question, ' ', ''), '品类') THEN 'category'
        WHEN regexp_matches(replace(question, ' ', ''), '生命周期|风险最高|新用户') THEN 'lifecycle'
        WHEN contains(replace(question, ' ', ''), '订单') THEN 'orders'
        ELSE 'fallback' END AS earlier_intent,
    intent <> earlier_intent AS differs
FROM assistant_questions
"""

ANSWER_QUESTIONS_JOB = f"""{_WITH_FIGURES}, answers (intent, answer) AS (
    SELECT 'users', '数据集中共有' || users || '名用户。' FROM overall
    UNION ALL SELECT 'churn', '总体流失率为' || rate || '，共有' || churned || '名流失用户。' FROM overall
    UNION ALL (
        SELECT 'category', '用户数最多的偏好品类是' || category || '，共有' || printf('%,d', users) || '名用户。'
        FROM categories ORDER BY users DESC, sort_order LIMIT 1
    )
    UNION ALL SELECT 'lifecycle', stage || '的流失率最高，为' || rate || '。该结论仅描述数据现象。' FROM riskiest
    UNION ALL SELECT 'orders', '用户平均订单数为' || mean_orders || '单，中位数为' || median_orders || '单。'
    FROM overall
    UNION ALL SELECT 'fallback',
        '我暂时只能回答总用户数、总体流失率、偏好品类、生命周期风险和订单情况。请换一种更具体的问法。'
    UNION ALL SELECT 'rejected', '请输入一个与项目数据有关的问题。'
)
SELECT question_id, intent, answer FROM ({ROUTE_QUESTIONS}) LEFT JOIN answers USING (intent)
"""

EARLIER_ASSISTANT_ANSWERS = f"""{_WITH_FIGURES}, answers (earlier_intent, answer) AS (
    SELECT 'users', '数据集中共有' || users || '名用户。' FROM overall
    UNION ALL SELECT 'churn', '平台整体流失率为' || rate || '，总流失用户' || replace(churned, ',', '') || '人。'
    FROM overall
    UNION ALL (
        SELECT 'category', '用户数量最多的品类是' || category || '，共' || users || '位用户。'
        FROM categories ORDER BY users DESC, sort_order LIMIT 1
    )
    UNION ALL SELECT 'lifecycle', '流失风险最高的生命周期分组是' || stage || '，流失率' || rate || '。' FROM riskiest
    UNION ALL SELECT 'orders', '平台用户平均订单数为' || mean_orders || '单。' FROM overall
    UNION ALL SELECT 'fallback', '暂时无法识别该问题，请更换与用户、流失、品类、订单相关的提问。'
    UNION ALL SELECT 'rejected', '请输入一个与项目数据有关的问题。'
)
SELECT question_id, earlier_intent AS intent, answer
FROM ({ROUTE_QUESTIONS}) LEFT JOIN answers USING (earlier_intent)
"""
