"""DuckDB batch reference queries for the final output of the streams in `plans.feeds`."""

from churnforge.domain import IMPUTE_COLUMNS
from churnforge.plans.shared_sql import (
    CUSTOMER_COLUMNS,
    INTENT_EXPR,
    IS_MOBILE_LOGIN_EXPR,
    SNAPSHOT,
    STAGE_EXPR,
    NORMALIZED_CATEGORY_EXPRS,
    UPDATES,
    render_per_column,
    fill_with_median_sql,
)

_GAP_CELLS = render_per_column("({name} IS NULL)::BIGINT", IMPUTE_COLUMNS, " + ")
_DISTINCT_UPDATES = f"""(
    SELECT DISTINCT *, {_GAP_CELLS} AS gaps,
        (if(preferred_login_device = 'Phone', 1, 0) + if(preferred_payment_mode IN ('COD', 'CC'), 1, 0)
            + if(prefered_order_cat = 'Mobile', 1, 0))::BIGINT AS synonyms
    FROM {UPDATES}
)"""

STREAM_CLEAN_UPDATES = f"""
WITH accepted AS {SNAPSHOT}
SELECT update_id, {CUSTOMER_COLUMNS}, {IS_MOBILE_LOGIN_EXPR},
    gaps - ({_GAP_CELLS}) AS cells_filled, synonyms AS cells_replaced
FROM (SELECT * REPLACE ({NORMALIZED_CATEGORY_EXPRS}) FROM {fill_with_median_sql(_DISTINCT_UPDATES, "accepted")})
"""

STREAM_LIFECYCLE_REPORT = f"""
SELECT {STAGE_EXPR} AS stage, count(*) AS users, sum(churn)::BIGINT AS churned, avg(churn) AS churn_rate,
    avg(order_count) AS avg_orders, avg(cashback_amount) AS avg_cashback
FROM (
    SELECT * FROM {UPDATES} WHERE customer_id IS NOT NULL AND exported_at IS NOT NULL AND churn IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, update_id DESC) = 1
)
WHERE tenure IS NOT NULL GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""
SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day, count(*) AS updates,
    count(*) FILTER (epoch_us(received_at) - epoch_us(exported_at) > 86400000000) AS late_updates,
    sum(gaps)::BIGINT AS missing_cells, sum(synonyms)::BIGINT AS synonym_cells,
    count(*) FILTER (churn IS NULL OR churn NOT IN (0, 1)) AS bad_labels,
    count(*) FILTER (
        least(tenure, hour_spend_on_app, warehouse_to_home, cashback_amount) < 0 OR order_count <= 0
    ) AS rule_breakers
FROM {_DISTINCT_UPDATES} GROUP BY ALL
"""

STREAM_QUESTION_INTENTS = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(asked_at))) AS hour_start, {INTENT_EXPR} AS intent,
    count(DISTINCT question_id) AS questions, count(DISTINCT username) AS askers
FROM assistant_questions GROUP BY ALL
"""
