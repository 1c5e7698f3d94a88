"""Customer measure definitions shared by all reports."""

from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.operators.aggregation import Measure

# When IDs are unique, a plain count avoids the shuffle of IDs that a distinct count requires.
USERS = Measure("users", CUSTOMER_ID, "count")
DISTINCT_USERS = Measure("users", CUSTOMER_ID, "distinct")

CHURNED = Measure("churned", CHURN, "sum")
CHURN_RATE = Measure("churn_rate", CHURN, "mean")
AVG_ORDERS = Measure("avg_orders", "order_count", "mean")
MEDIAN_ORDERS = Measure("median_orders", "order_count", "median")
AVG_COUPONS = Measure("avg_coupons", "coupon_used", "mean")
AVG_CASHBACK = Measure("avg_cashback", "cashback_amount", "mean")
AVG_APP_HOURS = Measure("avg_app_hours", "hour_spend_on_app", "mean")
AVG_SATISFACTION = Measure("avg_satisfaction", "satisfaction_score", "mean")
AVG_DAYS_SINCE_ORDER = Measure("avg_days_since_order", "day_since_last_order", "mean")

BEHAVIOR_MEASURES = (
    AVG_ORDERS,
    AVG_COUPONS,
    AVG_CASHBACK,
    AVG_APP_HOURS,
    AVG_SATISFACTION,
    AVG_DAYS_SINCE_ORDER,
)

# Measures for ad hoc reports on tables that may not have been cleaned.
STANDARD_MEASURES = (
    DISTINCT_USERS,
    CHURNED,
    CHURN_RATE,
    AVG_ORDERS,
    AVG_COUPONS,
    AVG_CASHBACK,
    AVG_APP_HOURS,
    AVG_DAYS_SINCE_ORDER,
)
