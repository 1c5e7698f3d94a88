"""Domain definitions: lifecycle stages, cleaning configs, business rules and allowed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.labels import bin_right_closed, first_match, label_sort_key
from churnforge.functions.values import flag
from churnforge.operators.cleaning import CleaningConfig

CUSTOMER_ID = "customer_id"
CHURN = "churn"

# Lifecycle stages in order, and the bin edges of the middle three in months of tenure.
STAGES = ("新用户", "0-6个月", "7-12个月", "13-24个月", "24个月以上")
STAGE_EDGES = (0, 6, 12, 24)

# Coarser tenure bands used in the cleaned sheet, and their bin edges in months.
TENURE_BANDS = ("0-10月", "10-20月", "20-30月", "30-60月", "60月以上")
TENURE_BAND_EDGES = (0, 10, 20, 30, 60, 100)

# Numeric columns that often have missing values.
IMPUTE_COLUMNS = (
    "tenure",
    "warehouse_to_home",
    "hour_spend_on_app",
    "order_amount_hike_from_last_year",
    "coupon_used",
    "order_count",
    "day_since_last_order",
)

# Per-column mapping from synonym to canonical value.
SYNONYMS = {
    "preferred_login_device": {"Phone": "Mobile Phone"},
    "preferred_payment_mode": {"COD": "Cash on Delivery", "CC": "Credit Card"},
    "prefered_order_cat": {"Mobile": "Mobile Phone"},
}

AUDITED_CLEANING = CleaningConfig(
    drop_copies=True,
    median_columns=IMPUTE_COLUMNS,
    synonyms=SYNONYMS,
    label_columns=(CHURN, "complain"),
)

# Quick cleaning keeps every row, and treats "Mobile" as a login device rather than a product category.
QUICK_CLEANING = CleaningConfig(
    median_columns=IMPUTE_COLUMNS,
    synonyms={
        "preferred_login_device": {"Phone": "Mobile Phone", "Mobile": "Mobile Phone"},
        "preferred_payment_mode": SYNONYMS["preferred_payment_mode"],
    },
)

OUTLIER_COLUMNS = ("warehouse_to_home", "order_count", "cashback_amount")

# SQL predicates that match impossible customer values.
BUSINESS_RULES = {
    "tenure_negative": "tenure < 0",
    "app_hours_negative": "hour_spend_on_app < 0",
    "distance_negative": "warehouse_to_home < 0",
    "orders_not_positive": "order_count <= 0",
    "cashback_negative": "cashback_amount < 0",
}
RULE_COLUMNS = (
    "tenure",
    "hour_spend_on_app",
    "warehouse_to_home",
    "order_count",
    "cashback_amount",
)

# Columns that the reports require to be non-null.
CORE_COLUMNS = (
    CUSTOMER_ID,
    CHURN,
    "tenure",
    "order_count",
    "coupon_used",
    "cashback_amount",
    "day_since_last_order",
    "complain",
    "prefered_order_cat",
    "preferred_payment_mode",
    "preferred_login_device",
    "satisfaction_score",
    "city_tier",
)

# Allowed values for each categorical column.
EXPECTED_VALUES = {
    CHURN: (0, 1),
    "complain": (0, 1),
    "city_tier": (1, 2, 3),
    "satisfaction_score": (1, 2, 3, 4, 5),
    "gender": ("Female", "Male"),
    "marital_status": ("Divorced", "Married", "Single"),
    "preferred_login_device": ("Computer", "Mobile Phone"),
    "preferred_payment_mode": (
        "Cash on Delivery",
        "Credit Card",
        "Debit Card",
        "E wallet",
        "UPI",
    ),
    "prefered_order_cat": (
        "Fashion",
        "Grocery",
        "Laptop & Accessory",
        "Mobile Phone",
        "Others",
    ),
}


def lifecycle_stage(new_customer_label: str = STAGES[0]) -> Column:
    """Map tenure to a lifecycle stage. Any non-null value outside the first four stages maps to the last."""
    tenure = F.col("tenure")
    mid_stage = bin_right_closed(tenure, STAGE_EDGES, STAGES[1:-1])
    return F.coalesce(
        mid_stage,
        first_match(
            [(tenure == 0, new_customer_label), (tenure.isNotNull(), STAGES[-1])]
        ),
    )


def with_stage(customers: DataFrame) -> DataFrame:
    return customers.withColumn("stage", lifecycle_stage())


def stage_sort_key(col_name: str = "stage") -> Column:
    """Return a sort key that puts stages in lifecycle order."""
    return label_sort_key(F.col(col_name), STAGES)


def tenure_band() -> Column:
    """Map tenure to a band, or null if it is out of range (including a tenure of 0)."""
    return bin_right_closed(F.col("tenure"), TENURE_BAND_EDGES, TENURE_BANDS)


def is_mobile_login() -> Column:
    return flag(F.col("preferred_login_device") == "Mobile Phone")
