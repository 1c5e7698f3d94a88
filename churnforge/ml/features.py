"""Feature definitions for the churn models."""

from pyspark.sql import DataFrame

from churnforge import domain
from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.operators.cleaning import replace_synonyms
from churnforge.operators.reshape import create_literal_df
from churnforge.schema import CUSTOMERS

DERIVED_FEATURES = ("tenure_group", "is_mobile_login")
FEATURES = (
    *(name for name in CUSTOMERS.names if name not in (CUSTOMER_ID, CHURN)),
    *DERIVED_FEATURES,
)

# Maps each column role to its preprocessing action and the reason for it.
_PREPROCESSING_BY_ROLE = {
    "identifier": ("drop", "names a customer and says nothing about them"),
    "target": ("separate", "is what the model is to predict"),
    "derived_feature": ("candidate", "is computed from other features"),
    "categorical_feature": ("one_hot", "is text, and becomes one 0/1 column per value"),
    "numeric_feature": (
        "numeric_pipeline",
        "is filled with its median and standardized",
    ),
}


def with_derived_features(customers: DataFrame) -> DataFrame:
    """Append the `DERIVED_FEATURES`. Null tenure gives a null `tenure_group`, imputed later like other categoricals."""
    return customers.withColumns(
        dict(
            zip(DERIVED_FEATURES, (domain.lifecycle_stage(), domain.is_mobile_login()))
        )
    )


def update_features(updates: DataFrame) -> DataFrame:
    """Return `update_id` and the `FEATURES` of each distinct update, with synonyms normalized."""
    raw_features = updates.select(
        "update_id", *(name for name in FEATURES if name not in DERIVED_FEATURES)
    )
    return with_derived_features(
        replace_synonyms(raw_features.distinct(), domain.SYNONYMS)
    )


def feature_schema(customers: DataFrame) -> DataFrame:
    """Describe each column's modelling role, preprocessing action and feature matrix block."""
    role_overrides = {
        CUSTOMER_ID: "identifier",
        CHURN: "target",
        **dict.fromkeys(DERIVED_FEATURES, "derived_feature"),
    }
    rows = []
    for ordinal, (name, data_type) in enumerate(
        with_derived_features(customers).dtypes
    ):
        default_role, block = (
            ("categorical_feature", "cat")
            if data_type == "string"
            else ("numeric_feature", "num")
        )
        role = role_overrides.get(name, default_role)
        action, reason = _PREPROCESSING_BY_ROLE[role]
        rows.append(
            (
                name,
                ordinal,
                data_type,
                role,
                action,
                block if name in FEATURES else None,
                reason,
            )
        )
    return create_literal_df(
        customers.sparkSession,
        rows,
        "feature string, ordinal bigint, data_type string, role string, action string, matrix_block string, "
        "reason string",
    )
