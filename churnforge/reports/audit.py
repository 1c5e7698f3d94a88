"""Cleaning helpers and data quality checks that validate a customer table for reporting and training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.functions.values import (
    count_true,
    is_binary,
    count_nulls,
    row_sum,
    total,
)
from churnforge.operators.checks import Check, raise_on_failed_checks, run_checks
from churnforge.operators.cleaning import synonym_matches
from churnforge.operators.duplicates import find_duplicate_keys, duplicate_key_count
from churnforge.operators.joins import join_lookup
from churnforge.operators.rules import first_violated_rule
from churnforge.schema import CUSTOMERS

DERIVED_COLUMNS = ("tenure_band", "is_mobile_login")

# Columns whose value counts reveal invalid labels and nonstandard spellings.
SPELLING_COLUMNS = (CHURN, *domain.SYNONYMS)

_SYNONYM_CHECKS = {
    "preferred_login_device": "device_synonyms",
    "preferred_payment_mode": "payment_synonyms",
    "prefered_order_cat": "category_synonyms",
}

_QUARANTINE_RULES = {
    "missing_id": "customer_id IS NULL",
    "repeated_id": "row_count IS NOT NULL",
    "bad_label": "churn IS NULL OR churn NOT IN (0, 1)",
}


def with_derived_columns(cleaned: DataFrame) -> DataFrame:
    """Append the `DERIVED_COLUMNS`. Tenure must already be imputed and the login device normalized."""
    return cleaned.withColumns(
        dict(zip(DERIVED_COLUMNS, (domain.tenure_band(), domain.is_mobile_login())))
    )


def compare_quality_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two quality reports, returning one row for each column profiled in `after`."""
    before_counts = before.selectExpr(
        "column_name", "null_count AS nulls_before", "distinct_count AS distinct_before"
    )
    return after.join(F.broadcast(before_counts), "column_name", "left").selectExpr(
        "column_name",
        "ordinal",
        "nulls_before",
        "distinct_before",
        "null_count AS nulls_after",
        "distinct_count AS distinct_after",
        "null_pct AS null_pct_after",
    )


def run_cleaning_checks(customers: DataFrame, fillable_only: bool = False) -> DataFrame:
    """Check that imputed columns have no nulls, no synonyms remain, and the derived columns exist.

    With `fillable_only`, all-null columns are exempt from the null check because they have no median to impute.
    """
    non_null_counts = [F.count(name) for name in domain.IMPUTE_COLUMNS]
    null_count = row_sum(
        F.when((count > 0) | (not fillable_only), F.count("*") - count)
        for count in non_null_counts
    )
    synonym_checks = [
        Check(_SYNONYM_CHECKS[name], F.count_if(matches))
        for name, matches in synonym_matches(domain.SYNONYMS).items()
    ]
    missing_column_count = len(set(DERIVED_COLUMNS) - set(customers.columns))
    return run_checks(
        customers,
        [
            Check("gaps", null_count),
            *synonym_checks,
            Check("derived_columns", missing_column_count),
        ],
    )


def run_null_label_checks(customers: DataFrame) -> DataFrame:
    label_columns = domain.AUDITED_CLEANING.label_columns
    return run_checks(
        customers,
        [Check(f"null_{name}", F.count_if(F.isnull(name))) for name in label_columns],
    )


def _build_id_and_label_checks() -> list[Check]:
    churn = F.col(CHURN)
    return [
        Check("duplicate_ids", duplicate_key_count(CUSTOMER_ID)),
        Check("bad_labels", F.count_if(~is_binary(churn))),
        Check(
            "absent_labels",
            count_true(F.count_if(churn == label) == 0 for label in (0, 1)),
        ),
    ]


def run_acceptance_checks(customers: DataFrame) -> DataFrame:
    """Check the shape, IDs, labels and null counts of a customer table in one pass."""
    return run_checks(
        customers,
        [
            Check("row_count", F.count("*"), lambda count: count > 0),
            Check(
                "column_count",
                len(customers.columns),
                lambda count: count == len(CUSTOMERS.columns),
            ),
            *_build_id_and_label_checks(),
            Check("all_nulls", total(count_nulls(customers.columns))),
            Check("core_nulls", total(count_nulls(domain.CORE_COLUMNS))),
        ],
    )


def validate_for_reporting(acceptance: DataFrame) -> None:
    """Raise on any failure from `run_acceptance_checks`, except for nulls in columns that no report needs."""
    raise_on_failed_checks(
        acceptance.filter("check_name <> 'all_nulls'"), "the customer table"
    )


def validate_for_training(customers: DataFrame) -> None:
    """Raise unless customer IDs are unique and non-null, every label is 0 or 1, and both classes are present."""
    checks = [
        Check("missing_ids", F.count_if(F.isnull(CUSTOMER_ID))),
        *_build_id_and_label_checks(),
    ]
    raise_on_failed_checks(run_checks(customers, checks), "the customer table")


def with_quarantine_reason(customers: DataFrame) -> DataFrame:
    """Add a quarantine `reason` to each cleaned row; it is null for valid rows."""
    with_duplicate_counts = join_lookup(
        customers, find_duplicate_keys(customers, CUSTOMER_ID), [CUSTOMER_ID], "left"
    )
    return with_duplicate_counts.select(
        *customers.columns, first_violated_rule(_QUARANTINE_RULES).alias("reason")
    )
