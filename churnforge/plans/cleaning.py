"""Queries that clean the customer sheet and report the changes made and the remaining issues."""

from pyspark.sql import DataFrame, SparkSession

from churnforge import domain
from churnforge.domain import (
    AUDITED_CLEANING,
    BUSINESS_RULES,
    CUSTOMER_ID,
    OUTLIER_COLUMNS,
    RULE_COLUMNS,
)
from churnforge.jobs import cleaning as jobs
from churnforge.operators import checks, cleaning, outliers, profiling, rules
from churnforge.operators.duplicates import count_row_occurrences
from churnforge.operators.reshape import union_with_tag
from churnforge.reports import audit, updates
from churnforge.reports.history import compute_daily_trend
from churnforge.reports.segments import SegmentReports
from churnforge.runtime.scratch import new_scratch_path
from churnforge.sources.tables import load

_RAW = "raw_customers"


def quick_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quick cleaning and return all rows with nulls imputed and categories standardized."""
    return jobs.quick_clean(
        load(spark, data_dir, _RAW), new_scratch_path(spark, "quick-clean")
    )


def audited_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run audited cleaning and return the cleaned sheet."""
    return jobs.audited_clean(
        load(spark, data_dir, _RAW), new_scratch_path(spark, "audited-clean")
    )


def cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, output and affected row counts for each audited cleaning step."""
    return cleaning.cleaning_log(
        count_row_occurrences(load(spark, data_dir, _RAW)), AUDITED_CLEANING
    )


def quality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's null and distinct counts before and after audited cleaning."""
    raw_df = load(spark, data_dir, _RAW)
    cleaned_df = audit.with_derived_columns(cleaning.clean(raw_df, AUDITED_CLEANING))
    return audit.compare_quality_reports(
        profiling.quality_report(raw_df), profiling.quality_report(cleaned_df)
    )


def post_clean_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run data quality checks before and after cleaning. In strict mode, raise an error listing any failed checks."""
    raw_df = load(spark, data_dir, _RAW)
    cleaned_df = cleaning.clean(
        raw_df, AUDITED_CLEANING, keep=[*domain.IMPUTE_COLUMNS, *domain.SYNONYMS]
    )
    checks_by_phase = {
        "raw": audit.run_cleaning_checks(raw_df),
        "cleaned": audit.run_cleaning_checks(audit.with_derived_columns(cleaned_df)),
    }
    report_df = union_with_tag(checks_by_phase, "phase").withColumnRenamed(
        "observed", "violations"
    )
    return (
        checks.enforce_checks(report_df, "the customer sheet") if strict else report_df
    )


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IQR fences and outlier counts for distance, orders and cashback after audited cleaning."""
    raw_df = load(spark, data_dir, _RAW)
    return outliers.build_outlier_report(
        cleaning.build_cleaned_histogram(raw_df, AUDITED_CLEANING, OUTLIER_COLUMNS)
    )


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose distance, order count or cashback is an outlier after quick cleaning.

    Imputation shifts the IQR fences, but an imputed median is never an outlier, so the raw values are checked.
    """
    raw_df = load(spark, data_dir, _RAW)
    histogram = cleaning.build_cleaned_histogram(
        raw_df, domain.QUICK_CLEANING, OUTLIER_COLUMNS
    )
    return outliers.find_outlier_values(
        raw_df, OUTLIER_COLUMNS, histogram, keep=[CUSTOMER_ID]
    )


def business_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows that violate each business rule."""
    cleaned_df = cleaning.clean(
        load(spark, data_dir, _RAW), AUDITED_CLEANING, keep=RULE_COLUMNS
    )
    return rules.build_rule_report(cleaned_df, BUSINESS_RULES)


def rule_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rows that violate a business rule, for review by business staff."""
    cleaned_df = cleaning.clean(
        load(spark, data_dir, _RAW), AUDITED_CLEANING, keep=[CUSTOMER_ID, *RULE_COLUMNS]
    )
    return rules.find_rule_violations(cleaned_df, BUSINESS_RULES)


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into the snapshot and return the merged customers."""
    snapshot_df = load(spark, data_dir, "customer_snapshot")
    updates_df = load(spark, data_dir, "customer_updates")
    return jobs.merge_snapshot(
        snapshot_df, updates_df, new_scratch_path(spark, "merged-snapshot")
    ).drop("exported_at")


def quarantined_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rows that fail validation, with the quarantine reason."""
    cleaned_df = cleaning.clean(load(spark, data_dir, _RAW), AUDITED_CLEANING)
    return audit.with_quarantine_reason(cleaned_df).filter("reason IS NOT NULL")


def quarantined_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates excluded from the upsert, with the rejection reason."""
    rejected_df = updates.unacceptable_updates(
        load(spark, data_dir, "customer_updates")
    )
    return rejected_df.select("update_id", CUSTOMER_ID, "reason")


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's SCD Type 2 history of stage, complaint and churn, to trace what preceded churn."""
    snapshot_df = load(spark, data_dir, "customer_snapshot")
    updates_df = load(spark, data_dir, "customer_updates")
    return jobs.build_customer_history(
        snapshot_df, updates_df, new_scratch_path(spark, "history")
    )


def daily_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day churn by lifecycle stage across all customers."""
    return compute_daily_trend(
        load(spark, data_dir, "customer_snapshot"),
        load(spark, data_dir, "customer_updates"),
    )


def _build_cleaned_sheet_reports(spark: SparkSession, data_dir: str) -> SegmentReports:
    required_cols = [
        CUSTOMER_ID,
        domain.CHURN,
        "complain",
        "preferred_login_device",
        "cashback_amount",
        *domain.IMPUTE_COLUMNS,
    ]
    cleaned_df = audit.with_derived_columns(
        cleaning.clean(
            load(spark, data_dir, _RAW), AUDITED_CLEANING, keep=required_cols
        )
    )
    return SegmentReports(cleaned_df, unique_ids=False)


def churn_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lifecycle report by tenure band from the cleaned sheet, including rows with duplicate IDs."""
    return _build_cleaned_sheet_reports(spark, data_dir).by_lifecycle("tenure_band")


def tenure_band_complaint_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by tenure band and complaint status from the cleaned sheet, flagging small samples."""
    return _build_cleaned_sheet_reports(spark, data_dir).lifecycle_by_complaint(
        "tenure_band"
    )
