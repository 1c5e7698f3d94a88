"""Queries that profile and validate the tables as ingested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, NumericType

from churnforge import domain
from churnforge.domain import CUSTOMER_ID
from churnforge.operators import checks, duplicates, outliers, profiling
from churnforge.operators.reshape import union_with_tag
from churnforge.operators.selection import get_columns_by_type, nan_to_null
from churnforge.reports import audit
from churnforge.sources.tables import load, load_raw_table

_RAW = "raw_customers"

# The segment reports' grouping keys, expressed as raw table columns.
_REPORT_GROUPINGS = (
    ("tenure",),
    ("complain",),
    ("satisfaction_score",),
    ("prefered_order_cat",),
    ("preferred_payment_mode",),
    ("city_tier",),
    ("preferred_login_device",),
    ("tenure", "complain"),
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, null count and distinct count of each column in the raw customer table."""
    return profiling.quality_report(load(spark, data_dir, _RAW))


def approx_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts and approximate distinct counts for the raw customer and product tables."""
    tables = {name: load(spark, data_dir, name) for name in (_RAW, "product_listings")}
    return union_with_tag(
        {
            name: profiling.build_approximate_quality_report(table)
            for name, table in tables.items()
        },
        "table_name",
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the raw customer table's numeric columns, excluding the ID."""
    raw_customers = load(spark, data_dir, _RAW).drop(CUSTOMER_ID)
    statistics = profiling.describe(
        raw_customers, get_columns_by_type(raw_customers, NumericType)
    )
    return statistics.withColumnsRenamed(
        {name: f"{name}_value" for name in ("mean", "std", "min", "median", "max")}
    )


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the label and the columns that have synonyms, before cleaning."""
    return profiling.value_counts(load(spark, data_dir, _RAW), audit.SPELLING_COLUMNS)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate IDs in the raw customer table."""
    return duplicates.summarize_duplicates(
        duplicates.count_row_occurrences(load(spark, data_dir, _RAW)), CUSTOMER_ID
    )


def repeated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer IDs and the columns in which their rows conflict."""
    return duplicates.find_key_conflicts(load(spark, data_dir, _RAW), CUSTOMER_ID)


def acceptance_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run acceptance checks on the raw and snapshot tables. With `strict`, raise on failure, listing all failed checks."""
    tables = {
        name: nan_to_null(load_raw_table(spark, data_dir, name))
        for name in (_RAW, "customer_snapshot")
    }
    report = union_with_tag(
        {name: audit.run_acceptance_checks(table) for name, table in tables.items()},
        "table_name",
    )
    return checks.enforce_checks(report, "the customer tables") if strict else report


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw customer rows that each segment report would drop because of nulls."""
    return checks.reconcile_row_counts(
        load(spark, data_dir, _RAW), _REPORT_GROUPINGS, CUSTOMER_ID
    )


def domain_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed and expected values of each categorical column."""
    return profiling.compare_domains(
        load(spark, data_dir, _RAW), domain.EXPECTED_VALUES
    )


def approx_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in each double column of the raw customer table, using approximate quartiles."""
    raw_customers = load(spark, data_dir, _RAW)
    return outliers.build_approximate_outlier_report(
        raw_customers, get_columns_by_type(raw_customers, DoubleType)
    )
