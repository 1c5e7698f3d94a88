"""Jobs that clean the customer sheet and keep the snapshot up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.operators.checks import raise_on_failed_checks
from churnforge.operators.cleaning import (
    cleaning_log,
    fill_with_median,
    repair,
    replace_synonyms,
)
from churnforge.operators.duplicates import (
    OCCURRENCE_COUNT,
    count_row_occurrences,
    summarize_duplicates,
)
from churnforge.operators.outliers import build_outlier_report
from churnforge.operators.profiling import (
    CellCounts,
    build_null_report,
    rank_frequencies,
    value_counts,
)
from churnforge.operators.quantiles import Histogram
from churnforge.operators.rules import violates_any_rule, build_rule_report
from churnforge.reports import audit, updates
from churnforge.reports.history import customer_history
from churnforge.runtime.parallel import run_concurrently
from churnforge.runtime.scratch import materialize
from churnforge.schema import CUSTOMERS
from churnforge.sources.runs import Reports, publish


def _publish_customers(
    cleaned: DataFrame, reports: Reports, output: str, as_table_too: bool = False
) -> None:
    """Publish the cleaned data as `customers` with its source headers, along with its reports."""
    with publish(cleaned.sparkSession, output) as run:
        writes = [
            lambda: run.write_csv("customers", cleaned, CUSTOMERS.header_of),
            lambda: run.write_reports(reports),
        ]
        if as_table_too:
            writes.append(lambda: run.write_table("customers_table", cleaned))
        run_concurrently(run.spark, writes)


def quick_clean(raw: DataFrame, output: str) -> DataFrame:
    """Impute nulls and standardize categories, keeping all rows; report duplicates, outliers and rule violations."""
    config = domain.QUICK_CLEANING
    imputed_df = fill_with_median(raw, config.median_columns)
    cleaned = replace_synonyms(imputed_df, config.synonyms)
    reports = {
        "missing_before": lambda: build_null_report(raw),
        "missing_after": lambda: build_null_report(imputed_df),
        "duplicates": lambda: summarize_duplicates(
            count_row_occurrences(imputed_df), CUSTOMER_ID
        ),
        "frequencies": lambda: value_counts(cleaned, list(config.synonyms)),
        "outliers": lambda: build_outlier_report(
            Histogram.of_columns(cleaned, domain.OUTLIER_COLUMNS)
        ),
        "business_rules": lambda: build_rule_report(cleaned, domain.BUSINESS_RULES),
    }
    _publish_customers(cleaned, reports, output)
    return cleaned


def audited_clean(
    raw: DataFrame, output: str, strict: bool = False, as_table_too: bool = False
) -> DataFrame:
    """Clean the customer sheet, and publish it with a step-by-step cleaning log and audit reports.

    The job fails if any post-cleaning check fails. In strict mode it also fails on null labels. Set
    `as_table_too` to also write the Parquet table `customers_table` for downstream jobs.
    """
    config = domain.AUDITED_CLEANING
    if strict:
        raise_on_failed_checks(audit.run_null_label_checks(raw), "the raw sheet")
    # Materialize the only full-row shuffle; the cleaned table, the log and the duplicate counts all reuse it.
    distinct_df = materialize(count_row_occurrences(raw), "distinct-rows")
    raw_profile = CellCounts.of(distinct_df, weight=OCCURRENCE_COUNT).computed()
    medians = raw_profile.unweighted().histogram(config.median_columns).medians()
    cleaned = audit.with_derived_columns(
        repair(distinct_df.drop(OCCURRENCE_COUNT), config, medians)
    )
    cleaned_profile, _ = run_concurrently(
        raw.sparkSession,
        [
            CellCounts.of(cleaned).computed,
            lambda: raise_on_failed_checks(
                audit.run_cleaning_checks(cleaned, fillable_only=True),
                "the cleaned sheet",
            ),
        ],
    )
    label_counts = raw_profile.frequencies([CHURN], "double").filter(
        "value IS NOT NULL"
    )
    reports = {
        "quality_before": lambda: raw_profile.quality_report().orderBy("ordinal"),
        "quality_after": lambda: cleaned_profile.quality_report().orderBy("ordinal"),
        "cleaning_log": lambda: cleaning_log(distinct_df, config),
        "duplicates": lambda: summarize_duplicates(distinct_df, CUSTOMER_ID),
        "frequencies": lambda: rank_frequencies(
            raw_profile.frequencies(audit.SPELLING_COLUMNS)
        ),
        "churn_rate": label_counts.selectExpr(
            "bround(sum(value * row_count) / sum(row_count), 4) AS churn_rate"
        ),
        "outliers": lambda: build_outlier_report(
            cleaned_profile.histogram(domain.OUTLIER_COLUMNS)
        ),
        "business_rules": lambda: build_rule_report(cleaned, domain.BUSINESS_RULES),
    }
    _publish_customers(cleaned, reports, output, as_table_too)
    return cleaned


def accept_customers(cleaned: DataFrame, output: str) -> DataFrame:
    """Split a cleaned sheet into `accepted` customers and a `quarantine` table of rows with invalid IDs or labels."""
    # The duplicate IDs are materialized. Looking them up for each output is much cheaper than caching every row.
    flagged_df = audit.with_quarantine_reason(cleaned)
    with publish(cleaned.sparkSession, output) as run:
        accepted_df = run.write_table(
            "accepted", flagged_df.filter("reason IS NULL").drop("reason")
        )
        run.write_table("quarantine", flagged_df.filter("reason IS NOT NULL"))
    return accepted_df


def merge_snapshot(
    snapshot: DataFrame, updates_df: DataFrame, output: str
) -> DataFrame:
    """Upsert the latest valid updates into the snapshot, and write rejected updates to `quarantine`.

    The merged `customers` table can be used as the snapshot for the next run at the same location.
    """
    spark = snapshot.sparkSession
    with publish(spark, output) as run:
        merged_df, _ = run_concurrently(
            spark,
            [
                lambda: run.write_table(
                    "customers", updates.merge_updates(snapshot, updates_df)
                ),
                lambda: run.write_table(
                    "quarantine", updates.unacceptable_updates(updates_df)
                ),
            ],
        )
    return merged_df


def build_customer_history(
    snapshot: DataFrame, updates_df: DataFrame, output: str
) -> DataFrame:
    """Write the customer `history` table, and report total and rejected update counts in `unacceptable_updates`."""
    rejected_count = F.count_if(violates_any_rule(updates.QUARANTINE_RULES)).alias(
        "unacceptable"
    )
    with publish(snapshot.sparkSession, output) as run:
        run.write_csv(
            "unacceptable_updates",
            updates_df.agg(F.count("*").alias("updates"), rejected_count),
        )
        return run.write_table("history", customer_history(snapshot, updates_df))
