"""Streaming queries over the customer updates feed."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.functions.instants import hours_between, utc_day
from churnforge.functions.values import count_true, flag, is_binary, count_nulls
from churnforge.ml.models import ChurnModel
from churnforge.operators.aggregation import Cube
from churnforge.operators.cleaning import fill_nulls, replace_synonyms, synonym_matches
from churnforge.operators.duplicates import drop_resent
from churnforge.operators.ordering import get_latest_per_key
from churnforge.operators.quantiles import column_medians
from churnforge.operators.rules import violates_any_rule
from churnforge.reports import measures as m
from churnforge.reports.updates import (
    CHURN_REPORTING_RULES,
    VERSIONING_RULES,
    VERSION_COLUMNS,
)
from churnforge.runtime import files
from churnforge.runtime.scratch import cached
from churnforge.schema import CUSTOMERS
from churnforge.sources.runs import Run, get_current_run, publish
from churnforge.streaming.live_table import LiveTable
from churnforge.streaming.runner import Streams

CLEANED_UPDATES = "cleaned_updates"
LATE_THRESHOLD_HOURS = 24

_CUSTOMER_BUCKETS = 4096
_LIFECYCLE_METRICS = (m.USERS, m.CHURNED, m.CHURN_RATE, m.AVG_ORDERS, m.AVG_CASHBACK)

T = TypeVar("T")


def _pin_on_first_start(
    streams: Streams, folder: str, filename: str, compute_value: Callable[[], T]
) -> T:
    """Persist a value on first start and reuse it on restarts, even if its source has since changed."""
    run = get_current_run(streams.spark, streams.path(folder))
    if run is None:
        with publish(streams.spark, streams.path(folder)) as run:
            run.write_document(filename, compute_value())
    return run.read_document(filename)


def clean_updates(updates: DataFrame, snapshot_df: DataFrame, streams: Streams) -> None:
    """Deduplicate updates, impute nulls with snapshot medians, normalize synonyms and append to `cleaned_updates`."""
    compute_medians = partial(column_medians, snapshot_df, domain.IMPUTE_COLUMNS)
    fill_values = _pin_on_first_start(
        streams, "fill_values", "medians.json", compute_medians
    )
    audit_columns = {
        "cells_filled": count_nulls(fill_values),
        "cells_replaced": count_true(synonym_matches(domain.SYNONYMS).values()),
    }
    deduped_df = drop_resent(
        updates.select("update_id", *CUSTOMERS.names), "update_id"
    ).withColumns(audit_columns)
    cleaned_df = replace_synonyms(fill_nulls(deduped_df, fill_values), domain.SYNONYMS)
    is_mobile = domain.is_mobile_login().alias("is_mobile_login")
    streams.append(
        CLEANED_UPDATES,
        cleaned_df.select("update_id", *CUSTOMERS.names, is_mobile, *audit_columns),
    )


def monitor_quality(updates: DataFrame, streams: Streams) -> LiveTable:
    """Maintain daily counts of updates, late arrivals, nulls, synonyms, invalid labels and rows that violate rules."""
    quality_metrics = {
        "late_updates": flag(
            hours_between(F.col("exported_at"), F.col("received_at"))
            > LATE_THRESHOLD_HOURS
        ),
        "missing_cells": count_nulls(domain.IMPUTE_COLUMNS),
        "synonym_cells": count_true(synonym_matches(domain.SYNONYMS).values()),
        "bad_labels": flag(~is_binary(F.col(CHURN))),
        "rule_breakers": flag(violates_any_rule(domain.BUSINESS_RULES)),
    }
    daily_df = (
        updates.withColumns(
            {"export_day": utc_day(F.col("exported_at")), **quality_metrics}
        )
        .select("update_id", "export_day", *quality_metrics)
        .transform(drop_resent, "update_id")
        .groupBy("export_day")
        .agg(
            F.count("*").alias("updates"),
            *(F.sum(name).alias(name) for name in quality_metrics)
        )
    )
    table = LiveTable(streams.spark, streams.path("daily_quality"), ["export_day"])
    streams.on_change("daily_quality", daily_df, table.upsert)
    return table


def track_lifecycle(updates: DataFrame, streams: Streams) -> LiveTable:
    """Maintain churn metrics by lifecycle stage, using the latest version of each customer.

    Customers are hash-bucketed by ID. Each micro-batch re-aggregates only the affected buckets, and the report is
    rolled up from the bucket totals. Subtracting superseded versions from running sums instead would accumulate
    rounding errors and make the result depend on arrival order.
    """
    valid_df = updates.filter(~violates_any_rule(CHURN_REPORTING_RULES))
    versions_df = valid_df.select(
        CUSTOMER_ID, *VERSION_COLUMNS, CHURN, "tenure", "order_count", "cashback_amount"
    )
    customers_table = LiveTable(
        streams.spark, streams.path("current_customers"), ["bucket", CUSTOMER_ID]
    )
    sums_table = LiveTable(streams.spark, streams.path("bucket_sums"), ["bucket"])
    report_table = LiveTable(
        streams.spark, streams.path("churn_by_lifecycle"), ["stage"]
    )

    def refresh_report(df: DataFrame, batch_id: int) -> None:
        with cached(
            df.withColumn(
                "bucket", F.pmod(F.hash(CUSTOMER_ID), F.lit(_CUSTOMER_BUCKETS))
            )
        ) as bucketed_df:
            customers_table.upsert(bucketed_df, batch_id)
            affected_df = domain.with_stage(customers_table.read_touched(bucketed_df))
        cube_df = Cube.of(affected_df, ["bucket", "stage"], _LIFECYCLE_METRICS).cells
        # Replace all stages of a bucket together so that a stage with no remaining customers is removed.
        sums_table.upsert(
            cube_df.groupBy("bucket").agg(
                F.collect_list(F.struct("*")).alias("stages")
            ),
            batch_id,
        )
        report_table.replace(
            Cube(sums_table.read().select(F.inline("stages"))).summarize(
                ["stage"], _LIFECYCLE_METRICS
            )
        )

    streams.on_change(
        "churn_by_lifecycle",
        get_latest_per_key(versions_df, [CUSTOMER_ID], VERSION_COLUMNS),
        refresh_report,
    )
    return report_table


def track_risk(updates: DataFrame, model_run: Run, streams: Streams) -> LiveTable:
    """Maintain each customer's churn risk by scoring their latest version with a saved model.

    The model is pinned on first start to keep scores comparable. To switch models, use a new output location.
    """
    get_path = partial(files.qualified, streams.spark, model_run.folder)
    model = ChurnModel.load(
        Run(
            streams.spark,
            _pin_on_first_start(streams, "model_in_use", "location.json", get_path),
        )
    )
    versions_df = (
        updates.filter(~violates_any_rule(VERSIONING_RULES))
        .select(*CUSTOMERS.names, *VERSION_COLUMNS)
        .drop(CHURN)
    )
    table = LiveTable(streams.spark, streams.path("current_risk"), [CUSTOMER_ID])

    def score_batch(df: DataFrame, batch_id: int) -> None:
        scored_df = model.score(replace_synonyms(df, domain.SYNONYMS))
        table.upsert(
            scored_df.select(
                CUSTOMER_ID, "update_id", "churn_probability", "predicted_churn"
            ),
            batch_id,
        )

    streams.on_change(
        "current_risk",
        get_latest_per_key(versions_df, [CUSTOMER_ID], VERSION_COLUMNS),
        score_batch,
    )
    return table
