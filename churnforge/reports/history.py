"""Customer change history and daily churn trends since the snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.functions.instants import utc_day
from churnforge.functions.values import flag, null_as_false, total
from churnforge.operators.ordering import (
    get_latest_per_key,
    number_rows,
    with_offset_row,
)
from churnforge.operators.rules import violates_any_rule
from churnforge.operators.selection import filter_not_null
from churnforge.reports.updates import QUARANTINE_RULES, VERSION_COLUMNS
from churnforge.runtime import limits
from churnforge.runtime.scratch import checkpoint

_STATE = ("stage", "complain", CHURN)


def _get_customer_versions(
    snapshot: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return customer states from the snapshot and from valid updates, the latter with `VERSION_COLUMNS`."""
    valid_updates = domain.with_stage(
        updates.filter(~violates_any_rule(QUARANTINE_RULES))
    )
    return domain.with_stage(snapshot).select(
        CUSTOMER_ID, *_STATE
    ), valid_updates.select(CUSTOMER_ID, *_STATE, *VERSION_COLUMNS)


def customer_history(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer and period of unchanged stage, complaint and churn.

    A customer's versions are their snapshot row followed by their valid updates in time order. Updates with the
    same timestamp are deduplicated to the highest `update_id`. `valid_from` is null for the snapshot period and
    `valid_to` is null for the current period. `newly_churned` flags a churned period that follows a non-churned one.
    """
    snapshot_states, update_states = _get_customer_versions(snapshot, updates)
    deduped_updates = get_latest_per_key(
        update_states, [CUSTOMER_ID, "exported_at"], ["update_id"]
    ).drop("update_id")
    flagged = checkpoint(
        _flag_single_version_customers(
            filter_not_null(snapshot_states, [CUSTOMER_ID]), update_states
        )
    )
    periods = _build_validity_periods(
        flagged.filter("NOT only")
        .drop("only")
        .unionByName(deduped_updates, allowMissingColumns=True)
    )
    # Customers with a single version have exactly one period, so they skip change detection.
    single_version_periods = flagged.filter("only").selectExpr(
        CUSTOMER_ID,
        "1L AS period_number",
        *_STATE,
        "timestamp(NULL) AS valid_from",
        "timestamp(NULL) AS valid_to",
        "1L AS versions",
        "false AS newly_churned",
    )
    return periods.unionByName(single_version_periods)


def _flag_single_version_customers(
    snapshot_states: DataFrame, update_states: DataFrame
) -> DataFrame:
    """Add an `only` flag indicating whether each snapshot row is its customer's only version.

    Updates are first deduplicated to one row per customer so that shared accounts do not cause skew.
    The partition count is fixed to stop AQE from coalescing these narrow rows into a few large partitions to sort.
    """
    updated_ids = (
        update_states.select(CUSTOMER_ID)
        .distinct()
        .withColumn("is_update", F.lit(True))
    )
    combined = snapshot_states.unionByName(updated_ids, allowMissingColumns=True)
    repartitioned = combined.repartition(
        limits.get_shuffle_partitions(combined.sparkSession), CUSTOMER_ID
    )
    is_only_version = F.count("*").over(Window.partitionBy(CUSTOMER_ID)) == 1
    return (
        repartitioned.withColumn("only", is_only_version)
        .filter("is_update IS NULL")
        .drop("is_update")
    )


def _build_validity_periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive versions with the same state into validity periods for `customer_history`.

    A shared account can hold a large fraction of all versions, which would skew a per-customer window. Instead,
    versions are numbered using range partitioning and adjacent rows are looked up by row number.
    """
    numbered = number_rows(
        versions, [CUSTOMER_ID, F.col("exported_at").asc_nulls_first()], name="version"
    )
    with_previous = with_offset_row(
        numbered, "version", -1, [CUSTOMER_ID, *_STATE], "before"
    )
    has_previous = null_as_false(F.expr("before.customer_id = customer_id"))
    flags = {
        "follows": has_previous,
        "newly_churned": has_previous
        & null_as_false(F.expr("before.churn = 0 AND churn = 1")),
    }
    changed = with_previous.filter(
        ~F.struct(CUSTOMER_ID, *_STATE).eqNullSafe(F.col("before"))
    )
    period_starts = checkpoint(changed.withColumns(flags).drop("before"))

    periods = number_rows(period_starts, ["version"], name="period")
    # Only later periods need a join to find the customer's first period.
    first_periods = periods.filter("NOT follows").withColumn(
        "first_period", F.col("period")
    )
    later_periods = periods.filter("follows").join(
        first_periods.select(CUSTOMER_ID, "first_period"), CUSTOMER_ID
    )
    with_next = with_offset_row(
        first_periods.unionByName(later_periods),
        "period",
        1,
        ["follows", "exported_at", "version"],
        "after",
    )
    version_upper_bound = numbered.agg(F.count("*") + 1).scalar()
    return with_next.select(
        CUSTOMER_ID,
        F.expr("period - first_period + 1 AS period_number"),
        *_STATE,
        F.col("exported_at").alias("valid_from"),
        F.expr("if(after.follows, after.exported_at, NULL) AS valid_to"),
        (F.coalesce("after.version", version_upper_bound) - F.col("version")).alias(
            "versions"
        ),
        "newly_churned",
    )


def compute_daily_trend(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute churn by lifecycle stage across all customers, as of the end of each UTC day with an update.

    Uses a running sum of daily deltas to avoid rebuilding the customer base for each day. A customer's last version
    of the day increments their new stage and decrements their previous one. Both windows have at most one row per
    day in each partition. `newly_churned` counts churned customers who had not churned as of the previous day.
    """
    snapshot_states, update_states = _get_customer_versions(snapshot, updates)
    dated = update_states.withColumn("report_day", utc_day(F.col("exported_at")))
    end_of_day_states = get_latest_per_key(
        dated, [CUSTOMER_ID, "report_day"], VERSION_COLUMNS
    ).drop(*VERSION_COLUMNS)
    # Snapshot rows have a null `report_day`, so they sort first.
    states = snapshot_states.unionByName(end_of_day_states, allowMissingColumns=True)
    previous_state = F.lag(F.struct("stage", CHURN)).over(
        Window.partitionBy(CUSTOMER_ID).orderBy("report_day")
    )
    transitions = (
        states.withColumn("before", previous_state)
        .groupBy("report_day", "stage", CHURN, "before")
        .count()
    )

    by_stage = transitions.withColumn(
        "counted_stage", F.explode(F.lit(list(domain.STAGES)))
    )
    inflow, outflow = (
        F.expr(f"if({stage_col} = counted_stage, count, 0)")
        for stage_col in ("stage", "before.stage")
    )
    deltas = by_stage.groupBy("report_day", "counted_stage").agg(
        total(inflow - outflow).alias("users"),
        (total(inflow * F.col(CHURN)) - total(outflow * F.col("before.churn"))).alias(
            "churned"
        ),
        total(inflow * flag(F.expr("churn = 1 AND before.churn = 0"))).alias(
            "newly_churned"
        ),
    )
    cumulative_window = Window.partitionBy("counted_stage").orderBy("report_day")
    totals = deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("users", "churned")}
    )
    return totals.filter("report_day IS NOT NULL AND users > 0").selectExpr(
        "report_day",
        "counted_stage AS stage",
        "users",
        "churned",
        "churned / users AS churn_rate",
        "newly_churned",
    )
