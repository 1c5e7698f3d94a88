"""Incremental upserts from the update feed into the customer snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.domain import CUSTOMER_ID
from churnforge.operators.cleaning import replace_synonyms
from churnforge.operators.joins import Lookup
from churnforge.operators.ordering import get_latest_per_key
from churnforge.operators.rules import violates_any_rule, first_violated_rule
from churnforge.schema import CUSTOMERS

# Columns that order a customer's versions; higher values are more recent.
VERSION_COLUMNS = ("exported_at", "update_id")

# Conditions that exclude an update from version ordering, churn reporting and merging, respectively.
VERSIONING_RULES = {
    "missing_id": "customer_id IS NULL",
    "missing_export_time": "exported_at IS NULL",
}
CHURN_REPORTING_RULES = {
    **VERSIONING_RULES,
    "bad_label": "churn IS NULL OR churn NOT IN (0, 1)",
}
QUARANTINE_RULES = {**CHURN_REPORTING_RULES, "missing_complaint": "complain IS NULL"}


def unacceptable_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates that `merge_updates` rejects, each with its `reason`."""
    return (
        updates.filter(violates_any_rule(QUARANTINE_RULES))
        .distinct()
        .withColumn("reason", first_violated_rule(QUARANTINE_RULES))
    )


def merge_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each customer's latest valid update into the snapshot.

    The result includes each row's `origin` (kept, updated or inserted) and `VERSION_COLUMNS`, and can be used as the
    `snapshot` for the next merge. Rows are only replaced by newer versions, so the merge is idempotent and
    independent of how the feed is batched or ordered.
    """
    if "origin" not in snapshot.columns:
        snapshot = snapshot.selectExpr(
            "*",
            "'kept' AS origin",
            "timestamp(NULL) AS exported_at",
            "bigint(NULL) AS update_id",
        )
    valid_updates = updates.filter(~violates_any_rule(QUARANTINE_RULES)).select(
        *CUSTOMERS.names, *VERSION_COLUMNS
    )
    latest_updates = replace_synonyms(
        get_latest_per_key(valid_updates, [CUSTOMER_ID], VERSION_COLUMNS),
        domain.SYNONYMS,
    )
    updated_ids = Lookup(valid_updates.select(CUSTOMER_ID).distinct(), [CUSTOMER_ID])
    if not updated_ids.is_small:
        return _upsert_latest_versions(snapshot, latest_updates)
    # Customers without updates bypass the upsert, so only rows affected by the feed are shuffled.
    merged = _upsert_latest_versions(updated_ids.join(snapshot, "semi"), latest_updates)
    return merged.union(updated_ids.join(snapshot, "anti").select(*merged.columns))


def _upsert_latest_versions(
    snapshot: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Upsert using a full outer join. Both sides have one row per customer, so the join key is not skewed."""
    row = F.struct(*CUSTOMERS.names, *VERSION_COLUMNS)
    version = F.struct(*VERSION_COLUMNS)
    target = snapshot.select(
        CUSTOMER_ID, "origin", row.alias("stored"), version.alias("stored_version")
    )
    source = latest_updates.select(
        CUSTOMER_ID, row.alias("arrived"), version.alias("arrived_version")
    )
    should_upsert = F.expr("stored IS NULL OR arrived_version > stored_version")
    origin = F.when(should_upsert & (F.col("origin") == "kept"), "updated").otherwise(
        F.coalesce("origin", F.lit("inserted"))
    )
    latest_row = F.when(should_upsert, F.col("arrived")).otherwise(F.col("stored"))
    merged = target.join(source, CUSTOMER_ID, "full").select(
        latest_row.alias("row"), origin.alias("origin")
    )
    return merged.select("row.*", "origin").select(
        *CUSTOMERS.names, "origin", *VERSION_COLUMNS
    )
