"""A keyed Parquet table that supports streaming upserts and concurrent reads."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.operators.ordering import get_latest_per_key
from churnforge.runtime import files
from churnforge.sources.runs import Run, get_current_run, publish, require_current_run

_BASE = "base"
_CHANGES = "changes"
_KEY = "key.json"
_BATCH = "_batch"

# Retain recent base versions so that in-flight reads can finish.
_RETAINED_BASE_VERSIONS = 4
_MAX_LISTED_VALUES = 500


def read_live_table(
    spark: SparkSession, location: str, key_filter: str = "true"
) -> DataFrame:
    """Return the latest row per key of the `LiveTable` at `location`, optionally filtered by a SQL key predicate."""
    run = require_current_run(spark, location)
    base_df = run.read_table(_BASE).filter(key_filter)
    if not run.has(_CHANGES):
        return base_df
    key_cols = run.read_document(_KEY)
    changes_df = spark.read.schema(
        f"{base_df.schema.toDDL()}, {_BATCH} bigint"
    ).parquet(run.path(_CHANGES))
    latest_df = get_latest_per_key(
        changes_df.filter(key_filter), key_cols, [_BATCH]
    ).drop(_BATCH)
    unchanged_df = base_df.join(
        latest_df,
        [base_df[col].eqNullSafe(latest_df[col]) for col in key_cols],
        "left_anti",
    )
    return unchanged_df.unionByName(latest_df)


@dataclass
class LiveTable:
    """A merge-on-read table made up of a published base and an append-only change log.

    Each batch writes only its changed rows. The log is compacted into a new base once it exceeds `compact_share`
    of the base size, which bounds write amplification. The base is sorted by key, so `read_touched` can skip most
    of its data. Upserts are idempotent: a replayed batch appends the same rows under the same batch ID, leaving
    the result unchanged.
    """

    spark: SparkSession
    location: str
    key: Sequence[str]
    compact_share: float = 0.5
    _published: list[Run] = field(default_factory=list, init=False)

    def read(self) -> DataFrame:
        return read_live_table(self.spark, self.location)

    def read_touched(self, changes_df: DataFrame) -> DataFrame:
        """Return the current rows that match `changes_df` on the first key column, which must be an integer.

        Falls back to the full table when there are too many distinct values for an IN filter.
        """
        key_rows = (
            changes_df.select(self.key[0]).distinct().take(_MAX_LISTED_VALUES + 1)
        )
        if len(key_rows) > _MAX_LISTED_VALUES:
            return self.read()
        in_list = ", ".join(str(value) for (value,) in key_rows)
        return read_live_table(
            self.spark, self.location, f"{self.key[0]} IN ({in_list or 'NULL'})"
        )

    def replace(self, df: DataFrame) -> None:
        """Publish a new base, deleting the oldest one published by this instance if over the retention limit."""
        with publish(self.spark, self.location) as run:
            run.write_table(_BASE, df)
            run.write_document(_KEY, self.key)
        self._published.append(run)
        if len(self._published) > _RETAINED_BASE_VERSIONS:
            files.remove_temp_folder(self.spark, self._published.pop(0).folder)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must contain at most one row per key."""
        run = get_current_run(self.spark, self.location)
        if run is None:
            self.replace(changes_df.sortWithinPartitions(*self.key))
            return
        changes_df.withColumn(_BATCH, F.lit(batch_id).cast("bigint")).write.mode(
            "append"
        ).parquet(run.path(_CHANGES))
        base_bytes, change_bytes = (
            files.total_bytes(self.spark, run.path(subdir))
            for subdir in (_BASE, _CHANGES)
        )
        if change_bytes > self.compact_share * base_bytes:
            self.replace(self.read().orderBy(*self.key))
