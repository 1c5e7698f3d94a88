"""Distributed prefix sums over randomly ordered rows, for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.operators.joins import join_lookup
from churnforge.runtime import limits

_RANGES_PER_PARTITION = 16
_MIN_RANGE_ROWS = 1000


def prefix_sums(df: DataFrame) -> DataFrame:
    """Add `before`: the exclusive prefix sum of `weight` within each `group`, ordered by `key`.

    `df` is read several times, so it should be persisted. Keys must be uniform 64-bit hashes, unique within a
    group. Equal-width key ranges then hold roughly equal row counts, so range boundaries need no sampling and are
    deterministic across task retries. Each range is sorted and summed independently, then offset by the total of
    the group's preceding ranges.
    """
    spark = df.sparkSession
    target_rows = (
        df.count() // (_RANGES_PER_PARTITION * limits.get_shuffle_partitions(spark)) + 1
    )
    rows_per_range = min(
        limits.get_max_task_rows(spark), max(target_rows, _MIN_RANGE_ROWS)
    )
    range_counts_df = df.groupBy("group").agg(
        F.ceil(F.count("*") / rows_per_range).alias("ranges")
    )
    key_fraction = F.col("key") / 2.0**64 + 0.5
    bucketed_df = join_lookup(df, range_counts_df, ["group"]).withColumn(
        "range", F.floor(key_fraction * F.col("ranges"))
    )

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("weight").over(window), F.lit(0))

    totals_df = bucketed_df.groupBy("group", "range").agg(
        F.sum("weight").alias("weight")
    )
    offsets_df = totals_df.select(
        "group", "range", sum_preceding("range", "group").alias("shift")
    )
    sums_df = join_lookup(
        bucketed_df.withColumn("before", sum_preceding("key", "group", "range")),
        offsets_df,
        ["group", "range"],
    )
    return sums_df.select(
        *df.columns, (F.col("before") + F.col("shift")).alias("before")
    )
