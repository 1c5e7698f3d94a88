"""Joins between a large table and a lookup table whose size is not known in advance."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnforge.functions.values import column, row_sum, total
from churnforge.operators.selection import unique_column_name
from churnforge.runtime import limits
from churnforge.runtime.scratch import checkpoint

JoinType = Literal["inner", "left", "semi", "anti"]

_SLOT_BYTES = 8


class Lookup:
    """A lookup table that is checkpointed and sized once, for repeated equi-joins on the join keys `on`.

    The table is broadcast if it fits within the broadcast limit. Otherwise both sides are shuffled, and the other
    side's skewed keys are salted so that their rows are spread across tasks. Joins are null-safe.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.table, self.on = checkpoint(table), on
        self.row_count, size_bytes = self.table.agg(
            F.count("*"), total(_estimate_row_bytes(table))
        ).first()
        self.is_small = size_bytes <= limits.get_max_broadcast_bytes(table.sparkSession)

    def join(self, df: DataFrame, how: JoinType = "inner") -> DataFrame:
        """Join `df` to the lookup table. Inner and left joins append the lookup's non-key columns to those of `df`."""
        join_key = unique_column_name("key", df, self.table)
        key_struct = F.struct(*map(column, self.on)).alias(join_key)
        left = df.select("*", key_struct)
        right = self.table.select("*", key_struct).drop(*self.on)
        joined_df = (
            left.join(F.broadcast(right), join_key, how)
            if self.is_small
            else _salted_join(left, right, join_key, how)
        )
        return joined_df.drop(join_key)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Equi-join `df` to `lookup_df` through a single-use `Lookup`."""
    return Lookup(lookup_df, on).join(df, how)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: a fixed-width slot per field, plus the byte length of non-numeric values."""
    byte_lengths = [
        F.octet_length(column(field.name).cast("string"))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return row_sum(byte_lengths) + _SLOT_BYTES * (len(df.columns) + 1)


def find_skewed_keys(df: DataFrame, join_key: str, salt_count_col: str) -> DataFrame:
    """Return the skewed keys, with the number of salt buckets for each in `salt_count_col`.

    A key is skewed if its row count exceeds both the per-task limit and the average partition size.
    There are fewer such keys than shuffle partitions, so the result is safe to broadcast.
    """
    num_partitions = limits.get_shuffle_partitions(df.sparkSession)
    max_task_rows = limits.get_max_task_rows(df.sparkSession)
    skew_threshold = max(max_task_rows, df.count() / num_partitions)
    skewed_df = (
        df.groupBy(join_key)
        .agg(F.count("*").alias(salt_count_col))
        .filter(F.col(salt_count_col) > skew_threshold)
    )
    return checkpoint(
        skewed_df.withColumn(
            salt_count_col,
            F.least(
                F.ceil(F.col(salt_count_col) / max_task_rows), F.lit(num_partitions)
            ),
        )
    )


def _salted_join(
    left: DataFrame, right: DataFrame, join_key: str, how: JoinType
) -> DataFrame:
    """Join by splitting each skewed key into task-sized salt buckets and replicating its lookup rows to each one."""
    salt_count_col = unique_column_name("parts", left, right)
    salt_col = unique_column_name("salt", left, right)
    skewed_df = F.broadcast(find_skewed_keys(left, join_key, salt_count_col))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = (
            df.join(skewed_df, join_key, "left")
            .withColumn(salt_col, salt)
            .drop(salt_count_col)
        )
        # A fixed partition count stops adaptive query execution (AQE) from coalescing salt buckets that compress well.
        return salted_df.repartition(
            limits.get_shuffle_partitions(df.sparkSession), join_key, salt_col
        )

    salt_count = F.coalesce(salt_count_col, F.lit(1))
    # Salting by input partition ID spreads even identical rows, and is deterministic across task retries.
    left_salt = F.spark_partition_id() % salt_count
    right_salt = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return (
        salt_and_repartition(left, left_salt)
        .join(
            salt_and_repartition(right, right_salt).hint("merge"),
            [join_key, salt_col],
            how,
        )
        .drop(salt_col)
    )
