"""Approximate distinct counts and quartiles that shuffle only sketches, never raw values.

A large table produces one sketch per group per input partition, which is too many for one task to merge.
Sketches are therefore merged in two phases: first within each salt bucket, then across buckets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.values import quoted

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_HLL_PRECISION = 14
# At this size, a KLL sketch has a normalized rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
_NUM_SALT_BUCKETS = 256


@dataclass(frozen=True)
class TwoPhaseAggregate:
    """SQL expressions for a partial aggregate and its merge, where `{0}` is the partial result column."""

    partial: str
    merged: str


def exact_count(column: str | None = None) -> TwoPhaseAggregate:
    """Count the non-null values in a column, or all rows if no column is given."""
    return TwoPhaseAggregate(
        f"count({quoted(column) if column else '*'})", "coalesce(sum({0}), 0)"
    )


def exact_sum(column: str) -> TwoPhaseAggregate:
    return TwoPhaseAggregate(f"sum({quoted(column)})", "sum({0})")


def distinct_count(column: str, where: str = "true") -> TwoPhaseAggregate:
    """Estimate the number of distinct non-null values in a column of any type, over rows matching `where`."""
    hash_expr = f"if({quoted(column)} IS NOT NULL AND ({where}), xxhash64({quoted(column)}), NULL)"
    return TwoPhaseAggregate(
        f"hll_sketch_agg({hash_expr}, {_HLL_PRECISION})",
        "hll_sketch_estimate(hll_union_agg({0}))",
    )


def approx_quartiles(column: str) -> TwoPhaseAggregate:
    """Estimate a column's three quartiles as an array, or null if it has no values. Results may vary between runs."""
    merge_expr = f"kll_merge_agg_double({{0}}, {_QUANTILE_SKETCH_SIZE})"
    return TwoPhaseAggregate(
        f"kll_sketch_agg_double(double({quoted(column)}), {_QUANTILE_SKETCH_SIZE})",
        f"if(kll_sketch_get_n_double({merge_expr}) = 0, NULL, "
        f"kll_sketch_get_quantile_double({merge_expr}, array(0.25D, 0.5D, 0.75D)))",
    )


def aggregate_two_phase(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, TwoPhaseAggregate],
) -> DataFrame:
    """Return one row per group and one column per named aggregate, or a single row if `group_cols` is empty."""
    salted_df = df.withColumn("_salt", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    partial_exprs = [
        F.expr(f"{agg.partial} AS {quoted(name)}") for name, agg in aggregates.items()
    ]
    merge_exprs = [
        F.expr(f"{agg.merged.format(quoted(name))} AS {quoted(name)}")
        for name, agg in aggregates.items()
    ]
    return (
        salted_df.groupBy(*group_cols, "_salt")
        .agg(*partial_exprs)
        .groupBy(*group_cols)
        .agg(*merge_exprs)
    )
