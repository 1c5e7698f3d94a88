"""Outlier detection using the interquartile range (IQR). Outliers are reported, never removed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.labels import first_match
from churnforge.functions.values import column, total
from churnforge.operators import sketches
from churnforge.operators.joins import join_lookup
from churnforge.operators.quantiles import Histogram
from churnforge.operators.reshape import aggregate_to_rows
from churnforge.operators.selection import filter_not_null

IQR_MULTIPLIER = 1.5
FENCE_COLUMNS = ("lower_fence", "upper_fence")

# Prevents floating-point error from flagging a value that lies exactly on a fence.
_TOLERANCE = 1e-9


def _compute_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def _with_fences(quartiles_df: DataFrame) -> DataFrame:
    """Add `iqr` and the `FENCE_COLUMNS` to a DataFrame with `q1` and `q3` columns."""
    q1, q3 = F.col("q1"), F.col("q3")
    return quartiles_df.withColumns(
        {"iqr": q3 - q1, **dict(zip(FENCE_COLUMNS, _compute_fences(q1, q3)))}
    )


def _outlier_side(value: Column, lower: Column, upper: Column) -> Column:
    """Return `low` or `high` for a value outside the fences, and null otherwise."""
    return first_match(
        [(lower - value > _TOLERANCE, "low"), (value - upper > _TOLERANCE, "high")]
    )


def _filter_outliers(df: DataFrame, value_col: str) -> DataFrame:
    labeled_df = df.withColumn(
        "side", _outlier_side(column(value_col), *map(F.col, FENCE_COLUMNS))
    )
    return labeled_df.filter(F.col("side").isNotNull())


def _compute_column_fences(histogram: Histogram) -> DataFrame:
    """Compute each column's fences. The result has one row per column, so it is small enough to broadcast."""
    return F.broadcast(
        _with_fences(histogram.summary().select("column_name", "q1", "q3"))
    )


def build_outlier_report(histogram: Histogram) -> DataFrame:
    """Report the quartiles, `iqr`, fences and `outlier_count` for each column in the histogram."""
    fences_df = _compute_column_fences(histogram)
    outlier_frequency = F.when(
        _outlier_side(F.col("value"), *map(F.col, FENCE_COLUMNS)).isNotNull(),
        F.col("frequency"),
    )
    joined_df = histogram.frequencies.join(fences_df, "column_name")
    return joined_df.groupBy(*fences_df.columns).agg(
        total(outlier_frequency).alias("outlier_count")
    )


def find_outlier_values(
    df: DataFrame, columns: Sequence[str], histogram: Histogram, keep: Sequence[str]
) -> DataFrame:
    """Return one row per outlier in the given columns, using fences computed from `histogram`."""
    unpivoted_df = df.unpivot(list(keep), list(columns), "column_name", "value")
    outliers_df = _filter_outliers(
        unpivoted_df.join(_compute_column_fences(histogram), "column_name"), "value"
    )
    return outliers_df.select(*keep, "column_name", "value", *FENCE_COLUMNS, "side")


def find_group_outliers(
    df: DataFrame, value_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Return the rows that are outliers within their group, with the group's fences and the outlier's `side`."""
    non_null_df = filter_not_null(df, [*group_by, value_col])
    fences_df = _with_fences(
        Histogram.of_groups(non_null_df, value_col, group_by).summary()
    ).select(*group_by, *FENCE_COLUMNS)
    return _filter_outliers(join_lookup(non_null_df, fences_df, group_by), value_col)


def build_approximate_outlier_report(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like `build_outlier_report`, but with approximate quartiles. Counts are exact for the reported fences.

    Sketches are non-deterministic, so the quartiles are collected to pin the fences before counting.
    """
    quartiles_row = sketches.aggregate_two_phase(
        df, [], {name: sketches.approx_quartiles(name) for name in columns}
    ).first()
    report_rows = []
    for name, quartiles in zip(columns, quartiles_row):
        q1, _, q3 = (
            F.lit(quartile).cast("double") for quartile in quartiles or [None] * 3
        )
        value = column(name)
        fences = _compute_fences(q1, q3)
        stats = {
            "column_name": name,
            "value_count": F.count(value),
            "q1": q1,
            "q3": q3,
            **dict(zip(FENCE_COLUMNS, fences)),
        }
        report_rows.append(
            {**stats, "outlier_count": F.count(_outlier_side(value, *fences))}
        )
    return aggregate_to_rows(df, report_rows)
