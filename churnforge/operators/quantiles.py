"""Exact quantiles and moments for groups of any size.

Spark's exact `percentile` holds all distinct values of a group in one buffer that cannot spill. This module
counts the values first, which collapses duplicates before the shuffle, and derives quantiles from the
cumulative counts. If a group has too many distinct values for that, adjacent values are first merged into
bins, except around the ranks that the quantiles need.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.labels import map_labels
from churnforge.functions.values import any_of, quoted
from churnforge.operators.joins import join_lookup
from churnforge.operators.ordering import groups_fit_one_task
from churnforge.operators.reshape import create_literal_df
from churnforge.runtime.scratch import checkpoint

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A bin summarizes `frequency` values by their mean, min, max and sum of squared deviations.
_BIN_COLUMNS = ("value", "frequency", "_low", "_high", "_spread")

# Number of leading mantissa bits that a bin's values share in each merge pass. A pass splits each bin that
# contains a quantile into at most 2^12 bins, and the last pass leaves at most 2^10 distinct values per bin.
_MANTISSA_BITS = (6, 18, 30, 42)
_MIN_EXPONENT = -1074


@dataclass(frozen=True)
class Histogram:
    """Value frequencies per group: `*keys, value, frequency`.

    Rows with a null `value` hold the group's null count. The table is scanned only to build the histogram;
    all statistics are then derived from the counts.
    """

    frequencies: DataFrame
    keys: Sequence[str]
    groups_are_small: bool

    @classmethod
    def of_groups(
        cls, df: DataFrame, name: str, group_by: Sequence[str] = ()
    ) -> "Histogram":
        """Build a histogram of one column, keyed by the `group_by` columns."""
        return cls._stored(
            df.groupBy(*group_by, _to_double_or_null(name).alias("value")).agg(
                F.count("*").alias("frequency")
            ),
            group_by,
        )

    @classmethod
    def of_columns(cls, df: DataFrame, names: Sequence[str]) -> "Histogram":
        """Build a histogram of several columns, keyed by `column_name`. Each column appears even if `df` is empty."""
        values_df = df.select(
            F.posexplode(F.array(*map(_to_double_or_null, names))).alias(
                "ordinal", "value"
            )
        )
        column_name = F.lit(list(names))[F.col("ordinal")]
        counts_df = values_df.groupBy("ordinal", "value").count()
        return cls.of_frequencies(
            counts_df.select(column_name, "value", "count"), names
        )

    @classmethod
    def of_frequencies(cls, counts_df: DataFrame, names: Sequence[str]) -> "Histogram":
        """Build an `of_columns` histogram from precomputed (column name, value, frequency) rows."""
        schema = "column_name string, value double, frequency bigint"
        placeholders_df = create_literal_df(
            counts_df.sparkSession, [(name, None, 0) for name in names], schema
        )
        return cls._stored(
            placeholders_df.union(counts_df).withColumn(
                "value", _to_double_or_null("value")
            ),
            ["column_name"],
        )

    @classmethod
    def _stored(cls, frequencies_df: DataFrame, keys: Sequence[str]) -> "Histogram":
        checkpointed_df = checkpoint(frequencies_df)
        return cls(checkpointed_df, keys, groups_fit_one_task(checkpointed_df, keys))

    def summary(self, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Return one row per group: `value_count, null_count, mean, squared_deviation, min, max` and the quantiles.

        Quantile p is linearly interpolated at position p * (n - 1) among the n sorted values.
        """
        mean = "try_divide(_group_sum, _group_count)"
        agg_exprs = {
            "value_count": "coalesce(sum(_count), 0)",
            "null_count": "coalesce(sum(frequency - _count), 0)",
            "mean": f"max({mean})",
            "squared_deviation": f"sum(_spread + frequency * (value - {mean}) * (value - {mean}))",
            "min": "min(_low)",
            "max": "max(_high)",
            **{name: _quantile_sql(p) for name, p in quantiles.items()},
        }
        return _aggregate(
            _rank_bins(self._few_cells(quantiles.values()), self.keys),
            self.keys,
            agg_exprs,
        )

    def medians(self) -> dict[str, float]:
        """Return the median of each column in an `of_columns` histogram, omitting columns with no non-null values."""
        rows = self.summary(MEDIAN).select("column_name", "median").collect()
        return {name: median for name, median in rows if median is not None}

    def only(self, names: Sequence[str]) -> "Histogram":
        """Filter an `of_columns` histogram to the given columns."""
        return replace(
            self,
            frequencies=self.frequencies.filter(F.col("column_name").isin(list(names))),
        )

    def filled(self, fill_values: Mapping[str, float]) -> "Histogram":
        """Return the `of_columns` histogram that would result from imputing nulls with `fill_values`."""
        value = F.coalesce("value", map_labels(F.col("column_name"), fill_values))
        return replace(
            self,
            frequencies=self.frequencies.withColumn(
                "value", F.when(F.col("frequency") > 0, value)
            ),
        )

    def _few_cells(self, quantiles: Collection[float]) -> DataFrame:
        """Return the values as bins, merged until each group fits in a single task."""
        bins_df = self.frequencies.selectExpr(
            "*", "value AS _low", "value AS _high", "0D AS _spread"
        )
        if self.groups_are_small:
            return bins_df
        for mantissa_bits in _MANTISSA_BITS:
            bins_df = checkpoint(
                _merge_adjacent_bins(bins_df, self.keys, quantiles, mantissa_bits)
            )
            if groups_fit_one_task(bins_df, self.keys):
                break
        return bins_df


def column_medians(df: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each given column in one pass, omitting columns with no non-null values."""
    return Histogram.of_columns(df, names).medians() if names else {}


def _to_double_or_null(name: str) -> Column:
    return F.expr(f"nanvl(double({quoted(name)}), NULL)")


def _aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    return (
        df.groupBy(*keys).agg(*map(F.expr, agg_exprs.values())).toDF(*keys, *agg_exprs)
    )


def _rank_bins(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each bin's non-null count (`_count`), the count of smaller values (`_below`), and its group's totals."""
    ordered_window = Window.partitionBy(*keys).orderBy("value")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins_df.selectExpr(
        "*", "if(value IS NULL, 0, frequency) AS _count"
    ).withColumns(
        {
            "_below": F.sum("_count").over(running_window) - F.col("_count"),
            "_group_count": F.sum("_count").over(group_window),
            "_group_sum": F.expr("sum(value * frequency)").over(group_window),
        }
    )


def _position_sql(p: float) -> str:
    if not 0 <= p <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {p}")
    return f"(_group_count - 1) * {float(p)}D"


def _quantile_sql(p: float) -> str:
    """Build a SQL aggregate over ranked bins that interpolates between the two values around the quantile position."""
    position = _position_sql(p)
    low, high = (
        f"max(if(_below <= {rounding_fn}({position}), value, NULL))"
        for rounding_fn in ("floor", "ceil")
    )
    fraction = f"max({position} % 1)"
    return f"if({low} = {high}, {low}, {low} * (1 - {fraction}) + {high} * {fraction})"


def _merge_adjacent_bins(
    bins_df: DataFrame,
    keys: Sequence[str],
    quantiles: Collection[float],
    mantissa_bits: int,
) -> DataFrame:
    """Merge bins that share an exponent and leading mantissa bits, unless a quantile falls within them.

    Counts and ordering are preserved, so unmerged bins keep their ranks.
    """
    bin_width = f"pow(2, greatest(_exponent - {mantissa_bits}, {_MIN_EXPONENT}))"
    quantized_df = bins_df.selectExpr(
        "*", "floor(log2(abs(value))) AS _exponent"
    ).selectExpr("*", f"nanvl(value - value % {bin_width}, value) AS _anchor")
    bin_keys = [*keys, "_exponent", "_anchor"]

    # Sum relative to `_anchor` to preserve precision for values far from zero.
    offset_sum = "sum(frequency * (value - _anchor))"
    sum_of_squares = "sum(_spread + frequency * (value - _anchor) * (value - _anchor))"
    mean_offset = f"try_divide({offset_sum}, sum(frequency))"
    agg_exprs = {
        "value": f"least(greatest(_anchor + {mean_offset}, min(_low)), max(_high))",
        "frequency": "sum(frequency)",
        "_low": "min(_low)",
        "_high": "max(_high)",
        "_spread": f"greatest({sum_of_squares} - {offset_sum} * {mean_offset}, 0)",
    }
    contains_quantile = any_of(
        F.expr(f"floor({position}) < _below + _count AND ceil({position}) >= _below")
        for position in map(_position_sql, quantiles)
    )
    merged_df = checkpoint(
        _rank_bins(_aggregate(quantized_df, bin_keys, agg_exprs), keys).withColumn(
            "_needed", contains_quantile
        )
    )
    unmerged_df = join_lookup(
        quantized_df, merged_df.filter("_needed").select(*bin_keys), bin_keys
    )
    return (
        merged_df.filter("NOT _needed")
        .select(*keys, *_BIN_COLUMNS)
        .union(unmerged_df.select(*keys, *_BIN_COLUMNS))
    )
