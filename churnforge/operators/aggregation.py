"""Aggregate named measures over arbitrary dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.values import quoted
from churnforge.operators.quantiles import MEDIAN, Histogram
from churnforge.operators.selection import filter_not_null
from churnforge.runtime.scratch import checkpoint

# SQL templates for each aggregate: over a source column and, if it can be rolled up, over a cube's counts and sums.
_AGGREGATE_TEMPLATES = {
    "rows": "count(*)",
    "count": "count({})",
    "distinct": "count(DISTINCT {})",
    "sum": "coalesce(sum({}), 0)",
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "min": "min({})",
    "max": "max({})",
}
_ROLLUP_TEMPLATES = {
    "rows": "coalesce(sum(_rows), 0)",
    "count": "coalesce(sum({count}), 0)",
    "sum": "coalesce(sum({sum}), 0)",
    "mean": "try_divide(sum({sum}), sum({count}))",
}


@dataclass(frozen=True)
class Measure:
    """A named aggregate of one column. All aggregates except `rows` ignore nulls.

    Supported aggregates are rows, count, distinct, sum, mean, median, quantile, std, min and max. The `quantile`
    field selects the quantile, from 0 to 1. With no values, counts and sums are 0 and the others are null.
    """

    name: str
    column: str
    aggregate: str
    quantile: float | None = None

    def __post_init__(self) -> None:
        if self.aggregate not in (*_AGGREGATE_TEMPLATES, "median", "quantile"):
            raise ValueError(
                f"measure {self.name} has the unknown aggregate {self.aggregate!r}"
            )
        if (self.aggregate == "quantile") != (self.quantile is not None) or not 0 <= (
            self.quantile or 0
        ) <= 1:
            raise ValueError(
                f"measure {self.name}: the aggregate quantile, and only that, takes a number from 0 to 1"
            )


ROW_COUNT = Measure("row_count", "*", "rows")


def summarize(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[Measure],
    keep_null_keys: bool = False,
) -> DataFrame:
    """Aggregate to one row per group, or a single row if `group_cols` is empty, with one column per measure.

    Rows with a null grouping key are dropped unless `keep_null_keys` is set.
    """
    input_df = df if keep_null_keys else filter_not_null(df, group_cols)
    agg_exprs = [
        _aggregate_expr(measure)
        for measure in measures
        if measure.aggregate in _AGGREGATE_TEMPLATES
    ]
    report_df = input_df.groupBy(*group_cols).agg(F.count("*"), *agg_exprs)
    for measure in measures:
        if measure.aggregate not in _AGGREGATE_TEMPLATES:
            report_df = _with_quantile(report_df, input_df, group_cols, measure)
    return report_df.select(*group_cols, *(measure.name for measure in measures))


def _with_quantile(
    report_df: DataFrame,
    input_df: DataFrame,
    group_cols: Sequence[str],
    measure: Measure,
) -> DataFrame:
    quantiles = {
        "_quantile": MEDIAN["median"] if measure.quantile is None else measure.quantile
    }
    quantile_df = Histogram.of_groups(input_df, measure.column, group_cols).summary(
        quantiles
    )
    if not group_cols:
        return report_df.withColumn(
            measure.name, quantile_df.select("_quantile").scalar()
        )
    join_key = F.struct(*group_cols).alias("_group")
    return report_df.select("*", join_key).join(
        quantile_df.select(join_key, F.col("_quantile").alias(measure.name)), "_group"
    )


def unpivot_measures(report_df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot a report's measure columns into `metric, value` rows, casting all values to double."""
    measure_cols = [name for name in report_df.columns if name not in id_cols]
    cast_df = report_df.selectExpr(
        *id_cols, *(f"double({name}) AS {name}" for name in map(quoted, measure_cols))
    )
    return cast_df.unpivot(list(id_cols), None, "metric", "value")


def pivot_measures(
    report_df: DataFrame,
    index_col: str,
    pivot_col: str,
    suffixes: Mapping[object, str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Pivot a report with one row per `index_col` and `pivot_col` to one row per `index_col`.

    `defaults` maps each measure to its fill value for empty cells. Each measure gets a `<measure>_<suffix>`
    column for every pivot value in `suffixes`; other pivot values are ignored.
    """
    agg_exprs = [
        F.coalesce(
            F.max(F.when(F.col(pivot_col) == value, F.col(measure))), F.lit(fill)
        ).alias(f"{measure}_{suffix}")
        for measure, fill in defaults.items()
        for value, suffix in suffixes.items()
    ]
    return report_df.groupBy(index_col).agg(*agg_exprs)


@dataclass(frozen=True)
class Cube:
    """Pre-aggregated counts and sums for every observed combination of dimension values.

    Multiple reports can be rolled up from these cells, sharing a single scan of the table. Only aggregates
    derived from counts and sums are supported: rows, count, sum and mean.
    """

    cells: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, dimensions: Sequence[str], measures: Sequence[Measure]
    ) -> "Cube":
        partials = dict.fromkeys(
            partial
            for measure in measures
            for partial in _get_partial_measures(measure)
        )
        return cls(
            df.groupBy(*dict.fromkeys(dimensions)).agg(
                F.count("*").alias("_rows"), *map(_aggregate_expr, partials)
            )
        )

    def computed(self) -> "Cube":
        """Return the cube with its cells checkpointed, for reuse across actions."""
        return Cube(checkpoint(self.cells))

    def summarize(
        self,
        group_cols: Sequence[str],
        measures: Sequence[Measure],
        keep_null_keys: bool = False,
    ) -> DataFrame:
        """Roll up the cube. Equivalent to calling `summarize` on the source table."""
        cells_df = (
            self.cells if keep_null_keys else filter_not_null(self.cells, group_cols)
        )
        return cells_df.groupBy(*group_cols).agg(*map(_rollup_expr, measures))

    def stacked(
        self, grouping_sets: Sequence[Sequence[str]], measures: Sequence[Measure]
    ) -> DataFrame:
        """Roll up all grouping sets into one table, excluding groups with a null key.

        The `dimensions` array holds each row's grouping columns, and `segments` holds their values as strings.
        """
        string_cols = {
            name: F.col(name).cast("string")
            for grouping in grouping_sets
            for name in grouping
        }
        group_structs = [
            F.struct(
                F.lit(list(grouping)).alias("dimensions"),
                F.array(*(string_cols[name] for name in grouping)).alias("segments"),
            )
            for grouping in grouping_sets
        ]
        exploded_df = self.cells.select("*", F.inline(F.array(*group_structs)))
        non_null_df = exploded_df.filter(
            F.size(F.array_compact("segments")) == F.size("segments")
        )
        return non_null_df.groupBy("dimensions", "segments").agg(
            *map(_rollup_expr, measures)
        )


def _aggregate_expr(measure: Measure) -> Column:
    return F.expr(
        f"{_AGGREGATE_TEMPLATES[measure.aggregate].format(quoted(measure.column))} AS {quoted(measure.name)}"
    )


def _get_partial_measures(measure: Measure) -> list[Measure]:
    """Return the partial aggregates a cube needs in order to roll up `measure`."""
    required = {"count": ["count"], "sum": ["sum"], "mean": ["count", "sum"]}.get(
        measure.aggregate, []
    )
    return [
        Measure(f"_{aggregate}_{measure.column}", measure.column, aggregate)
        for aggregate in required
    ]


def _rollup_expr(measure: Measure) -> Column:
    if measure.aggregate not in _ROLLUP_TEMPLATES:
        raise ValueError(
            f"the aggregate {measure.aggregate!r} of {measure.name} cannot be rolled up from cells"
        )
    partials = {
        partial.aggregate: quoted(partial.name)
        for partial in _get_partial_measures(measure)
    }
    return F.expr(
        f"{_ROLLUP_TEMPLATES[measure.aggregate].format(**partials)} AS {quoted(measure.name)}"
    )


def summarize_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate multiple grouping sets in a single scan; see `Cube.stacked`."""
    dimensions = [name for grouping in grouping_sets for name in grouping]
    return Cube.of(df, dimensions, measures).stacked(grouping_sets, measures)
