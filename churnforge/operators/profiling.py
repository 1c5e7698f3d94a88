"""Data profiling: null counts, distinct counts, value frequencies and summary statistics.

Each profile takes a single pass over the table, regardless of how many columns it covers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.labels import first_match
from churnforge.functions.values import column, percentage, quoted
from churnforge.operators import sketches
from churnforge.operators.ordering import descending, number_report_rows
from churnforge.operators.quantiles import Histogram
from churnforge.operators.reshape import create_literal_df
from churnforge.runtime.scratch import checkpoint


def build_null_report(df: DataFrame) -> DataFrame:
    """Return one row per column: `column_name, ordinal, data_type, row_count, non_null_count, null_count`."""
    counts_df = df.agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.count, map(column, df.columns))).alias("counts"),
    )
    per_column_df = counts_df.select(
        "row_count", F.posexplode("counts").alias("ordinal", "non_null_count")
    )
    null_count = (F.col("row_count") - F.col("non_null_count")).alias("null_count")
    return per_column_df.select(
        *_column_metadata_exprs(df), "row_count", "non_null_count", null_count
    )


@dataclass(frozen=True)
class CellCounts:
    """Value counts for every column of a table, from which several profiles can be derived without a rescan.

    `counts` has the column's `ordinal`, the count (`cells`) and one value column, or slot, per data type,
    so values never need to be cast to strings.
    """

    table: DataFrame
    counts: DataFrame
    slots: Mapping[str, str]

    @classmethod
    def of(cls, df: DataFrame, weight: str | None = None) -> "CellCounts":
        """Count values per column, weighting rows by the optional `weight` column. `stored_cells` is unweighted."""
        table = df.drop(weight) if weight else df
        data_types = dict.fromkeys(data_type for _, data_type in table.dtypes)
        slots = {
            data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
        }

        def build_value_struct(name: str, column_type: str) -> Column:
            slot_exprs = {
                slot: f"CAST(NULL AS {data_type})" for data_type, slot in slots.items()
            }
            slot_exprs[slots[column_type]] = quoted(name)
            return F.expr(
                "struct("
                + ", ".join(f"{expr} AS {slot}" for slot, expr in slot_exprs.items())
                + ")"
            )

        exploded_values = F.posexplode(
            F.array(*(build_value_struct(*field) for field in table.dtypes))
        ).alias("ordinal", "cell")
        weighted_df = df.select(
            exploded_values, (column(weight) if weight else F.lit(1)).alias("weight")
        )
        grouped = weighted_df.select("ordinal", "cell.*", "weight").groupBy(
            "ordinal", *slots.values()
        )
        return cls(
            table,
            grouped.agg(
                F.sum("weight").alias("cells"), F.count("*").alias("stored_cells")
            ),
            slots,
        )

    def computed(self) -> "CellCounts":
        """Return a copy with the counts checkpointed for reuse across actions."""
        return replace(self, counts=checkpoint(self.counts))

    def unweighted(self) -> "CellCounts":
        return replace(
            self, counts=self.counts.withColumn("cells", F.col("stored_cells"))
        )

    def quality_report(self) -> DataFrame:
        """Return `column_name, ordinal, data_type, null_count, null_pct` and the exact `distinct_count` per column."""
        is_not_null = F.expr(
            " OR ".join(f"{slot} IS NOT NULL" for slot in self.slots.values())
        )
        placeholders_df = create_literal_df(
            self.table.sparkSession,
            [(ordinal, False, 0) for ordinal in range(len(self.table.columns))],
            "ordinal int, present boolean, cells bigint",
        )
        null_count = F.sum(F.when(~F.col("present"), F.col("cells")))
        return (
            placeholders_df.union(self.counts.select("ordinal", is_not_null, "cells"))
            .groupBy("ordinal")
            .agg(
                null_count.alias("null_count"),
                F.bround(percentage(null_count, F.sum("cells")), 2).alias("null_pct"),
                F.count_if("present").alias("distinct_count"),
            )
            .select(
                *_column_metadata_exprs(self.table),
                "null_count",
                "null_pct",
                "distinct_count",
            )
        )

    def frequencies(self, columns: Sequence[str], as_type: str = "string") -> DataFrame:
        """Return the same result as the module-level `frequencies`, with values cast to `as_type`."""
        data_types = dict(self.table.dtypes)
        value = F.coalesce(
            *(F.col(self.slots[data_types[name]]).cast(as_type) for name in columns)
        ).alias("value")
        selected_df = self.counts.filter(
            F.col("ordinal").isin([self.table.columns.index(name) for name in columns])
        )
        return selected_df.select(
            _column_metadata_exprs(self.table)[0],
            value,
            F.col("cells").alias("row_count"),
        )

    def histogram(self, columns: Sequence[str]) -> Histogram:
        return Histogram.of_frequencies(self.frequencies(columns, "double"), columns)


def quality_report(df: DataFrame) -> DataFrame:
    """See `CellCounts.quality_report`. Value counts are partially aggregated before the shuffle."""
    return CellCounts.of(df).quality_report()


def _column_metadata_exprs(df: DataFrame) -> list[Column]:
    """Return expressions for the name, position and type of the `df` column at a report row's `ordinal`."""
    names, data_types = zip(*df.dtypes)
    ordinal = F.col("ordinal")
    return [
        F.lit(list(names))[ordinal].alias("column_name"),
        ordinal.cast("bigint").alias("ordinal"),
        F.lit(list(data_types))[ordinal].alias("data_type"),
    ]


def build_approximate_quality_report(df: DataFrame) -> DataFrame:
    """Return `column_name, row_count, null_count` and the sketch-based `approx_distinct` per column."""
    count_aggs = {
        f"count_{ordinal}": sketches.exact_count(name)
        for ordinal, name in enumerate(df.columns)
    }
    distinct_aggs = {
        f"distinct_{ordinal}": sketches.distinct_count(name)
        for ordinal, name in enumerate(df.columns)
    }
    stats_df = sketches.aggregate_two_phase(
        df, [], {"row_count": sketches.exact_count(), **count_aggs, **distinct_aggs}
    )
    column_stats = F.arrays_zip(
        F.array(*count_aggs).alias("present"), F.array(*distinct_aggs).alias("distinct")
    )
    return stats_df.select(
        "row_count", F.posexplode(column_stats).alias("ordinal", "found")
    ).select(
        _column_metadata_exprs(df)[0],
        "row_count",
        F.expr("row_count - found.present AS null_count"),
        F.expr("found.distinct AS approx_distinct"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize the given numeric columns: `column_name, value_count, mean, std, min, q1, median, q3, max`.

    `std` is the sample standard deviation, and the quartiles are exact.
    """
    count = F.col("value_count")
    std = F.when(count > 1, F.sqrt(F.col("squared_deviation") / (count - 1))).alias(
        "std"
    )
    summary_df = Histogram.of_columns(df, columns).summary()
    return summary_df.select(
        "column_name", "value_count", "mean", std, "min", "q1", "median", "q3", "max"
    )


def frequencies(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return `column_name, value, row_count` for each distinct value in the given columns, including null.

    Values are cast to strings. If `weight` is given, each row is weighted by that column.
    """
    cast_exprs = (f"string({name}) AS {name}" for name in map(quoted, columns))
    strings_df = df.selectExpr(
        f"{quoted(weight) if weight else 1} AS _weight", *cast_exprs
    )
    unpivoted_df = strings_df.unpivot("_weight", None, "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.sum("_weight").alias("row_count")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `frequencies` of non-null values, with a per-column `sort_order`, most frequent first."""
    return rank_frequencies(frequencies(df, columns))


def rank_frequencies(counts_df: DataFrame) -> DataFrame:
    """Compute `value_counts` from precomputed `frequencies`."""
    return number_report_rows(
        counts_df.filter("value IS NOT NULL"),
        [descending("row_count"), "value"],
        within=["column_name"],
    )


def compute_relative_frequencies(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the `frequencies` with each value's `share` of the total row count."""
    total_rows = df.agg(F.sum(column(weight)) if weight else F.count("*")).scalar()
    return frequencies(df, columns, weight).withColumn(
        "share", F.col("row_count") / total_rows
    )


def compare_domains(
    df: DataFrame, domains: Mapping[str, Sequence[object]]
) -> DataFrame:
    """Return the `frequencies` of observed and expected values, with a `status` of ok, unexpected or missing."""
    expected_df = create_literal_df(
        df.sparkSession,
        [
            (name, str(value), 0, True)
            for name, values in domains.items()
            for value in values
        ],
        "column_name string, value string, row_count bigint, expected boolean",
    )
    observed_df = frequencies(df, list(domains)).withColumn("expected", F.lit(False))
    row_count = F.sum("row_count")
    status = first_match(
        [(~F.bool_or("expected"), "unexpected"), (row_count == 0, "missing")], "ok"
    )
    combined_df = observed_df.unionByName(expected_df)
    return combined_df.groupBy("column_name", "value").agg(
        row_count.alias("row_count"), status.alias("status")
    )
