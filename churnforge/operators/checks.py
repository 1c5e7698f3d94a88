"""Table-level data quality checks. Running them produces a report; raising on failures is a separate step."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.values import total
from churnforge.operators.aggregation import Measure, summarize_grouping_sets
from churnforge.operators.reshape import aggregate_to_rows, create_literal_df
from churnforge.runtime.scratch import checkpoint


class ChecksFailed(Exception):
    """Raised when a table fails its checks. `failures` maps each failed check to its observed count."""

    def __init__(self, dataset_name: str, failures: dict[str, int]) -> None:
        details = ", ".join(
            f"{name} ({observed})" for name, observed in failures.items()
        )
        super().__init__(f"{dataset_name} failed these checks: {details}")
        self.failures = failures


def _is_zero(observed: Column) -> Column:
    return observed == 0


@dataclass(frozen=True)
class Check:
    """A named count, either a table-level aggregate or a constant, and the predicate it must satisfy."""

    name: str
    observed: Column | int
    passes: Callable[[Column], Column] = _is_zero


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks in a single pass and return `check_name, observed, passed` rows."""
    counts = [F.lit(check.observed).cast("bigint") for check in checks]
    return aggregate_to_rows(
        df,
        (
            {"check_name": check.name, "observed": count, "passed": check.passes(count)}
            for check, count in zip(checks, counts)
        ),
    )


def get_failed_checks(report_df: DataFrame) -> dict[str, int]:
    """Return the observed count of each failed check in a `run_checks` report, or in a union of such reports.

    Columns before `check_name` identify what was checked and are prefixed to the name, as in `raw.gaps`.
    """
    num_name_cols = report_df.columns.index("check_name") + 1
    return {
        ".".join(row[:num_name_cols]): row[num_name_cols]
        for row in report_df.filter("NOT passed").collect()
    }


def raise_on_failed_checks(report_df: DataFrame, dataset_name: str) -> None:
    """Raise a `ChecksFailed` listing the report's failed checks, if there are any."""
    if failures := get_failed_checks(report_df):
        raise ChecksFailed(dataset_name, failures)


def enforce_checks(report_df: DataFrame, dataset_name: str) -> DataFrame:
    """Checkpoint the report so it is evaluated once, validate it with `raise_on_failed_checks` and return it."""
    checkpointed_df = checkpoint(report_df)
    raise_on_failed_checks(checkpointed_df, dataset_name)
    return checkpointed_df


def reconcile_row_counts(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], count_col: str
) -> DataFrame:
    """For each grouping set, check whether the per-group counts of `count_col` sum to the table's row count.

    Rows with a null grouping key or a null in `count_col` are missing from the report totals.
    """
    sizes_df = summarize_grouping_sets(
        df, grouping_sets, [Measure("size", count_col, "count")]
    )
    placeholders_df = create_literal_df(
        df.sparkSession,
        [("+".join(grouping), None) for grouping in grouping_sets],
        "dimension string, size bigint",
    )
    return (
        placeholders_df.union(sizes_df.select(F.array_join("dimensions", "+"), "size"))
        .groupBy("dimension")
        .agg(F.count("size").alias("group_count"), total("size").alias("report_total"))
        .withColumn("table_total", df.agg(F.count("*")).scalar())
        .withColumn("lost_rows", F.col("table_total") - F.col("report_total"))
        .withColumn("reconciled", F.col("lost_rows") == 0)
    )
