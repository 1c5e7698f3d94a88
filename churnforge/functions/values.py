"""Column expressions for null handling, flags and row-wise arithmetic."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks.

    Operators that repeat an expression for every column of a wide table build it as SQL, which takes one
    JVM call where the Column API takes dozens.
    """
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def is_binary(label: Column) -> Column:
    """Check whether a label is 0 or 1; false for null."""
    return null_as_false(label.isin(0, 1))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return null_as_false(condition).cast("bigint")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def row_sum(cols: Iterable[Column]) -> Column:
    """Sum the columns row-wise, ignoring nulls."""
    zero = F.lit(0).cast("bigint")
    return reduce(operator.add, (F.coalesce(col, zero) for col in cols), zero)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row."""
    return row_sum(condition.cast("bigint") for condition in conditions)


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, so the expression stays shallow even for thousands of columns."""
    if len(terms) <= 1:
        return terms[0] if terms else "0L"
    middle = len(terms) // 2
    return f"({_sum_sql(terms[:middle])} + {_sum_sql(terms[middle:])})"


def count_nulls(col_names: Iterable[str]) -> Column:
    """Count nulls across the given columns in each row."""
    return F.expr(_sum_sql([f"bigint({quoted(name)} IS NULL)" for name in col_names]))


def non_finite_cells(col_names: Iterable[str]) -> Column:
    """Count null, NaN and infinite values across the given columns in each row."""
    return F.expr(
        _sum_sql(
            [f"if(abs({quoted(name)}) < double('inf'), 0L, 1L)" for name in col_names]
        )
    )


def total(col: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)
