"""Column selection and row filtering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from churnforge.functions.values import column, quoted
from churnforge.operators.reshape import aggregate_to_rows


def get_columns_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise include NaN in counts and averages, and sort it highest."""
    float_columns = set(map(quoted, get_columns_by_type(df, DoubleType, FloatType)))
    quoted_names = map(quoted, df.columns)
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if name in float_columns else name
            for name in quoted_names
        )
    )


def resolve_column_names(df: DataFrame, columns: Sequence[str | int]) -> list[str]:
    """Resolve columns given by name or 0-based index to their names."""
    return [df.columns[ref] if isinstance(ref, int) else ref for ref in columns]


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Generate a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    for name in columns:
        df = df.filter(column(name).isNotNull())
    return df


def count_matches(df: DataFrame, conditions: Mapping[str, str | Column]) -> DataFrame:
    """Count the rows matching each named condition in one pass, returning `name, matches, row_count`.

    Each condition is a Column or a SQL expression string. A null result does not count as a match.
    """
    return aggregate_to_rows(
        df,
        (
            {
                "name": name,
                "matches": F.count_if(
                    F.expr(condition) if isinstance(condition, str) else condition
                ),
                "row_count": F.count("*"),
            }
            for name, condition in conditions.items()
        ),
    )
