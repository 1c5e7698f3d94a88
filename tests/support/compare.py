"""Helpers for order-independent comparison of query results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _strip_timezone(cell: object) -> object:
    return cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_strip_timezone, row)) for row in zip(*columns)]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_float_values, [
        float(f"{cell:.9g}") if isinstance(cell, float) else math.inf for cell in row
    ]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for cell, expected_cell in zip(actual_row, expected_row, strict=True):
            if isinstance(cell, float) and isinstance(expected_cell, float):
                matches = math.isclose(
                    cell, expected_cell, rel_tol=1e-9, abs_tol=tolerance
                )
            else:
                matches = cell == expected_cell and type(cell) is type(expected_cell)
            assert (
                matches
            ), f"{cell!r} instead of {expected_cell!r}:\n{tuple(actual_row)}\n{tuple(expected_row)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, tolerance: float = 1e-9
) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_same_rows(rows_of(df), expected, tolerance)
