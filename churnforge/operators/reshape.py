"""Helpers for building long-format report tables."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of configuration or fitted values, embedded as a literal in the query plan.

    Unlike `createDataFrame` on a list, reading it does not start a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def aggregate_to_rows(df: DataFrame, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Compute multiple global aggregates in one pass and reshape them into the given rows.

    Each row maps output column names to an aggregate expression or a constant.
    """
    rows = list(rows)
    name_literals = {name: F.lit(name) for name in rows[0]}
    structs = [
        F.named_struct(
            *(arg for name in row for arg in (name_literals[name], F.lit(row[name])))
        )
        for row in rows
    ]
    # The count forces a single-row aggregation even when every value is a constant.
    return df.agg(F.array(*structs).alias("rows"), F.count("*")).select(
        F.inline("rows")
    )


def union_with_tag(dfs_by_name: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each source's name in `tag_col`. Missing columns become null."""
    tagged_dfs = (
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
