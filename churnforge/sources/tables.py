"""Load the shop's Parquet tables, stored in a single data directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from churnforge.operators.selection import nan_to_null
from churnforge.schema import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table with its declared schema, converting NaN to null."""
    return nan_to_null(
        spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))
    )


def load_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table as stored, without applying its declared schema or converting values."""
    return spark.read.parquet(table_path(data_dir, table))
