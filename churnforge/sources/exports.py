"""Read and write spreadsheet-compatible CSV that round-trips losslessly, and write JSON Lines."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spreadsheet applications only detect UTF-8 if the file starts with a BOM.
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both an empty field and "" as null unless `nullValue` is set to something else.
# This sentinel uses a Unicode noncharacter, which should not appear in real data.
_UNUSED_NULL_TEXT = chr(0xFFFF) * 2


def write_csv(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write UTF-8 CSV in parallel, starting every part file with a BOM and the header.

    `headers` maps column names to custom headers. Nulls are written as empty fields, and empty strings as `""`.
    """
    header_by_name = {name: (headers or {}).get(name, name) for name in df.columns}
    first_data_col = next(name for name in df.columns if name not in partition_by)
    header_by_name[first_data_col] = BYTE_ORDER_MARK + header_by_name[first_data_col]
    df.toDF(*header_by_name.values()).write.partitionBy(*partition_by).csv(
        path, lineSep="\n", **_DIALECT
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, matching columns to `schema` by position."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        lineSep="\n",
        nullValue=_UNUSED_NULL_TEXT,
        **_DIALECT,
    )


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read well-formed CSV files of any size that share one header, as strings or with inferred types.

    A header mismatch fails the read. Use `sources.csv_uploads` for files from mixed sources.
    """
    return spark.read.csv(
        path, multiLine=True, inferSchema=infer_types, enforceSchema=False, **_DIALECT
    )


def read_fields(spark: SparkSession, paths: Sequence[str], width: int) -> DataFrame:
    """Read the data rows of `paths`, without glob expansion, as `width` string columns named `field_<number>`.

    `file` is the source path. `malformed` holds the raw record if its field count is not `width`, otherwise null.
    """
    schema = ", ".join(
        f"{name} string"
        for name in [*(f"field_{index}" for index in range(width)), "malformed"]
    )
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    records = spark.read.csv(
        escaped_paths,
        schema,
        multiLine=True,
        columnNameOfCorruptRecord="malformed",
        **_DIALECT,
    )
    return records.withColumn("file", F.col("_metadata.file_path"))


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields."""
    df.write.json(path, ignoreNullFields=False)
