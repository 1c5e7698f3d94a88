"""Read job inputs by location and format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnforge.operators.selection import nan_to_null
from churnforge.runtime import files
from churnforge.runtime.scratch import materialize
from churnforge.schema import SheetLayout
from churnforge.sources import runs, uploads
from churnforge.sources.csv_sheets import read_csv_sheet
from churnforge.sources.workbooks import decode_workbooks

SHEET_FORMATS = ("parquet", "csv", "xlsx")


def resolve_input_path(spark: SparkSession, location: str) -> str:
    """Return the input path with `@current` resolved. Raise `FileNotFoundError` if it does not exist."""
    path = runs.resolve_path(spark, location)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"the input {location} does not exist")
    return path


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    keep_other_columns: bool = False,
) -> DataFrame:
    """Read a Parquet table and conform it to `schema`. Missing columns raise an error instead of becoming null."""
    raw_df = spark.read.parquet(resolve_input_path(spark, location))
    _require_columns(
        location, [name for name in schema.names if name not in raw_df.columns]
    )
    extra_fields = [
        field
        for field in raw_df.schema
        if keep_other_columns and field.name not in schema.names
    ]
    return nan_to_null(raw_df.to(StructType([*schema, *extra_fields])))


def read_sheet(
    spark: SparkSession,
    location: str,
    layout: SheetLayout,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a customer or product sheet from a Parquet table or a directory of CSV files or workbooks."""
    match file_format:
        case "parquet":
            return read_table(spark, location, layout.schema)
        case "csv":
            return read_csv_sheet(spark, resolve_input_path(spark, location), layout)
        case "xlsx":
            return _read_workbook_sheet(
                spark, resolve_input_path(spark, location), layout
            )
    raise ValueError(
        f"the format must be one of {', '.join(SHEET_FORMATS)}, not {file_format!r}"
    )


def _read_workbook_sheet(
    spark: SparkSession, path: str, layout: SheetLayout
) -> DataFrame:
    """Read all workbooks under `path`. Raise if any is rejected, so a job never silently uses partial input."""
    records = materialize(
        decode_workbooks(uploads.read_folder(spark, path, layout.kind, "xlsx")),
        "workbooks",
    )
    if records.isEmpty():
        raise FileNotFoundError(f"the input {path} holds no workbooks")
    if rejected := uploads.refused_files(records).first():
        raise ValueError(
            f"{rejected.file_name} is refused as {rejected.reason}; ingest sets such files aside"
        )
    return materialize(
        uploads.parse_accepted_rows(records, layout).select(*layout.names),
        "workbook-sheet",
    )


def _require_columns(location: str, missing: list[str]) -> None:
    if missing:
        raise ValueError(f"the input {location} lacks the columns {', '.join(missing)}")
