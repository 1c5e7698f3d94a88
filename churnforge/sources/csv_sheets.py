"""Strict reader for CSV sheets of any size, for jobs that must not run on partial input.

Cells are parsed as in `sources.csv_uploads`, except that doubles may use scientific notation, as exports do.
Any file or record that ingestion would reject raises an error here that names the file.
"""

import csv
import io
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.parsing import PARSERS, parse_number
from churnforge.runtime import files
from churnforge.runtime.parallel import run_concurrently
from churnforge.runtime.scratch import materialize
from churnforge.schema import DOUBLE, SheetLayout
from churnforge.sources import exports, uploads

_HEADER_BYTES = 64 * 1024
_PARSERS = {**PARSERS, DOUBLE: parse_number}


def read_csv_sheet(spark: SparkSession, path: str, layout: SheetLayout) -> DataFrame:
    """Read all `.csv` files at or below `path`, matching each file's columns by layout header or column name."""
    if skipped_file := uploads.find_skipped_files(spark, path, "csv").first():
        raise ValueError(
            f"{skipped_file.path} is refused as {skipped_file.refusal}; ingest sets such files aside"
        )
    paths = [
        file.path for file in uploads.list_files_with_extension(spark, path, "csv")
    ]
    if not paths:
        raise FileNotFoundError(f"the input {path} holds no CSV files")
    paths_by_header = defaultdict(list)
    for file, header in zip(
        paths,
        run_concurrently(spark, [partial(_read_header, spark, file) for file in paths]),
    ):
        paths_by_header[header].append(file)

    dfs = [
        _read_typed_rows(spark, group_paths, header, layout)
        for header, group_paths in paths_by_header.items()
    ]
    sheet_df = materialize(reduce(DataFrame.union, dfs), "csv-sheet")
    if (
        malformed := sheet_df.filter("malformed IS NOT NULL")
        .select("malformed.*")
        .first()
    ):
        raise ValueError(
            f"{malformed.file} has a record with too few or too many fields: {malformed.record[:200]!r}"
        )
    return sheet_df.drop("malformed")


def _read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    leading_text = files.read_first_bytes(spark, path, _HEADER_BYTES).decode(
        "utf-8-sig", errors="replace"
    )
    return tuple(
        next(filter(None, csv.reader(io.StringIO(leading_text, newline=""))), ())
    )


def _read_typed_rows(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    layout: SheetLayout,
) -> DataFrame:
    name_by_header = dict(zip(layout.headers, layout.names))
    fields = {
        name_by_header.get(title, title): F.col(f"field_{index}")
        for index, title in enumerate(header)
    }
    if missing := [
        column.header for column in layout.columns if column.name not in fields
    ]:
        raise ValueError(f"the input {paths[0]} lacks the columns {', '.join(missing)}")
    records = exports.read_fields(spark, paths, len(header))
    # Reference every field: Spark only validates a record's field count when no columns are pruned.
    error_details = F.struct(
        "file",
        F.col("malformed").alias("record"),
        F.array(*records.columns[: len(header)]),
    )
    typed_cols = [
        _PARSERS[data_type](fields[name]).alias(name)
        for name, data_type in layout.types.items()
    ]
    return records.select(
        *typed_cols, F.when(F.isnotnull("malformed"), error_details).alias("malformed")
    )
