"""Decode a table of uploaded workbooks into records. See `sources.uploads` for both schemas.

Spark cannot open zip archives, so this is the only step that runs Python on the executors. It only extracts cells;
type conversion is left to Spark. Each sheet is decoded fully in memory, bounded by the XLSX limit of 1,048,576 rows.
"""

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import churnforge
from churnforge.runtime.parallel import repartition_small_scan
from churnforge.schema import LAYOUTS, STRING, SheetLayout
from churnforge.sources import xlsx
from churnforge.sources.uploads import select_decoder_input

_RECORD_DDL = (
    "file_id bigint, file_name string, kind string, position bigint, cells array<string>, refusal string, "
    "row_count bigint"
)
_RECORD_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "kind": pa.string(),
        "position": pa.int64(),
        "cells": pa.list_(pa.string()),
        "refusal": pa.string(),
        "row_count": pa.int64(),
    }
)
_RECORDS_PER_BATCH = 4096
_HEADER_ROW = 1
_SCIENTIFIC_NOTATION_PATTERN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)[eE][+-]?\d+")

SheetRow = tuple[int, list[str | None]]


def decode_workbooks(uploads: DataFrame) -> DataFrame:
    """Decode each workbook into records using the layout for its `kind`. Also supports streaming DataFrames.

    `position` is the worksheet row number, and the file-level record also carries `row_count`. Files are
    rejected as `unknown_kind`, `unreadable`, `no_sheet` or `missing_columns` without failing the job.
    """
    # Pickle the decoder by value so the package does not need to be installed on the executors.
    cloudpickle.register_pickle_by_value(churnforge)
    return repartition_small_scan(select_decoder_input(uploads)).mapInArrow(
        _decode_batches, _RECORD_DDL
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uploads = (
        [value.as_py() for value in upload]
        for batch in batches
        for upload in zip(*batch.columns)
    )
    records = (record for upload in uploads for record in _decode_file(*upload))
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_RECORD_SCHEMA)


def _decode_file(
    file_id: int,
    file_name: str,
    kind: str,
    content: bytes | None,
    rejection_reason: str | None,
) -> Iterator[tuple]:
    rejection_reason, rows = (
        (rejection_reason, []) if rejection_reason else _read_workbook(kind, content)
    )
    yield file_id, file_name, kind, 0, None, rejection_reason, len(rows)
    for position, cells in rows:
        yield file_id, file_name, kind, position, cells, None, None


def _read_workbook(
    kind: str, content: bytes | None
) -> tuple[str | None, list[SheetRow]]:
    """Return `(rejection_reason, rows)`. The whole worksheet is read first, so a corrupt file yields no rows."""
    if kind not in LAYOUTS:
        return "unknown_kind", []
    try:
        rows = _read_layout_rows(content or b"", LAYOUTS[kind])
    except xlsx.SheetNotFoundError:
        return "no_sheet", []
    except xlsx.CorruptWorkbookError:
        return "unreadable", []
    return ("missing_columns", []) if rows is None else (None, rows)


def _read_layout_rows(content: bytes, layout: SheetLayout) -> list[SheetRow] | None:
    """Return the data rows with their cells in layout order, or None if a required header is missing."""
    column_specs, rows = None, []
    for row_number, cells in xlsx.read_sheet_rows(content, layout.tab):
        if row_number == _HEADER_ROW:
            ref_by_header = {header: ref for ref, (header, _) in cells.items()}
            if ref_by_header.keys() >= set(layout.headers):
                column_specs = [
                    (ref_by_header[column.header], column.data_type != STRING)
                    for column in layout.columns
                ]
        elif column_specs:
            rows.append(
                (
                    row_number,
                    [
                        _format_cell(cells.get(ref), is_numeric)
                        for ref, is_numeric in column_specs
                    ],
                )
            )
    return rows if column_specs else None


def _format_cell(cell: xlsx.Cell | None, is_numeric_column: bool) -> str | None:
    """Return the cell text. Numeric cells in numeric columns have exponents expanded, as the parsers reject them."""
    text, is_number = cell or (None, False)
    if is_number and is_numeric_column and _SCIENTIFIC_NOTATION_PATTERN.fullmatch(text):
        return np.format_float_positional(float(text))
    return text
