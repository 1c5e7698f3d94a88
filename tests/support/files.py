"""Builders for synthetic uploads, and simple, unoptimized reference readers for uploads and job output."""

import csv
import io
import json
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from churnforge.schema import BIGINT, STRING, SheetLayout

NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCellXml(str):
    """A cell given as the XML that follows its address, such as `t="e"><v>#REF!</v>`."""


def make_upload(file_id: int, kind: str, content: bytes | None) -> dict:
    uploaded_at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    return {
        "file_id": file_id,
        "file_name": f"{file_id}",
        "kind": kind,
        "uploaded_at": uploaded_at,
        "content": content,
    }


def read_uploads(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _build_cell_xml(address: str, value: object, shared_strings: list[str]) -> str:
    if isinstance(value, RawCellXml):
        return f'<c r="{address}" {value}</c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, str):
        shared_strings.append(f'<si><t xml:space="preserve">{escape(value)}</t></si>')
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def _build_relationships_xml(relationships: Mapping[str, str]) -> str:
    elements = (
        f'<Relationship Id="{target}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for target, rel_type in relationships.items()
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence[object]]], cut_sheets_at: int | None = None
) -> bytes:
    """Build an xlsx file whose worksheet ZIP members are numbered in reverse tab order."""
    shared_strings, members, sheet_paths = [], {}, {}
    for sheet_number, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        rows_xml = ""
        for row_number, row in enumerate(rows, 1):
            cells = (
                _build_cell_xml(
                    f"{chr(ord('A') + i)}{row_number}", value, shared_strings
                )
                for i, value in enumerate(row)
            )
            rows_xml += f'<row r="{row_number}">{"".join(cells)}</row>'
        sheet_paths[name] = f"worksheets/sheet{sheet_number}.xml"
        sheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        members[f"xl/{sheet_paths[name]}"] = sheet_xml[:cut_sheets_at]
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="{target}"/>'
        for name, target in sheet_paths.items()
    )
    members["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
    )
    members["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    members["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(
        {
            **dict.fromkeys(sheet_paths.values(), "worksheet"),
            "/xl/sharedStrings.xml": "sharedStrings",
        }
    )
    members["_rels/.rels"] = _build_relationships_xml(
        {"xl/workbook.xml": "officeDocument"}
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in members.items():
            package.writestr(name, text)
    return buffer.getvalue()


def read_sheet_cells(
    content: bytes | None, layout: SheetLayout
) -> tuple[str, dict[int, dict[str, str | None]]]:
    """Return a workbook's load status and its data cells, keyed by row number and then by column header."""
    try:
        package = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return "unreadable", {}

    def find_elements(member: str, tag: str) -> list[minidom.Element]:
        exists = member in package.namelist()
        return (
            minidom.parseString(package.read(member)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    sheets = [
        sheet
        for sheet in find_elements("xl/workbook.xml", "sheet")
        if layout.tab in (None, sheet.getAttribute("name"))
    ]
    if not sheets:
        return "no_sheet", {}
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    sheet_rel = next(
        rel
        for rel in relationships
        if rel.getAttribute("Id") == sheets[0].getAttribute("r:id")
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells_by_row = {}
    for cell in find_elements("xl/" + sheet_rel.getAttribute("Target"), "c"):
        column_ref, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v") or get_text(cell, "t")
        value = shared_strings[int(raw_value)] if cell_type == "s" else raw_value
        cells_by_row.setdefault(int(row_number), {})[column_ref] = (
            None if cell_type == "e" else value
        )
    header = cells_by_row.pop(1, {})
    if not set(layout.headers) <= set(header.values()):
        return "missing_columns", {}
    rows = {
        row_number: {name: row.get(column_ref) for column_ref, name in header.items()}
        for row_number, row in cells_by_row.items()
    }
    return "loaded", rows


def parse_csv_records(content: bytes | None) -> list[list[str]]:
    """Return a CSV file's header and records, or an empty list if it is not valid UTF-8."""
    try:
        text = (content or b"").decode("utf-8-sig")
    except UnicodeDecodeError:
        return []
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def cast_cells(
    cells: Mapping[str, str | None], layout: SheetLayout
) -> Iterator[object]:
    for column in layout.columns:
        text = cells[column.header] or ""
        if column.data_type == STRING:
            yield None if text in NULL_MARKERS else text
        elif not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text):
            yield None
        elif column.data_type == BIGINT:
            yield int(Decimal(text)) if Decimal(text) == int(Decimal(text)) else None
        else:
            yield float(text)


def read_csv_output(folder: str) -> list[dict[str, str]]:
    """Read a CSV dataset's records in file order, asserting that every file starts with a UTF-8 BOM."""
    records = []
    for part_file in sorted(Path(folder).glob("*.csv")):
        assert part_file.read_bytes().startswith(b"\xef\xbb\xbf")
        header, *rows = parse_csv_records(part_file.read_bytes())
        records += [dict(zip(header, row, strict=True)) for row in rows]
    return records


def read_json_output(folder: str) -> list[dict]:
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def list_datasets(folder: str) -> set[str]:
    return {
        entry.name
        for entry in Path(folder).iterdir()
        if not entry.name.startswith(("_", "."))
    }
