"""Reading the cells of one tab of one xlsx workbook, inside a task."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

_CHUNK_BYTES = 1 << 18
_MAX_ROWS = 1_048_576
_SUPPORTED_COMPRESSIONS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)

# A cell's stored text, which is None for an error value, and whether it was stored as a number.
Cell = tuple[str | None, bool]

# How arbitrary bytes fail: in the archive, its compression or encryption, the XML, or on a lookup in it.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    OverflowError,
)


class CorruptWorkbookError(Exception):
    """The bytes are not an intact workbook."""


class SheetNotFoundError(Exception):
    """The workbook is intact but lacks the wanted tab."""


def read_sheet_rows(
    content: bytes, tab: str | None
) -> Iterator[tuple[int, dict[str, Cell]]]:
    """Yield the number of each row that has a value, and its cells by column letters.

    `tab` is a tab's name, or None for the first one in tab order.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            if any(
                member.compress_type not in _SUPPORTED_COMPRESSIONS
                for member in package.infolist()
            ):
                raise CorruptWorkbookError("compressed in a way that workbooks are not")
            if damaged := package.testzip():
                raise CorruptWorkbookError(f"damaged member {damaged}")
            yield from _parse_rows(package, tab)
    except _CORRUPTION_ERRORS as error:
        raise CorruptWorkbookError(str(error)) from error


def _parse_rows(
    package: zipfile.ZipFile, tab: str | None
) -> Iterator[tuple[int, dict[str, Cell]]]:
    workbook = _read_relationships(package, "")["officeDocument"]
    parts = _read_relationships(package, workbook)
    sheet = parts[_find_sheet_relationship_id(package, workbook, tab)]
    strings = parts.get("sharedStrings")
    shared = (
        [_extract_text(item) for item in _iter_children(package, strings, "{*}sst")]
        if strings
        else []
    )

    row_number = 0
    for row in _iter_children(package, sheet, "{*}worksheet/{*}sheetData"):
        row_number = int(row.get("r", row_number + 1))
        if not 1 <= row_number <= _MAX_ROWS:
            raise CorruptWorkbookError(f"a sheet has no row {row_number}")
        if cells := _parse_cells(row, shared):
            yield row_number, cells


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The members that a part links to, both by link id and by the last word of the link's type."""
    folder, name = posixpath.split(part)
    parts = {}
    for link in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join("/", folder, link.attrib["Target"])
        ).lstrip("/")
        parts[link.attrib["Id"]] = parts[posixpath.basename(link.attrib["Type"])] = (
            member
        )
    return parts


def _find_sheet_relationship_id(
    package: zipfile.ZipFile, workbook: str, tab: str | None
) -> str:
    for sheet in ElementTree.fromstring(package.read(workbook)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        if tab in (None, sheet.get("name")):
            return {
                attribute.rpartition("}")[2]: value
                for attribute, value in sheet.items()
            }["id"]
    raise SheetNotFoundError(tab)


def _iter_children(
    package: zipfile.ZipFile, member: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of one element of a member, holding only a chunk of its XML at a time."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(member) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                # The last child may go on in the next chunk.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _get_namespace(element: Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _extract_text(item: Element) -> str:
    """Plain or rich text, without its phonetic guides."""
    namespace = _get_namespace(item)
    return "".join(
        [
            piece.findtext(namespace + "t", "")
            for piece in (item, *item.findall(namespace + "r"))
        ]
    )


def _parse_cells(row: Element, shared: list[str]) -> dict[str, Cell]:
    cell_tag, value_tag, inline_tag = (
        _get_namespace(row) + name for name in ("c", "v", "is")
    )
    cells, letters = {}, ""
    for cell in row.findall(cell_tag):
        letters = cell.get("r", "").rstrip("0123456789") or _next_column(letters)
        kind = cell.get("t", "n")
        stored = cell.findtext(value_tag)
        if not stored:
            if (inline := cell.find(inline_tag)) is not None:
                cells[letters] = _extract_text(inline), False
        elif kind == "s":
            cells[letters] = shared[int(stored)], False
        else:
            cells[letters] = None if kind == "e" else stored, kind == "n"
    return cells


def _next_column(letters: str) -> str:
    """Where a cell without an address stands: B after A, and AA after Z."""
    if not letters:
        return "A"
    head, last = letters[:-1], letters[-1]
    return _next_column(head) + "A" if last == "Z" else head + chr(ord(last) + 1)
