"""Parses a single XLSX file (ECMA-376) inside a task, using only the standard library.

This module is shipped to the executors with the task, so it imports nothing from this package.
"""

import posixpath
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from io import BytesIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

# Epochs of the default 1900 date system and of the 1904 system that a workbook may use instead.
_EPOCH = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream a part's elements with the given tag, without loading all of its XML into memory."""
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _get_child_text(parent: Element, suffix: str) -> str:
    return "".join(child.text or "" for child in parent if child.tag.endswith(suffix))


def _parse_rich_text(item: Element) -> str:
    """Extract plain or rich text, ignoring any phonetic hints."""
    runs = [run for run in item if run.tag.endswith("}r")]
    return "".join(_get_child_text(element, "}t") for element in (item, *runs))


def _format_serial_date(serial: str, epoch: datetime) -> str:
    """Format a serial date as a timestamp. Invalid values pass through for cleaning to flag."""
    try:
        seconds = (Decimal(serial) * 86400).quantize(Decimal(1), ROUND_HALF_UP)
        return (epoch + timedelta(seconds=int(seconds))).isoformat(" ")
    except (ArithmeticError, ValueError):
        return serial


def _get_cell_text(
    cell: Element | None, strings: list[str], epoch: datetime | None
) -> str | None:
    """Return cell text, or None if missing, empty or an error. With an epoch, numbers are dates."""
    cell_type = "e" if cell is None else cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(_parse_rich_text(item) for item in cell) or None
    if cell_type == "e" or not (raw_value := _get_child_text(cell, "}v")):
        return None
    if cell_type == "s":
        return strings[int(raw_value)] or None
    return (
        _format_serial_date(raw_value, epoch)
        if epoch and cell_type == "n"
        else raw_value
    )


def _index_cells_by_column(row: Element) -> dict[int, Element]:
    """Map 1-based column indexes to cells. A cell without a reference follows the previous one."""
    cells, column = {}, 0
    for cell in row:
        explicit_column = 0
        for letter in cell.get("r", "").rstrip("0123456789"):
            explicit_column = explicit_column * 26 + ord(letter) - ord("A") + 1
        column = explicit_column or column + 1
        cells[column] = cell
    return cells


def read_first_sheet(
    file_bytes: bytes, headers: Sequence[str], date_header: str
) -> dict[int, list[str | None]]:
    """Return the values under the given headers, keyed by row number, skipping rows with none.

    Raises if the file is unreadable or a header is missing from row 1. The result size is bounded
    by the XLSX limit of about a million rows per sheet.
    """
    with ZipFile(BytesIO(file_bytes)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        first_sheet = workbook.find("{*}sheets/{*}sheet")
        sheet_part = next(
            parts[rel_id]
            for name, rel_id in first_sheet.items()
            if name.endswith("}id")
        )
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true") for item in workbook
        )
        epochs = {date_header: _EPOCH_1904 if uses_1904_epoch else _EPOCH}
        strings = []
        if parts.get("sharedStrings") in archive.namelist():
            strings = [
                _parse_rich_text(item)
                for item in _iter_elements(archive, parts["sharedStrings"], "si")
            ]

        column_by_header, rows, row_number = {}, {}, 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells = _index_cells_by_column(row)
            if row_number == 1:
                for column in sorted(cells):
                    column_by_header.setdefault(
                        _get_cell_text(cells[column], strings, None), column
                    )
                continue
            values = [
                _get_cell_text(
                    cells.get(column_by_header.get(header)), strings, epochs.get(header)
                )
                for header in headers
            ]
            if any(values):
                rows[row_number] = values
    if missing := [header for header in headers if header not in column_by_header]:
        raise LookupError(f"row 1 lacks {', '.join(missing)}")
    if rows and not 1 < min(rows) <= max(rows) < 2**31:
        raise ValueError("row number out of range")
    return rows
