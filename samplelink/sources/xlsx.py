"""Parse cell values from ``.xlsx`` bytes, since Spark has no built-in reader for the format.

This module imports nothing else from the package, so it can be serialized with the task and the
library does not need to be installed on executors.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

RECORDS_PER_BATCH = 10_000

# Worksheet size limits of the XLSX format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# XLSX escapes control characters (e.g. _x000D_) because XML cannot represent them.
ESCAPE_PATTERN = re.compile("_x(00[0-9A-Fa-f]{2})_")

# Exceptions raised when unzipping or parsing corrupt, encrypted or non-XLSX content.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode batches of delivered files into batches of records, for use with ``mapInArrow``."""
    records = (
        record
        for batch in batches
        for row_index in range(batch.num_rows)
        for record in _iter_records(batch.slice(row_index, 1).to_pylist()[0])
    )
    while chunk := list(islice(records, RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _iter_records(delivery: dict) -> Iterator[dict]:
    content = delivery.pop("content")
    read_options = delivery.pop("reading")
    if not content:
        yield delivery | {"problem": "no_content"}
        return
    try:
        sheet_name, rows = read_sheet(content, read_options["sheet_name"])
    except CORRUPT_FILE_ERRORS as error:
        yield delivery | {"problem": f"bad_workbook: {error}"}
        return
    headers = rows.setdefault(1, {})
    selected_columns = [
        min(
            (column for column, header in headers.items() if header in aliases),
            default=0,
        )
        for aliases in read_options["spellings"]
    ]
    for row_number, cells in rows.items():
        columns = sorted(cells)
        yield delivery | {
            "sheet_name": sheet_name,
            "source_row": row_number,
            "column_numbers": columns,
            "headers": [headers.get(column) for column in columns],
            "fields": [cells[column] for column in columns],
            "named": [cells.get(column) for column in selected_columns],
        }


def read_sheet(
    content: bytes, preferred_sheet: str
) -> tuple[str, dict[int, dict[int, str]]]:
    """Read the preferred sheet, or else the first. Return its name and values by row and column."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        part_paths = _read_relationships(archive, workbook_path)
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        # The XML namespace differs between Strict and Transitional OOXML.
        namespace = workbook.tag.removesuffix("workbook")
        sheets = list(workbook.iter(f"{namespace}sheet"))
        sheet = next(
            (sheet for sheet in sheets if sheet.get("name") == preferred_sheet),
            sheets[0],
        )
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        shared_strings = []
        if "sharedStrings" in part_paths:
            items = _iter_elements(
                archive, part_paths["sharedStrings"], f"{namespace}si"
            )
            shared_strings = [_text(item, namespace) for item in items]
        rows, row_number = {}, 0
        for row in _iter_elements(
            archive, part_paths[attributes["id"]], f"{namespace}row"
        ):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number <= MAX_ROWS:
                raise ValueError(f"row {row_number} lies outside the sheet")
            if cells := _parse_row_cells(row, shared_strings, namespace):
                rows[row_number] = cells
        return attributes["name"], rows


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship target paths of ``part``, keyed by both ID and type."""
    part_dir, part_name = posixpath.split(part)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(part_dir, f"_rels/{part_name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(part_dir, rel.attrib["Target"])
        ).lstrip("/")
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_row_cells(
    row: Element, shared_strings: list[str], namespace: str
) -> dict[int, str]:
    values, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        if value := _parse_cell_value(cell, shared_strings, namespace).strip(" \t"):
            values[column] = value
    return values


def _parse_column_number(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= column_number <= MAX_COLUMNS:
        raise ValueError(f"cell {cell_ref} lies outside the sheet")
    return column_number


def _parse_cell_value(cell: Element, shared_strings: list[str], namespace: str) -> str:
    raw_value = cell.findtext(f"{namespace}v", "")
    match cell.get("t"):
        case "e":
            return ""
        case "s" if raw_value:
            return shared_strings[int(raw_value)]
        case "inlineStr":
            return "".join([_text(item, namespace) for item in cell])
    return _unescape(raw_value)


def _text(item: Element, namespace: str) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    runs = [item, *item.findall(f"{namespace}r")]
    return _unescape("".join([run.findtext(f"{namespace}t", "") for run in runs]))


def _unescape(text: str) -> str:
    return (
        ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
