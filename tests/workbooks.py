"""Builders for synthetic XLSX workbooks and CSV files used in tests."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _build_relationships_xml(*relationships: tuple[str, str, str]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{RELATIONSHIPS_NS}">{elements}</Relationships>'


def build_workbook(sheets: dict[str, str], shared_strings: str | None = None) -> bytes:
    """Build an XLSX file from each sheet's ``<row>`` XML, numbering parts in reverse sheet order."""
    part_paths = {
        name: f"worksheets/sheet{len(sheets) - n}.xml" for n, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    relationships = [
        (f"r{n}", "worksheet", part_paths[name]) for n, name in enumerate(sheets)
    ]
    files = {
        "_rels/.rels": _build_relationships_xml(
            ("r", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
    }
    for name, rows in sheets.items():
        files[f"xl/{part_paths[name]}"] = (
            f"<worksheet {MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
    if shared_strings is not None:
        relationships.append(("s", "sharedStrings", "/xl/strings.xml"))
        files["xl/strings.xml"] = f"<sst {MAIN_XMLNS}>{shared_strings}</sst>"
    files["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(*relationships)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in files.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def build_inline_string_rows(rows) -> str:
    """Build inline-string row XML without optional cell references. None becomes an empty cell."""

    def build_cell(value) -> str:
        if value is None:
            return "<c/>"
        text = escape(str(value), {"\r": "&#13;"})
        return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'

    return "".join(f"<row>{''.join(map(build_cell, row))}</row>" for row in rows)


def build_csv(rows, line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode()
