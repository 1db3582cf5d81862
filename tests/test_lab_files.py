"""Test raw file ingestion against pure Python reference parsers and handwritten examples."""

import csv
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from xml.dom import minidom

import pytest

from samplelink import jobs
from samplelink.schemas import FULL_SHEET_SCHEMA, SOURCE_SCHEMAS, VIAL_COLUMNS
from samplelink.sources.lab_files import SAMPLE_HEADERS
from samplelink.sources.tables import InboxSource
from samplelink.statements import build_statement
from samplelink.study import LAYOUTS
from tests.comparing import assert_same_rows, run_sql
from tests.tables import read_rows, write_tables
from tests.workbooks import build_csv, build_inline_string_rows, build_workbook

SAMPLE_SET_COLUMNS = ["file_id", "file_name", "source_row", *list(SAMPLE_HEADERS)[:-1]]


def read_workbook(content):
    """Return the selected sheet's name and non-empty rows, using a different XML parser than the jobs."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    sheet_rel_ids = {
        sheet.getAttribute("name"): sheet.getAttribute("r:id")
        for sheet in find_elements("workbook.xml", "sheet")
    }
    sheet_name = (
        "Updated Data" if "Updated Data" in sheet_rel_ids else next(iter(sheet_rel_ids))
    )
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    (part,) = [
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == sheet_rel_ids[sheet_name]
    ]
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )
    rows = {1: []}
    for position, row in enumerate(find_elements(part, "row"), 1):
        fields = [""] * 26
        for column, cell in enumerate(row.getElementsByTagName("c")):
            cell_type = cell.getAttribute("t")
            value = get_text(cell, "v") + get_text(cell, "t")
            column = (
                ord(cell.getAttribute("r")[0]) - ord("A")
                if cell.hasAttribute("r")
                else column
            )
            fields[column] = (
                shared_strings[int(value)]
                if cell_type == "s"
                else "" if cell_type == "e" else value
            )
        if any(field.strip(" \t") for field in fields):
            rows[int(row.getAttribute("r") or position)] = fields
    return sheet_name, rows


def read_file(file):
    """Return the sheet name, headers and records of a lab file, or None if it is unreadable."""
    if not file["content"] or not file["file_name"].endswith((".csv", ".xlsx")):
        return None
    try:
        if file["file_name"].endswith(".xlsx"):
            sheet_name, rows = read_workbook(file["content"])
        else:
            reader = csv.reader(
                io.StringIO(file["content"].decode("utf-8-sig"), newline="")
            )
            sheet_name, rows = None, {1: []} | dict(enumerate(filter(None, reader), 1))
    except (zipfile.BadZipFile, UnicodeDecodeError):
        return None
    rows = {
        row_number: [field.strip(" \t") for field in fields]
        for row_number, fields in rows.items()
    }
    null_values = ("",) if sheet_name else ("", "NA")
    headers = rows.pop(1)
    return (
        sheet_name,
        headers,
        {n: [None if f in null_values else f for f in row] for n, row in rows.items()},
    )


def iter_records(files):
    for file in files:
        if parsed := read_file(file):
            sheet_name, headers, rows = parsed
            for row_number, fields in rows.items():
                yield file | {
                    "source_row": row_number,
                    "sheet_name": sheet_name,
                }, headers, fields


def get_first_matching_field(headers, fields, aliases):
    return next(
        (field for header, field in zip(headers, fields) if header in aliases), None
    )


def try_convert(convert, text):
    try:
        return convert(text)
    except (TypeError, ValueError):
        return None


def as_date(text):
    if re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        return date.fromisoformat(text)
    serial = int(float(text))
    return date(1899, 12, 30) + timedelta(serial) if 61 <= serial <= 2958465 else None


def iter_samples(files):
    for metadata, headers, fields in iter_records(files):
        if len(fields) == len(headers):
            row = {
                name: get_first_matching_field(headers, fields, aliases)
                for name, aliases in SAMPLE_HEADERS.items()
            }
            for name, convert in (
                ("sample_date", as_date),
                ("weight", float),
                ("sheet_year", int),
            ):
                row[name] = try_convert(convert, row[name])
            yield metadata | row


def select_columns(rows, columns):
    return [tuple(row[name] for name in columns) for row in rows]


def named(files, pattern):
    return [file for file in files if re.search(pattern, file["file_name"])]


def get_latest_deliveries(files):
    sorted_files = sorted(
        files, key=lambda file: (file["received_at"] or datetime.min, file["file_id"])
    )
    return list({file["file_name"]: file for file in sorted_files}.values())


def get_current_samples(files):
    return select_columns(
        iter_samples(get_latest_deliveries(filter(read_file, named(files, "2010")))),
        SAMPLE_SET_COLUMNS,
    )


@pytest.fixture
def files(source):
    return read_rows(source, "lab_files")


def test_workbook_cells_match_reference(spark, source, files):
    expected = [
        (
            metadata["file_id"],
            metadata["sheet_name"],
            metadata["source_row"],
            n,
            header or None,
            field,
        )
        for metadata, headers, fields in iter_records(named(files, r"\.xlsx$"))
        for n, (header, field) in enumerate(zip(headers, fields), 1)
        if field
    ]
    assert_same_rows(jobs.ingest_workbook_cells(spark, source), expected)


def test_workbook_samples_match_reference(spark, source, files):
    expected = select_columns(
        iter_samples(named(files, r"\.xlsx$")),
        ["file_id", "source_row", *SAMPLE_HEADERS],
    )
    assert_same_rows(jobs.ingest_workbooks(spark, source), expected)


def test_file_set_loads_valid_rows_and_quarantines_invalid_input(
    spark, source, files, tmp_path
):
    matching_files = named(files, r"2010.*\.(csv|xlsx)$")
    loaded_df = jobs.ingest_file_set(spark, source, tmp_path)
    assert_same_rows(
        loaded_df, select_columns(iter_samples(matching_files), SAMPLE_SET_COLUMNS)
    )
    rejected = [
        (file["file_id"], None) for file in matching_files if not read_file(file)
    ] + [
        (metadata["file_id"], metadata["source_row"])
        for metadata, headers, fields in iter_records(matching_files)
        if len(fields) != len(headers)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/file_set").filter(
        "reason IS NOT NULL"
    )
    assert rejected
    assert_same_rows(quarantine_df.select("file_id", "source_row"), rejected)


def test_streaming_ingestion_returns_current_samples(spark, source, files):
    assert_same_rows(
        jobs.stream_lab_file_intake(spark, source), get_current_samples(files)
    )


def test_vial_csv_stores_valid_rows_and_quarantines_invalid_rows(
    spark, source, files, tmp_path
):
    expected = []
    for metadata, headers, fields in iter_records(named(files, r"^vials.*\.csv$")):
        status = "ok" if len(fields) == len(headers) else "field_count"
        row = {
            name: (
                get_first_matching_field(headers, fields, [name])
                if status == "ok"
                else None
            )
            for name in VIAL_COLUMNS
        }
        for name, text in row.items():
            if text is not None and name not in ("vial_id", "comments"):
                limit = 2**63 if name.endswith("_id") else 2**31
                is_valid_int = (
                    re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
                )
                row[name], status = (
                    (int(text), status) if is_valid_int else (None, "bad_number")
                )
        expected.append(
            (metadata["file_id"], metadata["source_row"], status, *row.values())
        )
    assert_same_rows(jobs.ingest_vial_csv(spark, source, tmp_path), expected)
    stored_df = spark.read.parquet(str(tmp_path / "delivered_vials"))
    assert_same_rows(
        stored_df, [row[:2] + row[3:] for row in expected if row[2] == "ok"]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/vial_lists").filter(
        "size(fields) > 0"
    )
    assert_same_rows(
        quarantine_df.select("file_id", "source_row", "reason"),
        [row[:3] for row in expected if row[2] != "ok"],
    )


def test_file_audit_matches_reference(spark, source, files):
    expected = []
    latest_files = get_latest_deliveries(files)
    for file in files:
        status = (
            "unreadable" if file["file_name"].endswith((".csv", ".xlsx")) else "skipped"
        )
        summary = (status, None, None)
        if parsed := read_file(file):
            summary = ("readable", "|".join(filter(None, parsed[1])), len(parsed[2]))
        copy_ids = [
            other["file_id"] for other in files if other["content"] == file["content"]
        ]
        first_copy_id = None if file["content"] is None else min(copy_ids)
        expected.append(
            (
                file["file_id"],
                file["file_name"],
                *summary,
                first_copy_id,
                file in latest_files,
            )
        )
    assert_same_rows(jobs.lab_file_audit(spark, source), expected)


def test_all_layouts_load_and_link_from_files(spark, source, files, tmp_path):
    latest_files = sorted(
        get_latest_deliveries(filter(read_file, files)),
        key=lambda file: file["file_name"],
    )
    sheets = {
        layout.table: [
            row
            | {
                "layout": layout.name,
                "sample_id": sample_id,
                "source_file": row["file_name"],
            }
            for sample_id, row in enumerate(
                iter_samples(named(latest_files, f"^{layout.files.name_pattern}")), 1
            )
        ]
        for layout in LAYOUTS
    }
    expected_rows = select_columns(
        sum(sheets.values(), []), ["layout", *FULL_SHEET_SCHEMA.names[1:]]
    )
    actual_df = jobs.load_lab_sheets(spark, source)
    assert_same_rows(actual_df.drop("sample_id"), expected_rows)
    assert actual_df.select("sample_id").distinct().count() == len(expected_rows)
    reference_source = write_tables(
        tmp_path, captures=read_rows(source, "captures"), **sheets
    )
    expected = run_sql(build_statement("vials_external"), reference_source)
    assert_same_rows(jobs.vials_external_from_files(spark, source), expected)
    write_tables(tmp_path, captures_2012=read_rows(source, "captures_2012"))
    expected = run_sql(build_statement("vials_final"), reference_source)
    assert_same_rows(jobs.vials_final_from_files(spark, source), expected)


def iter_header_findings(file, layout):
    _, headers, rows = read_file(file)
    valid_rows = [row for row in rows.values() if len(row) == len(headers)]
    fields = [
        name for name in SAMPLE_HEADERS if name in SOURCE_SCHEMAS[layout.table].names
    ]
    missing_fields = list(fields)
    for index, header in enumerate(headers):
        field = next((name for name in fields if header in SAMPLE_HEADERS[name]), None)
        non_null_count = sum(row[index] is not None for row in valid_rows)
        if field in missing_fields:
            missing_fields.remove(field)
        elif header or non_null_count:
            yield (
                "repeated" if field else "unknown"
            ), field, index + 1, header or None, non_null_count
    yield from (("missing", field, None, None, 0) for field in missing_fields)


def test_header_check_matches_reference(spark, source, files):
    expected = [
        (file["file_id"], file["file_name"], layout.name, *finding)
        for layout in LAYOUTS
        for file in filter(read_file, named(files, f"^{layout.files.name_pattern}"))
        for finding in iter_header_findings(file, layout)
    ]
    assert expected
    assert_same_rows(jobs.lab_header_check(spark, source), expected)


def deliveries(tmp_path, suffix, *contents):
    rows = [
        dict(file_id=n, file_name=f"lab_2010_{n}{suffix}", content=content)
        for n, content in enumerate(contents)
    ]
    return write_tables(tmp_path, lab_files=rows)


def test_parses_all_cell_types(spark, tmp_path):
    shared_strings = "<si><t>Vial</t></si><si><r><t>A</t></r><r><t>1 </t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = """
        <row r="1"><c r="B1" t="s"><v>0</v></c></row>
        <row r="4">
          <c r="A4" t="e"><v>#N/A</v></c><c r="B4" t="s"><v>1</v></c><c r="C4" s="1"/>
          <c><f>1+1</f><v>2.50</v></c><c r="AB4" t="str"><f>B4</f><v>a_x000D_b</v></c>
        </row>
        <row><c t="inlineStr"><is><t> NA </t></is></c><c t="inlineStr"><is><t> </t></is></c></row>
    """
    sheets = {
        "Notes": build_inline_string_rows([["Remark"], ["skip"]]),
        "Updated Data": rows_xml,
    }
    source = deliveries(tmp_path, ".xlsx", build_workbook(sheets, shared_strings))
    cells_df = jobs.ingest_workbook_cells(spark, source).drop("file_id", "sheet_name")
    expected = [
        (4, 2, "Vial", "A1"),
        (4, 4, None, "2.50"),
        (4, 28, None, "a\rb"),
        (5, 1, None, "NA"),
    ]
    assert_same_rows(cells_df, expected)
    first_sheet_df = jobs.ingest_workbook_cells(spark, source, sheet_name="Absent")
    assert_same_rows(first_sheet_df, [(0, "Notes", 2, 1, "Remark", "skip")])


def test_corrupt_workbooks_are_quarantined_without_affecting_valid_ones(
    spark, tmp_path
):
    rows_xml = build_inline_string_rows([["Vial"], ["A1"]])
    valid_workbook = build_workbook({"Data": rows_xml})
    # All of these corruption cases are synthetic.
    corrupt_workbooks = [
        build_workbook({"Data": rows_xml + "<row><c>"}),
        build_workbook({"Data": rows_xml + '<row><c t="s"><v>9</v></c></row>'}),
        build_workbook({"Data": rows_xml + '<row><c r="ZZZZZZZ3"><v>1</v></c></row>'}),
        build_workbook(
            {"Data": rows_xml + '<row r="99999999999"><c><v>1</v></c></row>'}
        ),
        build_workbook({}),
        valid_workbook.replace(b"A1", b"B2"),
        b"PK",
    ]
    source = deliveries(tmp_path, ".xlsx", valid_workbook, *corrupt_workbooks)
    assert_same_rows(
        jobs.ingest_workbooks(spark, source, tmp_path).select("file_id", "vial_id"),
        [(0, "A1")],
    )
    assert spark.read.parquet(str(tmp_path / "quarantine/workbooks")).count() == len(
        corrupt_workbooks
    )


def test_parses_csv_edge_cases(spark, tmp_path):
    long_text = 'many "words",\r\n' * 100_000 + "end"
    source = deliveries(
        tmp_path,
        ".csv",
        '\ufeff\r\n\n Vial ,Comments,Vial\nA1,5" tail,x\n\n \n'
        '" A2 ","a\r\n""b""",\r\nA3,b\rc,"cut'.encode(),
        build_csv([["Comments", "Vial"], [long_text, "NA"]]),
    )
    expected = [
        (0, 2, "A1", '5" tail'),
        (0, 4, "A2", 'a\r\n"b"'),
        (0, 5, "A3", "b\rc"),
        (1, 2, None, long_text),
    ]
    loaded_df = jobs.ingest_file_set(spark, source)
    assert_same_rows(
        loaded_df.select("file_id", "source_row", "vial_id", "comments"), expected
    )


def test_ingests_files_from_inbox_directory(spark, tmp_path):
    (tmp_path / "june").mkdir()
    (tmp_path / "june" / "lab 2010.xlsx").write_bytes(
        build_workbook({"S": build_inline_string_rows([["Vial"], ["A1"]])})
    )
    (tmp_path / "lab_2010.csv").write_text("Grid,Vial\nG,A2\n")
    (tmp_path / "lab_2011.csv").write_text("Vial\nA3\n")
    loaded_df = jobs.ingest_file_set(spark, InboxSource(str(tmp_path))).select(
        "file_name", "vial_id"
    )
    assert_same_rows(loaded_df, [("june/lab 2010.xlsx", "A1"), ("lab_2010.csv", "A2")])
