"""End-to-end tests from raw input files to published outputs, including per-file load status."""

import os
import tracemalloc
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from samplelink import cli, jobs
from samplelink.plans.vials import outputs
from samplelink.sources import xlsx
from samplelink.sources.csv_tables import CsvOutput
from samplelink.sources.lab_files import decode_workbooks, reading
from samplelink.sources.tables import (
    JdbcSource,
    InboxSource,
    MissingColumnError,
    read_table,
)
from tests.comparing import assert_same_rows
from tests.tables import write_tables
from tests.test_plans import get_final_plan
from tests.workbooks import build_csv, build_inline_string_rows, build_workbook

CAPTURES = [
    dict(capture_id=1, subject_id=11, capture_date=date(2010, 6, 1), grid="G"),
    dict(
        capture_id=2,
        subject_id=12,
        capture_date=date(2008, 6, 1),
        comments="P1234 0930",
    ),
]


def write_inbox_files(
    inbox_dir, files: dict[str, bytes], second: int = 1
) -> InboxSource:
    for name, content in files.items():
        (inbox_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox_dir / name).write_bytes(content)
        os.utime(inbox_dir / name, (second, second))
    return InboxSource(str(inbox_dir))


def make_vial_csv(*vial_ids: str) -> bytes:
    return build_csv(
        [
            ["Grid", "Date", "Vial"],
            *(["G", "2010-06-01", vial_id] for vial_id in vial_ids),
        ]
    )


def test_load_status_is_recorded_for_every_inbox_file(spark, tmp_path):
    files = {
        "labA/lab_2010_june.csv": (make_vial_csv("A1"), "loaded"),
        "lab B/lab_2010_june.csv": (make_vial_csv("B1"), "loaded"),
        "lab_2010_renamed.csv": (b"Tube\nC1\n", "no_vial_column"),
        "lab_2010_empty.csv": (b"", "unreadable"),
        "_upload/lab_2010_partial.csv": (make_vial_csv("D1"), "unreadable"),
        "lab_2010_up.CSV": (make_vial_csv("E1"), "unknown_format"),
        "lab_2010_old.xls": (b"old", "unknown_format"),
        "samples_2010.csv": (make_vial_csv("F1"), "no_layout"),
        ".lab_2010_hidden.csv": (make_vial_csv("G1"), "no_layout"),
    }
    inbox = write_inbox_files(
        tmp_path / "inbox", {name: case[0] for name, case in files.items()}
    )
    sheets_df = jobs.load_lab_sheets(spark, inbox, tmp_path)
    assert_same_rows(
        sheets_df.select("source_file", "vial_id"), zip(files, ["A1", "B1", None])
    )
    status_df = spark.read.parquet(f"{tmp_path}/deliveries").select(
        "file_name", "status"
    )
    assert_same_rows(status_df, [(name, case[1]) for name, case in files.items()])


def test_sample_ids_are_stable_when_files_are_added(spark, tmp_path):
    def load_sample_ids(*deliveries):
        columns = ("file_id", "file_name", "content")
        source = write_tables(
            tmp_path, lab_files=[dict(zip(columns, row)) for row in deliveries]
        )
        sheets_df = jobs.load_lab_sheets(spark, source, tmp_path / "out")
        return dict(sheets_df.select("vial_id", "sample_id").collect())

    before = load_sample_ids((1, "lab_2010_m.csv", make_vial_csv("M1", "M2")))
    after = load_sample_ids(
        (2, "lab_2010_a.csv", make_vial_csv("A1")),
        (3, "lab_2010_m.csv", make_vial_csv("M1", "M2")),
    )
    assert before.items() < after.items() and len(set(after.values())) == 3
    status_df = spark.read.parquet(f"{tmp_path}/out/deliveries").select(
        "file_id", "status"
    )
    assert_same_rows(status_df, [(1, "superseded"), (2, "loaded"), (3, "loaded")])


def test_header_check_reports_missing_repeated_and_unknown_headers(spark, tmp_path):
    headers = [
        "Grid",
        "Trapping Date",
        "Tag L",
        " Tag R",
        "Vial",
        "Lab Vial ID",
        None,
        "Obs",
        None,
    ]
    rows = [headers, [*"abcde", "NA", "g", None, None], [*"abcdefg", None, None]]
    contents = {
        "lab_2007_a.csv": build_csv([*rows, ["too", "few"]]),
        "lab_2007_b.xlsx": build_workbook({"S": build_inline_string_rows(rows)}),
        "lab_2007_c.csv": b"\n",
        "lab_2007_d.csv": b"",
        "notes.csv": b"Remark\n",
    }
    files = [
        dict(file_id=n, file_name=k, content=v)
        for n, (k, v) in enumerate(contents.items())
    ]
    findings_df = jobs.lab_header_check(spark, write_tables(tmp_path, lab_files=files))
    # "NA" is read as null in CSV files but as a literal value in workbooks.
    expected = [
        (file_id, *finding)
        for file_id, repeated_value_count in [(0, 1), (1, 2)]
        for finding in [
            ("missing", "raw_time", None, None, 0),
            ("repeated", "vial_id", 6, "Lab Vial ID", repeated_value_count),
            ("unknown", None, 7, None, 2),
            ("unknown", None, 8, "Obs", 0),
        ]
    ]
    fields = ["grid", "sample_date", "tag_left", "tag_right", "vial_id", "raw_time"]
    expected += [(2, "missing", name, None, None, 0) for name in fields]
    assert_same_rows(findings_df.drop("file_name", "layout"), expected)


def test_workbooks_are_repartitioned_only_when_needed(spark, tmp_path):
    content = build_workbook({"S": build_inline_string_rows([["Vial"]])})
    num_cores = spark.sparkContext.defaultParallelism
    files = [
        dict(file_id=n, file_name=f"{n}.xlsx", content=content)
        for n in range(40 * num_cores)
    ]

    def read_workbooks(source_dir):
        return decode_workbooks(read_table(spark, source_dir, "lab_files"), reading({}))

    partition_ids_df = read_workbooks(
        write_tables(tmp_path / "one", lab_files=files)
    ).select(spark_partition_id())
    assert partition_ids_df.distinct().count() == num_cores
    for part in range(num_cores):
        write_tables(tmp_path / "many", lab_files=files[part::num_cores])
    assert "Exchange" not in get_final_plan(read_workbooks(tmp_path / "many"))


def test_sparse_cells_in_last_column_use_little_memory():
    rows_xml = "".join(
        f'<row><c r="XFD{n}"><v>1</v></c></row>' for n in range(1, 4_001)
    )
    content = build_workbook({"S": rows_xml})
    tracemalloc.start()
    _, cells = xlsx.read_sheet(content, "S")
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cells[4_000] == {16_384: "1"} and peak_bytes < 1_000 * len(cells)


def test_stream_ingests_new_and_updated_inbox_files(spark, tmp_path):
    def ingest_files(files, mtime):
        inbox = write_inbox_files(tmp_path / "inbox", files, mtime)
        return jobs.stream_lab_file_intake(spark, inbox, tmp_path / "out").select(
            "vial_id"
        )

    initial_files = {
        "a/lab_2010.csv": make_vial_csv("A1", "A2"),
        "b/lab_2010.csv": make_vial_csv("B1"),
    }
    assert_same_rows(ingest_files(initial_files, 100), zip(["A1", "A2", "B1"]))
    updated_files = {"a/lab_2010.csv": make_vial_csv("A3"), "b/lab_2010.csv": b""}
    assert_same_rows(ingest_files(updated_files, 200), zip(["A3", "B1"]))
    assert_same_rows(
        ingest_files({"old_2010.csv": make_vial_csv("C1")}, 50), zip(["A3", "B1", "C1"])
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/streamed_quarantine")
    assert_same_rows(
        quarantine_df.select("file_name", "reason"), [("b/lab_2010.csv", "no_content")]
    )


def test_restart_skips_stages_with_unchanged_inputs(spark, tmp_path, monkeypatch):
    tables_dir = write_tables(tmp_path / "tables", captures=CAPTURES, captures_2012=[])
    inbox = write_inbox_files(
        tmp_path / "inbox", {"lab_2010_a.csv": make_vial_csv("A1")}
    )
    source = {"captures": tables_dir, "captures_2012": tables_dir, "lab_files": inbox}
    write_calls, original_write = [], CsvOutput.write

    def fail_first_final_write(output, df, output_dir):
        write_calls.append(output.name)
        if output is outputs.FINAL_OUTPUT and write_calls.count(output.name) == 1:
            raise InterruptedError
        original_write(output, df, output_dir)

    monkeypatch.setattr(CsvOutput, "write", fail_first_final_write)
    with pytest.raises(InterruptedError):
        jobs.vials_final_from_files(spark, source, tmp_path / "out")
    write_inbox_files(tmp_path / "inbox", {"lab_2010_b.csv": make_vial_csv("B1")})
    final_df = jobs.vials_final_from_files(spark, source, tmp_path / "out")
    assert_same_rows(final_df.select("vial_id"), zip(["P1234", "A1", "B1"]))
    assert (
        write_calls.count("vials_database"),
        write_calls.count("vials_external"),
    ) == (1, 2)


def test_cli_writes_all_outputs_from_database_and_inbox(spark, tmp_path):
    # Derby is bundled with Spark and runs in-process, so no database server is needed.
    url = "jdbc:derby:memory:workflow;create=true"
    tables_dir = write_tables(tmp_path / "tables", captures=CAPTURES, captures_2012=[])
    for table, relation in [("captures", "field_log"), ("captures_2012", "extra_log")]:
        df = read_table(spark, tables_dir, table).withColumnRenamed("capture_id", "id")
        # Spark maps strings to CLOB by default, which Derby cannot compare.
        write_options = (
            {"createTableColumnTypes": "VIAL_ID VARCHAR(99)"} if "2012" in table else {}
        )
        df.toDF(*map(str.upper, df.columns)).write.options(**write_options).jdbc(
            url, relation
        )
    sheets = {
        "Notes": "",
        "Final": build_inline_string_rows(
            [["Grid", "Date", "Tube"], ["G", "2010-06-01", "T1"]]
        ),
    }
    write_inbox_files(tmp_path / "inbox", {"samples 2010.xlsx": build_workbook(sheets)})
    command = f"""
        vials_final_from_files --database {url} --inbox {tmp_path}/inbox --output-dir {tmp_path}/out
        --relation captures=field_log --relation captures_2012=extra_log
        --column captures.capture_id=id --file-pattern 2010=samples.2010
        --sheet 2010=Final --header 2010.vial_id=Tube
    """.split()
    with pytest.raises(
        MissingColumnError, match="captures_2012 lacks the columns: capture_id"
    ):
        cli.main(command)
    cli.main([*command, "--column", "captures_2012.capture_id=id"])
    csv_outputs = [
        value for value in vars(outputs).values() if isinstance(value, CsvOutput)
    ]
    assert len(csv_outputs) == 7 and all(
        output.is_finished(spark, tmp_path / "out") for output in csv_outputs
    )
    final_df = outputs.FINAL_OUTPUT.read(spark, tmp_path / "out").select(
        "capture_id", "vial_id"
    )
    assert_same_rows(final_df, [(1, "T1"), (2, "P1234")])

    jdbc_source = JdbcSource(
        url, {"captures": "field_log"}, columns={"captures": {"capture_id": "id"}}
    )
    old_fingerprint = jdbc_source.fingerprint(spark, "captures")
    spark.sql("SELECT 3L AS ID").write.jdbc(url, "field_log", mode="append")
    assert jdbc_source.fingerprint(spark, "captures") != old_fingerprint


@pytest.mark.parametrize(
    "command",
    [
        "vials_full_run --inbox files",
        "load_lab_sheets --header 2010.tube=Tube",
        "vials_2008 --relation captures=log",
    ],
)
def test_cli_rejects_options_with_no_effect(command):
    with pytest.raises(SystemExit):
        cli.main(command.split())
