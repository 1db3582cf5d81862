"""Tests that split reads of large CSV files match single-task reads. All data is synthetic."""

import csv
import gzip
import io
import itertools
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id, struct, to_json
from pyspark.sql.types import StructType

from samplelink import jobs
from samplelink.schemas import TEXT
from samplelink.sources import csv_records, csv_tasks, file_tasks
from samplelink.sources.csv_tables import CsvOutput, read_csv
from samplelink.sources.lab_files import decode_csv_files, reading
from samplelink.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.tables import make_df, write_tables
from tests.test_plans import get_final_plan
from tests.test_raw_workflow import write_inbox_files

PAIR_SCHEMA = StructType().add("first", TEXT).add("last", TEXT)
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def to_csv_bytes(rows, line_ending: str = "\n") -> bytes:
    def quote_field(text):
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text
        )

    return "".join(
        ",".join(map(quote_field, row)) + line_ending for row in rows
    ).encode()


def count_nonempty_partitions(df) -> int:
    return df.select(spark_partition_id()).distinct().count()


def write_lab_files(tmp_path, source_type: str, files: dict[str, bytes]):
    if source_type == "inbox":
        return write_inbox_files(tmp_path / "inbox", files)
    rows = [
        dict(file_id=n, file_name=k, content=v)
        for n, (k, v) in enumerate(files.items())
    ]
    return write_tables(tmp_path, lab_files=rows)


def decoded(spark, source):
    records_df = decode_csv_files(
        read_table(spark, source, "lab_files"), reading({"own": ["a"]})
    )
    return records_df.select("file_name", "source_row", to_json(struct("*")))


@pytest.mark.parametrize("scan_bytes", ["20k", "128m"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_special_characters_round_trip_with_and_without_splits(
    spark, settings, tmp_path, ending, scan_bytes
):
    special_chars = ['"', ",", "\\", "\r", "\n", " ", "#", "\0", "\ufeff", "🌲"]
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(special_chars, repeat=n)
    ]
    texts.append('long "text"\r\n' * 20_000)
    content = to_csv_bytes([("FIRST", "last"), *zip(texts, texts)], ending)
    (tmp_path / "one.csv").write_bytes(b"\xef\xbb\xbf" + content)
    settings({MAX_PARTITION_BYTES_KEY: scan_bytes})
    df = read_csv(spark, f"{tmp_path}/one.csv", PAIR_SCHEMA)
    assert_same_rows(df, [(text.strip(" ") or None,) * 2 for text in texts])
    assert (count_nonempty_partitions(df) > 8) == (scan_bytes == "20k")


def test_arrow_parser_matches_spark_expression_on_all_short_records(spark):
    texts = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('",é\r', repeat=n)
    ]
    lines = csv_tasks.LineBatch(pa.array(texts, pa.binary()))
    complete_lines = lines.texts.filter(~lines.if_plain)[1:]
    records = complete_lines.cast(pa.string())
    df = spark.createDataFrame(pa.table({"record": records}))
    expected = dict(
        df.select("record", csv_records.parse_csv_fields(col("record"))).collect()
    )
    assert len(expected) > 3_000 and expected['"é"é",'] == ['éé"', ""]
    assert (
        dict(
            zip(records.to_pylist(), csv_tasks.parse_fields(complete_lines).to_pylist())
        )
        == expected
    )


@pytest.mark.parametrize("chunk_bytes", [1, 3, 100])
def test_adjacent_byte_ranges_yield_each_line_exactly_once(monkeypatch, chunk_bytes):
    monkeypatch.setattr(file_tasks, "CHUNK_BYTES", chunk_bytes)
    texts = [
        bytes(chars)
        for n in range(1, 9)
        for chars in itertools.product(b"a\n", repeat=n)
    ]
    for text, bom, split_size in itertools.product(
        texts, [b"", b"\xef\xbb\xbf"], [4, 5, 7, 20]
    ):
        content = bom + text
        chunks = [
            chunk
            for start in range(0, len(content), split_size)
            for chunk in file_tasks.whole_lines(
                start, start + split_size, io.BytesIO(content)
            )
        ]
        assert b"\n".join(chunks) == text.removesuffix(b"\n")


def test_reads_mix_of_large_small_and_compressed_files(spark, settings, tmp_path):
    rows = [(f"{n}", f"line\n{Random(n).random()}") for n in range(3_000)]
    (tmp_path / "large.csv").write_bytes(to_csv_bytes([PAIR_SCHEMA.names, *rows]))
    (tmp_path / "small.csv").write_bytes(to_csv_bytes([PAIR_SCHEMA.names, *rows[:5]]))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([PAIR_SCHEMA.names, *rows]))
    )
    settings({MAX_PARTITION_BYTES_KEY: "10k"})
    for path in (tmp_path, f"{tmp_path}/*.csv*"):
        assert_same_rows(read_csv(spark, str(path), PAIR_SCHEMA), rows * 2 + rows[:5])


def test_splits_are_fixed_at_planning_and_lines_are_not_shuffled(
    spark, settings, tmp_path
):
    rows = [(f"{n}", "two\nlines") for n in range(5_000)]
    (tmp_path / "large.csv").write_bytes(to_csv_bytes([PAIR_SCHEMA.names, *rows]))
    settings(
        {MAX_PARTITION_BYTES_KEY: "10k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    df = read_csv(spark, str(tmp_path), PAIR_SCHEMA)
    settings({MAX_PARTITION_BYTES_KEY: "7k"})
    assert_same_rows(df, rows)
    shuffles = [
        node for node in get_final_plan(df).split("\n\n") if ") Exchange\n" in node
    ]
    assert shuffles and not any("text" in node for node in shuffles)


@pytest.mark.parametrize("scan_bytes", ["10k", "128m"])
def test_rejects_invalid_header_field_count_and_encoding(
    spark, settings, tmp_path, scan_bytes
):
    settings({MAX_PARTITION_BYTES_KEY: scan_bytes})
    rows = [("a", "b")] * 4_000
    error_cases = {
        "header does not conform": to_csv_bytes([("last", "first"), *rows]),
        "record 4002 does not have 2 fields": to_csv_bytes(
            [PAIR_SCHEMA.names, *rows, ["a"], *rows]
        ),
        "is not UTF-8": to_csv_bytes([PAIR_SCHEMA.names, *rows]) + b"\xe9,b",
    }
    for index, (message, content) in enumerate(error_cases.items()):
        (tmp_path / f"{index}.csv").write_bytes(content)
        with pytest.raises(Exception, match=message):
            read_csv(spark, f"{tmp_path}/{index}.csv", PAIR_SCHEMA).count()


def test_large_output_file_is_split_on_read(spark, settings, tmp_path):
    rows = [(f"{n}", "two\r\nlines") for n in range(5_000)]
    output = CsvOutput("pairs", PAIR_SCHEMA)
    output.write(make_df(spark, PAIR_SCHEMA, rows).coalesce(1), tmp_path)
    settings({MAX_PARTITION_BYTES_KEY: "10k"})
    assert_same_rows(df := output.read(spark, tmp_path), rows)
    assert count_nonempty_partitions(df) > 6


@pytest.mark.parametrize("place", ["table", "inbox"])
def test_large_lab_file_matches_stdlib_csv_reader(spark, settings, tmp_path, place):
    rng = Random(1)
    comments = [
        "plain",
        'said "no"',
        "first\nsecond",
        "Vial,Comments\nX1,looks like a record\n.",
    ]
    rows = [
        ("Vial", "Comments"),
        *((f"V{n}", rng.choice(comments)) for n in range(6_000)),
    ]
    content = to_csv_bytes(rows, "\r\n").replace(b"\r\nV77", b"\r\n\r\n\nV77")
    expected = enumerate(
        filter(None, csv.reader(io.StringIO(content.decode(), newline=""))), 1
    )
    settings({MAX_PARTITION_BYTES_KEY: "16k"})
    source = write_lab_files(tmp_path, place, {"a b/lab_2010 [1]+%20{x}.csv": content})
    ingested_df = jobs.ingest_file_set(spark, source).select(
        "source_row", "vial_id", "comments"
    )
    assert_same_rows(
        ingested_df, [(row_number, *fields) for row_number, fields in expected][1:]
    )
    assert count_nonempty_partitions(ingested_df) > 6


@pytest.mark.parametrize("max_edge_bytes", [8, csv_records.MAX_EDGE_BYTES])
@pytest.mark.parametrize("place", ["table", "inbox"])
def test_malformed_lab_files_decode_identically_when_split(
    spark, settings, monkeypatch, tmp_path, place, max_edge_bytes
):
    rng = Random(2)
    tokens = [b'"', b'"', b'""', b",", b",", b"a", b"\n", b"\n", b"\r", b"\r\n"]
    contents = [b"".join(rng.choices(tokens, k=600)) for _ in range(8)]
    contents += [
        b"\n" * 700,
        b"\n" * 700 + b"a,b\n1,2",
        b'\xef\xbb\xbfa\n"cut off\n' + b"x\n" * 400,
        b'a\n"cut off\n' + b"x\r\n" * 300 + b"x\r",
        b'"a\n' + b"\n" * 900 + b'",b\n1,2\r',
        b"a,b\n" * 200 + b"\xff,1\n",
        b"a\nsmall\n",
        b"",
    ]
    source = write_lab_files(
        tmp_path, place, {f"{n}.csv": content for n, content in enumerate(contents)}
    )
    expected = decoded(spark, source).collect()
    settings(
        {
            MAX_PARTITION_BYTES_KEY: "250",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        }
    )
    monkeypatch.setattr(csv_records, "MAX_EDGE_BYTES", max_edge_bytes)
    assert_same_rows(decoded(spark, source), expected)
