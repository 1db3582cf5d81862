"""Test byte-exact round trips of WARC records through files and the content-addressed archive."""

import gzip
import io
import zlib
from base64 import b32encode
from hashlib import sha1
from shutil import copytree, ignore_patterns

import duckdb
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import lit

from samplelink.llm.archive import read_archive, write_archive
from samplelink.llm.file_sets import STARTED_MARKER
from samplelink.llm.queries import archived_pages
from samplelink.llm.statements import PAGE_REVISITS_SQL
from samplelink.llm.warc import (
    describe_records,
    build_page_records,
    parse_records,
    read_warc,
    write_warc,
)
from tests.comparing import assert_same_rows
from tests.tables import make_df

RECORD_SCHEMA = "header binary, payload binary"

# Synthetic pages, including content that looks like the start of another WARC record.
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
PAGES = [
    (9, "http://example.org/9", FAKE_WARC_HEADER),
    (3, "http://example.org/\r\nWARC-Type: revisit", FAKE_WARC_HEADER),
    (4, None, None),
    (5, "", ""),
    (6, "http://example.org/ü", "long " * 1_000_000),
]


def make_pages_df(spark, rows):
    df = make_df(spark, "page_id long, url string, html string", rows).repartition(3)
    return df.selectExpr(
        "*", "0 AS payload", "0 AS header", "0 AS sha256", "0 AS first"
    )


def get_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), b32encode(sha1(payload).digest()).decode()


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_archived_pages_match_source_and_reference_sql(spark, tmp_path, rows):
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = archived_pages(spark, str(tmp_path))
    assert_same_rows(
        result_df.select(result_df.columns[:3]),
        [(page_id, *get_length_and_digest(html)) for page_id, _, html in rows],
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        expected = pa.table(connection.sql(PAGE_REVISITS_SQL))
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_revisits_handle_small_payloads_duplicates_and_null_ids(spark):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (None, "u", "abc"),
    ]
    result_df = describe_records(
        build_page_records(make_pages_df(spark, rows), min_revisit_bytes=3)
    )
    expected = [(page_id, "response", None) for page_id in (1, 2, 3, 3)] + [
        (None, "revisit", 3)
    ]
    assert_same_rows(result_df.select("page_id", "record_type", "refers_to"), expected)


def test_writes_one_gzip_member_per_valid_warc_record(spark, tmp_path, no_broadcasts):
    records_df = build_page_records(make_pages_df(spark, PAGES))
    write_warc(records_df.coalesce(1), str(tmp_path))
    assert_same_rows(read_warc(spark, str(tmp_path)), records_df)
    (warc_path,) = tmp_path.glob("*.warc.gz")
    remaining = warc_path.read_bytes()
    record_types = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        remaining = decompressor.unused_data
        assert version == "WARC/1.1" and int(fields["Content-Length"]) == len(block) - 4
        assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(b"\r\n\r\n")
        record_types.append(fields["WARC-Type"])
    assert sorted(record_types) == ["response"] * 3 + ["revisit"] * 2

    warc_path.write_bytes(gzip.compress(gzip.decompress(warc_path.read_bytes())[:-9]))
    with pytest.raises(Exception, match="cut off"):
        read_warc(spark, str(tmp_path)).collect()


def test_external_records_round_trip_with_deduplicated_payloads(spark, tmp_path):
    def make_record(record_id, block):
        header = (
            f"WARC/1.0\r\nx-Own:  {record_id}\r\ncontent-length: {len(block)}\r\n\r\n"
        )
        return header.encode() + block + b"\r\n\r\n"

    originals = [
        make_record(n // 2, [b"\xff\x00common", b"", b"other"][n % 7 % 3])
        for n in range(3_000)
    ]
    records_df = make_df(
        spark, RECORD_SCHEMA, parse_records(io.BytesIO(b"".join(originals)))
    )
    write_archive(records_df.repartition(4).withColumn("digest", lit(0)), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 2
    restored = read_archive(spark, str(tmp_path)).collect()
    assert sorted(row.header + row.payload + b"\r\n\r\n" for row in restored) == sorted(
        originals
    )


@pytest.mark.parametrize("is_lost", [False, True])
def test_detects_corrupt_or_missing_payloads(spark, tmp_path, is_lost):
    with pytest.raises(FileNotFoundError):
        read_archive(spark, f"{tmp_path}/sound")
    write_archive(
        make_df(spark, RECORD_SCHEMA, [(None, b"true"), (b"h", None)]),
        f"{tmp_path}/sound",
    )
    assert_same_rows(
        read_archive(spark, f"{tmp_path}/sound"), [(b"", b"true"), (b"h", b"")]
    )
    # Simulate corruption by dropping or overwriting the payloads in a copy of the archive.
    payloads_df = spark.read.parquet(f"{tmp_path}/sound/payloads").filter(
        lit(not is_lost)
    )
    payloads_df = payloads_df.withColumn(
        "compressed", lit(zstandard.compress(b"false"))
    )
    copytree(
        tmp_path / "sound", tmp_path / "damaged", ignore=ignore_patterns("payloads")
    )
    payloads_df.write.parquet(f"{tmp_path}/damaged/payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        read_archive(spark, f"{tmp_path}/damaged").collect()


def test_reads_crawl_without_manifest_but_rejects_incomplete_write(spark, tmp_path):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 1\r\n\r\n"
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.warc.gz").write_bytes(
        gzip.compress(header + b"a\r\n\r\n") * 2
    )
    (tmp_path / "b.warc").write_bytes(header + b"b\r\n\r\n")
    (tmp_path / "index.cdx").write_text("no record")
    expected = [(header, b"a"), (header, b"a"), (header, b"b")]
    assert_same_rows(read_warc(spark, str(tmp_path)), expected)
    (tmp_path / STARTED_MARKER).touch()
    with pytest.raises(FileNotFoundError, match="did not finish"):
        read_warc(spark, str(tmp_path))
