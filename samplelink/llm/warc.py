"""Build WARC 1.1 records from web pages, and read and write folders of ``.warc.gz`` files.

A records DataFrame has two binary columns. ``header`` holds the raw WARC header, followed by the
HTTP header for HTTP records. ``payload`` holds the rest of the content block.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    md5,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from samplelink.llm.arrays import with_columns_no_inline
from samplelink.llm.batches import Batches, split_batches, to_batches
from samplelink.llm.cluster import join_lookup, materialize, text_or_empty
from samplelink.llm.file_sets import (
    BUFFER_BYTES,
    is_external_folder,
    read_files,
    read_external_files,
    write_files,
)
from samplelink.operators.keys import null_safe_join, nulls_last_key

RECORD_SCHEMA = pa.schema({"header": pa.binary(), "payload": pa.binary()})
HEADER_TERMINATOR = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build one WARC record per (``page_id``, ``url``, ``html``) row, with capture time ``date``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id gets a response record and the others get revisit records with no payload. Null ids sort
    last, ties are broken by ``url``, and duplicate rows produce duplicate records. A null ``html``
    becomes an empty payload. Whitespace and control characters in a ``url`` become ``%20``, and a
    missing ``url`` becomes ``about:blank``. Other columns are ignored.
    """
    url = nullif(regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), lit(""))
    df = pages.select(
        col("page_id").cast("long"),
        coalesce(url, lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    df = with_columns_no_inline(df, sha256=sha2("payload", 256))
    page_key = struct("page_id", "url")
    first_pages = (
        df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(
            min_by(page_key, nulls_last_key("page_id", "url")).alias("first"),
            F.count("*").alias("n"),
        )
    )
    df = join_lookup(df, materialize(first_pages.filter("n > 1").drop("n")), ["sha256"])
    df = with_columns_no_inline(df, sha1=F.sha1("payload"))

    first_page = col("first")
    payload_size = length("payload")
    is_revisit = first_page.isNotNull() & ~first_page.eqNullSafe(page_key)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _make_record_id(page_key),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("url"),
            "WARC-Page-ID": col("page_id"),
            "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _make_record_id(first_page)),
            "WARC-Refers-To-Target-URI": when(is_revisit, first_page.url),
            "WARC-Refers-To-Date": when(is_revisit, date),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header)
            + when(is_revisit, 0).otherwise(payload_size),
        },
    )
    payload = when(is_revisit, b"").otherwise(col("payload"))
    return df.select(
        concat(warc_header, http_header).alias("header"), payload.alias("payload")
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``url``, ``record_type`` and payload metadata.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the payload. For a
    revisit they come from the referenced record, whose page id is returned as ``refers_to``; all
    three are null if that record is missing.
    """

    def extract_field(name: str) -> Column:
        value = regexp_extract(
            col("header").cast("string"), rf"(?i)\n{name}: *([^\r\n]*)", 1
        )
        return nullif(value, lit(""))

    metadata = materialize(
        with_columns_no_inline(records, sha1=F.sha1("payload")).select(
            extract_field("WARC-Record-ID").alias("record_id"),
            extract_field("WARC-Refers-To").alias("source_id"),
            extract_field("WARC-Type").alias("record_type"),
            extract_field("WARC-Target-URI").alias("url"),
            extract_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            _hex_to_base32(col("sha1")).alias("payload_digest"),
        )
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = metadata.filter(~is_revisit)
    sources = originals.selectExpr(
        "record_id AS source_id", "page_id AS refers_to", *payload_columns
    )
    revisits = metadata.filter(is_revisit).drop(*payload_columns)
    resolved = null_safe_join(
        revisits, sources.dropDuplicates(["source_id"]), ["source_id"]
    )
    return resolved.unionByName(originals, allowMissingColumns=True).select(
        "page_id", *payload_columns, "record_type", "refers_to", "url"
    )


def write_warc(records: DataFrame, folder: str, level: int = 4) -> None:
    """Write one file per partition to a new ``folder``, with one gzip member per record."""

    def write_partition(batches: Batches, file: pa.NativeFile) -> int:
        count = 0
        for batch in split_batches(batches, "payload"):
            for header, payload in zip(
                batch["header"].to_pylist(), batch["payload"].to_pylist()
            ):
                file.write(
                    zlib.compress(header + payload + HEADER_TERMINATOR, level, wbits=31)
                )
            count += len(batch)
        return count

    write_files(
        records.select(*RECORD_SCHEMA.names), folder, ".warc.gz", write_partition
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the WARC records in a folder, streaming each file. Corrupt data raises an error.

    A folder written by ``write_warc`` must be complete and is validated against its manifest. For
    any other folder, such as a crawl, all non-hidden ``.warc.gz`` and ``.warc`` files are read
    recursively.
    """

    def read_file(file: pa.NativeFile, entry: dict) -> Batches:
        count = 0
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if entry["name"].endswith(".gz")
            else file
        )
        for batch in to_batches(
            parse_records(io.BufferedReader(stream, BUFFER_BYTES)), RECORD_SCHEMA
        ):
            count += len(batch)
            yield batch
        if count != entry.get("count", count):
            raise ValueError(
                f"{entry['name']} has {count} of its {entry['count']} records"
            )

    schema = "header binary, payload binary"
    if is_external_folder(spark, folder):
        return read_external_files(spark, folder, r"\.warc(\.gz)?\z", read_file, schema)
    return read_files(spark, folder, read_file, schema)


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in an uncompressed WARC stream."""
    while header := stream.readline():
        while not header.endswith(HEADER_TERMINATOR) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or length_match is None:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(HEADER_TERMINATOR)) != HEADER_TERMINATOR:
            raise ValueError(f"the record is cut off: {header[:200]!r}")
        if _HTTP_CONTENT_TYPE_PATTERN.search(header):
            http_header, terminator, block = block.partition(HEADER_TERMINATOR)
            header += http_header + terminator
        yield header, block


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format the header lines and the terminating blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _make_record_id(page: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes identical records."""
    digest = md5(concat_ws(" ", "sha256", page.url, page.page_id))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to RFC 4648 base32 (A-Z, 2-7), mapping every 10 hex digits to 8."""
    parts = [
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in range(1, 41, 10)
    ]
    return translate(
        concat(*parts),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
