"""A content-addressed archive of WARC records, stored as two Parquet tables.

``payloads`` stores each distinct payload once, compressed and keyed by its SHA-256 ``digest``.
``headers`` stores every record's exact header and payload digest (null for an empty payload).
Joining the two reconstructs the records byte for byte. Payloads are compressed individually so that
they stay small during that join, using a shared zstd ``dictionary`` of their common content.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, sha2, substring, unhex, when

from samplelink.llm.batches import Batches, split_batches
from samplelink.llm.cluster import map_partitions
from samplelink.llm.warc import RECORD_SCHEMA
from samplelink.operators.stacking import stack
from samplelink.workspace import (
    SUCCESS_MARKER_OPTIONS,
    is_committed,
    read_bytes,
    write_bytes,
)

PAYLOAD_SCHEMA = pa.schema({"digest": pa.binary(), "compressed": pa.binary()})

# The dictionary is trained on a sample of payload prefixes. It affects only the archive's size.
DICTIONARY_BYTES = 1 << 17
DICTIONARY_SAMPLE_COUNT = 1_000
DICTIONARY_SAMPLE_BYTES = 1 << 14


def write_archive(records: DataFrame, archive_dir: str) -> None:
    """Write the ``header`` and ``payload`` columns of ``records`` to a new archive.

    The input is scanned twice. Payloads are shuffled only if the headers table shows duplicate
    digests. They are then deduplicated map-side first, so a very common payload causes no skew.
    A null header or payload is stored as empty, duplicate records each keep a header row, and an
    empty input produces an empty archive. Other columns are ignored.
    """
    spark = records.sparkSession
    records = records.select(
        *(coalesce(name, lit(b"")).alias(name) for name in RECORD_SCHEMA.names)
    )
    digest = when(length("payload") > 0, unhex(sha2("payload", 256))).alias("digest")
    records.select("header", digest).write.parquet(
        f"{archive_dir}/headers", compression="zstd"
    )

    non_empty_df = records.select("payload").filter("length(payload) > 0")
    dictionary = _train_dictionary(non_empty_df)
    write_bytes(spark, f"{archive_dir}/dictionary", dictionary)
    payloads = map_partitions(
        non_empty_df, partial(_compress, dictionary), PAYLOAD_SCHEMA
    )
    digest_counts = (
        spark.read.parquet(f"{archive_dir}/headers").groupBy("digest").count()
    )
    if not digest_counts.filter("digest IS NOT NULL AND count > 1").isEmpty():
        payloads = payloads.dropDuplicates(["digest"])
    payloads.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
        f"{archive_dir}/payloads", compression="none"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived records. A missing payload or a digest mismatch raises an error."""
    if not is_committed(spark, f"{archive_dir}/payloads"):
        raise FileNotFoundError(f"{archive_dir} holds no finished archive")
    headers, payloads = (
        spark.read.parquet(f"{archive_dir}/{name}") for name in ("headers", "payloads")
    )
    joined_df = headers.filter("digest IS NOT NULL").join(
        payloads.hint("merge"), "digest", "left"
    )
    records = stack([joined_df, headers.filter("digest IS NULL")])
    records = records.withColumn("compressed", coalesce("compressed", lit(b"")))
    return map_partitions(
        records,
        partial(_decompress, read_bytes(spark, f"{archive_dir}/dictionary")),
        RECORD_SCHEMA,
    )


def _train_dictionary(payloads: DataFrame) -> bytes:
    prefixes = payloads.select(substring("payload", 1, DICTIONARY_SAMPLE_BYTES))
    samples = [bytes(prefix) for (prefix,) in prefixes.take(DICTIONARY_SAMPLE_COUNT)]
    if sum(map(len, samples)) < 2 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=6).as_bytes()


def _compress(dictionary: bytes, batches: Batches) -> Iterator[tuple[bytes, bytes]]:
    compressor = zstandard.ZstdCompressor(5, zstandard.ZstdCompressionDict(dictionary))
    for batch in split_batches(batches, "payload"):
        for payload in batch["payload"].unique().to_pylist():
            yield sha256(payload).digest(), compressor.compress(payload)


def _decompress(dictionary: bytes, batches: Batches) -> Iterator[tuple[bytes, bytes]]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in split_batches(batches, "compressed"):
        columns = (
            batch[name].to_pylist() for name in ("header", "digest", "compressed")
        )
        for header, digest, compressed in zip(*columns):
            payload = compressed and decompressor.decompress(compressed)
            if digest is not None and sha256(payload).digest() != digest:
                raise ValueError(f"the payload {digest.hex()} is missing or damaged")
            yield header, payload
