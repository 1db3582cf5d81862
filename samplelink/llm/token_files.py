"""Read and write token ids as Huffman-coded binary files sorted by ascending ``doc_id``.

All numbers are little-endian. Each file starts with ``FILE_HEADER`` and the zlib-compressed code
lengths, so it can be decoded independently. Frames of whole documents follow, each consisting of
``FRAME_HEADER`` and:

- one ``DOCUMENT_DTYPE`` entry per document;
- one 64-bit checkpoint per block of ids, giving the block's bit offset within the codewords;
- the codewords, most significant bit first. Each document is byte-aligned and starts a new block.
"""

import struct
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from samplelink.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    split_batches,
)
from samplelink.llm.cluster import (
    select_id_and_text,
    materialize,
    get_shuffle_partitions,
)
from samplelink.llm.file_sets import read_files, write_files
from samplelink.llm.huffman import HuffmanCode, split_into_blocks
from samplelink.llm.tokenizing import ENCODE_BATCH_BYTES, Vocabulary

MAGIC = b"TOKHUFF1"
FILE_HEADER = struct.Struct("<8sII")  # magic, ids per block, codebook size in bytes
FRAME_HEADER = struct.Struct(
    "<IIQI"
)  # document count, block count, payload size, payload CRC-32
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("lacks_id", "?")])
FRAME_BYTES = 1 << 20
ENCODE_BYTES = 1 << 17
MIN_FILE_TOKENS = 1 << 18


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    max_bits: int = 18,
    block_ids: int = 256,
    tokens_per_file: int = 1 << 28,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write to a new directory at ``path``.

    Texts are tokenized once. A single Huffman code of at most ``max_bits`` per codeword is built
    from the token counts of all documents, and only the encoded documents are shuffled for sorting.
    Files hold about ``tokens_per_file`` ids, or fewer if that gives each shuffle partition a file.

    A null or empty text produces only ``end_id``. Every row is written, including duplicates. Null
    ids sort first, and rows with the same id are ordered by their codewords. Empty input produces a
    directory with no files. Other columns are ignored.
    """
    n_ids = max(vocabulary.size, end_id + 1)
    id_type = np.min_scalar_type(n_ids - 1)

    def tokenize(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
            ids, offsets = vocabulary.encode(batch["text"], end_id)
            yield batch.set_column(
                1, "ids", to_binary_array(ids.astype(id_type), offsets)
            )

    tokenized = materialize(
        select_id_and_text(docs).mapInArrow(tokenize, "doc_id long, ids binary")
    )
    counts = _count_token_ids(tokenized, id_type, n_ids)
    code = HuffmanCode.for_counts(counts, max_bits)
    n_tokens = int(counts.sum())
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_files = max(
        n_tokens // tokens_per_file, min(n_tokens // MIN_FILE_TOKENS, n_partitions), 1
    )
    encoded = tokenized.mapInArrow(
        partial(
            _encode_batches,
            code,
            id_type,
            block_ids,
            _compute_file_boundaries(tokenized, n_files),
        ),
        "file int, doc_id long, n_tokens long, checkpoints array<long>, words binary",
    )
    ordered = encoded.repartitionById(n_files, "file").sortWithinPartitions(
        "doc_id", "words"
    )
    write_files(ordered, path, ".huff", partial(_write_file, code.lengths, block_ids))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a directory into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document.

    ``start`` is the total token count of all preceding documents, and ``ids`` holds unsigned
    little-endian 32-bit integers. A corrupt or truncated file raises an error.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return read_files(spark, path, _read_file, schema)


def _count_token_ids(tokenized: DataFrame, id_type: np.dtype, n_ids: int) -> np.ndarray:
    """Count each token id. Task outputs and the collected totals have at most one row per id."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_ids, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                to_bytes_and_offsets(batch["ids"])[0].view(id_type), minlength=n_ids
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _compute_file_boundaries(tokenized: DataFrame, n_files: int) -> np.ndarray:
    """Return the maximum ``doc_id`` of every file except the last.

    Range-partitioning the encoded documents would make Spark encode them twice to sample their ids.
    """
    partitioned = (
        tokenized.select("doc_id").dropna().repartitionByRange(n_files, "doc_id")
    )
    max_ids = partitioned.groupBy(spark_partition_id()).agg(
        F.max("doc_id").alias("doc_id")
    )
    return np.sort(max_ids.toArrow()["doc_id"].to_numpy())[:-1]


def _encode_batches(
    code: HuffmanCode,
    id_type: np.dtype,
    block_ids: int,
    last_ids: np.ndarray,
    batches: Batches,
) -> Batches:
    for batch in split_batches(batches, "ids", ENCODE_BYTES):
        data, offsets = to_bytes_and_offsets(batch["ids"])
        offsets //= id_type.itemsize
        codewords, byte_offsets, checkpoints = code.encode(
            data.view(id_type), offsets, block_ids
        )
        token_counts = np.diff(offsets)
        doc_ids = batch["doc_id"].fill_null(-(2**63)).to_numpy()
        yield pa.record_batch(
            {
                "file": np.searchsorted(last_ids, doc_ids).astype(np.int32),
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "checkpoints": pa.ListArray.from_arrays(
                    lengths_to_offsets(-(-token_counts // block_ids)), checkpoints
                ),
                "words": to_binary_array(codewords, byte_offsets),
            }
        )


def _write_file(
    lengths: np.ndarray, block_ids: int, batches: Batches, file: pa.NativeFile
) -> int:
    codebook = zlib.compress(lengths.tobytes())
    file.write(FILE_HEADER.pack(MAGIC, block_ids, len(codebook)) + codebook)
    n_tokens = 0
    for batch in split_batches(batches, "words", FRAME_BYTES):
        documents = np.zeros(len(batch), DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0)
        documents["n_tokens"] = batch["n_tokens"]
        documents["lacks_id"] = batch["doc_id"].is_null()
        codewords, offsets = to_bytes_and_offsets(batch["words"])
        doc_indices = pc.list_parent_indices(batch["checkpoints"]).to_numpy()
        checkpoints = (
            8 * offsets[doc_indices] + batch["checkpoints"].flatten().to_numpy()
        ).astype("<i8")
        frame = documents.tobytes() + checkpoints.tobytes() + codewords.tobytes()
        file.write(
            FRAME_HEADER.pack(
                len(batch), len(checkpoints), len(frame), zlib.crc32(frame)
            )
        )
        file.write(frame)
        n_tokens += int(documents["n_tokens"].sum())
    return n_tokens


def _read_file(file: pa.NativeFile, entry: dict) -> Batches:
    magic, block_ids, codebook_bytes = FILE_HEADER.unpack(file.read(FILE_HEADER.size))
    if magic != MAGIC:
        raise ValueError(f"{entry['name']} is not a token file")
    code = HuffmanCode(
        np.frombuffer(zlib.decompress(file.read(codebook_bytes)), np.uint8)
    )
    start = entry["start"]
    while len(header := file.read(FRAME_HEADER.size)) == FRAME_HEADER.size:
        n_documents, n_blocks, n_bytes, checksum = FRAME_HEADER.unpack(header)
        frame = file.read(n_bytes)
        if zlib.crc32(frame) != checksum:
            raise ValueError(f"{entry['name']} is damaged")
        documents = np.frombuffer(frame, DOCUMENT_DTYPE, n_documents)
        checkpoints = np.frombuffer(frame, "<i8", n_blocks, documents.nbytes)
        codewords = np.frombuffer(
            frame, np.uint8, offset=documents.nbytes + checkpoints.nbytes
        )
        token_counts = documents["n_tokens"].copy()
        offsets = lengths_to_offsets(token_counts)
        block_sizes = np.diff(
            split_into_blocks(token_counts, block_ids)[1], append=offsets[-1]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
                ),
                "start": start + offsets[:-1],
                "n_tokens": token_counts,
                "ids": to_binary_array(
                    code.decode(codewords, checkpoints, block_sizes), offsets
                ),
            }
        )
        start += offsets[-1]
    if start != entry["start"] + entry["count"]:
        raise ValueError(f"{entry['name']} is damaged: it ends early")
