"""Pack tokenized documents into as few training sequences as possible, splitting only long ones."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from samplelink.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from samplelink.llm.bin_packing import pack_best_fit_decreasing, improve_packing
from samplelink.llm.cluster import select_id_and_text, materialize, prepare_executors
from samplelink.llm.tokenizing import ENCODE_BATCH_BYTES, Vocabulary

SEQUENCE_TOKENS = 2048


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split documents longer than ``capacity``.

    The output columns are ``doc_id``, the zero-based ``piece`` index, its ``start`` within the
    document, ``length``, and ``ids`` as unsigned little-endian 32-bit integers. Only a document's
    first piece can be shorter than ``capacity``. Null or empty text yields one piece containing
    just ``end_id``. Rows are processed independently, including duplicates and rows with a null id.
    Other columns are ignored.
    """

    def split_documents(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
            ids, doc_offsets = vocabulary.encode(batch["text"], end_id)
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary_array(ids, lengths_to_offsets(ends - starts)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(split_documents, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, lane_pieces: int = 12_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, overwriting those columns.

    Pieces are spread evenly over partitions of about ``lane_pieces`` rows, regardless of source.
    Each task packs its partition with best-fit decreasing, then eliminates bins by local search.
    Every row, including duplicates, is placed once and keeps all its columns; empty input yields no
    rows. A ``length`` that is null or not between 1 and ``capacity`` raises an error.
    """
    prepare_executors(pieces.sparkSession)
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    schema = pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset").schema
    repartitioned = pieces.repartition(pieces.count() // lane_pieces + 1)
    return repartitioned.mapInArrow(partial(_pack_bucket, capacity), schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    A sequence has no more pieces than tokens, so each group is small.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pack_bucket(capacity: int, batches: Batches) -> Batches:
    if not (batches := list(batches)):
        return
    pieces = pa.Table.from_batches(batches)
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    bins = improve_packing(
        pack_best_fit_decreasing(lengths.tolist(), capacity), capacity
    )

    slot_lengths = np.concatenate(bins)
    slots_per_bin = list(map(len, bins))
    bin_indices = np.repeat(np.arange(len(bins)), slots_per_bin)
    global_offsets = lengths_to_offsets(slot_lengths)
    offsets = (
        global_offsets[:-1]
        - global_offsets[lengths_to_offsets(slots_per_bin)[bin_indices]]
    )
    # Pieces of equal length are interchangeable, so the n-th shortest gets the n-th smallest slot.
    piece_to_slot = np.empty(len(slot_lengths), np.int64)
    piece_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    sequence_ids = TaskContext.get().partitionId() << 32 | bin_indices[piece_to_slot]
    packed = pieces.append_column("sequence_id", [sequence_ids])
    yield from packed.append_column("offset", [offsets[piece_to_slot]]).to_batches(
        1_000
    )
