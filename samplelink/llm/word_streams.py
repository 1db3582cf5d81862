"""Encode a corpus as streams of frequent-word ids, for vocabularies of any size.

The texts are read once and dictionary-encoded into shards with shard-local word ids. Each shard's
vocabulary is hash-partitioned into buckets called lanes. A lane sums the counts of its words,
assigns global ids to the frequent ones, and returns one packed row per shard. This avoids
broadcasting the vocabulary, and each word is shuffled once per shard regardless of its frequency.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, zeroifnull
from xxhash import xxh3_64_intdigest

from samplelink.llm.batches import (
    Batches,
    rebatch_by_bytes,
    to_bytes_and_offsets,
    split_words,
    replace_ascii_chars,
)
from samplelink.llm.cluster import (
    map_groups,
    map_partitions,
    materialize,
    get_shuffle_partitions,
)
from samplelink.operators.stacking import stack

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Stream id that marks the end of a segment and replaces words below the frequency threshold.
SEPARATOR_ID = 0
MIN_ID_BITS = 16
WORDS_PER_LANE = 1_000_000

# Dtype of shard-local ids (``places``) and counts. Packed words are space-separated.
LOCAL_ID_DTYPE = np.dtype("<u4")
_PACKED_FIELDS = {"lang": pa.string(), "words": pa.string(), "counts": pa.binary()}
SHARD_SCHEMA = pa.schema(
    _PACKED_FIELDS | {"size": pa.int64(), "n_words": pa.int64(), "stream": pa.binary()}
)
ID_REQUEST_SCHEMA = pa.schema(
    _PACKED_FIELDS | {"places": pa.binary(), "shard": pa.int64(), "lane": pa.int64()}
)
WORD_TYPE = pa.struct(
    {"lang": pa.string(), "word": pa.string(), "count": pa.int64(), "id": pa.int64()}
)
ID_RESPONSE_TYPE = pa.struct(
    {"shard": pa.int64(), "places": pa.binary(), "ids": pa.binary()}
)


class WordStreams(NamedTuple):
    """Materialized tables of an encoded corpus.

    Each ``stream`` holds runs of two or more frequent words, each run followed by ``SEPARATOR_ID``.
    ``vocabulary`` has one ``WORD_TYPE`` row per frequent word, and ``totals`` has ``n_words`` per
    language, including rare words. ``n_uses`` is the total occurrence count of all frequent words.
    """

    streams: DataFrame
    vocabulary: DataFrame
    totals: DataFrame
    id_bits: int
    n_uses: int


def id_type(id_bits: int) -> np.dtype:
    return np.min_scalar_type((1 << id_bits) - 1).newbyteorder("<")


def build_word_streams(
    texts: DataFrame, min_count: int, shard_bytes: int
) -> WordStreams:
    """Encode the non-null ``text`` using ids for words seen at least ``min_count`` times per ``lang``."""
    shards = map_partitions(texts, partial(_build_shards, shard_bytes), SHARD_SCHEMA)
    shards = materialize(shards.withColumn("shard", monotonically_increasing_id()))
    totals = materialize(shards.groupBy("lang").agg(F.sum("n_words").alias("n_words")))
    (n_vocab_entries,) = shards.agg(zeroifnull(F.sum("size"))).first()
    lanes = max(
        n_vocab_entries // WORDS_PER_LANE + 1,
        get_shuffle_partitions(texts.sparkSession),
    )

    requests = map_partitions(
        shards.drop("stream"), partial(_build_id_requests, lanes), ID_REQUEST_SCHEMA
    )
    resolve = partial(_resolve_id_requests, lanes, min_count)
    schema = pa.schema({"word": WORD_TYPE, "answer": ID_RESPONSE_TYPE})
    resolved = materialize(map_groups(requests, "lane", [], resolve, schema))
    vocabulary, responses = (
        resolved.dropna(subset=name).select(f"{name}.*") for name in schema.names
    )
    max_id, n_uses = vocabulary.agg(F.max("id"), F.sum("count")).first()

    id_bits = max((max_id or 0).bit_length(), MIN_ID_BITS)
    streams_and_responses = stack([shards.select("shard", "stream"), responses])
    remap = partial(_remap_to_global_ids, id_bits)
    streams = map_groups(
        streams_and_responses, "shard", [], remap, pa.schema({"stream": pa.binary()})
    )
    return WordStreams(materialize(streams), vocabulary, totals, id_bits, n_uses or 0)


def _build_shards(shard_bytes: int, batches: Batches) -> Iterator[tuple]:
    """Yield one ``SHARD_SCHEMA`` row per language for every ``shard_bytes`` of text."""
    for batch in rebatch_by_bytes(batches, "text", shard_bytes):
        for lang, lang_batch in _group_by_lang(batch):
            # Mark the end of each segment and text with a "." token, which is excluded from counts.
            delimited = pc.binary_join_element_wise(
                replace_ascii_chars(lang_batch["text"], PHRASE_DELIMITERS, b"."),
                "",
                ".",
            )
            local_ids, _, vocabulary = split_words(
                pc.replace_substring(delimited, ".", " . ")
            )
            counts = np.bincount(local_ids, minlength=len(vocabulary)).astype(
                LOCAL_ID_DTYPE
            )
            counts[vocabulary.index(".").as_py()] = 0
            stream = local_ids.astype(LOCAL_ID_DTYPE).tobytes()
            n_words = int(counts.sum())
            yield lang, _join_words(vocabulary), counts.tobytes(), len(
                counts
            ), n_words, stream


def _build_id_requests(lanes: int, batches: Batches) -> Iterator[tuple]:
    """Yield one ``ID_REQUEST_SCHEMA`` row for each shard and each lane that its words hash to."""
    for shard in (row for batch in batches for row in batch.to_pylist()):
        word_bytes = shard["words"].encode().split(b" ")
        lane_ids = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64) % lanes
        words = pa.array(word_bytes, pa.string())
        counts = np.frombuffer(shard["counts"], LOCAL_ID_DTYPE)
        order = np.argsort(lane_ids, kind="stable").astype(LOCAL_ID_DTYPE)
        for local_ids in np.split(order, np.flatnonzero(np.diff(lane_ids[order])) + 1):
            packed = (
                _join_words(words.take(local_ids)),
                counts[local_ids].tobytes(),
                local_ids.tobytes(),
            )
            yield shard["lang"], *packed, shard["shard"], int(lane_ids[local_ids[0]])


def _resolve_id_requests(
    lanes: int, min_count: int, questions: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield a lane's frequent words and per-shard responses. Ids are interleaved across lanes."""
    lane, n_assigned = questions["lane"][0].as_py(), 0
    for lang, requests in _group_by_lang(questions):
        word_lists = pc.split_pattern(requests["words"], " ")
        words = word_lists.flatten().dictionary_encode()
        word_indices = words.indices.to_numpy()
        counts = np.zeros(len(words.dictionary), np.int64)
        np.add.at(
            counts,
            word_indices,
            _unpack_array(requests["counts"], LOCAL_ID_DTYPE).astype(np.int64),
        )
        frequent_indices = np.flatnonzero(counts >= max(min_count, 1))
        ids = np.full_like(counts, SEPARATOR_ID, "<i8")
        ids[frequent_indices] = (
            (n_assigned + np.arange(len(frequent_indices))) * lanes + lane + 1
        )
        n_assigned += len(frequent_indices)
        frequent_words = words.dictionary.take(frequent_indices).to_pylist()
        for entry in zip(
            frequent_words,
            counts[frequent_indices].tolist(),
            ids[frequent_indices].tolist(),
        ):
            yield (lang, *entry), None
        offsets = word_lists.offsets.to_numpy()[1:]
        shards = requests["shard"].to_pylist()
        local_ids_by_shard = np.split(
            _unpack_array(requests["places"], LOCAL_ID_DTYPE), offsets
        )
        for shard, local_ids, global_ids in zip(
            shards, local_ids_by_shard, np.split(ids[word_indices], offsets)
        ):
            yield None, (
                shard,
                local_ids[global_ids != SEPARATOR_ID].tobytes(),
                global_ids[global_ids != SEPARATOR_ID].tobytes(),
            )


def _remap_to_global_ids(id_bits: int, shard: pa.RecordBatch) -> Iterator[tuple]:
    local_ids = _unpack_array(shard["stream"], LOCAL_ID_DTYPE)
    local_to_global = np.full(int(local_ids.max()) + 1, SEPARATOR_ID, id_type(id_bits))
    local_to_global[_unpack_array(shard["places"], LOCAL_ID_DTYPE)] = _unpack_array(
        shard["ids"], np.dtype("<i8")
    )
    global_ids = local_to_global[local_ids]
    is_bigram_start = (global_ids[:-1] != SEPARATOR_ID) & (
        global_ids[1:] != SEPARATOR_ID
    )
    padded = np.r_[False, False, is_bigram_start, False]
    yield (global_ids[padded[2:] | padded[1:-1] | padded[:-2]].tobytes(),)


def _group_by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    index_table = pa.table({"lang": batch["lang"], "row": np.arange(len(batch))})
    grouped = index_table.group_by("lang", use_threads=False).aggregate(
        [("row", "list")]
    )
    for lang, row_indices in zip(grouped["lang"].to_pylist(), grouped["row_list"]):
        yield lang, batch.take(row_indices.values)


def _join_words(words: pa.Array) -> str:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
        0
    ].as_py()


def _unpack_array(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(to_bytes_and_offsets(packed.drop_null())[0].tobytes(), dtype)
