"""Compute exact counts of all frequent phrases in a corpus using counting quotient filters.

The corpus is first encoded as streams of word ids. Then, for each n-gram length, every shard counts
its n-grams into a filter and partitions it by key prefix. Matching partitions from all shards are
merged, and the frequent n-grams are decoded back into words.

An n-gram is at most as frequent as the two (n-1)-grams it contains, so most are pruned before
counting. A phrase is shuffled once per shard regardless of its frequency, and the permuted keys
balance the load across tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from samplelink.llm.batches import Batches, rebatch_by_bytes, to_bytes_and_offsets
from samplelink.llm.cluster import (
    join_lookup,
    map_groups,
    map_partitions,
    materialize,
    text_or_empty,
)
from samplelink.llm.quotient_filter import (
    NgramKeyCodec,
    QuotientFilter,
    KeyCounts,
    to_filters,
    to_key_counts,
)
from samplelink.llm.word_streams import SEPARATOR_ID, id_type, build_word_streams
from samplelink.operators.stacking import stack

UNKNOWN_LANG = "und"

MIN_PARTITION_BITS = 4
MAX_PARTITION_BITS = 30

# Caps the prefilter for each n-gram length at 16 MB. A saturated one only prunes fewer n-grams.
MAX_PREFILTER_BITS = 27

FILTER_SCHEMA = pa.schema(
    {
        name: pa.binary() if field_type is bytes else pa.int64()
        for name, field_type in QuotientFilter.__annotations__.items()
    }
)
FREQUENT_NGRAM_SCHEMA = pa.schema(
    {"ids": pa.list_(pa.int64()), "count": pa.int64(), "leading": pa.int64()}
)


@dataclass(frozen=True)
class PhraseCountConfig:
    """Settings for finding phrases of up to ``max_words`` words with ``min_count`` or more uses.

    The other settings affect only performance. A shard holds about ``shard_bytes`` of text, and a
    task counts or merges about ``filter_keys`` keys at once. Each round partitions a filter by at
    most ``fan_out_bits`` prefix bits. If that leaves too much for one task, the merged filters are
    repartitioned and merged again.
    """

    min_count: int = 100
    max_words: int = 5
    shard_bytes: int = 12 << 20
    filter_keys: int = 2_000_000
    fan_out_bits: int = 10


class PhraseCounts(NamedTuple):
    """The ``count`` of each frequent ``phrase`` by ``lang``, and each language's ``n_words``."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame, config: PhraseCountConfig = PhraseCountConfig()
) -> PhraseCounts:
    """Count the frequent words and phrases per ``lang`` over the full text of all documents.

    A-Z are lowercased, texts are split at line breaks and ``.,;:!?``, and words are delimited by
    spaces and tabs. A phrase's words are joined with one space, and overlapping occurrences all
    count. A null language becomes ``und`` and null text is treated as empty. Duplicate rows are
    each counted, empty input yields no rows, and other columns are ignored.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANG)).alias("lang")
    streams, vocabulary, totals, id_bits, n_occurrences = build_word_streams(
        docs.select(lang, text_or_empty()), config.min_count, config.shard_bytes
    )
    phrases = vocabulary.selectExpr("lang", "word AS phrase", "count")
    if n_occurrences and config.max_words > 1:
        ngrams = stack(_find_frequent_ngrams(streams, id_bits, n_occurrences, config))
        phrases = materialize(phrases.union(_decode_ngrams(ngrams, vocabulary)))
    return PhraseCounts(phrases, totals)


def _find_frequent_ngrams(
    streams: DataFrame, id_bits: int, n_occurrences: int, config: PhraseCountConfig
) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``FREQUENT_NGRAM_SCHEMA`` rows for each n-gram length.

    ``n_occurrences`` is an upper bound on the number of n-grams of any one length.
    """
    partition_bits = (n_occurrences // config.filter_keys).bit_length()
    partition_bits = min(max(partition_bits, MIN_PARTITION_BITS), MAX_PARTITION_BITS)
    bits_per_round = [
        *range(config.fan_out_bits, partition_bits, config.fan_out_bits),
        partition_bits,
    ]
    prefilters = []
    for length in range(2, config.max_words + 1):
        codec = NgramKeyCodec(id_bits, length)
        count_fn = partial(
            _count_ngrams,
            codec,
            tuple(prefilters),
            bits_per_round[0],
            config.filter_keys,
        )
        filters = map_partitions(streams, count_fn, FILTER_SCHEMA)
        for bits, next_bits in zip(bits_per_round, bits_per_round[1:]):
            n_salts = 1 << partition_bits - bits
            salted_key = expr(f"prefix * {n_salts} + pmod(xxhash64(slots), {n_salts})")
            repartition_fn = partial(_merge_and_repartition, codec, bits, next_bits)
            filters = map_groups(
                filters.withColumn("lane", salted_key),
                "lane",
                [],
                repartition_fn,
                FILTER_SCHEMA,
            )
        emit_fn = partial(
            _merge_and_emit_frequent, codec, partition_bits, config.min_count
        )
        frequent = materialize(
            map_groups(filters, "prefix", [], emit_fn, FREQUENT_NGRAM_SCHEMA)
        )
        yield frequent
        if length == config.max_words or not (n_frequent := frequent.count()):
            break
        prefilters.append(_build_prefilter(frequent, n_frequent))
    for prefilter in prefilters:
        prefilter.destroy()


def _build_prefilter(frequent: DataFrame, n_frequent: int) -> Broadcast:
    """Broadcast a bitmap of the ``frequent`` n-grams' quotients. It has no false negatives."""
    bits = min((64 * n_frequent).bit_length(), MAX_PREFILTER_BITS)
    quotient = f"shiftright(leading, {MAX_PREFILTER_BITS - bits})"
    bitmasks = (
        frequent.groupBy(expr(f"{quotient} div 64 AS place"))
        .agg(expr(f"bit_or(shiftleft(1L, int({quotient} % 64))) AS marks"))
        .toArrow()
    )
    bitmap = np.zeros(1 << bits - 6, np.int64)
    bitmap[bitmasks["place"].to_numpy()] = bitmasks["marks"].to_numpy()
    return frequent.sparkSession.sparkContext.broadcast((bits, bitmap))


def _decode_ngrams(ngrams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    exploded = ngrams.selectExpr("ids", "count", "posexplode(ids) AS (place, id)")
    words = join_lookup(exploded, vocabulary.drop("count"), ["id"], "inner")
    phrase = array_join(sort_array(collect_list(struct("place", "word"))).word, " ")
    decoded = words.groupBy("lang", "ids", "count").agg(phrase.alias("phrase"))
    return decoded.select("lang", "phrase", "count")


def _count_ngrams(
    packing: NgramKeyCodec,
    screens: Sequence[Broadcast],
    cut: int,
    filter_keys: int,
    batches: Batches,
) -> Iterator[QuotientFilter]:
    """Yield filters counting the n-grams whose sub-grams all pass the prefilters in ``screens``."""
    dtype = id_type(packing.id_bits)
    for batch in rebatch_by_bytes(batches, "stream", filter_keys * dtype.itemsize):
        ids = np.frombuffer(to_bytes_and_offsets(batch["stream"])[0].tobytes(), dtype)
        is_candidate = ids != SEPARATOR_ID
        for length, prefilter in enumerate(screens, 2):
            (bits, bitmap), subgram_codec = prefilter.value, NgramKeyCodec(
                packing.id_bits, length
            )
            starts = np.flatnonzero(is_candidate[:-1] & is_candidate[1:])
            quotients = subgram_codec.leading(subgram_codec.pack(ids, starts), bits)
            is_candidate = np.zeros_like(is_candidate)
            is_candidate[starts] = bitmap[quotients >> 6] >> (quotients & 63) & 1
        keys = packing.pack(ids, np.flatnonzero(is_candidate[:-1] & is_candidate[1:]))
        yield from to_filters(KeyCounts.of(keys), packing, cut)


def _merge_filters(
    packing: NgramKeyCodec, cut: int, filters: pa.RecordBatch
) -> KeyCounts:
    rows = filters.select(FILTER_SCHEMA.names).to_pylist()
    return KeyCounts.merged(
        [to_key_counts(QuotientFilter(**row), packing, cut) for row in rows]
    )


def _merge_and_repartition(
    packing: NgramKeyCodec, cut: int, finer: int, filters: pa.RecordBatch
) -> Iterator[QuotientFilter]:
    return to_filters(_merge_filters(packing, cut, filters), packing, finer)


def _merge_and_emit_frequent(
    packing: NgramKeyCodec, cut: int, min_count: int, filters: pa.RecordBatch
) -> Iterator[tuple]:
    keys, counts = _merge_filters(packing, cut, filters)
    keys = keys[:, counts >= min_count]
    counts = counts[counts >= min_count]
    leading_bits = packing.leading(keys, MAX_PREFILTER_BITS)
    return zip(packing.unpack(keys).tolist(), counts.tolist(), leading_bits.tolist())
