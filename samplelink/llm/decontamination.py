"""Detect benchmark contamination by searching suffix arrays of the training documents.

Each task splits its documents into bounded-size shards, builds a suffix array per shard, and
binary-searches it for every benchmark suffix whose first window could occur there. Both sides are
tokenized into words, with A-Z lowercased and non-alphanumeric ASCII characters as separators.

A benchmark of up to ``BLOCK_BYTES`` needs one corpus scan and no shuffle. Each additional block
needs another scan, and its matches are joined back to the documents with ``join_lookup``.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    get,
    greatest,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from samplelink.llm.batches import Batches, concat_ranges, split_batches, split_words
from samplelink.llm.benchmark_windows import BenchmarkWindowIndex
from samplelink.llm.cluster import (
    ROW_KEY,
    join_lookup,
    select_id_and_text,
    to_keyed_rows,
    materialize,
    prepare_executors,
    make_text_udf,
    text_or_empty,
)
from samplelink.llm.suffix_array import SuffixSearch, SuffixArray
from samplelink.operators.keys import first_per_key
from samplelink.operators.ordering import OrderedGroups
from samplelink.operators.stacking import stack

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 64 << 20

MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "longest": pa.struct({"length": pa.int64(), "start": pa.int64()}),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A match must span at least ``window`` words or an entire shorter item. Returns ``doc_id``,
    ``n_words``, ``spans`` (zero-based, end-exclusive word ranges), ``n_hit`` (matched word count),
    ``items`` (matched IDs as sorted strings), ``longest`` (length and start of the longest match;
    earliest on ties, null if none) and ``contaminated`` (whether matches cover at least
    ``min_hit_percent`` of the words).

    Every input row produces one output row, including duplicates and rows with a null ID. Null or
    empty texts have no words and never match, nor does an empty benchmark. Duplicate items count
    once. Items with a null ID can match but are omitted from ``items``. Other columns are ignored.
    """
    return _flag_contamination(
        docs, benchmark, window, min_hit_percent, block_bytes
    ).drop("row")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    flagged_df = _flag_contamination(
        docs, benchmark, window, min_hit_percent, BLOCK_BYTES
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in any document for each suffix of each benchmark item.

    Returns ``item_id``, ``item_start``, ``length``, ``doc_id`` and ``doc_start``, with offsets and
    lengths in words. Only one match is returned on ties. Suffixes whose first word never occurs are
    omitted. Each task keeps only its best match per suffix to minimize the shuffle.
    """
    prepare_executors(docs.sparkSession)
    schema = "item_id string, item_start long, length long, doc_id long, doc_start long"
    match_dfs = [
        materialize(
            select_id_and_text(docs).mapInArrow(
                partial(_find_best_matches, block), schema
            )
        )
        for block in _iter_broadcast_blocks(_parts(benchmark, block_bytes), window=1)
    ]
    longest_first = ["-length", "doc_id", "doc_start"]
    return first_per_key(stack(match_dfs), ["item_id", "item_start"], longest_first)


def _flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_hit_percent: int,
    block_bytes: int,
) -> DataFrame:
    def match_block(block: Broadcast) -> Column:
        match_fn = partial(_match_texts, block)
        return make_text_udf(
            docs.sparkSession, match_fn, MATCH_RESULT_TYPE, SHARD_BYTES
        )("row.text")

    # A task holds one block in memory at a time, so each additional block needs its own scan.
    (first_part, *extra_parts), keyed_df = _parts(
        benchmark, block_bytes
    ), to_keyed_rows(docs)
    scans = (
        keyed_df.select(*ROW_KEY, match_block(block).alias("more"))
        for block in _iter_broadcast_blocks(extra_parts, window)
    )
    match_dfs = [
        materialize(scan_df.filter("size(more.spans) > 0")) for scan_df in scans
    ]
    block_results = array(match_block(_broadcast_block(first_part, window)))
    if match_dfs:
        extra_matches_df = (
            stack(match_dfs).groupBy(*ROW_KEY).agg(collect_set("more").alias("more"))
        )
        keyed_df = join_lookup(keyed_df, materialize(extra_matches_df), ROW_KEY)
        block_results = concat(block_results, coalesce("more", array()))
    results_df = keyed_df.withColumn("found", block_results)
    longest_first = array_sort(
        array_compact("found.longest"),
        lambda a, b: when(a.length == b.length, a.start - b.start)
        .otherwise(b.length - a.length)
        .cast("int"),
    )
    merged_df = results_df.select(
        "row",
        "doc_id",
        col("found")[0].n_words.alias("n_words"),
        sort_array(flatten("found.spans")).alias("spans"),
        sort_array(array_distinct(array_compact(flatten("found.items")))).alias(
            "items"
        ),
        get(longest_first, 0).alias("longest"),
    )
    return merged_df.withColumn("n_hit", _count_covered_words(col("spans"))).withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted ``spans``. Spans from different blocks may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        total = acc.total + max_end - greatest(acc.reach, span.start)
        return struct(total.alias("total"), max_end.alias("reach"))

    return aggregate(spans, expr("struct(0L AS total, 0L AS reach)"), add_span).total


def _parts(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into parts that exceed ``block_bytes`` by at most one item."""
    items_df = benchmark.select(col("item_id").cast("string"), text_or_empty())
    item_bytes = octet_length("text") + zeroifnull(octet_length("item_id")) + 1
    if items_df.agg(zeroifnull(F.sum(item_bytes))).first()[0] <= block_bytes:
        return [items_df]
    ordered_groups = OrderedGroups.of(
        items_df, [], ["item_id", "text"], max_group_rows=0
    )
    blocks_df = ordered_groups.with_running_total("reach", item_bytes).rows
    blocks_df = materialize(
        blocks_df.withColumn("block", expr(f"reach div {block_bytes}"))
    )
    block_ids = [row.block for row in blocks_df.select("block").distinct().collect()]
    return [blocks_df.filter(f"block = {block_id}") for block_id in sorted(block_ids)]


def _broadcast_block(part: DataFrame, window: int) -> Broadcast:
    table = part.toArrow()
    words = split_words(table["text"].combine_chunks(), SEPARATORS)
    block = BenchmarkWindowIndex(table["item_id"].combine_chunks(), words, window)
    return part.sparkSession.sparkContext.broadcast(block)


def _iter_broadcast_blocks(parts: list[DataFrame], window: int) -> Iterator[Broadcast]:
    """Yield one broadcast per part, destroying each when the iterator advances."""
    for part in parts:
        yield (block := _broadcast_block(part, window))
        block.destroy()


class _SuffixArrayShard:
    """Suffix array over a shard of texts, queried with the suffixes of a benchmark block."""

    def __init__(self, texts: pa.Array, block: BenchmarkWindowIndex):
        words = split_words(texts, SEPARATORS)
        sentinels = len(words.vocabulary) + np.arange(len(texts))
        self.index = SuffixArray(np.insert(words.ids, words.borders[1:], sentinels))
        self.doc_borders = words.borders + np.arange(len(texts) + 1)
        self.queries = block.queries(words)
        self.search = SuffixSearch(self.index, self.queries.words)

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_borders, positions, side="right") - 1


def _match_texts(block: Broadcast, texts: pa.Array) -> pa.Array:
    shard = _SuffixArrayShard(texts, block.value)
    queries = shard.queries
    suffix_starts = shard.index.starts
    doc_offsets = shard.doc_borders
    lengths, low, high = shard.search.match(queries.suffixes, queries.widths)
    match_lengths = np.zeros(len(suffix_starts), np.int64)
    docs_by_item_set = defaultdict(set)
    for width in np.unique(lengths[lengths == queries.widths]):
        query_indices = np.flatnonzero((lengths == width) & (queries.widths == width))
        query_indices = query_indices[
            np.unique(
                low[query_indices] << 32 | queries.items[query_indices],
                return_index=True,
            )[1]
        ]
        # Identical windows share a suffix array range, so deduplicate to visit each range once.
        range_starts, group_starts = np.unique(low[query_indices], return_index=True)
        range_sizes = high[query_indices[group_starts]] - range_starts
        positions = suffix_starts[concat_ranges(range_starts, range_sizes)]
        match_lengths[positions] = width
        docs_per_range = np.split(shard.doc_of(positions), range_sizes.cumsum())
        for item_set, doc_indices in zip(
            np.split(queries.items[query_indices], group_starts[1:]), docs_per_range
        ):
            docs_by_item_set[item_set.tobytes()].update(doc_indices.tolist())
    if len(full_window_starts := np.flatnonzero(match_lengths == block.value.window)):
        match_lengths[full_window_starts] = shard.search.longest_at(
            full_window_starts, queries.suffixes
        )
    item_ids_per_doc = [set() for _ in range(len(texts))]
    for item_set, doc_indices in docs_by_item_set.items():
        item_ids = block.value.item_ids.take(
            np.frombuffer(item_set, np.int64)
        ).to_pylist()
        for doc_index in doc_indices:
            item_ids_per_doc[doc_index].update(item_ids)
    results = [
        {
            "n_words": end - start - 1,
            "items": list(item_ids),
            "spans": [],
            "longest": None,
        }
        | (_summarize_matches(match_lengths[start:end]) if item_ids else {})
        for start, end, item_ids in zip(
            doc_offsets.tolist(), doc_offsets[1:].tolist(), item_ids_per_doc
        )
    ]
    return pa.array(results, MATCH_RESULT_TYPE)


def _summarize_matches(match_lengths: np.ndarray) -> dict:
    """Return a document's matched spans and longest match, given the match length at each word."""
    positions = np.arange(len(match_lengths))
    is_hit = np.maximum.accumulate(positions + match_lengths) > positions
    span_bounds = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
    longest_start = int(match_lengths.argmax())
    return {
        "spans": [{"start": start, "end": end} for start, end in span_bounds.tolist()],
        "longest": {
            "length": int(match_lengths[longest_start]),
            "start": longest_start,
        },
    }


def _find_best_matches(block: Broadcast, batches: Batches) -> Batches:
    benchmark_words = block.value.words
    best_lengths, doc_starts = np.zeros((2, len(benchmark_words.ids)), np.int64)
    doc_ids = np.full(len(benchmark_words.ids), None)
    for batch in split_batches(batches, "text", SHARD_BYTES):
        shard = _SuffixArrayShard(batch["text"], block.value)
        lengths, low, _ = shard.search.match(shard.queries.suffixes)
        is_longer = lengths > best_lengths[shard.queries.places]
        query_positions = shard.queries.places[is_longer]
        shard_positions = shard.index.starts[low[is_longer]]
        doc_indices = shard.doc_of(shard_positions)
        best_lengths[query_positions], doc_starts[query_positions] = (
            lengths[is_longer],
            shard_positions - shard.doc_borders[doc_indices],
        )
        doc_ids[query_positions] = np.array(batch["doc_id"].to_pylist(), object)[
            doc_indices
        ]
    matched_positions = np.flatnonzero(best_lengths)
    item_indices = (
        np.searchsorted(benchmark_words.borders, matched_positions, side="right") - 1
    )
    yield pa.record_batch(
        {
            "item_id": block.value.item_ids.take(item_indices),
            "item_start": matched_positions - benchmark_words.borders[item_indices],
            "length": best_lengths[matched_positions],
            "doc_id": pa.array(doc_ids[matched_positions], pa.int64()),
            "doc_start": doc_starts[matched_positions],
        }
    )
