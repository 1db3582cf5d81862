"""Compare term distributions between a language's sources and find each source's overused terms.

Each source and each language is modelled as a smoothed distribution over the terms that meet a
minimum document frequency in that language. Shares are integer parts per billion, so results are
exact. Texts are scanned once and pre-aggregated within each task; only counts are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    zeroifnull,
)

from samplelink.llm.batches import Batches, rebatch_by_bytes, split_words
from samplelink.llm.cluster import (
    join_lookup,
    map_groups,
    materialize,
    prepare_executors,
    get_shuffle_partitions,
    text_or_empty,
)
from samplelink.llm.skyband import merge_skybands
from samplelink.operators.stacking import stack

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
SHARE_SCALE = 1_000_000_000
COUNT_BATCH_BYTES = 12 << 20

GROUP_KEYS = ["lang", "source"]
DISTANCE_SCHEMA = pa.schema(
    dict.fromkeys([*GROUP_KEYS, "item"], pa.string()) | {"value": pa.int64()}
)


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source audit.

    ``min_documents`` is the minimum document frequency of a term within its language, ``smoothing``
    is added to each count, and ``top_terms`` is the number of terms reported per source. The rest
    affect only performance: skybands are computed over buckets of about ``lane_terms`` terms, and
    distances over tiles of about ``tile_terms`` terms and two blocks of ``block_sources`` sources.
    """

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50
    lane_terms: int = 16_384
    tile_terms: int = 128
    block_sources: int = 64

    def share(self, count_col: str, total_col: str) -> Column:
        """Return 1 plus the smoothed share in parts per billion, floored; null without terms."""
        numerator_sql = f"{SHARE_SCALE}BD * ({count_col} + {self.smoothing})"
        return expr(
            f"1 + ({numerator_sql}) div nullif({total_col} + {self.smoothing} * lang_terms, 0)"
        )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return the union of both ``TermUsage`` reports, with ``part`` set to ``pair`` or ``term``.

    Terms are runs of letters and non-ASCII characters in the full ``text``, with A-Z lowercased. A
    null ``text``, ``lang`` or ``source`` is treated as an empty string. Duplicate rows are all
    counted, empty input returns no rows, and other columns are ignored.
    """
    usage = TermUsage.of(docs, config)
    reports = {"pair": usage.distances(), "term": usage.overused_terms()}
    return stack(
        report_df.select(*GROUP_KEYS, lit(part).alias("part"), "item", "value", "rank")
        for part, report_df in reports.items()
    )


@dataclass(frozen=True)
class TermUsage:
    """Materialized term counts for a corpus, grouped by ``lang`` and ``source``.

    ``terms`` holds the ``count`` and ``lang_count`` of each retained ``term`` that a group uses.
    ``groups`` holds each group's ``total`` and ``n_terms``, and its language's ``lang_total``,
    ``lang_terms`` and ``lang_sources``.
    """

    terms: DataFrame
    groups: DataFrame
    audit: AuditConfig

    @classmethod
    def of(cls, docs: DataFrame, config: AuditConfig = AuditConfig()) -> Self:
        prepare_executors(docs.sparkSession)
        group_cols = [
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in GROUP_KEYS
        ]
        partial_counts_df = docs.select(*group_cols, text_or_empty()).mapInArrow(
            _count_terms,
            "lang string, source string, term string, count long, documents long",
        )
        # One shuffle serves both the aggregation and the window, which sees one row per source.
        term_window = "OVER (PARTITION BY lang, term)"
        terms_df = materialize(
            partial_counts_df.repartition(
                get_shuffle_partitions(docs.sparkSession), "lang", "term"
            )
            .groupBy(*GROUP_KEYS, "term")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .selectExpr(
                *GROUP_KEYS,
                "term",
                "count",
                f"sum(count) {term_window} AS lang_count",
                f"sum(documents) {term_window} AS documents",
                f"source = min(source) {term_window} AS is_first",
            )
            .filter(col("documents") >= config.min_documents)
        )
        totals_df = terms_df.groupBy(*GROUP_KEYS).agg(
            F.sum("count").alias("total"),
            count("*").alias("n_terms"),
            count_if("is_first").alias("n_first"),
        )
        lang_window = "OVER (PARTITION BY lang)"
        groups_df = (
            docs.select(*group_cols)
            .distinct()
            .join(totals_df, GROUP_KEYS, "left")
            .fillna(0)
        )
        groups_df = groups_df.selectExpr(
            *GROUP_KEYS,
            "total",
            "n_terms",
            f"sum(total) {lang_window} AS lang_total",
            f"sum(n_first) {lang_window} AS lang_terms",
            f"count(*) {lang_window} AS lang_sources",
        )
        return cls(
            terms_df.drop("is_first", "documents"), materialize(groups_df), config
        )

    def overused_terms(self) -> DataFrame:
        """Return the terms (``item``) whose share in a group most exceeds their language share.

        ``value`` is the difference in shares. Only terms that occur in the group and have a
        positive difference are ranked. Ties are broken by term in UTF-8 order.
        """
        terms_per_bucket = self.audit.lane_terms
        top_k = self.audit.top_terms
        (max_terms,) = self.groups.agg(zeroifnull(F.max("n_terms"))).first()
        bucket = expr(
            f"pmod(xxhash64(term), greatest(ceil(n_terms / {terms_per_bucket}), 2)) AS lane"
        )
        bucketed_df = join_lookup(self.terms, self.groups, GROUP_KEYS, "inner").select(
            *self.terms.columns, bucket
        )
        candidates_df = merge_skybands(
            bucketed_df, top_k, max(ceil(max_terms / terms_per_bucket), 2)
        )
        share_diff = self.audit.share("count", "total") - self.audit.share(
            "lang_count", "lang_total"
        )
        scored_df = join_lookup(candidates_df, self.groups, GROUP_KEYS, "inner").select(
            *GROUP_KEYS, col("term").alias("item"), share_diff.alias("value")
        )
        return _add_rank(scored_df.filter("value > 0")).filter(col("rank") <= top_k)

    def distances(self) -> DataFrame:
        """Rank the other sources (``item``) in each group's language by descending distance.

        ``value`` is the L1 distance between their shares over all retained terms, or 0 if there are
        none. Ties are broken by source in UTF-8 order. Distances are computed in tiles of one term
        bucket and two source blocks, which avoids generating a row per source pair and term.
        """
        n_buckets_sql = f"greatest(ceil(lang_terms / {self.audit.tile_terms}), 1)"
        n_blocks_sql = f"ceil(lang_sources / {self.audit.block_sources})"
        terms_df = join_lookup(self.terms, self.groups, GROUP_KEYS, "inner").selectExpr(
            "*", f"pmod(xxhash64(term), {n_buckets_sql}) AS lane"
        )
        # Add a null-term row per group to every bucket to carry its default share for unused terms.
        defaults_df = self.groups.selectExpr(
            "*", "0L AS count", f"explode(sequence(0, {n_buckets_sql} - 1)) AS lane"
        )
        replicated_df = stack([terms_df, defaults_df]).selectExpr(
            "*",
            f"pmod(xxhash64(source), {n_blocks_sql}) AS block",
            f"explode(sequence(0, {n_blocks_sql} - 1)) AS partner",
        )
        tiles_df = replicated_df.select(
            expr(
                "xxhash64(lang, lane, least(block, partner), greatest(block, partner)) AS tile"
            ),
            expr("tinyint(sign(block - partner)) AS side"),
            *GROUP_KEYS,
            "term",
            zeroifnull(self.audit.share("count", "total")).alias("share"),
            expr("IF(lane = 0, lang_terms, 0) AS n_unused"),
        )
        partial_distances_df = map_groups(
            tiles_df, "tile", [], _compute_tile_distances, DISTANCE_SCHEMA
        )
        return _add_rank(
            partial_distances_df.groupBy(*GROUP_KEYS, "item").agg(
                F.sum("value").alias("value")
            )
        )


def _add_rank(df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*GROUP_KEYS).orderBy(desc("value"), "item")
    return df.withColumn("rank", row_number().over(window_spec))


def _count_terms(batches: Batches) -> Batches:
    """Compute partial term and document frequencies per group, one batch at a time."""
    for batch in rebatch_by_bytes(batches, "text", COUNT_BATCH_BYTES):
        batch = batch.sort_by([(name, "ascending") for name in GROUP_KEYS])
        key_codes = np.column_stack(
            [batch[name].dictionary_encode().indices for name in GROUP_KEYS]
        )
        group_ids = np.r_[0, np.diff(key_codes, axis=0).any(axis=1).cumsum()]
        words = split_words(batch["text"], SEPARATORS)
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(words.borders))
        # Sorting by term and document makes the entries for each (term, group) pair contiguous.
        term_doc_keys, counts = np.unique(
            words.ids.astype(np.int64) << 32 | doc_indices, return_counts=True
        )
        term_ids, doc_indices = term_doc_keys >> 32, term_doc_keys & 0xFFFFFFFF
        run_starts = np.flatnonzero(
            np.diff(term_ids << 32 | group_ids[doc_indices], prepend=-1)
        )
        yield pa.record_batch(
            {name: batch[name].take(doc_indices[run_starts]) for name in GROUP_KEYS}
            | {
                "term": words.vocabulary.take(term_ids[run_starts]),
                "count": np.add.reduceat(counts, run_starts),
                "documents": np.diff(run_starts, append=len(term_doc_keys)),
            }
        )


def _compute_tile_distances(tile: pa.RecordBatch) -> Iterator[tuple]:
    """Yield partial distances for source pairs across a tile's two blocks, or within its only one.

    The first term bucket counts every term as unused by both sources. Each bucket then corrects
    that baseline for its own terms.
    """
    source_rows, term_rows = (
        tile.filter(mask) for mask in (tile["term"].is_null(), tile["term"].is_valid())
    )
    terms = term_rows["term"].dictionary_encode()
    default_shares = source_rows["share"].to_numpy()
    sides = source_rows["side"].to_numpy()
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    source_indices = pc.index_in(term_rows["source"], source_rows["source"]).to_numpy()
    shares[source_indices, terms.indices.to_numpy()] = term_rows["share"].to_numpy()
    n_unused = source_rows["n_unused"][0].as_py() - len(terms.dictionary)
    lang = source_rows["lang"][0].as_py()
    sources = source_rows["source"].to_pylist()
    for i, source in enumerate(sources):
        other_indices = np.flatnonzero(sides[:i] == -sides[i])
        distances = np.abs(shares[other_indices] - shares[i]).sum(axis=1)
        distances += n_unused * np.abs(
            default_shares[other_indices] - default_shares[i]
        )
        for j, distance in zip(other_indices.tolist(), distances.tolist()):
            yield lang, source, sources[j], distance
            yield lang, sources[j], source, distance
