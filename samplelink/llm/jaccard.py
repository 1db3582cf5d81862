"""Exact Jaccard similarity join on word shingles, using R-trees over count vectors.

1. Map each document to a point, keeping one representative per distinct shingle set.
2. Assign points to cells by their rarest shingles, so that every similar pair shares a cell.
3. Pack or split cells into tiles of bounded size. Index each tile with an R-tree and generate
   candidate pairs from the count vectors.
4. Recompute shingles only for documents in candidate pairs, and shuffle the hashes for verification.

Connected components do not require every edge. The first round searches each document only in its
home cell, which connects a cluster of near-duplicates at linear cost. More rounds follow while the
oversized cells would cost more than a full corpus scan and each round makes progress. The final round
searches all cells, but only for pairs not yet connected. Shingles are compared by 64-bit hashes.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from math import inf
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
    zeroifnull,
)

from samplelink.llm import jaccard_tasks as tasks
from samplelink.llm.cluster import (
    ROW_KEY,
    join_lookup,
    select_id_and_text,
    to_keyed_rows,
    map_groups,
    materialize,
    prepare_executors,
    make_text_udf,
)
from samplelink.llm.components import find_connected_components
from samplelink.llm.jaccard_tasks import SimilarityConfig
from samplelink.llm.jaccard_tiles import PendingCells, assign_hub_tiles
from samplelink.operators.keys import null_safe_join, nulls_last_key

# A round makes progress if it leaves at most this fraction of the work on oversized cells.
WAVE_PROGRESS_RATIO = 0.75


def create_search_accumulator(spark: SparkSession) -> Accumulator:
    """Create an accumulator of join metrics for tuning ``groups`` and ``tile_weight``.

    It counts ``trees`` built, points ``indexed`` and query-point pairs ``routed`` to the same tree.
    ``inner_boxes``, ``leaf_boxes`` and ``points`` count the pairs pruned at each level. The rest are
    ``verified``, once per pair and only if not yet connected. Task retries may double-count.
    """
    return spark.sparkContext.accumulator(Counter(), AddingAccumulatorParam(Counter()))


def find_near_duplicates(
    docs_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    metrics: Accumulator | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``. Text is
    tokenized on ASCII whitespace. Null or blank text has no shingles and matches nothing. Each input
    row produces one output row based on its own text, even if its id is duplicated or null. Empty
    input produces empty output. Other columns are ignored.
    """
    return (
        _SimilarityJoin.of(docs_df, similarity, metrics)
        .classes()
        .selectExpr(
            "doc_id", "n_shingles", "keeper.doc_id AS component_id", "component_size"
        )
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per ``find_near_duplicates`` component, choosing one with the smallest id."""
    duplicates_df = (
        _SimilarityJoin.of(docs_df, similarity).classes().filter("node != keeper.node")
    )
    has_representative_key = " AND ".join(
        f"{name} <=> keeper.{name}" for name in ROW_KEY
    )
    duplicate_keys_df = materialize(
        duplicates_df.selectExpr(
            *ROW_KEY, f"{has_representative_key} AS repeats_keeper"
        ).distinct()
    )
    deduplicated_df = join_lookup(
        to_keyed_rows(docs_df), duplicate_keys_df, ROW_KEY, "left_anti"
    )
    if not (shared_keys_df := duplicate_keys_df.filter("repeats_keeper")).isEmpty():
        same_key_rows_df = join_lookup(
            to_keyed_rows(docs_df), shared_keys_df, ROW_KEY, "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            same_key_rows_df.dropDuplicates(ROW_KEY)
        )
    return deduplicated_df.select("row.*")


def find_similar_pairs(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each row's representative.

    The first DataFrame has ``doc_id`` and ``other_id``. The second maps each row's ``doc_id`` to its
    ``representative_id``, the smallest id with the same set. Only representatives appear in pairs.
    Unlike ``find_near_duplicates``, the output is quadratic in the size of a near-duplicate cluster.
    """
    join = _SimilarityJoin.of(docs_df, similarity)
    cells_df = join.cells.selectExpr("*", "node AS root")
    edges_df = join.links(
        PendingCells.of(cells_df, similarity.tile_weight).tiles(), spanning=False
    )
    ids_df = join.points.select("node", "doc_id")
    pairs_df = null_safe_join(
        null_safe_join(edges_df, ids_df, ["node"]),
        ids_df.toDF("other", "other_id"),
        ["other"],
    )
    members_df = null_safe_join(ids_df, join.copies, ["node"]).selectExpr(
        "doc_id", "IF(first IS NULL, doc_id, first.doc_id) AS representative_id"
    )
    sorted_ids = sort_array(array("doc_id", "other_id"))
    return (
        pairs_df.select(sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")),
        members_df,
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """The DataFrames of one join. ``node`` is a surrogate key assigned when points are materialized."""

    docs: DataFrame
    similarity: SimilarityConfig
    points: DataFrame
    copies: DataFrame
    cells: DataFrame
    tally: Accumulator | None

    @classmethod
    def of(
        cls,
        docs_df: DataFrame,
        similarity: SimilarityConfig,
        metrics: Accumulator | None = None,
    ) -> Self:
        to_points = partial(
            tasks.to_points,
            similarity,
            _estimate_shingle_frequencies(docs_df, similarity),
        )
        point_col = make_text_udf(docs_df.sparkSession, to_points, tasks.POINT_TYPE)(
            "row.text"
        )
        points_df = materialize(
            to_keyed_rows(docs_df)
            .withColumn("point", point_col)
            .selectExpr(
                "monotonically_increasing_id() AS node",
                *ROW_KEY,
                "point.*",
                "greatest(point.n_shingles, octet_length(row.text) div 8) + 1000 AS weight",
            )
        )
        duplicates_df = materialize(_find_exact_duplicates(points_df))
        distinct_df = join_lookup(
            points_df, duplicates_df.select("node"), ["node"], "left_anti"
        )
        return cls(
            docs_df,
            similarity,
            points_df,
            duplicates_df,
            materialize(_assign_cells(distinct_df)),
            metrics,
        )

    def classes(self) -> DataFrame:
        """Return each point's ``keeper`` (its component's lowest-keyed row) and ``component_size``."""
        roots_df = self._roots()
        duplicates_df = self.copies.selectExpr("node AS copy", "first.node AS node")
        duplicate_roots_df = null_safe_join(duplicates_df, roots_df, ["node"])
        duplicate_roots_df = duplicate_roots_df.selectExpr(
            "explode(array(copy, node))", "coalesce(root, node)"
        )
        nodes_df = self.points.selectExpr("node", *ROW_KEY, "n_shingles")
        nodes_df = materialize(
            null_safe_join(
                nodes_df, roots_df.union(duplicate_roots_df).distinct(), ["node"]
            )
        )
        node_struct = struct("node", *ROW_KEY)
        representative = min_by(node_struct, nulls_last_key(*ROW_KEY, "node")).alias(
            "keeper"
        )
        matched_df = nodes_df.filter("root IS NOT NULL")
        representatives_df = matched_df.groupBy("root").agg(
            representative, count("*").alias("n")
        )
        # Most rows have no match, so leaving their root null would skew the join.
        nodes_df = nodes_df.withColumn("root", coalesce("root", "node"))
        return null_safe_join(nodes_df, representatives_df, ["root"]).select(
            "node",
            *ROW_KEY,
            "n_shingles",
            coalesce("keeper", node_struct).alias("keeper"),
            coalesce("n", lit(1)).alias("component_size"),
        )

    def _roots(self) -> DataFrame:
        tile_weight = self.similarity.tile_weight
        home_cells_df = self.cells.filter("cell = home").selectExpr("*", "node AS root")
        roots_df = find_connected_components(
            self.links(assign_hub_tiles(home_cells_df, tile_weight), spanning=True)
        )
        (full_scan_cost,), previous_cost = (
            self.points.agg(zeroifnull(F.sum("weight"))).first(),
            inf,
        )
        while True:
            cell_roots_df = join_lookup(self.cells, roots_df, ["node"])
            pending_cells = PendingCells.of(
                cell_roots_df.withColumn("root", coalesce("root", "node")), tile_weight
            )
            cost = pending_cells.crowded_weight()
            is_last_round = (
                not full_scan_cost < cost <= WAVE_PROGRESS_RATIO * previous_cost
            )
            new_edges_df = self.links(
                (
                    pending_cells.tiles()
                    if is_last_round
                    else pending_cells.probing_tiles(cost)
                ),
                True,
            )
            roots_df = (
                roots_df
                if new_edges_df.isEmpty()
                else find_connected_components(new_edges_df.union(roots_df))
            )
            if is_last_round:
                return roots_df
            previous_cost = cost

    def links(self, tiles_df: DataFrame, spanning: bool) -> DataFrame:
        """Return the edges within each tile, given columns ``tile``, ``node``, ``root``, ``is_query``."""
        tile_vectors_df = null_safe_join(
            tiles_df, self.points.select("node", "vector"), ["node"], "inner"
        )
        search = partial(tasks.search_tile, self.similarity, self.tally)
        candidates_df = materialize(
            map_groups(
                tile_vectors_df,
                "tile",
                ["is_query", "node"],
                search,
                tasks.SURVIVOR_SCHEMA,
            )
        )
        if candidates_df.isEmpty():
            return candidates_df.selectExpr("node", "node AS other")
        candidate_keys_df = join_lookup(
            self.points, candidates_df.select("node"), ["node"], "left_semi"
        )
        candidate_keys_df = materialize(candidate_keys_df.select("node", *ROW_KEY))
        texts_df = join_lookup(
            to_keyed_rows(self.docs.select("doc_id", "text")),
            candidate_keys_df,
            ROW_KEY,
            "inner",
        )
        texts_df = texts_df.select("node", "row.text").dropDuplicates(["node"])
        to_sets = partial(tasks.to_sets, self.similarity)
        shingles_col = make_text_udf(texts_df.sparkSession, to_sets, pa.binary())(
            "text"
        )
        shingles_df = texts_df.select("node", shingles_col.alias("shingles"))
        verify = partial(tasks.verify_tile, self.similarity, spanning)
        edges_df = map_groups(
            candidates_df.join(shingles_df, "node"),
            "tile",
            ["slot"],
            verify,
            tasks.EDGE_SCHEMA,
        )
        canonical_edges_df = edges_df.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        return materialize(
            canonical_edges_df if spanning else canonical_edges_df.distinct()
        )


def _estimate_shingle_frequencies(
    docs_df: DataFrame, similarity: SimilarityConfig
) -> Broadcast:
    """Broadcast one log-scale frequency byte per hash counter, to order shingles from rare to common.

    The order affects only performance: any order finds all similar pairs.
    """
    prepare_executors(docs_df.sparkSession)
    count_repeats = partial(tasks.count_repeats, similarity)
    repeats_df = (
        select_id_and_text(docs_df)
        .select("text")
        .mapInArrow(count_repeats, "counter int, repeats int")
    )
    level_col = expr("CAST(log2(sum(repeats)) + 1 AS tinyint) AS level")
    levels_table = repeats_df.groupBy("counter").agg(level_col).toArrow()
    levels = np.zeros(1 << tasks.COUNTER_BITS, np.int8)
    levels[levels_table["counter"].to_numpy()] = levels_table["level"].to_numpy()
    return docs_df.sparkSession.sparkContext.broadcast(levels)


def _find_exact_duplicates(points_df: DataFrame) -> DataFrame:
    """Return each ``node`` that duplicates a shingle set, with that set's representative as ``first``."""
    fingerprints_df = points_df.filter("n_shingles > 0").select(
        "node", "doc_id", "fingerprint"
    )
    representative = min_by(
        struct("node", "doc_id"), nulls_last_key("doc_id", "node")
    ).alias("first")
    duplicate_groups_df = (
        fingerprints_df.groupBy("fingerprint")
        .agg(representative, count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates_df = null_safe_join(
        fingerprints_df, duplicate_groups_df, ["fingerprint"], "inner"
    )
    return duplicates_df.filter("node != first.node").select("node", "first")


def _assign_cells(points_df: DataFrame) -> DataFrame:
    """Return ``cell``, ``node`` and ``weight`` rows such that every similar pair shares a cell.

    A prefix shingle shared by several nodes maps to the cell of the smallest one. Two similar nodes
    are both in the cell of their first common shingle. At least ``min_shared - 1`` more follow it, so
    that many of a node's trailing shared shingles are skipped, which prunes most false positives.

    ``is_late`` is true if none of the node's early shingles maps to the cell. ``home`` is the node's
    median cell, which approximates the cell most of its shingles map to, or null if it is late there.
    """
    shingles_df = points_df.selectExpr("node", "explode(prefix) AS shingle")
    shared_shingles_df = shingles_df.groupBy("shingle").agg(
        F.min("node").alias("cell"), count("*").alias("n")
    )
    # Join on the bitwise complement so the aggregate gets its own shuffle and skewed keys can be split.
    shared_shingles_df = shared_shingles_df.filter("n > 1").selectExpr(
        "~shingle AS complement", "cell"
    )
    shingle_cells_df = shingles_df.join(
        shared_shingles_df, expr("~shingle = complement")
    )
    sorted_shingles = sort_array(collect_list(struct("shingle", "cell"))).alias(
        "shared"
    )
    node_stats_df = points_df.select("node", "weight", "min_shared", "last_early")
    early_shingles_sql = "filter(shared, each -> each.shingle <= last_early)"
    return (
        shingle_cells_df.groupBy("node")
        .agg(sorted_shingles)
        .join(node_stats_df, "node")
        .filter("size(shared) >= min_shared")
        .selectExpr(
            "*", "slice(shared.cell, 1, size(shared) - min_shared + 1) AS cells"
        )
        .selectExpr("*", "sort_array(cells)[int(size(cells) / 2)] AS home")
        .selectExpr("*", f"array_distinct({early_shingles_sql}.cell) AS early")
        .selectExpr(
            "node", "weight", "home", "early", "explode(array_distinct(cells)) AS cell"
        )
        .selectExpr(
            "cell",
            "node",
            "weight",
            "IF(array_contains(early, home), home, NULL) AS home",
            "NOT array_contains(early, cell) AS is_late",
        )
    )
