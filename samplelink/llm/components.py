"""Find connected components in a graph of linked documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, struct, xxhash64

from samplelink.llm.batches import Batches
from samplelink.llm.cluster import materialize, prepare_executors
from samplelink.operators.keys import null_safe_join

MAX_EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each node in ``edges`` (node, other) to a ``root``, the representative of its component.

    Each iteration contracts every node into its lowest-hash neighbour, which shrinks any graph by a
    constant factor on average. Once at most ``max_edges_per_task`` edges remain, a single task
    finishes with union-find. ``edges`` should be cheap to read.
    """
    prepare_executors(edges.sparkSession)
    contractions = []
    while edges.count() > max_edges_per_task:
        adjacency_df = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        hashed_nodes = [
            struct(xxhash64(lit(len(contractions)), name), name)
            for name in adjacency_df.columns
        ]
        min_hash_node = F.min(
            least(*(node.cast("struct<rank: long, id: long>") for node in hashed_nodes))
        )
        leaders_df = materialize(
            adjacency_df.groupBy("node").agg(min_hash_node.id.alias("leader"))
        )
        for _ in adjacency_df.columns:
            edges = null_safe_join(edges, leaders_df, ["node"]).selectExpr(
                "other AS node", "leader AS other"
            )
        edges = edges.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = materialize(edges.filter("node != other").distinct())
        contractions.append(leaders_df)
    roots_df = edges.coalesce(1).mapInArrow(_run_union_find, "node long, root long")
    for leaders_df in reversed(contractions):
        joined_df = null_safe_join(
            leaders_df, roots_df.withColumnRenamed("node", "leader"), ["leader"]
        )
        roots_df = joined_df.selectExpr("node", "coalesce(root, leader) AS root")
    return materialize(roots_df)


def _run_union_find(batches: Batches) -> Batches:
    """Run vectorized union-find with path compression, keeping the smaller root in each union."""
    edge_arrays = [
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    parents = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    yield pa.record_batch({"node": nodes, "root": nodes[parents]})
