"""Connected components and chain resolution, in iterations logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr

from samplelink.operators.keys import null_safe_join
from samplelink.workspace import checkpoint, checkpoint_to_table

# Each iteration doubles the distance covered, and the hop count must fit in a 32-bit integer.
MAX_DOUBLINGS = 30


def connected_components(pairs: DataFrame, member: str, label: str) -> DataFrame:
    """Cluster the numeric ids in ``member`` that are connected through shared values of ``label``.

    Returns the distinct pairs with ``cluster_id`` (the cluster's lowest member), ``member_count``
    and ``label_count``. Null labels create no edges. Members that share a label are linked to the
    lowest of them rather than pairwise, so a label with n members produces n - 1 edges.
    """
    pairs = checkpoint(pairs.selectExpr(f"{member} AS node", label).distinct())
    labelled = pairs.filter(f"{label} IS NOT NULL")
    min_node_by_label = labelled.groupBy(label).agg(
        F.min("node").alias("other"), count("*").alias("members")
    )
    edges = null_safe_join(
        labelled, min_node_by_label.filter("members > 1"), [label], "inner"
    )
    with_roots = null_safe_join(pairs, _roots(edges), ["node"]).withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = checkpoint(with_roots)
    cluster_stats = with_roots.groupBy("root").agg(
        F.min("node").alias("cluster_id"),
        count_distinct("node").alias("member_count"),
        count_distinct(label).alias("label_count"),
    )
    return (
        null_safe_join(with_roots, cluster_stats, ["root"])
        .drop("root")
        .withColumnRenamed("node", member)
    )


def _roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (node, other) edges to the ``root`` of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node is merged into the neighbour with the lowest hash, which on average
    shrinks a component by a constant factor per iteration, regardless of its shape. Fully
    contracted components drop out of later iterations.
    """
    roots = edges.selectExpr("node", "node AS root").limit(0)
    contractions = []
    while not (edges := _symmetrize_edges(edges)).isEmpty():
        seed = len(contractions)
        min_hash_neighbours = edges.groupBy("node").agg(
            expr(f"min_by(other, xxhash64({seed}, other)) AS other")
        )
        leaders = min_hash_neighbours.selectExpr(
            "node",
            f"IF(xxhash64({seed}, node) < xxhash64({seed}, other), node, other) AS leader",
        )
        contractions.append(leaders)
        edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges.filter("node < other"), leaders), leaders
        )
    for leaders in reversed(contractions):
        leaders_with_roots = null_safe_join(
            leaders, roots.withColumnRenamed("node", "leader"), ["leader"]
        )
        roots = leaders_with_roots.selectExpr("node", "coalesce(root, leader) AS root")
    return roots


def _relabel_and_reverse_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge's source node with its leader, then reverse the edge."""
    return null_safe_join(edges, leaders, ["node"]).selectExpr(
        "other AS node", "leader AS other"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    bidirectional_edges = edges.filter("node != other").selectExpr(
        "stack(2, node, other, other, node)"
    )
    return checkpoint_to_table(bidirectional_edges.toDF("node", "other").distinct())


def resolve_chains(steps: DataFrame) -> DataFrame:
    """For each (``node``, ``next``) row, add the chain's ``last`` node and the ``hops`` to reach it.

    Each node must have at most one row. Uses pointer jumping: in each iteration, a node's pointer
    advances to wherever its current target points.
    """
    pointers = checkpoint(
        steps.selectExpr("*", "next AS last", "1 AS hops", "true AS moving")
    )
    for _ in range(MAX_DOUBLINGS):
        target_pointers = pointers.selectExpr(
            "node AS last", "struct(last, hops, moving) AS ahead"
        )
        pointers = checkpoint_to_table(
            null_safe_join(pointers, target_pointers, ["last"]).selectExpr(
                "node",
                "next",
                "coalesce(ahead.last, last) AS last",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "coalesce(ahead.moving, false) AS moving",
            )
        )
        if pointers.filter("moving").isEmpty():
            return pointers.drop("moving")
    raise ValueError("the steps form a cycle")
