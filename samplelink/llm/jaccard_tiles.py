"""Partition the points in the Jaccard join's cells into tiles, each searched with one R-tree.

A tile is a task-sized batch: either many small cells, or one or two parts of a large cell. Member
rows have ``cell``, ``node``, ``weight`` and the current ``root`` of the node's connected component.
Tile rows have ``tile``, ``node``, ``root`` and ``is_query``.
"""

from dataclasses import dataclass
from math import ceil
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from samplelink.llm.cluster import materialize, get_shuffle_partitions
from samplelink.operators.keys import first_per_key, null_safe_join

# Cells weighing at most tile_weight / SMALL_TILE_DIVISOR share tiles. The same threshold is the
# minimum target weight for the parts of a large cell.
SMALL_TILE_DIVISOR = 8


def assign_hub_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign each member to one tile, replicating a large cell's hub node to all of its parts.

    This finds only some of the edges, but connects a group of near-duplicates at linear cost.
    """
    cell_sizes = members.groupBy("cell").agg(
        F.sum("weight").alias("total"),
        F.min("node").alias("hub"),
        count("*").alias("size"),
    )
    cell_sizes = materialize(cell_sizes.filter("size > 1"))
    n_parts = f"ceil(total / {tile_weight})"
    parts_sql = f"IF(node = hub, sequence(0, {n_parts} - 1), array(pmod(xxhash64(cell, node), {n_parts})))"
    tile_sql = _build_tile_sql(cell_sizes, tile_weight, "xxhash64(cell, part)")
    return (
        null_safe_join(members, cell_sizes, ["cell"], "inner")
        .selectExpr("*", f"explode({parts_sql}) AS part")
        .selectExpr(tile_sql, "node", "root", "false AS is_query")
    )


@dataclass(frozen=True)
class PendingCells:
    """Cells that still have member pairs to compare, along with their part counts."""

    members: DataFrame
    sizes: DataFrame
    tile_weight: int

    @classmethod
    def of(cls, members: DataFrame, tile_weight: int) -> Self:
        """Build from ``members``, which must also have ``home`` and ``is_late`` columns."""
        members = materialize(_mark_skippable_group(members))
        cell_sizes = members.groupBy("cell").agg(
            expr("sum(weight) AS total"),
            expr("sum(IF(is_settled, 0, weight)) AS open_weight"),
        )
        # Use the largest part weight that still spreads a large cell over all tasks, within bounds.
        target_weight = f"sqrt(total / {get_shuffle_partitions(members.sparkSession)} * open_weight)"
        part_weight = f"least(greatest({target_weight}, {tile_weight / SMALL_TILE_DIVISOR}), {tile_weight})"
        cell_sizes = cell_sizes.filter("open_weight > 0").selectExpr(
            "*",
            f"ceil(open_weight / {part_weight}) AS open",
            f"ceil((total - open_weight) / {part_weight}) AS settled",
        )
        return cls(members, materialize(cell_sizes), tile_weight)

    def crowded_weight(self) -> int:
        """Return the weight ``tiles`` would shuffle for cells whose tile count is quadratic."""
        shuffle_weight = expr("coalesce(sum(total * open + open_weight * settled), 0)")
        return self.sizes.filter("open > 1").agg(shuffle_weight).first()[0]

    def probing_tiles(self, seed: int) -> DataFrame:
        """Run ``assign_hub_tiles`` on the large cells, sampling one of those cells per node."""
        large_cell_members = null_safe_join(
            self.members, self.sizes.filter("open > 1"), ["cell"], "left_semi"
        )
        sampled = first_per_key(
            large_cell_members, ["node"], [f"xxhash64({seed}, cell, node)"]
        )
        return assign_hub_tiles(materialize(sampled), self.tile_weight)

    def tiles(self) -> DataFrame:
        """Return tiles that cover every pair of members in a cell, unless both are settled."""
        part_sql = "IF(is_settled, open + pmod(xxhash64(node), settled), pmod(xxhash64(node), open))"
        candidate_parts_sql = "sequence(0, open + IF(is_settled, 0, settled) - 1)"
        partners_sql = f"IF({_build_small_cell_predicate(self.tile_weight)}, array(part), {candidate_parts_sql})"
        large_cell_tile_sql = (
            "xxhash64(cell, least(part, partner), greatest(part, partner))"
        )
        tile_sql = _build_tile_sql(self.sizes, self.tile_weight, large_cell_tile_sql)
        return (
            null_safe_join(self.members, self.sizes, ["cell"], "inner")
            .selectExpr("*", f"{part_sql} AS part")
            .selectExpr("*", f"explode({partners_sql}) AS partner")
            .selectExpr(tile_sql, "node", "root", "part < partner AS is_query")
        )


def _build_small_cell_predicate(tile_weight: int) -> str:
    return f"total <= {tile_weight / SMALL_TILE_DIVISOR}"


def _build_tile_sql(
    cell_sizes: DataFrame, tile_weight: int, large_cell_tile_sql: str
) -> str:
    """Build the SQL for ``tile``. Small cells are hashed whole into as many tiles as they fill."""
    (small_weight,) = (
        cell_sizes.filter(_build_small_cell_predicate(tile_weight))
        .agg(F.sum("total"))
        .first()
    )
    shared_tile_sql = f"pmod(xxhash64(cell), {ceil((small_weight or 1) / tile_weight)})"
    return f"IF({_build_small_cell_predicate(tile_weight)}, {shared_tile_sql}, {large_cell_tile_sql}) AS tile"


def _mark_skippable_group(members: DataFrame) -> DataFrame:
    """Mark the heaviest group in each cell whose members need not be compared with each other.

    A group qualifies if its members are already connected, are compared in their shared home cell
    anyway, or are all late, so that none can be the smaller side of an edge. Cells that consist of
    a single such group are dropped.
    """
    groups_sql = """array_compact(array(
        'root ' || root, IF(home != cell, 'home ' || home, NULL), IF(is_late, 'late', NULL)
    ))"""
    members = members.withColumn("groups", expr(groups_sql))
    group_weights = (
        members.selectExpr("cell", "weight", "explode(groups) AS group")
        .groupBy("cell", "group")
        .agg(F.sum("weight").alias("weight"))
    )
    heaviest_groups = group_weights.groupBy("cell").agg(
        expr("max(struct(weight, group)).group AS heaviest"),
        expr("max(weight) < sum(IF(group LIKE 'root %', weight, 0)) AS is_divided"),
    )
    joined = null_safe_join(
        members, heaviest_groups.filter("is_divided"), ["cell"], "inner"
    )
    return joined.selectExpr(
        "cell",
        "node",
        "root",
        "weight",
        "array_contains(groups, heaviest) AS is_settled",
    )
