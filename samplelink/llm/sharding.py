"""Balance shards by bytes, tokens and rows simultaneously using vector bin packing.

Identical texts form a group whose load is a vector of those three measures. Groups are assigned
heaviest first, each to the shard whose residual capacity has the highest dot product with its load
(Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011). To parallelize
this, groups are processed in a few tiers of similar weight. Each tier is split into partitions
(lanes) that each fill an equal share of the capacity left by heavier tiers, so only per-shard
totals are collected to the driver.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    floor,
    greatest,
    lit,
    log,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from samplelink.llm.batches import Batches
from samplelink.llm.cluster import (
    join_lookup,
    materialize,
    prepare_executors,
    get_shuffle_partitions,
    text_or_empty,
)
from samplelink.operators.keys import null_safe_join
from samplelink.operators.stacking import stack

LOAD_COLUMNS = ("bytes", "tokens", "rows")
TIER_RATIO = 64

# Relative weight of each load dimension. Bytes take priority when there are too few rows to
# balance all three.
LOAD_WEIGHTS = np.array([1.0, 0.3, 0.05])

# Fraction by which a shard may exceed its share of the bytes and still count as balanced.
MAX_OVERFILL = 0.05


def assign_shards(
    docs: DataFrame, n_shards: int, token_count: Column, lane_groups: int = 50_000
) -> DataFrame:
    """Return ``docs`` with a ``shard`` column, replacing any existing column of that name.

    A row's load is the UTF-8 size of its ``text`` plus one, its ``token_count``, and one row.
    Identical texts share a shard regardless of their number, with null treated as empty. A group
    is split by ``doc_id`` only when bytes cannot be balanced otherwise: the group overfills a shard
    by more than ``MAX_OVERFILL`` but a single copy does not. Groups of longer texts are not split.

    Duplicate rows and rows with a null id are assigned like any other. Groups of equal weight are
    ordered by text digest. Ties between shards go to the first one, counting from an offset that
    differs by lane. Empty input produces empty output.
    """
    prepare_executors(docs.sparkSession)
    group_key = unhex(md5(text_or_empty())).alias("group")
    salt = xxhash64("doc_id").alias("salt")
    loads = octet_length(text_or_empty()) + 1, zeroifnull(token_count), lit(1)
    row_loads = materialize(
        docs.select(group_key, salt, *map(Column.alias, loads, LOAD_COLUMNS))
    )

    sums = [F.sum(name).alias(name) for name in LOAD_COLUMNS]
    capacity = (
        np.array([max(total or 0, 1) for total in row_loads.agg(*sums).first()])
        / n_shards
    )
    weight = greatest(
        *(col(name) / limit for name, limit in zip(LOAD_COLUMNS, capacity.tolist()))
    )
    max_bytes = (1 + MAX_OVERFILL) * float(capacity[0])
    is_oversized = (col("bytes") > max_bytes) & (expr("bytes / rows") <= max_bytes)
    oversized = row_loads.groupBy("group").agg(*sums).filter(is_oversized)
    # Safe to broadcast: each oversized group exceeds a shard, so there are fewer than n_shards.
    splits = broadcast(
        materialize(oversized.select("group", ceil(16 * weight).alias("parts")))
    )

    def add_part_column(df: DataFrame) -> DataFrame:
        return null_safe_join(df, splits, ["group"]).withColumn(
            "part", pmod("salt", "parts")
        )

    groups = add_part_column(row_loads).groupBy("group", "part").agg(*sums)
    groups = materialize(
        groups.withColumn("tier", floor(-log(float(TIER_RATIO), weight)))
    )
    assignments = _assign_tiers(groups, capacity, n_shards, lane_groups)
    keyed = add_part_column(docs.select(struct("*").alias("row"), group_key, salt))
    row = col("row").withField("shard", col("shard")).alias("row")
    return (
        join_lookup(keyed, assignments, ["group", "part"], "inner")
        .select(row)
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet table, by shard and then ``doc_id``.

    The ``slot`` column is set to each row's zero-based position within its shard. Ids are split
    into ranges, and each range of a shard is written by a separate task whose first slot is
    computed from row counts. Each file therefore holds contiguous slots, and the texts are shuffled
    only once.
    """
    rows = sharded.select(struct("*").alias("row"), "shard", col("doc_id").cast("long"))
    keys = materialize(rows.drop("row"))
    (n_shards,) = keys.agg(F.max("shard") + 1).first()
    if n_shards is None:
        # An empty partitioned table would have no file to store its schema in.
        sharded.withColumn("slot", lit(0).cast("long")).write.parquet(path)
        return
    n_ranges = -(-get_shuffle_partitions(sharded.sparkSession) // n_shards)
    bounds = keys.approxQuantile(
        "doc_id", [n / n_ranges for n in range(n_ranges)], 0.1 / n_ranges
    )[1:]
    lower_bounds = F.filter(
        lit(bounds).cast("array<double>"), lambda bound: bound <= col("doc_id")
    )
    task = (col("shard") * n_ranges + size(lower_bounds)).cast("int").alias("task")
    window = "PARTITION BY shard ORDER BY task ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    first_slot = expr(f"coalesce(sum(count(*)) OVER ({window}), 0) AS first_slot")
    task_offsets = materialize(
        keys.select("shard", task).groupBy("shard", "task").agg(first_slot)
    )
    rows = join_lookup(rows.select("*", task), task_offsets.drop("shard"), ["task"])
    ordered = rows.repartitionById(n_shards * n_ranges, "task").sortWithinPartitions(
        "shard", "doc_id"
    )
    # The lower 33 bits of this id are the row number within the partition.
    slot = col("first_slot") + monotonically_increasing_id() % (1 << 33)
    data_columns = [
        col("row")[name].alias(name) for name in sharded.drop("shard", "slot").columns
    ]
    writer = ordered.select(*data_columns, slot.alias("slot"), "shard").write
    writer.parquet(path, partitionBy="shard", compression="zstd")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_shards``, including its ``shard`` and ``slot`` columns."""
    return spark.read.parquet(path)


def assign_bins(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign each demand to the bin whose residual gives the highest dot product."""
    residual = residual.copy()
    bins = np.empty(len(demands), np.int32)
    for position, demand in enumerate(demands):
        bins[position] = best_bin = (residual @ demand).argmax()
        residual[best_bin] -= demand
    return bins


def _assign_tiers(
    groups: DataFrame, capacity: np.ndarray, n_shards: int, lane_groups: int
) -> DataFrame:
    assignments = [groups.withColumn("shard", lit(0)).limit(0)]
    residual = np.ones((n_shards, len(LOAD_COLUMNS)))
    for tier, count in sorted(groups.groupBy("tier").count().collect()):
        n_lanes = -(-count // lane_groups)
        tier_groups = groups.filter(col("tier") == tier).repartition(n_lanes)
        assign_lane = partial(_assign_lane_shards, capacity, residual / n_lanes)
        assignments.append(
            materialize(tier_groups.mapInArrow(assign_lane, assignments[0].schema))
        )
        for shard, *load in (
            assignments[-1].groupBy("shard").sum(*LOAD_COLUMNS).collect()
        ):
            residual[shard] -= load / capacity
    return stack(assignments).select("group", "part", "shard")


def _assign_lane_shards(
    capacity: np.ndarray, residual: np.ndarray, batches: Batches
) -> Batches:
    if not (batches := list(batches)):
        return
    sort_keys = [("bytes", "descending"), ("group", "ascending"), ("part", "ascending")]
    groups = pa.Table.from_batches(batches).sort_by(sort_keys)
    demands = np.column_stack([groups[name] for name in LOAD_COLUMNS]) / capacity
    # Each lane breaks ties towards a different shard so that rounding errors do not accumulate.
    shard_order = np.roll(
        np.arange(len(residual), dtype=np.int32), -TaskContext.get().partitionId()
    )
    shard_ids = shard_order[
        assign_bins(demands * LOAD_WEIGHTS, residual[shard_order] * LOAD_WEIGHTS)
    ]
    yield from groups.append_column("shard", [shard_ids]).to_batches()
