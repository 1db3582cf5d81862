"""Find candidates for a group's top ``k`` overrepresented terms without knowing the totals.

A term dominates another if its count in the group is at least as high, its count in the whole
language is at most as high, and it sorts earlier in UTF-8 order. It then ranks higher under any
score that increases with the first count and decreases with the second, even if rounding causes a
tie. A term with ``k`` dominators can therefore never be in the top ``k``. The remaining terms form
the ``k``-skyband (Papadias, Tao, Fu and Seeger, 2005). The skyband of the union of per-partition
skybands equals the global skyband.
"""

from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from samplelink.llm.batches import Batches, group_batches_by_key
from samplelink.llm.cluster import prepare_executors, get_shuffle_partitions

MERGE_FAN_IN = 16
BLOCK_TERMS = 256


def merge_skybands(terms: DataFrame, k: int, most_lanes: int) -> DataFrame:
    """Filter ``terms`` to the ``k``-skyband of each ``lang`` and ``source``.

    Rows must have ``term``, ``count``, ``lang_count`` and a ``lane`` below ``most_lanes``. Each
    lane is reduced independently, and the results are merged ``MERGE_FAN_IN`` at a time.
    """
    prepare_executors(terms.sparkSession)
    while True:
        keyed = terms.withColumn("key", xxhash64("lang", "source", "lane"))
        keyed = keyed.repartition(get_shuffle_partitions(terms.sparkSession), "key")
        terms = keyed.sortWithinPartitions("key").mapInArrow(
            partial(_reduce_skybands, k), keyed.schema
        )
        if most_lanes <= 1:
            return terms.drop("key", "lane")
        terms = terms.withColumn("lane", expr(f"lane div {MERGE_FAN_IN}"))
        most_lanes = -(-most_lanes // MERGE_FAN_IN)


def compute_skyband(
    counts: np.ndarray, lang_counts: np.ndarray, term_ranks: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of points with fewer than ``k`` dominators. ``term_ranks`` must be unique.

    Points are sorted so that dominators come first. Any point with ``k`` dominators also has ``k``
    within the skyband, so each block is compared only with itself and the skyband found so far.
    """
    order = np.lexsort((term_ranks, lang_counts, -counts))
    # Dense ranks in a narrow dtype compare several times faster than the raw counts.
    rank_dtype = np.min_scalar_type(len(order))
    lang_counts, term_ranks = (
        np.unique_inverse(x)[1].astype(rank_dtype) for x in (lang_counts, term_ranks)
    )
    skyband = order[:0]
    for start in range(0, len(order), BLOCK_TERMS):
        block = order[start : start + BLOCK_TERMS]
        candidates = np.r_[
            skyband[lang_counts[skyband] <= lang_counts[block].max()], block
        ]
        dominates = (lang_counts[candidates] <= lang_counts[block, None]) & (
            term_ranks[candidates] < term_ranks[block, None]
        )
        dominates[:, -len(block) :] &= np.tri(len(block), dtype=bool)
        n_dominators = np.bitwise_count(np.packbits(dominates, axis=1)).sum(axis=1)
        skyband = np.r_[skyband, block[n_dominators < k]]
    return skyband


def _reduce_skybands(k: int, batches: Batches) -> Batches:
    for lane in group_batches_by_key(batches, "key"):
        term_ranks = pc.rank(lane["term"]).to_numpy()
        counts = lane["count"].to_numpy()
        lang_counts = lane["lang_count"].to_numpy()
        yield lane.take(compute_skyband(counts, lang_counts, term_ranks, k))
