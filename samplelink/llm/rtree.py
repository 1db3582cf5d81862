"""An R-tree over count vectors that prunes candidate pairs without comparing the sets themselves.

Based on Zhang, Li, Wang, Zhang, Xing and Yuan, "An efficient framework for exact set similarity
search using tree structure indexes", 2017. A set's elements are hashed into buckets, and the bucket
counts form a point. The overlap of two sets is at most the sum of the element-wise minima of their
points, and the upper corner of a bounding box gives an upper bound for every point inside it.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np

POINTS_PER_LEAF = 16
FAN_OUT = 4


def build_count_vector(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Count the ``hashes`` in each bucket, using the smallest unsigned dtype that fits."""
    counts = np.bincount(
        (hashes % np.uint64(num_buckets)).view(np.int64), minlength=num_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max()))


def is_similar(
    overlap: np.ndarray, size_sums: np.ndarray, min_percent: int
) -> np.ndarray:
    """Check whether set pairs meet the Jaccard threshold, given their overlap and summed sizes."""
    return 100 * overlap >= min_percent * (size_sums - overlap)


@dataclass(frozen=True)
class _Box:
    members: np.ndarray
    upper: np.ndarray
    smallest: int
    largest: int
    children: list["_Box"]


class CountVectorRTree:
    """An R-tree bulk-loaded top-down by splitting each box along its widest dimension.

    Set size counts as one of the dimensions. ``ruled_out`` counts the (query, point) pairs pruned
    across all searches, keyed by where they were pruned: an inner box, a leaf box or the point.
    """

    def __init__(self, points: np.ndarray):
        self.points, self.ruled_out = points, Counter()
        self.sizes = points.sum(axis=1, dtype=np.int64)
        self.root = self._load(np.arange(len(points)))

    def _load(self, members: np.ndarray) -> _Box:
        points = self.points[members]
        sizes = self.sizes[members]
        children = []
        if len(members) > POINTS_PER_LEAF:
            coords = np.column_stack([sizes, points])
            order = np.argsort(
                coords[:, np.ptp(coords, axis=0).argmax()], kind="stable"
            )
            num_children = min(FAN_OUT, -(-len(members) // POINTS_PER_LEAF))
            children = [
                self._load(part)
                for part in np.array_split(members[order], num_children)
            ]
        return _Box(members, points.max(axis=0), sizes.min(), sizes.max(), children)

    def search(self, queries: np.ndarray, min_percent: int) -> np.ndarray:
        """Return a query-by-point mask of candidate similar pairs, with no false negatives."""
        sizes = queries.sum(axis=1, dtype=np.int64)
        is_candidate = np.zeros((len(queries), len(self.points)), bool)
        stack = [(self.root, np.arange(len(queries)))]
        while stack:
            box, query_ids = stack.pop()
            max_overlap = np.minimum(queries[query_ids], box.upper).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = np.minimum(max_overlap, box.largest)
            best_size_sums = sizes[query_ids] + np.maximum(max_overlap, box.smallest)
            query_ids = query_ids[is_similar(max_overlap, best_size_sums, min_percent)]
            num_pruned = (len(max_overlap) - len(query_ids)) * len(box.members)
            self.ruled_out[
                "inner_boxes" if box.children else "leaf_boxes"
            ] += num_pruned
            if len(query_ids) and box.children:
                stack.extend((child, query_ids) for child in box.children)
            elif len(query_ids):
                minima = np.minimum(queries[query_ids, None], self.points[box.members])
                overlap_bounds = minima.sum(axis=2, dtype=np.uint32).astype(np.int64)
                size_sums = sizes[query_ids, None] + self.sizes[box.members]
                passes = is_similar(overlap_bounds, size_sums, min_percent)
                is_candidate[query_ids[:, None], box.members] = passes
                self.ruled_out["points"] += passes.size - int(passes.sum())
        return is_candidate
