"""Executor-side functions of the Jaccard join, applied to batches of texts or tiles of documents."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from xxhash import xxh3_128_digest

from samplelink.llm.batches import Batches, split_batches
from samplelink.llm.rtree import CountVectorRTree, build_count_vector, is_similar
from samplelink.llm.shingles import build_overlap_bitmaps, shingle_sets

COUNTER_BITS = 22

POINT_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "vector": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "min_shared": pa.int64(),
        "last_early": pa.int64(),
    }
)
SURVIVOR_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "slot": pa.int64(),
        "node": pa.int64(),
        "root": pa.int64(),
        "partners": pa.binary(),
    }
)
EDGE_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard join.

    Two texts match if their ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. The other settings affect only performance. ``groups`` is the count
    vector dimension. ``tile_weight`` is the target weight of one side of a tile, where a document's
    weight is roughly its word count plus 1,000.
    """

    shingle_words: int = 5
    min_percent: int = 80
    groups: int = 512
    tile_weight: int = 500_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )


def count_repeats(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Count shingles repeated across documents in the same batch, in a fixed number of hash counters."""
    repeats = np.zeros(1 << COUNTER_BITS, np.int32)
    for batch in split_batches(batches, "text"):
        hashes = np.sort(
            np.concatenate(shingle_sets(batch["text"], similarity.shingle_words))
        )
        np.add.at(
            repeats,
            _get_counter_index(hashes[1:][hashes[1:] == hashes[:-1]]),
            np.int32(1),
        )
    counter_indices = np.flatnonzero(repeats).astype(np.int32)
    yield pa.record_batch(
        {"counter": counter_indices, "repeats": repeats[counter_indices]}
    )


def _get_counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & ((1 << COUNTER_BITS) - 1)


def to_points(
    similarity: SimilarityConfig, commonness: Broadcast, texts: pa.Array
) -> pa.Array:
    """Compute a ``POINT_TYPE`` struct for each text, including its prefix for prefix filtering.

    A set shares at least ``min_overlap`` shingles with any similar set. Under a global rarest-first
    ordering, the first ``min_shared`` common shingles of a similar pair therefore fall within both
    prefixes. The smaller set has a tighter overlap bound, so the first common shingle comes no later
    than its ``last_early`` shingle.
    """
    percent, points = similarity.min_percent, []
    for hashes in shingle_sets(texts, similarity.shingle_words):
        size = len(hashes)
        min_overlap = -(-percent * size // 100)
        min_overlap_if_smaller = -(-2 * percent * size // (100 + percent))
        min_shared = min(min_overlap, 2 + min_overlap // 24)
        frequency_levels = commonness.value[_get_counter_index(hashes)].astype(np.int64)
        sorted_keys = np.sort(
            frequency_levels << 57 | (hashes >> np.uint64(7)).view(np.int64)
        )
        points.append(
            (
                size,
                xxh3_128_digest(hashes),
                build_count_vector(hashes, similarity.groups).tobytes(),
                sorted_keys[: size - min_overlap + min_shared],
                min_shared,
                sorted_keys[size - min_overlap_if_smaller] if size else None,
            )
        )
    return pa.array(points, POINT_TYPE)


def to_sets(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return the shingle hashes of each text, serialized as bytes."""
    return pa.array(
        [hashes.tobytes() for hashes in shingle_sets(texts, similarity.shingle_words)]
    )


def search_tile(
    similarity: SimilarityConfig, tally: Accumulator | None, tile: pa.RecordBatch
) -> Iterator[tuple]:
    """Build an R-tree on a tile's index side and probe it with the query side, or self-join if none.

    Yields one ``SURVIVOR_SCHEMA`` row per document in a candidate pair whose roots differ.
    ``partners`` is a bitmap over the tile's earlier slots, which avoids emitting a row per pair.
    """
    groups = similarity.groups
    tile = tile.filter(np.diff(tile["node"].to_numpy(), prepend=-1) != 0)
    vectors = tile["vector"].to_pylist()
    points = np.stack(
        [np.frombuffer(vector, f"u{len(vector) // groups}") for vector in vectors]
    )
    nodes = tile["node"].to_numpy()
    roots = tile["root"].to_numpy()
    num_indexed = tile["is_query"].false_count or len(tile)
    query_start = num_indexed % len(tile)
    candidate_mask = np.zeros((len(tile), num_indexed), bool)
    tree = CountVectorRTree(points[:num_indexed])
    candidate_mask[query_start:] = tree.search(
        points[query_start:], similarity.min_percent
    )
    candidate_mask = np.tril(
        candidate_mask & (roots[:, None] != roots[:num_indexed]), -1
    )
    if tally is not None:
        num_pairs = (len(tile) - query_start) * num_indexed
        tile_metrics = Counter(
            trees=1,
            indexed=num_indexed,
            routed=num_pairs,
            verified=int(candidate_mask.sum()),
        )
        tally.add(tile_metrics + tree.ruled_out)
    has_candidate = candidate_mask.any(axis=1)
    has_candidate[:num_indexed] |= candidate_mask.any(axis=0)
    tile_id = tile["tile"][0].as_py()
    for slot in np.flatnonzero(has_candidate):
        yield tile_id, slot, nodes[slot], roots[slot], np.packbits(
            candidate_mask[slot]
        ).tobytes()


def verify_tile(
    similarity: SimilarityConfig, spanning: bool, tile: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield the candidate pairs that meet the threshold, or just a spanning forest if ``spanning``."""
    hash_sets = [
        np.frombuffer(hash_bytes, np.uint64)
        for hash_bytes in tile["shingles"].to_pylist()
    ]
    bitmaps = build_overlap_bitmaps(hash_sets)
    sizes = np.array(list(map(len, hash_sets)))
    slots = tile["slot"].to_numpy()
    nodes = tile["node"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    for row, partner_bitmap in enumerate(tile["partners"].to_pylist()):
        candidates = np.searchsorted(
            slots, np.flatnonzero(np.unpackbits(np.frombuffer(partner_bitmap, "u1")))
        )
        candidates = candidates[roots[candidates] != roots[row]]
        overlaps = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            is_similar(overlaps, sizes[candidates] + sizes[row], similarity.min_percent)
        ]
        if spanning and len(candidates):
            matched_roots, first_indices = np.unique(
                roots[candidates], return_index=True
            )
            candidates = candidates[first_indices]
            roots[np.isin(roots, matched_roots)] = roots[row]
        yield from ((nodes[row], nodes[candidate]) for candidate in candidates)
