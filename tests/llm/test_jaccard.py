"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from samplelink.llm import jaccard
from samplelink.llm.components import find_connected_components
from samplelink.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from samplelink.llm.queries import jaccard_components
from samplelink.llm.rtree import (
    POINTS_PER_LEAF,
    CountVectorRTree,
    build_count_vector,
    is_similar,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df, prose
from tests.tables import make_df, read_rows


def get_shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(sets, min_percent):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 100 * min(len(sets[a]), len(sets[b]))
        >= min_percent * max(len(sets[a]), len(sets[b]))
        > 0
        and (100 + min_percent) * len(sets[a] & sets[b])
        >= min_percent * (len(sets[a]) + len(sets[b]))
    ]


def groups_of(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if b not in components[a]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    return components


def brute_force_clusters(rows, config):
    shingle_sets = [get_shingles(text, config.shingle_words) for _, text in rows]
    components = groups_of(len(rows), all_links(shingle_sets, config.min_percent))
    min_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            min_ids,
            map(len, components),
        )
    )


def make_near_duplicate_texts(seed, count=6, members=40):
    """Generate clusters of randomly edited texts, with many pairs near the similarity threshold."""
    rng, texts = Random(seed), []
    for cluster_id in range(count):
        versions = [
            prose(100 * seed + cluster_id, rng.choice([8, 30, 90, 200])).split()
        ]
        for _ in range(members):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 1)] = [f"edit{rng.randrange(5)}"]
            versions.append(words)
        texts += [
            " ".join(words) + " shared footer of all the pages" for words in versions
        ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_rtree_returns_exactly_the_candidates_within_overlap_bound():
    rng = np.random.default_rng(1)
    bases = [
        rng.integers(0, 2**63, size, np.uint64) for size in rng.integers(5, 900, 30)
    ]
    sets = [base[rng.random(len(base)) < 0.93] for base in bases for _ in range(10)]
    points = np.stack([build_count_vector(hashes, 64) for hashes in sets])
    sizes = points.sum(axis=1)
    overlap_bounds = np.minimum(points[:, None], points).sum(axis=2)
    is_candidate = CountVectorRTree(points).search(points, 85)
    assert np.array_equal(
        is_candidate, is_similar(overlap_bounds, sizes[:, None] + sizes, 85)
    )
    assert all(is_candidate[pair] for pair in all_links(list(map(set, sets)), 85))
    assert is_candidate.mean() < 0.05


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 85),
        SimilarityConfig(5, 80, tile_weight=6_000),
        SimilarityConfig(1, 50, 4, 20_000),
    ],
    ids=["whole cells", "small tiles", "loose"],
)
def test_components_match_brute_force(spark, similarity):
    rows = make_near_duplicate_texts(similarity.shingle_words) + EDGE_CASE_DOCS
    result_df = find_near_duplicates(make_documents_df(spark, rows), similarity)
    assert_same_rows(result_df, brute_force_clusters(rows, similarity))


def test_similarity_threshold_is_inclusive(spark):
    words = prose(1, 23).split()
    rows = [(3, " ".join(words)), (2, " ".join(words[:20]).upper().replace("É", "é"))]
    rows += [
        (1, " ".join(words[4:])),
        (4, "a b"),
        (5, "A\tB "),
        (6, "a b c"),
        (7, "É"),
        (8, "é"),
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(4, 85)
    ).drop("component_size")
    expected = [(1, 16, 1), (2, 17, 2), (3, 20, 2), (4, 1, 4), (5, 1, 4), (6, 1, 6)]
    assert_same_rows(result_df, [*expected, (7, 1, 7), (8, 1, 8)])


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(make_near_duplicate_texts(7, count=3))
    sets = [frozenset(get_shingles(text, 5)) for _, text in rows]
    first_ids = {
        shingles: doc_id for shingles, (doc_id, _) in reversed(list(zip(sets, rows)))
    }
    ids = list(first_ids.values())
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, rows), SimilarityConfig(tile_weight=10_000)
    )
    assert_same_rows(
        pairs_df, [sorted((ids[a], ids[b])) for a, b in all_links(list(first_ids), 80)]
    )
    assert_same_rows(
        members_df,
        [(doc_id, first_ids[shingles]) for shingles, (doc_id, _) in zip(sets, rows)],
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the row count of every tile that the similarity join searches."""
    row_counts = []
    original_links = jaccard._SimilarityJoin.links

    def spy_links(join, tiles, spanning):
        row_counts.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        return original_links(join, tiles, spanning)

    monkeypatch.setattr(jaccard._SimilarityJoin, "links", spy_links)
    return row_counts


def test_template_variants_are_clustered_at_linear_cost(spark, tile_rows):
    rng = Random(1)
    template = list(enumerate(prose(1, 400).split()))
    rows = [
        (n, " ".join(rng.choice("xy") if i % 16 == 8 else word for i, word in template))
        for n in range(4_000)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(4, 85)
    )
    assert_same_rows(result_df.groupBy("component_id").count(), [(0, len(rows))])
    assert sum(tile_rows) < 3 * len(rows)


def test_large_duplicate_groups_are_clustered_at_linear_cost(spark, tile_rows):
    near_text, exact_text, boilerplate = (prose(seed, 80) for seed in range(3))
    rows = [(n, f"{near_text} copy{n}" if n % 2 else exact_text) for n in range(12_000)]
    # These documents also share most of their text, but stay below the similarity threshold.
    boilerplate_rows = [
        (n, f"{boilerplate} {prose(n, 14)}") for n in range(12_000, 15_000)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows + boilerplate_rows),
        SimilarityConfig(tile_weight=100_000),
    )
    expected = [(0, 6_000), (1, 6_000), *((n, 1) for n, _ in boilerplate_rows)]
    assert_same_rows(result_df.groupBy("component_id").count(), expected)
    assert max(tile_rows) < 200 and sum(tile_rows) < 7_000 + 1.2 * len(boilerplate_rows)


def test_deduplication_keeps_one_full_row_per_component(spark, no_broadcasts):
    duplicates = [
        (50, prose(6, 40) + " more"),
        (None, prose(7, 30)),
        (1, None),
        (0, prose(8, 30)),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, EDGE_CASE_DOCS + duplicates)
    )
    expected = [
        row for row in dict.fromkeys(EDGE_CASE_DOCS) if row != (7, prose(8, 30))
    ] + duplicates[2:]
    assert_same_rows(deduplicated_df, make_documents_df(spark, expected))


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, study_source):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(study_source, "documents")
    ]
    assert_same_rows(
        jaccard_components(spark, study_source),
        brute_force_clusters(rows, SimilarityConfig(4, 85)),
    )


def test_rtree_inner_nodes_prune_most_candidate_pairs(spark, tmp_path):
    rows = make_near_duplicate_texts(3, count=120, members=4)
    accumulator = jaccard.create_search_accumulator(spark)
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jaccard_components(spark, str(tmp_path), accumulator)
    assert_same_rows(result_df, brute_force_clusters(rows, SimilarityConfig(4, 85)))
    metrics = accumulator.value
    assert metrics["indexed"] > 4 * POINTS_PER_LEAF * metrics["trees"]
    assert metrics["inner_boxes"] > metrics["routed"] / 2 > 50 * metrics["verified"] > 0


@pytest.mark.parametrize("max_task_links", [20, 10_000])
def test_connected_components_of_chain_and_star_graphs(spark, max_task_links):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((300, n) for n in range(300, 400)),
        (401, 400),
        (400, 401),
    ]
    roots = dict(
        find_connected_components(
            make_df(spark, "node long, other long", edges), max_task_links
        ).collect()
    )
    for node, component in enumerate(groups_of(402, edges)):
        assert {other for other in roots if roots[other] == roots[node]} == component
