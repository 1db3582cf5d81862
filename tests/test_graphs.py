"""Test connected components and chain resolution against pure Python reference implementations."""

import random

import pytest

from samplelink.operators import graphs
from samplelink.operators.graphs import connected_components, resolve_chains
from tests.comparing import assert_same_rows
from tests.tables import make_df


def reference_connected_components(edges):
    components = []
    for member, label in set(edges):
        endpoints = {member, label} - {None}
        overlapping = [component for component in components if component & endpoints]
        components = [
            component for component in components if not component & endpoints
        ] + [endpoints.union(*overlapping)]
    for member, label in set(edges):
        component = next(component for component in components if member in component)
        members = [node for node in component if isinstance(node, int)]
        yield member, label, min(members), len(members), len(component) - len(members)


def test_connected_components_match_reference_across_topologies(spark):
    rng = random.Random(5)
    chain_edges = [(n + offset, f"chain{n}") for n in range(400) for offset in (0, 1)]
    star_edges = [(1000 + n, "hub") for n in range(300)]
    random_edges = [
        (-rng.randrange(1, 200), f"t{rng.randrange(200)}") for _ in range(220)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *random_edges,
        (5000, None),
        (5001, None),
        (1000, None),
    ]
    actual_df = connected_components(
        make_df(spark, "member bigint, label string", edges), "member", "label"
    )
    assert_same_rows(actual_df, reference_connected_components(edges))


def test_connected_components_scale_to_long_chain(spark):
    edges_df = spark.range(400_000).selectExpr(
        "(id + 1) DIV 2 AS member", "id DIV 2 AS label"
    )
    totals_df = (
        connected_components(edges_df, "member", "label")
        .drop("member", "label")
        .distinct()
    )
    assert_same_rows(totals_df, [(0, 200_001, 200_000)])


def test_resolve_chains_finds_terminal_nodes(spark):
    successors = {n: n + 1 for n in range(70)} | {100: 35, 101: 35, 200: 201}

    def find_terminal_node(node):
        hops = 0
        while node in successors:
            node, hops = successors[node], hops + 1
        return node, hops

    resolved_df = resolve_chains(
        make_df(spark, "node int, next int", successors.items())
    )
    assert_same_rows(
        resolved_df,
        [(node, successors[node], *find_terminal_node(node)) for node in successors],
    )


def test_resolve_chains_raises_on_cycle(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_DOUBLINGS", 3)
    with pytest.raises(ValueError, match="cycle"):
        resolve_chains(make_df(spark, "node int, next int", [(1, 2), (2, 1)]))
