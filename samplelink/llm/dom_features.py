"""Per-node feature extraction for the main-content model."""

from array import array
from collections import Counter
from collections.abc import Mapping
from functools import cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np

from samplelink.llm.attribute_tokens import AttributeLogOdds, name_odds
from samplelink.llm.dom import TAG_TO_KIND, EMPTY_IDENTIFIERS, Node

FIRST_CONTAINER_KIND = TAG_TO_KIND["div"]
BOILERPLATE_KIND = TAG_TO_KIND["aside"]
LANDMARK_KINDS = (TAG_TO_KIND["article"], TAG_TO_KIND["main"])
PROSE_START_KINDS = [TAG_TO_KIND[tag] for tag in ("h1", "h2", "p", "li")]

# Subtrees whose identifiers score below this threshold are skipped when locating the main container.
BOILERPLATE_LOG_ODDS = -2.5


class _AncestorContext(NamedTuple):
    """Features accumulated along the path from the root to a node, including the node itself.

    ``container`` is the nearest container and ``named`` the nearest landmark or node with identifiers.
    ``worst`` is the minimum identifier log odds on the path. ``records`` is the size of the largest
    group of similar multi-run siblings on the path, which is typical of comments and teasers.
    """

    depth: int = 0
    aside_depth: int = -1
    landmark_depth: int = -1
    container: int = 0
    named: int = 0
    worst: float = 0.0
    records: int = 0
    in_furniture: bool = False
    in_form: bool = False
    in_header: bool = False

    @property
    def is_aside(self) -> bool:
        """Whether the node is inside boilerplate, such as a menu or advert, with no closer landmark."""
        return self.aside_depth >= max(self.landmark_depth, 0)


class _SiblingStats(NamedTuple):
    """A node's sibling counts, mean sibling length, number of similar siblings and adjacent kinds."""

    before: int = 0
    after: int = 0
    mean_chars: float = 0.0
    twins: int = 1
    paragraphs_before: int = 0
    paragraphs_after: int = 0
    previous_kind: int = -1
    next_kind: int = -1


def extract_node_features(
    pages: list[list[Node]], token_log_odds: Mapping[int, float]
) -> np.ndarray:
    """Return a matrix of subtree, ancestor, sibling and attribute features, with one row per node."""
    get_log_odds = cache(partial(name_odds, log_odds=token_log_odds))
    values = array("f")
    for nodes in filter(None, pages):
        rows = _extract_page_features(
            nodes, [get_log_odds(node.names) for node in nodes]
        )
        values.fromlist(list(chain.from_iterable(rows)))
    return np.frombuffer(values, np.float32).reshape(sum(map(len, pages)), -1)


def _get_first_child_kind(nodes: list[Node], node: Node) -> int:
    return nodes[node.children[0]].kind if node.children else -1


def _places(
    nodes: list[Node],
    log_odds: list[AttributeLogOdds],
    sibling_stats: list[_SiblingStats],
) -> list[_AncestorContext]:
    contexts = [_AncestorContext()]
    for index, node in enumerate(nodes[1:], 1):
        inherited = contexts[node.parent]
        node_odds = log_odds[index]
        depth = inherited.depth + 1
        # A container with the title and much of the text is not a sidebar, regardless of its class.
        is_wrapper = (
            node.titles
            and node.kind != BOILERPLATE_KIND
            and 6 * node.chars > nodes[0].chars
        )
        class_odds = node_odds.worst_class + max(node_odds.best_class, 0)
        min_odds = 0.0 if is_wrapper else min(class_odds, node_odds.id, node_odds.role)
        is_record = (
            node.runs > 1
            and node.kind >= TAG_TO_KIND["li"]
            and node.kind != TAG_TO_KIND["tr"]
        )
        is_record = (
            is_record and _get_first_child_kind(nodes, node) not in PROSE_START_KINDS
        )
        contexts.append(
            _AncestorContext(
                depth,
                (
                    depth
                    if min_odds < BOILERPLATE_LOG_ODDS or node.kind == BOILERPLATE_KIND
                    else inherited.aside_depth
                ),
                (
                    depth
                    if node.kind in LANDMARK_KINDS and not inherited.is_aside
                    else inherited.landmark_depth
                ),
                (
                    index
                    if node.kind >= FIRST_CONTAINER_KIND or node.runs > 1
                    else inherited.container
                ),
                (
                    index
                    if node.names != EMPTY_IDENTIFIERS or node.kind in LANDMARK_KINDS
                    else inherited.named
                ),
                min(inherited.worst, min_odds),
                max(
                    inherited.records,
                    sibling_stats[index].twins * (is_record and not node.titles),
                ),
                inherited.in_furniture or node.kind == BOILERPLATE_KIND,
                inherited.in_form
                or node.kind == TAG_TO_KIND["form"]
                and 2 * node.runs < nodes[0].runs,
                inherited.in_header or node.kind == TAG_TO_KIND["header"],
            )
        )
    return contexts


def _extract_page_features(
    nodes: list[Node], log_odds: list[AttributeLogOdds]
) -> list[tuple]:
    sibling_stats = _compute_sibling_stats(nodes)
    contexts = _places(nodes, log_odds, sibling_stats)
    # Prose is non-link text outside boilerplate. The main container directly holds the most prose.
    subtree_prose = [0] * len(nodes)
    direct_prose = [0] * len(nodes)
    for index in range(len(nodes) - 1, 0, -1):
        node, context = nodes[index], contexts[index]
        if node.text and not context.is_aside:
            subtree_prose[index] = node.chars - node.link_chars
            direct_prose[context.container] += subtree_prose[index] / max(
                context.records, 1
            )
        subtree_prose[node.parent] += subtree_prose[index]
    main_index = max(range(len(nodes)), key=direct_prose.__getitem__)
    title_indices = [
        i
        for i, node in enumerate(nodes)
        if node.kind == TAG_TO_KIND["h1"] and subtree_prose[i]
    ]
    main_distances = _compute_tree_distances(nodes, main_index)
    title_distances = (
        _compute_tree_distances(nodes, nodes[title_indices[-1]].parent)
        if title_indices
        else [(-1, -1)] * len(nodes)
    )
    landmark_prose = sum(
        chars
        for chars, context in zip(direct_prose, contexts)
        if context.landmark_depth >= 0
    )
    max_landmark_depth = max(
        context.landmark_depth for context in contexts if not context.is_aside
    )
    total_prose = max(subtree_prose[0], 1)

    @cache
    def get_ancestor_features(index: int) -> tuple:
        node = nodes[index]
        return (
            node.kind,
            _get_first_child_kind(nodes, node),
            node.runs,
            node.titles,
            node.controls,
            node.link_chars / node.chars,
            node.paragraph_chars / node.chars,
            subtree_prose[index] / total_prose,
            direct_prose[index] / total_prose,
            sibling_stats[index].twins,
            sum(log_odds[index][1:]),
        )

    rows = []
    for index, (node, context) in enumerate(zip(nodes, contexts)):
        parent = nodes[max(node.parent, 0)]
        # A text run that is an only child uses its parent's sibling and distance features.
        effective_index = (
            node.parent if node.text and len(parent.children) == 1 else index
        )
        identifier_index = index if node.names != EMPTY_IDENTIFIERS else effective_index
        rows.append(
            (
                *log_odds[identifier_index],
                nodes[identifier_index].names != EMPTY_IDENTIFIERS,
                context.is_aside,
                context.depth,
                context.worst,
                context.records,
                context.in_furniture,
                context.in_form,
                context.in_header,
                node.kind,
                nodes[effective_index].kind,
                parent.kind,
                node.chars,
                node.runs,
                node.titles,
                node.link_chars / node.chars,
                node.stops / node.chars,
                node.chars / (node.tags + 1),
                node.chars / parent.chars,
                subtree_prose[index] / total_prose,
                *get_ancestor_features(context.container),
                *get_ancestor_features(context.named),
                context.landmark_depth >= 0,
                max_landmark_depth - context.landmark_depth,
                landmark_prose / total_prose,
                index / len(nodes),
                index > main_index,
                index >= title_indices[-1] if title_indices else -1,
                *main_distances[effective_index],
                *title_distances[effective_index],
                *sibling_stats[effective_index],
            )
        )
    return rows


def _compute_tree_distances(nodes: list[Node], origin: int) -> list[tuple[int, int]]:
    """Return ``(steps up, steps down)`` for the path from ``origin`` to each node."""
    ancestor_distances = {}
    while origin >= 0:
        ancestor_distances[origin], origin = (
            len(ancestor_distances),
            nodes[origin].parent,
        )
    distances = []
    for index, node in enumerate(nodes):
        if index in ancestor_distances:
            distances.append((ancestor_distances[index], 0))
        else:
            distances.append((distances[node.parent][0], distances[node.parent][1] + 1))
    return distances


def _compute_sibling_stats(nodes: list[Node]) -> list[_SiblingStats]:
    stats = [_SiblingStats()] * len(nodes)
    for parent in nodes:
        if len(parent.children) > 1:
            siblings = [nodes[child] for child in parent.children]
            signature_counts = Counter(
                (node.kind, node.names.classes.partition(" ")[0]) for node in siblings
            )
            kinds = [-1, *(node.kind for node in siblings), -1]
            paragraphs_seen = 0
            total_paragraphs = kinds.count(TAG_TO_KIND["p"])
            for rank, (child, node) in enumerate(zip(parent.children, siblings)):
                paragraphs_seen += node.kind == TAG_TO_KIND["p"]
                stats[child] = _SiblingStats(
                    rank,
                    len(siblings) - rank - 1,
                    (parent.chars - node.chars) / (len(siblings) - 1),
                    signature_counts[node.kind, node.names.classes.partition(" ")[0]],
                    paragraphs_seen,
                    total_paragraphs - paragraphs_seen,
                    kinds[rank],
                    kinds[rank + 2],
                )
    return stats
