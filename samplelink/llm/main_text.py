"""Extract the main text of web pages by classifying their DOM nodes with boosted trees."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, xxhash64

from samplelink.llm.attribute_tokens import iter_token_hashes
from samplelink.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    split_batches,
)
from samplelink.llm.boosting import BoostedTrees
from samplelink.llm.cluster import (
    map_partitions,
    materialize,
    make_text_udf,
    text_or_empty,
)
from samplelink.llm.dom import Node, parse_page
from samplelink.llm.dom_features import extract_node_features
from samplelink.llm.page_layouts import labelled_page

SLICE_BYTES = 1 << 19

# Tokens that appear on fewer pages would overfit to those pages' labels.
MIN_TOKEN_PAGES = 12


class MainTextModel(NamedTuple):
    """Log odds per hashed attribute token, and the trees that combine them with other features."""

    token_odds: dict[int, float]
    trees: BoostedTrees


def generate_training_pages(
    spark: SparkSession, count: int = 2_500, first_seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with labelled ``html`` for ``train_extractor``."""

    def generate_pages(batches: Batches):
        return (
            (labelled_page(seed),)
            for batch in batches
            for seed in batch["id"].to_pylist()
        )

    seeds = spark.range(first_seed, first_seed + count)
    return map_partitions(seeds, generate_pages, pa.schema({"html": pa.string()}))


def train_extractor(
    labelled_pages: DataFrame, max_nodes: int = 80_000, max_tokens: int = 100_000
) -> MainTextModel:
    """Train a main-text node classifier on ``html`` labelled with ``data-main`` attributes.

    The value 1 marks main text, and 0 marks boilerplate nested within it. Attribute tokens are
    counted over all pages on the cluster, and the ``max_tokens`` most frequent are kept. Features
    are also computed on the cluster, and the trees are fitted on a hash-based sample of at most
    ``max_nodes`` nodes.
    """
    pages = materialize(labelled_pages.select(text_or_empty("html")))
    token_labels = map_partitions(
        pages,
        _iter_token_labels,
        pa.schema({"token": pa.int64(), "is_main": pa.bool_()}),
    )
    token_stats = token_labels.groupBy("token").agg(
        expr(
            "ln((count_if(is_main) + 0.5) / (count_if(NOT is_main) + 0.5)) AS log_odds"
        ),
        expr("count(*) AS pages"),
    )
    frequent_tokens = token_stats.filter(f"pages >= {MIN_TOKEN_PAGES}").orderBy(
        desc("pages"), "token"
    )
    token_odds = dict(frequent_tokens.limit(max_tokens).drop("pages").collect())
    examples = pages.mapInArrow(
        partial(_build_training_examples, token_odds), "row binary, label boolean"
    )
    sample = examples.orderBy(xxhash64("row", "label")).limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("the labelled pages have no text to learn from")
    features = (
        to_bytes_and_offsets(sample["row"].combine_chunks())[0]
        .view(np.float32)
        .reshape(len(sample), -1)
    )
    return MainTextModel(
        token_odds, BoostedTrees.fit(features, sample["label"].to_numpy())
    )


def extract_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """Add a ``text`` column with the main text of the full ``html``, keeping all rows and columns.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document
    order with a single space. Null, empty and textless pages yield empty text, and malformed markup
    is parsed on a best-effort basis. Rows, including duplicates, are processed independently and
    without a shuffle. An existing ``text`` column is replaced, and empty input yields empty output.

    Elements hidden by an attribute or inline style are dropped. A subtree with even odds of being
    main text is excluded, and ties between children go to the first.
    """
    extract_udf = make_text_udf(
        pages.sparkSession, partial(_extract_texts, model), pa.string(), SLICE_BYTES
    )
    return pages.withColumn("text", extract_udf("html"))


def decode(nodes: list[Node], log_odds: list[float]) -> list[bool]:
    """Return the most likely node selection that is consistent between ancestors and descendants.

    A selected node must have a selected parent, and a selected element at least one selected child.
    A bottom-up pass computes the maximum gain of each subtree, and a top-down pass selects nodes.
    """
    gains = list(log_odds)
    best_child = [0] * len(nodes)
    for index in reversed(range(len(nodes))):
        if children := nodes[index].children:
            best_child[index] = max(children, key=gains.__getitem__)
            gains[index] += sum(gains[child] for child in children if gains[child] > 0)
            gains[index] += min(gains[best_child[index]], 0)
    selected = [gain > 0 for gain in gains]
    for index, node in enumerate(nodes[1:], 1):
        is_candidate = selected[index] or index == best_child[node.parent]
        selected[index] = is_candidate and selected[node.parent]
    return selected


def _extract_texts(model: MainTextModel, htmls: pa.Array) -> pa.Array:
    pages = [parse_page(html) for html in htmls.to_pylist()]
    log_odds = []
    if any(pages):
        log_odds = model.trees.log_odds(
            extract_node_features(pages, model.token_odds)
        ).tolist()
    texts = []
    for nodes, offset in zip(pages, lengths_to_offsets(list(map(len, pages))).tolist()):
        selected = decode(nodes, log_odds[offset : offset + len(nodes)])
        texts.append(
            " ".join(
                node.text for node, keep in zip(nodes, selected) if keep and node.text
            )
        )
    return pa.array(texts, pa.string())


def _iter_token_labels(batches: Batches) -> Iterator[tuple]:
    """Yield the distinct ``(token, is_main)`` pairs of each page.

    Main-text nodes that also contain boilerplate are skipped, since such wrappers are often named
    after the boilerplate.
    """
    for html in (html for batch in batches for html in batch["html"].to_pylist()):
        labelled_names, boilerplate_ancestors = set(), set()
        for index, node in reversed(list(enumerate(parse_page(html)))):
            if not node.is_main or index in boilerplate_ancestors:
                boilerplate_ancestors.add(node.parent)
            if not node.is_main or index not in boilerplate_ancestors:
                labelled_names.add((node.names, node.is_main))
        yield from {
            (token, is_main)
            for names, is_main in labelled_names
            for token in iter_token_hashes(names)
        }


def _build_training_examples(token_odds: dict[int, float], batches: Batches) -> Batches:
    for batch in split_batches(batches, "html", SLICE_BYTES):
        pages = [parse_page(html) for html in batch["html"].to_pylist()]
        if any(pages):
            features = extract_node_features(pages, token_odds)
            packed_features = to_binary_array(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            )
            labels = [node.is_main for nodes in pages for node in nodes]
            yield pa.record_batch({"row": packed_features, "label": labels})
