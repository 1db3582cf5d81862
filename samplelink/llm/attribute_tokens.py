"""Features from the tokens in an element's classes, id and role, learned from labelled pages.

Tokens are hashed in a separate namespace per attribute type. There are far too many for trees to
split on individually, so each hash is target-encoded as the log odds that its elements contain main
text. An out-of-vocabulary token falls back to its longest prefix or suffix seen in training, which
generalizes to compounds, inflections and related languages. Otherwise it contributes zero.
"""

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

from samplelink.llm.dom import ElementIdentifiers

PREFIX_LENGTHS = (8, 7, 6, 5, 4)
SUFFIX_LENGTHS = (8, 7, 6)

_TOKEN_PATTERN = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+")


class AttributeLogOdds(NamedTuple):
    """The log odds of an element's lowest- and highest-scoring class, and of its id and role."""

    worst_class: float = 0.0
    best_class: float = 0.0
    id: float = 0.0
    role: float = 0.0


def iter_token_hashes(names: ElementIdentifiers) -> Iterator[int]:
    """Yield all token, prefix and suffix hashes for the element identifiers in ``names``."""
    for space, value in zip(names._fields, names):
        for hashes in _hash_tokens(space, value):
            yield from hashes


def name_odds(
    names: ElementIdentifiers, log_odds: Mapping[int, float]
) -> AttributeLogOdds:
    """Sum the log odds of each name's tokens, so ``has-sidebar`` is not mistaken for a sidebar."""

    def sum_log_odds(space: str, value: str) -> float:
        token_odds = (
            filter(None, map(log_odds.get, hashes))
            for hashes in _hash_tokens(space, value)
        )
        return sum(next(candidates, 0.0) for candidates in token_odds)

    class_odds = [sum_log_odds("classes", name) for name in names.classes.split()] or [
        0.0
    ]
    id_odds = sum_log_odds("id", names.id) + sum_log_odds("anchor", names.anchor)
    return AttributeLogOdds(
        min(class_odds), max(class_odds), id_odds, sum_log_odds("role", names.role)
    )


@lru_cache(maxsize=1 << 14)
def _hash_tokens(space: str, value: str) -> list[list[int]]:
    """Return the hashes of each token, ordered from most to least specific."""

    def get_variants(token: str) -> list[str]:
        prefixes = [f"{token[:size]}-" for size in PREFIX_LENGTHS if size <= len(token)]
        suffixes = [
            f"-{token[-size:]}" for size in SUFFIX_LENGTHS if size <= len(token)
        ]
        return [token, *prefixes, *suffixes]

    tokens = map(str.lower, _TOKEN_PATTERN.findall(value))
    return [
        [crc32(f"{space} {variant}".encode()) for variant in get_variants(token)]
        for token in tokens
    ]
