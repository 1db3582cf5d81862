"""Trigram inverted index, and translation of regular expressions into Boolean trigram queries.

Based on Cox, "Regular expression matching with a trigram index", 2012. Both the index and the
queries are lowercased, so one index supports case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    try_element_at,
    zeroifnull,
)

from samplelink.llm.cluster import select_id_and_text

# Python's regex parser is a private API. If it is unavailable, every rule falls back to a full scan.
regex_parser = getattr(re, "_parser", None)

# A subpattern that matches more exact strings than this is treated as unknown text.
MAX_EXACT_STRINGS = 16
CHUNK_CHARS = 128

# Patterns are analyzed in Python but executed in Java. The two engines disagree on nested and
# intersected classes, vertical whitespace, octal escapes, and the comment and Unicode case flags.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[xu]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR query over ``parts``, each a trigram or a nested query."""

    needs_all: bool
    parts: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )

    def select(self, bitmaps: Column) -> Column:
        """Return the bitmap of matching documents, given a map from trigram to bitmap."""
        part_bitmaps = [
            (
                zeroifnull(try_element_at(bitmaps, lit(part.encode())))
                if isinstance(part, str)
                else part.select(bitmaps)
            )
            for part in self.parts
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b),
            part_bitmaps,
        )


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Return a query that every matching text satisfies, or None if none can be derived."""
    if regex_parser is None or _INCOMPATIBLE_SYNTAX.search(pattern):
        return None
    try:
        return _build_required_query(*_analyze_sequence(regex_parser.parse(pattern)))
    except re.error:
        return None


def build_index(docs: DataFrame) -> DataFrame:
    """Index the full text of each document, with one ``bitmap`` per ``trigram`` and 64-id ``block``.

    A trigram is three bytes of the lowercased UTF-8 text. Postings are partially aggregated before
    the shuffle, and grouping by block spreads common trigrams across partitions. The index can be
    persisted and searched for any pattern later; if it is searched directly, only the queried
    trigrams are aggregated. Rows with a null id are skipped, and rows with the same id share
    postings.
    """
    chunk_pattern = lit(f"(?s)(?=(.{{1,{CHUNK_CHARS + 2}}})).{{1,{CHUNK_CHARS}}}")
    chunks = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", explode(regexp_extract_all(lower("text"), chunk_pattern, 1)))
        .selectExpr("doc_id", "CAST(col AS binary) AS piece")
        .filter("length(piece) >= 3")
    )
    return (
        chunks.selectExpr("*", "explode(sequence(1, length(piece) - 2)) AS first")
        .groupBy(
            expr("substring(piece, first, 3) AS trigram"),
            expr("shiftright(doc_id, 6) AS block"),
        )
        .agg(expr("bit_or(shiftleft(1L, CAST(doc_id & 63 AS int))) AS bitmap"))
    )


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` that matches any query, with the matching query indices in ``hits``."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    blocks = (
        index.filter(col("trigram").cast("string").isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bitmap"))).alias("bitmaps")
        )
    )
    match_bitmaps = array(*(query.select(col("bitmaps")) for query in queries))
    return (
        blocks.select("block", match_bitmaps.alias("selected"))
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .selectExpr(
            "block * 64 + bit AS doc_id",
            f"filter(sequence(0, {len(queries) - 1}), at -> getbit(selected[at], bit) = 1) AS hits",
        )
        .filter("size(hits) > 0")
    )


# Analysis of a subpattern: its exact strings (None if unknown or too many) and an additional query.
type _Facts = tuple[set[str] | None, TrigramQuery | None]


def _analyze_sequence(nodes: Iterable) -> _Facts:
    """Cross-multiply the nodes' exact strings, converting them to queries when the set is too large."""
    exact_strings, is_exact, queries = {""}, True, []
    for node in nodes:
        node_strings, query = _analyze_node(*node)
        queries.append(query)
        if (
            node_strings is not None
            and len(exact_strings) * len(node_strings) <= MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix
                for prefix, suffix in product(exact_strings, node_strings)
            }
        else:
            queries.append(_build_required_query(exact_strings, None))
            exact_strings, is_exact = node_strings or {""}, False
    if is_exact:
        return exact_strings, _all_of(queries)
    return None, _build_required_query(exact_strings, _all_of(queries))


def _analyze_node(operator, value) -> _Facts:
    match operator.name:
        case "LITERAL":
            return _expand_char_class([(operator, value)]), None
        case "IN":
            return _expand_char_class(value), None
        case "SUBPATTERN":
            return _analyze_sequence(value[-1])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}, None
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([({""}, None), _analyze_sequence(body)])
            exact_strings, query = _analyze_sequence(list(body) * min(min_repeats, 3))
            return (
                (exact_strings, query)
                if min_repeats == max_repeats <= 3
                else (None, _build_required_query(exact_strings, query))
            )
    return None, None


def _expand_char_class(members: Iterable) -> set[str] | None:
    """Return the lowercased characters of a class, or None unless it is a small ASCII-only set."""
    code_points = set()
    for operator, value in members:
        if operator.name not in ("LITERAL", "RANGE"):
            return None
        low, high = value if operator.name == "RANGE" else (value, value)
        if high > 0x7F:
            return None
        code_points.update(range(low, high + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= MAX_EXACT_STRINGS else None


def _analyze_alternation(branches: list[_Facts]) -> _Facts:
    if all(
        exact_strings is not None and query is None for exact_strings, query in branches
    ):
        merged = set().union(*(exact_strings for exact_strings, _ in branches))
        if len(merged) <= MAX_EXACT_STRINGS:
            return merged, None
    return None, _any_of([_build_required_query(*branch) for branch in branches])


def _build_required_query(
    exact_strings: set[str] | None, query: TrigramQuery | None
) -> TrigramQuery | None:
    if exact_strings is None:
        return query
    # Drop strings that contain another string in the set, since they add no candidates.
    minimal_strings = [
        a
        for a in sorted(exact_strings)
        if not any(b != a and b in a for b in exact_strings)
    ]
    alternatives = [
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    ]
    return _all_of([query, _any_of(alternatives)])


def _all_of(parts: Iterable[str | TrigramQuery | None]) -> TrigramQuery | None:
    parts = tuple(dict.fromkeys(part for part in parts if part is not None))
    if len(parts) == 1 and isinstance(parts[0], TrigramQuery):
        return parts[0]
    return TrigramQuery(True, parts) if parts else None


def _any_of(parts: list[TrigramQuery | None]) -> TrigramQuery | None:
    if None in parts:
        return None
    return parts[0] if len(parts) == 1 else TrigramQuery(False, tuple(parts))
