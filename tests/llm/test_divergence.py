"""Test k-skybands and the source divergence audit against brute-force implementations."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from samplelink.llm.divergence import AuditConfig, TermUsage, audit_sources
from samplelink.llm.queries import source_divergence
from samplelink.llm.skyband import merge_skybands, compute_skyband
from samplelink.llm.statements import SOURCE_DIVERGENCE_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, run_sql_on_documents
from tests.tables import make_df

TERM_SCHEMA = "lang string, source string, term string, count long, lang_count long"


def make_corpus_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        "term count documents lane key item value rank".split(), lit(0)
    )
    df = make_df(spark, "lang string, source string, text string", rows)
    return df.repartition(3).withColumns(conflicting_columns)


def brute_force_skyband(counts, lang_counts, ranks, k):
    dominated_by = (
        (counts >= counts[:, None])
        & (lang_counts <= lang_counts[:, None])
        & (ranks < ranks[:, None])
    )
    return np.flatnonzero(dominated_by.sum(axis=1) < k).tolist()


def brute_force_divergence(rows, config):
    term_counts = defaultdict(dict)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang].setdefault(source, Counter()).update(terms)
        doc_freqs[lang].update(set(terms))
    for lang, by_source in term_counts.items():
        vocab = [
            term for term, n in doc_freqs[lang].items() if n >= config.min_documents
        ]

        def compute_smoothed_probs(counts):
            total = sum(counts[term] + 5 for term in vocab)
            return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

        q = compute_smoothed_probs(sum(by_source.values(), Counter()))
        source_probs = {
            source: compute_smoothed_probs(counts)
            for source, counts in by_source.items()
        }
        for source, p in source_probs.items():
            distances = {
                other: sum(abs(p[t] - probs[t]) for t in vocab)
                for other, probs in source_probs.items()
            }
            del distances[source]
            terms = {
                t: p[t] - q[t] for t in vocab if by_source[source][t] and p[t] > q[t]
            }
            for part, values, top_k in [
                ("pair", distances, None),
                ("term", terms, config.top_terms),
            ]:
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                yield from (
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked[:top_k], 1)
                )


@pytest.mark.parametrize("k", [1, 7, 50])
def test_skyband_keeps_points_with_fewer_than_k_dominators(k):
    rng = np.random.default_rng(k)
    counts = rng.zipf(1.6, 2_000)
    points = counts, counts * 3 + rng.integers(0, 30, 2_000), rng.permutation(2_000)
    assert sorted(compute_skyband(*points, k)) == brute_force_skyband(*points, k)


def test_merged_skybands_match_global_skyband(spark):
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 9, 3_000)
    lang_counts = rng.integers(9, 40, 3_000)
    rows = [
        ("", "", f"{n:04}", int(counts[n]), int(lang_counts[n]), n % 40)
        for n in range(3_000)
    ]
    skyband_df = merge_skybands(
        make_df(spark, f"{TERM_SCHEMA}, lane long", rows), 5, most_lanes=40
    )
    expected = brute_force_skyband(counts, lang_counts, np.arange(3_000), 5)
    assert len(expected) < 200
    assert_same_rows(skyband_df, [rows[n][:5] for n in expected])


@pytest.mark.parametrize(
    "audit",
    [
        AuditConfig(),
        AuditConfig(
            min_documents=3, top_terms=4, lane_terms=7, tile_terms=7, block_sources=3
        ),
    ],
    ids=["one tile", "many tiles"],
)
def test_audit_matches_brute_force(spark, no_broadcasts, audit):
    rng = Random(1)
    chars = [*"abcDÉé\uffff𝔘", " ", " ", "7", "_", "\x00"]
    langs = ["en", "en", "de", None, ""]
    sources = ["hot"] * 5 + [*"abcdeÉ𝔘", None, ""]
    rows = [
        (rng.choice(langs), rng.choice(sources), "".join(rng.choices(chars, k=n % 90)))
        for n in range(900)
    ]
    rows += [("en", "odd", text) for _, text in EDGE_CASE_DOCS] + [
        ("en", "long", "a b " * 50_000)
    ]
    rows += [
        ("en", "silent", None),
        ("en", "mute", "1"),
        ("rare", "a", "x"),
        ("rare", "b", "y"),
    ]
    rows += [("alone", "a", "same")] * 40
    assert_same_rows(
        audit_sources(make_corpus_df(spark, rows), audit),
        brute_force_divergence(rows, audit),
    )


def test_rounding_ties_on_large_counts_are_broken_by_term(spark):
    terms = [
        ("", "", term, 2 * 10**13 + n, 3 * 10**13 + 100 - n)
        for n, term in enumerate("abcd")
    ]
    totals_schema = (
        "total long, n_terms long, lang_total long, lang_terms long, lang_sources long"
    )
    group_row = ("", "", 10**14 - 45, 4, 10**15 - 45, 9, 2)
    groups_df = make_df(
        spark, f"lang string, source string, {totals_schema}", [group_row]
    )
    result_df = TermUsage(
        make_df(spark, TERM_SCHEMA, terms), groups_df, AuditConfig(top_terms=2)
    ).overused_terms()
    assert_same_rows(
        result_df.drop("lang", "source"), [("a", 17 * 10**7, 1), ("b", 17 * 10**7, 2)]
    )


def test_empty_table(spark):
    assert audit_sources(make_corpus_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, study_source):
    actual = source_divergence(spark, study_source).toArrow()
    expected = run_sql_on_documents(SOURCE_DIVERGENCE_SQL, study_source)
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
