"""Test suffix array decontamination against a brute-force sliding-window lookup."""

import re
from collections import defaultdict
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samplelink.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from samplelink.llm.queries import benchmark_contamination
from samplelink.llm.suffix_array import SuffixSearch, SuffixArray
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df, prose
from tests.tables import make_df, read_rows

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        ids_csv = ",".join(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(hit_positions), ids_csv, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def make_random_text(rng, max_words):
    return "".join(rng.choices(["a ", "B,", "é-", "a\n"], k=rng.randint(0, max_words)))


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2**20]), max_size=200))
def test_suffixes_are_sorted(words):
    words = [*words, 2**20 + 1]
    expected = sorted(range(len(words)), key=lambda start: words[start:])
    assert SuffixArray(np.array(words)).starts.tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(-1, 2), max_size=40)
)
def test_match_lengths_equal_brute_force_in_both_directions(words, queries):
    words, queries = [0, *words, 3], [0, *queries, -1]
    search = SuffixSearch(SuffixArray(np.array(words)), np.array(queries))
    positions = np.arange(len(words))
    suffixes = np.arange(len(queries))
    lcp_lengths = np.array(
        [
            [len(commonprefix([words[p:], queries[q:]])) for q in suffixes]
            for p in positions
        ]
    )
    assert np.array_equal(search.match(suffixes)[0], lcp_lengths.max(axis=0))
    assert np.array_equal(
        search.longest_at(positions, suffixes), lcp_lengths.max(axis=1)
    )


def test_long_match_takes_few_search_steps(monkeypatch):
    words, calls = np.arange(20_001), []
    index = SuffixArray(words)
    original_method = index.first_reaching
    monkeypatch.setattr(
        index, "first_reaching", lambda *args: calls.append(1) or original_method(*args)
    )
    lengths = SuffixSearch(index, np.r_[words[:-1], -1]).longest_at(words, words[:-1])
    assert np.array_equal(lengths, words[::-1]) and len(calls) < 50


def test_20mb_benchmark_runs_in_one_pass_without_shuffle(spark):
    text_expr = (
        "array_join(transform(sequence(1, 100), n -> hex(hash(id, n) & 1048575)), ' ')"
    )
    benchmark_df = spark.range(36_000).selectExpr(
        "id AS item_id", f"{text_expr} AS text"
    )
    docs_df = make_df(
        spark, "doc_id long, text string", [benchmark_df.first(), (1, prose(1, 50))]
    )
    result_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "n_hit", "longest.length"
    )
    assert_same_rows(result_df, [(0, 100, 100), (1, 0, None)])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = Random(1)
    items = [(n, "é-é-é " + make_random_text(rng, 12)) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "ONE"),
        items[3],
        (3, prose(6, 40)),
        (22, "x " * 30),
    ]
    rows = (
        [(100 + n, make_random_text(rng, 80)) for n in range(200)]
        + EDGE_CASE_DOCS
        + [(50, "x " * 50_000)]
    )
    benchmark_df = make_df(spark, ITEM_SCHEMA, items).selectExpr(
        "*", "0 AS doc_id", "0 AS block"
    )
    result_df = find_contamination(
        make_documents_df(spark, rows), benchmark_df, 6, block_bytes=block_bytes
    )
    result_df = result_df.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(items, ',')", "contaminated"
    )
    assert_same_rows(result_df, brute_force_contamination(rows, items, 6))


def test_match_spans_are_reported_and_do_not_cross_documents(spark):
    item_words = prose(1, 30).split()
    rows = [(1, " ".join(["x", *item_words[:13], "y", "z", *item_words[10:]]))]
    rows += [(2, " ".join(item_words[:12])), (3, " ".join(item_words[12:24]))]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(7, prose(1, 30))])
    first, *others = sorted(
        find_contamination(docs_df.coalesce(1), benchmark_df).collect()
    )
    assert first.spans == [(1, 14), (16, 36)] and first.longest == (20, 16)
    assert [(row.n_hit, row.longest) for row in others] == [(0, None)] * 2


def test_finds_longest_match_for_each_suffix(spark):
    rng = Random(2)
    rows = [(n, make_random_text(rng, 30)) for n in range(20)]
    items = [
        (n, f"{make_random_text(rng, 9)} unknown {make_random_text(rng, 9)}")
        for n in range(5)
    ]
    suffixes = [
        split_words(text)[start:]
        for _, text in rows
        for start in range(len(split_words(text)))
    ]
    expected = [
        (
            item_id,
            start,
            max(
                len(commonprefix([split_words(text)[start:], suffix]))
                for suffix in suffixes
            ),
        )
        for item_id, text in items
        for start in range(len(split_words(text)))
    ]
    actual = find_longest_matches(
        make_documents_df(spark, rows), make_df(spark, ITEM_SCHEMA, items)
    ).collect()
    assert_same_rows(
        [(int(row[0]), *row[1:3]) for row in actual],
        [row for row in expected if row[2]],
    )
    for item_id, item_start, length, doc_id, doc_start in actual:
        match = split_words(items[int(item_id)][1])[item_start:][:length]
        assert split_words(rows[doc_id][1])[doc_start:][:length] == match


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = prose(1, 13)
    at_threshold = (6, f"{item_text} {prose(2, 247)}")
    below_threshold = (None, f"{item_text} {prose(2, 248)}")
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCS, at_threshold, below_threshold, (None, item_text)]
    )
    clean_df = drop_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, [(1, item_text)]))
    assert_same_rows(
        clean_df, make_documents_df(spark, [*EDGE_CASE_DOCS, below_threshold])
    )


def test_empty_tables(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a")])
    ).isEmpty()
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    assert_same_rows(
        drop_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, [])), docs_df
    )


def test_query_matches_brute_force(spark, study_source):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(study_source, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(study_source, "benchmark")
    ]
    expected = [
        (
            *doc_stats,
            ids_csv.count(",") + bool(ids_csv),
            sha256(ids_csv.encode()).hexdigest(),
            is_contaminated,
        )
        for *doc_stats, ids_csv, is_contaminated in brute_force_contamination(
            rows, items
        )
    ]
    result_df = benchmark_contamination(spark, study_source)
    assert any(row[-1] for row in expected)
    assert_same_rows(result_df.select(result_df.columns[:6]), expected)
