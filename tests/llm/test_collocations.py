"""Test that quotient filters are lossless and collocations match brute-force n-gram counting."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from samplelink.llm.collocations import mine_collocations, score_phrases
from samplelink.llm.phrase_counts import PhraseCountConfig, PhraseCounts
from samplelink.llm.queries import phrase_collocations
from samplelink.llm.quotient_filter import (
    NgramKeyCodec,
    KeyCounts,
    to_filters,
    to_key_counts,
)
from samplelink.llm.statements import PHRASE_COLLOCATIONS_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, run_sql_on_documents
from tests.tables import make_df


def make_corpus_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        "shard stream words word count id phrase rank a n".split(), lit(0)
    )
    return (
        make_df(spark, "lang string, text string", rows)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def brute_force_collocations(rows, min_count, top_k, covered_percent):
    counts_by_lang = {}
    for lang, text in rows:
        counts = counts_by_lang.setdefault("und" if lang is None else lang, Counter())
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for size in range(1, 6):
                counts.update(
                    tuple(words[i : i + size]) for i in range(len(words) - size + 1)
                )
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for ngram, count in counts.items() if len(ngram) == 1)
        frequent = {
            b" ".join(ngram): ngram
            for ngram in counts
            if len(ngram) > 1 and counts[ngram] >= min_count
        }
        scored = []
        for phrase, ngram in frequent.items():
            count, splits = counts[ngram], [
                (counts[ngram[:k]], counts[ngram[k:]]) for k in range(1, len(ngram))
            ]
            left, right = min(
                splits,
                key=lambda split: 1000 * count * n_words // (split[0] * split[1]),
            )
            containing = [
                other
                for text, other in frequent.items()
                if b" %s " % phrase in b" %s " % text
            ]
            if not any(
                other != ngram and 100 * counts[other] >= covered_percent * count
                for other in containing
            ):
                scored.append(
                    (
                        phrase.decode(),
                        count,
                        left,
                        right,
                        n_words,
                        1000 * count * n_words // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40),
    st.integers(1, 6),
    st.integers(0, 5),
    st.randoms(use_true_random=True),
)
def test_merged_filters_preserve_all_ngram_counts(
    id_bits, ngram_length, partition_bits, rng
):
    codec = NgramKeyCodec(id_bits, ngram_length)
    expected = Counter()
    partial_counts = []
    partition_bits = min(partition_bits, codec.widths[0])
    word_ids = [0, 2**id_bits - 1, rng.getrandbits(id_bits)]
    for weight in (1, 127, 2**50):
        ids = rng.choices(word_ids, k=rng.randint(ngram_length, 200))
        starts = np.arange(len(ids) - ngram_length + 1)
        for start in starts:
            expected[tuple(ids[start : start + ngram_length])] += weight
        keys, counts = KeyCounts.of(codec.pack(np.array(ids, np.uint64), starts))
        filters = to_filters(KeyCounts(keys, counts * weight), codec, partition_bits)
        partial_counts += [to_key_counts(qf, codec, partition_bits) for qf in filters]
    keys, counts = KeyCounts.merged(partial_counts)
    ngrams = map(tuple, codec.unpack(keys).tolist())
    assert sorted(zip(ngrams, counts)) == sorted(expected.items())


def test_keys_with_same_first_limb_are_counted_separately():
    keys, counts = KeyCounts.of(np.array([[7, 7, 7, 3], [1, 2, 1, 9]], np.uint64))
    assert (keys.tolist(), counts.tolist()) == ([[3, 7, 7], [9, 1, 2]], [1, 2, 1])


def test_filters_are_balanced_and_smaller_than_raw_keys():
    ids = np.random.default_rng(1).zipf(1.1, 400_000).astype(np.uint64) % 2**20
    codec = NgramKeyCodec(20, 2)
    filters = list(
        to_filters(KeyCounts.of(codec.pack(ids, np.arange(len(ids) - 1))), codec, 4)
    )
    sizes = [qf.size for qf in filters]
    assert max(sizes) < 1.05 * min(sizes)
    assert 8 * sum(len(buffer) for qf in filters for buffer in qf[3:]) < 28 * sum(sizes)


@pytest.mark.parametrize(
    ("counting", "top", "covered_percent"),
    [
        (PhraseCountConfig(min_count=4), 2000, 100),
        (
            PhraseCountConfig(
                min_count=9, shard_bytes=2_000, filter_keys=2_000, fan_out_bits=2
            ),
            40,
            40,
        ),
    ],
    ids=["one merge", "merges in stages"],
)
def test_collocations_match_brute_force(
    spark, no_broadcasts, counting, top, covered_percent
):
    rng = Random(1)
    fragments = [
        "a ",
        "A\t",
        "b  ",
        "É ",
        "é ",
        "\uffff ",
        "𝔘 ",
        "new york bay ",
        "x y ",
        ", ",
        "\x0b",
    ]
    langs = ["en", "en", "en", None, "und", ""]
    rows = [
        (rng.choice(langs), "".join(rng.choices(fragments, k=n % 60)))
        for n in range(300)
    ]
    rows += [(None, text) for _, text in EDGE_CASE_DOCS] + [
        ("de", "so so " * 40_000),
        ("fr", "un deux"),
    ]
    rows += [("la", "one two three four five six")] * 9
    result_df = mine_collocations(
        make_corpus_df(spark, rows), counting, top, covered_percent
    )
    expected = list(
        brute_force_collocations(rows, counting.min_count, top, covered_percent)
    )
    assert {row[2].count(" ") for row in expected} == {1, 2, 3, 4}
    assert_same_rows(result_df, expected)


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**14 + 1
    left = 10**15 + 10
    right = 3 * 10**14 + 1
    n_words = 9 * 10**16 + 299
    phrases = [("en", "x y", phrase_count), ("en", "x", left), ("en", "y", right)]
    counts = PhraseCounts(
        make_df(spark, "lang string, phrase string, count long", phrases),
        make_df(spark, "lang string, n_words long", [("en", n_words)]),
    )
    assert 1000 * phrase_count * n_words / (left * right) == 30_000
    assert_same_rows(score_phrases(counts).select("score"), [(29_999,)])


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", "?")], [("en", "a. b")] * 100]
)
def test_returns_empty_when_no_phrase_is_frequent(spark, rows):
    assert mine_collocations(make_corpus_df(spark, rows)).isEmpty()


def test_query_matches_reference_sql(spark, study_source):
    actual = phrase_collocations(spark, study_source).toArrow()
    expected = run_sql_on_documents(PHRASE_COLLOCATIONS_SQL, study_source)
    assert len(expected) and actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
