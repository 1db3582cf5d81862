"""Tests for quality metrics against a reference, and for the cutoffs' false rejection guarantee."""

import math
import re
from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from samplelink.llm.quality import (
    RULES,
    RiskControl,
    QualityRule,
    binomial_cdf,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
    binomial_upper_bound,
)
from samplelink.llm.queries import quality_verdicts, read_table
from samplelink.llm.statements import QUALITY_COUNTS_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df, prose
from tests.tables import make_df

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def exact_binomial_cdf(events, trials, rate):
    return sum(
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(events + 1)
    )


def test_counts_match_reference_implementation(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n", "#\r\n"], k=n))
        for n in range(150)
    ]
    texts += [
        "x " * 8,
        "x " * 9,
        "x " * 50_000,
        f"{prose(1, 15)} {prose(2, 70)} {prose(1, 15)}",
    ]
    rows = EDGE_CASE_DOCS + list(enumerate(texts, 100))
    assert_same_rows(
        compute_quality_metrics(make_documents_df(spark, rows)).select(
            "doc_id", *COUNT_COLUMNS
        ),
        [(doc_id, *reference_counts(text or "")) for doc_id, text in rows],
    )


def test_corpus_counts_match_reference_sql(spark, study_source):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{study_source}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(QUALITY_COUNTS_SQL))
    assert_same_rows(
        quality_verdicts(spark, study_source).select("doc_id", *COUNT_COLUMNS), expected
    )


def test_metrics_scan_prunes_unused_columns(spark, study_source):
    metrics_df = compute_quality_metrics(read_table(spark, study_source, "documents"))
    scan = metrics_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert list(scan.requiredSchema().fieldNames()) == ["doc_id", "text", "lang"]


def test_binomial_cdf_and_upper_bound_are_exact(spark):
    cases_df = make_df(
        spark, "events long, trials long", [(0, 59), (3, 200), (40, 1000)]
    )
    events = cases_df["events"]
    trials = cases_df["trials"]
    cdf = binomial_cdf(events, trials, lit(0.05))
    upper_bound = binomial_upper_bound(events, trials, 0.01)
    for events, trials, cdf, upper_bound in cases_df.select(
        "*", cdf, upper_bound
    ).collect():
        assert cdf == pytest.approx(exact_binomial_cdf(events, trials, 0.05))
        assert exact_binomial_cdf(events, trials, upper_bound) == pytest.approx(
            0.01, rel=1e-5
        )


def run_calibration(spark, scored_rows, **control_options):
    """Calibrate one score rule on (stratum, score, quality) rows; return the result per stratum."""
    rows = [(doc_id, *row, False) for doc_id, row in enumerate(scored_rows)]
    schema = (
        "doc_id long, stratum string, score double, quality int, base_failed boolean"
    )
    scored_df = make_df(spark, schema, rows)
    control = RiskControl(
        rules=[QualityRule("score", "score", 0)], steps=200, **control_options
    )
    return {
        row.stratum: row
        for row in calibrate_cutoffs(
            scored_df.drop("quality"), scored_df, control
        ).collect()
    }


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    # Good documents score uniformly, so cutoff c has a true false rejection rate of 1 - c.
    # Bad documents push the cutoff lower.
    rng = Random(2)
    scored_rows = [
        (f"s{stratum}", rng.random() if quality else rng.uniform(0.5, 1), quality)
        for stratum in range(30)
        for quality in (0, 1)
        for _ in range(1_000)
    ]
    calibrations = run_calibration(
        spark, scored_rows, max_false_rejection=0.1, false_rejection_cost=0
    )
    assert len(calibrations) == 30
    for row in calibrations.values():
        assert 0.03 < 1 - row.cutoffs.score <= 0.1
        assert row.risk_bound <= 0.1 and row.p_value <= 0.05 / 30


def test_more_strata_require_more_labeled_documents(spark):
    # With no false rejections, certifying a 5% rate takes 59 good documents for a single
    # stratum, but 72 per stratum for two (Bonferroni correction).
    def make_stratum_rows(name, n_good):
        return [(name, 0.1, 1)] * n_good + [(name, 0.9, 0)]

    assert set(run_calibration(spark, make_stratum_rows("a", 59))) == {"a"}
    assert set(
        run_calibration(spark, make_stratum_rows("a", 71) + make_stratum_rows(None, 72))
    ) == {None}


def test_cutoffs_generalize_beyond_calibration_set(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    verdicts_df = evaluate_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    unseen_df = verdicts_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        unseen_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_filters_edge_case_rows_without_modifying_them(spark, no_broadcasts):
    high_quality = [(100 + n, prose(n, 40)) for n in range(70)]
    low_quality = [
        (doc_id, prose(1, 40).replace(" ", "### ")) for doc_id in (300, 301, 6, None)
    ]
    labels = [(doc_id, 1) for doc_id, _ in high_quality] * 2
    labels += [(300, 0), (100, 0), (None, 0), (301, None)]
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS + high_quality + low_quality)
    filtered_df = drop_low_quality(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    valid_edge_cases = [
        row for row in EDGE_CASE_DOCS if not reference_counts(row[1] or "")[-1]
    ]
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df, make_documents_df(spark, valid_edge_cases + high_quality)
    )


def test_filter_matches_verdicts_without_shuffling_text(spark, settings, study_source):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df, labels_df = (
        read_table(spark, study_source, name) for name in ("documents", "labels")
    )
    filtered_df = drop_low_quality(docs_df, labels_df)
    verdicts_df = evaluate_quality(docs_df, labels_df)
    assert not verdicts_df.filter("NOT kept AND NOT base_failed").isEmpty()
    assert_same_rows(
        filtered_df.select("doc_id", "lang"),
        verdicts_df.filter("kept")["doc_id", "stratum"],
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and plan.count("Join") == 1


def test_only_base_rules_apply_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "# " * 5), (2, prose(1, 30).upper())])
    labels_df = make_df(spark, LABEL_SCHEMA, [])
    assert_same_rows(
        evaluate_quality(docs_df, labels_df).select("doc_id", "kept"),
        [(1, False), (2, True)],
    )
    assert evaluate_quality(make_documents_df(spark, []), labels_df).isEmpty()


def test_repeated_word_ratio_is_length_invariant(spark):
    def make_repetitive_text(n_words):
        return " ".join(Random(n_words).choices("abcdefgh", k=n_words))

    rows = [(n, make_repetitive_text(n)) for n in (400, 4_000, 20_000)] + [
        (0, prose(1, 20_000)),
        (1, "one"),
    ]
    ratio_col = expr(
        next(rule.share for rule in RULES if rule.name == "repeated_words")
    )
    ratios = dict(
        compute_quality_metrics(make_documents_df(spark, rows))
        .select("doc_id", ratio_col)
        .collect()
    )
    assert [ratios[n] for n in (400, 4_000, 20_000)] == pytest.approx([0.98] * 3)
    assert ratios[1] == 0 < ratios[0] < 0.01


def reference_verdicts(rows, labels, control):
    """Yield (doc_id, kept) pairs from a grid search over symbol ratio cutoffs per language."""
    symbol_ratios = {
        doc_id: text.count("#") / len(text.split()) for doc_id, text, _ in rows
    }
    langs = {lang for *_, lang in rows}
    for lang in langs:
        doc_ids = [doc_id for doc_id, _, doc_lang in rows if doc_lang == lang]
        n_good, best = sum(labels.get(doc_id) == 1 for doc_id in doc_ids), (0, set())
        for step in range(1, control.steps + 1):
            cutoff = 1 - step * (1 - control.rules[0].strictest) / control.steps
            rejected = {doc_id for doc_id in doc_ids if symbol_ratios[doc_id] > cutoff}
            true_rejections, false_rejections = (
                sum(labels.get(doc_id) == label for doc_id in rejected)
                for label in (0, 1)
            )
            p_value = exact_binomial_cdf(
                false_rejections, n_good, control.max_false_rejection
            )
            benefit = true_rejections - control.false_rejection_cost * false_rejections
            if p_value <= (1 - control.confidence) / len(langs) and benefit > best[0]:
                best = benefit, rejected
        yield from ((doc_id, doc_id not in best[1]) for doc_id in doc_ids)


def test_verdicts_match_exhaustive_cutoff_search(spark):
    rng, rows, labels = Random(3), [], {}
    for doc_id in range(900):
        lang = rng.choice(["en"] * 9 + ["de"] * 5 + ["rare"])
        quality = rng.randint(0, 1)
        n_symbols = int(rng.triangular(0, 40, 0 if quality else 25))
        words = [f"w{n}" + "#" * (n < n_symbols) for n in range(41)]
        rows.append((doc_id, " ".join(words), lang))
        labels |= {doc_id: quality} if doc_id % 5 else {}
    control = RiskControl(
        rules=RULES[:1], max_false_rejection=0.15, false_rejection_cost=1
    )
    docs_df = make_df(spark, "doc_id long, text string, lang string", rows)
    actual_df = evaluate_quality(
        docs_df, make_df(spark, LABEL_SCHEMA, labels.items()), control
    )
    expected = list(reference_verdicts(rows, labels, control))
    assert {rows[doc_id][2] for doc_id, is_kept in expected if not is_kept} == {
        "en",
        "de",
    }
    assert_same_rows(actual_df.select("doc_id", "kept"), expected)
