"""Test model inputs against brute-force references and model quality on holdout data."""

import json
import math
import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest

from samplelink import jobs
from samplelink.learning.match_weights import (
    COMPARISON_FIELDS,
    count_agreement_patterns,
)
from samplelink.operators.linkage import (
    CAPTURE_TO_SAMPLE_COLUMNS,
    get_linkable_captures,
)
from samplelink.sources.tables import read_table
from samplelink.statements import build_statement
from samplelink.study import DETAILED_LAYOUTS, OBSERVER_DAY_KEY
from tests.comparing import assert_same_rows, run_sql
from tests.tables import read_rows, write_tables

DETAILED_SAMPLES_SQL = f"(FROM ({build_statement('samples_standardized')}) WHERE layout IN ('2009_2011', '2010'))"


def query_agreement_flags(source):
    sample_to_capture = {
        sample_col: capture_col
        for capture_col, sample_col in CAPTURE_TO_SAMPLE_COLUMNS.items()
    }
    flags = ", ".join(
        f"coalesce(s.{name} = c.{sample_to_capture.get(name, name)}, false)"
        for name in COMPARISON_FIELDS
    )
    sql = f"""
        SELECT [{flags}] AS flags FROM {DETAILED_SAMPLES_SQL} AS s JOIN captures AS c USING (grid, obs)
        WHERE sample_date = capture_date AND subject_id IS NOT NULL
    """
    return run_sql(sql, source)["flags"].to_pylist()


def test_match_weights_equal_reference_em_fit_on_all_pairs(spark, source):
    pairs = query_agreement_flags(source)

    def clamp(value):
        return min(max(value, 0.0001), 0.9999)

    def likelihood(pair, rates):
        return math.prod(
            rate if agrees else 1 - rate for agrees, rate in zip(pair, rates)
        )

    def estimate_rates(weights):
        return [
            clamp(sum(w * p[n] for w, p in zip(weights, pairs)) / sum(weights))
            for n in range(6)
        ]

    m_prob, u_prob, match_prior = [0.9] * 6, [0.1] * 6, 0.1
    for _ in range(20):
        posterior_odds = [
            match_prior
            * likelihood(p, m_prob)
            / ((1 - match_prior) * likelihood(p, u_prob))
            for p in pairs
        ]
        weights = [odds / (1 + odds) for odds in posterior_odds]
        match_prior = clamp(statistics.fmean(weights))
        m_prob, u_prob = estimate_rates(weights), estimate_rates(
            [1 - weight for weight in weights]
        )
    fitted = {
        row.field_name: row[1:]
        for row in jobs.link_match_weights(spark, source).collect()
    }
    assert fitted == {
        f: pytest.approx((m, u, match_prior))
        for f, m, u in zip(COMPARISON_FIELDS, m_prob, u_prob)
    }


@pytest.mark.parametrize("max_direct", [0, 10, 10**6])
def test_agreement_pattern_counts_match_with_and_without_pairwise_join(
    spark, odd_source, max_direct
):
    samples_df = jobs.samples_standardized(spark, odd_source, layouts=DETAILED_LAYOUTS)
    captures_df = get_linkable_captures(read_table(spark, odd_source, "captures"))
    expected = Counter(
        sum(flag << n for n, flag in enumerate(pair))
        for pair in query_agreement_flags(odd_source)
    )
    counts = count_agreement_patterns(
        samples_df, captures_df, OBSERVER_DAY_KEY, COMPARISON_FIELDS, max_direct
    )
    assert counts == [expected[pattern] for pattern in range(64)]


def test_link_scores_cover_all_candidate_pairs(spark, source):
    scored_rows = jobs.learned_link_scores(spark, source).collect()
    sql = f"""
        SELECT layout, sample_id, capture_id, verdict, sample_id % 5 = 0
        FROM {DETAILED_SAMPLES_SQL} AS s JOIN captures AS c USING (grid)
        LEFT JOIN ({build_statement('latest_verdicts')}) AS v USING (layout, sample_id, capture_id)
        WHERE subject_id IS NOT NULL AND abs(sample_date - capture_date) <= 3
            AND (s.tag_left = c.tag_left OR s.tag_right = c.tag_right)
    """
    assert_same_rows([row[:5] for row in scored_rows], run_sql(sql, source))
    is_best_by_sample = defaultdict(list)
    for row in sorted(scored_rows, key=lambda row: (-row.score, row.capture_id)):
        assert 0 <= row.score <= 1
        is_best_by_sample[row[:2]].append(row.is_best)
    assert all(flags[0] and not any(flags[1:]) for flags in is_best_by_sample.values())


def test_link_model_meets_holdout_auc_without_leakage(spark, study_source, tmp_path):
    scored_df = jobs.learned_link_scores(spark, study_source, tmp_path)
    holdout_rows = scored_df.filter("is_holdout").collect()
    positive_scores, negative_scores = (
        [row.score for row in holdout_rows if row.verdict is verdict]
        for verdict in (True, False)
    )
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.85
    report = json.loads((tmp_path / "link_model_report.json").read_text())
    assert report["area_under_roc"] == pytest.approx(auc)

    training_reviews = [
        row
        for row in read_rows(study_source, "link_reviews")
        if (row["sample_id"] or 0) % 5
    ]
    training_source = defaultdict(
        lambda: study_source,
        link_reviews=write_tables(tmp_path, link_reviews=training_reviews),
    )
    comparison_exprs = ["layout", "sample_id", "capture_id", "round(score, 6)"]
    for options in ({}, {"model_path": str(tmp_path / "link_model")}):
        rerun_df = jobs.learned_link_scores(spark, training_source, **options)
        assert_same_rows(
            rerun_df.selectExpr(*comparison_exprs),
            scored_df.selectExpr(*comparison_exprs),
        )


def test_link_scores_default_to_half_with_single_class_labels(
    spark, odd_rows, tmp_path
):
    reviews = [row | {"is_match": True} for row in odd_rows["link_reviews"]]
    source = write_tables(tmp_path, **(odd_rows | {"link_reviews": reviews}))
    assert {row.score for row in jobs.learned_link_scores(spark, source).collect()} == {
        0.5
    }


def test_times_are_predicted_for_every_capture_with_a_vial(spark, source):
    predictions = jobs.learned_time_imputation(spark, source).collect()
    sql = """
        SELECT capture_id, min(sample_time // 100 * 60 + sample_time % 100)
            FILTER (sample_time BETWEEN 0 AND 2359 AND sample_time % 100 < 60), capture_id % 5 = 0
        FROM captures JOIN vial_records USING (capture_id) GROUP BY capture_id
    """
    assert_same_rows([row[:3] for row in predictions], run_sql(sql, source))
    assert all(0 <= row.predicted_minute <= 1439 for row in predictions)


def test_time_model_beats_median_baseline_on_holdout_without_leakage(
    spark, study_source, tmp_path
):
    predictions_df = jobs.learned_time_imputation(spark, study_source, tmp_path)
    observed_rows = predictions_df.filter("observed_minute IS NOT NULL").collect()
    median = statistics.median(
        row.observed_minute for row in observed_rows if not row.is_holdout
    )
    holdout_rows = [row for row in observed_rows if row.is_holdout]
    mae = statistics.fmean(
        abs(row.observed_minute - row.predicted_minute) for row in holdout_rows
    )
    assert mae <= 0.6 * statistics.fmean(
        abs(row.observed_minute - median) for row in holdout_rows
    )
    report = json.loads((tmp_path / "time_model_report.json").read_text())
    assert report["mean_error"] == pytest.approx(mae)

    perturbed_records = [
        row if (row["capture_id"] or 0) % 5 else row | {"sample_time": 2359}
        for row in read_rows(study_source, "vial_records")
    ]
    perturbed_source = {
        "captures": study_source,
        "vial_records": write_tables(tmp_path, vial_records=perturbed_records),
    }
    for options in ({}, {"model_path": str(tmp_path / "time_model")}):
        rerun_df = jobs.learned_time_imputation(spark, perturbed_source, **options)
        assert_same_rows(
            rerun_df.drop("observed_minute"), predictions_df.drop("observed_minute")
        )


def test_times_default_to_noon_without_training_data(spark, tmp_path):
    source = write_tables(
        tmp_path,
        captures=[{"capture_id": 1}, {"capture_id": 5}],
        vial_records=[
            {"capture_id": 1, "sample_time": 999},
            {"capture_id": 5, "sample_time": 930},
        ],
    )
    assert_same_rows(
        jobs.learned_time_imputation(spark, source),
        [(1, None, False, 720), (5, 570, True, 720)],
    )


def test_comment_model_generalizes_to_formats_outside_the_grammar(spark, tmp_path):
    rng = random.Random(8)
    known_templates = [
        "PV {label} PT {time}",
        "pv: {label} at {time}",
        "Scat {label} pr {time}",
    ]
    unknown_templates = [
        "PV #{label} {time}",
        "tube {label} picked up around {time}",
        "{time} - took {label}",
    ]
    noise_templates = [
        "{n} ticks",
        "foot {n} mm",
        "trap {n}",
        "heavy (2{n}g)",
        "calm",
        "4°C 元気",
    ]
    captures = [{"capture_id": -1}, {"capture_id": -2, "comments": ""}]
    expected = set()
    for capture_id in range(1500):
        label = f"H{rng.randrange(100, 9999)}"
        hour = rng.randrange(7, 16)
        minute = rng.randrange(60)
        time = rng.choice(["{}:{:02}", "{:02}{:02}", "{}h{:02}"]).format(hour, minute)
        note = rng.choice(
            unknown_templates if capture_id >= 1200 else known_templates
        ).format(label=label, time=time)
        parts = rng.sample(
            [note, rng.choice(noise_templates).format(n=rng.randrange(10, 99))], 2
        )
        captures.append(
            dict(
                capture_id=capture_id,
                capture_date=date(2015, 6, 1),
                comments="; ".join(parts),
            )
        )
        if capture_id >= 1200:
            expected |= {
                (capture_id, label, None),
                (capture_id, None, hour * 100 + minute),
            }
    source = write_tables(tmp_path, captures=captures)
    spans_df = jobs.learned_comment_extraction(spark, source, tmp_path)
    actual = {
        tuple(row)
        for row in spans_df.filter("is_new")
        .select("capture_id", "vial_id", "sample_time")
        .collect()
    }
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))
    rerun_df = jobs.learned_comment_extraction(
        spark, source, model_path=str(tmp_path / "comment_model")
    )
    assert_same_rows(rerun_df, spans_df)


def test_comment_model_agrees_with_grammar_on_holdout(spark, study_source, tmp_path):
    jobs.learned_comment_extraction(spark, study_source, tmp_path)
    report = json.loads((tmp_path / "comment_model_report.json").read_text())
    for kind in ("label", "time", "other"):
        assert report[kind][kind] >= 0.98 * sum(report[kind].values()) > 0


def test_comment_model_parses_am_pm_times_and_splits_concatenated_digits(
    spark, study_source, tmp_path
):
    expected = {
        "PV H1234 pt9am": ["H1234", 900],
        "PV H1234 PT 1pm": ["H1234", 1300],
        "PV H1234 at 12pm": ["H1234", 1200],
        "PV H1234 PT 12:30 am": ["H1234", 30],
        "pv1644": ["1644"],
        "pv10298731": ["10298", 731],
        "P099112:18": ["P0991", 1218],
        "pv10291731": ["doubtful"],
        "PV H1234 PT 29:99": ["H1234", "doubtful"],
    }
    extra_captures = [
        dict(capture_id=-n, comments=text) for n, text in enumerate(expected, 1)
    ]
    source = write_tables(
        tmp_path, captures=read_rows(study_source, "captures") + extra_captures
    )
    actual = {text: [] for text in expected}
    spans_df = jobs.learned_comment_extraction(spark, source)
    for row in sorted(spans_df.filter("capture_id < 0").collect()):
        text = extra_captures[-row.capture_id - 1]["comments"]
        actual[text].append(row.vial_id or row.sample_time or row.kind)
    assert actual == expected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_comment_model_produces_few_false_positives(spark, data_dir, scale):
    study_source = data_dir / scale
    comments = {
        row["capture_id"]: row["comments"]
        for row in read_rows(study_source, "captures")
    }
    spans_df = jobs.learned_comment_extraction(spark, study_source)
    extracted_spans = spans_df.filter("kind != 'doubtful'").collect()

    def is_false_positive(row):
        span = re.escape(row.span)
        text = comments[row.capture_id].lower()
        is_measurement = re.search(
            rf"(trap |foot |notch #){span}\b|\b{span} ?(g|mm|ticks|cones|°c)\b", text
        )
        follows_marker = re.search(rf"(pv|scat)\W*{span}\b(?!.*{span})", text)
        return bool(is_measurement or row.kind == "time" and follows_marker)

    new_spans = [row for row in extracted_spans if row.is_new]
    assert len(new_spans) > 500 and sum(
        map(is_false_positive, extracted_spans)
    ) <= 0.0005 * len(new_spans)
    assert all(
        row.sample_time % 100 < 60 and row.sample_time < 2400
        for row in extracted_spans
        if row.kind == "time"
    )
