"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from samplelink import jobs
from samplelink.plans.effort.estimates import QUANTILES
from tests.tables import read_rows, write_tables


@pytest.fixture(scope="module")
def large_source(tmp_path_factory):
    """Write enough rows per group, across enough files, to make the sketches compress and merge."""
    source_dir = tmp_path_factory.mktemp("large")
    rng = Random(6)
    for part in range(4):
        captures = [
            dict(
                capture_id=part * 30_000 + n,
                subject_id=rng.randrange(70_000),
                grid=rng.choice("AAB"),
                capture_date=date(rng.choice([2010, 2011]), 6, 1),
                wgt=rng.gauss(250, 30),
            )
            for n in range(30_000)
        ]
        vial_ids = [f"V{int(rng.paretovariate(0.1))}" for _ in range(30_000)]
        write_tables(
            source_dir,
            captures=captures,
            vial_records=[{"vial_id": vial_id} for vial_id in vial_ids],
        )
    return str(source_dir)


@pytest.fixture(params=["study", "odd", "large"])
def source(request):
    return request.getfixturevalue(f"{request.param}_source")


def read_captures_with_grid_and_date(source):
    return [
        row
        for row in read_rows(source, "captures")
        if None not in (row["grid"], row["capture_date"])
    ]


def test_approx_subject_counts_are_within_tolerance(spark, source):
    groups = defaultdict(list)
    for row in read_captures_with_grid_and_date(source):
        grid, year = row["grid"], row["capture_date"].year
        if row["subject_id"] is not None:
            for key in (
                ("grid_year", grid, year),
                ("grid", grid, None),
                ("year", None, year),
                ("total", None, None),
            ):
                groups[key].append(row["subject_id"])
    estimates = jobs.approx_subject_counts(spark, source).collect()
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for row in estimates:
        exact_count = len(set(groups[row[:3]]))
        assert row.capture_count == len(groups[row[:3]])
        assert row.subject_estimate >= 1
        assert abs(row.subject_estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_weight_quantiles_are_within_rank_tolerance(spark, source):
    groups = defaultdict(list)
    for row in read_captures_with_grid_and_date(source):
        if (row["wgt"] or 0) > 0:
            groups[row["grid"], row["capture_date"].year].append(row["wgt"])
    estimates = jobs.approx_weight_quantiles(spark, source).collect()
    assert Counter(row[:2] for row in estimates) == Counter(groups.keys())
    for row in estimates:
        weights = sorted(groups[row[:2]])
        tolerance = 0.005 * len(weights) + 1
        assert row.weight_count == len(weights) and list(row[3:]) == sorted(row[3:])
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(weights, row[name]) + 1
            max_rank = bisect_right(weights, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(weights)
                <= max_rank + tolerance
            )


def test_frequent_vial_ids_match_exact_counts(spark, source):
    vial_ids = [row["vial_id"] for row in read_rows(source, "vial_records")]
    counts = Counter(
        vial_id.strip(" \t") for vial_id in vial_ids if vial_id is not None
    )
    total = counts.total()
    expected = {
        (vial_id, count, total)
        for vial_id, count in counts.items()
        if count * 1000 >= total
    }
    assert {
        tuple(row) for row in jobs.approx_frequent_vial_ids(spark, source).collect()
    } == expected
