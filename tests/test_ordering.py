"""Tests that windows over sliced groups match standard Spark window functions."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lag, row_number, struct

from samplelink import jobs
from samplelink.operators.ordering import MAX_GROUP_ROWS, OrderedGroups
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.tables import make_df, write_tables


@pytest.fixture
def rows(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    choice = random.Random(3).choice
    records = [
        (
            choice(["hot"] * 8 + [None] * 4 + list("abcd")),
            choice([None, 1, 2, 3]),
            n,
            choice([0, 1, 5]),
        )
        for n in range(600)
    ]
    return make_df(spark, "owner string, day int, id int, amount int", records)


@pytest.mark.parametrize("group", [["owner"], []])
@pytest.mark.parametrize("max_group_rows", [0, 100, 1000])
def test_sliced_window_matches_standard_window(rows, group, max_group_rows):
    ordered = OrderedGroups.of(rows, group, ["day", "id"], max_group_rows)
    ordered = ordered.with_previous("before", ["day"]).with_running_total(
        "total", col("amount")
    )
    window = Window.partitionBy(*group).orderBy(asc_nulls_last("day"), "id")
    window_exprs = [lag(struct("day")), F.sum("amount"), row_number()]
    assert ordered.is_cut == (max_group_rows < 1000)
    assert_same_rows(
        ordered.with_number("n").rows,
        rows.select("*", *(expr.over(window) for expr in window_exprs)),
    )


def test_large_group_is_split_into_slices(rows):
    sliced_df = OrderedGroups.of(rows, ["owner"], ["day", "id"], 100).sliced
    assert (
        max(row["count"] for row in sliced_df.groupBy("_slice").count().collect())
        <= 100
    )


@pytest.fixture(scope="module")
def one_busy_animal(tmp_path_factory, odd_rows):
    """Edge-case tables plus one subject with over MAX_GROUP_ROWS captures and vials in a day."""
    rng = random.Random(3)
    skewed_captures = [
        dict(
            capture_id=10_000 + n,
            subject_id=1,
            capture_date=date(2015, 6, 1 + n // (2 * MAX_GROUP_ROWS)),
            tag_left=f"L{n // 3000}",
            tag_right=rng.choice(["R1"] * 500 + ["R2", None]),
            comments=f"PV K{n:05} PT {rng.randrange(7, 12)}:00",
        )
        for n in range(3 * MAX_GROUP_ROWS)
    ]
    source_dir = write_tables(tmp_path_factory.mktemp("busy"), **odd_rows)
    return write_tables(source_dir, captures=skewed_captures)


@pytest.mark.parametrize(
    "name",
    [
        "tag_history",
        "tag_lineage",
        "subject_sampling_history",
        "sample_row_numbers",
        "vial_conflict_summary",
    ],
)
def test_job_matches_sql_across_slices(spark, settings, one_busy_animal, name):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_matches_statement(
        getattr(jobs, name)(spark, one_busy_animal), name, one_busy_animal
    )
