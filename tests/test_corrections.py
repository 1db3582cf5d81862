"""Tests that incremental updates produce the same tables however the changes are batched."""

import random
from datetime import date, datetime

import pytest

from samplelink import jobs
from samplelink.operators.linkage import Linker
from samplelink.schemas import SOURCE_SCHEMAS
from samplelink.sources.keyed_table import KeyedTable
from samplelink.statements import build_statement
from tests.comparing import assert_matches_statement, assert_same_rows, run_sql
from tests.scans import record_scans
from tests.tables import write_tables

DAY = date(2010, 6, 1)
EDIT_METADATA = dict(edited_at=datetime(2020, 1, 1))


def make_shuffled_batches(rows, num_batches=3):
    rows = random.Random(2).sample(rows, len(rows))
    return [rows[start::num_batches] for start in range(num_batches)]


@pytest.mark.parametrize(
    ("name", "table", "quarantine"),
    [
        ("captures_apply_edits", "capture_edits", "rejected_edits"),
        ("vial_records_upsert", "vial_records", "rejected_vial_records"),
    ],
)
def test_upserts_are_order_independent_and_idempotent(
    spark, odd_rows, odd_source, tmp_path, name, table, quarantine
):
    batches = make_shuffled_batches(odd_rows[table])
    for batch_index, batch in enumerate([*batches, batches[0]]):
        batch_source = write_tables(tmp_path / f"batch{batch_index}", **{table: batch})
        stored_df = getattr(jobs, name)(
            spark, {"captures": odd_source, table: batch_source}, tmp_path
        )
    assert_matches_statement(stored_df, name, odd_source)
    reasons = {
        row.reason for row in spark.read.parquet(str(tmp_path / quarantine)).collect()
    }
    assert "no_capture_id" in reasons and None not in reasons


@pytest.mark.parametrize(
    ("job", "stored", "key", "rebuilt"),
    [
        (
            jobs.vials_incremental_refresh,
            "comment_vials",
            ["capture_id", "vial_number"],
            "comment_vials",
        ),
        (
            jobs.links_incremental_refresh,
            "links",
            ["layout", "sample_id"],
            "link_decisions",
        ),
    ],
)
def test_incremental_refresh_matches_full_rebuild(
    spark, odd_rows, odd_source, tmp_path, job, stored, key, rebuilt
):
    source = dict.fromkeys(odd_rows, odd_source) | {"capture_edits": tmp_path / "log"}
    for batch in make_shuffled_batches(odd_rows["capture_edits"], 2):
        write_tables(tmp_path / "log", capture_edits=batch)
        assert not job(spark, source, tmp_path).isEmpty()
    assert job(spark, source, tmp_path).isEmpty()

    corrected_rows = run_sql(
        build_statement("captures_apply_edits"), odd_source
    ).to_pylist()
    rebuild_source = write_tables(
        tmp_path / "corrected", **(odd_rows | {"captures": corrected_rows})
    )
    table = KeyedTable(spark, str(tmp_path / stored), key)
    assert_same_rows(
        table.read().drop("sample_digest"),
        run_sql(build_statement(rebuilt), rebuild_source),
    )


def capture(capture_id, day=DAY, **fields):
    return dict(
        capture_id=capture_id, subject_id=capture_id, capture_date=day, **fields
    )


def test_refresh_skips_samples_sharing_no_key_with_an_edit(
    spark, monkeypatch, tmp_path
):
    sample_counts, original_search = [], Linker.search

    def search_spy(linker, samples, **kwargs):
        sample_counts.append(samples.select("sample_id").distinct().count())
        return original_search(linker, samples, **kwargs)

    monkeypatch.setattr(Linker, "search", search_spy)
    tables = dict.fromkeys(SOURCE_SCHEMAS, []) | dict(
        captures=[capture(n, grid=str(n)) for n in range(50)],
        capture_edits=[
            EDIT_METADATA | dict(edit_id=1, edit_kind="delete", capture_id=7)
        ],
        sheet_2010=[
            dict(sample_id=n, sample_date=DAY, grid=str(n), vial_id="V")
            for n in range(50)
        ],
    )
    changes_df = jobs.links_incremental_refresh(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        changes_df.select("sample_id", "new_match_rule"), [(7, "unmatched")]
    )
    assert max(sample_counts) == 1


def test_refresh_relinks_samples_when_captures_change_season(spark, tmp_path):
    upsert = EDIT_METADATA | dict(edit_kind="upsert")
    samples = [
        dict(sample_id=1, grid="A"),
        *[dict(sample_id=2, grid="B")] * 2,
        dict(sample_id=3),
    ]
    tables = dict.fromkeys(SOURCE_SCHEMAS, []) | dict(
        captures=[
            capture(1, grid="A"),
            capture(2, None),
            capture(3),
            capture(4),
            capture(4),
        ],
        capture_edits=[
            upsert | capture(1, date(2015, 6, 1), grid="A", edit_id=1),
            upsert | capture(2, grid="B", edit_id=2),
            EDIT_METADATA | dict(edit_id=3, edit_kind="delete", capture_id=3),
        ],
        sheet_2010=[sample | dict(sample_date=DAY, vial_id="V") for sample in samples],
    )
    changes_df = jobs.links_incremental_refresh(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        changes_df.select(
            "sample_id", "old_capture_id", "new_capture_id", "new_match_rule"
        ),
        [(1, 1, None, "unmatched"), (2, None, 2, "unique"), (3, 3, 4, "fallback")],
    )


def test_relinking_does_not_materialize_single_use_tables(spark, monkeypatch, tmp_path):
    tables = dict.fromkeys(SOURCE_SCHEMAS, []) | dict(
        captures=[capture(1), capture(1), capture(2), capture(None, grid="A")],
        capture_edits=[
            EDIT_METADATA | dict(edit_id=1, edit_kind="delete", capture_id=1),
            EDIT_METADATA | dict(edit_id=2, edit_kind="delete", capture_id=None),
        ],
        sheet_2010=[dict(sample_id=1, sample_date=DAY, vial_id="V")],
    )
    source = write_tables(tmp_path, **tables)
    writes = record_scans(monkeypatch)
    changes_df = jobs.links_incremental_refresh(spark, source)
    actual_df = changes_df.select(
        "old_capture_id", "old_match_rule", "new_capture_id", "new_match_rule"
    )
    assert_same_rows(actual_df, [(1, "fallback", 2, "unique")])
    assert len(writes) <= 10


def test_stored_links_reflect_inserted_updated_and_deleted_samples(
    spark, odd_rows, odd_source, tmp_path
):
    sheet_rows = odd_rows["sheet_2010"]
    initial_rows = sheet_rows[::3] + [
        row | {"grid": "mistyped"} for row in sheet_rows[1::3]
    ]
    initial_rows += [
        row | {"sample_id": 10**9 + n} for n, row in enumerate(sheet_rows[:20])
    ]
    source = write_tables(
        tmp_path / "earlier", **(odd_rows | {"sheet_2010": initial_rows})
    )
    jobs.links_incremental_refresh(spark, source, tmp_path)
    assert jobs.links_incremental_refresh(spark, odd_source, tmp_path).isEmpty()

    corrected_rows = run_sql(
        build_statement("captures_apply_edits"), odd_source
    ).to_pylist()
    rebuild_source = write_tables(
        tmp_path / "corrected", **(odd_rows | {"captures": corrected_rows})
    )
    stored_df = KeyedTable(
        spark, str(tmp_path / "links"), ["layout", "sample_id"]
    ).read()
    assert_same_rows(
        stored_df.drop("sample_digest"),
        run_sql(build_statement("link_decisions"), rebuild_source),
    )
