"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

import random
from datetime import date

import pytest

from samplelink import jobs
from samplelink.statements import build_statement
from samplelink.streaming import samples
from tests.comparing import assert_same_rows, run_sql
from tests.tables import write_tables
from tests.test_lab_files import get_current_samples
from tests.test_plans import get_final_plan

STREAMED_TABLES = {
    "stream_vial_extraction": ["captures"],
    "stream_daily_effort": ["captures"],
    "stream_link_samples": ["sheet_2009_2011"],
    "stream_sample_capture_pairs": ["captures", "sheet_2010"],
    "stream_vial_conflicts": ["vial_records"],
    "stream_lab_file_intake": ["lab_files"],
}


def delete_last_commit(output_dir):
    """Simulate a crash after a micro-batch is written but before it is committed."""
    (commits_dir,) = output_dir.glob("*_checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_after_restart_and_replay(
    spark, odd_rows, odd_source, tmp_path, name
):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    source = dict.fromkeys(odd_rows, odd_source) | dict.fromkeys(
        STREAMED_TABLES[name], inbox_dir
    )

    def write_input_batch(batch_index):
        for table in STREAMED_TABLES[name]:
            rows = random.Random(4).sample(odd_rows[table], len(odd_rows[table]))
            write_tables(inbox_dir, **{table: rows[batch_index::3]})

    write_input_batch(0)
    write_input_batch(1)
    getattr(jobs, name)(spark, source, output_dir, files_per_batch=1)
    delete_last_commit(output_dir)
    write_input_batch(2)
    write_tables(inbox_dir, **dict.fromkeys(STREAMED_TABLES[name], []))
    result_df = getattr(jobs, name)(spark, source, output_dir, files_per_batch=1)

    if name == "stream_lab_file_intake":
        assert_same_rows(result_df, get_current_samples(odd_rows["lab_files"]))
    else:
        assert_same_rows(result_df, run_sql(build_statement(name), odd_source))
    if name == "stream_link_samples":
        for report in ("report_unmatched", "report_ambiguous"):
            report_df = spark.read.csv(
                f"{output_dir}/streamed_{report}",
                header=True,
                multiLine=True,
                escape='"',
            )
            sql = f"SELECT sample_id::VARCHAR FROM ({build_statement(report)}) WHERE layout = '2009_2011'"
            assert_same_rows(report_df.select("sample_id"), run_sql(sql, odd_source))


@pytest.fixture
def kept(monkeypatch):
    """Record the DataFrames the sample streams checkpoint, including all reads of stored rows."""
    dfs, original_checkpoint = [], samples.checkpoint
    monkeypatch.setattr(
        samples, "checkpoint", lambda df: dfs.append(df) or original_checkpoint(df)
    )
    return dfs


def test_linking_pushes_down_batch_dates_to_captures_scan(spark, tmp_path, kept):
    days = [date(2009, 5, 1), date(2011, 8, 2), date(1999, 1, 1), None]
    sheet = [
        dict(sample_id=n, sample_date=d, sheet_year=2009, vial_id="V")
        for n, d in enumerate(days)
    ]
    captures = [dict(capture_id=1, subject_id=1, capture_date=days[0])]
    jobs.stream_link_samples(
        spark, write_tables(tmp_path, captures=captures, sheet_2009_2011=sheet)
    )
    assert "In(capture_date, [2009-05-01,2011-08-02])" in get_final_plan(kept[0])


def test_pairing_reads_only_buffered_partitions_for_batch_dates(spark, tmp_path, kept):
    days = [date(2010, month, 1) for month in (4, 6, 9)]
    captures = [
        dict(capture_id=n, subject_id=n, capture_date=day) for n, day in enumerate(days)
    ]
    source = write_tables(tmp_path, captures=captures, sheet_2010=[])
    jobs.stream_sample_capture_pairs(spark, source, tmp_path / "out")
    write_tables(
        source,
        sheet_2010=[
            dict(sample_id=n, sample_date=days[n], vial_id="V") for n in (0, 2)
        ],
    )
    assert (
        jobs.stream_sample_capture_pairs(spark, source, tmp_path / "out").count() == 2
    )
    scanned_partitions = {path.split("/")[-3] for path in kept[-1].inputFiles()}
    assert scanned_partitions == {"sample_date=2010-04-01", "sample_date=2010-09-01"}


def test_stream_does_not_modify_session_conf(spark, odd_source, monkeypatch):
    for method_name in ("set", "unset"):
        monkeypatch.delattr(type(spark.conf), method_name)
    assert not jobs.stream_daily_effort(spark, odd_source).isEmpty()
