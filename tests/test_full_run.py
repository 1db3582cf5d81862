"""End-to-end tests for pipeline outputs, restart after failure, and the CLI."""

from dataclasses import replace

import pytest

from samplelink import cli, jobs
from samplelink.plans.links.deciding import AmbiguousLinkError
from samplelink.plans.vials import outputs
from samplelink.sources.csv_tables import CsvOutput, IncompleteOutputError
from samplelink.study import DEFAULT_STUDY
from tests.comparing import assert_matches_statement
from tests.scans import record_scans, count_table_scans
from tests.tables import write_tables


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def writes(monkeypatch):
    """Record the name of each output written, and fail the job after any in ``stop_after``."""

    class WriteLog(list):
        stop_after = ()

    write_log = WriteLog()
    original_write = CsvOutput.write

    def write_spy(output, df, output_dir):
        original_write(output, df, output_dir)
        write_log.append(output.name)
        if output.name in write_log.stop_after:
            raise SimulatedFailure

    monkeypatch.setattr(CsvOutput, "write", write_spy)
    return write_log


def test_restart_resumes_after_last_completed_stage(
    spark, odd_source, tmp_path, writes
):
    for name in ("report_unmatched", "vials_deduplicated"):
        writes.stop_after = [name]
        with pytest.raises(SimulatedFailure):
            jobs.vials_full_run(spark, odd_source, tmp_path)
    writes.stop_after = ()
    summary_df = jobs.vials_full_run(spark, odd_source, tmp_path)
    output_names = (
        "vials_database",
        "report_unmatched",
        "vials_deduplicated",
        "vials_final",
    )
    assert [writes.count(name) for name in output_names] == [1, 2, 2, 1]
    assert_matches_statement(summary_df, "vials_full_run", odd_source)
    assert_matches_statement(
        outputs.FINAL_OUTPUT.read(spark, tmp_path), "vials_final", odd_source
    )

    writes.clear()
    (tmp_path / "vials_deduplicated" / "_SUCCESS").unlink()
    jobs.vials_full_run(spark, odd_source, tmp_path)
    assert writes == ["vials_deduplicated", "vials_final"]

    writes.clear()
    summary_df = jobs.vials_full_run(spark, odd_source, tmp_path)
    assert len(writes) == 7
    assert_matches_statement(summary_df, "vials_full_run", odd_source)


def test_link_outputs_share_scans_of_captures_table(
    spark, odd_rows, monkeypatch, tmp_path
):
    source = write_tables(tmp_path / "source", **odd_rows)
    scans = record_scans(monkeypatch)
    summary_df = jobs.vials_full_run(spark, source, tmp_path)
    assert_matches_statement(summary_df, "vials_full_run", source)
    # Two scans for comments, three for link decisions, one for both reports, one for comment lookup.
    assert count_table_scans("captures", scans) == 7


def test_restart_detects_source_changes(spark, odd_rows, tmp_path, writes):
    source = write_tables(tmp_path / "source", **dict.fromkeys(odd_rows, []))
    writes.stop_after = ["report_unmatched"]
    with pytest.raises(SimulatedFailure):
        jobs.vials_full_run(spark, source, tmp_path)
    write_tables(source, captures=odd_rows["captures"])
    writes.stop_after = ()
    assert_matches_statement(
        jobs.vials_full_run(spark, source, tmp_path), "vials_full_run", source
    )
    assert writes.count("vials_database") == 2


@pytest.mark.parametrize("job", [jobs.vials_combined, jobs.vials_final])
def test_strict_run_writes_violations_report_to_output_dir(
    spark, odd_source, tmp_path, job
):
    with pytest.raises(AmbiguousLinkError, match=f"{tmp_path}/report_violations"):
        job(spark, odd_source, tmp_path, study=replace(DEFAULT_STUDY, strict=True))


def test_stage_rejects_stale_input(spark, empty_source, odd_source, tmp_path):
    jobs.vials_full_run(spark, empty_source, tmp_path, stages=["extract", "link"])
    summary_df = jobs.vials_full_run(spark, empty_source, tmp_path, stages=["extract"])
    assert [row.output_name for row in summary_df.collect()] == ["vials_database"]
    with pytest.raises(IncompleteOutputError, match="needs stage link"):
        jobs.vials_full_run(spark, empty_source, tmp_path, stages=["deduplicate"])
    with pytest.raises(IncompleteOutputError, match="needs stage extract"):
        jobs.vials_full_run(spark, odd_source, tmp_path, stages=["link"])
    with pytest.raises(ValueError, match="unknown stages"):
        jobs.vials_full_run(spark, empty_source, tmp_path, stages=["polish"])


def test_stages_read_published_upstream_outputs(spark, odd_source, tmp_path):
    jobs.vials_database(spark, odd_source, tmp_path)
    combined_df = jobs.vials_combined(spark, odd_source, tmp_path, input_dir=tmp_path)
    assert_matches_statement(combined_df, "vials_combined", odd_source)
    jobs.vials_deduplicated(spark, "unread", tmp_path, input_dir=tmp_path)
    final_df = jobs.vials_final(spark, "unread", tmp_path, input_dir=tmp_path)
    assert_matches_statement(final_df, "vials_final", odd_source)

    def read_csv_text(name):
        return "".join(
            path.read_text("utf-8") for path in (tmp_path / name).glob("*.csv")
        )

    assert read_csv_text("vials_final").startswith("subject_id,capture_id,year,")
    assert ",NA," in read_csv_text("vials_combined") and ",NA," not in read_csv_text(
        "vials_final"
    )


def test_cli_forwards_options_to_jobs(spark, odd_source, tmp_path, capsys):
    cli.main(
        [
            "comment_shapes",
            "--source",
            odd_source,
            "--top",
            "1",
            "--result",
            f"{tmp_path}/top",
        ]
    )
    assert {
        row.shape_rank for row in spark.read.parquet(f"{tmp_path}/top").collect()
    } == {1}
    base_args = [
        "vials_full_run",
        "--source",
        odd_source,
        "--output-dir",
        str(tmp_path),
    ]
    cli.main([*base_args, "--stages", "extract", "--strict"])
    assert "vials_database" in capsys.readouterr().out
    assert outputs.DATABASE_OUTPUT.is_finished(spark, tmp_path)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs.__all__)
