"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from samplelink import jobs
from samplelink.statements import list_statement_names, build_statement
from tests.comparing import assert_matches_statement, assert_same_rows, run_sql

JOBS_WITH_SQL = sorted(list_statement_names() & set(jobs.__all__))
JOBS_WITHOUT_SQL = sorted(set(jobs.__all__) - list_statement_names())


@pytest.fixture(scope="module")
def sources(study_source, odd_source, empty_source):
    return {"study": study_source, "odd": odd_source, "empty": empty_source}


@pytest.fixture(scope="module")
def runs(request, spark, sources):
    """Run the jobs for all selected tests concurrently, since small jobs leave most cores idle."""

    def run_job(job_name, source_name):
        return getattr(jobs, job_name)(spark, sources[source_name]).toArrow()

    selected_tests = [
        test for test in request.session.items if "runs" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["study", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_statement(runs, sources, name, tables):
    assert_matches_statement(runs[name, tables].result(), name, sources[tables])


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_statement_handles_empty_tables(runs, name, tables):
    expected = [("total", None, None, 0, 0)] if name == "approx_subject_counts" else []
    assert_same_rows(runs[name, tables].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_statement_returns_rows_for_edge_case_tables(odd_source, name):
    assert run_sql(build_statement(name), odd_source).num_rows > 0


def test_edge_case_tables_cover_all_match_rules_and_tiers(odd_source):
    decisions = run_sql(build_statement("link_decisions"), odd_source)
    assert len(set(decisions["match_rule"].to_pylist())) == 10
    assert set(decisions["match_tier"].to_pylist()) == {None, 1, 2, 3}
