"""Tests that JDBC reads use balanced range partitions and fetch each table once per run."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from samplelink import jobs
from samplelink.functions.dates import YearRange
from samplelink.plans.vials import outputs
from samplelink.schemas import SOURCE_SCHEMAS
from samplelink.sources.csv_tables import CsvOutput
from samplelink.sources.tables import JdbcSource, pinned, read_table
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.databases import derby, execute, get_fetch_predicates

NUM_ROWS = 8_000
SPARSE_ID_EXPRS = {
    "one outlier": "IF(id = 0, 999999999999999, id)",
    "both ends of the type": f"CASE id WHEN 0 THEN {-(2**63)} WHEN 1 THEN {2**63 - 1} ELSE id END",
    "far series": "(id % 3 - 1) * 1000000000000 + id * (1 + id % 3 * 500)",
    "ever wider gaps": "id + bigint(pow(1.005, id))",
}
CAPTURE_TABLES = ("captures", "captures_2012")


def count_rows_per_partition(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def make_range_df(spark, table: str, **column_exprs: str):
    select_exprs = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    return spark.range(NUM_ROWS).selectExpr(*select_exprs).to(SOURCE_SCHEMAS[table])


@pytest.mark.parametrize("ids", SPARSE_ID_EXPRS)
def test_sparse_ids_produce_balanced_partitions(spark, ids):
    captures_df = make_range_df(spark, "captures", capture_id=SPARSE_ID_EXPRS[ids])
    jdbc_df = read_table(
        spark, JdbcSource(derby(spark, captures=captures_df), connections=8), "captures"
    )
    sizes = count_rows_per_partition(jdbc_df)
    assert len(sizes) == 8 and max(sizes) < 1.07 * NUM_ROWS / 8
    assert_same_rows(jdbc_df, captures_df)


@pytest.mark.parametrize("hot", ["NULL", "4000"])
def test_skewed_key_is_split_by_next_column(spark, hot):
    records_df = make_range_df(
        spark,
        "vial_records",
        subject_id=f"IF(id % 3 = 0, {hot}, id)",
        capture_id="nullif(id, 3)",
    )
    database = JdbcSource(
        derby(spark, vial_records=records_df), connections=4, range_rows=500
    )
    copied_df = database.copy(spark, "vial_records")
    sizes = [
        row["count"]
        for row in copied_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert max(sizes) < 600
    assert_same_rows(copied_df, records_df)
    assert read_table(spark, database, "vial_records").rdd.getNumPartitions() <= 4


def test_partitions_are_balanced_within_year_filter(spark):
    date_expr = "make_date(2000 + int(id / 500), 6, 1)"
    captures_df = make_range_df(
        spark, "captures", capture_id="id", capture_date=date_expr
    )
    database = JdbcSource(derby(spark, captures=captures_df), connections=4)
    for years, total in [(YearRange(2014), 1_000), (YearRange(2003, 2003), 500)]:
        sizes = count_rows_per_partition(read_table(spark, database, "captures", years))
        assert sum(sizes) == total and max(sizes) < 1.1 * total / 4
    assert database.copy(spark, "captures", YearRange(2030)).isEmpty()


def test_rows_inserted_after_partition_planning_are_read_once(spark):
    url = derby(
        spark, captures=make_range_df(spark, "captures", capture_id="nullif(2 * id, 0)")
    )
    jdbc_df = read_table(spark, JdbcSource(url, connections=5), "captures")
    execute(
        spark,
        url,
        "INSERT INTO raw_captures (capture_id) VALUES -7, 3201, 999999, NULL",
    )
    expected = [None, *range(2, 2 * NUM_ROWS, 2), -7, 3201, 999999, None]
    assert_same_rows(jdbc_df.select("capture_id"), zip(expected))


def test_reads_and_filters_table_without_integer_or_date_columns(spark):
    date_expr = "make_date(2000 + int(id % 8), 6, 1)"
    captures_df = make_range_df(
        spark, "captures", capture_id="id", capture_date=date_expr
    )
    string_df = captures_df.select(
        [col(name).cast("string") for name in captures_df.columns]
    )
    jdbc_df = read_table(
        spark, JdbcSource(derby(spark, captures=string_df)), "captures", YearRange(2006)
    )
    assert_same_rows(jdbc_df, captures_df.filter("year(capture_date) >= 2006"))


@pytest.fixture
def database(spark, odd_source):
    tables = {table: read_table(spark, odd_source, table) for table in CAPTURE_TABLES}
    return JdbcSource(derby(spark, **tables), connections=3)


def make_mixed_source(database, source_dir):
    return dict.fromkeys(SOURCE_SCHEMAS, source_dir) | dict.fromkeys(
        CAPTURE_TABLES, database
    )


def test_full_run_fetches_each_row_once_and_ignores_later_changes(
    spark, database, odd_source, tmp_path, monkeypatch
):
    original_write = CsvOutput.write

    def update_source_after_first_stage(output, df, output_dir):
        original_write(output, df, output_dir)
        if output is outputs.DATABASE_OUTPUT:
            execute(spark, database.url, "UPDATE raw_captures SET subject_id = NULL")

    monkeypatch.setattr(CsvOutput, "write", update_source_after_first_stage)
    summary_df = jobs.vials_full_run(
        spark, make_mixed_source(database, odd_source), tmp_path
    )
    assert_matches_statement(summary_df, "vials_full_run", odd_source)
    assert_matches_statement(
        outputs.FINAL_OUTPUT.read(spark, tmp_path), "vials_final", odd_source
    )
    for table in CAPTURE_TABLES:
        predicates = get_fetch_predicates(spark, database.url, table)
        assert len(predicates) == len(set(predicates)) == 3 and all(
            "2006-01-01" in predicate for predicate in predicates
        )


def test_jobs_that_reuse_captures_fetch_them_once(spark, database, odd_source):
    def run_and_count_fetches(job_name):
        # A per-job table alias identifies each job's queries in the log.
        aliased_database = replace(
            database,
            relations={table: f"{table} {job_name}" for table in CAPTURE_TABLES},
        )
        result_df = getattr(jobs, job_name)(
            spark, make_mixed_source(aliased_database, odd_source)
        )
        assert_matches_statement(result_df, job_name, odd_source)
        return max(
            len(get_fetch_predicates(spark, database.url, relation))
            for relation in aliased_database.relations.values()
        )

    job_names = """
        apply_link_reviews link_block_profile link_quality_by_observer links_incremental_refresh
        recover_missing_subjects repair_worklist sample_accounting sampling_effort_rollup
        sheet_database_crosscheck subject_sampling_history tag_history validate_vial_records
        vial_conflict_origins vials_database vials_external vials_final missed_vial_mentions
    """.split()
    with ThreadPoolExecutor(6) as pool:
        assert dict(
            zip(job_names, pool.map(run_and_count_fetches, job_names))
        ) == dict.fromkeys(job_names, 3)


def test_existing_snapshot_is_stable_and_new_snapshot_sees_changes(spark, database):
    snapshot = pinned(database)
    initial_fingerprint = snapshot.fingerprint(spark, "captures")
    assert pinned(database).fingerprint(spark, "captures") == initial_fingerprint
    execute(spark, database.url, "UPDATE raw_captures SET grid = obs, obs = grid")
    assert pinned(snapshot).fingerprint(spark, "captures") == initial_fingerprint
    assert pinned(database).fingerprint(spark, "captures") != initial_fingerprint
