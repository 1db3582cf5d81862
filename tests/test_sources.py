"""Tests for source table readers, CSV outputs and keyed tables."""

import itertools
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, raise_error

from samplelink import jobs
from samplelink.schemas import VIALS_SCHEMA
from samplelink.sources.csv_tables import (
    CsvOutput,
    IncompleteOutputError,
    read_csv,
    read_written_csv,
    write_csv,
)
from samplelink.sources.keyed_table import KeyedTable
from samplelink.sources.tables import FolderSource, MissingColumnError, read_table
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.tables import make_df, write_tables


@pytest.mark.parametrize(
    "job", [jobs.capture_snapshot, jobs.vials_full_run, jobs.stream_daily_effort]
)
def test_missing_column_fails_job(spark, odd_source, tmp_path, job):
    captures_df = read_table(spark, odd_source, "captures")
    captures_df.drop("tag_left").write.parquet(str(tmp_path / "captures.parquet"))
    with pytest.raises(
        MissingColumnError, match="captures lacks the columns: tag_left"
    ):
        job(spark, tmp_path)


def test_read_table_conforms_input_to_schema(spark, odd_source, tmp_path):
    captures_df = read_table(spark, odd_source, "captures")
    string_cols = [
        col(name).cast("string").alias(name.upper())
        for name in captures_df.columns[::-1]
    ]
    captures_df.select(lit(1).alias("extra"), *string_cols).write.orc(
        str(tmp_path / "captures.orc")
    )
    assert_same_rows(
        read_table(spark, FolderSource(str(tmp_path), "orc"), "captures"), captures_df
    )


def test_vial_records_can_be_read_from_csv(spark, odd_source, tmp_path):
    write_csv(
        read_table(spark, odd_source, "vial_records"), f"{tmp_path}/vial_records.csv"
    )
    result_df = jobs.deduplicate_vial_records(spark, FolderSource(str(tmp_path), "csv"))
    assert_matches_statement(result_df, "deduplicate_vial_records", odd_source)


def test_single_year_reload_overwrites_only_that_partition(spark, tmp_path):
    def write_captures(name, *ids_and_years):
        rows = [
            dict(capture_id=n, subject_id=1, capture_date=date(y, 6, 1))
            for n, y in ids_and_years
        ]
        return write_tables(tmp_path / name, captures=rows)

    jobs.capture_snapshot(
        spark, write_captures("old", (1, 2006), (2, 2007), (3, 2008)), tmp_path
    )
    updated_source = write_captures("new", (4, 2006), (5, 2007))
    jobs.capture_snapshot(spark, updated_source, tmp_path, only_year=2007)
    snapshot_df = jobs.capture_snapshot(spark, updated_source, tmp_path, only_year=2008)
    assert_same_rows(
        snapshot_df.select("capture_id", "capture_year"), [(1, 2006), (5, 2007)]
    )


def test_full_reload_removes_stale_partitions(spark, tmp_path):
    def load_snapshot(name, ids_and_years, **options):
        rows = [
            dict(capture_id=n, subject_id=1, capture_date=date(y, 6, 1))
            for n, y in ids_and_years
        ]
        source = write_tables(tmp_path / name, captures=rows)
        snapshot_df = jobs.capture_snapshot(spark, source, tmp_path, **options)
        return snapshot_df.select("capture_id", "capture_year")

    load_snapshot("mistyped", [(1, 2006), (2, 2081)])
    corrected = [(1, 2006), (2, 2018)]
    assert_same_rows(load_snapshot("corrected", corrected), corrected)
    assert_same_rows(load_snapshot("recent", corrected, first_year=2010), [(2, 2018)])


@pytest.mark.parametrize("null_text", ["", "NA"])
def test_csv_round_trips_special_characters(spark, tmp_path, null_text):
    tokens = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "🌲",
        "NA",
    ]
    texts = [
        "".join(parts)
        for n in range(5)
        for parts in itertools.product(tokens, repeat=n)
    ]
    texts += [None, 'long "text"\r\n' * 200_000]
    df = make_df(spark, "first string, last string", [(text, text) for text in texts])
    write_csv(df, f"{tmp_path}/out", null_text)
    trimmed = [(text or "").strip(" \t") for text in texts]
    expected = [
        (None, None) if text in ("", null_text) else (text, text) for text in trimmed
    ]
    for reader in (read_csv, read_written_csv):
        assert_same_rows(
            reader(spark, f"{tmp_path}/out", df.schema, null_text), expected
        )


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        ",".join(reversed(VIALS_SCHEMA.names)) + "\n1,2,3,4,5,6,7\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "list.csv"), VIALS_SCHEMA).collect()


def test_failed_write_leaves_output_incomplete(spark, tmp_path):
    output = CsvOutput("vials", VIALS_SCHEMA)
    vials_df = make_df(spark, VIALS_SCHEMA, [{"year": 2010}]).repartition(2)
    output.write(vials_df, tmp_path)
    with pytest.raises(Exception, match="disk full"):
        output.write(
            vials_df.withColumn("comments", raise_error("disk full").cast("string")),
            tmp_path,
        )
    with pytest.raises(IncompleteOutputError):
        output.read(spark, tmp_path)


@pytest.mark.parametrize("compact_after", [2, 20])
def test_keyed_table_upserts_and_deletes_all_rows_per_key(
    spark, tmp_path, compact_after
):
    def make_batch(*pairs):
        return make_df(spark, "key string, value int", pairs)

    table = KeyedTable(spark, str(tmp_path / "table"), ["key"], compact_after)
    assert not table.exists()
    table.merge(make_batch(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    table.merge(
        make_batch(("a", 3), (None, 2)),
        removed=make_batch(("b", 0), ("c", 0), ("absent", 0)),
    )
    table.merge(make_batch())
    table.merge(make_batch(("c", 4), ("c", 4)))
    assert_same_rows(table.read(), [("a", 3), ("c", 4), ("c", 4), (None, 2)])


def test_small_merges_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    def make_batch(start, end, value_expr="'small'"):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"{value_expr} AS value"
        )

    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    table.merge(make_batch(0, 5_000, "sha2(string(id), 256)"))
    table.merge(make_batch(0, 2), removed=make_batch(2, 5))
    table.merge(make_batch(2, 3), removed=make_batch(0, 1))
    table.merge(make_batch(1, 2, "'again'"))
    assert len(list(tmp_path.glob("*-snapshot"))) == 1 and any(
        tmp_path.glob("*-since-1")
    )
    assert_same_rows(table.read().filter("id < 5"), [(1, "again"), (2, "small")])

    table.merge(make_batch(5_000, 15_000, "sha2(string(id), 256)"))
    assert len(list(tmp_path.glob("*-snapshot"))) == 2
    assert table.read().count() == 14_997


def test_key_lookup_pushes_down_range_filter(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.merge(make_df(spark, "id long", [(None,), (1,), (5,), (6,), (7,), (9,)]))
    for lookup_keys in ([], [(None,)], [(None,), (1,)], [(5,), (7,)]):
        result_df = table.rows_of(make_df(spark, "id long", lookup_keys * 2))
        assert_same_rows(result_df, lookup_keys)
    scan = result_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert (
        "GreaterThanOrEqual(id,5), LessThanOrEqual(id,7)" in scan.metadata().toString()
    )


def test_failed_merge_leaves_table_unchanged(spark, settings, tmp_path):
    settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    ids_df = spark.range(8, numPartitions=4)
    table.merge(ids_df.selectExpr("id", "'old' AS value"))
    with pytest.raises(Exception, match="disk full"):
        table.merge(
            ids_df.selectExpr(
                "id", "IF(id = 7, raise_error('disk full'), 'bad') AS value"
            )
        )
    assert_same_rows(table.read(), [(n, "old") for n in range(8)])
    table.merge(ids_df.filter("id < 2").selectExpr("id", "'new' AS value"))
    assert_same_rows(table.read(), [(n, "new" if n < 2 else "old") for n in range(8)])
