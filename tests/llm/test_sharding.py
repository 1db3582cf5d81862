"""Tests that shards are balanced by bytes, tokens and rows, and contain every row exactly once."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, regexp_count

from samplelink.llm.queries import balanced_shards
from samplelink.llm.sharding import (
    LOAD_WEIGHTS,
    assign_shards,
    assign_bins,
    read_shards,
    write_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df
from tests.tables import read_rows


def words():
    return regexp_count("text", lit(r"\S+"))


def compute_relative_ranges(loads):
    """Return (max - min) / mean across shards for each load dimension."""
    return np.ptp(loads, axis=0) / np.mean(loads, axis=0)


def collect_shard_loads(sharded_df):
    aggregations = F.sum(octet_length("text") + 1), F.sum(words()), count("*")
    return [row[1:] for row in sharded_df.groupBy("shard").agg(*aggregations).collect()]


def assert_contiguous_in_id_order(rows):
    ids_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(ids_by_shard[row.shard])
        ids_by_shard[row.shard].append(-np.inf if row.doc_id is None else row.doc_id)
    assert all(ids == sorted(ids) for ids in ids_by_shard.values())


def test_assigns_each_demand_to_bin_with_max_dot_product():
    residual = np.array([[10.0, 4.0], [7.0, 9.0]])
    demands = np.array([[4.0, 0.0], [3.0, 1.0], [1.0, 0.0], [0.0, 1.0]])
    assert assign_bins(demands, residual).tolist() == [0, 1, 0, 1]


@pytest.mark.parametrize("lane_groups", [400, 50_000])
def test_balances_uncorrelated_loads_simultaneously(spark, lane_groups):
    rng = np.random.default_rng(1)
    sizes = zip(rng.lognormal(4, 1, 3_000).astype(int), rng.choice([1, 30], 3_000))
    rows = [
        (n, f"{n} " + ("x" * word_length + " ") * n_words)
        for n, (n_words, word_length) in enumerate(sizes)
    ]
    rows += [(10_000 + n, rows[n % 20][1]) for n in range(100)]
    sharded_df = assign_shards(
        make_documents_df(spark, rows), 8, words(), lane_groups=lane_groups
    )
    assert (
        len(loads := collect_shard_loads(sharded_df)) == 8
        and compute_relative_ranges(loads).max() < 0.03
    )
    assert sharded_df.select("text", "shard").distinct().count() == 3_000


def test_splits_duplicate_group_exceeding_shard_capacity(spark):
    rows = [
        (n, "the same text" if n % 3 == 0 else f"text {n:08}") for n in range(6_000)
    ]
    assert (
        compute_relative_ranges(
            collect_shard_loads(
                assign_shards(make_documents_df(spark, rows), 8, words())
            )
        ).max()
        < 0.03
    )


def test_colocates_duplicates_within_byte_capacity_regardless_of_row_count(spark):
    rows = [(n, f"ordinary text {n} " * 20) for n in range(3_000)]
    rows += [(3_000 + n, "same") for n in range(5_000)]
    sharded_df = assign_shards(make_documents_df(spark, rows), 16, words())
    assert sharded_df.filter("text = 'same'").select("shard").distinct().count() == 1
    assert compute_relative_ranges(collect_shard_loads(sharded_df))[0] < 0.05


def test_shard_assignment_matches_greedy_reference(spark):
    texts = [("x" * (1 + n % 7) + " " * (n % 3 + 1)) * 200 for n in range(60)]
    texts = [text[: 200 + 3 * n] for n, text in enumerate(texts)]
    loads = {text: np.array([len(text) + 1, len(text.split()), 1]) for text in texts}
    capacity = sum(loads.values()) / 4
    shard_loads = [0] * 4
    expected = []
    for text in sorted(texts, key=len, reverse=True):
        scores = [
            sum(LOAD_WEIGHTS**2 * loads[text] * (capacity - shard_load) / capacity**2)
            for shard_load in shard_loads
        ]
        shard = scores.index(max(scores))
        shard_loads[shard] = shard_loads[shard] + loads[text]
        expected.append((text, shard))
    sharded_df = assign_shards(
        make_documents_df(spark, list(enumerate(texts))), 4, words()
    )
    assert_same_rows(sharded_df.select("text", "shard"), expected)


def test_each_file_stores_a_contiguous_slot_range(spark, tmp_path):
    sharded_df = spark.range(2_000).selectExpr(
        "id * id * id AS doc_id", "int(id % 2) AS shard"
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    for shard in (0, 1):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(1_000))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_writes_every_row_exactly_once(spark, tmp_path, rows, no_broadcasts):
    docs_df = make_documents_df(spark, rows)
    write_shards(assign_shards(docs_df, 3, words()), f"{tmp_path}/shards")
    written_df = read_shards(spark, f"{tmp_path}/shards")
    assert_same_rows(written_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
    assert_contiguous_in_id_order(written_df.collect())


def test_corpus_shards_are_balanced_by_bytes_tokens_and_rows(
    spark, study_source, plain_ids
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(study_source, "documents")}
    rows = balanced_shards(spark, study_source).collect()
    loads = np.zeros((16, 3))
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
            for doc_id, text in texts.items()
        ],
    )
    assert_contiguous_in_id_order(rows)
    for row in rows:
        loads[row.shard] += row.size, len(plain_ids(texts[row.doc_id])), 1
    assert np.all(
        compute_relative_ranges(loads) < [0.01, 0.05, 0.1]
    ), compute_relative_ranges(loads)
