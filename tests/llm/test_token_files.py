"""Tests for Huffman coding and lossless round trips through token files."""

import heapq
import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samplelink.llm.batches import lengths_to_offsets
from samplelink.llm.huffman import HuffmanCode, split_into_blocks
from samplelink.llm.queries import huffman_token_files
from samplelink.llm.token_files import read_token_files, write_token_files
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df, encode_token_ids
from tests.tables import read_rows


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6))
def test_length_limited_code_is_optimal(counts):
    lengths = HuffmanCode.for_counts(np.array(counts), 3).lengths
    valid_lengths = [
        candidate
        for candidate in product((1, 2, 3), repeat=len(counts))
        if sum(2**-n for n in candidate) <= 1
    ]
    assert tuple(lengths) in valid_lengths
    assert np.dot(counts, lengths) == min(
        np.dot(counts, candidate) for candidate in valid_lengths
    )


def test_loose_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(1).integers(1, 500, 3_000)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        cost += (merged_count := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged_count)
    assert np.dot(counts, HuffmanCode.for_counts(counts, 24).lengths) == cost


def test_assigns_canonical_codewords_by_length_and_id():
    code = HuffmanCode(np.array([2, 0, 1, 3, 3]))
    data, _, checkpoints = code.encode(
        np.array([2, 0, 3, 4]), np.array([0, 4]), block_ids=2
    )
    assert data.tolist() == [0b0_10_110_11, 0b1_0000000]
    assert checkpoints.tolist() == [0, 3]


def test_rejects_too_many_ids_for_length_limit():
    with pytest.raises(ValueError, match="9 ids"):
        HuffmanCode.for_counts(np.ones(9, int), 3)


@pytest.mark.parametrize(("n_ids", "max_bits"), [(1, 5), (40, 6), (40, 20)])
def test_blocks_decode_independently(n_ids, max_bits):
    code = HuffmanCode.for_counts(2 ** np.arange(n_ids), max_bits)
    sizes = np.array([1, 7, 8, 9, 100])
    ids = np.random.default_rng(2).integers(0, n_ids, sizes.sum())
    data, byte_offsets, checkpoints = code.encode(ids, lengths_to_offsets(sizes), 8)
    run_indices, block_starts = split_into_blocks(sizes, 8)
    for run_index, checkpoint, start, end in zip(
        run_indices, checkpoints, block_starts, [*block_starts[1:], len(ids)]
    ):
        bit_offset = np.array([8 * byte_offsets[run_index] + checkpoint])
        decoded = code.decode(data, bit_offset, np.array([end - start]))
        assert decoded.tolist() == ids[start:end].tolist()


def test_edge_case_rows_round_trip_in_id_order(spark, vocabulary, plain_ids, tmp_path):
    output_dir = str(tmp_path / "with space")
    write_token_files(
        make_documents_df(spark, EDGE_CASE_DOCS),
        output_dir,
        vocabulary,
        end_id=70_000,
        block_ids=5,
    )
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, bytes(row.ids)) for row in rows],
        [
            (doc_id, encode_token_ids([*plain_ids(text), 70_000]))
            for doc_id, text in EDGE_CASE_DOCS
        ],
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]


def test_empty_input_writes_readable_directory(spark, vocabulary, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), vocabulary, end_id=2)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_raises_on_incomplete_existing_or_corrupt_output(spark, vocabulary, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    docs_df = make_documents_df(spark, [(1, "some words to damage")])
    write_token_files(docs_df, str(tmp_path), vocabulary, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), vocabulary, end_id=2)
    (file,) = tmp_path.glob("*.huff")
    original_bytes = file.read_bytes()
    # Simulate corruption with a bit flip and a truncation.
    for corrupted_bytes in (
        original_bytes[:-1] + bytes([original_bytes[-1] ^ 0x80]),
        original_bytes[:-3],
    ):
        file.write_bytes(corrupted_bytes)
        with pytest.raises(Exception, match="is damaged"):
            read_token_files(spark, str(tmp_path)).collect()


def test_corpus_round_trips_at_under_ten_bits_per_token(
    spark, study_source, plain_ids, tmp_path
):
    expected, token_offset = [], 0
    for row in sorted(
        read_rows(study_source, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*plain_ids(row["text"]), 2]
        expected.append(
            (row["doc_id"], token_offset, len(ids), zlib.crc32(encode_token_ids(ids)))
        )
        token_offset += len(ids)
    assert_same_rows(huffman_token_files(spark, study_source, str(tmp_path)), expected)
    files = list(tmp_path.glob("*.huff"))
    assert (
        len(files) > 1
        and 8 * sum(file.stat().st_size for file in files) < 10 * token_offset
    )
