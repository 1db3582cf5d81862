"""Tests that sequence packing preserves tokens, respects capacity and reaches a local optimum."""

import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from samplelink.llm.bin_packing import pack_best_fit_decreasing, improve_packing
from samplelink.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from samplelink.llm.queries import packed_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df, encode_token_ids
from tests.tables import make_df, read_rows


def reference_pieces(doc_id, ids, capacity):
    ends = list(range(len(ids), 0, -capacity))[::-1]
    for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece_index, start, end - start, encode_token_ids(ids[start:end])


def validate_and_group_sequences(rows, capacity):
    """Group rows by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, total = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and total <= capacity
    return sequences


def test_local_search_uses_fewer_bins_than_best_fit():
    bins = pack_best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert bins == [[4, 4], [3, 3, 3], [3]]
    assert sorted(map(sorted, improve_packing(bins, 10))) == [[3, 3, 4], [3, 3, 4]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25))
@example([1, 1, 1, 1, 6, 6, 23, 25, 25])
def test_local_search_stops_at_lower_bound_or_local_optimum_of_squared_fill(lengths):
    bins = improve_packing([[length] for length in lengths], 30)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        0 < sum(items) <= 30 for items in bins
    )
    if 30 * (len(bins) - 1) < sum(lengths):
        return
    for target_bin, source_bin in permutations(bins, 2):
        for n_outgoing, n_incoming in [(0, 1), (1, 1), (2, 1), (1, 2)]:
            for outgoing in combinations(target_bin, n_outgoing):
                gains = [
                    sum(incoming) - sum(outgoing)
                    for incoming in combinations(source_bin, n_incoming)
                ]
                assert sum(target_bin) < sum(source_bin) or not any(
                    0 < gain <= 30 - sum(target_bin) for gain in gains
                )


def test_local_search_closes_a_third_of_best_fit_gap_on_hard_instance():
    rng = Random(1)
    lengths = [rng.randint(400, 900) for _ in range(3_000)]
    initial_bins = pack_best_fit_decreasing(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    assert len(improve_packing(initial_bins, 2048)) - lower_bound < 2 / 3 * (
        len(initial_bins) - lower_bound
    )


def brute_force_min_sequences(lengths, capacity, fills=()):
    """Return the minimum sequence count by trying each piece in every open or new sequence."""
    if not lengths:
        return len(fills)
    candidates = {
        tuple(sorted([*fills[:i], fill + lengths[0], *fills[i + 1 :]]))
        for i, fill in enumerate([*fills, 0])
        if fill + lengths[0] <= capacity
    }
    return min(
        brute_force_min_sequences(lengths[1:], capacity, next_fills)
        for next_fills in candidates
    )


def test_packing_is_near_optimal_on_small_instances():
    rng, excess = Random(4), []
    for _ in range(200):
        lengths = [rng.randint(6, 16) for _ in range(9)]
        excess.append(
            len(improve_packing(pack_best_fit_decreasing(lengths, 30), 30))
            - brute_force_min_sequences(lengths, 30)
        )
    assert set(excess) <= {0, 1} and sum(excess) <= 4


def test_packs_and_assembles_edge_case_rows(spark, vocabulary, plain_ids):
    rows = [*EDGE_CASE_DOCS, (20, " a" * 63), (21, " a" * 64)]
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows), vocabulary, end_id=0, capacity=64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'own' AS offset"), 64, lane_pieces=500
    )
    packed_rows = packed_df.collect()
    expected = [
        piece
        for doc_id, text in rows
        for piece in reference_pieces(doc_id, [*plain_ids(text), 0], 64)
    ]
    assert_same_rows([(*row[:4], bytes(row.ids)) for row in packed_rows], expected)
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"),
        [
            (sequence_id, b"".join(row.ids for row in sequence_rows))
            for sequence_id, sequence_rows in validate_and_group_sequences(
                packed_rows, 64
            ).items()
        ],
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark, vocabulary):
    assert pack_pieces(
        tokenize_and_split(make_documents_df(spark, []), vocabulary, end_id=0)
    ).isEmpty()
    with pytest.raises(Exception, match="from 1 to 8 tokens"):
        pack_pieces(make_df(spark, "length long", [(9,)]), 8).collect()


def test_corpus_packing_is_close_to_lower_bound(spark, study_source, plain_ids):
    rows = packed_pieces(spark, study_source).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for doc in read_rows(study_source, "documents")
        for piece in reference_pieces(doc["doc_id"], [*plain_ids(doc["text"]), 0], 2048)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        len(validate_and_group_sequences(rows, 2048))
        < sum(row.length for row in rows) / 2048 + 2
    )
