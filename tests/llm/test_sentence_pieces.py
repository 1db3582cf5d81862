"""Tests for the backtracking encoder against naive BPE, and the codec against SentencePiece."""

import os
import struct
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from samplelink.llm.backtracking import BacktrackingEncoder
from samplelink.llm.piece_codec import PieceCodec, read_normalizer_config
from samplelink.llm.queries import piece_round_trip
from samplelink.llm.sentence_pieces import (
    DEFAULT_MODEL_FILE,
    PieceModel,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df
from tests.tables import make_df, read_rows

# Serialized protobuf fields that override or extend a model when appended to its file.
NO_OVERRIDES = b""
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
REMOVE_EXTRA_WHITESPACE = b"\x1a\x02\x20\x01"
KEEP_EXTRA_WHITESPACE = b"\x1a\x02\x20\x00"
UNIGRAM_MODEL_TYPE = b"\x12\x02\x18\x01"
BPE_MODEL_TYPE = b"\x12\x02\x18\x02"
USER_DEFINED_PIECE = b"\x0a\x07\x0a\x03<x>\x18\x04"
UNUSED_PIECE = b"\x0a\x07\x0a\x03<x>\x18\x05"


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(definition):
    return SentencePieceProcessor(model_proto=definition)


def merged(text, scores):
    def enumerate_pairs(parts):
        return enumerate(map("".join, pairwise(parts)))

    parts = list(text)
    while candidates := [
        (-scores[pair], i) for i, pair in enumerate_pairs(parts) if pair in scores
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 6), max_size=30
    ),
    st.text("aabbc", max_size=60),
)
def test_backtracking_matches_naive_bpe_including_ties(scores, text):
    assert BacktrackingEncoder(scores).split(text) == merged(text, scores)


def test_compatibility_checks_stay_linear_under_full_backtracking():
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 2_001)))
    encoder = BacktrackingEncoder({a + b: i for i, (a, b) in enumerate(pairwise(text))})
    pieces = encoder.split(text)
    assert pieces[:2] == [text[0], text[1:3]] and len(pieces) == 1_001
    assert sum(encoder.is_compatible.cache_info()[:2]) < 4 * len(text)


@pytest.mark.parametrize(
    "change",
    [NO_OVERRIDES, NO_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACE, USER_DEFINED_PIECE],
)
def test_codec_matches_sentencepiece_on_synthetic_texts_and_ids(definition, change):
    codec = PieceCodec(definition + change)
    rng = Random(1)
    processor = SentencePieceProcessor(model_proto=definition + change)
    pieces = processor.id_to_piece(list(range(len(processor))))
    edge_cases = [
        " ",
        "  ",
        "▁",
        "\n",
        "\t",
        "\0",
        "é",
        "e\u0301",
        "𝔘",
        "\ufffd",
        "<s>",
        "=",
        "-",
        "1",
    ]
    texts = ["", *pieces, *(f"{char * n}x" for char in " =-." for n in range(70))]
    for fragments in (pieces, pieces[259:900], edge_cases, "aeinrst ", "<x> "):
        texts += [
            "".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(2_000)
        ]
    id_lists = processor.encode(texts)
    assert codec.encode(pa.array(texts)).to_pylist() == id_lists
    assert codec.decode(pa.array(id_lists)).to_pylist() == list(
        map(processor.decode, id_lists)
    )

    byte_ids = [
        processor.piece_to_id(f"<0x{byte:02X}>")
        for byte in b" \xff\xed\xa0" + "é𝔘".encode()
    ]
    ids = [0, 1, 2, *byte_ids, *processor.piece_to_id(["▁", "▁▁", "▁the", "e"])]
    for sampled_ids in (rng.choices(ids, k=rng.randint(1, 6)) for _ in range(3_000)):
        assert codec.decode(pa.array([sampled_ids]))[0].as_py() == processor.decode(
            sampled_ids
        )


def build_small_bpe_model(scores, symbols):
    """Serialize a synthetic BPE model with an unknown piece but no byte fallback pieces."""

    def encode_first_field(payload):
        return bytes([0x0A, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        numeric_fields = struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        return encode_first_field(encode_first_field(text.encode()) + numeric_fields)

    normal_pieces = [
        encode_piece(text, score, 1)
        for text, score in scores.items()
        if text not in symbols
    ]
    user_defined_pieces = [encode_piece(text, 0, 4) for text in symbols]
    return b"".join(
        [
            encode_piece("<unk>", 0, 2),
            *normal_pieces,
            *user_defined_pieces,
            BPE_MODEL_TYPE,
        ]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.integers(0, 6), min_size=1
    ),
    st.lists(st.text("ab*", min_size=1, max_size=3), max_size=3, unique=True),
    st.lists(st.text("aabbé*𝔘 ", max_size=30), min_size=1, max_size=8),
    st.sampled_from([NO_OVERRIDES, NO_DUMMY_PREFIX, KEEP_EXTRA_WHITESPACE]),
)
def test_overlapping_symbols_and_unknown_runs_match_sentencepiece(
    scores, symbols, texts, change
):
    definition = build_small_bpe_model(scores, symbols) + change
    codec = PieceCodec(definition)
    processor = SentencePieceProcessor(model_proto=definition)
    id_lists = codec.encode(pa.array(texts))
    assert id_lists.to_pylist() == list(map(processor.encode, texts))
    assert codec.decode(id_lists).to_pylist() == list(
        map(processor.decode, id_lists.to_pylist())
    )


@pytest.mark.parametrize(
    ("change", "need"), [(UNIGRAM_MODEL_TYPE, "BPE"), (UNUSED_PIECE, "unused")]
)
def test_rejects_unsupported_models(definition, change, need):
    with pytest.raises(ValueError, match=need):
        read_normalizer_config(definition + change)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_DOCS, (8, "ab" * 100_000), (9, " " * 50_000)], []]
)
def test_round_trip_preserves_other_columns_of_edge_case_rows(spark, library, rows):
    docs_df = make_documents_df(spark, rows)
    model = PieceModel.load(spark)
    expected = [
        (*row, "row", tuple(ids := library.encode(row[1] or "")), library.decode(ids))
        for row in rows
    ]
    for decoded_df in (
        decode_pieces(encode_pieces(docs_df, model), model),
        encode_and_decode(docs_df, model),
    ):
        assert decoded_df.columns == [*docs_df.columns, "decoded"]
        actual = decoded_df.select("doc_id", "text", "row", "ids", "decoded").collect()
        assert_same_rows(
            [(*row[:3], tuple(row.ids), row.decoded) for row in actual], expected
        )


def test_decode_treats_null_as_empty_and_rejects_out_of_range_ids(spark):
    def decode_id_lists(*id_lists):
        ids_df = make_df(spark, "ids array<long>", list(zip(id_lists)))
        return decode_pieces(ids_df, PieceModel.load(spark)).select("decoded").collect()

    assert decode_id_lists(None, []) == [("",), ("",)]
    with pytest.raises(Exception, match="must be from 0 to 31999"):
        decode_id_lists([32_000])


def test_corpus_round_trip_matches_sentencepiece_without_shuffle(
    spark, study_source, library
):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    expected = [
        (
            row["doc_id"],
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids)),
        )
        for row in read_rows(study_source, "documents")
        for ids in [library.encode(row["text"])]
    ]
    actual_df = piece_round_trip(spark, study_source)
    assert_same_rows(actual_df, expected)
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and plan.count("ArrowEvalPython") == 1
        and "lang" not in plan
    )
