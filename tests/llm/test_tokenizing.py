"""Tests that word-by-word tokenization produces the same ids as tokenizing the full text."""

import os
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from samplelink.llm import tokenizing
from samplelink.llm.tokenizing import Vocabulary
from tests.llm.corpus import prose

FRAGMENTS = [
    *" \n\t\r.,!?:'",
    "  ",
    "'s",
    "'ll",
    "the",
    "Ab",
    "é",
    "ß",
    "12",
    "字",
    "😀",
    "\x00",
]
FRAGMENTS += [" ", "\u0085", " ", "　", " ", "\x1c", "<|endoftext|>", "<|", "×"]
TEXT_STRATEGY = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), st.text()
)


def encode_texts(vocabulary, texts, end_id=None):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=5))
def test_ids_match_direct_tokenizer_call(vocabulary, plain_ids, texts):
    assert encode_texts(vocabulary, texts, 2) == [
        [*plain_ids(text), 2] for text in texts
    ]


def test_word_cache_eviction_does_not_change_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 5_000)
    for seed in (1, 2, 1, 3, 2):
        assert encode_texts(vocabulary, [prose(seed, 500)]) == [
            plain_ids(prose(seed, 500))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Hello  World. It's", "", prose(1, 50)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_texts(Vocabulary.load(spark, path), texts) == [
        encoding.ids for encoding in expected
    ]
