"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from samplelink.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
)
from samplelink.llm.cluster import ARROW_BATCH_BYTES, prepare_executors, make_text_udf

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_DTYPE = np.dtype("<u4")

# Each encode call scans the entire word cache, so pass it a full batch to amortize the cost.
ENCODE_BATCH_BYTES = ARROW_BATCH_BYTES
MAX_REMEMBERED_BYTES = 36 << 20

PUNCTUATION = b".,!?;:"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so that only the driver needs the file."""

    definition: Broadcast
    size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load the file at ``path``, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text("utf-8")
        prepare_executors(spark)
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast(definition), size)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the non-null ``texts`` and the per-text offsets.

        No special tokens are added, except for ``end_id`` after each text if given.
        """
        ids, offsets = _create_encoder(self.definition.value).encode(texts)
        # Arrow would otherwise retain each call's freed buffers, which far exceed the cache size.
        pa.default_memory_pool().release_unused()
        ids = ids.astype(ID_DTYPE)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def count(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a column with the token count of ``text``, or 0 for null."""

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(np.diff(self.encode(texts)[1]))

        return make_text_udf(spark, count_tokens, pa.int64(), ENCODE_BATCH_BYTES)(text)


class _TextEncoder:
    """Encoder that passes each text to the tokenizer unchanged."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.min_scalar_type(max(self.tokenizer.get_vocab().values()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._tokenize(texts.to_pylist())

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths, ids = [], [np.zeros(0, self.id_type)]
        for batch in batched(texts, 100):
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            lengths.extend(map(len, encodings))
            ids.append(
                np.fromiter(
                    chain(*(encoding.ids for encoding in encodings)), self.id_type
                )
            )
        return np.concatenate(ids), lengths_to_offsets(lengths)


class _WordEncoder(_TextEncoder):
    """Caching encoder that tokenizes each distinct word once, with identical output.

    Byte-level tokens never span from a visible character into whitespace, or from a letter into
    punctuation. Texts are split at these boundaries, and the token ids of the resulting words are
    cached up to a fixed size.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocab = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.token_bytes[list(vocab.values())] = list(map(len, vocab))
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        ids = self._recall(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.values.to_numpy(), id_offsets.astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of the distinct ``words``, tokenizing and caching any misses."""
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_joinable = np.array(
            [
                word[0] == " " and not word[-1].isspace()
                for word in words.take(misses).to_pylist()
            ],
            bool,
        )
        joinable = words.take(misses[is_joinable])
        standalone = words.take(misses[~is_joinable])
        cache_indices[np.r_[misses[is_joinable], misses[~is_joinable]]] = np.arange(
            len(self.words), len(self.words) + len(misses)
        )
        standalone_ids, standalone_offsets = self._tokenize(standalone.to_pylist())
        new_ids = [
            self._in_runs(joinable),
            pa.ListArray.from_arrays(standalone_offsets, standalone_ids),
        ]
        self.words, self.word_ids = (
            pa.concat_arrays([self.words, joinable, standalone]),
            pa.concat_arrays([self.word_ids, *new_ids]),
        )
        ids = self.word_ids.take(cache_indices)
        if self.words.nbytes + self.word_ids.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            half = len(self.words) // 2
            self.words, self.word_ids = self.words[:half], self.word_ids[:half]
        return ids

    def _in_runs(self, words: pa.Array) -> pa.Array:
        """Tokenize ``words`` in concatenated chunks and split the ids back out per word.

        Each word must start with a space and end in non-whitespace, so no token spans two words.
        """
        ids, _ = self._tokenize(
            ["".join(chunk) for chunk in batched(words.to_pylist(), 100)]
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), to_bytes_and_offsets(words)[1]
        )
        return pa.ListArray.from_arrays(offsets, ids)


@lru_cache(maxsize=1)
def _create_encoder(definition: str) -> _TextEncoder:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder_cls = (
        _WordEncoder
        if _supports_word_encoding(json.loads(definition))
        else _TextEncoder
    )
    return encoder_cls(definition)


def _supports_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_unsplittable_token, definition.get("added_tokens", [])))
    )


def _is_unsplittable_token(added_token: dict) -> bool:
    has_no_delimiters = all(
        0x20 < byte < 0x7F and byte not in PUNCTUATION
        for byte in added_token["content"].encode()
    )
    return has_no_delimiters and not any(
        map(added_token.get, ("lstrip", "rstrip", "single_word"))
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets in UTF-8 ``data`` that no token spans.

    Only characters known to be non-whitespace count as visible: ASCII ``!`` to ``~``, U+00C0 to
    U+07FF and U+4000 to U+FFFF.
    """
    third_last = data[:-3]
    second_last = data[1:-2]
    last = data[2:-1]
    next_byte = data[3:]
    is_visible = (
        ((last > 0x20) & (last < 0x7F)) | (second_last >= 0xC3) | (third_last >= 0xE4)
    )
    is_letter = (last | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[3:-1] = is_visible & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    for punctuation_byte in PUNCTUATION:
        is_boundary[3:-1] |= is_letter & (next_byte == punctuation_byte)
    return is_boundary
