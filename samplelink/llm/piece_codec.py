"""Executor-side batch encoding and decoding with a SentencePiece model."""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from samplelink.llm.backtracking import BacktrackingEncoder
from samplelink.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
)

SPACE_MARK = "▁"
ID_TYPE = np.dtype("<i4")

SEGMENT_CACHE_SIZE = 400_000
MAX_CACHED_SEGMENT_CHARS = 32

# Constants from the model's protobuf schema: field numbers, two piece types and the BPE model type.
PIECES, TRAINER, NORMALIZER, DENORMALIZER = 1, 2, 3, 5
PIECE_TEXT, PIECE_KIND, MODEL_KIND, SPACE_AS_SUFFIX = 1, 3, 3, 24
CHARACTER_MAP, ADDS_SPACE, DROPS_EXTRA_SPACES, MARKS_SPACES = 2, 3, 4, 5
USER_DEFINED, UNUSED = 4, 5
BPE = 2


class NormalizerConfig(NamedTuple):
    """A model's normalizer settings, and the user-defined symbols that it never splits."""

    settings: dict[int, int | bytes]
    symbols: list[str]


def read_normalizer_config(model_proto: bytes) -> NormalizerConfig:
    """Parse the normalizer config, rejecting models that need more than plain BPE merges."""
    specs = {TRAINER: {}, DENORMALIZER: {}}
    specs[NORMALIZER] = {
        CHARACTER_MAP: b"",
        ADDS_SPACE: 1,
        DROPS_EXTRA_SPACES: 1,
        MARKS_SPACES: 1,
    }
    special_pieces = {USER_DEFINED: [], UNUSED: []}
    for field_number, value in _fields(model_proto):
        if field_number == PIECES:
            piece = dict(_fields(value))
            if (piece_type := piece.get(PIECE_KIND)) in special_pieces:
                special_pieces[piece_type].append(
                    piece[PIECE_TEXT].decode().replace(SPACE_MARK, " ")
                )
        elif field_number in specs:
            specs[field_number].update(_fields(value))
    requirements = {
        "be of the type BPE": specs[TRAINER].get(MODEL_KIND) == BPE,
        "mark spaces": specs[NORMALIZER][MARKS_SPACES],
        "put spaces before words": not specs[TRAINER].get(SPACE_AS_SUFFIX),
        "have no unused pieces": not special_pieces[UNUSED],
        "have no denormalizer": not specs[DENORMALIZER].get(CHARACTER_MAP),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")
    return NormalizerConfig(specs[NORMALIZER], special_pieces[USER_DEFINED])


class PieceCodec:
    """BPE encoder and decoder. ``sentencepiece`` only loads the model and normalizes text."""

    def __init__(self, model_proto: bytes):
        self.settings, symbols = read_normalizer_config(model_proto)
        longest_first = map(re.escape, sorted(symbols, key=len, reverse=True))
        self.symbols = re.compile(f"({'|'.join(longest_first)})") if symbols else None
        self.model = model = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(len(model)))
        pieces = [piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(ids)]
        self.is_byte = np.array(model.is_byte(ids))
        self.is_control = np.array(model.is_control(ids))
        is_regular = ~(self.is_byte | self.is_control | model.is_unknown(ids))
        regular_ids = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(is_regular).tolist()
        }
        byte_ids = {
            int(pieces[piece_id][1:-1], 16): piece_id
            for piece_id in ids
            if self.is_byte[piece_id]
        }

        self.backtracker = BacktrackingEncoder(
            {text: model.get_score(piece_id) for text, piece_id in regular_ids.items()}
        )
        self.codes = {
            key: piece_id.to_bytes(4, "little")
            for key, piece_id in (regular_ids | byte_ids).items()
        }
        self.unknown = None if byte_ids else model.unk_id().to_bytes(4, "little")
        self.recall = lru_cache(SEGMENT_CACHE_SIZE)(self._segment_ids)
        self.parts_pieces = _build_boundary_table(pa.array(list(regular_ids)))

        surfaces = [
            piece.encode() * bool(is_regular[piece_id])
            for piece_id, piece in enumerate(pieces)
        ]
        strip_space = self.settings[ADDS_SPACE] or self.settings[DROPS_EXTRA_SPACES]
        leading_surfaces = (
            [surface.removeprefix(b" ") for surface in surfaces]
            if strip_space
            else list(surfaces)
        )
        for table in (surfaces, leading_surfaces):
            table[model.unk_id()] = model.decode([model.unk_id()]).encode()
            for byte, piece_id in byte_ids.items():
                table[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        start_surfaces = (
            leading_surfaces if self.settings[DROPS_EXTRA_SPACES] else surfaces
        )
        self.opens_text = np.array(list(map(bool, start_surfaces)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of ids. Texts must not be null.

        Texts are split wherever no piece can span two adjacent bytes, which yields roughly words.
        Each distinct segment is encoded once, and short ones are kept in an LRU cache across calls.
        """
        data, text_offsets = to_bytes_and_offsets(self._normalized(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.parts_pieces[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        encoded = [
            (
                self.recall
                if len(segment) <= MAX_CACHED_SEGMENT_CHARS
                else self._segment_ids
            )(segment)
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, byte_offsets = to_bytes_and_offsets(
            pa.array(encoded, pa.binary()).take(segments.indices)
        )
        offsets = (
            byte_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        ids = ids.view(ID_TYPE)
        if self.unknown:
            offsets, ids = _collapse_repeated_id(offsets, ids, self.model.unk_id())
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. A null list decodes to an empty string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.is_byte):
            raise ValueError(f"piece ids must be from 0 to {len(self.is_byte) - 1}")
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths)
        nonempty_cumsum = lengths_to_offsets(self.opens_text[ids])
        is_leading = nonempty_cumsum[:-1] == np.repeat(
            nonempty_cumsum[offsets[:-1]], lengths
        )
        surfaces = self.surfaces.take(ids + is_leading * np.int32(len(self.is_byte)))
        data, byte_offsets = to_bytes_and_offsets(surfaces)
        texts = to_binary_array(data, byte_offsets[offsets])
        may_split_byte_run = (self.is_control[ids[:-1]] & self.is_byte[ids[1:]]).any()
        if _is_utf8(texts) and not may_split_byte_run:
            return texts.view(pa.string())
        spans = map(slice, offsets, offsets[1:])
        return pa.array(
            [
                _decode_with_replacement(surfaces[span], self.is_byte[ids[span]])
                for span in spans
            ]
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self.settings[CHARACTER_MAP] or self.settings[DROPS_EXTRA_SPACES]:
            texts = pa.array(map(self.model.normalize, texts.to_pylist()), pa.string())
        elif self.settings[ADDS_SPACE]:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _segment_ids(self, segment: str) -> bytes:
        get_id, unk_id = self.codes.get, self.unknown
        pieces = (
            self._around_symbols(segment)
            if self.symbols
            else self.backtracker.split(segment)
        )
        encoded = [
            get_id(piece) or unk_id or b"".join(map(get_id, piece.encode()))
            for piece in pieces
        ]
        return b"".join(encoded)

    def _around_symbols(self, segment: str) -> Iterator[str]:
        """Yield leftmost-longest symbol matches intact, splitting the text between into pieces."""
        for index, part in enumerate(self.symbols.split(segment)):
            yield from [part] if index % 2 else self.backtracker.split(part)


def _collapse_repeated_id(
    offsets: np.ndarray, ids: np.ndarray, piece_id: int
) -> tuple[np.ndarray, ...]:
    """Collapse each run of ``piece_id`` within a list to one id, returning new offsets and ids."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != piece_id) | (ids[:-1] != piece_id)
    keep_mask[offsets] = True
    return lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]


def _build_boundary_table(pieces: pa.Array) -> np.ndarray:
    """Flag the byte pairs that occur in no piece and whose second byte starts a character."""
    data, offsets = to_bytes_and_offsets(pieces)
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    inner_indices = np.setdiff1d(np.arange(len(data)), offsets)
    is_boundary[data[inner_indices - 1], data[inner_indices]] = False
    return is_boundary.ravel()


def _is_utf8(values: pa.Array) -> bool:
    try:
        values.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def _decode_with_replacement(surfaces: pa.Array, is_byte: np.ndarray) -> str:
    """Decode each run of byte pieces separately, replacing every invalid byte with U+FFFD."""
    runs = groupby(zip(is_byte.tolist(), surfaces.to_pylist()), lambda piece: piece[0])
    texts = (
        b"".join(surface for _, surface in run).decode(errors="surrogateescape")
        for _, run in runs
    )
    return re.sub(r"[\udc80-\udcff]", "\ufffd", "".join(texts))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the ``(field_number, value)`` pairs of a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] > 0x7F:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
