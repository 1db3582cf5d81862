"""Counting quotient filters that store exact counts of word-id n-grams.

Based on Pandey, Bender, Johnson and Patro, "A general-purpose counting filter", 2017. Each n-gram
is packed into a key and mixed with an invertible hash. The key's leading bits (the quotient)
determine its position in the filter and are not stored; all other bits are. As a result, n-grams
never collide and can always be recovered. Filters are sorted by key, so splitting and merging them
is cheap.

Keys use as many 64-bit limbs as needed. An array of keys has one row per limb.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np

from samplelink.llm.batches import concat_ranges

# The multipliers are odd, so they are invertible modulo any power of two.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class NgramKeyCodec:
    """Converts between keys and n-grams of ``length`` ids, each below ``2 ** id_bits``."""

    id_bits: int
    length: int

    @property
    def widths(self) -> list[int]:
        """The bit width of each limb."""
        return [len(positions) * self.id_bits for positions in self._places()]

    def pack(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the n-grams at ``starts`` into keys with uniformly distributed first limbs."""
        keys = np.zeros((len(self.widths), len(starts)), np.uint64)
        for limb, positions in zip(keys, self._places()):
            for position in positions:
                limb <<= self.id_bits
                limb |= ids[position:].take(starts)
        first_limb, width = keys[0], self.widths[0]
        first_limb ^= self._stir(keys[1:])
        for multiplier in _HASH_MULTIPLIERS:
            first_limb *= multiplier
            first_limb &= (1 << width) - 1
            first_limb ^= first_limb >> (width + 1) // 2
        return keys

    def unpack(self, keys: np.ndarray) -> np.ndarray:
        """Unpack each key into a row of ids."""
        first_limb, width = keys[0].copy(), self.widths[0]
        for multiplier in reversed(_HASH_MULTIPLIERS):
            first_limb ^= first_limb >> (width + 1) // 2
            first_limb *= pow(multiplier, -1, 1 << width)
            first_limb &= (1 << width) - 1
        ids = [
            limb >> self.id_bits * (positions[-1] - position) & (1 << self.id_bits) - 1
            for limb, positions in zip(
                [first_limb ^ self._stir(keys[1:]), *keys[1:]], self._places()
            )
            for position in positions
        ]
        return np.column_stack(ids)

    def leading(self, keys: np.ndarray, num_bits: int) -> np.ndarray:
        """Return the leading ``num_bits`` bits of each key."""
        return (keys[0] >> self.widths[0] - num_bits).view(np.int64)

    def _places(self) -> list[tuple[int, ...]]:
        return list(batched(range(self.length), 64 // self.id_bits))

    def _stir(self, trailing_limbs: np.ndarray) -> np.ndarray | int:
        mixed = 0
        for limb in trailing_limbs:
            mixed = (mixed ^ limb) * _HASH_MULTIPLIERS[0]
        return mixed >> 64 - self.widths[0]


class KeyCounts(NamedTuple):
    """Distinct keys in ascending order, with their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        return cls._summed(keys, np.ones(keys.shape[1], np.int64), np.argsort(keys[0]))

    @classmethod
    def merged(cls, partial_counts: Sequence[Self]) -> Self:
        keys, counts = (
            np.concatenate(parts, axis=-1) for parts in zip(*partial_counts)
        )
        # The stable sort detects the presorted runs and only has to merge them.
        return cls._summed(keys, counts, np.argsort(keys[0], kind="stable"))

    @classmethod
    def _summed(cls, keys: np.ndarray, counts: np.ndarray, order: np.ndarray) -> Self:
        if not len(order):
            return cls(keys, counts)
        sorted_keys = keys[:, order]
        differs = sorted_keys[:, 1:] != sorted_keys[:, :-1]
        if (differs.any(axis=0) != differs[0]).any():
            sorted_keys = keys[:, order := np.lexsort(keys[::-1])]
            differs = sorted_keys[:, 1:] != sorted_keys[:, :-1]
        group_starts = np.flatnonzero(np.r_[True, differs.any(axis=0)])
        return cls(
            sorted_keys[:, group_starts], np.add.reduceat(counts[order], group_starts)
        )


class QuotientFilter(NamedTuple):
    """The counts of ``size`` keys that share the same ``prefix``.

    The ``quotient_bits`` after the prefix index a bit in ``occupieds``. Keys with the same quotient
    form a run of slots, and the n-th occupied quotient maps to the n-th run in ``run_ends``. Each
    slot stores its key's remainder and a flag bit indicating a variable-length entry in
    ``counters``; keys with a count of 1 need no entry. Filters are bulk-built, so there are no
    empty slots.
    """

    prefix: int
    quotient_bits: int
    size: int
    occupieds: bytes
    run_ends: bytes
    slots: bytes
    counters: bytes


def to_filters(
    key_counts: KeyCounts, codec: NgramKeyCodec, prefix_bits: int
) -> Iterator[QuotientFilter]:
    """Partition the keys by their leading ``prefix_bits`` and yield one filter per prefix."""
    prefixes = codec.leading(key_counts.keys, prefix_bits)
    starts = np.flatnonzero(np.diff(prefixes, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(prefixes)]):
        keys = key_counts.keys[:, start:end]
        counts = key_counts.counts[start:end]
        quotient_bits = min(len(counts).bit_length(), codec.widths[0] - prefix_bits)
        quotients = (
            codec.leading(keys, prefix_bits + quotient_bits) & (1 << quotient_bits) - 1
        )
        occupieds = np.zeros(1 << quotient_bits, bool)
        occupieds[quotients] = True
        run_ends = np.diff(quotients, append=-1) != 0
        widths = _remainder_widths(codec, prefix_bits + quotient_bits)
        slots = np.column_stack([*map(_unpack_low_bits, keys, widths), counts > 1])
        packed = (np.packbits(bits).tobytes() for bits in (occupieds, run_ends, slots))
        counters = _encode_varints(counts[counts > 1])
        yield QuotientFilter(
            int(prefixes[start]), quotient_bits, len(counts), *packed, counters
        )


def to_key_counts(
    qf: QuotientFilter, codec: NgramKeyCodec, prefix_bits: int
) -> KeyCounts:
    """Decode all keys and counts stored in a filter."""

    def unpack_bits(packed: bytes, count: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)

    occupied = np.flatnonzero(unpack_bits(qf.occupieds, 1 << qf.quotient_bits)).view(
        np.uint64
    )
    run_sizes = np.diff(np.flatnonzero(unpack_bits(qf.run_ends, qf.size)), prepend=-1)
    widths = _remainder_widths(codec, prefix_bits + qf.quotient_bits)
    slots = unpack_bits(qf.slots, qf.size * (sum(widths) + 1)).reshape(qf.size, -1)
    *limbs, has_counter = np.hsplit(slots, np.cumsum(widths))
    keys = np.stack([_pack_bits(limb) for limb in limbs])
    keys[0] |= (
        np.repeat(qf.prefix << qf.quotient_bits | occupied, run_sizes) << widths[0]
    )
    counts = np.ones(qf.size, np.int64)
    counts[has_counter[:, 0]] = _decode_varints(qf.counters)
    return KeyCounts(keys, counts)


def _remainder_widths(codec: NgramKeyCodec, leading_bits: int) -> list[int]:
    return [codec.widths[0] - leading_bits, *codec.widths[1:]]


def _unpack_low_bits(values: np.ndarray, width: int) -> np.ndarray:
    as_bytes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(bits), 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, bitorder="little").view("<u8")


def _encode_varints(values: np.ndarray) -> bytes:
    """Encode 7 bits per byte, least significant first. The high bit marks a value's first byte."""
    sizes = 1 + np.searchsorted(1 << np.arange(7, 63, 7), values, side="right")
    byte_offsets = concat_ranges(np.zeros_like(sizes), sizes)
    digits = np.repeat(values, sizes) >> 7 * byte_offsets & 0x7F
    return (digits | (byte_offsets == 0) << 7).astype(np.uint8).tobytes()


def _decode_varints(packed: bytes) -> np.ndarray:
    digits = np.frombuffer(packed, np.uint8).astype(np.int64)
    starts = np.flatnonzero(digits > 0x7F)
    byte_offsets = concat_ranges(
        np.zeros_like(starts), np.diff(starts, append=len(digits))
    )
    return np.add.reduceat((digits & 0x7F) << 7 * byte_offsets, starts)
