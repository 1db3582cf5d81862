"""Vectorized canonical, length-limited Huffman coding of token ids."""

from functools import cached_property
from typing import Self

import numpy as np

from samplelink.llm.batches import lengths_to_offsets, concat_ranges

# A codeword plus up to seven preceding bits in its first byte must fit in 32 bits.
MAX_CODE_LENGTH = 24


class HuffmanCode:
    """A Huffman code in which id ``i`` has a codeword of ``lengths[i]`` bits (0 if unused).

    The code is canonical: codewords are assigned in (length, id) order, so the lengths fully define it.
    """

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self.max_bits = int(self.lengths.max(initial=1))

    @classmethod
    def for_counts(cls, counts: np.ndarray, max_bits: int) -> Self:
        """Build the optimal code for ``counts`` with codewords of at most ``max_bits`` bits.

        Uses package-merge (Larmore and Hirschberg, "A fast algorithm for optimal length-limited
        Huffman codes", 1990). Ties are broken by id.
        """
        used_ids = np.flatnonzero(counts)
        if not 0 < max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
            raise ValueError(
                f"{len(used_ids)} ids cannot have words of at most {max_bits} bits"
            )
        used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
        packages, leaf_masks = counts[:0], []
        for _ in range(max_bits):
            weights = np.concatenate([counts[used_ids], packages])
            order = np.argsort(weights, kind="stable")
            leaf_masks.append(order < len(used_ids))
            packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        lengths = np.zeros(len(counts), np.uint8)
        num_selected = max(2 * len(used_ids) - 2, len(used_ids))
        for is_leaf in reversed(leaf_masks):
            num_leaves = int(is_leaf[:num_selected].sum())
            lengths[used_ids[:num_leaves]] += 1
            num_selected = 2 * (num_selected - num_leaves)
        return cls(lengths)

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each ``max_bits``-bit value to the id whose codeword prefixes it."""
        used_ids = np.flatnonzero(self.lengths)
        used_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        entries = np.repeat(
            used_ids, 1 << (self.max_bits - self.lengths[used_ids].astype(np.int64))
        )
        return np.pad(entries, (0, (1 << self.max_bits) - len(entries))).astype("<u4")

    @cached_property
    def _words(self) -> np.ndarray:
        """The codeword of each id, left-aligned in 64 bits."""
        ids, first_indices = np.unique(self._table, return_index=True)
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[ids] = first_indices.astype(np.uint64) << np.uint64(
            64 - self.max_bits
        )
        return codewords

    def encode(
        self, ids: np.ndarray, boundaries: np.ndarray, block_ids: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the non-empty sequences of ``ids`` delimited by ``boundaries``, byte-aligning each.

        Returns the encoded bytes, the byte boundaries of the sequences, and one checkpoint per block
        (see ``split_into_blocks``): the block's bit offset from the start of its sequence.
        """
        ids = ids.astype(np.intp)
        sizes = np.diff(boundaries)
        bit_offsets = lengths_to_offsets(self.lengths[ids])
        sequence_offsets = bit_offsets[boundaries]
        byte_boundaries = lengths_to_offsets((np.diff(sequence_offsets) + 7) >> 3)
        sequence_indices, block_starts = split_into_blocks(sizes, block_ids)
        checkpoints = bit_offsets[block_starts] - sequence_offsets[sequence_indices]
        bit_offsets = bit_offsets[:-1]
        bit_offsets += np.repeat((8 * byte_boundaries - sequence_offsets)[:-1], sizes)

        # Codewords never overlap, so summing them within each 32-bit word packs them. Bits that
        # spill into the lower half of a 64-bit sum belong to the next word.
        word_indices = bit_offsets >> 5
        shifted_codewords = self._words[ids] >> (bit_offsets & 31).view(np.uint64)
        word_starts = np.flatnonzero(np.r_[True, word_indices[1:] != word_indices[:-1]])
        sums = np.zeros(word_indices[-1] + 3, np.uint64)
        sums[word_indices[word_starts] + 1] = np.add.reduceat(
            shifted_codewords, word_starts
        )
        packed = ((sums[1:] >> np.uint64(32)) | sums[:-1]).astype(">u4")
        return (
            packed.view(np.uint8)[: byte_boundaries[-1]],
            byte_boundaries,
            checkpoints,
        )

    def decode(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that start at ``bit_offsets`` and contain ``sizes`` ids.

        Blocks are independent, so they are decoded in lockstep with one table lookup per step.
        """
        padded = np.pad(data, (0, 4))
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(np.uint32)
        ids = np.empty((sizes.max(initial=0), len(sizes)), "<u4")
        bit_offsets = bit_offsets.astype(np.int64)
        for row in ids:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            lookahead >>= np.uint32(32 - self.max_bits)
            row[:] = self._table.take(lookahead)
            bit_offsets += self.lengths.take(row)
        return ids.T[np.arange(len(ids)) < sizes[:, None]]


def split_into_blocks(
    sizes: np.ndarray, block_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences of the given sizes into blocks and return each block's sequence index and start."""
    block_counts = -(-sizes // block_ids)
    sequence_indices = np.repeat(np.arange(len(sizes)), block_counts)
    return (
        sequence_indices,
        lengths_to_offsets(sizes)[sequence_indices]
        + concat_ranges(np.zeros_like(block_counts), block_counts) * block_ids,
    )
