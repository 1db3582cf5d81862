"""A prefilter that selects the benchmark suffixes whose first window occurs in a shard.

The shard's window hashes are looked up in an index of the benchmark's, so the cost scales with the
shard's size and barely with the benchmark's. There are no false negatives, and a false positive
only costs an extra search.
"""

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from samplelink.llm.batches import TokenizedTexts, lengths_to_offsets, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SuffixQueries(NamedTuple):
    """Benchmark passages encoded as a shard's word ids, with -1 as terminator and unknown word.

    For each suffix to search, the other fields hold its start offset in ``words``, its position in
    the benchmark, its item index and its window width.
    """

    words: np.ndarray
    suffixes: np.ndarray
    places: np.ndarray
    items: np.ndarray
    widths: np.ndarray


class BenchmarkWindowIndex:
    """A hash index of the ``window``-word n-grams in benchmark items.

    A shorter item is indexed as a single window of its own width. Each word takes twelve bytes: its
    id, and its window's hash packed with its position.
    """

    def __init__(self, item_ids: pa.Array, words: TokenizedTexts, window: int):
        self.item_ids = item_ids
        self.words = words
        self.window = window
        self.place_mask = np.uint64((1 << len(words.ids).bit_length()) - 1)
        item_lengths = np.diff(words.borders)
        widths = np.minimum(item_lengths, window)
        self.tables = {}
        for width, hashes in _iter_window_hashes(words, set(widths.tolist())):
            has_width = widths == width
            positions = concat_ranges(
                words.borders[:-1][has_width], item_lengths[has_width] - width + 1
            )
            self.tables[width] = np.sort(
                hashes[positions] & ~self.place_mask | positions.view(np.uint64)
            )

    def queries(self, shard: TokenizedTexts) -> SuffixQueries:
        """Return the suffixes that may match a full window in ``shard``.

        Each suffix is truncated to the longest span that could match.
        """
        positions = np.sort(
            np.concatenate([np.zeros(0, np.int64), *self._likely_places(shard)])
        )
        offsets = self.words.borders
        item_indices = np.searchsorted(offsets, positions, side="right") - 1
        widths = np.minimum(
            offsets[item_indices + 1] - offsets[item_indices], self.window
        )
        gaps = np.diff(positions, append=offsets[-1])
        continues_passage = (gaps <= widths) & (np.diff(item_indices, append=-1) == 0)
        lengths = np.where(continues_passage, gaps, widths)
        starts = lengths_to_offsets(lengths + ~continues_passage)
        unique_ids, inverse = np.unique_inverse(
            self.words.ids[concat_ranges(positions, lengths)]
        )
        shard_word_ids = pc.index_in(
            self.words.vocabulary.take(unique_ids), shard.vocabulary
        ).fill_null(-1)
        words = np.full(starts[-1], -1)
        words[concat_ranges(starts[:-1], lengths)] = shard_word_ids.to_numpy()[inverse]
        return SuffixQueries(words, starts[:-1], positions, item_indices, widths)

    def _likely_places(self, shard: TokenizedTexts) -> Iterator[np.ndarray]:
        for width, hashes in _iter_window_hashes(shard, self.tables):
            table = self.tables[width]
            probe_hashes = np.sort(hashes & ~self.place_mask)
            nearest = table.take(np.searchsorted(table, probe_hashes), mode="clip")
            probe_hashes = np.unique(
                probe_hashes[nearest & ~self.place_mask == probe_hashes]
            )
            starts = np.searchsorted(table, probe_hashes)
            ends = np.searchsorted(table, probe_hashes | self.place_mask, side="right")
            yield (table[concat_ranges(starts, ends - starts)] & self.place_mask).view(
                np.int64
            )


def _iter_window_hashes(
    words: TokenizedTexts, widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hash of the window starting at each word. The array is reused."""
    vocab_bytes = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[words.ids]
    hashes = np.zeros_like(word_hashes)
    for width in range(1, max(widths, default=0) + 1):
        last_word_hashes = word_hashes[width - 1 :]
        hashes = hashes[: len(last_word_hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes += last_word_hashes
        if width in widths:
            yield width, hashes
