"""Suffix array construction and search over the word ids of one document shard."""

import numpy as np


class SuffixArray:
    """The suffixes of ``words`` in lexicographic order.

    Words are non-negative integers. Each document must be followed by a unique sentinel so that
    matches cannot cross document boundaries.
    """

    def __init__(self, words: np.ndarray):
        self.words = words.astype(np.int64)
        self.starts, self.ranks = _sort_suffixes(self.words)

    def first_reaching(
        self,
        low: np.ndarray,
        high: np.ndarray,
        depth: np.ndarray | int,
        rank: np.ndarray,
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose tail has a rank of at least ``rank``.

        Suffixes within a range must share their first ``depth`` words; the tail is what follows.
        """
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            tail_rank = self.ranks.take(
                self.starts.take(middle, mode="clip") + depth, mode="clip"
            )
            is_below = (tail_rank < rank) & (low < high)
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low


class SuffixSearch:
    """Binary search for the suffixes of ``queries`` in a suffix array.

    The occurrences of an n-gram form a contiguous range of the array. The range of two concatenated
    n-grams is found by searching the first range for suffixes whose tail lies in the second. Ranges
    are precomputed by doubling for all n-grams of 1, 2, 4... words, so a match of any length can be
    assembled in a logarithmic number of steps. A negative word id matches nothing, and ``queries``
    must end with one.
    """

    def __init__(self, index: SuffixArray, queries: np.ndarray):
        self.index, self.levels = index, []
        first_words, length = index.words[index.starts], 1
        ranges = np.searchsorted(first_words, [queries, queries + 1]).astype(np.int32)
        while len(active := np.flatnonzero(ranges[0] < ranges[1])):
            self.levels.insert(0, (length, ranges))
            doubled_ranges = np.zeros_like(ranges)
            tail_ranges = ranges[:, active + length]
            doubled_ranges[:, active] = index.first_reaching(
                *ranges[:, active], length, tail_ranges
            )
            ranges, length = doubled_ranges, 2 * length

    def match(
        self, suffixes: np.ndarray, limits: np.ndarray | float = np.inf
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length and range of each query suffix's longest match, up to its limit."""
        lengths, low = np.zeros((2, len(suffixes)), np.int64)
        high = np.full_like(low, len(self.index.starts))
        for length, ranges in self.levels:
            tail_ranges = ranges[:, suffixes + lengths]
            active = np.flatnonzero(
                (tail_ranges[0] < tail_ranges[1]) & (lengths + length <= limits)
            )
            start, end = (
                self.index.first_reaching(
                    low[active], high[active], lengths[active], rank
                )
                for rank in tail_ranges[:, active]
            )
            active = active[is_match := start < end]
            lengths[active], low[active], high[active] = (
                lengths[active] + length,
                start[is_match],
                end[is_match],
            )
        return lengths, low, high

    def longest_at(self, positions: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return the length of the longest match with any of ``suffixes`` at each shard position.

        The best match is one of the two query suffixes adjacent to the position in sort order.
        Query suffixes with the same insertion point are ordered by common prefix length, since the
        one closer to an indexed suffix shares more words with it.
        """
        index, (_, unigram_ranges) = self.index, self.levels[-1]
        lengths, low, high = self.match(suffixes)
        insertion_points = index.first_reaching(
            low, high, lengths, unigram_ranges[0, suffixes + lengths]
        )
        prev_lcp, next_lcp = (
            self._shared(index.starts[rank], suffixes)
            for rank in (insertion_points - 1, insertion_points)
        )
        order = np.lexsort((next_lcp - prev_lcp, insertion_points))
        successors = np.searchsorted(
            insertion_points[order], index.ranks[positions], side="right"
        )
        neighbours = suffixes[order].take([successors - 1, successors], mode="clip")
        return self._shared(positions, neighbours).max(axis=0)

    def _shared(self, positions: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each shard and query suffix pair."""
        lengths = np.zeros_like(suffixes)
        for length, (low, high) in self.levels:
            rank = self.index.ranks[positions + lengths]
            tail_starts = suffixes + lengths
            lengths += length * (
                (low[tail_starts] <= rank) & (rank < high[tail_starts])
            )
        return lengths


def _sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only the groups that are still tied.

    Based on Larsson and Sadakane, "Faster suffix sorting", 2007. The first round compares as many
    words as can be packed into one integer.
    """
    size = len(words)
    bits_per_word = max(int(words.max(initial=0)).bit_length(), 1)
    depth = 63 // bits_per_word
    padded = np.pad(words, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << bits_per_word | padded[offset : offset + size]
    starts = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes, keys = starts[tied][order], keys[order]
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        starts[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth *= 2
    return starts, ranks
