"""Byte-pair encoding (BPE) by left-to-right backtracking, without running merges on the full text.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible: encoding just the pair's characters yields the same two pieces. The encoder tries the
longest piece at each position, then shorter ones, and backtracks when none is compatible. Only one
compatible sequence leads to any position, so a failed position is never retried and the running
time is linear. Based on van Antwerpen and Neubeck, "So many tokens, so little time", 2024.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

from ahocorasick import Automaton

PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """Character-level BPE encoder. Merges apply by descending score, leftmost first on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self.ranks = {
            piece: -score for piece, score in scores.items() if len(piece) > 1
        }
        self.matcher, self.shorter = Automaton(), {}
        for piece in self.ranks:
            self.matcher.add_word(piece, piece)
            prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
            self.shorter[piece] = next(
                filter(self.ranks.__contains__, prefixes), piece[0]
            )
        self.matcher.make_automaton()
        self.is_compatible = lru_cache(PAIR_CACHE_SIZE)(self._is_compatible)

    def split(self, text: str) -> list[str]:
        """Tokenize ``text`` into pieces. An unmerged character becomes a piece of its own."""
        longest_matches = list(text)
        if len(text) < 2 or not self.ranks:
            return longest_matches
        for last_index, piece in self.matcher.iter(text):
            longest_matches[last_index + 1 - len(piece)] = piece
        failed_bitset = bytearray(len(text) // 8 + 1)
        stack, start, piece = [""], 0, longest_matches[0]
        while True:
            end = start + len(piece)
            if not piece:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                piece = stack.pop()
                start -= len(piece)
            elif not failed_bitset[end >> 3] >> (end & 7) & 1 and self.is_compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                if end == len(text):
                    return stack[1:]
                start, piece = end, longest_matches[end]
                continue
            piece = self.shorter.get(piece, "")

    def _is_compatible(self, left: str, right: str) -> bool:
        """Check that the pair re-encodes to itself. ``left`` is empty at the start of a text."""
        get_rank = self.ranks.get
        parts = list(left + right)
        boundary = len(left)
        ranks = [get_rank(first + second, inf) for first, second in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < inf:
            i = ranks.index(min_rank)
            if i + 1 == boundary:
                return False
            boundary -= i < boundary
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return len(parts) == 1 + bool(left)
