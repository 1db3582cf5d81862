"""Best-fit decreasing bin packing, improved by a local search that swaps and moves items.

A bin is a list of item lengths. The search increases the sum of squared bin loads, which shifts
load from emptier bins to fuller ones until some are empty (Fleszar and Hindi, "New heuristics for
one-dimensional bin-packing", 2002).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

type Bin = list[int]


class _BinSizeIndex:
    """Bin ids indexed by size. Bit ``n`` of ``sizes`` is set while any bin has size ``n``."""

    def __init__(self):
        self.bins: dict[int, dict[int, None]] = defaultdict(dict)
        self.sizes = 0

    def add(self, size: int, bin_id: int) -> None:
        self.bins[size][bin_id] = None
        self.sizes |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self.bins[size][bin_id]
        if not self.bins[size]:
            self.sizes ^= 1 << size

    def latest(self, size: int) -> int:
        return next(reversed(self.bins[size]))


def pack_best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the bin it leaves with the least free space."""
    bins, free_space_index = [], _BinSizeIndex()
    for length in sorted(lengths, reverse=True):
        if fit_mask := free_space_index.sizes >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            free_space_index.remove(
                free_space, bin_id := free_space_index.latest(free_space)
            )
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(length)
        free_space_index.add(free_space - length, bin_id)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins until no exchange increases the sum of squared loads.

    An exchange moves an item, or swaps one for one, two for one or one for two. The search also
    stops once the bin count reaches the lower bound set by the total load. Emptied bins are
    dropped.
    """
    bins = [list(lengths) for lengths in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    # Of two equally full bins only the later one can gain load in a pass, so try both orders.
    while len(bins) > min_bins and (
        _run_exchange_pass(bins, capacity) or _run_exchange_pass(bins[::-1], capacity)
    ):
        bins = [lengths for lengths in bins if lengths]
    return bins


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, from emptier ones. Return whether any changed."""
    underfull = sorted(
        (lengths for lengths in bins if sum(lengths) < capacity), key=sum
    )[::-1]
    subsets = [_enumerate_subsets(lengths) for lengths in underfull]
    subset_indexes = {1: _BinSizeIndex(), 2: _BinSizeIndex()}
    changed = False

    def update_indexes(bin_id: int, operation) -> None:
        for count, total in subsets[bin_id]:
            operation(subset_indexes[count], total, bin_id)

    for bin_id in range(len(underfull)):
        update_indexes(bin_id, _BinSizeIndex.add)
    for bin_id, target_bin in enumerate(underfull):
        update_indexes(bin_id, _BinSizeIndex.remove)
        while target_bin and (
            exchange := _find_best_exchange(target_bin, capacity, subset_indexes)
        ):
            outgoing, count, total = exchange
            source_id = subset_indexes[count].latest(total)
            incoming = subsets[source_id][count, total]
            _replace(target_bin, outgoing, incoming)
            _replace(underfull[source_id], incoming, outgoing)
            update_indexes(source_id, _BinSizeIndex.remove)
            subsets[source_id] = _enumerate_subsets(underfull[source_id])
            update_indexes(source_id, _BinSizeIndex.add)
            changed = True
    return changed


def _enumerate_subsets(lengths: Bin) -> dict[tuple[int, int], tuple[int, ...]]:
    """Map each possible ``(count, total)`` to a matching subset of one or two ``lengths``."""
    counts = Counter(lengths)
    equal_pairs = [(length, length) for length, count in counts.items() if count > 1]
    subsets = [*combinations(counts, 1), *combinations(counts, 2), *equal_pairs]
    return {(len(subset), sum(subset)): subset for subset in subsets}


def _find_best_exchange(
    target_bin: Bin, capacity: int, subset_indexes: dict[int, _BinSizeIndex]
) -> tuple[tuple[int, ...], int, int] | None:
    """Find the exchange that adds the most load to ``target_bin``, or None if none adds any.

    Returns the outgoing items, and the count and total length of the incoming items.
    """
    free_space = capacity - sum(target_bin)
    best_gain = 0
    best_exchange = None
    free_space_mask = (2 << free_space) - 1
    for outgoing in [(), *_enumerate_subsets(target_bin).values()]:
        for count in (1, 2) if len(outgoing) == 1 else (1,):
            gain = (
                subset_indexes[count].sizes >> sum(outgoing) & free_space_mask
            ).bit_length() - 1
            if gain > best_gain:
                best_gain = gain
                best_exchange = (outgoing, count, sum(outgoing) + gain)
    return best_exchange


def _replace(lengths: Bin, old: tuple[int, ...], new: tuple[int, ...]) -> None:
    for length in old:
        lengths.remove(length)
    lengths.extend(new)
