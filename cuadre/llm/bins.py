"""Best-fit decreasing bin packing, improved by local search over underfull bins.

An exchange moves one or two items into a bin from an emptier one, in return for zero, one or two
smaller items. Each exchange increases the sum of squared bin loads, so the search terminates. It
also concentrates the free space in fewer bins, until some of them are empty.

Sets of sizes are stored as integer bitsets, so the best fit and the best exchange are found
without scanning the bins.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]


def pack_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity``, heuristically minimising the number of bins."""
    return improve_packing(best_fit_decreasing(sizes, capacity), capacity)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_free_space = _BinsBySize()
    for size in sorted(sizes, reverse=True):
        if free_space := bins_by_free_space.smallest_from(size):
            bin_id = bins_by_free_space.latest(free_space)
            bins_by_free_space.remove(free_space, bin_id)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(size)
        bins_by_free_space.add(free_space - size, bin_id)
    return bins


def improve_packing(bins: Sequence[Bin], capacity: int) -> list[Bin]:
    """Exchange items until no underfull bin can increase its load from an emptier one."""
    bins = [list(items) for items in bins]
    while _ExchangePass(bins, capacity).run():
        bins = [items for items in bins if items]
    return bins


class _BinsBySize:
    """Index of bin ids by size, with a bitset for nearest-size lookups."""

    def __init__(self) -> None:
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._sizes = 0

    def add(self, size: int, bin_id: int) -> None:
        self._bins[size][bin_id] = None
        self._sizes |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self._sizes ^= 1 << size

    def latest(self, size: int) -> int:
        return next(reversed(self._bins[size]))

    def smallest_from(self, min_size: int) -> int | None:
        eligible = self._sizes >> min_size
        return min_size + (eligible & -eligible).bit_length() - 1 if eligible else None

    def largest_up_to(self, max_size: int) -> int:
        """Return the largest indexed size not above ``max_size``, or -1 if there is none."""
        return (self._sizes & (2 << max_size) - 1).bit_length() - 1


class _ExchangePass:
    """One local search pass that fills each underfull bin, fullest first, from emptier bins."""

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._bins, self._capacity = bins, capacity
        self._offered = _BinsBySize()
        self._offers: dict[int, dict[int, tuple[int, ...]]] = {}
        self._waiting: list[tuple[int, int]] = []
        for bin_id in sorted(range(len(bins)), key=self._room):
            if self._room(bin_id):
                self._enlist(bin_id)

    def run(self) -> bool:
        """Run the pass and return whether any item moved."""
        has_moved = False
        while self._waiting:
            free_space, bin_id = heapq.heappop(self._waiting)
            if bin_id in self._offers and free_space == self._room(bin_id):
                self._withdraw(bin_id)
                while self._exchange(bin_id):
                    has_moved = True
        return has_moved

    def _exchange(self, bin_id: int) -> bool:
        """Apply the exchange that most increases a bin's load, and return whether one exists."""
        free_space = self._room(bin_id)
        subsets = {0: (), **_combinations_by_total(self._bins[bin_id])}
        gain, outgoing_size = max(
            (self._offered.largest_up_to(out + free_space) - out, out)
            for out in subsets
        )
        if gain <= 0:
            return False
        donor_id = self._offered.latest(outgoing_size + gain)
        incoming = self._offers[donor_id][outgoing_size + gain]
        self._withdraw(donor_id)
        for items, source, target in (
            (subsets[outgoing_size], bin_id, donor_id),
            (incoming, donor_id, bin_id),
        ):
            for size in items:
                self._bins[source].remove(size)
                self._bins[target].append(size)
        self._enlist(donor_id)
        return True

    def _room(self, bin_id: int) -> int:
        return self._capacity - sum(self._bins[bin_id])

    def _enlist(self, bin_id: int) -> None:
        self._offers[bin_id] = _combinations_by_total(self._bins[bin_id])
        for size in self._offers[bin_id]:
            self._offered.add(size, bin_id)
        heapq.heappush(self._waiting, (self._room(bin_id), bin_id))

    def _withdraw(self, bin_id: int) -> None:
        for size in self._offers.pop(bin_id):
            self._offered.remove(size, bin_id)


def _combinations_by_total(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each possible sum of one or two items to a combination with that sum."""
    counts = Counter(items)
    equal_pairs = [(size, size) for size, count in counts.items() if count > 1]
    return {
        sum(subset): subset
        for subset in (*combinations(counts, 2), *equal_pairs, *zip(counts))
    }
