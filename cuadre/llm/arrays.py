"""Array steps that the operators use inside tasks."""

import numpy as np

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, as the SplitMix64 generator does."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All ``range(start, start + length)``, one after the other."""
    places = np.repeat(starts - run_offsets(lengths), lengths)
    places += np.arange(len(places))
    return places


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """For consecutive runs of these lengths, the number of the run that each item is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, and how often each occurs."""
    is_first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_first[1:])
    firsts = np.flatnonzero(is_first)
    return ordered[firsts], np.diff(firsts, append=len(ordered))


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive runs of these lengths; 0 for an empty run."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, run_offsets(lengths)[lengths > 0])
    return sums


class SortedIndex:
    """Finds values in a sorted array of distinct 64-bit integers, mostly by a single probe."""

    def __init__(self, ordered: np.ndarray) -> None:
        self._ordered = ordered
        self._bits = len(ordered).bit_length() + 2
        self._places = np.zeros(1 << self._bits, np.int32)
        self._places[self._slots(ordered)] = np.arange(len(ordered))

    def places_of(self, values: np.ndarray) -> np.ndarray:
        """Where some values stand; all of them must be there."""
        places = self._places.take(self._slots(values)).astype(np.intp)
        displaced = np.flatnonzero(self._ordered.take(places) != values)
        places[displaced] = np.searchsorted(self._ordered, values[displaced])
        return places

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)


def component_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes numbered below ``size``, the lowest node that the given links lead to."""
    labels = np.arange(size)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped
        left, right = labels[left], labels[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return labels
