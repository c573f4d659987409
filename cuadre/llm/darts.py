"""DartMinHash signatures of sparse weighted sets (Christiani, 2020).

Each element defines a strip as wide as its weight and unbounded in rank. Darts are points sampled
from a Poisson process seeded only by the element, so two sets share darts where their strips
overlap. Each dart is hashed to one signature coordinate, which keeps the lowest rank. The
probability that two signatures agree in a coordinate equals the sets' weighted Jaccard similarity.

Ranks are searched in regions that double in height. Region ``r`` is split into cells of width
``2**-r`` and area 1. A set's search stops after the region that fills its last coordinate, so it
costs about ``total weight + size * log(size)`` darts rather than ``elements * size`` hashes.
"""

import math
from itertools import accumulate

import numpy as np

from cuadre.llm.arrays import GOLDEN_GAMMA, mix64, run_indices, concat_ranges

NO_DART = np.iinfo(np.uint64).max

_REGION_BITS = 6
_ELEMENT_BATCH_SIZE = 1 << 16
# CDF of the number of darts in a cell, scaled to the 64-bit hash range.
_POISSON_CDF = np.array(
    [
        int(prob * 2**64)
        for prob in accumulate(1 / math.e / math.factorial(n) for n in range(16))
    ],
    np.uint64,
)


def compute_minhash_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    size: int,
) -> np.ndarray:
    """Return one signature of ``size`` coordinates per set; empty sets get all :data:`NO_DART`.

    Set ``set_ids[i]`` contains the hashed ``elements[i]`` with positive weight ``weights[i]``.
    """
    signatures = np.full((num_sets, size), NO_DART)
    for region in range(1 << _REGION_BITS):
        if not len(set_ids):
            break
        for start in range(0, len(set_ids), _ELEMENT_BATCH_SIZE):
            batch = slice(start, start + _ELEMENT_BATCH_SIZE)
            indices, coordinate, rank = _generate_darts(
                elements[batch], weights[batch], region, size
            )
            np.minimum.at(
                signatures.reshape(-1),
                set_ids[batch][indices] * size + coordinate,
                rank,
            )
        is_incomplete = (signatures == NO_DART).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, region: int, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, coordinate and rank of each dart that hits in one rank region."""
    width = weights * 2.0**region
    num_columns = np.ceil(width).astype(np.int64)
    indices = run_indices(num_columns)
    column = concat_ranges(0, num_columns)
    seed = mix64(
        elements[indices]
        + (column << _REGION_BITS | region).view(np.uint64) * GOLDEN_GAMMA
    )

    dart_counts = np.searchsorted(_POISSON_CDF, seed)
    cell = run_indices(dart_counts)
    dart = mix64(seed[cell] + concat_ranges(0, dart_counts).view(np.uint64))
    is_hit = (dart >> 32) < ((width[indices] - column) * 2.0**32)[cell]
    cell, dart = cell[is_hit], dart[is_hit]

    coordinate = ((dart & 0xFFFFFFFF) * np.uint64(size) >> 32).view(np.int64)
    rank = mix64(dart) >> _REGION_BITS | np.uint64(region << (64 - _REGION_BITS))
    return indices[cell], coordinate, rank
