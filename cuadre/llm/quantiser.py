"""A product quantiser for unit vectors (Jégou, Douze and Schmid, 2011).

A vector is encoded as its inverted list and a one-byte code per subspace for its residual from the
list's centroid. The coarse quantiser has several levels, each fitted to the residuals of the
previous one, so a bounded sample can define as many lists as a table needs.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_CODEBOOK_SIZE = 256
_LEVEL_CENTROIDS = 64
_LLOYD_ITERATIONS = 8
_CALIBRATION_PAIRS = 4096
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class Quantiser:
    """Centroids per coarse level, codebooks per subspace, and the number of lists to probe."""

    levels: list[np.ndarray]
    codebooks: list[np.ndarray]
    probes: int

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Truncate or zero-pad unit vectors to the index dimension; distances never increase."""
        dim = self.levels[0].shape[1]
        padding = max(dim - vectors.shape[1], 0)
        return np.pad(vectors[:, :dim], ((0, 0), (0, padding))).astype(np.float32)

    def nearest_lists(self, points: np.ndarray) -> np.ndarray:
        """Find the lists to probe for each point by beam search. The first is its assigned list."""
        return np.concatenate(
            [self._search(batch) for batch in _split_into_batches(points)]
        )

    def centroids(self, lists: np.ndarray) -> np.ndarray:
        """Return each list's centroid, which is the sum of one centroid per level."""
        centroid_ids = np.unravel_index(lists, [len(level) for level in self.levels])
        return sum(level[ids] for level, ids in zip(self.levels, centroid_ids))

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode residuals and return their codes and reconstruction errors."""
        codes = [
            _find_nearest_centroids(subvectors, codebook)
            for subvectors, codebook in self._by_subspace(residuals)
        ]
        decoded = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(
            residuals - decoded, axis=1
        )

    def table_distances(self, codes: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Look up squared distances from encoded vectors (rows) to exact residuals (columns)."""
        distances = np.zeros((len(codes), len(residuals)), np.float32)
        for code, (subvectors, codebook) in zip(codes.T, self._by_subspace(residuals)):
            distances += squared_distances(codebook, subvectors)[code]
        return distances

    def _by_subspace(self, residuals: np.ndarray) -> zip:
        return zip(
            np.array_split(residuals, len(self.codebooks), axis=1), self.codebooks
        )

    def _search(self, points: np.ndarray) -> np.ndarray:
        list_ids = np.zeros((len(points), 1), np.int64)
        residuals = points[:, None, :]
        row_idx = np.arange(len(points))[:, None]
        for level in self.levels:
            distances = squared_distances(residuals, level).reshape(len(points), -1)
            top_k = np.argsort(distances, axis=1, kind="stable")[:, : self.probes]
            beam_idx, centroid_idx = np.divmod(top_k, len(level))
            list_ids = list_ids[row_idx, beam_idx] * len(level) + centroid_idx
            residuals = residuals[row_idx, beam_idx] - level[centroid_idx]
        return list_ids


def fit_quantiser(
    sample: np.ndarray, lists: int, subspaces: int, cosine: float, recall: float
) -> Quantiser:
    """Fit about ``lists`` lists, with enough probes to reach ``recall`` at similarity ``cosine``."""
    rng = np.random.default_rng(0)
    points = _drop_nearby_points(sample.astype(np.float32), cosine)
    n_levels = max(math.ceil(math.log(lists, _LEVEL_CENTROIDS)), 1)
    levels, residuals = [], points
    for _ in range(n_levels):
        levels.append(_k_means(residuals, math.ceil(lists ** (1 / n_levels)), rng))
        residuals = (
            residuals - levels[-1][_find_nearest_centroids(residuals, levels[-1])]
        )
    subspace_residuals = np.array_split(
        residuals, min(subspaces, points.shape[1]), axis=1
    )
    quantiser = Quantiser(
        levels,
        [
            _k_means(subvectors, _CODEBOOK_SIZE, rng)
            for subvectors in subspace_residuals
        ],
        probes=1,
    )

    queries, neighbours = _generate_calibration_pairs(points, cosine, rng)
    while quantiser.probes < math.prod(map(len, levels)):
        assigned_lists = quantiser.nearest_lists(neighbours)[:, :1]
        if (quantiser.nearest_lists(queries) == assigned_lists).any(
            axis=1
        ).mean() >= recall:
            break
        quantiser = replace(quantiser, probes=math.ceil(quantiser.probes * 1.5))
    return quantiser


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances from ``points`` (rows) to ``targets`` (columns)."""
    return (
        (points**2).sum(axis=-1)[..., None]
        - 2 * points @ targets.T
        + (targets**2).sum(axis=-1)
    )


def _drop_nearby_points(points: np.ndarray, cosine: float) -> np.ndarray:
    """Drop points within twice the threshold angle, ``arccos(cosine)``, of an earlier point.

    Otherwise a cluster of near-duplicates would get many centroids and be split across their lists.
    """
    keep_masks = []
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        end = start + _ROW_BATCH_SIZE
        is_close = points[start:end] @ points[:end].T >= 2 * cosine**2 - 1
        keep_masks.append(~np.tril(is_close, start - 1).any(axis=1))
    return points[np.concatenate(keep_masks)]


def _generate_calibration_pairs(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs at similarity ``cosine`` by rotating sampled points towards other samples."""
    queries, targets = points[rng.integers(len(points), size=(2, _CALIBRATION_PAIRS))]
    orthogonal = targets + rng.normal(0, 1e-3, targets.shape)
    orthogonal -= (orthogonal * queries).sum(axis=1, keepdims=True) * queries
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return queries, (cosine * queries + math.sqrt(1 - cosine**2) * orthogonal).astype(
        np.float32
    )


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:n_clusters]]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = (
        squared_distances(batch, centroids) for batch in _split_into_batches(points)
    )
    return np.concatenate([batch.argmin(axis=1) for batch in distances])


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, math.ceil(len(points) / _ROW_BATCH_SIZE))
