"""An index that assigns each vector to a few cells, so that two similar vectors almost always share one.

This is an inverted multi-index (Babenko and Lempitsky, 2012). The principal components are split
round-robin into subspaces, each with its own centroids, and a cell combines one centroid from every
subspace. The number of cells can therefore grow with the table while the index stays small and each
vector is compared with only a few centroids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from jobtriage.llm.cosine_tiles import (
    CosineSearch,
    fit_principal_axes,
    project_onto_axes,
    l2_normalize,
)

_MAX_CENTROIDS = 256
_MAX_PROBES = 64
_K_MEANS_STEPS = 5


@dataclass(frozen=True, eq=False)
class CellIndex:
    """Principal `axes` and per-subspace `centroids` relative to `mean`. With no subspaces, there is one cell."""

    axes: np.ndarray
    mean: np.ndarray | float = 0.0
    centroids: tuple[np.ndarray, ...] = ()
    probes: int = 1

    @property
    def n_cells(self) -> int:
        return math.prod(map(len, self.centroids))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of each vector's top `probes` cells, in descending order of centroid score."""
        centred = project_onto_axes(vectors, self.axes) - self.mean
        cell_ids = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for subspace, centroids in enumerate(self.centroids):
            centroid_ids, centroid_scores = _top_k_scores(
                centred[:, subspace :: len(self.centroids)] @ centroids.T, self.probes
            )
            # Prune combinations: the i-th best cell so far with the j-th best centroid is dominated by i * j - 1 others.
            i, j = np.nonzero(
                np.outer(
                    range(1, len(cell_ids.T) + 1), range(1, len(centroid_ids.T) + 1)
                )
                <= self.probes
            )
            top_indices, scores = _top_k_scores(
                scores[:, i] + centroid_scores[:, j], self.probes
            )
            cell_ids = np.take_along_axis(
                cell_ids[:, i] * len(centroids) + centroid_ids[:, j],
                top_indices,
                axis=1,
            )
        return cell_ids


def _top_k_scores(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    top_indices = np.argsort(-scores, axis=1)[:, :k]
    return top_indices, np.take_along_axis(scores, top_indices, axis=1)


def fit_cell_index(
    sample: np.ndarray, n_cells: int, min_cosine: float, min_recall: float
) -> CellIndex:
    """Fit an index of up to about `n_cells` cells that reaches `min_recall` for pairs at exactly `min_cosine`.

    Recall is the fraction of pairs that share a cell, and its target determines the number of probes. It
    is measured on synthetic neighbors of a held-out quarter of the sample, and the target must also be
    met on the sample's real neighbor pairs. More similar pairs have higher recall. If too many probes are
    needed, the fit is retried with fewer cells, down to one.
    """
    unit_vectors = l2_normalize(sample)
    held_out, train = np.split(unit_vectors, [len(unit_vectors) // 4])
    single_cell_index = CellIndex(fit_principal_axes(train))
    if n_cells == 1 or min_recall >= 1 or not len(held_out):
        return single_cell_index

    neighbors = _find_previous_neighbors(train, single_cell_index.axes, min_cosine)
    eval_pairs = [
        (held_out, _perturb_vectors(held_out, min_cosine)),
        (train[neighbors >= 0], train[neighbors[neighbors >= 0]]),
    ]
    # Drop near-duplicates before fitting. A large group would otherwise attract centroids and be split across cells.
    points = train[neighbors < 0] @ single_cell_index.axes
    while n_cells > 1:
        index = _fit_centroids(single_cell_index, points, n_cells)
        required_probes = (
            _min_probes_for_shared_cell(index, left, right)
            for left, right in eval_pairs
            if len(left)
        )
        probes = max(
            int(np.quantile(probe_counts, min_recall, method="higher"))
            for probe_counts in required_probes
        )
        # With p probes, the ratio of within-cell candidate pairs to all pairs is p * p / n_cells.
        if probes <= _MAX_PROBES and probes**2 < index.n_cells:
            return replace(index, probes=probes)
        n_cells //= 4
    return single_cell_index


def _find_previous_neighbors(
    unit_vectors: np.ndarray, axes: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the index of each row's last preceding neighbor at the `min_cosine` threshold, or -1 if none."""
    neighbors = np.full(len(unit_vectors), -1)
    row_indices = np.arange(len(unit_vectors))
    for left, right, is_neighbor in CosineSearch(unit_vectors, axes, min_cosine).links(
        row_indices, row_indices
    ):
        neighbors[right] = np.maximum(
            neighbors[right], np.where(is_neighbor, left[:, None], -1).max(axis=0)
        )
    return neighbors


def _perturb_vectors(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each vector by `arccos(cosine)`, in a direction along which the input vectors vary."""
    targets = np.roll(unit_vectors, 1, axis=0) + np.random.default_rng(0).normal(
        0, 1e-6, unit_vectors.shape
    )
    orthogonal = l2_normalize(
        targets - unit_vectors * (targets * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _fit_centroids(index: CellIndex, points: np.ndarray, n_cells: int) -> CellIndex:
    n_subspaces = min(math.ceil(math.log(n_cells, _MAX_CENTROIDS)), points.shape[1])
    mean = points.mean(axis=0)
    n_centroids = min(math.ceil(n_cells ** (1 / n_subspaces)), _MAX_CENTROIDS)
    centroids = tuple(
        _spherical_k_means((points - mean)[:, subspace::n_subspaces], n_centroids)
        for subspace in range(n_subspaces)
    )
    return replace(index, mean=mean, centroids=centroids, probes=_MAX_PROBES)


def _spherical_k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = l2_normalize(points[:n_centroids])
    for _ in range(_K_MEANS_STEPS):
        np.add.at(centroids, (points @ centroids.T).argmax(axis=1), points)
        centroids = l2_normalize(centroids)
    return centroids


def _min_probes_for_shared_cell(
    index: CellIndex, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum probes each pair needs to share a cell, or `_MAX_PROBES + 1` if it shares none."""
    left_cells = index.cells(left)
    right_cells = index.cells(right)
    probes = np.arange(1, left_cells.shape[1] + 1, dtype=np.int8)
    is_same_cell = left_cells[:, :, None] == right_cells[:, None, :]
    return np.where(
        is_same_cell, np.maximum.outer(probes, probes), _MAX_PROBES + 1
    ).min(axis=(1, 2))
