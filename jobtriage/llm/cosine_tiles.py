"""Cosine similarity between two tiles of vectors, pruning on the leading principal components first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Allows for rounding errors in the projected coordinates, so that pruning never drops a true match.
TOLERANCE = 1e-9
# The residual beyond this many principal axes is bounded by its norm, so vectors may have any dimension.
MAX_AXES = 256

_BLOCK_ROWS = 1024


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which is exact and prevents overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Zero rows are unchanged."""
    vectors = rescale_vectors(vectors)
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), TOLERANCE
    )


def fit_principal_axes(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the leading axes as columns. The vectors are not centered, so the rotation preserves dot products."""
    return np.linalg.svd(unit_vectors, full_matrices=False).Vh[:MAX_AXES].T.copy()


def project_onto_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize the vectors and project them onto the axes. Missing dimensions on either side count as zeros."""
    return l2_normalize(vectors)[:, : len(axes)] @ axes[: vectors.shape[1]]


def find_densest_direction(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Find the row with the most neighbors and return the mean direction of that row and its neighbors."""
    unit_vectors = l2_normalize(vectors)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine - TOLERANCE
    return unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]].mean(axis=0)


def in_clique(
    vectors: np.ndarray, centers: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Flag rows within half the threshold angle of their center. Such rows form a clique around each center."""
    return (l2_normalize(vectors) * l2_normalize(centers)).sum(axis=1) > np.sqrt(
        (1 + min_cosine) / 2 + TOLERANCE
    )


class CosineSearch:
    """Finds the pairs of rows whose cosine similarity meets a threshold.

    Dot products are accumulated over a quarter, a half and then all of the principal coordinates. The remaining
    coordinates add at most the product of the residual norms, so each stage prunes the rows and columns in
    which no pair can reach the threshold. The remaining candidates are verified on the unprojected vectors.
    """

    def __init__(
        self, vectors: np.ndarray, axes: np.ndarray, min_cosine: float
    ) -> None:
        self._vectors = rescale_vectors(vectors)
        self._min_cosine = min_cosine
        self._norms = np.linalg.norm(self._vectors, axis=1)
        projected = project_onto_axes(vectors, axes)
        n_axes = axes.shape[1]
        residual_norms = np.sqrt(1 + TOLERANCE - np.cumsum(projected**2, axis=1))
        stops = sorted({-(-n_axes // 4), -(-n_axes // 2), n_axes})
        # Append the residual norm as an extra column, so that a single matrix product gives the upper bound.
        self._stages = [
            np.column_stack([projected[:, start:stop], residual_norms[:, stop - 1]])
            for start, stop in zip([0, *stops], stops)
        ]

    def links(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per block, the left indices, the right indices and a mask of the matching pairs with left < right.

        Row indices must be in ascending order.
        """
        for left in np.split(
            left_rows, range(_BLOCK_ROWS, len(left_rows), _BLOCK_ROWS)
        ):
            for right in np.split(
                right_rows, range(_BLOCK_ROWS, len(right_rows), _BLOCK_ROWS)
            ):
                if len(left) and len(right) and left[0] < right[-1]:
                    left_candidates, right_candidates = self._narrow(left, right)
                    if len(left_candidates):
                        yield left_candidates, right_candidates, self._confirm(
                            left_candidates, right_candidates
                        )

    def _narrow(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        partial_dots = (
            np.where(left[:, None] < right, 0, -np.inf)
            if left[-1] >= right[0]
            else None
        )
        for stage in self._stages:
            upper_bounds = stage[left] @ stage[right].T
            if partial_dots is not None:
                upper_bounds += partial_dots
            is_candidate = upper_bounds >= self._min_cosine - TOLERANCE
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            left, right = left[row_mask], right[column_mask]
            if not len(left):
                break
            partial_dots = upper_bounds[np.ix_(row_mask, column_mask)] - np.outer(
                stage[left, -1], stage[right, -1]
            )
        return left, right

    def _confirm(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dot_products = self._vectors[left] @ self._vectors[right].T
        cosines = dot_products / np.outer(self._norms[left], self._norms[right])
        return (cosines >= self._min_cosine) & (left[:, None] < right)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> None:
    """Apply a block of new edges to `roots` in place, mapping each row to the smallest row in its component."""
    while (unmerged := adjacency & (roots[left, None] != roots[right])).any():
        row_mask = unmerged.any(axis=1)
        column_mask = unmerged.any(axis=0)
        left_roots = roots[
            np.concatenate([left[row_mask], left[unmerged.argmax(axis=0)[column_mask]]])
        ]
        right_roots = roots[
            np.concatenate(
                [right[unmerged.argmax(axis=1)[row_mask]], right[column_mask]]
            )
        ]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
