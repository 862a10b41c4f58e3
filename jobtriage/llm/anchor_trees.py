"""Score candidates against many anchors, pruning with bounds from neighbouring anchors' scores.

Anchors are connected in a minimum spanning tree. By the Cauchy-Schwarz inequality, a candidate's scores at
a child and its parent differ by at most the edge length times the candidate's norm. Each candidate's score
interval is therefore propagated down the tree, widening at every edge. The exact score is computed only
when the interval overlaps the anchor's score window, and the interval is then reset to that score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from jobtriage.llm.integer_vectors import l2_norms, squared_l2_norms

# Tolerance, relative to the vector norms, that widens intervals enough to cover rounding error.
_TOLERANCE = 1e-12
# Approximate cost of scoring a pair individually, relative to scoring it in a matrix product.
_SINGLE_PAIR_SCORE_COST = 24


class Matches(NamedTuple):
    """Matching anchor-candidate pairs, their exact scores and the total number of pairs scored."""

    anchors: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray
    n_scored: int


class AnchorTree:
    """Minimum spanning tree over integer vectors, rooted at the most central one and stored by level."""

    def __init__(self, anchors: np.ndarray) -> None:
        parents, depths = _build_spanning_tree(anchors.astype(np.float64))
        self._edges = (
            l2_norms(anchors - anchors[parents]) + _TOLERANCE * l2_norms(anchors).max()
        )
        self._levels = [
            np.flatnonzero(depths == depth) for depth in range(depths.max() + 1)
        ]
        # Index of each anchor's parent within the previous level.
        self._parent_places = [
            np.searchsorted(prev_level, parents[level])
            for prev_level, level in zip([[], *self._levels], self._levels)
        ]

    def in_windows(
        self,
        anchors: np.ndarray,
        candidates: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        eligible: np.ndarray,
    ) -> Matches:
        """Return the eligible pairs whose score is in the anchor's [low, high] window, at double precision.

        `anchors` must be the tree's vectors, with the same dtype and dimension as the candidates.
        """
        norms = l2_norms(candidates)
        matches = []
        n_scored = 0
        lows = lows.astype(np.float64)
        highs = highs.astype(np.float64)
        centres = np.zeros((1, len(candidates)))
        radii = np.full((1, len(candidates)), np.inf)
        for level, parent_indices in zip(self._levels, self._parent_places):
            low, high = lows[level, None], highs[level, None]
            centres = centres[parent_indices]
            radii = radii[parent_indices]
            radii += self._edges[level, None] * norms
            overlaps = (
                eligible[level] & (centres + radii >= low) & (centres - radii <= high)
            )
            pair_indices = np.flatnonzero(overlaps)
            scores = _score_pairs(anchors[level], candidates, pair_indices)
            centres.ravel()[pair_indices], radii.ravel()[pair_indices] = scores, 0
            match_indices = np.flatnonzero(
                overlaps & (centres >= low) & (centres <= high)
            )
            rows, columns = np.divmod(match_indices, len(candidates))
            matches.append(
                (
                    level[rows],
                    columns,
                    scores[np.searchsorted(pair_indices, match_indices)].astype(
                        np.int64
                    ),
                )
            )
            n_scored += len(pair_indices)
        return Matches(*map(np.concatenate, zip(*matches)), n_scored)


def _score_pairs(
    anchors: np.ndarray, candidates: np.ndarray, pair_indices: np.ndarray
) -> np.ndarray:
    """Compute the inner products at the given flat indices of the anchor-by-candidate matrix."""
    if len(pair_indices) * _SINGLE_PAIR_SCORE_COST > len(anchors) * len(candidates):
        return (anchors @ candidates.T).ravel()[pair_indices]
    rows, columns = np.divmod(pair_indices, len(candidates))
    return np.einsum("ij,ij->i", anchors[rows], candidates[columns])


def _build_spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's parent and depth using Prim's algorithm. The root is its own parent."""
    sq_distances = (
        squared_l2_norms(points)[:, None]
        + squared_l2_norms(points)
        - 2 * points @ points.T
    )
    current = sq_distances.sum(axis=1).argmin()
    parents = np.full(len(points), current)
    depths = np.zeros(len(points), np.int64)
    unvisited = np.ones(len(points), bool)
    min_sq_distances = np.full(len(points), np.inf)
    for _ in range(len(points) - 1):
        unvisited[current], min_sq_distances[current] = False, np.inf
        is_closer = unvisited & (sq_distances[current] < min_sq_distances)
        parents[is_closer], min_sq_distances[is_closer] = (
            current,
            sq_distances[current, is_closer],
        )
        current = min_sq_distances.argmin()
        depths[current] = depths[parents[current]] + 1
    return parents, depths
