"""The assignment step of ball k-means (Xia et al., 2020), for several codebooks at once.

The subvectors assigned to a centroid (codebook entry) form a ball whose radius is the distance to the furthest
one. Another centroid is a neighbour if the midpoint between the two lies within that radius. A subvector closer
to its centroid than the nearest midpoint is in the stable area and keeps its assignment without comparisons. The
other midpoints divide the ball into annuli, and a subvector in annulus m can only move to the m nearest neighbours.

Squared distances are exact integers, so the result is identical to a brute-force search.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from jobtriage.llm.integer_vectors import select_exact_dtype, l2_norms, squared_l2_norms


class Assignment(NamedTuple):
    """Each subvector's nearest centroid and squared distance to it, plus the number of distances computed."""

    codes: np.ndarray
    errors: np.ndarray
    n_distances: int


class BallKMeansAssigner:
    """Assigns subvectors, shaped `(vectors, codebooks, dim)`, to centroids, shaped `(codebooks, entries, dim)`."""

    def __init__(self, entries: np.ndarray) -> None:
        self._entries = entries
        n_codebooks, k, _ = entries.shape
        centroids = entries.astype(
            select_exact_dtype((2 * l2_norms(entries).max()) ** 2)
        )
        sq_distances = np.stack(
            [squared_l2_norms(centroids - centroids[:, [i]]) for i in range(k)], axis=1
        ).astype(np.int64)
        # Make each centroid sort first in its own neighbour list, even ahead of duplicates, then drop it.
        sq_distances[:, range(k), range(k)] = -1
        order = np.argsort(sq_distances, axis=2, kind="stable")[:, :, 1:]
        self._first_balls = np.arange(n_codebooks) * k
        # Row m holds each centroid's m-th nearest neighbour and the squared distance to it.
        self._neighbours = (
            (order + self._first_balls[:, None, None])
            .reshape(n_codebooks * k, -1)
            .T.copy()
        )
        self._gaps = (
            np.take_along_axis(sq_distances, order, axis=2)
            .reshape(n_codebooks * k, -1)
            .T.copy()
        )

    def assign_first(self, subvectors: np.ndarray) -> Assignment:
        """Compute the initial assignment by comparing each subvector with every centroid in its codebook."""
        codes = np.empty(subvectors.shape[:2], np.int64)
        dtype = self._number_type(subvectors)
        for i, entries in enumerate(self._entries.astype(dtype)):
            codes[:, i] = (
                subvectors[:, i].astype(dtype) @ (-2 * entries.T)
                + squared_l2_norms(entries)
            ).argmin(axis=1)
        errors = squared_l2_norms(
            subvectors - self._entries[np.arange(len(self._entries)), codes]
        )
        return Assignment(codes, errors, codes.size * self._entries.shape[1])

    def reassign(self, subvectors: np.ndarray, codes: np.ndarray) -> Assignment:
        """Reassign subvectors from their previous centroids to the nearest. Ties go to the lower index."""
        dtype = self._number_type(subvectors)
        points, centroids = (
            arr.reshape(-1, subvectors.shape[2]).astype(dtype)
            for arr in (subvectors, self._entries)
        )
        cluster_ids = (codes + self._first_balls).ravel()
        nearest = cluster_ids.copy()
        errors = squared_l2_norms(points - centroids[cluster_ids]).astype(np.int64)
        # The midpoint to a centroid is within d if the centroid is within 2d, i.e. 4x the squared distance.
        search_bounds = 4 * errors.view(np.uint64)
        radii = np.zeros(len(centroids), np.uint64)
        search_bounds[errors >= 2**61] = 2**63
        np.maximum.at(radii, cluster_ids, search_bounds)

        active = np.arange(len(points))
        n_distances = len(points)
        for neighbours, neighbour_sq_distances in zip(
            self._neighbours, self._gaps.view(np.uint64)
        ):
            if not (neighbour_sq_distances <= radii).any():
                break
            active = active[
                neighbour_sq_distances[cluster_ids[active]] <= search_bounds[active]
            ]
            candidates = neighbours[cluster_ids[active]]
            sq_distances = squared_l2_norms(points[active] - centroids[candidates])
            is_better = (sq_distances < errors[active]) | (
                (sq_distances == errors[active]) & (candidates < nearest[active])
            )
            nearest[active[is_better]], errors[active[is_better]] = (
                candidates[is_better],
                sq_distances[is_better],
            )
            n_distances += len(active)
        new_codes = nearest.reshape(codes.shape) - self._first_balls
        return Assignment(new_codes, errors.reshape(codes.shape), n_distances)

    def _number_type(self, subvectors: np.ndarray) -> type:
        """Return a dtype that exactly represents the squared distance from any subvector to any centroid."""
        return select_exact_dtype(
            (l2_norms(subvectors).max() + l2_norms(self._entries).max()) ** 2
        )
