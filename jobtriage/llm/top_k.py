"""Exact inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each block of rows has one sorted list per dimension. A query scans a list in descending order if its
component in that dimension is positive and in ascending order if it is negative, computing the full
score of every row it visits. The values at the current depth give an upper bound on the score of any
unseen row, so the query terminates as soon as that bound cannot beat its k-th result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from jobtriage.llm.block_search import (
    VectorBlock,
    BlockConfig,
    TopKAccumulator,
    with_row_id,
    search_blocks,
)
from jobtriage.llm.integer_vectors import EMBEDDING_IS_FINITE, prepare_exact_matmul
from jobtriage.sources.storage import Scratch, store

# Number of queries that scan the lists together. Rows visited by any of them are scored in one matrix product.
_QUERY_BATCH_SIZE = 256
_ROW_BATCH_SIZE = 2048


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    skip_own_id: bool = True,
    block_config: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return the k highest-scoring vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the inner product
    after quantizing each component x to `floor(scale * x)`. Ties go to the smaller id. With `skip_own_id`,
    rows with the query's id are excluded. A query returns fewer than k rows only if too few are eligible.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Neither queries nor results are deduplicated. If either input is empty, the result is
    empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    search_factory = partial(ThresholdSearch, k=k, skip_own_id=skip_own_id)
    with Scratch(vectors.sparkSession) as scratch:
        indexed_queries = with_row_id(
            _filter_valid_vectors(queries), ["vec_id"], "contest", scratch
        )
        matches = search_blocks(
            indexed_queries,
            _filter_valid_vectors(vectors),
            search_factory,
            k,
            scale,
            block_config,
            scratch,
        )
        results = matches.join(
            indexed_queries.selectExpr("contest", "vec_id AS query_id"), "contest"
        )
        return store(results.select("query_id", "rank", "vec_id", "score"), "top-k")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.filter(f"vec_id IS NOT NULL AND {EMBEDDING_IS_FINITE}").selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )


class SortedLists:
    """A block's rows as one ascending list per dimension, plus one list sorted by id."""

    def __init__(self, rows: VectorBlock, width: int) -> None:
        id_order = np.argsort(rows.numbers("vec_id"), kind="stable")
        self.ids = rows.numbers("vec_id")[id_order]
        self.vectors = rows.vectors[id_order, :width]
        # Downcast first, because NumPy sorts narrow integer types in linear time.
        downcast = self.vectors.T.astype(
            np.min_scalar_type(-1 - np.abs(self.vectors).max()), order="C"
        )
        self._order = np.argsort(downcast, axis=1, kind="stable")

    def between(
        self,
        start: int,
        stop: int,
        descending_dims: np.ndarray,
        ascending_dims: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the rows at depths `[start, stop)` in the id list or any selected dimension's list."""
        mask = np.zeros(len(self.ids), bool)
        mask[start:stop] = True
        mask[self._order[:, ::-1][descending_dims, start:stop]] = True
        mask[self._order[ascending_dims, start:stop]] = True
        return mask

    def bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of a row at or beyond `depth` in all its lists."""
        dimensions = np.arange(len(self._order))
        max_values, min_values = (
            self.vectors[self._order[:, position], dimensions]
            for position in (-1 - depth, depth)
        )
        terms = queries * np.where(queries > 0, max_values, min_values).astype(
            np.float64
        )
        # The margin covers all rounding errors, and the floor removes it again wherever doubles are exact.
        return np.floor(terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1))


class ThresholdSearch:
    """Track the running top-k rows for a block of queries. `n_scored` counts the scores computed."""

    def __init__(self, queries: VectorBlock, k: int, skip_own_id: bool) -> None:
        self._queries = queries
        self._skip_own_id = skip_own_id
        self.contests = queries.numbers("contest")
        self.leaders = TopKAccumulator(len(queries[0]), k)
        self.n_scored = 0

    def scan(self, rows: VectorBlock) -> None:
        lists = SortedLists(rows, self._queries.vectors.shape[1])
        queries, vectors = prepare_exact_matmul(self._queries.vectors, lists.vectors)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            self._walk(
                np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries))),
                queries,
                vectors,
                lists,
            )

    def _walk(
        self,
        active_indices: np.ndarray,
        queries: np.ndarray,
        vectors: np.ndarray,
        lists: SortedLists,
    ) -> None:
        unseen, depth = np.ones(len(vectors), bool), 0
        while unseen.any():
            # An unseen row that ties the k-th score can still enter the top k if its id is smaller.
            can_improve = self.leaders.would_take(
                active_indices,
                lists.ids[depth],
                lists.bounds(queries[active_indices], depth),
            )
            if not len(active_indices := active_indices[can_improve]):
                return
            active_queries = queries[active_indices]
            next_depth = 2 * depth + 1
            visited = lists.between(
                depth,
                next_depth,
                (active_queries > 0).any(axis=0),
                (active_queries < 0).any(axis=0),
            )
            candidates = np.flatnonzero(visited & unseen)
            for batch in np.split(
                candidates, range(_ROW_BATCH_SIZE, len(candidates), _ROW_BATCH_SIZE)
            ):
                self._enter(
                    active_indices, lists.ids[batch], active_queries @ vectors[batch].T
                )
            unseen[candidates], depth = False, next_depth

    def _enter(
        self, active_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.n_scored += scores.size
        kth_scores = self.leaders.scores[active_indices, -1:].astype(scores.dtype)
        query_positions, rows = np.divmod(
            np.flatnonzero(scores >= kth_scores), max(len(ids), 1)
        )
        if self._skip_own_id:
            is_other_id = (
                ids[rows]
                != self._queries.numbers("vec_id")[active_indices[query_positions]]
            )
            query_positions = query_positions[is_other_id]
            rows = rows[is_other_id]
        self.leaders.offer(
            active_indices[query_positions], ids[rows], scores[query_positions, rows]
        )
