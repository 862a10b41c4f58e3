"""Synthetic test vectors and pure-Python reference implementations of integer vector arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from jobtriage.llm.block_search import VectorBlock, BlockConfig

# Small enough that a few hundred rows span multiple blocks, groups and lanes.
TINY_BLOCKS = BlockConfig(block_values=120, group_bytes=6000)

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 0.0]]


def make_edge_case_rows(seed: int, count: int = 240) -> list[tuple]:
    """Generate `(vec_id, embedding, label)` rows on a coarse grid to force ties, plus edge-case rows."""
    rng = np.random.default_rng(seed)
    vectors = (rng.integers(-3, 4, (count, 6)) / 3).tolist()
    vectors[::3] = [vectors[1]] * len(vectors[::3])
    vectors += [*INVALID_VECTORS, [], [0.0] * 6, [-1e-9], [0.5] * 9, [-40.0, 900.0]]
    ids = rng.permutation(len(vectors)) - 20
    rows = [(int(i), vector, int(rng.integers(3))) for i, vector in zip(ids, vectors)]
    return [
        *rows,
        rows[4],
        rows[4],
        (None, [1.0] * 6, 1),
        (2**62, [1.0] * 6, None),
        (2**62 + 1, [1.0] * 6, 7),
    ]


def integers(vector: list | None, scale: int) -> list[int] | None:
    """Quantize a vector to integers. Return None if it is null or has null or non-finite values."""
    if vector is None or not all(x is not None and math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def rank_by_score(query: tuple, rows: list[tuple], scale: int) -> list[tuple]:
    """Return `(score, vec_id, label)` for valid rows by descending dot product, or `[]` for an invalid query."""
    query_vector = integers(query[1], scale)
    if query_vector is None or query[0] is None:
        return []
    candidates = [
        (i, vector, label)
        for i, v, label in rows
        if i is not None
        for vector in [integers(v, scale)]
    ]
    scored = [
        (sum(map(int.__mul__, query_vector, vector)), i, label)
        for i, vector, label in candidates
        if vector is not None
    ]
    return sorted(scored, key=lambda row: (-row[0], row[1]))


def block(vectors: np.ndarray, **columns) -> VectorBlock:
    return VectorBlock(vectors.astype(np.int64), pa.record_batch(columns))
