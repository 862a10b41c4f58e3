"""Integer quantization of embeddings, so that sums are exact and independent of summation order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from jobtriage.llm.arrays import to_padded_matrix

# True for a vector without null or non-finite components. Spark orders NaN above infinity.
EMBEDDING_IS_FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"

# Limits for exact integers in float64 and int64, with headroom for rounding error in the norms.
_EXACT_IN_DOUBLES, _EXACT_IN_LONGS = 9e15, 9e18


def quantize_embeddings(
    embeddings: pa.Array, scale: int, dim: int | None = None
) -> np.ndarray:
    """Quantize each vector to a row of `floor(scale * x)`, zero-padded to `dim` or to the longest vector.

    Raises an `OverflowError` for a vector that is too large for 64-bit integers at this scale.
    """
    matrix = to_padded_matrix(embeddings, dim or 1)
    if dim is not None and matrix.shape[1] > dim:
        raise ValueError(
            f"a vector has {matrix.shape[1]} components, where at most {dim} are expected"
        )
    with np.errstate(over="ignore"):
        np.floor(matrix * scale, out=matrix)
        if l2_norms(matrix).max(initial=0) > _EXACT_IN_LONGS / 2:
            raise OverflowError(
                f"a vector is too large for 64-bit integers at a scale of {scale}"
            )
    return matrix.astype(np.int64)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(squared_l2_norms(vectors.astype(np.float64, copy=False)))


def squared_l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def prepare_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate both matrices to their common dimension and cast to the fastest dtype with exact inner products."""
    dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :dim], right[:, :dim]
    dtype = select_exact_dtype(
        l2_norms(left).max(initial=0) * l2_norms(right).max(initial=0)
    )
    return left.astype(dtype), right.astype(dtype)


def select_exact_dtype(magnitude: float) -> type:
    """Return the fastest dtype that is exact for integers up to `magnitude`, or raise `OverflowError` if none is."""
    if magnitude > _EXACT_IN_LONGS:
        raise OverflowError(
            "the vectors are too large for 64-bit results; choose a smaller scale"
        )
    return np.float64 if magnitude < _EXACT_IN_DOUBLES else np.int64
