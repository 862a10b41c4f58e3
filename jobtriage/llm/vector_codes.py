"""Product quantization of embeddings to one byte per subvector, with codebooks trained by ball k-means.

Vectors are never shuffled. In each iteration, tasks assign their subvectors to the broadcast centroids, and
only per-centroid sums are collected. Vectors are persisted with their codes between iterations, because each
iteration starts from the previous cluster assignments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtriage.llm.arrays import to_binary_array, to_byte_buffers, to_list_array
from jobtriage.llm.ball_kmeans import BallKMeansAssigner
from jobtriage.llm.batches import map_batches, flatten_struct
from jobtriage.llm.cluster import ship_package_to_executors
from jobtriage.llm.integer_vectors import (
    EMBEDDING_IS_FINITE,
    select_exact_dtype,
    quantize_embeddings,
)
from jobtriage.sources.storage import Scratch, store

_SLICE_VALUES = 1 << 18


@dataclass(frozen=True)
class Quantizer:
    """Product quantization settings: `parts` subvectors per vector and `entries` centroids per codebook."""

    parts: int = 16
    entries: int = 64
    iterations: int = 2
    # Each component x is quantized to the integer floor(scale * x).
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            not 1 <= self.entries <= 256
            or min(self.parts, self.scale, self.iterations + 1) < 1
        ):
            raise ValueError(
                "entries must be from 1 to 256, parts and scale positive, iterations 0 or more"
            )


@dataclass(eq=False)
class Codebooks:
    """Integer centroids in `entries`, of shape `(parts, centroids, subvector_dim)`. At most the size of 256 vectors."""

    entries: np.ndarray
    scale: int

    @cached_property
    def balls(self) -> BallKMeansAssigner:
        return BallKMeansAssigner(self.entries)

    def cut(self, embeddings: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield bounded row slices with their integer subvectors, of shape `(vectors, parts, subvector_dim)`."""
        n_parts, _, subvector_dim = self.entries.shape
        step = _SLICE_VALUES // (n_parts * subvector_dim) + 1
        for rows in (
            slice(start, start + step) for start in range(0, len(embeddings), step)
        ):
            yield rows, quantize_embeddings(
                embeddings[rows], self.scale, n_parts * subvector_dim
            ).reshape(-1, n_parts, subvector_dim)

    def indexes(self, codes: pa.Array) -> np.ndarray:
        """Unpack codes into centroid indexes of shape `(vectors, parts)`."""
        return to_byte_buffers(codes)[0].reshape(len(codes), len(self.entries))

    def sha256(self) -> str:
        """Return a fingerprint of the centroids, used to check that stored codes match these codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per `part`, holding its `entries` and the `scale`."""
        rows = [
            (part, centroids, self.scale)
            for part, centroids in enumerate(self.entries.tolist())
        ]
        return spark.createDataFrame(
            rows, "part int, entries array<array<long>>, scale long"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Codebooks:
        """Load codebooks from a DataFrame produced by `to_table`."""
        rows = sorted(df.select("part", "entries", "scale").collect())
        return cls(
            np.atleast_3d(np.array([row.entries for row in rows], np.int64)),
            rows[0].scale,
        )


def compress_vectors(
    vectors: DataFrame, quantizer: Quantizer = Quantizer()
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on `embedding` and replace it with `code` and `error`. Return the rows and codebooks.

    Each codebook is initialized from the subvectors of the rows with the smallest `vec_id`. An iteration assigns
    each subvector to its nearest centroid (lowest index on ties) and updates each non-empty cluster's centroid to
    the floor of its mean. `code` has one byte per subvector, and `error` is the squared distance to the centroids.

    Vectors that are null or have a null or non-finite component are dropped. The rest, including empty ones,
    are zero-padded to a common length divisible by the number of parts. With fewer vectors than centroids
    the codebooks are smaller, and empty input gives no rows and no centroids. Duplicate rows all count.
    Null ids sort last, and ties on id are broken by the vector. Other columns are preserved.
    """
    df = vectors.filter(EMBEDDING_IS_FINITE).drop("code", "error")
    codebooks = _init_codebooks(df, quantizer)
    with Scratch(vectors.sparkSession) as scratch:
        for _ in range(quantizer.iterations):
            df = scratch.replace(df, _assign_codes(df, codebooks))
            codebooks = _update_centroids(codebooks, df)
        return (
            store(_assign_codes(df, codebooks).drop("embedding"), "vector-codes"),
            codebooks,
        )


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode like `compress_vectors`, using existing codebooks. Fails if a vector exceeds their dimension."""
    return _assign_codes(
        vectors.filter(EMBEDDING_IS_FINITE).drop("code"), codebooks
    ).drop("embedding")


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace `embedding` with the vector reconstructed from `code`, or null if the code is null."""
    ship_package_to_executors(encoded_df.sparkSession)
    codebooks_bc = encoded_df.sparkSession.sparkContext.broadcast(codebooks)

    def decode(batch: pa.Array) -> pa.Array:
        centroids = codebooks_bc.value.entries
        is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
        selected = centroids[
            np.arange(len(centroids)), codebooks_bc.value.indexes(batch.drop_null())
        ]
        # An integer n represents the interval [n, n + 1), so dequantize to the midpoint.
        values = ((selected.ravel() + 0.5) / codebooks_bc.value.scale).astype(
            np.float32
        )
        decoded = to_list_array(
            values, np.arange(len(selected) + 1) * len(centroids) * centroids.shape[2]
        )
        return decoded.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return encoded_df.withColumn(
        "embedding", F.arrow_udf(decode, "array<float>")("code")
    )


def _init_codebooks(df: DataFrame, quantizer: Quantizer) -> Codebooks:
    max_dim = df.agg(F.max(F.size("embedding"))).first()[0] or 1
    subvector_dim = -(-max_dim // quantizer.parts)
    sort_key = F.struct(F.isnull("vec_id"), "vec_id", "embedding")
    # Aggregating merges the per-partition top rows on an executor, so only the final seeds reach the driver.
    seed_df = df.select(sort_key.alias("seed")).orderBy("seed").limit(quantizer.entries)
    seeds = seed_df.selectExpr("sort_array(collect_list(seed)).embedding").first()[0]
    quantized = quantize_embeddings(
        pa.array(seeds, pa.list_(pa.float64())),
        quantizer.scale,
        quantizer.parts * subvector_dim,
    )
    return Codebooks(
        quantized.reshape(-1, quantizer.parts, subvector_dim).swapaxes(0, 1).copy(),
        quantizer.scale,
    )


def _assign_codes(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or update `code` and `error`, warm-starting from existing codes if present."""
    ship_package_to_executors(df.sparkSession)
    codebooks_bc = df.sparkSession.sparkContext.broadcast(codebooks)
    has_codes = "code" in df.columns

    def assign(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for embeddings, prev_codes in batches:
            for row_slice, subvectors in codebooks_bc.value.cut(embeddings):
                if has_codes:
                    codes, errors, _ = codebooks_bc.value.balls.reassign(
                        subvectors, codebooks_bc.value.indexes(prev_codes[row_slice])
                    )
                else:
                    codes, errors, _ = codebooks_bc.value.balls.assign_first(subvectors)
                packed = to_binary_array(
                    codes.astype(np.uint8).ravel(),
                    np.arange(len(codes) + 1) * len(codes.T),
                )
                total_errors = errors.sum(
                    axis=1,
                    dtype=select_exact_dtype(
                        errors.sum(axis=1, dtype=np.float64).max()
                    ),
                )
                yield pa.StructArray.from_arrays(
                    [packed, total_errors.astype(np.int64)], ["code", "error"]
                )

    prev_codes = F.col("code") if has_codes else F.lit(b"")
    return flatten_struct(
        df, F.arrow_udf(assign, "code binary, error long")("embedding", prev_codes)
    )


def _update_centroids(codebooks: Codebooks, df: DataFrame) -> Codebooks:
    """Return codebooks with each non-empty cluster's centroid set to the floor of its subvectors' mean."""
    codebooks_bc = df.sparkSession.sparkContext.broadcast(codebooks)
    n_parts, n_centroids, subvector_dim = codebooks.entries.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((2, n_parts * n_centroids * subvector_dim), np.int64)
        for batch in batches:
            for row_slice, subvectors in codebooks_bc.value.cut(batch["embedding"]):
                cluster_ids = (
                    codebooks_bc.value.indexes(batch["code"][row_slice])
                    + np.arange(n_parts) * n_centroids
                )
                flat_indexes = (
                    cluster_ids[:, :, None] * subvector_dim + np.arange(subvector_dim)
                ).ravel()
                np.add.at(totals, flat_indexes, subvectors.ravel())
                counts += np.bincount(flat_indexes, minlength=len(counts))
        used_indexes = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": used_indexes,
                "total": totals[used_indexes],
                "n": counts[used_indexes],
            }
        )

    partial_sums = map_batches(
        df.select("embedding", "code"), sum_partition, "cell long, total long, n long"
    )
    sums = partial_sums.groupBy("cell").sum("total", "n").toArrow()
    flat_indexes, totals, counts = (column.to_numpy() for column in sums.columns)
    centroids = codebooks.entries.copy()
    centroids.flat[flat_indexes] = totals // counts
    return Codebooks(centroids, codebooks.scale)
