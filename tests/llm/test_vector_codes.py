from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtriage.llm.ball_kmeans import BallKMeansAssigner
from jobtriage.llm.integer_vectors import quantize_embeddings
from jobtriage.llm.queries import vector_codes
from jobtriage.llm.vector_codes import (
    Codebooks,
    Quantizer,
    compress_vectors,
    decode_vectors,
    encode_vectors,
)
from tests.llm.vectors import INVALID_VECTORS, make_edge_case_rows, integers


def reference_k_means(rows, quantizer):
    """Run brute-force k-means and return `(vec_id, code, error)` for each valid row, plus the codebooks."""
    rows = [row for row in rows if integers(row[1], 1) is not None]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    width = -(-max(len(row[1]) for row in rows) // quantizer.parts)
    padded = [
        integers(row[1], quantizer.scale) + [0] * width * quantizer.parts
        for row in rows
    ]
    codebooks, assignments = [], []
    for start in range(0, width * quantizer.parts, width):
        subvectors = [vector[start : start + width] for vector in padded]
        codebook = subvectors[: quantizer.entries]
        for remaining in reversed(range(quantizer.iterations + 1)):
            nearest = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(v, c)), i)
                    for i, c in enumerate(codebook)
                )
                for v in subvectors
            ]
            for index in {index for _, index in nearest} if remaining else ():
                members = [
                    subvector
                    for subvector, (_, cluster) in zip(subvectors, nearest)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codebooks.append(codebook)
        assignments.append(nearest)
    return [
        (row[0], bytes(i for _, i in matches), sum(d for d, _ in matches))
        for row, *matches in zip(rows, *assignments)
    ], codebooks


def collect_codes(df):
    return sorted(
        ((row.vec_id, bytes(row.code), row.error) for row in df.collect()), key=repr
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    width=st.integers(1, 4),
    size=st.integers(1, 12),
    spread=st.sampled_from([1, 4, 7 * 10**8]),
)
def test_ball_kmeans_finds_nearest_centroid_from_any_previous_assignment(
    seed, width, size, spread
):
    rng = np.random.default_rng(seed)
    centroids, subvectors = (
        rng.integers(-spread, spread + 1, shape)
        for shape in ((3, size, width), (50, 3, width))
    )
    distances = ((subvectors[:, :, None] - centroids) ** 2).sum(axis=3)
    assigner = BallKMeansAssigner(centroids)
    for assignment in (
        assigner.assign_first(subvectors),
        assigner.reassign(subvectors, rng.integers(size, size=(50, 3))),
    ):
        assert np.array_equal(assignment.codes, distances.argmin(axis=2))
        assert np.array_equal(assignment.errors, distances.min(axis=2))


def test_reassign_skips_stable_region_and_compares_annulus_only_with_neighbours():
    assigner = BallKMeansAssigner(np.array([[[100], [0], [300], [1000]]]))
    for value, code, n_distances in [
        (49, 1, 1),
        (50, 0, 2),
        (149, 0, 2),
        (201, 2, 3),
        (-500, 1, 4),
    ]:
        assignment = assigner.reassign(np.array([[[value]]]), np.array([[1]]))
        assert (assignment.codes.item(), assignment.n_distances) == (code, n_distances)


def test_sample_vector_codes_match_reference_sql(spark, sample_tables, stated_in_sql):
    assert sorted(vector_codes(spark, sample_tables).collect()) == stated_in_sql(
        vector_codes
    )


@pytest.mark.parametrize(
    "quantizer", [Quantizer(), Quantizer(parts=2, entries=9, iterations=4, scale=7)]
)
def test_edge_case_rows_match_reference_k_means(embeddings, quantizer):
    rows = make_edge_case_rows(seed=1)
    expected, expected_codebooks = reference_k_means(rows, quantizer)
    codes_df, codebooks = compress_vectors(embeddings(rows), quantizer)
    assert (
        collect_codes(codes_df) == sorted(expected, key=repr)
        and codebooks.entries.tolist() == expected_codebooks
    )
    assert codes_df.columns == [
        "vec_id",
        "label",
        "score",
        "contest",
        "vector",
        "code",
        "error",
    ]


def test_reloaded_codebooks_encode_identically_and_small_input_round_trips(
    spark, embeddings
):
    rows = [(1, [0.3, -0.7, 0.0, 2.0], 0), (2, [-1.0, 0.001, 0.5, 0.25], 0)]
    codes_df, fitted = compress_vectors(
        embeddings(rows), Quantizer(parts=2, iterations=0)
    )
    codebooks = Codebooks.from_table(fitted.to_table(spark))
    assert (
        collect_codes(encode_vectors(embeddings(rows), codebooks))
        == collect_codes(codes_df)
        == [(1, b"\0\0", 0), (2, b"\1\1", 0)]
    )

    with_null_df = (
        codes_df.select("vec_id", "code")
        .union(spark.sql("SELECT 0L, NULL"))
        .coalesce(1)
    )
    decoded = [
        row.embedding
        for row in sorted(decode_vectors(with_null_df, codebooks).collect())
    ]
    assert decoded[0] is None and np.allclose(
        decoded[1:], [row[1] for row in rows], atol=0.5 / 256
    )


def test_null_labels_are_aggregated_as_one_group(spark, embeddings, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(200, 32)).tolist()
    embeddings([(i, v, i % 3 or None) for i, v in enumerate(vectors)]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    unlabelled = [
        row
        for row in vector_codes(spark, str(tmp_path)).collect()
        if row.vec_id % 3 == 0
    ]
    assert (
        {row.label_error for row in unlabelled}
        == {sum(row.error for row in unlabelled)}
        != {0}
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS])
def test_output_is_empty_without_valid_vectors(embeddings, vectors):
    codes_df, codebooks = compress_vectors(
        embeddings([(1, vector, 0) for vector in vectors])
    )
    assert codes_df.isEmpty() and codebooks.sha256() == hashlib.sha256().hexdigest()


def test_quantization_raises_on_int64_overflow():
    with pytest.raises(OverflowError):
        quantize_embeddings(pa.array([[1e300]]), 256)
