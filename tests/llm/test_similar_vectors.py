from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtriage.llm.cosine_tiles import (
    CosineSearch,
    find_densest_direction,
    in_clique,
    fit_principal_axes,
    l2_normalize,
)
from jobtriage.llm.queries import near_duplicate_vectors
from jobtriage.llm.similar_vectors import (
    EXACT_ROUTING,
    RoutingConfig,
    group_similar_vectors,
)
from jobtriage.llm.vector_cells import fit_cell_index
from tests.llm.texts import components


def brute_force_similar_vectors(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = components(range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist())
    return [
        (i, int(adjacency[i].sum()), roots[i], roots[i] == i)
        for i in range(len(normalized))
    ]


def test_clusters_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(0)
    axis_scales = 0.8 ** np.arange(24)
    centroids = rng.normal(size=(40, 24)) * axis_scales
    noisy = (
        centroids[rng.zipf(1.5, 1500) % 40]
        + rng.normal(size=(1500, 24)) * axis_scales * 0.3
    )
    vectors = (
        np.concatenate([noisy, noisy[:200], 3 * noisy[:50]])
        .astype(np.float32)
        .astype(float)
    )
    expected = brute_force_similar_vectors(vectors)

    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    for tile_rows in (60, 8192):
        assert (
            sorted(group_similar_vectors(df, tile_rows=tile_rows).collect()) == expected
        )


def make_near_duplicate_vectors(size):
    """Generate noisy copies of one vector, ranging from nearly identical to below the similarity threshold."""
    rng = np.random.default_rng(1)
    return 1 + rng.normal(size=(size, 24)) * np.linspace(0.01, 0.7, size)[:, None] ** 2


@pytest.mark.parametrize("min_cosine", [-1, 0, 0.95, 0.999])
def test_all_clique_pairs_meet_cosine_threshold(min_cosine):
    vectors = np.concatenate(
        [make_near_duplicate_vectors(500), -make_near_duplicate_vectors(20)]
    )
    members = vectors[
        in_clique(
            vectors, find_densest_direction(vectors, min_cosine)[None], min_cosine
        )
    ]
    normalized = members / np.linalg.norm(members, axis=1, keepdims=True)
    assert len(normalized) > 50 and (normalized @ normalized.T).min() >= min_cosine


def test_opposite_vectors_do_not_form_clique():
    assert not in_clique(
        np.array([[1.0, 0.0], [-1.0, 0.0]]), np.zeros((1, 2)), 0.95
    ).any()


def test_large_cluster_across_tiles_matches_brute_force(spark):
    cluster = make_near_duplicate_vectors(500)
    vectors = np.concatenate(
        [cluster, cluster[::7], np.random.default_rng(2).normal(size=(200, 24))]
    )
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    assert sorted(
        group_similar_vectors(df, tile_rows=90).collect()
    ) == brute_force_similar_vectors(vectors)


def make_vectors_at_cosine(unit_vectors, cosine):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = np.random.default_rng(3).normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    "n_cells, max_probes", [(100, 4), (10_000, 12), (1_000_000, 32), (100_000_000, 64)]
)
def test_cell_index_has_high_recall_at_threshold_with_few_probes(n_cells, max_probes):
    train, held_out = np.split(
        l2_normalize(np.random.default_rng(0).normal(size=(6000, 64))), [4000]
    )
    index = fit_cell_index(train, n_cells, 0.95, 0.99)
    shares_cell = (
        index.cells(held_out)[:, :, None]
        == index.cells(make_vectors_at_cosine(held_out, 0.95))[:, None]
    ).any(axis=(1, 2))
    assert (
        index.n_cells >= n_cells
        and index.probes <= max_probes
        and shares_cell.mean() > 0.96
    )


def test_routing_has_high_recall_without_duplicate_or_false_edges(spark):
    unit_vectors = l2_normalize(np.random.default_rng(0).normal(size=(2000, 24)))
    vectors = np.concatenate(
        [
            unit_vectors,
            make_vectors_at_cosine(unit_vectors[:1000], 0.951),
            make_vectors_at_cosine(unit_vectors[1000:], 0.949),
        ]
    )
    vectors = np.concatenate([vectors, make_near_duplicate_vectors(2000)])
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    true_degrees = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95).sum(
        axis=1
    ) - 1
    exact_degrees, approx_degrees = (
        np.array(
            [
                row.n_links
                for row in sorted(
                    group_similar_vectors(df, 0.95, 700, routing).collect()
                )
            ]
        )
        for routing in (EXACT_ROUTING, RoutingConfig(cell_rows=20, sample_rows=3000))
    )
    assert (
        np.array_equal(exact_degrees, true_degrees)
        and (approx_degrees <= true_degrees).all()
    )
    assert (
        approx_degrees[:4000].sum() > 0.95 * true_degrees[:4000].sum()
        and approx_degrees.sum() > 0.99 * true_degrees.sum()
    )


def test_high_dimensional_vectors_are_pruned_on_principal_axes():
    rng = np.random.default_rng(0)
    unit_vectors = l2_normalize(
        rng.normal(size=(300, 40))
        @ rng.normal(size=(40, 3072))
        * (np.arange(3072) > 2500)
    )
    vectors = np.concatenate(
        [unit_vectors, make_vectors_at_cosine(unit_vectors[:1], 0.96)]
    )
    indices = np.arange(301)
    axes = fit_principal_axes(unit_vectors)
    [(left, right, adjacency)] = CosineSearch(vectors, axes, 0.95).links(
        indices, indices
    )
    assert axes.shape == (3072, 256) and (
        left.tolist(),
        right.tolist(),
        adjacency.tolist(),
    ) == ([0], [300], [[True]])


def test_report_handles_mixed_vector_dimensions(spark, tmp_path):
    rows, expected = [], []
    for start_id, dim in ((0, 8), (1000, 3072)):
        unit_vectors = l2_normalize(np.random.default_rng(dim).normal(size=(40, dim)))
        vectors = np.concatenate(
            [
                unit_vectors,
                make_vectors_at_cosine(unit_vectors[:20], 0.96),
                make_vectors_at_cosine(unit_vectors[20:], 0.94),
            ]
        )
        rows += enumerate(vectors.tolist(), start_id)
        expected += [
            (i + start_id, n, root + start_id, is_kept)
            for i, n, root, is_kept in brute_force_similar_vectors(vectors)
        ]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert sorted(near_duplicate_vectors(spark, str(tmp_path)).collect()) == expected


def test_threshold_boundary_and_edge_case_vectors(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1.0, 0.0], 3, 1),
        (2, make_unit_vector(0.95 + 1e-12), 3, 1),
        (
            3,
            [make_unit_vector(0.95 - 1e-12)[0], -make_unit_vector(0.95 - 1e-12)[1]],
            0,
            3,
        ),
        (4, [1e300, 0.0], 3, 1),
        (None, [1e-300, -0.0], 3, 1),
        (5, [1.0, 0.0, 0.0], 1, 5),
        (5, [1.0, 0.0, 0.0], 1, 5),
        (None, [-1.0], 0, None),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows += [(10 + i, vector, 0, 10 + i) for i, vector in enumerate(invalid_vectors)]
    df = spark.createDataFrame(
        [row[:2] for row in rows], "vec_id long, embedding array<double>"
    )
    result_df = group_similar_vectors(
        df.withColumns({name: F.lit(0) for name in ("node", "tile", "n")})
    )
    expected = [
        (vec_id, n_links, root, vec_id == root) for vec_id, _, n_links, root in rows
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_table(spark):
    assert group_similar_vectors(
        spark.createDataFrame([], "vec_id long, embedding array<float>")
    ).isEmpty()
