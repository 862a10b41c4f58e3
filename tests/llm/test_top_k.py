from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtriage.llm.block_search import BlockConfig
from jobtriage.llm.queries import highest_scoring_vectors
from jobtriage.llm.top_k import ThresholdSearch, search_top_k
from tests.llm.vectors import TINY_BLOCKS, make_edge_case_rows, block, rank_by_score


def brute_force_top_k(queries, rows, k, skip_own_id=True):
    results = []
    for query in queries:
        candidates = [
            row
            for row in rank_by_score(query, rows, 1024)
            if row[1] != query[0] or not skip_own_id
        ]
        results += [
            (query[0], rank, vec_id, score)
            for rank, (score, vec_id, _) in enumerate(candidates[:k], 1)
        ]
    return sorted(results)


def run_search(queries, vectors, ids, k, n_blocks):
    query_ids = np.arange(len(queries))
    search = ThresholdSearch(
        block(queries, vec_id=query_ids, contest=query_ids), k, skip_own_id=False
    )
    for indices in np.array_split(np.arange(len(vectors)), n_blocks):
        search.scan(block(vectors[indices], vec_id=ids[indices]))
    for query, actual_ids in zip(queries.tolist(), search.leaders.ids.tolist()):
        ranking = sorted(
            (-sum(map(int.__mul__, query, row)), i)
            for row, i in zip(vectors.tolist(), ids)
        )
        assert actual_ids == [i for _, i in ranking[:k]]
    return search


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    width=st.integers(1, 4),
    spread=st.sampled_from([1, 3, 1000]),
    offset=st.sampled_from([0, -2, 7 * 10**8]),
    n_queries=st.sampled_from([1, 5]),
    k=st.integers(1, 6),
)
def test_early_termination_is_exact_with_ties(
    seed, width, spread, offset, n_queries, k
):
    rng = np.random.default_rng(seed)
    vectors = offset + rng.integers(-spread, spread + 1, (90, width))
    run_search(vectors[:n_queries], vectors, rng.permutation(90), k, n_blocks=3)


def test_prunes_most_rows_when_norms_are_skewed():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(20_000, 8)) * rng.lognormal(3, 1.5, (20_000, 1))
    ).astype(np.int64)
    assert (
        run_search(vectors[:10], vectors, np.arange(20_000), 10, n_blocks=4).n_scored
        < 0.05 * 10 * 20_000
    )


def test_zero_query_terminates_early_with_smallest_ids():
    vectors = np.random.default_rng(0).integers(-9, 9, (5000, 4))
    assert (
        run_search(
            np.zeros((1, 4), np.int64), vectors, np.arange(5000)[::-1], 10, n_blocks=1
        ).n_scored
        < 20
    )


def test_raises_only_when_score_overflows_int64():
    vectors = np.array([[3, 1], [10**17, 0], [10**17, 1], [-(10**17), 5]])
    run_search(vectors[:1], vectors, np.arange(4), 3, n_blocks=1)
    with pytest.raises(OverflowError):
        run_search(vectors[1:], vectors, np.arange(4), 3, n_blocks=1)


def test_sample_embeddings_match_reference_sql(spark, sample_tables, stated_in_sql):
    result_df = highest_scoring_vectors(spark, sample_tables)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result_df.collect()) == stated_in_sql(highest_scoring_vectors)


@pytest.mark.parametrize(
    "blocking, k, skip_own_id", [(BlockConfig(), 10, True), (TINY_BLOCKS, 4, False)]
)
def test_edge_case_rows_match_brute_force(embeddings, blocking, k, skip_own_id):
    rows = make_edge_case_rows(seed=k)
    result_df = search_top_k(
        embeddings(rows[150:]), embeddings(rows), k, 1024, skip_own_id, blocking
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        rows[150:], rows, k, skip_own_id
    )


def test_fewer_rows_than_k_and_empty_tables(embeddings):
    df = embeddings([(1, [1.0], 0), (2, [-1.0], 0)])
    empty_df = embeddings([])
    assert sorted(search_top_k(df, df).collect()) == [
        (1, 1, 2, -(2**20)),
        (2, 1, 1, -(2**20)),
    ]
    assert search_top_k(df, empty_df).isEmpty() and search_top_k(empty_df, df).isEmpty()
