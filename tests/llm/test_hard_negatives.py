from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtriage.llm.anchor_trees import AnchorTree
from jobtriage.llm.block_search import BlockConfig
from jobtriage.llm.hard_negatives import MiningConfig, WindowSearch, mine_hard_negatives
from jobtriage.llm.integer_vectors import prepare_exact_matmul
from jobtriage.llm.queries import read_table
from tests.llm.vectors import TINY_BLOCKS, make_edge_case_rows, block, rank_by_score


def brute_force_hard_negatives(anchors, rows, config=MiningConfig()):
    triplets = []
    for anchor in anchors:
        candidates = [
            row
            for row in rank_by_score(anchor, rows, config.scale)
            if row[1] != anchor[0] and row[2] is not None
        ]
        for positive_score, positive_id, _ in [
            row for row in candidates if row[2] == anchor[2]
        ][: config.positives]:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            hard_negatives = [
                row
                for row in candidates
                if row[2] != anchor[2] and low <= 100 * row[0] <= high
            ]
            for rank, (score, negative_id, _) in enumerate(
                hard_negatives[: config.negatives], 1
            ):
                triplets.append(
                    (anchor[0], positive_id, rank, negative_id, positive_score, score)
                )
    return sorted(triplets)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 2**32), width=st.integers(1, 4), n_anchors=st.integers(1, 30)
)
def test_anchor_tree_window_search_matches_brute_force(seed, width, n_anchors):
    rng = np.random.default_rng(seed)
    anchors = rng.integers(-4, 5, (n_anchors, width))
    candidates = rng.integers(-4, 5, (200, width))
    lows = rng.integers(-25, 25, n_anchors)
    highs = lows + rng.integers(-1, 4, n_anchors)
    eligible = rng.random((n_anchors, 200)) < rng.random()
    actual = AnchorTree(anchors).in_windows(
        *prepare_exact_matmul(anchors, candidates), lows, highs, eligible
    )

    scores = anchors @ candidates.T
    in_window = eligible & (lows[:, None] <= scores) & (scores <= highs[:, None])
    assert sorted(zip(*actual[:3])) == list(
        zip(*np.nonzero(in_window), scores[in_window])
    )


def test_clustered_anchors_prune_most_candidates():
    rng = np.random.default_rng(0)
    labels = np.arange(6000) % 12
    vectors = (
        rng.normal(0, 60, (12, 32))[labels] + rng.normal(0, 2, (6000, 32))
    ).astype(np.int64)
    candidates = rng.normal(0, 60, (6000, 32)).astype(np.int64)
    windows = [[{"contest": i, "low": 30_000, "high": 60_000}] for i in range(700)]
    search = WindowSearch(
        block(vectors[:700], vec_id=[-1] * 700, label=labels[:700], windows=windows),
        3,
        False,
    )
    search.scan(block(candidates, vec_id=np.arange(6000), label=labels))

    scores = vectors[:700] @ candidates.T
    scores[(labels[:700, None] == labels) | (scores > 60_000)] = 0
    assert np.array_equal(
        search.leaders.ids, np.argsort(-scores, axis=1, kind="stable")[:, :3]
    )
    assert search.n_scored < 0.15 * scores.size


def test_sample_embeddings_match_brute_force(spark, sample_tables, sample):
    rows = [tuple(row.values()) for row in sample("embeddings")]
    embeddings_df = read_table(spark, sample_tables, "embeddings")
    triplets = sorted(
        mine_hard_negatives(
            embeddings_df.filter("vec_id % 20 = 0"), embeddings_df
        ).collect()
    )
    assert len(triplets) > 300 and triplets == brute_force_hard_negatives(
        [row for row in rows if row[0] % 20 == 0], rows
    )


@pytest.mark.parametrize(
    "blocking, mining",
    [(BlockConfig(), MiningConfig()), (TINY_BLOCKS, MiningConfig(90, 2, 0, 100, 3))],
)
def test_edge_case_rows_match_brute_force(embeddings, blocking, mining):
    rows = make_edge_case_rows(seed=mining.positives)
    triplets_df = mine_hard_negatives(
        embeddings(rows[200:]), embeddings(rows), mining, blocking
    )
    assert sorted(triplets_df.collect()) == brute_force_hard_negatives(
        rows[200:], rows, mining
    )


def test_window_is_inclusive_and_empty_for_scores_below_zero(embeddings):
    scores = {"cat": [100, 0, -100], "dog": [96, 95, 50, 49, 0, -70]}
    rows = [
        (score + 1000 * (label == "dog"), [float(score)], label)
        for label in scores
        for score in scores[label]
    ]
    anchor_df = embeddings([(7, [1.0], "cat")], "string")
    triplets_df = mine_hard_negatives(
        anchor_df, embeddings(rows, "string"), MiningConfig(scale=1)
    )
    assert sorted(triplets_df.collect()) == [
        (7, 0, 1, 1000, 0, 0),
        (7, 100, 1, 1095, 100, 95),
        (7, 100, 2, 1050, 100, 50),
    ]


def test_empty_table(embeddings):
    assert mine_hard_negatives(embeddings([]), embeddings([])).isEmpty()
