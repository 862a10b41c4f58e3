from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobtriage.llm import lookups, near_duplicates
from jobtriage.llm.components import connected_components
from jobtriage.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from jobtriage.llm.queries import near_duplicate_documents
from jobtriage.llm.set_links import JaccardLinker
from jobtriage.llm.sketches import (
    EMPTY_BIN,
    compute_fast_sketches,
    compute_shingle_sets,
)
from tests.llm.texts import EDGE_CASE_TEXTS, components, make_prose, make_words


def make_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(texts: dict, width: int) -> list[tuple]:
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    roots = components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes(width):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b a B a b",
        "É é",
        "one two three",
        "x",
        make_prose(1, 300),
    ]
    _, offsets = compute_shingle_sets(pa.array(texts), width)
    assert np.diff(offsets).tolist() == [
        len(make_shingles(text, width)) for text in texts
    ]


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketches_fill_every_bin_and_estimate_jaccard_with_low_variance(union):
    rng, estimates = np.random.default_rng(union), []
    for _ in range(40):
        elements = rng.integers(0, 2**63, union, np.uint64)
        hashes = np.concatenate([elements, elements[: union * 4 // 5], elements[:1]])
        full, subset, singleton = compute_fast_sketches(
            hashes, np.array([0, union, len(hashes) - 1, len(hashes)]), 256
        )
        assert EMPTY_BIN not in singleton and EMPTY_BIN not in subset
        estimates.append((full == subset).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)
    assert np.std(estimates) < 1.3 * np.sqrt(0.8 * 0.2 / 256)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark, scratch):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(30)),
        (500, 500),
        (3, 99),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), scratch
    ).collect()
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_sample_corpus_matches_brute_force(spark, sample_tables, sample):
    expected = brute_force_near_duplicates(
        {row["doc_id"]: row["text"] for row in sample("documents")}, 2
    )
    assert sorted(near_duplicate_documents(spark, sample_tables).collect()) == expected


def test_finds_all_near_duplicates_in_skewed_buckets(documents):
    # Template variants fall just below the similarity threshold, except for pairs that share extra words.
    template, texts = make_words(0, 100), []
    for variant in range(90):
        texts.append(
            " ".join(
                template
                + make_words(1000 + variant // 2, 4)
                + make_words(2000 + variant, 13)
            )
        )
    at_threshold = make_words(1, 10)
    texts += [" ".join(at_threshold[:size]) for size in (10, 8, 6)] + [
        *EDGE_CASE_TEXTS,
        "X",
        make_prose(2, 60_000),
    ] * 2
    config = SimilarityConfig(shingle_words=1, band_rows=1, block_shingles=2000)
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 1)
    assert sum(is_kept for *_, is_kept in expected[:93]) == 47
    assert sorted(group_near_duplicates(documents(texts), config).collect()) == expected


def test_bucket_members_are_deduplicated_per_pivot(spark, scratch):
    rows = [(1, 9, [10, 20]), (2, 9, [10, 20]), (3, 9, [20, 30])]
    nodes_df = spark.createDataFrame(
        rows, "node long, n_shingles long, buckets array<long>"
    )
    assert sorted(
        near_duplicates._find_bucket_members(nodes_df, scratch).collect()
    ) == [(1, 2, 9), (1, 3, 9)]


def test_finds_non_pivot_edges_across_blocks(spark, scratch):
    # Nodes 1-19 are near-duplicates of the pivot. 20 connects to it only via 7, and 21 only via 20. 30-45 form pairs.
    shingles = {node: [*range(100), 1000 + node] for node in range(20)}
    shingles |= {
        7: list(range(10, 110)),
        20: list(range(20, 120)),
        21: list(range(30, 130)),
    }
    shingles |= {
        node: [*range(100 * (node // 2), 100 * (node // 2) + 99), -node]
        for node in range(30, 46)
    }
    shingles_df = spark.createDataFrame(
        shingles.items(), "node long, shingles array<long>"
    )
    members_df = shingles_df.filter("node > 0").selectExpr(
        "0L AS pivot", "node", "size(shingles) AS n_shingles"
    )
    expected = {node: 0 for node in range(1, 22)} | {
        node: node - 1 for node in range(31, 46, 2)
    }
    assert (
        dict(
            JaccardLinker(members_df, shingles_df, 80, 400, scratch)
            .components()
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("max_filter_keys", [0, 1000])
def test_null_ids_duplicate_ids_and_column_name_collisions(
    documents, monkeypatch, max_filter_keys
):
    monkeypatch.setattr(lookups, "MAX_FILTER_KEYS", max_filter_keys)
    text_a = make_prose(1, 200)
    text_b = make_prose(2, 200)
    text_c = make_prose(3, 200)
    rows = [
        (None, text_a),
        (7, text_a + " more"),
        (7, text_a + " more"),
        (7, text_b),
        (None, text_c),
        (9, None),
        (10, ""),
    ]
    docs_df = documents(rows).withColumns(
        {name: F.lit(name) for name in ("document", "node", "leader")}
    )
    groups = [
        (row.doc_id, row.component_id, row.kept)
        for row in group_near_duplicates(docs_df).collect()
    ]
    expected = [
        (None, 7, False),
        *[(7, 7, True)] * 3,
        (None, None, True),
        (9, 9, True),
        (10, 10, True),
    ]
    assert sorted(groups, key=repr) == sorted(expected, key=repr)
    expected_rows = [(*row, "document", "node", "leader") for row in rows[2:]]
    assert sorted(
        map(tuple, drop_near_duplicates(docs_df).collect()), key=repr
    ) == sorted(expected_rows, key=repr)


def test_empty_table(documents):
    assert group_near_duplicates(documents([])).collect() == []
