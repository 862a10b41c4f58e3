from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobtriage.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from jobtriage.llm.edit_matching import ItemMatcher, substring_distance
from jobtriage.llm.item_pieces import (
    FlatTexts,
    PieceFinder,
    equal_split_offsets,
    selective_split_offsets,
)
from jobtriage.llm.queries import benchmark_leaks
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, make_words

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (pattern_char != text_char),
                )
            )
    return min(row)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("percent", [0, 10, 25, 60])
def test_matcher_finds_exactly_the_items_within_edit_threshold(percent):
    rng = random.Random(percent)
    items = ["".join(rng.choices("abc", k=rng.randint(1, 50))) for _ in range(10)] + [
        "ab" * 15
    ]
    matcher = ItemMatcher(items, percent)
    for _ in range(120):
        text = list(rng.choice(items))
        for _ in range(rng.randint(0, 8)):
            position = rng.randint(0, len(text))
            text[position : position + rng.randint(0, 1)] = rng.choice(["", "a", "d"])
        prefix, suffix = (rng.choices("abcd", k=rng.randint(0, 6)) for _ in range(2))
        text = "".join(prefix + text + suffix)
        distances = {
            index: reference_edit_distance(item, text)
            for index, item in enumerate(items)
        }
        expected = {
            index: dist
            for index, dist in distances.items()
            if 100 * dist <= percent * len(items[index])
        }
        assert matcher.search([text]) == [expected]


def test_matcher_handles_periodic_text_with_dense_hits():
    assert ItemMatcher(["ab" * 50 + "c" + "ab" * 50], 10).search(["ab" * 5000]) == [
        {0: 1}
    ]


def test_matches_do_not_span_text_boundaries():
    item = make_prose(1, 30)
    assert ItemMatcher([item], 10).search(
        [item[:100], "", item[100:], item[3:], item[:-2]]
    ) == [{}, {}, {}, {0: 3}, {0: 2}]


def test_selective_split_yields_fewer_hits_than_equal_split():
    rng = random.Random(0)
    vocabulary = make_words(1, 3000)
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    items = FlatTexts(
        [" ".join(rng.choices(vocabulary, weights, k=30)) for _ in range(500)]
    )
    corpus = FlatTexts([" ".join(rng.choices(vocabulary, weights, k=20_000))])
    n_pieces = np.diff(items.offsets) // 10 + 1

    def count_hits(split_offsets):
        return sum(
            len(positions)
            for positions, _ in PieceFinder(items, split_offsets).hits(corpus)
        )

    assert (
        count_hits(selective_split_offsets(items, n_pieces))
        < count_hits(equal_split_offsets(items, n_pieces)) / 2
    )


def test_short_items_are_found(spark, documents):
    items_df = spark.createDataFrame([(1, "What is 17 * 23?"), (2, "é")], ITEM_SCHEMA)
    leaks_df = find_leaks(
        documents(
            ["So what is 17 * 23? Easy.", "what is 17 x 23?", "café", "what is it"]
        ),
        items_df,
    )
    assert [row.leaks for row in leaks_df.collect()] == [
        [(0, 1)],
        [(1, 1)],
        [(0, 2)],
        [],
    ]


def test_report_matches_reference_edit_distance(spark, documents, tmp_path):
    rng = random.Random(3)
    vocabulary = ["a", "the", "of", "Theory", "other", "often", "ÉTÉ"]
    items = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 24))) for _ in range(12)]
    texts = ["  ".join(rng.choices(vocabulary, k=30)) for _ in range(15)]
    texts += [
        "".join(
            c if rng.random() > 0.07 else rng.choice(["", "x", c + c]) for c in item
        )
        for item in items * 2
    ]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(enumerate(items), ITEM_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    for row, text in zip(
        sorted(benchmark_leaks(spark, str(tmp_path)).collect()), texts, strict=True
    ):
        distances = [
            reference_edit_distance(item.lower(), " ".join(text.lower().split()))
            for item in items
        ]
        leaks = sorted(
            (dist, item_id)
            for item_id, dist in enumerate(distances)
            if 10 * dist <= len(items[item_id])
        )
        min_distance = leaks[0][0] if leaks else None
        assert row[1:] == (
            bool(leaks),
            len(leaks),
            min_distance,
            ",".join(str(item_id) for _, item_id in leaks),
        )


@pytest.mark.parametrize("block_chars", [150, 2_000_000])
def test_edit_threshold_boundaries_and_edge_cases(spark, documents, block_chars):
    item = make_prose(1, 40)[:99] + "x"
    other_item = make_prose(2, 20)

    def apply_substitutions(count):
        return "".join(
            "#" if i in range(2, 9 * count, 9) else char for i, char in enumerate(item)
        )

    blank_items = [(3, None), (4, ""), (5, " " * 50)]
    items_df = spark.createDataFrame(
        [(1, item), (1, item), (None, other_item), *blank_items], ITEM_SCHEMA
    )
    expected = {
        f"{make_prose(3, 150_000)} {item}": [(0, 1)],
        item.upper().replace(" ", " \n "): [(0, 1)],
        f"{apply_substitutions(10)} {other_item}": [(0, None), (10, 1)],
        apply_substitutions(11): [],
        item[:60]: [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    docs_df = documents([(None, text) for text in expected] * 2).withColumn(
        "leaks", F.lit("mine")
    )
    config = LeakSearchConfig(block_chars=block_chars)
    rows = find_leaks(docs_df, items_df, config).collect()
    assert len(rows) == 2 * len(expected) and all(
        row.leaks == expected[row.text] for row in rows
    )
    retained_rows = [
        (row.text, row.leaks)
        for row in drop_contaminated(docs_df, items_df, config).collect()
    ]
    assert (
        retained_rows
        == [(text, "mine") for text, leaks in expected.items() if not leaks] * 2
    )


def test_multi_block_search_stores_hits_without_document_text(
    spark, documents, left_behind
):
    items = [make_prose(seed, 20) for seed in range(12)]
    texts = [
        " ".join(items),
        items[5],
        *(make_prose(100 + seed, 5000) for seed in range(20)),
    ]
    config = LeakSearchConfig(block_chars=len(texts[0]) // 3)
    leaks_df = find_leaks(
        documents(texts), spark.createDataFrame(enumerate(items), ITEM_SCHEMA), config
    )
    leaked_item_ids = [
        [leak.item_id for leak in row.leaks]
        for row in leaks_df.orderBy("doc_id").collect()
    ]
    assert leaked_item_ids == [list(range(12)), [5]] + [[]] * 20
    assert (
        sum(file.stat().st_size for file in left_behind()) < sum(map(len, texts)) / 50
    )


def test_empty_tables(spark, documents):
    assert find_leaks(
        documents(["text"]), spark.createDataFrame([], ITEM_SCHEMA)
    ).collect() == [(0, "text", [])]
    assert (
        find_leaks(
            documents([]), spark.createDataFrame([(1, make_prose(1, 20))], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_detects_contamination_in_sample_corpus(spark, sample_tables, sample):
    items = [item["text"] for item in sample("benchmark")]
    exact_match_ids = {
        doc["doc_id"]
        for doc in sample("documents")
        if any(item in doc["text"] for item in items)
    }
    rows = benchmark_leaks(spark, sample_tables).collect()
    assert (
        exact_match_ids
        and {row.doc_id for row in rows if row.edit_distance == 0} == exact_match_ids
    )
    assert sum(row.contaminated for row in rows) < 1.2 * len(exact_match_ids)
