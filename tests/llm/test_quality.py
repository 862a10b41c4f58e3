from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobtriage.llm.boosting import BoostingConfig, Forest, fit_forest
from jobtriage.llm.quality import fit_quality_model, filter_by_quality, score_quality
from jobtriage.llm.queries import quality_scores
from jobtriage.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, make_words


def test_statistics_for_short_text():
    actual = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array(["Go go go 42.\nx | y\nx | y\n"]))[0],
        )
    )
    expected = {
        "n_bytes": 25,
        "digit_share": 2 / 25,
        "separator_share": 2 / 25,
        "n_words": 10,
        "distinct_word_share": 0.6,
        "top_word_share": 0.2,
        "echoed_word_share": 0.1,
        "capitalised_word_share": 0.1,
        "n_lines": 3,
        "top_line_share": 2 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "echo", "echo", "end.", "\n"]
    unbatched_stats = [
        compute_text_statistics(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(compute_text_statistics(pa.array(texts)), unbatched_stats)
    assert not np.any(unbatched_stats[:2])


def test_flattened_trees_are_traversed_in_heap_order():
    forest = Forest(
        0.0,
        np.array([[0, 1, 0]]),
        np.array([[5.0, 1.0, np.inf]]),
        np.log([[1 / 9, 1, 3, 99]]),
    )
    assert forest.predict(np.array([[5.0, 1], [5, 2], [6, 0]])) == pytest.approx(
        [0.1, 0.5, 0.75]
    )


def fit_reference_tree(rows, depth, config):
    """Fit a tree to `(features, gradient, hessian)` rows by exhaustive split search and return its predict function."""

    def leaf_weight(node_rows):
        return -sum(row[1] for row in node_rows) / (
            sum(row[2] for row in node_rows) + config.l2_penalty
        )

    def gain(node_rows):
        return -leaf_weight(node_rows) * sum(row[1] for row in node_rows)

    splits = [(0, None, None, None)]
    for feature in range(len(rows[0][0])) if depth else ():
        distinct_values = sorted({row[0][feature] for row in rows})
        for threshold in (
            (low + high) / 2 for low, high in zip(distinct_values, distinct_values[1:])
        ):
            children = [
                [row for row in rows if (row[0][feature] > threshold) == is_right]
                for is_right in (False, True)
            ]
            if min(map(len, children)) >= config.min_leaf_rows:
                splits.append(
                    (
                        sum(map(gain, children)) - gain(rows),
                        feature,
                        threshold,
                        children,
                    )
                )
    _, feature, threshold, children = max(splits, key=lambda split: split[0])
    if children is None:
        return lambda features: config.learning_rate * leaf_weight(rows)
    left, right = (
        fit_reference_tree(child_rows, depth - 1, config) for child_rows in children
    )
    return lambda features: (right if features[feature] > threshold else left)(features)


def test_histogram_boosting_matches_exhaustive_reference():
    rng = np.random.default_rng(0)
    config = BoostingConfig(trees=6, depth=3, min_leaf_rows=20)
    features = rng.integers(0, 9, (400, 4)).astype(float)
    targets = rng.beta(1 + features[:, 0] * (features[:, 1] > 3), 1 + features[:, 2])
    base_rate = (targets.sum() + config.prior) / (len(targets) + 1)
    margins = np.full(len(targets), np.log(base_rate / (1 - base_rate)))
    for _ in range(config.trees):
        scores = 1 / (1 + np.exp(-margins))
        predict = fit_reference_tree(
            list(zip(features, scores - targets, scores * (1 - scores))),
            config.depth,
            config,
        )
        margins += [predict(row) for row in features]
    assert fit_forest(features, targets, config).predict(features) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(size=(6000, 4))
    targets = ((features[:, 0] > 0.3) != (features[:, 2] > 0.6)).astype(float)
    forest = fit_forest(features[:4000], targets[:4000], BoostingConfig(trees=40))
    assert np.mean((forest.predict(features[4000:]) > 0.5) == targets[4000:]) > 0.98


def test_predicts_held_out_labels_without_leakage(
    spark, sample_tables, sample, tmp_path
):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_tables).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        for i, row in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores.values())
    held_out = [label for label in sample("labels") if scores[label["doc_id"]].held_out]
    assert (
        np.mean(
            [
                scores[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.95
    )

    flipped_label = F.when(
        F.col("doc_id").isin([label["doc_id"] for label in held_out]),
        1 - F.col("quality"),
    )
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    labels_df = labels_df.withColumn(
        "quality", flipped_label.otherwise(F.col("quality"))
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == scores


def test_edge_case_rows_with_capped_training_sample(spark, documents):
    texts = [
        make_prose(i, 50 + i) if i % 2 else " | ".join(make_words(i, 50 + i))
        for i in range(200)
    ]
    labels = [(i, i % 2) for i in range(200)] * 2 + [
        (None, 1),
        (0, None),
        (1, 7),
        (999, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = fit_quality_model(
        documents([*enumerate(texts)] * 2), labels, max_training_rows=60
    )

    high_quality = make_prose(500, 200_000)
    low_quality = " | ".join(make_words(501, 90))
    docs_df = documents(
        [(None, high_quality), (None, low_quality), *EDGE_CASE_TEXTS]
    ).withColumn("score", F.lit("mine"))
    scores = {row.text: row.score for row in score_quality(docs_df, model).collect()}
    assert (
        scores[low_quality] < 0.2 < 0.8 < scores[high_quality]
        and scores[None] == scores[""]
    )
    assert all(0 <= score <= 1 for score in scores.values())
    filtered_rows = {
        (row.text, row.score) for row in filter_by_quality(docs_df, model).collect()
    }
    assert filtered_rows == {
        (text, "mine") for text, score in scores.items() if score >= 0.7
    }


def test_empty_training_set_accepts_all_documents(spark, documents):
    model = fit_quality_model(
        documents([]), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert score_quality(documents(["text"]), model).collect() == [
        (0, "text", pytest.approx(0.75), 1)
    ]
    assert score_quality(documents([]), model).collect() == []
