from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobtriage.llm import context_trees
from jobtriage.llm.language import fit_language_model, identify_language
from jobtriage.llm.queries import document_languages
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose

SCHEMA = "doc_id long, text string, lang string"
TRAINING_TEXTS = {
    "en": ["the cat sat on the mat", "that is that", "a"],
    "ru": ["кот сидит на ковре", "вот так"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts
    ]
    return fit_language_model(
        spark.createDataFrame([*rows, (1, None, "fr"), (2, "zzz", None)], SCHEMA), 3
    )


def reference_code_length(training_texts, text, order):
    """Return the code length of `text` in bits, using byte-level PPM (escape method C) with exclusion."""
    context_counts = defaultdict(Counter)
    for data in (
        b"\xff" * order + training_text.encode() for training_text in training_texts
    ):
        for i in range(order, len(data)):
            for depth in range(order + 1):
                context_counts[data[i - depth : i]][data[i]] += 1
    data, bits = b"\xff" * order + (text or "").encode(), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[data[i - depth : i]] for depth in range(order, -1, -1)),
        ):
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            bits -= math.log2(counts.get(data[i], len(counts)) / total)
            if data[i] in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("grams_at_once", [61, 1 << 20])
def test_code_lengths_match_reference(model, monkeypatch, grams_at_once):
    monkeypatch.setattr(context_trees, "_GRAMS_AT_ONCE", grams_at_once)
    texts = [*EDGE_CASE_TEXTS, "the mat", "that cat is on", "кот на"]
    expected = [
        [reference_code_length(corpus, text, 3) for corpus in TRAINING_TEXTS.values()]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"the", b"xat", b"xyz", b"\xff\xff\xff"])
def test_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
    assert np.exp2(-model.trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_edge_case_texts(model, documents):
    mostly_russian = "the cat sat " * 50_000 + "кот сидит " * 200_000
    texts = [None, "", "12 + 3 🙂", "the cat", "the cat", "кот", mostly_russian]
    result_df = identify_language(
        documents(texts).withColumns({"score": F.lit("x"), "result": F.lit(1)}), model
    )
    assert result_df.columns == ["doc_id", "text", "result", "lang_pred", "score"]
    rows = result_df.orderBy("doc_id").drop("text").collect()
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["en", "en", "ru", "ru"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and all(
        0.9 < row.score <= 1 for row in rows[3:]
    )


def test_training_respects_max_training_bytes(spark):
    rows = [(i, make_prose(i, 30), "common" if i else "rare") for i in range(600)]
    model = fit_language_model(
        spark.createDataFrame(rows, SCHEMA), max_training_bytes=20_000
    )
    training_bytes = {
        lang: tree._levels[0].counts.sum() for lang, tree in model.trees.items()
    }
    assert 5_000 < training_bytes["common"] <= 10_000 and training_bytes["rare"] == len(
        rows[0][1]
    )


def test_empty_training_set_predicts_undetermined(spark, documents):
    model = fit_language_model(spark.createDataFrame([], SCHEMA))
    assert identify_language(documents(["text"]), model).collect() == [
        (0, "text", "und", 0)
    ]
    assert identify_language(documents([]), model).collect() == []


def test_held_out_accuracy(spark, sample_tables, sample):
    labels = {row["doc_id"]: row["lang"] for row in sample("documents")}
    rows = document_languages(spark, sample_tables).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_report_matches_reference_code_lengths(spark, tmp_path):
    rows = [(i, make_prose(i, 3), "xyz"[i % 3]) for i in range(45)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    training_texts = {
        lang: [text for i, text, label in rows if label == lang and not held_out(i)]
        for lang in "xyz"
    }
    for actual, (i, text, _) in zip(
        sorted(document_languages(spark, str(tmp_path)).collect()), rows, strict=True
    ):
        likelihoods = {
            lang: 2 ** -reference_code_length(corpus, text, 4)
            for lang, corpus in training_texts.items()
        }
        best_lang = max(likelihoods, key=likelihoods.get)
        assert actual == (
            i,
            held_out(i),
            best_lang,
            pytest.approx(likelihoods[best_lang] / sum(likelihoods.values())),
        )


def test_held_out_languages_are_excluded_from_training(spark, tmp_path):
    rows = [
        (i, "кот сидит", "ru") if held_out(i) else (i, "the cat sat", "en")
        for i in range(40)
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(document_languages(spark, str(tmp_path)).collect()) == [
        (i, held_out(i), "en", 1) for i in range(40)
    ]


def test_code_length_ties_are_broken_alphabetically(spark, documents):
    model = fit_language_model(
        spark.createDataFrame([(1, "same text", lang) for lang in "cab"], SCHEMA)
    )
    assert identify_language(documents(["text"]), model).collect() == [
        (0, "text", "a", pytest.approx(1 / 3))
    ]


def test_supports_hundreds_of_languages(spark):
    docs_df = spark.createDataFrame(
        [(i, make_prose(i, 12), f"lang{i}") for i in range(501)], SCHEMA
    )
    predictions_df = identify_language(
        docs_df.filter("doc_id % 25 = 0"), model := fit_language_model(docs_df)
    )
    assert (
        len(model.trees) == 501 and predictions_df.filter("lang_pred != lang").isEmpty()
    )
