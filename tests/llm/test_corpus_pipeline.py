from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from jobtriage.llm.queries import (
    PIECE_MODEL,
    SURROGATE_KEY_SETTING,
    fit_quality_model_from_folder,
    read_table,
)
from jobtriage.llm.text_statistics import compute_text_statistics
from tests.checks import Stopped
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, make_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(
    spark, sample_tables, sample, tokenizers, tmp_path
):
    high_quality_ids = {
        label["doc_id"] for label in sample("labels") if label["quality"]
    }
    base_texts = [
        doc["text"]
        for doc in sample("documents")
        if doc["doc_id"] in high_quality_ids and len(doc["text"]) > 4000
    ]
    # Synthetic documents with a fictitious email address.
    extra_texts = {
        9001: " | ".join(make_words(1, 300)),
        9002: base_texts[0][:1500],
        9003: base_texts[0][:1500] + " more.",
        9004: f"{base_texts[1][:1500]} {sample('benchmark')[0]['text'][2:]}",
        9005: f"{base_texts[2][:1500]} Mrs Quillby jo@mail.example.org",
    }
    extra_rows = [
        (doc_id, text, None, None, len(text)) for doc_id, text in extra_texts.items()
    ] * 2
    extra_rows += [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    docs_df = read_table(spark, sample_tables, "documents").union(
        spark.createDataFrame(extra_rows, SCHEMA)
    )
    colliding_columns = ("score", "document", "leaks", "surrogates", "ids")
    docs_df = docs_df.withColumns({name: F.lit(name) for name in colliding_columns})

    expected_dtypes = docs_df.dtypes
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, sample_tables).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(
            docs_df.filter("doc_id > 9000").orderBy("doc_id").collect()
        )
    ids_by_stage = [[row.doc_id - 9000 for row in rows] for rows in stage_outputs]
    assert ids_by_stage == [[2, 2, 3, 3, 4, 4, 5, 5], [2, 4, 5], [2, 5], [2, 5], [2, 5]]

    unchanged, pseudonymised = stage_outputs[3]
    assert unchanged.text == extra_texts[9002] and pseudonymised.n_chars == len(
        pseudonymised.text
    )
    assert "Quillby" not in pseudonymised.text and "jo@mail" not in pseudonymised.text
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizers / PIECE_MODEL)
    )
    assert (
        stage_outputs[4][1].ids == reference_tokenizer.encode(pseudonymised.text)
        and stage_outputs[4][1].lossless
    )


@pytest.fixture(scope="module")
def odd_rows(sample):
    """Return synthetic rows with IDs: a very long text with an email address, a duplicate, null and empty texts."""
    high_quality_ids = {
        label["doc_id"] for label in sample("labels") if label["quality"]
    }
    base_text = next(
        doc["text"]
        for doc in sample("documents")
        if doc["doc_id"] in high_quality_ids and len(doc["text"]) > 4000
    )
    texts = {
        9001: f"{make_prose(1, 250_000)} jo@mail.example.org",
        9002: base_text[:1500],
        9003: None,
        9004: "",
        9005: "",
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    return sorted([*rows, rows[1]], key=lambda row: row[0])


def run_stage_and_collect(stage, spark, docs_df, source_folder):
    return (
        stage(spark, docs_df, source_folder)
        .filter("doc_id > 9000")
        .orderBy("doc_id")
        .collect()
    )


def test_quality_filter_handles_edge_cases(spark, sample_tables, odd_rows):
    docs_df = read_table(spark, sample_tables, "documents").union(
        spark.createDataFrame(odd_rows, SCHEMA)
    )
    scores = fit_quality_model_from_folder(docs_df, sample_tables).predict(
        compute_text_statistics(pa.array([row[1] for row in odd_rows]))
    )
    retained_rows = run_stage_and_collect(
        corpus_pipeline.filter_quality, spark, docs_df, sample_tables
    )
    assert retained_rows == [
        row for row, score in zip(odd_rows, scores) if score >= 0.7
    ]
    assert retained_rows.count(odd_rows[1]) == 2 and scores[3] == scores[4]


@pytest.mark.parametrize(
    "stage, gone",
    [(corpus_pipeline.deduplicate, 2), (corpus_pipeline.decontaminate, None)],
)
def test_deduplicate_and_decontaminate_handle_edge_cases(
    spark, sample_tables, odd_rows, stage, gone
):
    retained_rows = run_stage_and_collect(
        stage, spark, spark.createDataFrame(odd_rows, SCHEMA), sample_tables
    )
    assert retained_rows == [row for index, row in enumerate(odd_rows) if index != gone]


def test_pseudonymise_and_encode_handle_edge_cases(
    spark, sample_tables, odd_rows, tokenizers
):
    docs_df = spark.createDataFrame(odd_rows, SCHEMA)
    long_row, *other_rows = run_stage_and_collect(
        corpus_pipeline.pseudonymise, spark, docs_df, sample_tables
    )
    assert (
        other_rows == odd_rows[1:]
        and long_row.text[:-19] == odd_rows[0][1][:-19]
        and "jo@mail" not in long_row.text
    )

    reference_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizers / PIECE_MODEL)
    )
    encoded_rows = run_stage_and_collect(
        corpus_pipeline.encode, spark, docs_df, sample_tables
    )
    assert [row.ids for row in encoded_rows] == [
        reference_tokenizer.encode(row[1] or "") for row in odd_rows
    ]


def test_cleans_up_intermediate_tables_on_success_and_failure(
    spark, sample_tables, tmp_path, left_behind
):
    def noop_stage(spark, docs_df, source_folder):
        return docs_df

    def failing_stage(spark, docs_df, source_folder):
        assert left_behind()
        raise Stopped

    corpus_pipeline.write_corpus(
        spark, sample_tables, f"{tmp_path}/out", [("keep", noop_stage)] * 3
    )
    with pytest.raises(Stopped):
        corpus_pipeline.write_corpus(
            spark,
            sample_tables,
            f"{tmp_path}/other",
            [("keep", noop_stage), ("fail", failing_stage)],
        )
    assert not left_behind()


def test_cli_requires_pseudonymisation_key(spark, sample_tables, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([sample_tables, f"{tmp_path}/out"])
    assert (
        SURROGATE_KEY_SETTING in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )


def test_empty_corpus(spark, sample_tables, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, sample_tables, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
