"""Test that operators whose results are stored elsewhere leave no temporary tables in the shared folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from jobtriage.llm.language import fit_language_model
from jobtriage.llm.queries import BYTE_TOKENIZER
from jobtriage.llm.token_files import write_token_files
from jobtriage.llm.warc import write_warc


def test_fit_language_model_leaves_no_temp_tables(documents, left_behind):
    model = fit_language_model(
        documents(["the cat sat"]).withColumn("lang", F.lit("en"))
    )
    assert list(model.trees) == ["en"] and not left_behind()


def test_write_token_files_leaves_no_temp_tables(
    documents, tokenizers, tmp_path, left_behind
):
    manifest = write_token_files(
        documents([""]), str(tmp_path), str(tokenizers / BYTE_TOKENIZER), end_id=0
    )
    assert manifest.first().n_tokens == 1 and not left_behind()


def test_write_warc_leaves_no_temp_tables(documents, tmp_path, left_behind):
    pages_df = documents(["same", "same"]).selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    manifest = write_warc(
        pages_df, str(tmp_path), datetime(2026, 1, 1, tzinfo=timezone.utc)
    )
    assert sum(file.n_records for file in manifest.collect()) == 2 and not left_behind()
