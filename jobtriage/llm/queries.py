"""Report queries that apply the corpus operators to full tables.

Each report takes a SparkSession and a folder containing the input tables as `NAME.parquet`.
"""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtriage.llm.batches import content_digest
from jobtriage.llm.boosting import Forest
from jobtriage.llm.decontamination import find_leaks
from jobtriage.llm.language import fit_language_model, identify_language
from jobtriage.llm.lookups import with_group_total
from jobtriage.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from jobtriage.llm.pieces import encode_pieces
from jobtriage.llm.quality import fit_quality_model, score_quality
from jobtriage.llm.repeats import find_repeated_words, find_repeats
from jobtriage.llm.similar_vectors import group_similar_vectors
from jobtriage.llm.surrogates import replace_personal_data
from jobtriage.llm.token_files import read_token_files, write_token_files
from jobtriage.llm.top_k import search_top_k
from jobtriage.llm.vector_codes import compress_vectors
from jobtriage.llm.warc import read_warc, write_warc
from jobtriage.sources.storage import make_temp_path

log = logging.getLogger(__name__)

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# The "secret" suffix makes Spark redact this config value in its logs.
SURROGATE_KEY_SETTING = "spark.jobtriage.surrogate.secret"

# Hold out a quarter of the documents for model evaluation. Rows with a null id have no fold,
# so they belong to neither the training set nor the holdout set.
_FOLD = "crc32(binary(string(doc_id))) % 4"
_IS_TRAINING_ROW = f"{_FOLD} != 2"
_HELD_OUT = f"{_FOLD} <=> 2 AS held_out"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_report_sql(name: str) -> str:
    """Return a report's equivalent DuckDB SQL, which expects views named after the input tables."""
    return files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return f"{tokenizer_dir or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, falling back to a public key suitable only for testing."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning("%s is not set; surrogates use a public key", SURROGATE_KEY_SETTING)
    return key or "trial"


def fit_quality_model_from_folder(docs: DataFrame, folder: str) -> Forest:
    """Fit a quality model on `docs` using the training split of the folder's `labels` table."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, folder, "labels").filter(_IS_TRAINING_ROW)
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking those with at least 80% word-bigram similarity."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymised text, replacement count and the kinds of PII replaced."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark)).selectExpr(
        "doc_id",
        "text",
        "bigint(size(surrogates)) AS n_replaced",
        "array_join(array_sort(array_distinct(surrogates.kind)), ',') AS kinds",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and its accept/reject prediction."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality_model_from_folder(docs, folder))
    return scored.selectExpr("doc_id", _HELD_OUT, "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings and hash the remaining bytes.

    A duplicate passage of more than 50 short words can be under 400 bytes. Such passages are not removed,
    but `has_repeat` flags documents with either byte-level or word-level duplicates.
    """
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    edits = find_repeats(docs).selectExpr(
        "digest",
        "length(kept_bytes) AS n_kept",
        "size(removed_spans) AS n",
        "sha2(kept_bytes, 256) AS cut",
    )
    repeats = edits.unionByName(
        find_repeated_words(docs, settled=edits).select("digest"),
        allowMissingColumns=True,
    )
    # Reduce both sides to digests first so the join does not shuffle document text.
    doc_digests = docs.select(
        "doc_id",
        content_digest("text").alias("digest"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.sha2("text", 256).alias("whole"),
    )
    return doc_digests.join(
        repeats.withColumn("found", F.lit(True)), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "coalesce(n_bytes - n_kept, 0L) AS n_removed",
        "coalesce(bigint(n), 0L) AS n_spans",
        "coalesce(cut, whole) AS kept_sha256",
        "found IS NOT NULL AS has_repeat",
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's link count and connected component at cosine similarity >= 0.95."""
    return group_similar_vectors(read_table(spark, folder, "embeddings"))


def token_file_index(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's offset, token count and checksum."""
    output_path = make_temp_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, folder, "documents"), output_path, tokenizer_path, end_id=0
    )
    tokenized_docs = read_token_files(spark, output_path)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_bytes) AS ids_crc32"
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.filter(_IS_TRAINING_ROW))
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.selectExpr("doc_id", _HELD_OUT, "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and read back each record's metadata."""
    output_path = make_temp_path(spark, "archives")
    write_warc(
        read_table(spark, folder, "pages"),
        output_path,
        captured_at=datetime.now(timezone.utc),
    )
    records = read_warc(spark, output_path, with_content=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, folder, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "get(leaks, 0).distance AS edit_distance",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's 16-byte code, its quantization error and the total error for its label."""
    codes, codebooks = compress_vectors(
        read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    )
    return with_group_total(codes, "label", "error", "label_error").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256()}' AS codebooks_sha256",
    )


def highest_scoring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each `vec_id` divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return search_top_k(vectors.filter("vec_id % 100 = 0"), vectors)
