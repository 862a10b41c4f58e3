"""From raw documents to training tokens: filter, deduplicate, decontaminate, pseudonymise, encode.

Each stage takes the Spark session, the previous stage's output and the source table directory.
All stages except the last preserve the input columns. Texts are never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtriage import build_session
from jobtriage.llm.batches import unique_column_name
from jobtriage.llm.decontamination import drop_contaminated
from jobtriage.llm.near_duplicates import drop_near_duplicates
from jobtriage.llm.pieces import encode_pieces
from jobtriage.llm.quality import filter_by_quality
from jobtriage.llm.queries import (
    PIECE_MODEL,
    SURROGATE_KEY_SETTING,
    fit_quality_model_from_folder,
    read_table,
    get_surrogate_key,
    resolve_tokenizer_path,
)
from jobtriage.llm.surrogates import replace_personal_data
from jobtriage.sources.files import exists
from jobtriage.sources.storage import Scratch, make_temp_path, materialize_parquet

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table.

    Null text is treated as empty. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, fit_quality_model_from_folder(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% overlap of five-word shingles).

    Texts with no words never match, null ids sort last, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or near match of an item in the `benchmark` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` for modified texts.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows get the same surrogates.
    """
    surrogates_col = unique_column_name(docs, "surrogates")
    pseudonymised_df = replace_personal_data(
        docs, get_surrogate_key(spark), surrogates_col
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.size(surrogates_col) > 0, length).otherwise(F.col("n_chars"))
        pseudonymised_df = pseudonymised_df.withColumn("n_chars", n_chars)
    return pseudonymised_df.drop(surrogates_col)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, verify: bool = True
) -> DataFrame:
    """Return each document's SentencePiece `ids`, token count and whether the ids decode back to `text`.

    Null or empty text produces no ids. `verify` checks every text's ids against the sentencepiece library.
    """
    texts_df = docs.select("doc_id", "text")
    # Executors have reached peak memory usage by this stage, leaving little for the Python workers.
    encoded_df = encode_pieces(
        texts_df,
        resolve_tokenizer_path(PIECE_MODEL),
        verify,
        with_decoded=True,
        low_memory=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", pseudonymise),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the result, materialized in shared storage."""
    return write_corpus(spark, sf_dir, make_temp_path(spark, "corpus"))


def write_corpus(
    spark: SparkSession, sf_dir: str, output_path: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Materialize each stage as Parquet, writing the final result to a new directory at `output_path`.

    Intermediate tables contain unscrubbed text. Each is deleted as soon as the next is written, and all
    are cleaned up when the run ends, even on failure.
    """
    *intermediate_stages, (_, final_stage) = stages
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return materialize_parquet(final_stage(spark, docs, sf_dir), output_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line. Requires a user-supplied surrogate key."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--no-verify",
        action="store_true",
        help="do not compare the ids with the library's",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if not spark.conf.get(SURROGATE_KEY_SETTING, None):
        parser.error(
            f"set {SURROGATE_KEY_SETTING}: with a public key, anyone could confirm a guessed original"
        )
    if exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    stages = {
        **dict(STAGES),
        "sentencepiece": partial(encode, verify=not options.no_verify),
    }
    write_corpus(spark, options.tables, options.output, list(stages.items()))


if __name__ == "__main__":
    main()
