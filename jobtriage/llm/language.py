"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtriage.llm.arrays import dictionary_encode, sum_by_sequence
from jobtriage.llm.batches import map_batches, make_text_udf, flatten_struct
from jobtriage.llm.context_trees import MAX_ORDER, ContextTree, iter_ngram_blocks
from jobtriage.sources.storage import Scratch

UNDETERMINED = "und"

_SLICE_BYTES = 2 << 20
# Each hash bucket is 19% larger than the previous one, so about 250 buckets can approximate any sampling rate.
_SAMPLE_BUCKET = "int(4 * log2(shiftrightunsigned(xxhash64(doc_id, text), 2) + 1))"


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language's model (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in iter_ngram_blocks(texts, self.order):
            unique_ngrams, codes = dictionary_encode(pa.array(ngrams))
            # Lookups are several times faster when the n-grams are sorted.
            unique_ngrams, inverse = np.unique(
                unique_ngrams.to_numpy(), return_inverse=True
            )
            codes = inverse.take(codes)
            for column, tree in enumerate(self.trees.values()):
                bits[:, column] += sum_by_sequence(
                    tree.code_lengths(unique_ngrams).take(codes), offsets
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred` and `score` for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.trees:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            bits = self.code_lengths(texts)[has_letter]
            predictions[has_letter] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[has_letter] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
        fields = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def fit_language_model(
    docs_df: DataFrame, order: int = 4, max_training_bytes: int = 16 << 20
) -> LanguageModel:
    """Fit a model by counting the byte n-grams of `text` per `lang`. Rows missing either are ignored.

    `max_training_bytes` is split equally across languages and bounds the model that is collected and
    broadcast. Whole texts are sampled in buckets, by a hash of `doc_id` and `text`. Each language's first and
    smallest bucket, usually one text, is always included. An empty input produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    labelled_df = docs_df.filter("lang IS NOT NULL AND text != ''").selectExpr(
        "lang", "text", f"{_SAMPLE_BUCKET} AS lot"
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for ngrams, _ in iter_ngram_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    langs = pa.repeat(lang, len(counts))
                    yield pa.record_batch(
                        {"lang": langs, "gram": unique_ngrams, "n": counts}
                    )

    with Scratch(docs_df.sparkSession) as scratch:
        buckets_df = _select_training_buckets(labelled_df, max_training_bytes, scratch)
        sample_df = labelled_df.join(F.broadcast(buckets_df), ["lang", "lot"])
        counts = (
            map_batches(
                sample_df.select("lang", "text"),
                count_ngrams,
                "lang string, gram long, n long",
            )
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def _select_training_buckets(
    labelled_df: DataFrame, max_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the `(lang, lot)` pairs to train on: each language's first buckets, up to its share of `max_bytes`."""
    sizes_df = scratch.store(
        labelled_df.groupBy("lang", "lot").agg(
            F.sum(F.octet_length("text")).alias("size")
        )
    )
    n_languages = sizes_df.select("lang").distinct().count()
    lang_window = Window.partitionBy("lang").orderBy("lot")
    within_budget = F.sum("size").over(lang_window) * n_languages <= max_bytes
    flagged_df = sizes_df.withColumn(
        "drawn", within_budget | (F.row_number().over(lang_window) == 1)
    )
    return flagged_df.filter("drawn").select("lang", "lot")


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the predicted language and its posterior probability under a uniform prior.

    Both depend only on the full `text`, and ties are broken alphabetically. The result is `und` with score 0
    if the text is null or has no letters, or if the model has no languages. All rows are returned without a
    shuffle, and existing columns with these names are overwritten. An empty input produces an empty result.
    Long texts are scored in bounded-size blocks.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    result_schema = "lang_pred string, score double"
    return flatten_struct(
        docs_df,
        make_text_udf(docs_df.sparkSession, predict, result_schema, _SLICE_BYTES)(
            "text"
        ),
    )
