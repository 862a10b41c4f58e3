"""Quality scores from gradient-boosted trees over document statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtriage.llm.arrays import to_list_array
from jobtriage.llm.batches import make_text_udf
from jobtriage.llm.boosting import BoostingConfig, Forest, fit_forest
from jobtriage.llm.text_statistics import STATISTICS, compute_text_statistics

DEFAULT_QUALITY_THRESHOLD = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a model to predict `labels.quality` (0 or 1) from document `text`, joining on `doc_id`.

    Training uses at most `max_training_rows` labelled documents, sampled by a hash of the id. This
    bounds the broadcast labels and the statistics collected to the driver; texts stay on executors.

    Labels with a null id, an invalid value or no matching document are ignored. Multiple labels for a
    document are averaged, and duplicate documents count once. With no usable labels, the model predicts
    its prior of 0.75 for every text, so that missing labels do not filter out the whole corpus.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_training_rows)
    )
    statistics_udf = make_text_udf(
        docs.sparkSession, _statistics_as_lists, "array<double>"
    )
    training_data = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "target", statistics_udf("text").alias("statistics"))
        .distinct()
        .orderBy(*sample_order, "statistics")
        .limit(max_training_rows)
        .toArrow()
    )
    features = training_data["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(-1, len(STATISTICS)),
        training_data["target"].to_numpy(),
        config,
    )


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of good quality, and `predicted`, which is 1 if `score >= threshold`.

    The score depends only on the full `text`, and null is scored as an empty string. All rows are
    returned without a shuffle, and existing output columns are overwritten. Empty input gives empty
    output. Each text is processed in full, using tens of bytes of memory per input byte.
    """
    scored = docs.withColumn("score", _make_score_udf(docs, model)("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: Forest, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose quality score is at least `threshold`, with their columns unchanged."""
    return docs.filter(_make_score_udf(docs, model)("text") >= threshold)


def _make_score_udf(docs: DataFrame, model: Forest):
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(compute_text_statistics(texts)))

    return make_text_udf(docs.sparkSession, score, "double")


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTICS),
    )
