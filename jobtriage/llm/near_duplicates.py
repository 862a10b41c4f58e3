"""Near-duplicate detection using MinHash LSH with exact verification.

Documents with identical shingle sets collapse into one node. Nodes whose sketches match in a band share
a bucket, and the smallest node is the bucket's pivot. Buckets with the same pivot are verified together
on the full shingle sets, so a duplicate group is processed a few times rather than once per band.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtriage.llm.arrays import to_list_array
from jobtriage.llm.batches import unique_column_name, make_text_udf, flatten_struct
from jobtriage.llm.components import with_component_min
from jobtriage.llm.lookups import salted_join, prefilter_by_keys, anti_join
from jobtriage.llm.set_links import JaccardLinker
from jobtriage.llm.sketches import (
    compute_band_keys,
    compute_fast_sketches,
    compute_shingle_sets,
)
from jobtriage.sources.storage import Scratch, store

# Distinguishes documents with duplicate ids, and sorts by id with nulls last.
_DOCUMENT_KEY = "struct(doc_id IS NULL AS no_id, doc_id, xxhash64(text) AS text_hash)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection."""

    shingle_words: int = 5
    # Jaccard threshold: two shingle sets are linked if 100 * intersection >= min_percent * union.
    min_percent: int = 80
    band_rows: int = 6
    # Probability that a pair exactly at the threshold shares no bucket. Determines the number of bands.
    miss_rate: float = 1e-6
    # Approximate shingles per block, with two blocks per tile. Affects memory use, never the result.
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "min_percent must be from 1 to 100, and miss_rate between 0 and 1"
            )

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and is null only if all its ids are.
    Texts that are null or have no words produce no shingles and match nothing. Each row is compared on
    its own full text, even if ids are duplicated. Columns other than `doc_id` and `text` are ignored,
    and empty input gives empty output. Each text is sketched in a single task, using tens of bytes of
    memory per input byte.
    """
    return _with_canonical_documents(docs, config).selectExpr(
        "document.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "document.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with its columns unchanged.

    Rows with the same id and text are deduplicated, even if the text is empty.
    """
    key_col = unique_column_name(docs, "document")
    assignments = (
        _with_canonical_documents(docs, config)
        .groupBy(F.col("document").alias(key_col), "leader")
        .count()
    )
    # Only non-canonical or repeated documents need deduplication. All others pass through.
    duplicates = store(
        assignments.filter(f"{key_col} != leader OR count > 1"), "duplicates"
    )
    canonical_keys = duplicates.filter(f"{key_col} = leader").select(key_col)
    keyed_docs = docs.withColumn(key_col, F.expr(_DOCUMENT_KEY))
    deduplicated = (
        prefilter_by_keys(keyed_docs, canonical_keys, [key_col])
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
    )
    return (
        anti_join(keyed_docs, duplicates, [key_col])
        .unionByName(deduplicated)
        .drop(key_col)
    )


def _with_canonical_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `document` key, `n_shingles`, and the smallest key in its group as `leader`."""
    texts = docs.selectExpr(f"{_DOCUMENT_KEY} AS document", "text")
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.store(_compute_sketches(texts, config))
        nodes = scratch.store(_deduplicate_shingle_sets(sketches))
        members = scratch.store(_find_bucket_members(nodes, scratch))
        candidate_ids = members.selectExpr(
            "explode(array(node, pivot)) AS node"
        ).distinct()
        candidate_nodes = scratch.store(
            nodes.select("node", "document").join(candidate_ids, "node")
        )
        shingle_sets = scratch.store(
            _recompute_shingle_sets(texts, candidate_nodes, config)
        )
        linker = JaccardLinker(
            members, shingle_sets, config.min_percent, config.block_shingles, scratch
        )
        roots = linker.components()
        canonical_docs = scratch.store(
            with_component_min(nodes, roots, "document", scratch).select(
                "set_digest", "copies", "leader"
            )
        )
        assignments = salted_join(
            sketches, canonical_docs, ["set_digest"], "left"
        ).selectExpr("document", "n_shingles", "coalesce(leader, document) AS leader")
        return store(assignments, "duplicate-groups")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(batch, config.shingle_words)
        sketches = compute_fast_sketches(
            shingles, offsets, config.bands * config.band_rows
        )
        band_keys = compute_band_keys(sketches, config.band_rows).ravel()
        fields = {
            "n_shingles": pa.array(np.diff(offsets)),
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            ),
            "buckets": to_list_array(band_keys, np.arange(len(offsets)) * config.bands),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    result_type = "n_shingles long, set_digest binary, buckets array<long>"
    return flatten_struct(
        texts, make_text_udf(texts.sparkSession, sketch_batch, result_type)("text")
    ).drop("text")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct shingle set. The ids are nondeterministic until materialised."""
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles")
        .agg(
            F.min("document").alias("document"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_bucket_members(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each `node` with every distinct `pivot` of its buckets, excluding self-pairs."""
    entries = nodes.selectExpr("node", "n_shingles", "explode(buckets) AS bucket")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    members = salted_join(
        entries, scratch.store(buckets.filter("n > 1")), ["bucket"], "inner", weight="n"
    )
    return (
        members.filter("node != pivot").select("pivot", "node", "n_shingles").distinct()
    )


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute `shingles` for the given nodes. Storing every set would take more space than the corpus."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingle_sets(batch, config.shingle_words)
        return to_list_array(hashes.view(np.int64), offsets)

    shingle_udf = make_text_udf(texts.sparkSession, shingle_batch, "array<long>")
    node_texts = (
        prefilter_by_keys(texts, nodes, ["document"])
        .dropDuplicates(["document"])
        .join(nodes, "document")
    )
    return node_texts.select("node", shingle_udf("text").alias("shingles"))
