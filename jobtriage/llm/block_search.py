"""Exact top-k vector search, implemented as a block nested-loop join of queries and corpus rows.

Both sides are packed into blocks of integer vectors, each serialized as one Spark binary value. Query
blocks are assigned to groups of bounded size. A single group is broadcast to avoid shuffling the corpus.
With multiple groups, the corpus blocks are hashed into buckets (`lane`) of bounded size, and every group
is joined with every bucket. In both cases a task keeps its running top k across blocks, which tightens
its pruning bounds, and emits only those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtriage.llm.arrays import run_heads, iter_vector_slices
from jobtriage.llm.batches import map_batches
from jobtriage.llm.integer_vectors import quantize_embeddings
from jobtriage.sources.storage import Scratch

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class BlockConfig:
    """Block and group sizes for a search. They affect memory and parallelism, never the result."""

    # Number of vector components per block.
    block_values: int = 1 << 19
    # Serialized size of a query group, which bounds the broadcast, and of a corpus bucket.
    group_bytes: int = 16 << 20


class VectorBlock(NamedTuple):
    """A block of integer vectors with the remaining columns of their rows."""

    vectors: np.ndarray
    columns: pa.RecordBatch

    def numbers(self, column: str) -> np.ndarray:
        return self.columns[column].to_numpy()


class TopKAccumulator:
    """Tracks the k highest-scoring rows for each of several rankings. Ties go to the smaller id."""

    def __init__(self, n_rankings: int, k: int) -> None:
        self.scores = np.full((n_rankings, k), LOWEST)
        self.ids = np.full((n_rankings, k), HIGHEST)

    def would_take(
        self, rankings: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that outrank the current k-th row of their ranking."""
        kth_scores = self.scores[rankings, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[rankings, -1])
        )

    def offer(self, rankings: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge each candidate into the top k of its ranking."""
        scores = scores.astype(np.int64)
        k = self.ids.shape[1]
        accepted = self.would_take(rankings, ids, scores)
        changed = np.unique(rankings[accepted])
        rankings = np.concatenate([rankings[accepted], np.repeat(changed, k)])
        ids = np.concatenate([ids[accepted], self.ids[changed].ravel()])
        scores = np.concatenate([scores[accepted], self.scores[changed].ravel()])
        order = np.lexsort((ids, ~scores, rankings))
        top_k = order[
            np.flatnonzero(run_heads(rankings[order]))[:, None] + np.arange(k)
        ]
        self.ids[changed], self.scores[changed] = ids[top_k], scores[top_k]


class BlockSearch(Protocol):
    """Search state for one query block. `contests` holds its ranking ids, which are unique across blocks."""

    contests: np.ndarray
    leaders: TopKAccumulator

    def scan(self, corpus_block: VectorBlock) -> None:
        """Pass every row that may belong in the top k to the accumulator."""


def search_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    search_factory: Callable[[VectorBlock], BlockSearch],
    k: int,
    scale: int,
    config: BlockConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the top k corpus rows per ranking: `contest` (the ranking id), `vec_id`, `score` and 1-based `rank`.

    Both inputs must have a finite `embedding`. Adjacent query rows are packed into the same block.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, cached_bytes = {}, 0
        for batch in batches:
            for block_id, query_block, corpus_block in zip(
                batch["number"].to_pylist(), batch["queries"], batch["rows"]
            ):
                if block_id not in searches:
                    if cached_bytes > config.group_bytes:
                        yield from map(_to_result_batch, searches.values())
                        searches, cached_bytes = {}, 0
                    searches[block_id] = search_factory(_unpack_block(query_block))
                    cached_bytes += query_block.as_buffer().size
                searches[block_id].scan(_unpack_block(corpus_block))
        yield from map(_to_result_batch, searches.values())

    query_blocks = _pack_blocks(queries, "queries", scale, config).withColumn(
        "number", F.monotonically_increasing_id()
    )
    block_pairs = _cross_join_blocks(
        scratch.store(query_blocks),
        _pack_blocks(corpus, "rows", scale, config),
        config,
        scratch,
    )
    candidates = map_batches(
        block_pairs.select("number", "queries", "rows"),
        search_partition,
        "contest long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("contest").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_row_id(
    df: DataFrame, order_by: Sequence[str], id_column: str, scratch: Scratch
) -> DataFrame:
    """Sort and materialize the rows with a row id that is unique even if their existing ids are duplicated."""
    return scratch.store(
        df.orderBy(*order_by).withColumn(id_column, F.monotonically_increasing_id())
    )


def _cross_join_blocks(
    query_blocks: DataFrame,
    corpus_blocks: DataFrame,
    config: BlockConfig,
    scratch: Scratch,
) -> DataFrame:
    def compute_bucket_count(blocks: DataFrame, column: str) -> int:
        return (
            blocks.agg(F.sum(F.length(column))).first()[0] or 0
        ) // config.group_bytes + 1

    n_groups = compute_bucket_count(query_blocks, "queries")
    grouped_queries = query_blocks.selectExpr(
        "*", f"int(pmod(xxhash64(number), {n_groups})) AS query_group"
    )
    explode_groups_expr = f"explode(sequence(0, {n_groups - 1})) AS query_group"
    if n_groups == 1:
        return corpus_blocks.selectExpr("*", explode_groups_expr).join(
            F.broadcast(grouped_queries), "query_group"
        )
    # A retried task might pack rows into different blocks, so materialize the blocks before bucketing them.
    corpus_blocks = scratch.store(
        corpus_blocks.withColumn("place", F.monotonically_increasing_id())
    )
    n_buckets = compute_bucket_count(corpus_blocks, "rows")
    bucketed_corpus = corpus_blocks.selectExpr(
        "rows", f"int(pmod(xxhash64(place), {n_buckets})) AS lane", explode_groups_expr
    )
    replicated_queries = grouped_queries.selectExpr(
        "*", f"explode(sequence(0, {n_buckets - 1})) AS lane"
    )
    return bucketed_corpus.join(
        replicated_queries.hint("merge"), ["query_group", "lane"]
    )


def _pack_blocks(
    df: DataFrame, output_column: str, scale: int, config: BlockConfig
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_vector_slices(
                batch["embedding"], config.block_values
            ):
                vectors = quantize_embeddings(batch["embedding"][row_slice], scale)
                downcast = vectors.astype(
                    np.min_scalar_type(-1 - np.abs(vectors).max())
                )
                packed = pa.FixedSizeListArray.from_arrays(
                    downcast.ravel(), vectors.shape[1]
                )
                block = (
                    batch[row_slice]
                    .drop_columns("embedding")
                    .add_column(0, "vector", packed)
                )
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema) as writer:
                    writer.write_batch(block)
                yield pa.record_batch({output_column: [sink.getvalue().to_pybytes()]})

    return map_batches(df, pack_partition, f"{output_column} binary")


def _unpack_block(packed: pa.BinaryScalar) -> VectorBlock:
    block = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    vectors = (
        block["vector"].flatten().to_numpy().reshape(len(block), -1).astype(np.int64)
    )
    # Copy the columns so that the input batch containing this block can be freed.
    return VectorBlock(
        vectors, block.drop_columns("vector").take(np.arange(len(block)))
    )


def _to_result_batch(search: BlockSearch) -> pa.RecordBatch:
    rankings, positions = np.nonzero(search.leaders.scores > LOWEST)
    columns = {
        "vec_id": search.leaders.ids[rankings, positions],
        "score": search.leaders.scores[rankings, positions],
    }
    return pa.record_batch({"contest": search.contests[rankings], **columns})
