"""Benchmark decontamination: find documents that contain exact or approximate matches of test items."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtriage.llm.batches import content_digest, unique_column_name, make_text_udf
from jobtriage.llm.edit_matching import ItemMatcher, normalize
from jobtriage.llm.lookups import with_lookup_struct
from jobtriage.sources.storage import Scratch, store

_LEAKS_TYPE = pa.list_(pa.struct([("distance", pa.int32()), ("item_id", pa.int64())]))


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. Texts are compared in lowercase, with whitespace collapsed."""

    # Maximum edit distance (insertions, deletions and substitutions) as a percentage of the item's length.
    max_edit_percent: int = 10
    # Items are collected and broadcast in blocks of about this size, with one document scan per block.
    block_chars: int = 4_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_percent < 100 or self.block_chars < 1:
            raise ValueError(
                "max_edit_percent must be from 0 to 99, and block_chars must be positive"
            )


@dataclass
class _ItemBlock:
    """Normalized items with their ids. Each Python worker builds the matcher once."""

    ids: list[int | None]
    texts: list[str]
    max_edit_percent: int

    @cached_property
    def _matcher(self) -> ItemMatcher:
        return ItemMatcher(self.texts, self.max_edit_percent)

    def leaks(self, texts: pa.Array) -> pa.Array:
        results = self._matcher.search(list(map(normalize, texts.to_pylist())))
        return pa.array(
            [
                [(d, self.ids[item]) for item, d in matches.items()]
                for matches in results
            ],
            _LEAKS_TYPE,
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    column: str = "leaks",
) -> DataFrame:
    """Add or replace `leaks`: the `(distance, item_id)` of each item found in `text`, sorted by distance.

    `items` has `item_id` and `text`. The search is exact: an item is listed if and only if some
    substring of the document is within its maximum edit distance. The documents are never copied, and not
    shuffled for the first block of items. Matches from all remaining blocks are added in a single join.

    Every non-blank item is searched for, however short. To avoid flagging texts that merely say "yes", filter
    such items out of `items`. Duplicate items are listed once, and null item ids are preserved.

    Null or empty texts have no leaks, nor does any text if `items` is empty. Every input row is returned, so
    empty input gives empty output. Each text is searched whole, using about 15 bytes of memory per character.
    """
    blocks = _broadcast_item_blocks(items, config)
    leaks = _build_leaks_column(docs, next(blocks))
    lookup_column = unique_column_name(docs, "hit")
    if (remaining_leaks := _materialize_leaks(docs, blocks)) is not None:
        docs = with_lookup_struct(
            docs, content_digest("text"), remaining_leaks, lookup_column
        )
        leaks = F.concat(leaks, F.coalesce(f"{lookup_column}.leaks", F.array()))
    return docs.withColumn(column, F.sort_array(F.array_distinct(leaks))).drop(
        lookup_column
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no leaks, with their columns unchanged."""
    column = unique_column_name(docs, "leaks")
    return (
        find_leaks(docs, items, config, column).filter(F.size(column) == 0).drop(column)
    )


def _broadcast_item_blocks(
    items: DataFrame, config: LeakSearchConfig
) -> Iterator[Broadcast]:
    """Hash-partition the distinct, non-blank items into at least one `_ItemBlock` and broadcast each lazily."""
    valid_items = items.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    valid_items = valid_items.filter("text != ''").distinct()
    n_blocks = (
        valid_items.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // config.block_chars + 1
    for block_id in range(n_blocks):
        block = _ItemBlock([], [], config.max_edit_percent)
        for item_id, text in valid_items.filter(
            f"pmod(xxhash64(*), {n_blocks}) = {block_id}"
        ).collect():
            if text := normalize(text):
                block.ids.append(item_id)
                block.texts.append(text)
        yield items.sparkSession.sparkContext.broadcast(block)


def _materialize_leaks(
    docs: DataFrame, blocks: Iterator[Broadcast]
) -> DataFrame | None:
    """Materialize the digest (`key`) and `leaks` of each distinct contaminated text. Return None without blocks."""
    with Scratch(docs.sparkSession) as scratch:
        block_results = []
        for block in blocks:
            matches = docs.select(
                "text", _build_leaks_column(docs, block).alias("leaks")
            ).filter("size(leaks) > 0")
            matches = matches.select(
                content_digest("text").alias("key"), F.explode("leaks").alias("leak")
            )
            block_results.append(scratch.store(matches))
            # The matches are materialized, so executors can release this block before the next is broadcast.
            block.unpersist()
        if not block_results:
            return None
        by_text = reduce(DataFrame.union, block_results).groupBy("key")
        return store(
            by_text.agg(
                F.collect_set("leak").alias("leaks"), F.count("*").alias("copies")
            ),
            "leaks",
        )


def _build_leaks_column(docs: DataFrame, block: Broadcast) -> Column:
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return block.value.leaks(texts)

    result_type = "array<struct<distance: int, item_id: long>>"
    return make_text_udf(docs.sparkSession, detect_leaks, result_type)(
        F.make_valid_utf8("text")
    )
