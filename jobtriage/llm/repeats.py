"""Exact substring deduplication across a corpus using suffix sorting.

A window is `min_bytes` consecutive bytes of one document. Identical windows are adjacent in suffix order,
so only windows that could match need to be sorted together:

1. Key each window by its minimizer (smallest rolling hash). Identical windows share a key, as do most
   consecutive windows, so each document reduces to a few runs of windows. Exact duplicates are counted by
   digest and removed entirely. A key that occurs only once across the distinct texts has no duplicates.
2. Shuffle the bytes of the remaining runs by key. Each task receives highly repetitive text and sorts its
   suffixes using prefix-free parsing. Matching uses the actual bytes; hashes are only used for partitioning.
3. Recursively process the runs of hot keys (too frequent for one task) as a separate corpus, deduplicating
   identical runs and rekeying on longer substrings. This splits any key without losing matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobtriage.functions.sql import columns
from jobtriage.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    to_byte_buffers,
    to_list_array,
    concat_ranges,
    run_heads,
)
from jobtriage.llm.batches import (
    content_digest,
    map_batches,
    unique_column_name,
    make_text_udf,
    iter_text_slices,
    rebatch_by_key,
)
from jobtriage.llm.lookups import with_lookup_struct, salted_join, prefilter_by_keys
from jobtriage.llm.prefix_free import PrefixFreeIndex, doubling_steps, rolling_hashes
from jobtriage.llm.sketches import hash_words
from jobtriage.sources.storage import Scratch, store

MIN_BYTES, MIN_WORDS = 400, 51
# Maximum total bytes of one key's runs in a task. Affects memory usage only, not results.
KEY_BYTES = 1 << 20

# Hash bytes used to encode each word. Two distinct words collide with a probability of about 6e-8.
_WORD_BYTES = 3
_WINDOW_BATCH_SIZE = 1 << 15
_SHARD_BYTES = 1 << 18
_RUN_DTYPE = np.dtype(
    [("key", np.int64), ("start", np.int32), ("size", np.int32), ("weight", np.int32)]
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_EDITS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "copies": pa.int64(),
        "removed_spans": _SPANS_TYPE,
        "kept_bytes": pa.binary(),
    }
)


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, key_bytes: int = KEY_BYTES
) -> DataFrame:
    """Return `digest`, `copies`, `removed_spans` and `kept_bytes` for each distinct `text` with duplicate spans.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs at another
    position, in the same row or any other. All occurrences are removed, and matches never cross document
    boundaries. `digest` is the text's `content_digest`, and spans are the maximal removed ranges as
    `(start, end)` byte offsets. `kept_bytes` is binary because a span may end inside a multibyte character.

    Each row is a separate document regardless of id, so duplicate rows match each other. Null text is treated
    as empty, and empty input returns no rows. Each text must fit in one task but is searched in bounded chunks.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = docs.where(F.octet_length("text") >= min_bytes).selectExpr(
        "binary(text) AS data"
    )
    texts = texts.withColumn("digest", content_digest("data"))
    with Scratch(docs.sparkSession) as scratch:
        candidates, spans = _RepeatSearch(min_bytes, key_bytes, scratch).spans_by_text(
            texts
        )
        texts_with_spans = candidates.select("digest", "copies", "data").join(
            spans, "digest"
        )
        return store(
            map_batches(
                texts_with_spans,
                _remove_spans_from_batches,
                from_arrow_schema(_EDITS_SCHEMA),
            ),
            "repeats",
        )


def find_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    key_bytes: int = KEY_BYTES,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Return `digest` and `word_spans` for each distinct `text` with a duplicate sequence of `min_words` words.

    Runs the `find_repeats` search after encoding each word as a truncated hash, so it also detects passages
    of short words and duplicates that differ in whitespace or ASCII case. Spans are maximal `(start, end)`
    word offsets. Null, empty and duplicate rows are handled as in `find_repeats`.

    Texts whose `digest` is in `settled` are excluded from the output, so passages shared only among them
    need not be searched. Other texts can still match against them.
    """

    def encode_words(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_words(texts)
        return to_binary_array(
            hashes.view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES].ravel(),
            offsets * _WORD_BYTES,
        )

    def to_word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_spans = (
                _merge_spans(
                    (-(-span["start"] // _WORD_BYTES), span["end"] // _WORD_BYTES)
                    for span in spans.as_py()
                )
                for spans in batch["spans"]
            )
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "word_spans": pa.array(word_spans, _SPANS_TYPE),
                }
            )

    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    encoded_col = make_text_udf(docs.sparkSession, encode_words, "binary")(
        "text"
    ).alias("data")
    encoded_docs = docs.select(encoded_col, content_digest("text").alias("digest"))
    with Scratch(docs.sparkSession) as scratch:
        eligible_docs = scratch.store(
            encoded_docs.where(F.length("data") >= min_words * _WORD_BYTES)
        )
        _, spans = _RepeatSearch(
            min_words * _WORD_BYTES, key_bytes, scratch
        ).spans_by_text(eligible_docs, settled)
        schema = "digest binary, word_spans array<struct<start: long, end: long>>"
        return store(map_batches(spans, to_word_spans, schema), "repeated-words")


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, key_bytes: int = KEY_BYTES
) -> DataFrame:
    """Return all rows with the `removed_spans` and `kept_bytes` columns from `find_repeats` added or replaced."""
    edit_col = unique_column_name(docs, "edit")
    edits = find_repeats(docs, min_bytes, key_bytes).withColumnRenamed("digest", "key")
    output_cols = {
        "removed_spans": F.expr(f"coalesce({edit_col}.removed_spans, array())"),
        "kept_bytes": F.expr(f"coalesce({edit_col}.kept_bytes, binary(text), X'')"),
    }
    return (
        with_lookup_struct(docs, content_digest("text"), edits, edit_col)
        .withColumns(output_cols)
        .drop(edit_col)
    )


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    key_bytes: int
    scratch: Scratch

    def spans_by_text(
        self, texts: DataFrame, settled: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the distinct candidate texts and the unmerged duplicate `spans` of each text with matches.

        Duplicates and keys are counted without the text payload. Only candidate texts are fetched and shuffled.
        """
        # Once keys hash entire windows, deduplicating identical runs leaves very little data per key.
        key_widths = [
            -(-self.window // 4),
            self.window - self.window // 16,
            self.window,
            self.window,
        ]
        runs = self.scratch.store(_split_into_runs(texts, self.window, key_widths[0]))
        deduplicated = runs.groupBy("digest").agg(
            F.count("*").alias("copies"), F.first("runs").alias("runs")
        )
        if settled is not None:
            deduplicated = deduplicated.join(
                settled.selectExpr("digest", "true AS settled"), "digest", "left"
            )
        candidate_runs = self._suspects(
            self.scratch.replace(runs, deduplicated), may_split=True
        )
        candidate_texts = prefilter_by_keys(
            texts, candidate_runs, ["digest"]
        ).dropDuplicates(["digest"])
        candidates = self.scratch.store(candidate_texts.join(candidate_runs, "digest"))
        spans = self._spans(candidates, key_widths[1:])
        if settled is not None:
            spans = spans.join(settled, "digest", "left_anti")
        return candidates, spans.groupBy("digest").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )

    def _suspects(self, texts: DataFrame, may_split: bool) -> DataFrame:
        """Return distinct texts with exact duplicates or shared keys, along with their shared-key `runs`."""
        is_pending = "settled IS NULL" if "settled" in texts.columns else "true"
        runs = texts.selectExpr(
            "digest", "copies", f"{is_pending} AS open", "inline(runs)"
        )
        is_hot_key = f"{may_split} AND sum(size) > {self.key_bytes}"
        agg_exprs = {"n": "sum(weight)", "needed": "any(open)", "crowded": is_hot_key}
        shared_keys = self.scratch.store(
            runs.groupBy("key").agg(*columns(agg_exprs)).where("needed AND n > 1")
        )
        shared_runs = salted_join(runs, shared_keys, ["key"], "inner", weight="n")
        candidates = shared_runs.selectExpr(
            "digest", "copies", "struct(key, start, size, crowded) AS run"
        )
        exact_duplicates = texts.where(f"copies > 1 AND {is_pending}").select(
            "digest", "copies"
        )
        candidates = candidates.unionByName(exact_duplicates, allowMissingColumns=True)
        return self.scratch.store(
            candidates.groupBy("digest", "copies").agg(
                F.collect_list("run").alias("runs")
            )
        )

    def _spans(
        self, candidates: DataFrame, remaining_key_widths: Sequence[int]
    ) -> DataFrame:
        runs = candidates.selectExpr("digest", "data", "inline(runs)").selectExpr(
            "digest",
            "key",
            "start",
            "crowded",
            "substring(data, start + 1, size) AS data",
        )
        full_text_spans = candidates.where("copies > 1").selectExpr(
            "digest", "0L", "bigint(length(data))"
        )
        spans = _search_by_key(runs.where("NOT crowded"), self.window).union(
            full_text_spans
        )
        if candidates.where("array_contains(runs.crowded, true)").isEmpty():
            return spans
        return spans.union(
            self._search_crowded(runs.where("crowded"), remaining_key_widths)
        )

    def _search_crowded(
        self, hot_key_runs: DataFrame, key_widths: Sequence[int]
    ) -> DataFrame:
        """Find duplicate spans for hot keys by searching each distinct run as a separate text."""
        occurrences = hot_key_runs.selectExpr(
            "digest AS owner", "start AS shift", "data"
        )
        occurrences = occurrences.withColumn("digest", content_digest("data"))
        deduplicated = occurrences.groupBy("digest").agg(
            F.first("data").alias("data"), F.count("*").alias("copies")
        )
        texts = self.scratch.store(deduplicated)
        runs = self.scratch.store(_split_into_runs(texts, self.window, key_widths[0]))
        candidate_runs = self._suspects(runs, may_split=len(key_widths) > 1)
        candidates = self.scratch.store(
            texts.drop("copies").join(candidate_runs, "digest")
        )
        spans = self._spans(candidates, key_widths[1:]).join(
            candidate_runs.drop("runs"), "digest"
        )
        # A run with exact duplicates is removed entirely, so collapse its spans into one.
        start_col = F.expr("if(copies > 1, 0, start) AS start")
        spans = spans.groupBy("digest", "copies", start_col).agg(
            F.max("end").alias("end")
        )
        matches = occurrences.join(self.scratch.store(spans), "digest")
        return matches.selectExpr("owner", "shift + start", "shift + end")


def _split_into_runs(df: DataFrame, window_size: int, key_width: int) -> DataFrame:
    def compute_runs(texts: pa.Array) -> pa.Array:
        return _compute_text_runs(texts, window_size, key_width)

    result_type = "array<struct<key: long, start: int, size: int, weight: int>>"
    return df.withColumn(
        "runs", make_text_udf(df.sparkSession, compute_runs, result_type)("data")
    ).drop("data")


def _search_by_key(runs: DataFrame, window_size: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(shard, window_size)
            for shard in rebatch_by_key(batches, "key", _SHARD_BYTES)
        )

    partitioned_runs = (
        runs.drop("crowded").repartition("key").sortWithinPartitions("key")
    )
    return map_batches(
        partitioned_runs, search_partition, "digest binary, start long, end long"
    )


def _compute_text_runs(texts: pa.Array, window_size: int, key_width: int) -> pa.Array:
    data, offsets = to_byte_buffers(texts)
    runs = []
    n_windows = np.diff(offsets) - window_size + 1
    for row_slice in iter_bounded_slices(np.diff(offsets), _WINDOW_BATCH_SIZE):
        window_starts = concat_ranges(offsets[row_slice], n_windows[row_slice])
        for i in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
            runs.append(
                _group_windows_into_runs(
                    data,
                    window_starts[i : i + _WINDOW_BATCH_SIZE],
                    window_size,
                    key_width,
                )
            )
    flat_runs = np.concatenate(runs, dtype=_RUN_DTYPE)
    run_offsets = np.searchsorted(flat_runs["start"], offsets)
    flat_runs["start"] -= offsets[:-1].repeat(np.diff(run_offsets))
    structs = pa.StructArray.from_arrays(
        [flat_runs[name].copy() for name in _RUN_DTYPE.names], _RUN_DTYPE.names
    )
    return to_list_array(structs, run_offsets)


def _group_windows_into_runs(
    data: np.ndarray, positions: np.ndarray, window_size: int, key_width: int
) -> np.ndarray:
    """Group the windows at `positions` into runs of at most `window_size` consecutive windows with the same key.

    A run has weight 2 if its minimizer substring occurs twice in it, since it may then contain a self-match.
    """
    keys = hashes = rolling_hashes(
        data[positions[0] : positions[-1] + window_size], key_width
    )
    for step in doubling_steps(window_size - key_width + 1):
        keys = np.minimum(keys[:-step], keys[step:])
    keys = keys[positions - positions[0]]
    hashes = hashes[positions - positions[0]]
    indices = np.arange(len(positions))
    is_run_start = run_heads(keys) | run_heads(positions - indices)
    key_repeats = np.append(hashes[:-1] == keys[1:], False)
    if key_repeats.any():
        is_run_start = (
            indices - np.maximum.accumulate(indices * is_run_start)
        ) % window_size == 0
    run_starts = np.flatnonzero(is_run_start)
    runs = np.empty(len(run_starts), _RUN_DTYPE)
    runs["key"], runs["start"] = keys[run_starts], positions[run_starts]
    runs["size"] = np.append(run_starts[1:], len(keys)) - run_starts + window_size - 1
    runs["weight"] = 1 + np.logical_or.reduceat(key_repeats, run_starts)
    return runs


def _search_shard(shard: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the spans in a shard's runs covered by windows that match an adjacent window in suffix order."""
    data, offsets = to_byte_buffers(shard["data"])
    positions, equals_next = PrefixFreeIndex(data, window_size).sort(
        concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)
    )
    is_duplicate = np.zeros(len(data), np.int8)
    is_duplicate[positions[:-1][equals_next]] = is_duplicate[
        positions[1:][equals_next]
    ] = 1
    starts, stops = np.flatnonzero(np.diff(is_duplicate, prepend=0)).reshape(-1, 2).T
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shifts = shard["start"].to_numpy()[row_indices] - offsets[row_indices]
    spans = {"start": starts + shifts, "end": stops + shifts + window_size - 1}
    return pa.record_batch({"digest": shard["digest"].take(row_indices), **spans})


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["data"]):
            yield pa.RecordBatch.from_pylist(
                [_remove_spans(**row) for row in batch[row_slice].to_pylist()],
                _EDITS_SCHEMA,
            )


def _remove_spans(data: bytes, spans: list[dict], **extra_fields) -> dict:
    removed_spans = _merge_spans((span["start"], span["end"]) for span in spans)
    boundaries = [0, *chain.from_iterable(removed_spans), len(data)]
    kept_bytes = b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return {**extra_fields, "removed_spans": removed_spans, "kept_bytes": kept_bytes}


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them sorted by start offset."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(prev_end, end)
        merged.append((start, end))
    return merged
