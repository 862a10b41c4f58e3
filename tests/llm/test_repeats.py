from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobtriage.llm.batches import rebatch_by_key
from jobtriage.llm.prefix_free import PrefixFreeIndex
from jobtriage.llm.queries import repeated_passages
from jobtriage.llm.repeats import find_repeated_words, remove_repeats
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose


def brute_force_remove_repeats(texts, window):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                repeat_mask[i : i + window] = b"\1" * window
        kept_bytes = b"".join(
            data[slice(*gap.span())] for gap in re.finditer(b"\0+", repeat_mask)
        )
        yield [run.span() for run in re.finditer(b"\1+", repeat_mask)], kept_bytes


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    blocks=st.lists(st.binary(min_size=1, max_size=30), min_size=1, max_size=4),
    picks=st.lists(st.integers(0, 3), min_size=40, max_size=70),
    depth=st.integers(2, 40),
    modulus=st.sampled_from([1, 3, 8, 1000]),
)
def test_prefix_free_index_matches_naive_sort(blocks, picks, depth, modulus):
    data = b"".join(blocks[block_index % len(blocks)] for block_index in picks)
    index = PrefixFreeIndex(np.frombuffer(data, np.uint8), depth, 3, modulus)
    positions, equals_next = index.sort(np.arange(len(data) - depth + 1))
    windows = [data[start : start + depth] for start in positions]
    assert windows == sorted(
        data[start : start + depth] for start in range(len(data) - depth + 1)
    )
    assert equals_next.tolist() == [
        left == right for left, right in zip(windows, windows[1:])
    ]


def test_rebatch_does_not_split_key_groups():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    input_batch = pa.record_batch({"key": keys, "data": [b"x" * 100] * len(keys)})
    rebatched = rebatch_by_key(
        (input_batch[i : i + 3] for i in range(0, len(keys), 3)), "key", 1100
    )
    assert [batch["key"].to_pylist() for batch in rebatched] == [
        [1, 1],
        [2] * 5,
        [3, 4, 4],
    ]


def find_repeated_word_spans(texts, n_words):
    """Yield the word spans covered by repeated n-grams of length `n_words` for each text."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    counts = Counter(
        hash(tuple(words[i : i + n_words]))
        for words in tokenized
        for i in range(len(words) - n_words + 1)
    )
    for words in tokenized:
        repeat_mask = bytearray(len(words))
        for i in range(len(words) - n_words + 1):
            if counts[hash(tuple(words[i : i + n_words]))] > 1:
                repeat_mask[i : i + n_words] = b"\1" * n_words
        yield [run.span() for run in re.finditer(b"\1+", repeat_mask)]


def test_sample_corpus_matches_brute_force(spark, sample_tables, sample):
    rows = sample("documents")
    texts = [row["text"] for row in rows]
    expected = [
        (
            row["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            bool(spans or word_spans),
        )
        for row, (spans, kept_bytes), word_spans in zip(
            rows,
            brute_force_remove_repeats(texts, 400),
            find_repeated_word_spans(texts, 51),
        )
        for size in [len((row["text"] or "").encode())]
    ]
    assert sorted(repeated_passages(spark, sample_tables).collect()) == sorted(expected)


def test_passages_of_short_words_are_reported_but_not_removed(
    spark, documents, tmp_path
):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in (("a", 51), ("b", 50))
    )
    texts = [
        f"{make_prose(1, 80)} {at_threshold}",
        at_threshold.upper().replace(" ", "\n "),
        *EDGE_CASE_TEXTS[:4],
    ]
    texts += [f"{make_prose(seed, 80)} {below_threshold} {seed}" for seed in (2, 3)]
    # The last text shares its passage only with two exact duplicates, which byte-level deduplication already handles.
    shared_passage = at_threshold.replace("a", "c")
    texts += [f"{make_prose(4, 80)} {shared_passage}"] * 2 + [shared_passage]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = [
        (row.n_removed > 0, row.has_repeat)
        for row in sorted(repeated_passages(spark, str(tmp_path)).collect())
    ]
    assert actual == [(False, True)] * 2 + [(False, False)] * 6 + [(True, True)] * 2 + [
        (False, True)
    ]


def test_word_spans_match_brute_force(documents):
    rng = random.Random(0)
    passage = make_prose(1, 30).split()
    texts = [
        " ".join(
            [make_prose(i + 2, 5), *passage[rng.randrange(12) : rng.randrange(12, 31)]]
        )
        for i in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, "la " * 40, make_prose(99, 20)]
    actual = {
        bytes(row.digest): row.word_spans
        for row in find_repeated_words(documents(texts), 9, 600).collect()
    }
    expected = zip(texts, find_repeated_word_spans(texts, 9))
    assert actual == {
        hashlib.sha256(text.encode()).digest()[:16]: spans
        for text, spans in expected
        if spans
    }


@pytest.mark.parametrize("window, key_bytes", [(400, 1 << 20), (400, 3000), (20, 100)])
def test_boundaries_periodic_text_and_skewed_keys(documents, window, key_bytes):
    rng = random.Random(window)
    passage = make_prose(1, 200)
    boundary_passage = make_prose(2, 200)
    split_passage = make_prose(3, 200)[:window]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{sep}{boundary_passage[:window]}{sep}{boundary_passage[-window + 1 :]}{sep}"
            for sep in "#%"
        ),
        *(
            make_prose(i, 9)
            + passage[: window + rng.randint(-5, 30)]
            + make_prose(-i - 99, 9)
            for i in range(10, 50)
        ),
        *(split_passage[: window // 2], split_passage[window // 2 :], split_passage),
        *(
            "b" * window,
            "c" * (window + 1),
            "de" * window,
            "é" * window + "è",
            "fgh" * (window // 3 + 1),
        ),
        "".join(rng.choices("01", k=5000)),
        make_prose(4, 12_000)
        + make_prose(5, 100)
        + make_prose(6, 9000)
        + make_prose(5, 100),
        *[make_prose(7, 150)] * 30,
    ]
    docs_df = documents(texts).withColumns(
        {name: F.lit(name) for name in ("digest", "edit", "kept_bytes")}
    )
    result = remove_repeats(docs_df, window, key_bytes).orderBy("doc_id").collect()
    actual = [
        ([tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in result
    ]
    assert actual == list(brute_force_remove_repeats(texts, window))
    assert {(row.digest, row.edit) for row in result} == {("digest", "edit")}


def test_rows_with_duplicate_or_null_ids_are_separate_documents(documents):
    duplicate_text = make_prose(1, 100)
    unique_text = make_prose(2, 100)
    null_id_text = make_prose(3, 100)
    result = remove_repeats(
        documents(
            [
                (1, duplicate_text),
                (1, duplicate_text),
                (1, unique_text),
                (None, null_id_text),
            ]
        )
    ).collect()
    assert Counter((row.doc_id, bytes(row.kept_bytes).decode()) for row in result) == {
        (1, ""): 2,
        (1, unique_text): 1,
        (None, null_id_text): 1,
    }


def test_empty_table(documents):
    assert remove_repeats(documents([])).collect() == []
