from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobtriage.llm.byte_tokens import TextEncoder
from jobtriage.llm.queries import BYTE_TOKENIZER, token_file_index
from jobtriage.llm.task_files import create_file
from jobtriage.llm.token_files import (
    TokenFile,
    TokenLayout,
    read_token_files,
    write_token_files,
)
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose

WORD_BOUNDARY_CHARS = " \n\t  　\x85\x1c.,'stAé日1"


@pytest.fixture(scope="module")
def tokenizer_path(tokenizers):
    return str(tokenizers / BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def closed_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request, tokenizers):
    tokenizer_json = (tokenizers / request.param).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text(WORD_BOUNDARY_CHARS, max_size=60), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_writes_documents_in_id_order(
    spark, documents, tokenizer_path, closed_ids, tmp_path
):
    rows = [(100 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id!"), (5, "twice!"), (5, "twice!")]
    rows += [(-3, "long text " * 230_000), (2**40, make_prose(1, 99))]
    output_dir = tmp_path / "token files"
    layout = TokenLayout(sequence_length=64, batch_sequences=50, file_tokens=500)
    docs_df = documents(rows).withColumn("file", F.lit(1))
    manifest = (
        write_token_files(docs_df, str(output_dir), tokenizer_path, 0, layout)
        .orderBy("file")
        .collect()
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    encoded = [closed_ids(text) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    assert read_token_files(spark, str(output_dir)).orderBy("start").collect() == [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, ids, start in zip(rows, encoded, starts)
    ]

    tokens = []
    for entry in manifest:
        assert entry.first_token == len(tokens)
        schema = pa.ipc.open_file(output_dir / entry.file).schema
        assert schema.field("input_ids").type == pa.list_(pa.uint16(), 64)
        with TokenFile(str(output_dir / entry.file)) as sequences:
            assert len(sequences) == entry.n_sequences
            assert np.shares_memory(sequences[-1][0], sequences[len(sequences) - 1][0])
            for ids, mask in sequences:
                assert len(ids) == len(mask) == 64
                tokens += ids[np.array(mask)].tolist()
    assert len(manifest) > 1 and tokens == [token for ids in encoded for token in ids]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), tokenizer_path, 0)


def test_create_file_is_atomic_and_retryable(tmp_path):
    with pytest.raises(OSError), create_file(f"{tmp_path}/part") as stream:
        stream.write(b"half")
        raise OSError
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with create_file(f"file:{tmp_path}/part") as stream:
            stream.write(b"whole")
    assert (tmp_path / "part").read_bytes() == b"whole"


def test_empty_table(spark, documents, tokenizer_path, tmp_path):
    assert (
        write_token_files(documents([]), str(tmp_path), tokenizer_path, 0).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_matches_reference_tokenizer(
    spark, sample_tables, sample, closed_ids
):
    encoded = sorted(
        (doc["doc_id"], closed_ids(doc["text"])) for doc in sample("documents")
    )
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert sorted(token_file_index(spark, sample_tables).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded, starts)
    ]


def test_duplicate_ids_are_ordered_by_text_hash(
    spark, documents, tokenizer_path, closed_ids, tmp_path
):
    docs_df = documents([(7, make_prose(seed, 5)) for seed in range(12)])
    write_token_files(docs_df, str(tmp_path), tokenizer_path, 0)
    actual = [
        row.token_bytes
        for row in read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    ]
    sorted_by_hash = sorted(docs_df.select(F.xxhash64("text"), "text").collect())
    assert actual == [
        np.array(closed_ids(text), "<u4").tobytes() for _, text in sorted_by_hash
    ]
