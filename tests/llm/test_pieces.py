from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobtriage.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from jobtriage.llm.queries import PIECE_MODEL, piece_round_trip
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose


@pytest.fixture(scope="module")
def model_path(tokenizers):
    return str(tokenizers / PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(tokenizers):
    return SentencePieceCodec((tokenizers / PIECE_MODEL).read_bytes())


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text(" \n\u2581=-.theinrsaß1", max_size=80),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_sentencepiece(codec, library, texts):
    ids, offsets = codec.encode(texts)
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == library.encode(texts)


def test_check_raises_on_sentencepiece_mismatch(codec):
    ids, offsets = codec.encode(["some text"])
    with pytest.raises(ValueError, match="differ"):
        codec.check(["some text"], ids + 1, offsets)


def test_edge_case_rows_round_trip(documents, library, model_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_prose(1, 30_000)]
    docs_df = documents([(None, text) for text in texts]).withColumns(
        {"ids": F.lit(1), "result": F.lit(2)}
    )
    rows = decode_pieces(
        encode_pieces(docs_df, model_path, verify=False), model_path
    ).collect()
    expected_ids = library.encode([text or "" for text in texts])
    assert rows == [
        (None, text, 2, ids, library.decode(ids))
        for text, ids in zip(texts, expected_ids)
    ]


def test_invalid_utf8_and_null_token_ids(spark, documents, library, model_path):
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert encode_pieces(malformed_df, model_path).first().ids == library.encode(
        "a\ufffdb"
    )
    null_ids_df = spark.createDataFrame(
        [(None,), ([None, *library.encode("hi")],)], "ids array<long>"
    )
    assert [
        row.decoded for row in decode_pieces(null_ids_df, model_path).collect()
    ] == ["", "hi"]
    assert encode_pieces(documents([]), model_path).collect() == []


def test_sample_corpus_matches_sentencepiece(spark, sample_tables, sample, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc["doc_id"]: library.encode(doc["text"]) for doc in sample("documents")
    }
    assert sorted(piece_round_trip(spark, sample_tables).collect()) == sorted(
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    )
