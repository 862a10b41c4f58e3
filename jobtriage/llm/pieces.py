"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Each text starts as single characters. A priority queue holds every adjacent pair that would form a piece,
ordered by highest score and then leftmost position. Pairs are merged until the queue is empty.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobtriage.llm.arrays import (
    iter_bounded_slices,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
)
from jobtriage.llm.batches import SLICE_BYTES, make_text_udf, flatten_struct
from jobtriage.llm.cluster import ship_package_to_executors
from jobtriage.llm.segments import (
    MAX_CACHE_ENTRIES,
    TOKENIZER_SLICE_BYTES,
    SegmentCache,
)
from jobtriage.sources.files import read_bytes

_SPACE_MARK = "\u2581"


class SentencePieceCodec:
    """BPE encoder that delegates normalisation, verification and decoding to the sentencepiece library."""

    def __init__(self, model: bytes, remembered: int = MAX_CACHE_ENTRIES) -> None:
        self._library = processor = SentencePieceProcessor(
            model_proto=model, num_threads=1
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(processor.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._unknown = processor.unk_id()

        # Merges never span a byte pair that is absent from all pieces, so it is safe to split there.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }
        for pair in byte_pairs:
            self._separable[pair] = False
        self._memo = SegmentCache(
            lambda segments: [self._segment_ids(s) for s in segments], remembered
        )

    def merge(self, segment: str) -> list[str]:
        """Apply BPE merges until no adjacent pair forms a piece, and return the resulting symbols."""
        get_cost, length = self._costs.get, len(segment)
        # stops[i] is the end offset of the symbol at position i, or 0 once it is merged into another.
        stops = list(range(1, length + 2))
        previous = list(range(-1, length))
        heap = [
            (cost, left, left + 2)
            for left in range(length - 1)
            if (cost := get_cost(segment[left : left + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, left, stop = heapq.heappop(heap)
            right = stops[left]
            if not right or stops[right] != stop:
                continue
            stops[left], stops[right], previous[stop] = stop, 0, left
            if left and (cost := get_cost(segment[previous[left] : stop])) is not None:
                heapq.heappush(heap, (cost, previous[left], stop))
            if (
                stop < length
                and (cost := get_cost(segment[left : stops[stop]])) is not None
            ):
                heapq.heappush(heap, (cost, left, stops[stop]))
        return [
            segment[start : stops[start]] for start in range(length) if stops[start]
        ]

    def _segment_ids(self, segment: str) -> bytes:
        ids = array("i")
        for symbol in self.merge(segment):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids.tobytes()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        normalised = [
            self._library.normalize(text).replace(_SPACE_MARK, " ") for text in texts
        ]
        data, offsets = to_byte_buffers(pa.array(normalised, pa.large_string()))
        byte_pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        split_points = np.flatnonzero(self._separable.take(byte_pairs)) + 1
        ids, offsets = self._memo.tokenize(data, offsets, split_points)

        # Without byte fallback, consecutive unknown characters collapse into a single id.
        is_unknown = ids == self._unknown
        repeated_unknowns = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return np.delete(ids, repeated_unknowns), offsets - np.searchsorted(
            repeated_unknowns, offsets
        )

    def check(self, texts: list[str], ids: np.ndarray, offsets: np.ndarray) -> None:
        """Raise `ValueError` unless the library gives the same ids for every text."""
        expected = self._library.encode_as_numpy(texts)
        if not all(map(np.array_equal, np.split(ids, offsets[1:-1]), expected)):
            raise ValueError(
                "the ids differ from the sentencepiece library's; "
                "the model must be of the BPE type, without user-defined pieces"
            )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to text."""
        return pa.array(
            map(self._library.decode, np.split(ids, offsets[1:-1])), pa.string()
        )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    verify: bool = True,
    with_decoded: bool = False,
    low_memory: bool = False,
) -> DataFrame:
    """Add `ids`, the token ids of the full `text` without BOS or EOS tokens. Requires no shuffle.

    With `verify`, every batch is compared with the sentencepiece library, and a mismatch fails the
    job. `with_decoded` also adds `decoded` as `decode_pieces` would, in the same pass. `low_memory`
    reduces the slice and segment cache sizes to a quarter, which is slower but gives the same result.

    Null or empty text produces no ids, and malformed UTF-8 is read as U+FFFD. All rows are returned,
    and existing output columns are overwritten. Empty input gives empty output. Each text is encoded
    in a single task, so memory use grows with text length.
    """
    model = _broadcast_model(docs.sparkSession, model_path)
    size_divisor = 4 if low_memory else 1

    def encode(batch: pa.Array) -> pa.Array:
        codec = _get_codec(model.value, MAX_CACHE_ENTRIES // size_divisor)
        texts = batch.to_pylist()
        ids, offsets = codec.encode(texts)
        if verify:
            codec.check(texts, ids, offsets)
        fields = {"ids": to_list_array(ids, offsets)}
        if with_decoded:
            fields["decoded"] = codec.decode(ids, offsets)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    result_type = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    encode_udf = make_text_udf(
        docs.sparkSession, encode, result_type, TOKENIZER_SLICE_BYTES // size_divisor
    )
    return flatten_struct(docs, encode_udf(F.make_valid_utf8("text")))


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `decoded` by decoding `ids`. Null ids are skipped; empty input decodes to ""."""
    model = _broadcast_model(df.sparkSession, model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for row_slice in iter_bounded_slices(lengths, SLICE_BYTES):
                ids = batch[row_slice].flatten().to_numpy()
                yield _get_codec(model.value).decode(
                    ids, lengths_to_offsets(lengths[row_slice])
                )

    ids = F.array_compact(F.col("ids").cast("array<int>"))
    return df.withColumn("decoded", F.arrow_udf(decode, "string")(ids))


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    ship_package_to_executors(spark)
    return spark.sparkContext.broadcast(read_bytes(spark, path))


@lru_cache(maxsize=1)
def _get_codec(model: bytes, remembered: int = MAX_CACHE_ENTRIES) -> SentencePieceCodec:
    """Return the Python worker's cached codec, so that its segment cache is reused across tasks."""
    return SentencePieceCodec(model, remembered)
