"""Store token ids as Arrow IPC files of fixed-length sequences that can be memory-mapped for training.

Documents are each terminated by an end-of-document token (`end_id`), then concatenated and split into
sequences. Each row contains:

    input_ids        fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask   fixed-size list of booleans; false only for the padding in a file's last row
    doc_ids          ids of the documents that start in this sequence
    doc_starts       start offset of each of those documents within the sequence

Documents never span files. `_manifest` is a Parquet table listing the files in order, and is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtriage.llm.arrays import to_binary_array, to_list_array
from jobtriage.llm.batches import map_batches, iter_text_slices
from jobtriage.llm.byte_tokens import TextEncoder, text_encoder
from jobtriage.llm.segments import TOKENIZER_SLICE_BYTES
from jobtriage.llm.task_files import create_file, validate_output_folder, open_file
from jobtriage.sources.files import qualify_path, read_bytes
from jobtriage.sources.storage import Scratch

_MANIFEST = "file string, n_tokens long, n_sequences long, first_token long, first_sequence long"


@dataclass(frozen=True)
class TokenLayout:
    """Token file size settings. A file is closed after the document chunk that brings it to at least `file_tokens`."""

    sequence_length: int = 2048
    batch_sequences: int = 256
    file_tokens: int = 256 << 20


class _EncodedDocuments(NamedTuple):
    """Token ids of consecutive documents, with the start offset of each document."""

    doc_ids: pa.Array
    starts: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Tokenize each `text` in full, write the token ids in ascending `doc_id` order and return the manifest.

    The folder must be new or empty. A null or empty text produces only `end_id`, and malformed UTF-8 is
    replaced with U+FFFD. Every row is written: null ids sort first, and duplicate ids are ordered by text
    hash. Other columns are ignored. Empty input produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    folder = validate_output_folder(spark, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        read_bytes(spark, tokenizer_path).decode()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _encode(batches, text_encoder(tokenizer_broadcast.value), end_id)
        for file_index, first_chunk in enumerate(chunks):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}.arrow"
            )
            with create_file(f"{folder}/{file_name}") as stream:
                n_tokens = _write_file(stream, first_chunk, chunks, layout)
            n_sequences = -(-n_tokens // layout.sequence_length)
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_tokens": [n_tokens],
                    "n_sequences": [n_sequences],
                }
            )

    normalized_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = normalized_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    file_stats = map_batches(
        sorted_docs, write_partition, "file string, n_tokens long, n_sequences long"
    )
    cumulative_window = Window.orderBy("file")
    with Scratch(spark) as scratch:
        scratch.store(file_stats).select(
            "*",
            (F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")).alias(
                "first_token"
            ),
            (F.sum("n_sequences").over(cumulative_window) - F.col("n_sequences")).alias(
                "first_sequence"
            ),
        ).write.parquet(f"{folder}/_manifest/files")
    return token_manifest(spark, folder)


def token_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per file, with its token and sequence counts and their global offsets."""
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/_manifest/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files as one row per document.

    Returns `doc_id`, `start` (the document's global token offset), `n_tokens` and `token_bytes` (its
    token ids, including the end-of-document token, as little-endian unsigned 32-bit integers).
    """
    folder = qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{folder}/{entry['file']}") as token_file:
                yield from token_file.documents(entry["first_token"])

    manifest = token_manifest(spark, folder)
    files = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        files, read_files, "doc_id long, start long, n_tokens long, token_bytes binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one token file, suitable for a data loader."""

    def __init__(self, location: str) -> None:
        self._file = open_file(location)
        self._reader = pa.ipc.open_file(self._file)
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return (
            last_batch_index * self._batch_sequences
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. For local files, both are memory-mapped views."""
        batch_index, row_index = divmod(range(len(self))[index], self._batch_sequences)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the file's documents as record batches with the output schema of `read_token_files`."""
        buffer = None
        last_batch_index = self._reader.num_record_batches - 1
        for batch_index in range(last_batch_index + 1):
            buffer = _concatenate(
                buffer, _from_batch(self._reader.get_batch(batch_index))
            )
            # Keep the last document buffered, since it may continue in the next batch.
            completed, buffer = _split(
                buffer,
                (
                    len(buffer.ids)
                    if batch_index == last_batch_index
                    else buffer.starts[-1]
                ),
            )
            offsets = np.append(completed.starts, len(completed.ids))
            yield pa.record_batch(
                {
                    "doc_id": completed.doc_ids,
                    "start": first_token + completed.starts,
                    "n_tokens": np.diff(offsets),
                    "token_bytes": to_binary_array(
                        completed.ids.astype("<u4"), 4 * offsets
                    ),
                }
            )
            first_token += len(completed.ids)


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[_EncodedDocuments]:
    id_dtype = np.uint16 if max(encoder.largest_id, end_id) < 1 << 16 else np.uint32
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], TOKENIZER_SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            starts = offsets[:-1] + np.arange(len(offsets) - 1)
            yield _EncodedDocuments(
                batch["doc_id"][row_slice],
                starts,
                np.insert(ids.astype(id_dtype), offsets[1:], end_id),
            )


def _concatenate(
    first: _EncodedDocuments | None, second: _EncodedDocuments
) -> _EncodedDocuments:
    if first is None:
        return second
    return _EncodedDocuments(
        pa.concat_arrays([first.doc_ids, second.doc_ids]),
        np.concatenate([first.starts, second.starts + len(first.ids)]),
        np.concatenate([first.ids, second.ids]),
    )


def _split(
    chunk: _EncodedDocuments, position: int
) -> tuple[_EncodedDocuments, _EncodedDocuments]:
    doc_index = int(np.searchsorted(chunk.starts, position))
    return (
        _EncodedDocuments(
            chunk.doc_ids[:doc_index], chunk.starts[:doc_index], chunk.ids[:position]
        ),
        _EncodedDocuments(
            chunk.doc_ids[doc_index:],
            chunk.starts[doc_index:] - position,
            chunk.ids[position:],
        ),
    )


def _write_file(
    stream: pa.NativeFile,
    first_chunk: _EncodedDocuments,
    remaining_chunks: Iterator[_EncodedDocuments],
    layout: TokenLayout,
) -> int:
    """Write documents until the file is full or the input is exhausted, and return the token count."""
    sequence_length = layout.sequence_length
    fields = {
        "input_ids": pa.list_(
            pa.from_numpy_dtype(first_chunk.ids.dtype), sequence_length
        ),
        "attention_mask": pa.list_(pa.bool_(), sequence_length),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int32()),
    }
    schema = pa.schema(fields, {"batch_sequences": str(layout.batch_sequences)})
    buffer, n_tokens = None, 0
    with pa.ipc.new_file(stream, schema) as writer:
        for chunk in chain([first_chunk], remaining_chunks):
            buffer, n_tokens = _concatenate(buffer, chunk), n_tokens + len(chunk.ids)
            while len(buffer.ids) > sequence_length * layout.batch_sequences:
                full_batch, buffer = _split(
                    buffer, sequence_length * layout.batch_sequences
                )
                writer.write_batch(_to_batch(full_batch, schema))
            if n_tokens >= layout.file_tokens:
                break
        writer.write_batch(_to_batch(buffer, schema))
    return n_tokens


def _to_batch(chunk: _EncodedDocuments, schema: pa.Schema) -> pa.RecordBatch:
    sequence_length = schema.field("input_ids").type.list_size
    padded_ids = np.pad(chunk.ids, (0, -len(chunk.ids) % sequence_length))
    list_offsets = np.searchsorted(
        chunk.starts, np.arange(0, len(padded_ids) + 1, sequence_length)
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(padded_ids, sequence_length),
        pa.FixedSizeListArray.from_arrays(
            np.arange(len(padded_ids)) < len(chunk.ids), sequence_length
        ),
        to_list_array(chunk.doc_ids, list_offsets),
        to_list_array((chunk.starts % sequence_length).astype(np.int32), list_offsets),
    ]
    return pa.record_batch(columns, schema=schema)


def _from_batch(batch: pa.RecordBatch) -> _EncodedDocuments:
    sequence_indices = batch["doc_starts"].value_parent_indices().to_numpy()
    starts = (
        sequence_indices * batch["input_ids"].type.list_size
        + batch["doc_starts"].flatten().to_numpy()
    )
    ids = batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
    return _EncodedDocuments(batch["doc_ids"].flatten(), starts, ids.to_numpy())
