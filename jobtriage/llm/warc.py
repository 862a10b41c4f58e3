"""Web archive I/O: a WARC sink that deduplicates payloads, and a source that recovers records from corrupt files."""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobtriage.llm.batches import SLICE_BYTES, map_batches, iter_text_slices
from jobtriage.llm.lookups import with_lookup_struct
from jobtriage.llm.task_files import (
    check_reachable,
    create_file,
    validate_output_folder,
    open_file,
)
from jobtriage.llm.warc_records import (
    Gap,
    Record,
    content_length,
    format_record,
    recover_records,
    sha1_base32,
    split_http,
)
from jobtriage.sources.storage import Scratch

QUARANTINED = "quarantined"

# Standard WARC profile for a revisit record whose payload matches that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_TASK_BYTES = 32 << 20
_ROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "inner_start": pa.int64(),
        "inner_end": pa.int64(),
        "record_type": pa.string(),
        "damage": pa.string(),
        "member_damage": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_offset": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write `page_id`, `url` and `html` rows to WARC files, and return each file's `path` and `n_records`.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id becomes
    a response record and the rest become revisit records. The folder must be new or empty.

    Null html is written as an empty payload, null ids rank lowest, and a null id or url omits that field.
    Spaces and control characters in urls are percent-encoded. Ties on id are broken by url, and exact
    duplicates of a response row are also written as responses. Other columns are ignored, and empty input
    writes no archives.
    """
    folder = validate_output_folder(pages.sparkSession, folder)
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    suffix = "warc.gz" if compress else "warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice].to_pylist()
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        )
        records = (
            _format_page_record(page, warc_date, compress)
            for page in chain.from_iterable(chunks)
        )
        for file_index, first_record in enumerate(records):
            path = f"{folder}/pages-{TaskContext.get().partitionId():07d}-{file_index:05d}.{suffix}"
            with create_file(path) as stream:
                for n_records, record in enumerate(chain([first_record], records), 1):
                    stream.write(record)
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    manifest_path = f"{folder}/_manifest/files"
    with Scratch(pages.sparkSession) as scratch:
        # Sort deterministically so that a retried task writes the same files.
        sorted_df = _deduplicate_payloads(
            pages, min_revisit_bytes, scratch
        ).sortWithinPartitions("content", "page")
        map_batches(
            sorted_df, write_partition, "path string, n_records long"
        ).write.parquet(manifest_path)
    return pages.sparkSession.read.parquet(manifest_path)


def _deduplicate_payloads(
    pages: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each `page` and `payload`, with the canonical page as `response` for duplicate payloads."""
    hashed_df = pages.selectExpr(
        "struct(bigint(page_id) AS id, make_valid_utf8(url) AS url) AS page",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    duplicates_df = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(F.col("content").alias("key"))
        .agg(F.max("page").alias("response"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined_df = with_lookup_struct(
        hashed_df, F.col("content"), scratch.store(duplicates_df), "shared"
    )
    return joined_df.select(*hashed_df.columns, "shared.response")


def _format_page_record(row: dict, warc_date: str, compress: bool) -> bytes:
    page = row["page"]
    payload = row["payload"]
    response = row["response"] or row["page"]

    def make_record_id(target: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((target['id'], target['url'], row['content']))).urn}>"

    def encode_uri(target: dict) -> str | None:
        return target["url"] and re.sub(
            r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", target["url"]
        )

    fields = {
        "WARC-Type": "response" if page == response else "revisit",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n" % len(payload)
    if page == response:
        return format_record(fields, block + payload, compress)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(response),
        "WARC-Refers-To-Target-URI": encode_uri(response),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Refers-To-Page-ID": response["id"],
    }
    return format_record(fields | revisit_fields, block, compress)


def read_warc(
    spark: SparkSession,
    location: str,
    with_content: bool = True,
    split_bytes: int | None = None,
    part_bytes: int = 64 << 20,
) -> DataFrame:
    """Read all valid records, and the gaps between them, from the `.warc` and `.warc.gz` files at a location.

    Each record's version line, header, length and block digest are validated. After a failure the reader
    resynchronizes at the next valid gzip member or version line, including within a member. The skipped
    bytes become a row of type `quarantined`, whose `damage` names the failed check. Records in a member
    that is truncated or fails its checksum are kept, with the failure in `member_damage`, unless the bad
    checksum covers a single record and nothing else.

    Rows have `path`, file offsets `start` and `end`, offsets `inner_start` and `inner_end` in a decompressed
    member, `record_type`, `page_id`, `url`, `refers_to`, `payload_bytes` and `payload_digest`. A revisit has
    the size and digest of the payload it refers to. `with_content` adds the header `fields` and the
    `payload`. Payloads larger than `part_bytes` are chunked into several rows, ordered by `payload_offset`.
    There is no size limit, and a location without archives returns no rows.

    Each file is read by one task in bounded memory, or in splits of `split_bytes`. Only split files whose
    payloads contain no nested archives, since a split cannot distinguish nested records from top-level ones.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            path, start, stop = split.values()
            with open_file(path) as file:
                items = recover_records(file.read_at, file.size(), start, stop)
                for row in chain.from_iterable(
                    _to_rows(item, with_content, part_bytes) for item in items
                ):
                    rows.append({"path": path, **row})
                    buffered_bytes += 1024 + len(row.get("payload") or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    step = split_bytes or "length"
    splits_df = (
        reader.load(location)
        .where("length > 0")
        .selectExpr(
            "path", "length", f"explode(sequence(0L, length - 1, {step})) AS start"
        )
        .selectExpr("path", "start", f"least(start + {step}, length) AS stop")
    )
    n_splits, n_bytes, sample_path = splits_df.selectExpr(
        "count(*)", "coalesce(sum(stop - start), 0)", "min(path)"
    ).first()
    if sample_path is not None:
        check_reachable(sample_path)
    n_tasks = min(
        n_splits, max(n_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism)
    )
    partitioned_df = splits_df.repartitionByRange(max(n_tasks, 1), "path", "start")
    return map_batches(partitioned_df, read_splits, from_arrow_schema(_ROW_SCHEMA))


def select_quarantined(df: DataFrame) -> DataFrame:
    """Return the location and `damage` of each corrupt byte range in the output of `read_warc`."""
    return df.where("damage IS NOT NULL").select(
        "path", "start", "end", "damage", "inner_start", "inner_end"
    )


def _to_rows(item: Record | Gap, with_content: bool, part_bytes: int) -> Iterator[dict]:
    row = {
        "start": item.start,
        "end": item.end,
        **dict(zip(("inner_start", "inner_end"), item.inner or ())),
    }
    if isinstance(item, Gap):
        yield row | {"record_type": QUARANTINED, "damage": item.reason}
        return
    fields = item.fields
    http_header = None
    payload = item.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, payload = split_http(item.block)
    row |= {
        "record_type": fields["warc-type"],
        "member_damage": item.member_damage,
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "fields": list(fields.items()) if with_content else None,
    }
    if fields["warc-type"] == "revisit":
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
        yield row | {
            "payload_bytes": http_header and content_length(http_header),
            "payload_digest": digest,
        }
        return
    row |= {
        "payload_bytes": payload.size,
        "payload_digest": base64.b32encode(payload.digest("sha1")).decode(),
    }
    if not with_content:
        yield row
        return
    for index, chunk in enumerate(
        payload.chunks(part_bytes) if payload.size else [b""]
    ):
        yield row | {"payload_offset": index * part_bytes, "payload": chunk}


def _parse_int(text: str | None) -> int | None:
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None
