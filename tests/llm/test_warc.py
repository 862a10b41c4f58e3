"""Tests for WARC reading, writing and recovery. All archives and corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from jobtriage.llm import byte_access
from jobtriage.llm.queries import archived_pages
from jobtriage.llm.task_files import check_reachable
from jobtriage.llm.warc import select_quarantined, read_warc, write_warc
from jobtriage.llm.warc_records import Gap, Record, format_record, recover_records
from tests.llm.texts import make_prose

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 3, 23, tzinfo=timezone.utc)


def make_record(page_id, compress):
    block = (
        f"{make_prose(page_id, 60)}\r\n\r\nWARC/1.1\r\nnot a record\x1f".encode()
        + b"\x1f\x8b\x08"
    )
    return format_record(
        {"WARC-Type": "resource", "WARC-Page-ID": page_id}, block, compress
    )


def scan(data, start=0, stop=None):
    return list(
        recover_records(
            lambda size, offset: data[offset : offset + size], len(data), start, stop
        )
    )


def summary(results):
    return [
        item if isinstance(item, Gap) else int(item.fields["warc-page-id"])
        for item in results
    ]


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


@pytest.mark.parametrize(
    "compress, damage, reason",
    [
        (True, lambda data: flip_bit(data, 200), "corrupt gzip member"),
        (True, lambda data: flip_bit(data, len(data) - 6), "corrupt gzip member"),
        (True, lambda data: data[5:], "no version line"),
        (True, lambda data: gzip.compress(b"something else"), "no version line"),
        (False, lambda data: flip_bit(data, 300), "wrong block digest"),
        (False, lambda data: data[:300], "wrong length"),
        (False, lambda data: data[:40], "truncated header"),
        (
            False,
            lambda data: data.replace(b"Content-Length: ", b"Content-Length: 99999"),
            "wrong length",
        ),
        (
            False,
            lambda data: data.replace(b"Content-Length: ", b"Content-Length: -"),
            "no type or length",
        ),
        (False, lambda data: bytes(30_000), "no version line"),
    ],
)
def test_recovery_skips_only_corrupt_record(compress, damage, reason):
    before = make_record(1, compress)
    corrupted = damage(make_record(2, compress))
    after = make_record(3, compress)
    assert summary(scan(before + corrupted + after)) == [
        1,
        Gap(len(before), len(before + corrupted), reason),
        3,
    ]
    assert summary(scan(corrupted + after)) == [Gap(0, len(corrupted), reason), 3]


def test_scans_empty_file_truncated_file_and_multi_record_member():
    record = make_record(1, True)
    assert scan(b"") == []
    assert summary(scan(record + record[:90])) == [
        1,
        Gap(len(record), len(record) + 90, "truncated gzip member"),
    ]
    assert summary(
        scan(gzip.compress(make_record(1, False) + make_record(2, False)))
    ) == [1, 2]


@pytest.fixture
def small_pages(monkeypatch):
    """Shrink the reader's cache limits so that a gzip member with a few records exceeds them."""
    monkeypatch.setattr(byte_access, "_PAGE_BYTES", 100)
    monkeypatch.setattr(byte_access, "_MAX_MARKS", 8)


@pytest.mark.parametrize(
    "broken, reason",
    [
        (flip_bit(make_record(2, False), 300), "wrong block digest"),
        (make_record(2, False)[:300], "wrong length"),
        (b"\r\n", "no version line"),
    ],
    ids=["flipped", "cut", "stray line end"],
)
def test_recovery_skips_only_corrupt_range_within_member(small_pages, broken, reason):
    before = make_record(1, False)
    after = make_record(3, False)
    member = gzip.compress(before + broken + after)
    gap = Gap(0, len(member), reason, (len(before), len(before + broken)))
    assert summary(scan(member + make_record(4, True))) == [1, gap, 3, 4]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("following", [[], [99]])
def test_recovers_complete_records_from_truncated_member(small_pages, level, following):
    records = [make_record(page_id, False) for page_id in range(8)]
    member = gzip.compress(b"".join(records), level)
    for cutoff in range(20, len(member), 97):
        decompressed_size = len(zlib.decompressobj(31).decompress(member[:cutoff]))
        complete_ids = [
            page_id
            for page_id in range(8)
            if len(b"".join(records[: page_id + 1])) <= decompressed_size
        ]
        data = member[:cutoff] + b"".join(
            make_record(page_id, True) for page_id in following
        )
        results = scan(data)
        assert (
            summary(item for item in results if isinstance(item, Record))
            == complete_ids + following
        )
        assert all(item.member_damage for item in results[: len(complete_ids)])
        assert results[len(complete_ids)][:2] == (
            results[0].end if complete_ids else 0,
            cutoff,
        )


def test_checksum_mismatch_flags_all_records_in_member():
    member = gzip.compress(make_record(1, False) + make_record(2, False))
    first, second, gap = scan(flip_bit(member, len(member) - 6))
    assert (
        first.member_damage
        == second.member_damage
        == gap.reason
        == "corrupt gzip member"
    )


def test_large_member_record_and_header_are_read_in_bounded_memory():
    megabyte = bytes(1 << 20)
    compressor = zlib.compressobj(1, wbits=31)
    digest = hashlib.sha1()
    for _ in range(260):
        digest.update(megabyte)
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nNote: {'x' * (2 << 20)}\r\nWARC-Page-ID: 0\r\n"
    header += f"WARC-Block-Digest: sha1:{digest.hexdigest()}\r\nContent-Length: {260 << 20}\r\n\r\n"
    chunks = [
        header.encode(),
        *[megabyte] * 260,
        b"\r\n\r\n",
        *(make_record(page_id, False) for page_id in (1, 2)),
    ]
    member = b"".join(map(compressor.compress, chunks)) + compressor.flush()
    tracemalloc.start()
    try:
        results, (_, peak) = scan(member), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        summary(results) == [0, 1, 2]
        and results[0].block.size == 260 << 20
        and peak < 40 << 20
    )


def test_large_payload_is_split_into_parts(spark, tmp_path):
    payload = make_prose(1, 1000).encode()
    (tmp_path / "large.warc.gz").write_bytes(
        format_record({"WARC-Type": "resource"}, payload, True)
    )
    parts = (
        read_warc(spark, str(tmp_path), part_bytes=1000)
        .orderBy("payload_offset")
        .collect()
    )
    assert len(parts) > 1 and b"".join(part.payload for part in parts) == payload
    metadata_rows = read_warc(
        spark, str(tmp_path), with_content=False, part_bytes=1000
    ).collect()
    assert [row.payload_bytes for row in metadata_rows] == [len(payload)]


def test_deduplication_breaks_page_id_ties_by_url(spark, tmp_path):
    write_warc(
        spark.createDataFrame([(1, url, "same") for url in "bac"], PAGE_SCHEMA),
        str(tmp_path),
        CAPTURED_AT,
    )
    record_types = dict(
        read_warc(spark, str(tmp_path)).select("url", "record_type").collect()
    )
    assert record_types == {"a": "revisit", "b": "revisit", "c": "response"}


@pytest.mark.parametrize(
    "location",
    ["wasbs://box@account.example/out", "viewfs:/out", "file:/no/such/folder"],
)
def test_location_unreachable_from_tasks_fails_fast(location):
    with pytest.raises(OSError, match="tasks cannot reach"):
        check_reachable(location)


@pytest.mark.parametrize("compress", [True, False])
def test_full_and_range_scans_cover_every_byte_under_random_corruption(compress):
    rng = random.Random(1)
    for _ in range(25):
        parts = [make_record(page_id, compress) for page_id in range(12)]
        corrupt_ids = rng.sample(range(12), 4)
        for page_id in corrupt_ids:
            parts[page_id] = parts[page_id][
                : rng.randrange(len(parts[page_id]) - 9)
            ] + rng.randbytes(5)
        data = b"".join(parts)
        results = scan(data)
        records = [item for item in results if isinstance(item, Record)]
        assert summary(item for item in records if not item.member_damage) == sorted(
            {*range(12)} - {*corrupt_ids}
        )
        # A gzip member truncated near its end may still contain a complete record.
        assert all(
            make_record(summary([item])[0], False).endswith(
                item.block.read() + b"\r\n\r\n"
            )
            for item in records
        )
        assert [0, *(item.end for item in results)] == [
            *(item.start for item in results),
            len(data),
        ]
        step = rng.randint(50, 2000)
        ranges = [
            (start, min(start + step, len(data))) for start in range(0, len(data), step)
        ]
        assert [
            item for start, stop in ranges for item in scan(data, start, stop)
        ] == results


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    duplicate_html = "<p>größer\r\n\r\nWARC/1.1\r\n</p>"
    long_html = make_prose(1, 300_000)
    rows = [
        (1, "http://a.example/", duplicate_html, "revisit", 9),
        (9, "http://b.example/", duplicate_html, "response", None),
        (9, "http://b.example/", duplicate_html, "response", None),
        (None, None, duplicate_html, "revisit", 9),
        (2, "", None, "response", None),
        (3, "http://c.example/", "", "response", None),
        (-4, "http://d.example/a b\r\nWARC-Type: x", long_html, "response", None),
    ]
    pages_df = spark.createDataFrame([row[:3] for row in rows], PAGE_SCHEMA).withColumn(
        "payload", F.lit(1)
    )
    folder = f"{tmp_path}/web archive"
    manifest = write_warc(
        pages_df,
        folder,
        CAPTURED_AT,
        min_revisit_bytes=1,
        compress=compress,
        file_bytes=600,
    )
    assert sum(file.n_records for file in manifest.collect()) == len(rows)
    records = read_warc(spark, folder).collect()
    expected = [
        (
            page_id,
            record_type,
            refers_to,
            len(payload),
            payload if record_type == "response" else None,
        )
        for page_id, _, html, record_type, refers_to in rows
        for payload in [(html or "").encode()]
    ]
    actual = [
        (row.page_id, row.record_type, row.refers_to, row.payload_bytes, row.payload)
        for row in records
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    by_id = {row.page_id: row for row in records}
    assert by_id[1].fields["warc-refers-to"] == by_id[9].fields["warc-record-id"]
    assert by_id[-4].url == "http://d.example/a%20b%0D%0AWARC-Type:%20x"


@pytest.mark.parametrize("split_bytes", [None, 300])
def test_reader_quarantines_corrupt_byte_ranges(spark, tmp_path, split_bytes):
    first = make_record(1, True)
    (tmp_path / "crawl.warc.gz").write_bytes(
        first + b"rubbish" * 100 + make_record(2, True)
    )
    (tmp_path / "notes.txt").write_text("not an archive")
    df = read_warc(spark, str(tmp_path), split_bytes=split_bytes)
    assert [row.page_id for row in df.orderBy("start").collect()] == [1, None, 2]
    gap = (
        f"file:{tmp_path}/crawl.warc.gz",
        len(first),
        len(first) + 700,
        "no version line",
        None,
        None,
    )
    assert select_quarantined(df).collect() == [gap]


def test_empty_table(spark, tmp_path):
    assert (
        write_warc(
            spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path), CAPTURED_AT
        ).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_archived_pages_reports_duplicates_as_revisits(spark, sample, tmp_path):
    pages = [(page["page_id"], page["url"], page["html"]) for page in sample("pages")]
    pages += [
        (1000 + i, None, html)
        for i, html in enumerate([None, "", *[pages[0][2]] * 100])
    ]
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    max_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    assert sorted(archived_pages(spark, str(tmp_path)).collect()) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
