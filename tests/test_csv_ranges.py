"""Test that reading a multiline CSV file in byte ranges matches a sequential read."""

import bz2
import csv
import gzip
import io
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobtriage import Sources
from jobtriage.plans.labelling import rule_labels
from jobtriage.sources.csv_tables import read_csv, write_csv
from jobtriage.sources.schemas import ENTITIES, JOB
from tests.checks import assert_matches_definition

SCHEMA = {"id": "string", "title": "string", "note": "string"}
HEADER = "id,title,note"
# Synthetic fragments that a parser could mistake for field or record delimiters.
FIELD_FRAGMENTS = [
    *'a,"\\ \t\r\n#é请👍\0 ',
    "\r\n",
    '""',
    '","',
    "\n\n",
    "\n1,looks,whole\n",
    f"\n{HEADER}\n",
]


def make_random_rows(count, seed=0):
    rng = random.Random(seed)
    return [
        (
            str(i),
            *("".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(7))) for _ in "12"),
        )
        for i in range(count)
    ]


def to_csv_bytes(rows, line_end="\n"):
    def format_row(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    return "".join(map(format_row, [SCHEMA, *rows])).encode()


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def max_partition_row_count(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def both_ways(spark, tmp_path, caplog):
    """Provide a reader that asserts byte-range and sequential reads match, then returns `(df, was_split)`."""

    def read_and_compare(content, range_bytes):
        path = tmp_path / "table.csv"
        path.write_bytes(content)
        caplog.clear()
        df = read_csv(spark, str(path), SCHEMA, range_bytes=range_bytes)
        assert len(content) > 2 * range_bytes
        assert collect_row_counts(df) == collect_row_counts(
            read_csv(spark, str(path), SCHEMA)
        )
        return df, "cannot be split" not in caplog.text

    return read_and_compare


def test_single_file_is_split_across_partitions(both_ways):
    input_rows = make_random_rows(3000)
    df, was_split = both_ways(to_csv_bytes(input_rows), 2500)
    assert collect_row_counts(df) == Counter(
        tuple(field or None for field in row) for row in input_rows
    )
    assert was_split and max_partition_row_count(df) < len(input_rows) / 3


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_handles_bom_and_missing_trailing_newline(both_ways, line_end):
    content = (
        b"\xef\xbb\xbf"
        + to_csv_bytes(
            [*make_random_rows(400), ("", "last\nrow", "x")], line_end
        ).rstrip()
    )
    assert both_ways(content, 1500)[1]


def test_handles_split_boundary_at_every_byte(both_ways):
    df, was_split = both_ways(
        f'{HEADER}\n1,"a\n""\n","\n"\n2,,\n\n3,"\n4,b,c\n",\n'.encode(), 1
    )
    assert was_split
    assert collect_row_counts(df) == Counter(
        [("1", 'a\n"\n', "\n"), ("2", None, None), ("3", "\n4,b,c\n", None)]
    )


def test_handles_fields_and_lines_longer_than_range(both_ways):
    input_rows = [
        ("1", "a,b,c\n" * 20_000, "x"),
        ("2", '"' * 60_000, "y" * 100_000),
        ("2", "same", "row"),
    ] * 2
    df, was_split = both_ways(to_csv_bytes(input_rows), 40_000)
    assert was_split and collect_row_counts(df) == Counter(input_rows)


def test_handles_ragged_records_and_quotes_in_unquoted_fields(both_ways):
    lines = [
        HEADER,
        "1",
        '2,5" pipe,x',
        " ",
        "3,a,b,c,d",
        '4,"two\nlines"',
        '5,say "hi",x',
        '"","",""',
        ",,",
    ]
    assert both_ways("\n".join(lines).encode(), 20)[1]


@pytest.mark.parametrize(
    "line",
    [
        '2,"never closed,x',
        '2,pipe 5",x\n3,pipe 6",x',
        '2,"a"b,x',
        "2,a\rb,x",
        "2,a,b\r",
        '2,"￿",x',
    ],
)
def test_ambiguous_quoting_falls_back_to_sequential_read(both_ways, line):
    assert not both_ways(f'{HEADER}\n1,"two\nlines",x\n{line}\n4,a,b\n'.encode(), 16)[1]


def test_ambiguous_quoting_warning_includes_line_number(both_ways, caplog):
    both_ways(to_csv_bytes([("1", "two\nlines", "x")] * 50) + b'2,"a"b,x\n3,a,b\n', 100)
    assert (
        "table.csv cannot be split among tasks: the quoting is unclear at line 102"
        in caplog.text
    )


def test_bzip2_file_is_split_across_partitions(spark, tmp_path):
    input_rows = make_random_rows(15_000)
    (tmp_path / "table.csv.bz2").write_bytes(
        bz2.compress(to_csv_bytes(input_rows), compresslevel=1)
    )
    df = read_csv(spark, str(tmp_path), SCHEMA, range_bytes=15_000)
    assert collect_row_counts(df) == Counter(
        tuple(field or None for field in row) for row in input_rows
    )
    assert max_partition_row_count(df) < len(input_rows) / 3


def test_handles_cr_only_line_endings(both_ways):
    assert both_ways(to_csv_bytes([("1", "a", "b")] * 9, "\r"), 16)[0].count() == 9


def test_reads_folder_of_large_small_compressed_and_malformed_files(spark, tmp_path):
    contents = {
        "large one%.csv": to_csv_bytes(make_random_rows(300, 1)),
        "windows.csv": to_csv_bytes(make_random_rows(300, 2), "\r\n"),
        "small.csv": to_csv_bytes(make_random_rows(3, 3)),
        "header.csv": to_csv_bytes([]),
        "empty.csv": b"",
        "packed.csv.gz": gzip.compress(to_csv_bytes(make_random_rows(900, 4))),
        "un clear.csv": to_csv_bytes(make_random_rows(300, 5)) + b'9,"never closed\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    row_counts = collect_row_counts(
        read_csv(spark, str(tmp_path), SCHEMA, range_bytes=1500)
    )
    assert row_counts.total() == 1804 and row_counts == collect_row_counts(
        read_csv(spark, str(tmp_path), SCHEMA)
    )


def test_large_file_with_mismatched_header_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(to_csv_bytes(make_random_rows(200)))
    (tmp_path / "b.csv").write_bytes(
        to_csv_bytes(make_random_rows(100)).replace(b"id,title", b"title,id", 1)
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA, range_bytes=800).collect()


def test_ranges_are_stable_when_partitioning_changes(spark, both_ways):
    df, _ = both_ways(to_csv_bytes(make_random_rows(300)), 1500)
    expected = collect_row_counts(df)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        assert collect_row_counts(df.coalesce(1)) == expected
        assert collect_row_counts(df.join(df.select("id"), "id")) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_file_without_multiline_records_is_not_shuffled(both_ways, capsys):
    df, _ = both_ways(to_csv_bytes([("1", 'a, "b"', "c")] * 200), 800)
    df.explain()
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and "Exchange hashpartitioning" not in plan


def test_labels_from_split_files_match_reference_sql(
    spark, messy_tables, tmp_path, caplog
):
    for entity in ENTITIES:
        write_csv(
            Sources(spark, messy_tables).read(entity.log).coalesce(1),
            str(tmp_path / entity.log),
        )
    size = next((tmp_path / JOB.log).glob("*.csv")).stat().st_size
    sources = Sources(
        spark,
        tmp_path,
        multiline=[entity.log for entity in ENTITIES],
        csv_range_bytes=size // 6,
    )
    assert_matches_definition(rule_labels(spark, sources), "rule_labels", messy_tables)
    assert "cannot be split" not in caplog.text
