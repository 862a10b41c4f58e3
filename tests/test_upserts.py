"""Tests for incremental loads into stored tables, including failure recovery."""

import shutil
from datetime import date, timedelta

import pytest

from jobtriage import DEFAULT_AS_OF, Policy
from jobtriage.operators import joins
from jobtriage.operators.facts import JobFactTables
from jobtriage.operators.tables import constant_table
from jobtriage.plans import history
from jobtriage.plans.fact_store import FactStore
from jobtriage.plans.inputs import load_logs
from jobtriage.sources import files, upserts
from jobtriage.sources.upserts import UpsertTable
from jobtriage.streaming.job import upsert_running_totals
from tests.books import Book, ago
from tests.checks import Stopped, assert_matches_definition, inject_failure


@pytest.fixture
def rows(spark):
    return lambda **values: constant_table(
        spark, list(values.items()), {"key": "string", "n": "int"}
    )


def read_as_dict(table: UpsertTable, **options) -> dict:
    return dict(table.read(**options).collect())


def test_later_versions_replace_whole_rows(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    assert not table.exists()
    table.upsert(rows(a=1, b=2), 0)
    table.upsert(rows(b=None, c=3), 5)
    assert read_as_dict(UpsertTable(spark, str(tmp_path), ["key"])) == {
        "a": 1,
        "b": None,
        "c": 3,
    }
    assert read_as_dict(table, before=5) == {"a": 1, "b": 2}
    assert read_as_dict(table, keys=rows(c=0, d=0)) == {"c": 3}
    assert dict(table.upsert(rows(a=9), 0).collect()) == {"a": 1, "b": 2}
    with pytest.raises(ValueError, match="versions after 4"):
        table.upsert(rows(a=9), 4)


def test_running_totals_are_correct_after_compaction_and_version_replay(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(upserts, "MERGE_PARTS", 2)
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for version in (0, 1, 2, 3, 3, 4, 5, 5):
        upsert_running_totals(
            table, rows(total=1, **{f"v{version}": version}), version, add=["n"]
        )
    assert read_as_dict(table) == {
        "total": 6,
        **{f"v{version}": version for version in range(6)},
    }
    assert {row["_version"] for row in table.history().collect()} == {3, 4, 5}

    # Simulate a retention job: keep the first version, the compacted part for 0-3, and the last two versions.
    expired_folders = table.expired_folders(keep=1)
    retained_parts = [
        part for part in tmp_path.iterdir() if str(part) not in expired_folders
    ]
    for part in retained_parts:
        shutil.copytree(part, tmp_path / "trimmed" / part.name)
    trimmed_table = UpsertTable(spark, str(tmp_path / "trimmed"), ["key"])
    assert len(retained_parts) == 4 and read_as_dict(trimmed_table) == read_as_dict(
        table
    )
    for version in (5, 6):
        upsert_running_totals(trimmed_table, rows(total=1), version, add=["n"])
    assert read_as_dict(trimmed_table) == read_as_dict(table) | {"total": 7}


def test_key_lookup_reads_only_matching_parquet_pages(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert(spark.range(300_000).selectExpr("'k' || id AS key", "int(id) AS n"), 0)
    matched_df = table.read(keys=rows(k123456=0))
    assert matched_df.collect() == [("k123456", 123456)]
    leaf_nodes = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    assert leaf_nodes.head().nodeName().startswith("Scan parquet")
    assert leaf_nodes.head().metrics().apply("numOutputRows").value() <= 4000


def test_rollup_includes_only_children_of_affected_jobs(spark, tmp_path, monkeypatch):
    def merge_facts(book: Book, version: int) -> JobFactTables:
        return store.merge(
            JobFactTables.of(load_logs(spark, book.write(tmp_path / str(version)))),
            version,
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    store = FactStore(spark, str(tmp_path / "facts"), Policy())
    merge_facts(Book().job(1).job(2).job(3).quote(1).quote(2).quote(3).invoice(1), 0)
    affected_facts = store.affected_by(
        merge_facts(Book().quote(2, entity_revision=2), 1)
    )
    assert sorted(row.job_id for row in affected_facts.jobs.collect()) == [1, 2]
    assert sorted(row.job_id for row in affected_facts.children.collect()) == [
        1,
        1,
        2,
        2,
    ]


def test_uncommitted_write_is_invisible_until_retried(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(a=1), 0)
    with inject_failure(files, "write_text"), pytest.raises(Stopped):
        table.upsert(rows(a=2, lost=0), 1)
    assert read_as_dict(table) == {"a": 1}
    table.upsert(rows(a=2), 1)
    assert read_as_dict(table) == {"a": 2}


def test_merge_resumes_after_failure_and_is_idempotent(spark, messy_tables, tmp_path):
    load_dates = [
        date(2026, 3, 9),
        date(2026, 3, 10),
        date(2026, 3, 21),
        date(2026, 3, 23),
    ]
    with inject_failure(files, "write_text", 3), pytest.raises(Stopped):
        history.merge_quote_revisions(spark, messy_tables, tmp_path, load_dates)
    for _ in range(2):
        merged_df = history.merge_quote_revisions(
            spark, messy_tables, tmp_path, load_dates
        )
        assert_matches_definition(merged_df, "merge_quote_revisions", messy_tables)


@pytest.mark.parametrize("order", [(10, 2, 10), (2, 10, 2)])
def test_loads_can_be_merged_in_any_order(spark, tmp_path, order):
    def write_load(days_ago: int, *revisions: tuple[int, int, str]) -> str:
        book = Book()
        for quote_id, revision, status in revisions:
            book.quote(
                1,
                status,
                quote_id=quote_id,
                entity_revision=revision,
                loaded_ts=ago(days_ago),
            )
        return book.write(tmp_path / str(days_ago))

    load_paths = {
        30: write_load(30, (1, 1, "Draft"), (2, 1, "Draft"), (3, 2, "Sent")),
        10: write_load(10, (1, 2, "Sent"), (2, 2, "Sent"), (4, 1, "Draft")),
        2: write_load(2, (2, 3, None), (3, 1, "Draft")),
    }
    for days_ago in (30, *order):
        merged_df = history.merge_quote_revisions(
            spark, load_paths[days_ago], tmp_path / "out"
        )
    assert sorted(
        merged_df.select(
            "quote_id", "entity_revision", "quote_status", "change_kind"
        ).collect()
    ) == [
        (1, 2, "Sent", "updated"),
        (2, 3, None, "updated"),
        (3, 2, "Sent", "unchanged"),
        (4, 1, "Draft", "inserted"),
    ]


def test_label_refresh_resumes_after_failure_and_is_idempotent(
    spark, messy_tables, tmp_path
):
    # The sixth upsert writes the second day's labels, after that day's facts have been committed.
    with inject_failure(UpsertTable, "upsert", 6), pytest.raises(Stopped):
        history.refresh_job_labels(spark, messy_tables, tmp_path)
    for _ in range(2):
        refreshed_df = history.refresh_job_labels(spark, messy_tables, tmp_path)
        assert_matches_definition(refreshed_df, "refresh_job_labels", messy_tables)
    with pytest.raises(ValueError, match="other words"):
        history.refresh_job_labels(
            spark, messy_tables, tmp_path, policy=Policy(demo_words=())
        )


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    as_of_dates = [DEFAULT_AS_OF - timedelta(days=7), DEFAULT_AS_OF]
    labels_path = str(tmp_path / "labels")
    book = Book().job(1, loaded_ts=ago(30))
    history.backfill_labels(
        load_logs(spark, book.write(tmp_path / "first")), as_of_dates, labels_path
    )
    book.job(2, loaded_ts=ago(30))
    history.backfill_labels(
        load_logs(spark, book.write(tmp_path / "second")), as_of_dates[1:], labels_path
    )
    stored_rows = (
        spark.read.parquet(labels_path).select("as_of_date", "job_id").collect()
    )
    assert sorted(stored_rows) == [
        (as_of_dates[0], 1),
        (as_of_dates[1], 1),
        (as_of_dates[1], 2),
    ]


def test_key_lookup_uses_single_join_regardless_of_part_count(
    spark, tmp_path, rows, capsys
):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for version in range(3):
        table.upsert(rows(a=version, b=version), version)
    matched_df = table.history(keys=rows(a=0, c=0).union(rows(a=1)))
    matched_df.explain()
    assert capsys.readouterr().out.count("Join") == 1
    assert sorted(matched_df.collect()) == [
        ("a", version, version) for version in range(3)
    ]
