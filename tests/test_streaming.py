"""Tests for streaming jobs under mid-batch failures and out-of-order input."""

from datetime import timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from jobtriage import DEFAULT_AS_OF, SourceError
from jobtriage.operators import joins
from jobtriage.plans import fact_store
from jobtriage.sources import upserts
from jobtriage.sources.upserts import UpsertTable
from jobtriage.streaming import events, invoice_lines, revisions
from jobtriage.streaming.job import StreamJob
from tests.books import Book, ago, make_random_book
from tests.checks import assert_matches_definition, collect_by_job_id, inject_failure

# A micro-batch always reads at least one whole file, regardless of the byte limit.
ONE_FILE_PER_BATCH = {"batch_bytes": 1}


@pytest.mark.parametrize(
    ("job", "commits_before_stop"),
    [
        (revisions.stream_job_state_upsert, 2),
        (revisions.stream_emergency_alerts, 2),
        (revisions.stream_job_labels, 4),
        (revisions.stream_job_labels, 6),
        (revisions.stream_money_at_risk, 3),
        (revisions.stream_money_at_risk, 4),
        (events.stream_account_engagement, 2),
        (events.stream_daily_action_counts, 1),
        (events.stream_daily_action_counts, 2),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, messy_tables, landed_tables, tmp_path, job, commits_before_stop
):
    """Inject a failure after a table commits a batch but before the stream checkpoints it."""
    failure = inject_failure(UpsertTable, "upsert", commits_before_stop, after=True)
    with failure, pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, landed_tables, tmp_path, **ONE_FILE_PER_BATCH)
    assert_matches_definition(
        job(spark, landed_tables, tmp_path, **ONE_FILE_PER_BATCH),
        job.__name__,
        messy_tables,
    )


@pytest.mark.parametrize(
    "job",
    [
        revisions.stream_job_state_upsert,
        revisions.stream_emergency_alerts,
        revisions.stream_job_labels,
        revisions.stream_money_at_risk,
        events.stream_account_engagement,
        events.stream_daily_action_counts,
        invoice_lines.stream_invoice_csv_ingest,
    ],
)
def test_each_restart_processes_new_files(spark, messy_tables, tmp_path, job):
    book = make_random_book(seed=7)
    for part in range(4):
        result_df = job(
            spark,
            book.land(tmp_path / "landing", slice(part, None, 4)),
            tmp_path / "out",
        )
    assert_matches_definition(result_df, job.__name__, messy_tables)


def test_handles_empty_source_files(spark, empty_tables, tmp_path):
    counts_df = events.stream_daily_action_counts(spark, Book().land(tmp_path))
    assert_matches_definition(counts_df, "stream_daily_action_counts", empty_tables)


def test_rejects_non_streamable_source(spark, messy_tables):
    with pytest.raises(SourceError, match="must be a folder of Parquet files"):
        events.stream_account_engagement(spark, messy_tables)


def test_invoice_lines_are_written_exactly_once_across_restart(
    spark, messy_tables, landed_tables, tmp_path
):
    failure = inject_failure(UpsertTable, "upsert", 2, after=True)
    with failure, pytest.raises(StreamingQueryException, match="Stopped"):
        invoice_lines.InvoiceIngest(spark, tmp_path).catch_up(
            landed_tables, **ONE_FILE_PER_BATCH
        )
    job = invoice_lines.InvoiceIngest(spark, tmp_path)
    report_df = job.catch_up(landed_tables, **ONE_FILE_PER_BATCH)
    assert_matches_definition(report_df, "stream_invoice_csv_ingest", messy_tables)
    assert job.report.versions() == [0, 1, 2]
    output_paths = {
        "ingest_invoice_csv": job.invoices_path,
        "invoice_csv_quarantine": job.quarantine_path,
    }
    for name, path in output_paths.items():
        assert_matches_definition(
            spark.read.parquet(path).drop("batch_id"), name, messy_tables
        )


@pytest.mark.parametrize(
    ("job_class", "name"),
    [
        (revisions.JobLabels, "stream_job_labels"),
        (revisions.MoneyAtRisk, "stream_money_at_risk"),
    ],
)
def test_compaction_retains_rows_superseded_by_current_batch(
    spark, messy_tables, landed_tables, monkeypatch, job_class, name
):
    monkeypatch.setattr(upserts, "MERGE_PARTS", 2)
    assert_matches_definition(
        job_class(spark).catch_up(landed_tables, **ONE_FILE_PER_BATCH),
        name,
        messy_tables,
    )


def test_labels_are_unchanged_when_batch_exceeds_broadcast_limit(
    spark, messy_tables, landed_tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    labels_df = revisions.JobLabels(spark).catch_up(landed_tables, **ONE_FILE_PER_BATCH)
    assert_matches_definition(labels_df, "stream_job_labels", messy_tables)


def test_batch_over_job_lookup_limit_skips_reading_links(
    spark, messy_tables, landed_tables, monkeypatch
):
    monkeypatch.setattr(fact_store, "MAX_LOOKED_UP_JOBS", 0)
    job = revisions.JobLabels(spark)
    monkeypatch.setattr(job.facts.links, "history", None)
    assert_matches_definition(
        job.catch_up(landed_tables, **ONE_FILE_PER_BATCH),
        "stream_job_labels",
        messy_tables,
    )


def test_batch_size_is_configurable_per_revision_log(
    spark, messy_tables, landed_tables
):
    job = revisions.MoneyAtRisk(spark)
    totals_df = job.catch_up(
        landed_tables, {"quote_revisions": 1 << 30, "invoice_revisions": 1}
    )
    assert_matches_definition(totals_df, "stream_money_at_risk", messy_tables)
    latest_versions_df = job.documents.history().groupBy("entity_type").max("_version")
    assert dict(latest_versions_df.collect()) == {"quote": 0, "invoice": 2}


def test_large_batch_skips_join_with_stored_documents(spark, arrive, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    job = revisions.MoneyAtRisk(spark)
    initial_book = Book().quote(1, total=Decimal(100)).invoice(1, total=Decimal(5))
    arrive(job, initial_book.quote(1, total=Decimal(7), account_id="B"))
    with patch.object(
        job.documents, "history", wraps=job.documents.history
    ) as history_spy:
        totals_df = arrive(job, Book().quote(1, total=Decimal(40), entity_revision=2))
    history_spy.assert_called_once_with(keys=None)
    assert {row.account_id: row.money_at_risk for row in totals_df.collect()} == {
        "A": 45,
        "B": 7,
    }
    assert job.totals.history().filter("_version = 1").count() == 1


@pytest.fixture
def arrive(tmp_path):
    """Provide a helper that writes rows as new source files, runs a job on them and returns its result."""

    def land_and_process(job: StreamJob, book: Book):
        return job.catch_up(book.land(tmp_path))

    return land_and_process


def test_child_can_arrive_before_parent_job_and_be_reassigned(spark, arrive):
    def ingest_and_get_reasons(book: Book) -> dict:
        return {
            job_id: row.v1_reasoning
            for job_id, row in collect_by_job_id(arrive(job, book)).items()
        }

    job = revisions.JobLabels(spark)
    unsent_draft = "Draft quote never sent"
    no_data = "Insufficient data"
    assert ingest_and_get_reasons(Book().quote(1, "Draft").job(2)) == {2: no_data}
    assert ingest_and_get_reasons(Book().job(1)) == {1: unsent_draft, 2: no_data}
    assert ingest_and_get_reasons(Book().quote(2, "Draft", entity_revision=2)) == {
        1: no_data,
        2: unsent_draft,
    }
    assert job.labels.history().filter("_version = 1").count() == 1


def test_restart_with_later_as_of_date_relabels_unchanged_jobs(spark, arrive, tmp_path):
    arrive(revisions.JobLabels(spark, tmp_path / "out"), Book().job(1, idle=59))
    next_day_job = revisions.JobLabels(
        spark, tmp_path / "out", DEFAULT_AS_OF + timedelta(days=1)
    )
    assert (
        collect_by_job_id(next_day_job.catch_up(tmp_path))[1].v1_reasoning
        == "Inactive 60d"
    )
    labels = collect_by_job_id(arrive(next_day_job, Book().job(2)))
    assert labels.keys() == {1, 2} and labels[1].v1_reasoning == "Inactive 60d"


def test_money_at_risk_applies_newer_revision_and_ignores_stale_revision(spark, arrive):
    def ingest_and_get_total(book: Book) -> Decimal:
        return arrive(job, book).first().money_at_risk

    job = revisions.MoneyAtRisk(spark)
    assert (
        ingest_and_get_total(
            Book().quote(1, total=Decimal(100)).invoice(1, total=Decimal(5))
        )
        == 105
    )
    assert (
        ingest_and_get_total(
            Book().quote(1, total=Decimal(100), is_approved=True, entity_revision=3)
        )
        == 5
    )
    assert (
        ingest_and_get_total(Book().quote(1, total=Decimal(900), entity_revision=2))
        == 5
    )


def test_alert_is_corrected_but_never_duplicated_or_retracted(spark, arrive):
    def ingest_and_get_alerts(book: Book) -> list:
        return [
            (row.entity_revision, row.job_title) for row in arrive(job, book).collect()
        ]

    job = revisions.EmergencyAlerts(spark)
    leak_fields = {"job_title": "leak", "job_created_timestamp": ago(2)}
    assert ingest_and_get_alerts(Book().job(1, entity_revision=2, **leak_fields)) == [
        (2, "leak")
    ]
    later_revisions = (
        Book()
        .job(1, entity_revision=3, **leak_fields)
        .job(1, entity_revision=4, status="Done")
    )
    assert ingest_and_get_alerts(later_revisions) == [(2, "leak")]
    assert job.alerts.history().count() == 1
    assert ingest_and_get_alerts(
        Book().job(1, **leak_fields | {"job_title": "flood"})
    ) == [(1, "flood")]
