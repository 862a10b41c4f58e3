"""Tests for reports on small datasets with hand-computed expected rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from jobtriage.operators import metrics
from jobtriage.registry import JOBS
from jobtriage.sources.schemas import EVENTS, MODEL_WEIGHTS, STORED_LABELS
from tests.books import Book, ago
from tests.checks import assert_same_rows

UNFLAGGED = {"is_last_entity_revision": False}


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, book: JOBS[name](spark, book.write(tmp_path)).collect()


def test_status_history(report):
    book = Book().job(2, status=None, last_job_event_ts=None)
    for revision, status, idle_days in [
        (1, "New", 10),
        (2, " NEW\t", 9),
        (4, "Quoted", 7.5),
        (5, "New", 8),
    ] * 2:
        book.job(
            1, entity_revision=revision, status=status, idle=idle_days, **UNFLAGGED
        )
    expected = [
        ("A", 1, 1, 2, "new", ago(10), ago(7.5), False, 2),
        ("A", 1, 4, 4, "quoted", ago(7.5), ago(8), False, -1),
        ("A", 1, 5, 5, "new", ago(8), None, True, 8),
        ("A", 2, 1, 1, "", None, None, True, None),
    ]
    assert_same_rows(report("job_status_history", book), expected)


def test_daily_money_at_risk(report):
    book = (
        Book()
        .quote(1, total=Decimal(100), loaded_ts=ago(400))
        .quote(
            1,
            quote_id=1,
            entity_revision=3,
            total=Decimal(100),
            is_approved=True,
            loaded_ts=ago(2),
        )
        .quote(1, quote_id=1, entity_revision=2, total=Decimal(999), loaded_ts=ago(1))
        .invoice(
            None, "OVERDUE", total=Decimal("0.50"), loaded_ts=ago(2, microseconds=1)
        )
        .invoice(1, total=None, loaded_ts=ago(3))
    )
    daily_rows = sorted(report("daily_money_at_risk", book))
    assert len(daily_rows) == 365
    assert [daily_rows[0], *daily_rows[-4:]] == [
        (date(2025, 3, 24), 0, 100, 100),
        (date(2026, 3, 20), 0, 100, 100),
        (date(2026, 3, 21), 0.5, 100, 100.5),
        (date(2026, 3, 22), 0.5, 0, 0.5),
        (date(2026, 3, 23), 0.5, 0, 0.5),
    ]


def test_weekly_label_backfill(report):
    book = (
        Book()
        .job(1, age=25, idle=25, loaded_ts=ago(25))
        .quote(
            1, total=Decimal(80), issued_timestamp=ago(17), idle=17, loaded_ts=ago(17)
        )
        .job(2, age=None, status="Cancelled", loaded_ts=ago(7))
    )
    assert sorted(report("weekly_label_backfill", book)) == [
        (date(2026, 3, 9), "NoAction", "Urgent", 1, 80),
        (date(2026, 3, 16), "Urgent", "Urgent", 1, 80),
        (date(2026, 3, 23), "Absent", "NoAction", 1, 0),
        (date(2026, 3, 23), "Urgent", "Require Follow Up", 1, 80),
    ]


def test_revision_log_audit(report):
    book = (
        Book()
        .job(1)
        .job(1)
        .job(2, is_last_entity_revision=None)
        .job(3)
        .job(3, entity_revision=2)
    )
    book.quote(1).quote(1, quote_id=1, entity_revision=2).quote(
        1, quote_id=1, entity_revision=5, **UNFLAGGED
    )
    assert sorted(report("revision_log_audit", book)) == [
        ("job", "A", 2, "no_flag", 1, None, 0),
        ("job", "A", 3, "several_flags", 2, 2, 2),
        ("quote", "A", 1, "stale_flag", 5, 2, 2),
    ]


def test_orphan_children(report):
    book = (
        Book()
        .job(1)
        .job(2, **UNFLAGGED)
        .quote(1)
        .quote(None, total=Decimal(3), is_deleted=True)
    )
    book.invoice(1, account_id="B").appointment(2).estimate(
        9, cost=Decimal(4)
    ).estimate(9, **UNFLAGGED)
    assert sorted(report("orphan_children", book)) == [
        ("appointment", "A", 1, 2, "unknown_job", None),
        ("estimate", "A", 1, 9, "unknown_job", 4),
        ("invoice", "B", 1, 1, "unknown_job", None),
        ("quote", "A", 2, None, "no_job_id", 3),
    ]


def test_column_profile(report):
    book = (
        Book()
        .quote(1, total=Decimal(500), **UNFLAGGED)
        .quote(10, "", total=Decimal(9), is_approved=True)
    )
    book.quote(
        9,
        "a",
        total=Decimal(10),
        is_approved=False,
        issued_timestamp=ago(0, microseconds=1),
    )
    book.quote(None, "Z").quote(9, None)
    profile = {row[:2]: row[3:] for row in report("column_profile", book)}
    assert profile["quote_revisions", "job_id"] == (4, 1, 0.25, 2, "9", "10")
    assert profile["quote_revisions", "total"] == (4, 2, 0.5, 2, "9.00", "10.00")
    assert profile["quote_revisions", "quote_status"] == (4, 1, 0.25, 3, "", "a")
    assert profile["quote_revisions", "is_approved"] == (4, 2, 0.5, 2, "false", "true")
    assert profile["quote_revisions", "issued_timestamp"] == (
        4,
        3,
        0.75,
        1,
        *["2026-03-22 23:59:59"] * 2,
    )
    assert profile[EVENTS, "action_date"] == (0, 0, None, 0, None, None)


def test_funnels(report):
    book = Book().job(
        1, lead_source="Direct", job_created_timestamp=datetime(2026, 2, 28, 23, 59, 59)
    )
    book.job(2, age=30, lead_source="direct").job(3, age=None).job(
        4, age=22, lead_source="direct"
    )
    book.quote(1, "Rejected", is_deleted=True).quote(1, total=Decimal(6)).quote(
        2, " Sent", is_approved=True
    )
    book.invoice(1, "Void", paid_timestamp=ago(1)).invoice(2, "Draft").invoice(
        3, "PAID"
    ).appointment(9)
    assert sorted(report("conversion_funnel", book)) == [
        (1, "All jobs", 4, 1.0),
        (2, "Quote created", 2, 0.5),
        (3, "Quote sent", 1, 0.25),
        (4, "Quote approved", 1, 0.25),
        (5, "Appointment", 0, 0.0),
        (6, "Invoice", 3, 0.75),
        (7, "Invoice paid", 2, 0.5),
    ]
    assert sorted(report("funnel_by_lead_source", book)) == [
        ("direct", "2026-02", 2, 2, 1, 1, 0, 2, 1, 0.5, 6),
        ("direct", "2026-03", 1, 0, 0, 0, 0, 0, 0, 0.0, 0),
        ("unknown", "unknown", 1, 0, 0, 0, 0, 1, 1, 1.0, 0),
    ]


def test_account_engagement_and_event_gaps(report):
    book = Book()
    for account_id, days_ago, day, category in [
        ("A", 1, 24, "Note Added"),
        ("A", 3, 20, ""),
        ("A", 1, 24, "Note Added"),
        ("A", None, None, None),
        ("B", 5, None, None),
        (None, 2, 21, "Note Added"),
    ]:
        time_fields = {
            "action_timestamp": days_ago and ago(days_ago),
            "action_date": day and date(2026, 3, day),
        }
        book.add(EVENTS, account_id=account_id, action_category=category, **time_fields)
    assert sorted(report("account_engagement", book)) == [
        ("A", 4, 2, date(2026, 3, 20), date(2026, 3, 24), -1, 0.8),
        ("B", 1, 0, None, None, None, None),
    ]
    assert sorted(report("event_gaps", book)) == [
        ("A", 3, 86_400.0, 172_800.0),
        ("B", 1, None, None),
    ]


def test_correlations(report):
    # The labelled jobs have targets (0, 1, 2), ages (30, 20, 10) after imputation and quote counts (0, 2, 1).
    book = Book().job(1, age=30).job(2, age=None).job(3, age=10).job(4, age=20)
    book.quote(2).quote(2).quote(3).quote(4).quote(4).quote(4).quote(4).quote(4)
    for job_id, category in enumerate(
        ["NoAction", "Cold", "Require Follow Up", "urgent"], start=1
    ):
        book.add(STORED_LABELS, account_id="A", job_id=job_id, v1_category=category)

    ranking = {row.feature: row[1:] for row in report("target_correlation", book)}
    assert sorted(rank for _, rank, _ in ranking.values()) == list(range(1, 64))
    assert ranking["days_since_created"] == (pytest.approx(-1), 1, True)
    assert ranking["quote_count"][0] == pytest.approx(0.5)
    assert ranking["has_quote"][0] == pytest.approx(0.75**0.5)
    assert ranking["work_done_no_invoice"] == (None, 63, False)

    matrix = {row[:2]: row.correlation for row in report("correlation_matrix", book)}
    assert len(matrix) == 256 and matrix["target", "quote_count"] == pytest.approx(0.5)
    expected_with_unlabelled = pytest.approx(-10 / (200 * 14) ** 0.5)
    assert matrix["days_since_created", "quote_count"] == expected_with_unlabelled
    assert matrix["quote_count", "days_since_created"] == expected_with_unlabelled
    assert matrix["appointment_count", "appointment_count"] is None


def test_classification_report(spark):
    predictions = [
        (0, "NoAction"),
        (0, "NoAction"),
        (0, "Urgent"),
        (1, "NoAction"),
        (3, "Urgent"),
    ]
    scored_df = spark.createDataFrame(
        predictions, "target int, predicted_category string"
    )
    expected = [
        ("NoAction", 2 / 3, 2 / 3, 2 / 3, 3, 0.6),
        ("Cold", 0.0, 0.0, 0.0, 1, 0.6),
        ("Require Follow Up", 0.0, 0.0, 0.0, 0, 0.6),
        ("Urgent", 0.5, 1.0, 2 / 3, 1, 0.6),
        ("macro avg", 7 / 24, 5 / 12, 1 / 3, 5, 0.6),
        ("weighted avg", 0.5, 0.6, 8 / 15, 5, 0.6),
    ]
    assert_same_rows(
        metrics.with_averages(metrics.compute_class_metrics(scored_df)).collect(),
        expected,
    )


def make_recovery_book() -> Book:
    """Build backtest data whose model scores jobs with money at risk as Urgent and the rest as NoAction."""
    before_cutoff = {"loaded_ts": ago(30, microseconds=1)}
    at_cutoff = {"loaded_ts": ago(30), "entity_revision": 2}
    book = (
        Book()
        .add(
            MODEL_WEIGHTS,
            feature="log_money_at_risk",
            no_action=0,
            cold=0,
            follow_up=0,
            urgent=1,
        )
        .job(1, **before_cutoff, **UNFLAGGED)
        .job(2, **before_cutoff)
        .job(3, loaded_ts=ago(30))
    )
    for entity_id, total in enumerate([1, 2, 4, None]):
        book.invoice(1, invoice_id=entity_id, total=total, **before_cutoff)
    for entity_id, total in enumerate([100, -200, 400]):
        book.quote(1, quote_id=entity_id, total=total, **before_cutoff)
    return (
        book.invoice(2, "PAID", invoice_id=0, total=999, **at_cutoff)
        .invoice(1, "Void", invoice_id=1, paid_timestamp=ago(9), **at_cutoff)
        .invoice(1, "paid ", invoice_id=2, **at_cutoff)
        .invoice(1, "Paid", invoice_id=3, total=999, **at_cutoff)
        .quote(None, "Rejected", quote_id=0, is_approved=True, **at_cutoff)
        .quote(1, None, quote_id=1, **at_cutoff)
        .quote(1, quote_id=2, is_approved=True, entity_revision=2, loaded_ts=ago(0))
    )


def test_backtest_attributes_snapshot_totals_to_later_outcomes(report):
    expected = [
        ("A", 1, "Urgent", "FollowUpQuote", 307, 3, 100, 400, -196),
        ("A", 2, "NoAction", None, 0, 0, 0, 0, 0),
    ]
    assert sorted(report("backtest_money_recovery", make_recovery_book())) == expected


def test_backtest_applies_and_validates_custom_dates(spark, tmp_path):
    backtest = JOBS["backtest_money_recovery"]
    input_dir = make_recovery_book().write(tmp_path)
    rows = sorted(
        backtest(
            spark, input_dir, date(2026, 3, 24), recommended_on=date(2026, 3, 1)
        ).collect()
    )
    assert len(rows) == 3 and rows[0] == (
        "A",
        1,
        "Urgent",
        "FollowUpQuote",
        400,
        0,
        400,
        0,
        0,
    )
    with pytest.raises(ValueError, match="backwards"):
        backtest(spark, input_dir, date(2026, 3, 1), recommended_on=date(2026, 3, 2))
