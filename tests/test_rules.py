"""Boundary tests for each triage rule and action, with hand-computed expected results.

By default, each test job has status New, is 20 days old and was last active one day ago.
"""

from datetime import timedelta
from decimal import Decimal

import pytest

from jobtriage import DEFAULT_AS_OF, Policy
from jobtriage.operators.actions import ACTION_INPUTS, recommend_actions
from jobtriage.operators.features import select_features
from jobtriage.operators.rules import RULE_OUTPUT_COLUMNS, apply_rules
from jobtriage.plans.inputs import load_state
from jobtriage.plans.labelling import job_money_at_risk, rule_labels
from tests.books import Book, ago
from tests.checks import collect_by_job_id


def job(**overrides):
    return lambda book, job_id: book.job(job_id, **overrides)


def child_step(kind: str, *args, **overrides):
    return lambda book, job_id: getattr(book, kind)(job_id, *args, **overrides)


def sent_quote_step(days_ago: float, **overrides):
    return child_step("quote", issued_timestamp=ago(days_ago), **overrides)


def overdue_and_idle_steps(idle_days: int):
    return [
        job(idle=idle_days),
        child_step("invoice", "Overdue", is_overdue=True, idle=idle_days),
    ]


INSUFFICIENT_DATA_RESULT = (19, "Insufficient data", None)

CASES = {
    "plain job": ([job()], INSUFFICIENT_DATA_RESULT),
    "demo inside a word": (
        [job(job_description="Demolition")],
        (1, "Demo or test job", None),
    ),
    "demo across both texts": (
        [job(job_title="side", job_description="mower")],
        (1, "Demo or test job", None),
    ),
    "demo child": (
        [job(), child_step("estimate", job_is_demo=True)],
        (1, "Demo or test job", None),
    ),
    "padded cancelled": (
        [job(status=" Canceled\t"), sent_quote_step(5)],
        (2, "Job cancelled", None),
    ),
    "paid by status": (
        [job(), child_step("invoice", "Paid"), child_step("invoice", "Draft")],
        (3, "Fully paid", None),
    ),
    "paid beside a sent invoice": (
        [job(), child_step("invoice", "Paid"), child_step("invoice")],
        INSUFFICIENT_DATA_RESULT,
    ),
    "overdue after a visit": (
        [
            job(),
            child_step("invoice", is_overdue=True),
            child_step("appointment", "VisitCompleted"),
        ],
        (4, "Overdue invoice, work completed", "ChasePayment"),
    ),
    "done, no invoice": (
        [job(status="Invoiced")],
        (5, "Work done, no invoice", "CreateInvoice"),
    ),
    "emergency at 13 days": (
        [job(job_title="Burst pipe", age=13.99)],
        (6, "Emergency language, recent job", "CreateQuote"),
    ),
    "emergency across both texts": (
        [job(job_description="no hot", job_title="water", age=0)],
        (6, "Emergency language, recent job", "CreateQuote"),
    ),
    "emergency at 14 days": (
        [job(job_title="Burst pipe", age=14)],
        INSUFFICIENT_DATA_RESULT,
    ),
    "emergency of unknown age": (
        [job(job_title="Burst pipe", age=None)],
        INSUFFICIENT_DATA_RESULT,
    ),
    "quote of 2 days": ([job(), sent_quote_step(2.99)], INSUFFICIENT_DATA_RESULT),
    "quote of 3 days": (
        [job(), sent_quote_step(3)],
        (7, "Quote sent 3d ago, warm lead", "FollowUpQuote"),
    ),
    "quote of 14 days": (
        [job(), sent_quote_step(14.99)],
        (7, "Quote sent 14d ago, warm lead", "FollowUpQuote"),
    ),
    "youngest warm quote": (
        [job(), sent_quote_step(9), sent_quote_step(5), sent_quote_step(1)],
        (7, "Quote sent 5d ago, warm lead", "FollowUpQuote"),
    ),
    "undated quote": (
        [job(), child_step("quote", idle=6)],
        (7, "Quote sent 6d ago, warm lead", "FollowUpQuote"),
    ),
    "approved quote": (
        [job(), sent_quote_step(5, is_approved=True)],
        (8, "Approved quote, no appointment/invoice", "BookAppointment"),
    ),
    "approved by status only": (
        [job(), child_step("quote", "Approved")],
        INSUFFICIENT_DATA_RESULT,
    ),
    "overdue, idle 13 days": (overdue_and_idle_steps(13), INSUFFICIENT_DATA_RESULT),
    "overdue, idle 14 days": (
        overdue_and_idle_steps(14),
        (9, "Overdue invoice, work status unclear", "ChasePayment"),
    ),
    "overdue, idle 60 days": (
        overdue_and_idle_steps(60),
        (9, "Overdue invoice, work status unclear", "ChasePayment"),
    ),
    "overdue, idle 61 days": (
        overdue_and_idle_steps(61),
        (16, "Inactive 61d", "ChasePayment"),
    ),
    "draft quote before confirmation": (
        [job(status="Confirmed"), child_step("quote", "Draft")],
        (10, "Draft quote never sent", "SendQuote"),
    ),
    "quote of 15 days": (
        [job(), sent_quote_step(15)],
        (11, "Quote sent 15d ago, no response", "FollowUpQuote"),
    ),
    "quote of 60 days": (
        [job(), sent_quote_step(60)],
        (11, "Quote sent 60d ago, no response", "FollowUpQuote"),
    ),
    "quote of 61 days": ([job(), sent_quote_step(61)], INSUFFICIENT_DATA_RESULT),
    "confirmed": (
        [job(status="Confirmed")],
        (12, "Confirmed, no appointment", "BookAppointment"),
    ),
    "draft invoice": (
        [job(), child_step("invoice", "Created")],
        (13, "Draft invoice not sent", "SendInvoice"),
    ),
    "deleted quote": (
        [job(idle=20), sent_quote_step(20, idle=20, is_deleted=True)],
        (14, "Active job quiet 20d", "FollowUpQuote"),
    ),
    "old estimate": (
        [job(idle=100), child_step("estimate", idle=100)],
        (15, "Estimate exists, no quote created", "CreateQuote"),
    ),
    "idle 60 days": ([job(idle=60)], (16, "Inactive 60d", "ReviewJob")),
    "no time at all": (
        [job(age=None, last_job_event_ts=None)],
        (16, "Inactive 999d", "ReviewJob"),
    ),
    "lead of 29 days": ([job(age=29)], INSUFFICIENT_DATA_RESULT),
    "lead of 30 days": ([job(age=30)], (17, "Ghost lead, 30d old", "ReviewJob")),
    "paid job": ([job(status="Paid", idle=90)], (18, "Job complete", None)),
    "padded done": ([job(status="Done ")], (18, "Job complete", None)),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Build one job per case and return its rule result and recommended action, keyed by job ID."""
    book = Book()
    for job_id, (steps, _) in enumerate(CASES.values()):
        for step in steps:
            step(book, job_id)
    labelled_df = apply_rules(
        load_state(spark, book.write(tmp_path_factory.mktemp("cases")))
    )
    features_df = select_features(
        labelled_df, ["rule_number", *RULE_OUTPUT_COLUMNS, *ACTION_INPUTS]
    )
    return collect_by_job_id(
        recommend_actions(
            features_df.selectExpr("*", "v1_category AS predicted_category")
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_rule_reason_and_action(outcomes, case):
    row = outcomes[list(CASES).index(case)]
    assert (row.rule_number, row.v1_reasoning, row.next_action_type) == CASES[case][1]


def test_child_records_are_deduplicated_and_joined_on_job_key(spark, tmp_path):
    book = Book().job(1).job(2).job(1, account_id="B")
    for _ in range(2):
        book.quote(1, total=Decimal(10))
    for _ in range(3):
        book.invoice(1, total=Decimal(100))
    book.invoice(1, invoice_id=9, total=Decimal(7))
    book.invoice(2, invoice_id=9, total=Decimal(7), entity_revision=2)
    book.invoice(2, invoice_id=9, total=Decimal(7), entity_revision=2)
    book.invoice(1, invoice_id=9, entity_revision=3, is_last_entity_revision=False)
    rows = job_money_at_risk(spark, book.write(tmp_path)).collect()
    actual = {(row.account_id, row.job_id): row.money_at_risk for row in rows}
    assert actual == {("A", 1): 320, ("A", 2): 7, ("B", 1): 0}


@pytest.mark.parametrize(
    "setting",
    [
        {"demo_words": "demo"},
        {"demo_words": ("",)},
        {"quiet_days": (60, 14)},
        {"cold_days": "60"},
    ],
)
def test_rejects_invalid_policy(setting):
    with pytest.raises(ValueError, match="must be like"):
        Policy(**setting)


def test_rules_use_custom_policy_and_as_of_date(spark, tmp_path):
    book = (
        Book()
        .job(1, job_title="Demolition", idle=8)
        .job(2, job_title="GAS smell", age=2)
    )
    policy = Policy(demo_words=(), emergency_words=("gas",), cold_days=10)
    as_of = DEFAULT_AS_OF + timedelta(days=2)
    labels = collect_by_job_id(rule_labels(spark, book.write(tmp_path), as_of, policy))
    assert labels[1].v1_reasoning == "Inactive 10d"
    assert labels[2].v1_reasoning == "Emergency language, recent job"
