"""Compute money at risk directly from the quote and invoice logs, regardless of the job a document references."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from jobtriage.functions.dates import midnight_utc
from jobtriage.functions.keys import ENTITY_KEY, JOB_KEY
from jobtriage.functions.sql import columns, case_when, money
from jobtriage.operators.facts import extract_child_facts
from jobtriage.operators.revisions import REVISION, filter_loaded_between
from jobtriage.sources.schemas import INVOICE, QUOTE

# Aggregate expressions over the `entity_type` and `amount` columns.
EXPOSURE_TOTALS = {
    "unpaid_invoice_amount": money(
        "sum(amount) FILTER (WHERE entity_type = 'invoice')"
    ),
    "sent_quote_amount": money("sum(amount) FILTER (WHERE entity_type = 'quote')"),
    "money_at_risk": money("sum(amount)"),
}

# Recovery outcomes, as conditions on the document's later state. The first match wins.
RECOVERY_OUTCOMES = {
    "paid_amount": "is_settled",
    "approved_amount": "is_approved",
    "open_amount": "is_sent",
    "other_amount": "true",
}

_AMOUNT = "if(is_at_risk, coalesce(total, 0), 0) AS amount"


def add_amount_at_risk(quote_log: DataFrame, invoice_log: DataFrame) -> DataFrame:
    """Return each revision with its `amount` at risk, or 0 if it is not at risk."""
    return extract_child_facts({QUOTE: quote_log, INVOICE: invoice_log}).selectExpr(
        *ENTITY_KEY, REVISION, "loaded_ts", _AMOUNT
    )


def trace_recovery(
    quote_log: DataFrame, invoice_log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Break down each job's money at risk as of `start_date` by `RECOVERY_OUTCOMES` as of `end_date`.

    Both cutoffs are at the start of the day. A document keeps its total and job from `start_date`, even if
    either changed later. A single aggregation finds both states, so the logs are scanned once with no self-join.
    An outcome with no documents is null, and a job with no money at risk may have no row.
    """
    if end_date < start_date:
        raise ValueError(
            f"money cannot be traced backwards, from {start_date} to {end_date}"
        )
    outcome_expr = case_when(
        (condition, str(code))
        for code, condition in enumerate(RECOVERY_OUTCOMES.values())
    )
    as_of_start_filter = f"FILTER (WHERE loaded_ts < {midnight_utc(start_date)})"
    state_aggs = {
        "job_id": f"max_by(job_id, {REVISION}) {as_of_start_filter}",
        "amount": f"max_by(amount, {REVISION}) {as_of_start_filter}",
        "outcome": f"max_by({outcome_expr}, {REVISION})",
    }
    outcome_aggs = {
        name: f"sum(amount) FILTER (WHERE outcome = {code})"
        for code, name in enumerate(RECOVERY_OUTCOMES)
    }
    return (
        filter_loaded_between(
            extract_child_facts({QUOTE: quote_log, INVOICE: invoice_log}),
            None,
            end_date,
        )
        .selectExpr("*", _AMOUNT)
        .groupBy(*ENTITY_KEY)
        .agg(*columns(state_aggs))
        .filter("amount != 0 AND job_id IS NOT NULL")
        .groupBy(*JOB_KEY)
        .agg(*columns(outcome_aggs))
    )
