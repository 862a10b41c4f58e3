"""Recommend a single next action for each scored job."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from jobtriage.functions.keys import JOB_KEY
from jobtriage.functions.sql import to_select_exprs, array_of, case_when, literal, is_in
from jobtriage.vocabulary import ACTIONABLE_CATEGORIES, NO_ACTION


class Action(NamedTuple):
    """A recommended action: its type, target entity and reason."""

    type: str | None
    entity: str | None
    reason: str


ACTION_COLUMNS = tuple(f"next_action_{field}" for field in Action._fields)

# Maps each missing workflow step to an action, highest value first. The first matching rule applies.
ACTION_RULES = {
    f"predicted_category = {literal(NO_ACTION)}": Action(
        None, None, "No action needed"
    ),
    "has_overdue_invoice = 1": Action(
        "ChasePayment", "Invoice", "Overdue invoice needs payment follow-up"
    ),
    "work_done_no_invoice = 1": Action(
        "CreateInvoice", "Invoice", "Work completed but no invoice created"
    ),
    "draft_invoice_unsent = 1": Action(
        "SendInvoice", "Invoice", "Draft invoice exists but not sent"
    ),
    "approved_no_next_step = 1": Action(
        "BookAppointment", "Appointment", "Quote approved but no appointment booked"
    ),
    "draft_quote_unsent = 1": Action(
        "SendQuote", "Quote", "Draft quote exists but not sent"
    ),
    "estimate_no_quote = 1": Action(
        "CreateQuote", "Quote", "Estimate sent but no quote created"
    ),
    "status_is_confirmed = 1 AND has_appointment = 0": Action(
        "BookAppointment", "Appointment", "Job confirmed but no appointment booked"
    ),
    "has_sent_quote = 1 AND has_approved_quote = 0": Action(
        "FollowUpQuote", "Quote", "Quote sent but no response yet"
    ),
    f"has_quote = 0 AND {is_in('predicted_category', ACTIONABLE_CATEGORIES)}": Action(
        "CreateQuote", "Quote", "No quote exists — create one to progress the job"
    ),
    "true": Action("ReviewJob", "Job", "General review recommended"),
}

# Feature columns referenced by `ACTION_RULES`.
ACTION_INPUTS = (
    "has_overdue_invoice",
    "work_done_no_invoice",
    "draft_invoice_unsent",
    "approved_no_next_step",
    "draft_quote_unsent",
    "estimate_no_quote",
    "status_is_confirmed",
    "has_appointment",
    "has_sent_quote",
    "has_approved_quote",
    "has_quote",
)


def join_missing_features(
    scored_df: DataFrame, features: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Left-join the requested features that the scored jobs lack. Skip the join if none are missing."""
    missing_cols = [
        name for name in dict.fromkeys(feature_names) if name not in scored_df.columns
    ]
    if not missing_cols:
        return scored_df
    return scored_df.join(
        features.select(*JOB_KEY, *missing_cols), list(JOB_KEY), "left"
    )


def recommend_actions(scored_df: DataFrame) -> DataFrame:
    """Add the action columns to jobs with `predicted_category` and the `ACTION_INPUTS`."""
    rule_index_expr = case_when(
        (condition, str(index)) for index, condition in enumerate(ACTION_RULES)
    )
    action_exprs = {
        name: f"{array_of(values)}[_play]"
        for name, values in zip(ACTION_COLUMNS, zip(*ACTION_RULES.values()))
    }
    return scored_df.selectExpr("*", f"{rule_index_expr} AS _play").selectExpr(
        *scored_df.columns, *to_select_exprs(action_exprs)
    )
