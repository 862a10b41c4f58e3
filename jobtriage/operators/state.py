"""Job state: one wide row per job, from which labels, features and reports are derived.

Child entities are aggregated before being joined to jobs. This keeps the join one-to-one, avoids
double-counting amounts, and limits skew: a job with many children shuffles only one row per task.
Spark prunes any columns and aggregates that the caller does not select, down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from jobtriage import vocabulary
from jobtriage.functions.dates import days_since, staleness_bucket
from jobtriage.functions.keys import ENTITY_KEY, JOB_KEY, format_key
from jobtriage.functions.sql import (
    to_select_exprs,
    columns,
    case_when,
    literal,
    money,
    is_in,
)
from jobtriage.operators.facts import KNOWN_STATUS, JobFactTables
from jobtriage.operators.revisions import (
    AS_OF_DATE,
    get_latest_revisions,
    explode_as_of_dates,
)
from jobtriage.policy import Policy
from jobtriage.sources.schemas import CHILD_ENTITIES

# Each flag is true if any of the job's child entities meets the condition.
_CHILD_FLAG_CONDITIONS = {
    "has_demo_child": "marks_demo",
    "has_draft_quote": "is_draft AND is_quote",
    "has_sent_quote": "is_sent AND is_quote",
    "has_ever_sent_quote": "was_sent",
    "has_approved_quote": "is_approved",
    "has_draft_invoice": "is_draft AND is_invoice",
    "has_sent_invoice": "is_sent AND is_invoice",
    "has_overdue_invoice": "is_overdue",
    "has_paid_invoice": "has_payment",
    "has_settled_invoice": "is_settled",
    "has_completed_appointment": "is_completed",
}


def build_job_state(facts: JobFactTables, as_of: date) -> DataFrame:
    """Build each job's state at the start of the as-of date, ignoring orphaned child entities."""
    return _job_state(facts, literal(as_of), scope=())


def build_job_state_by_day(facts: JobFactTables, dates: Sequence[date]) -> DataFrame:
    """Build each job's point-in-time state for every `as_of_date` in a single scan of the logs."""
    daily_facts = JobFactTables(
        explode_as_of_dates(facts.jobs, dates),
        explode_as_of_dates(facts.children, dates),
        facts.policy,
    )
    return _job_state(daily_facts, AS_OF_DATE, scope=(AS_OF_DATE,))


def latest_events(facts: JobFactTables) -> DataFrame:
    """Return one row with `last_event_ts` for each job and for each child entity type it has."""
    agg_exprs = {}
    event_structs = [
        "struct('job' AS entity_type, last_job_event_ts AS last_event_ts, 1L AS n)"
    ]
    for entity in CHILD_ENTITIES:
        type_filter = f"FILTER (WHERE entity_type = '{entity.name}')"
        agg_exprs[entity.name] = (
            f"struct(max(last_event_ts) {type_filter} AS last_event_ts, count(*) {type_filter} AS n)"
        )
        event_structs.append(f"struct('{entity.name}' AS entity_type, {entity.name}.*)")
    child_agg_df = (
        get_latest_revisions(facts.children, ENTITY_KEY)
        .groupBy(*JOB_KEY)
        .agg(*columns(agg_exprs))
    )
    return (
        get_latest_revisions(facts.jobs, JOB_KEY)
        .join(child_agg_df, list(JOB_KEY), "left")
        .selectExpr(*JOB_KEY, f"inline(array({', '.join(event_structs)}))")
        .filter("n > 0")
        .drop("n")
    )


def _job_state(facts: JobFactTables, as_of: str, scope: Sequence[str]) -> DataFrame:
    join_keys = [*scope, *JOB_KEY]
    jobs_df = get_latest_revisions(facts.jobs, join_keys)
    counts, amounts, extrema = _child_aggregates(facts.policy)
    flags = {
        name: f"bool_or({condition})"
        for name, condition in _CHILD_FLAG_CONDITIONS.items()
    }
    type_flags = {
        f"is_{entity.name}": f"entity_type = '{entity.name}'"
        for entity in CHILD_ENTITIES
    }
    child_agg_df = (
        get_latest_revisions(facts.children, [*scope, *ENTITY_KEY])
        .selectExpr(
            "*",
            *to_select_exprs(type_flags),
            f"{days_since('open_since', as_of)} AS open_days",
        )
        .groupBy(*join_keys)
        .agg(*columns(counts | flags | amounts | extrema))
    )
    fill_null_exprs = {
        **{name: f"coalesce({name}, 0)" for name in counts},
        **{name: f"coalesce({name}, false)" for name in flags},
        **{name: money(name) for name in amounts},
    }
    return (
        jobs_df.join(child_agg_df, join_keys, "left")
        .selectExpr(*jobs_df.columns, *extrema, *to_select_exprs(fill_null_exprs))
        .selectExpr("*", *to_select_exprs(_measure_exprs(as_of)))
        .selectExpr("*", *to_select_exprs(_signal_exprs(facts.policy)))
    )


def _child_aggregates(policy: Policy) -> tuple[dict[str, str], ...]:
    """Return the count, amount and min/max aggregate expressions for child entities.

    For jobs without children, counts and amounts default to 0 and the min/max values stay null.
    """

    def min_open_days_expr(day_range: tuple[int, int]) -> str:
        return f"min(open_days) FILTER (WHERE open_days BETWEEN {day_range[0]} AND {day_range[1]})"

    is_unanswered = f"open_days > {policy.waiting_quote_days[1]}"
    counts = {
        **{
            f"{entity.name}_count": f"count_if(is_{entity.name})"
            for entity in CHILD_ENTITIES
        },
        "total_entity_count": "count(*)",
        "open_quotes": "count_if(is_open)",
        "unanswered_count": f"count_if({is_unanswered})",
    }
    amounts = {
        "max_quote_total": "max(total) FILTER (WHERE is_quote)",
        "sum_quote_total": "sum(total) FILTER (WHERE is_quote)",
        "sent_quote_amount": "sum(total) FILTER (WHERE is_at_risk AND is_quote)",
        "unanswered_amount": f"sum(total) FILTER (WHERE {is_unanswered})",
        "max_invoice_total": "max(total) FILTER (WHERE is_invoice)",
        "sum_invoice_total": "sum(total) FILTER (WHERE is_invoice)",
        "unpaid_invoice_amount": "sum(total) FILTER (WHERE is_at_risk AND is_invoice)",
        "overdue_amount": "sum(total) FILTER (WHERE is_overdue)",
    }
    extrema = {
        "last_child_event_ts": "max(last_event_ts)",
        "last_quote_sent_ts": "max(sent_ts) FILTER (WHERE is_quote)",
        "last_invoice_sent_ts": "max(sent_ts) FILTER (WHERE is_invoice)",
        "last_visit_ts": "max(visit_ts)",
        "warm_days": min_open_days_expr(policy.warm_quote_days),
        "waiting_days": min_open_days_expr(policy.waiting_quote_days),
        "oldest_open_days": "max(open_days)",
    }
    return counts, amounts, extrema


def _measure_exprs(as_of: str) -> dict[str, str]:
    last_activity = "greatest(last_job_event_ts, last_child_event_ts)"
    return {
        "job_key": format_key("job_id"),
        # The rules ignore whitespace around a status; `work_done` and the features do not.
        "known_status": KNOWN_STATUS,
        "exact_status": f"if(status_is_padded, 'other', {KNOWN_STATUS})",
        **{
            f"has_{entity.name}": f"{entity.name}_count > 0"
            for entity in CHILD_ENTITIES
        },
        "has_engagement": "total_entity_count > 0",
        "has_future_appointment": f"(date(last_visit_ts) > {as_of}) IS TRUE",
        "is_demo": "has_demo_child OR has_demo_wording",
        "money_at_risk": money("unpaid_invoice_amount + sent_quote_amount"),
        "last_activity_ts": last_activity,
        "age_days": days_since("job_created_timestamp", as_of),
        "days_since_last_job_event": days_since("last_job_event_ts", as_of),
        "days_since_last_activity": days_since(last_activity, as_of),
        "days_since_quote_sent": days_since("last_quote_sent_ts", as_of),
        "days_since_invoice_sent": days_since("last_invoice_sent_ts", as_of),
    }


def _signal_exprs(policy: Policy) -> dict[str, str]:
    status_done = is_in("exact_status", vocabulary.JOB_WORK_DONE)
    status_not_started = is_in("exact_status", vocabulary.JOB_NOT_STARTED)
    work_done_cases = [
        (f"{status_done} OR has_completed_appointment", "'yes'"),
        (f"{status_not_started} AND NOT has_appointment", "'no'"),
    ]
    return {
        "idle_days": f"coalesce(days_since_last_activity, age_days, {policy.unknown_idle_days})",
        "staleness_bucket": staleness_bucket(
            "days_since_last_activity", policy.bucket_day_zero
        ),
        "status_indicates_done": status_done,
        "work_done": case_when(work_done_cases, otherwise="'unclear'"),
        "approved_no_next_step": "has_approved_quote AND NOT has_appointment AND NOT has_invoice",
        "estimate_no_quote": "has_estimate AND NOT has_quote",
        "draft_quote_unsent": "has_draft_quote AND NOT has_sent_quote",
        "draft_invoice_unsent": "has_draft_invoice AND NOT has_sent_invoice",
    }
