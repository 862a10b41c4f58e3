"""Triage rules. The first matching rule determines a job's category and reason."""

from __future__ import annotations

from collections.abc import Iterable
from string import Formatter
from typing import NamedTuple

from pyspark.sql import DataFrame

from jobtriage.functions.keys import JOB_KEY
from jobtriage.functions.sql import (
    to_select_exprs,
    array_of,
    columns,
    case_when,
    literal,
    money,
    is_in,
    safe_divide,
)
from jobtriage.operators.tables import tabulate
from jobtriage.policy import DEFAULT_POLICY, Policy
from jobtriage.vocabulary import (
    COLD,
    FOLLOW_UP,
    JOB_CANCELLED,
    JOB_CLOSED,
    NO_ACTION,
    URGENT,
)

RULE_OUTPUT_COLUMNS = ("v1_category", "v1_reasoning", "v1_money_at_risk")
LABEL_COLUMNS = (
    *JOB_KEY,
    "job_key",
    "rule_number",
    *RULE_OUTPUT_COLUMNS,
    "v1_is_demo",
    "v1_has_engagement",
)


class Rule(NamedTuple):
    """A SQL condition on the job state. `{column}` in the reason is replaced with that column's value."""

    category: str
    reason: str
    condition: str


# Rules that exclude a job from triage. They are evaluated first and override all other rules.
EXCLUSIONS = (
    Rule(NO_ACTION, "Demo or test job", "is_demo"),
    Rule(NO_ACTION, "Job cancelled", is_in("known_status", JOB_CANCELLED)),
    Rule(
        NO_ACTION,
        "Fully paid",
        "has_settled_invoice AND NOT has_overdue_invoice AND NOT has_sent_invoice",
    ),
)


def triage_rules(policy: Policy = DEFAULT_POLICY) -> dict[int, Rule]:
    """Return the rules keyed by rule number, in evaluation order."""

    def open_condition(*extra_closed_statuses: str) -> str:
        return f"NOT {is_in('known_status', JOB_CLOSED + extra_closed_statuses)}"

    is_quiet = f"idle_days BETWEEN {policy.quiet_days[0]} AND {policy.quiet_days[1]}"
    is_recent = f"age_days < {policy.emergency_days}"
    is_ghost_lead = f"NOT has_engagement AND age_days >= {policy.ghost_days}"
    rules_by_category = {
        URGENT: {
            "Overdue invoice, work completed": "has_overdue_invoice AND work_done = 'yes'",
            "Work done, no invoice": "work_done = 'yes' AND NOT has_invoice",
            "Emergency language, recent job": (
                f"reports_emergency AND {is_recent} AND {open_condition('invoiced')}"
            ),
            "Quote sent {warm_days}d ago, warm lead": "warm_days IS NOT NULL",
            "Approved quote, no appointment/invoice": "approved_no_next_step",
        },
        FOLLOW_UP: {
            "Overdue invoice, work status unclear": f"has_overdue_invoice AND {is_quiet}",
            "Draft quote never sent": "draft_quote_unsent",
            "Quote sent {waiting_days}d ago, no response": "waiting_days IS NOT NULL",
            "Confirmed, no appointment": "known_status = 'confirmed' AND NOT has_appointment",
            "Draft invoice not sent": "draft_invoice_unsent",
            "Active job quiet {idle_days}d": (
                f"has_engagement AND {is_quiet} AND {open_condition('invoiced', 'paid')}"
            ),
            "Estimate exists, no quote created": "estimate_no_quote",
        },
        COLD: {
            "Inactive {idle_days}d": f"idle_days >= {policy.cold_days} AND {open_condition('paid')}",
            "Ghost lead, {age_days}d old": f"{is_ghost_lead} AND {open_condition()}",
        },
        NO_ACTION: {
            "Job complete": f"NOT ({open_condition('invoiced', 'paid')})",
            "Insufficient data": "true",
        },
    }
    rules = [
        Rule(category, *rule)
        for category, conditions in rules_by_category.items()
        for rule in conditions.items()
    ]
    return dict(enumerate([*EXCLUSIONS, *rules], start=1))


def rule_numbers(category: str) -> list[int]:
    """Return the numbers of the rules that assign the given category."""
    return [
        number for number, rule in triage_rules().items() if rule.category == category
    ]


def apply_rules(state_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the label columns to the job state. A job that needs no action has no money at risk."""
    rules = triage_rules(policy)
    label_exprs = {
        "v1_category": f"{array_of(rule.category for rule in rules.values())}[rule_number - 1]",
        "v1_reasoning": _matched_reason_expr(rules.values()),
        "v1_money_at_risk": money(
            f"if({is_in('rule_number', rule_numbers(NO_ACTION))}, NULL, money_at_risk)"
        ),
        "v1_is_demo": "is_demo",
        "v1_has_engagement": "has_engagement",
    }
    return _with_rule_number(state_df, rules.values()).selectExpr(
        "*", *to_select_exprs(label_exprs)
    )


def find_exclusions(state_df: DataFrame) -> DataFrame:
    """Return the jobs that match an exclusion, without computing the other rules or their inputs."""
    return (
        _with_rule_number(state_df, EXCLUSIONS)
        .filter("rule_number IS NOT NULL")
        .selectExpr(
            *JOB_KEY, "rule_number", f"{_matched_reason_expr(EXCLUSIONS)} AS reason"
        )
    )


def _with_rule_number(state_df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    cases = (
        (rule.condition, str(number)) for number, rule in enumerate(rules, start=1)
    )
    return state_df.selectExpr("*", f"{case_when(cases)} AS rule_number")


def _matched_reason_expr(rules: Iterable[Rule]) -> str:
    return f"elt(rule_number, {', '.join(map(_reason_expr, rules))})"


def _reason_expr(rule: Rule) -> str:
    parts = []
    for text, column, _, _ in Formatter().parse(rule.reason):
        parts += [literal(text), f"string({column})"] if column else [literal(text)]
    return f"concat({', '.join(parts)})"


def count_rule_hits(labels_df: DataFrame) -> DataFrame:
    """Aggregate jobs, accounts and money at risk per rule, including rules with no matches."""
    agg_exprs = {
        "jobs": "count(*)",
        "accounts": "count(DISTINCT account_id)",
        "money": "sum(v1_money_at_risk)",
    }

    def build_row_exprs(number: int, rule: Rule) -> dict[str, str]:
        job_count, account_count, amount = (
            f"coalesce(max({name}) FILTER (WHERE rule_number = {number}), 0)"
            for name in agg_exprs
        )
        return {
            "rule_number": literal(number),
            "category": literal(rule.category),
            "jobs": job_count,
            "accounts": account_count,
            "money_at_risk": money(amount),
            "share": safe_divide(job_count, "sum(jobs)"),
        }

    rule_totals_df = labels_df.groupBy("rule_number").agg(*columns(agg_exprs))
    return tabulate(
        rule_totals_df,
        (build_row_exprs(number, rule) for number, rule in triage_rules().items()),
    )
