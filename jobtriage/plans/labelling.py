"""Rule-based labels and their input signals. None of these entry points requires a model."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.keys import JOB_KEY
from jobtriage.functions.sql import is_in
from jobtriage.operators import rules
from jobtriage.operators.facts import CLEAN_STATUS
from jobtriage.operators.tables import filter_computed
from jobtriage.plans.inputs import load_state
from jobtriage.plans.state import ghost_leads
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import INVOICE, QUOTE
from jobtriage.vocabulary import COLD, FOLLOW_UP, URGENT


def rule_signals(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each job's rule inputs: status, age, idle days, and work-done, demo and engagement flags."""
    signal_columns = ("age_days", "idle_days", "work_done", "is_demo", "has_engagement")
    state = load_state(spark, source, as_of, policy)
    return state.selectExpr(
        *JOB_KEY, f"{CLEAN_STATUS} AS status_clean", *signal_columns
    )


def open_quote_ages(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return jobs with open quotes and the ages of their most recent warm and waiting quotes."""
    return (
        load_state(spark, source, as_of, policy, children=[QUOTE])
        .filter("open_quotes > 0")
        .selectExpr(*JOB_KEY, "open_quotes", "warm_days", "waiting_days")
    )


def job_money_at_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return each job's money at risk from sent but unpaid invoices and sent but unapproved quotes."""
    return load_state(spark, source, children=[QUOTE, INVOICE]).selectExpr(
        *JOB_KEY,
        "unpaid_invoice_amount",
        "sent_quote_amount",
        "money_at_risk",
        "overdue_amount",
    )


def rule_labels(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Label each job with the attention category and reason of the first matching rule."""
    state = load_state(spark, source, as_of, policy)
    return rules.apply_rules(state, policy).selectExpr(*rules.LABEL_COLUMNS)


def _filter_by_rules(labels: DataFrame, rule_numbers: Iterable[int]) -> DataFrame:
    return filter_computed(labels, is_in("rule_number", rule_numbers)).selectExpr(
        *JOB_KEY,
        "rule_number",
        "v1_reasoning AS reason",
        "v1_money_at_risk AS money_at_risk",
    )


def excluded_jobs(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the jobs excluded from triage: demo, cancelled and fully paid jobs."""
    return rules.find_exclusions(load_state(spark, source, policy=policy))


def urgent_jobs(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return jobs that need immediate action, with the reason and money at risk."""
    return _filter_by_rules(
        rule_labels(spark, source, as_of, policy), rules.rule_numbers(URGENT)
    )


def follow_up_jobs(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return stalled jobs that need a follow-up, with the reason and money at risk."""
    return _filter_by_rules(
        rule_labels(spark, source, as_of, policy), rules.rule_numbers(FOLLOW_UP)
    )


def cold_jobs(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return dormant jobs and stale leads without activity, with the reason and money at risk."""
    return _filter_by_rules(
        rule_labels(spark, source, as_of, policy), rules.rule_numbers(COLD)
    )


def rule_hit_counts(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate job counts, account counts and money at risk by matched rule, for policy tuning."""
    return rules.count_rule_hits(rule_labels(spark, source, as_of, policy))


def ghost_lead_nudges(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return stale leads with no quote, invoice, appointment or estimate, each with an action prompt."""
    stale_leads = ghost_leads(spark, source, as_of).filter(
        f"age_days >= {policy.ghost_days}"
    )
    return stale_leads.selectExpr("*", "'Create Quote' AS prompt")


def unanswered_quotes(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return jobs with open quotes past the waiting period, and the total amount of those quotes."""
    return (
        load_state(spark, source, as_of, policy, children=[QUOTE])
        .filter("unanswered_count > 0")
        .selectExpr(
            *JOB_KEY,
            "unanswered_count",
            "oldest_open_days AS oldest_days",
            "unanswered_amount",
        )
    )
