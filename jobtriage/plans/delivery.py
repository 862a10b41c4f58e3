"""Output stage: one recommended action per job, and money at risk by account."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.keys import JOB_KEY
from jobtriage.functions.sql import to_select_exprs, money
from jobtriage.operators import outcomes
from jobtriage.operators.actions import (
    ACTION_COLUMNS,
    ACTION_INPUTS,
    recommend_actions,
    join_missing_features,
)
from jobtriage.operators.exposure import RECOVERY_OUTCOMES, trace_recovery
from jobtriage.operators.facts import JobFactTables
from jobtriage.operators.scoring import SCORECARD_INPUTS, read_scorecard, score
from jobtriage.operators.state import build_job_state
from jobtriage.plans.features import load_features
from jobtriage.plans.inputs import validate_sources, load_logs, load_state
from jobtriage.plans.scoring import score_jobs, score_state
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import INVOICE, MODEL_WEIGHTS, QUOTE
from jobtriage.sources.storage import Folder, Output, run_concurrently
from jobtriage.vocabulary import PROBABILITY_COLUMNS

FINAL_OUTPUT = "final_output"
ACCOUNT_SUMMARY = "account_summary"
BACKTEST_SPAN = timedelta(days=30)

_OUTPUT_FEATURES = (
    "money_at_risk",
    "days_since_created",
    "days_since_last_activity",
    "total_entity_count",
    "completeness_score",
    "lifecycle_stage",
    "has_emergency_language",
    "has_overdue_invoice",
    "fe_total_action_count",
)
_PREDICTION_COLUMNS = ("predicted_category", "confidence", *PROBABILITY_COLUMNS)
RECOMMENDATION_COLUMNS = (*_PREDICTION_COLUMNS, *ACTION_COLUMNS)
DELIVERABLE_COLUMNS = (
    "job_key",
    *JOB_KEY,
    "status",
    *RECOMMENDATION_COLUMNS,
    *_OUTPUT_FEATURES,
    "v1_category",
)

# Summary tables derived from the final output.
_SUMMARIES = {
    ACCOUNT_SUMMARY: outcomes.summarize_accounts,
    "next_action_counts": outcomes.count_actions,
    "risk_by_category": outcomes.total_risk,
    "rule_vs_model_counts": outcomes.compare_with_labels,
}


def write_deliverables(
    scored: DataFrame, features_df: DataFrame, output: Output
) -> DataFrame:
    """Write `final_output`, the account summary and three small reports, and return `final_output`.

    `scored` may come from a stored scorecard, a trained model or another source. It must contain
    the job key and prediction columns; any other missing columns are joined from `features_df`.
    """
    context_columns = (
        "job_key",
        "status",
        "v1_category",
        *_OUTPUT_FEATURES,
        *ACTION_INPUTS,
    )
    actions_df = recommend_actions(
        join_missing_features(scored, features_df, context_columns)
    )
    final_df = output.write(FINAL_OUTPUT, actions_df.selectExpr(*DELIVERABLE_COLUMNS))

    def write_summary(name: str) -> None:
        output.write(name, _SUMMARIES[name](final_df))

    run_concurrently(
        output.spark, [partial(write_summary, name) for name in _SUMMARIES]
    )
    return final_df


def deliver_next_actions(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    scored: DataFrame | None = None,
) -> DataFrame:
    """Write and return every job with its score, next action and context columns.

    Scores come from the stored scorecard unless `scored` supplies a trained model's predictions.
    Only its key and prediction columns are used, since model inputs, including amounts and counts,
    are cast to double.
    """
    sources = validate_sources(spark, source, labels=True)
    feature_names = list(
        dict.fromkeys((*SCORECARD_INPUTS, *_OUTPUT_FEATURES, *ACTION_INPUTS))
    )
    unencoded_df, encoder = load_features(spark, sources, as_of, policy, feature_names)
    features_df = encoder.encode(unencoded_df)
    if scored is None:
        scored = score(features_df, read_scorecard(sources.read(MODEL_WEIGHTS)))
    else:
        scored = scored.selectExpr(*JOB_KEY, *_PREDICTION_COLUMNS)
    return write_deliverables(scored, features_df, Output(spark, output))


def _build_recommendations(
    spark: SparkSession, source: Source, as_of: date, policy: Policy
) -> DataFrame:
    state_df = load_state(spark, source, as_of, policy)
    return recommend_actions(
        score_state(state_df, source, [*ACTION_INPUTS, "money_at_risk"])
    )


def assign_next_action(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Assign one action per job based on its predicted category and missing workflow steps."""
    actions_df = _build_recommendations(spark, source, as_of, policy)
    return actions_df.selectExpr(*JOB_KEY, "predicted_category", *ACTION_COLUMNS)


def next_action_counts(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count jobs per recommended action, including jobs that need no action."""
    return outcomes.count_actions(_build_recommendations(spark, source, as_of, policy))


def risk_by_category(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return job counts and money at risk by predicted category, plus the actionable total."""
    return outcomes.total_risk(score_jobs(spark, source, as_of, policy))


def account_summary(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return scored jobs aggregated by account, sorted by money at risk descending."""
    summary_df = outcomes.summarize_accounts(score_jobs(spark, source, as_of, policy))
    return Output(spark, output).write(ACCOUNT_SUMMARY, summary_df)


def urgent_worklist(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rank all jobs predicted urgent by money at risk, both overall and within each account."""
    return outcomes.rank_urgent_jobs(
        _build_recommendations(spark, source, as_of, policy)
    )


def backtest_money_recovery(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    recommended_on: date | None = None,
) -> DataFrame:
    """Return each job's recommendation at a cutoff date and the later outcome of its money at risk.

    The cutoff is `recommended_on`, which defaults to 30 days before the as-of date. To prevent data
    leakage, scores, medians and actions use only rows loaded by the cutoff.
    """
    cutoff_date = recommended_on or as_of - BACKTEST_SPAN
    logs = load_logs(spark, source)
    recovery_df = trace_recovery(logs[QUOTE], logs[INVOICE], cutoff_date, as_of)
    state_df = build_job_state(
        JobFactTables.known_on(logs, cutoff_date, policy), cutoff_date
    )
    # Join before scoring, while both sides are still partitioned by job, to avoid a shuffle.
    joined_df = state_df.join(recovery_df, list(JOB_KEY), "left")
    actions_df = recommend_actions(
        score_state(
            joined_df, source, [*ACTION_INPUTS, "money_at_risk", *RECOVERY_OUTCOMES]
        )
    )
    amount_exprs = to_select_exprs({name: money(name) for name in RECOVERY_OUTCOMES})
    return actions_df.selectExpr(
        *JOB_KEY,
        "predicted_category",
        "next_action_type",
        "money_at_risk",
        *amount_exprs,
    )
