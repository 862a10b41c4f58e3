"""Reports on scored jobs: money at risk and disagreements between predictions and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtriage.functions.categories import category_code
from jobtriage.functions.keys import JOB_KEY
from jobtriage.functions.sql import columns, literal, money, is_in, safe_divide
from jobtriage.operators.ordering import rank_rows
from jobtriage.operators.tables import filter_computed, tabulate
from jobtriage.vocabulary import (
    ACTIONABLE_CATEGORIES,
    CATEGORIES,
    COLD,
    FOLLOW_UP,
    URGENT,
)

_MOST_URGENT_FIRST = CATEGORIES[::-1]


def _is_predicted_in(*categories: str) -> str:
    return is_in("predicted_category", categories)


def count_actions(actions: DataFrame) -> DataFrame:
    """Count jobs per observed action type. Jobs that need no action have a null type."""
    return actions.groupBy("next_action_type").agg(*columns({"jobs": "count(*)"}))


def total_risk(scored: DataFrame) -> DataFrame:
    """Aggregate job counts and money at risk by predicted category, with an actionable subtotal."""
    conditions = {
        category: _is_predicted_in(category) for category in _MOST_URGENT_FIRST
    }
    conditions["Actionable"] = _is_predicted_in(*ACTIONABLE_CATEGORIES)
    row_exprs = (
        {
            "display_order": literal(display_order),
            "category": literal(name),
            "jobs": f"count_if({condition})",
            "share": safe_divide(f"count_if({condition})", "count(*)"),
            "money_at_risk": money(f"sum(money_at_risk) FILTER (WHERE {condition})"),
        }
        for display_order, (name, condition) in enumerate(conditions.items(), start=1)
    )
    return tabulate(scored, row_exprs)


def compare_with_labels(scored: DataFrame) -> DataFrame:
    """Compare labelled and predicted job counts per category. Unlabelled jobs count as disagreements."""
    matches_label = "v1_category = predicted_category"
    row_exprs = (
        {
            "display_order": literal(display_order),
            "category": literal(category),
            "rule_jobs": f"count_if(v1_category = {literal(category)})",
            "model_jobs": f"count_if({_is_predicted_in(category)})",
            "agreeing_jobs": f"count_if({_is_predicted_in(category)} AND {matches_label})",
            "agreement": safe_divide(f"count_if({matches_label})", "count(*)"),
        }
        for display_order, category in enumerate(_MOST_URGENT_FIRST, start=1)
    )
    return tabulate(scored, row_exprs)


def find_disagreements(scored: DataFrame) -> DataFrame:
    """Return labelled jobs whose prediction differs. `steps_apart` is positive if the prediction is more urgent."""
    return filter_computed(scored, "v1_category != predicted_category").selectExpr(
        *JOB_KEY,
        "v1_category",
        "predicted_category",
        f"{category_code('predicted_category')} - target AS steps_apart",
        "confidence",
        "money_at_risk",
    )


def summarize_accounts(scored: DataFrame) -> DataFrame:
    """Aggregate job counts, money at risk and mean confidence per account, ranked and sorted by money at risk."""
    agg_exprs = {
        "total_jobs": "count(*)",
        "urgent_count": f"count_if({_is_predicted_in(URGENT)})",
        "followup_count": f"count_if({_is_predicted_in(FOLLOW_UP)})",
        "cold_count": f"count_if({_is_predicted_in(COLD)})",
        "total_money_at_risk": money("sum(money_at_risk)"),
        "avg_confidence": "avg(confidence)",
    }
    accounts_df = scored.groupBy("account_id").agg(*columns(agg_exprs))
    return rank_rows(
        accounts_df, [F.desc("total_money_at_risk"), "account_id"], "risk_rank"
    )


def rank_urgent_jobs(actions: DataFrame) -> DataFrame:
    """Rank all jobs predicted urgent by money at risk, both overall and within each account."""
    urgent_df = filter_computed(actions, _is_predicted_in(URGENT)).selectExpr(
        *JOB_KEY, "money_at_risk", "confidence", "next_action_type"
    )
    order_by = [F.desc("money_at_risk"), *JOB_KEY]
    return rank_rows(
        urgent_df, order_by, "overall_rank", within={"account_rank": ["account_id"]}
    )
