"""Profiling reports on jobs: coverage, staleness, conversion and amounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from jobtriage.functions.dates import STALENESS_BUCKETS, staleness_bucket
from jobtriage.functions.sql import array_of, columns, literal, money, safe_divide
from jobtriage.operators.engagement import activity_histogram, count_by_category
from jobtriage.operators.facts import CLEAN_STATUS
from jobtriage.operators.features import LIFECYCLE
from jobtriage.operators.labels import class_balance
from jobtriage.operators.ordering import compute_exact_stats
from jobtriage.operators.revisions import Tables
from jobtriage.operators.tables import (
    fill_missing_groups,
    constant_table,
    union_all,
    tabulate,
    unpivot_features,
)
from jobtriage.vocabulary import CATEGORIES

COVERAGE = {
    "Quotes": "has_quote",
    "Invoices": "has_invoice",
    "Appointments": "has_appointment",
    "Estimates": "has_estimate",
    "Ghost leads": "NOT has_engagement",
}

# Funnel steps from lead to payment, as (column name, title, condition). Jobs can skip steps, so each
# is counted independently and a later step can have a higher count.
_FUNNEL_STEPS = (
    ("jobs", "All jobs", "true"),
    ("quoted", "Quote created", "has_quote"),
    ("sent", "Quote sent", "has_ever_sent_quote"),
    ("approved", "Quote approved", "has_approved_quote"),
    ("booked", "Appointment", "has_appointment"),
    ("invoiced", "Invoice", "has_invoice"),
    ("paid", "Invoice paid", "has_settled_invoice"),
)
FUNNEL = {title: condition for _, title, condition in _FUNNEL_STEPS}

KEY_FEATURES = (
    "days_since_created",
    "days_since_last_activity",
    "total_entity_count",
    "money_at_risk",
    "fe_total_action_count",
)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def count_jobs(state_df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Count jobs matching each named condition, returning `position`, `item`, `jobs` and `share` of all jobs."""
    row_exprs = (
        {
            "position": literal(position),
            "item": literal(item),
            **_jobs_and_share(condition),
        }
        for position, (item, condition) in enumerate(conditions.items(), start=1)
    )
    return tabulate(state_df, row_exprs)


def _jobs_and_share(condition: str) -> dict[str, str]:
    count_expr = f"count_if({condition})"
    return {"jobs": count_expr, "share": safe_divide(count_expr, "count(*)")}


def _bucket_conditions(bucket_col: str) -> dict[str, str]:
    return {
        label: f"{bucket_col} = {number}"
        for number, label in enumerate(STALENESS_BUCKETS, 1)
    }


def count_by_staleness(
    jobs_df: DataFrame, days_expr: str, include_day_zero: bool = False
) -> DataFrame:
    """Count jobs per staleness bucket of `days_expr`, including empty buckets."""
    buckets_df = jobs_df.selectExpr(f"{days_expr} AS days").selectExpr(
        f"{staleness_bucket('days', include_day_zero)} AS bucket"
    )
    counts_df = count_jobs(buckets_df, _bucket_conditions("bucket"))
    return counts_df.selectExpr("position AS bucket_number", "item AS bucket", "jobs")


def funnel_by_source_and_month(state_df: DataFrame) -> DataFrame:
    """Aggregate funnel counts and money at risk by lead source and creation month."""
    month_expr = "substring_index(string(date(job_created_timestamp)), '-', 2)"
    agg_exprs = {name: f"count_if({condition})" for name, _, condition in _FUNNEL_STEPS}
    agg_exprs["paid_share"] = safe_divide(agg_exprs["paid"], agg_exprs["jobs"])
    agg_exprs["money_at_risk"] = money("sum(money_at_risk)")
    return (
        state_df.selectExpr("*", f"coalesce({month_expr}, 'unknown') AS created_month")
        .groupBy("lead_source", "created_month")
        .agg(*columns(agg_exprs))
    )


def crosstab_status_by_stage(state_df: DataFrame) -> DataFrame:
    """Count jobs by reported status and derived lifecycle stage, with their share within each status."""
    stage_expr = LIFECYCLE["lifecycle_stage"]
    return (
        state_df.selectExpr(
            f"{CLEAN_STATUS} AS status_clean", f"{stage_expr} AS lifecycle_stage"
        )
        .groupBy("status_clean", "lifecycle_stage")
        .agg(*columns({"jobs": "count(*)"}))
        .selectExpr("*", "jobs / sum(jobs) OVER (PARTITION BY status_clean) AS share")
    )


def _document_totals(documents: Tables) -> tuple[DataFrame, DataFrame]:
    """Return document totals as (`entity_type`, `value`) rows, and a table of the entity types."""
    totals_df = union_all(
        df.selectExpr(f"{literal(entity.name)} AS entity_type", "total AS value")
        for entity, df in documents.items()
    )
    entity_types = [[entity.name] for entity in documents]
    return totals_df, constant_table(
        totals_df.sparkSession, entity_types, {"entity_type": "string"}
    )


def describe_amounts(documents: Tables) -> DataFrame:
    """Compute the count, mean, min, max and exact quartiles of totals per document type."""
    totals_df, types_df = _document_totals(documents)
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return fill_missing_groups(
        compute_exact_stats(totals_df, ["entity_type"], quartiles), types_df, ["n"]
    ).selectExpr(
        "entity_type",
        "n AS amounts",
        "mean AS mean_total",
        "lowest AS min_total",
        *quartiles,
        "highest AS max_total",
    )


def estimate_amount_quantiles(
    documents: Tables, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of totals, using one small sketch per document type."""
    totals_df, types_df = _document_totals(documents)
    quantiles_expr = array_of(percentile / 100 for percentile in percentiles)
    agg_exprs = {
        "amounts": "count(value)",
        "estimates": f"approx_percentile(double(value), {quantiles_expr}, {QUANTILE_ACCURACY})",
    }
    return (
        fill_missing_groups(
            totals_df.groupBy("entity_type").agg(*columns(agg_exprs)),
            types_df,
            ["amounts"],
        )
        .selectExpr("*", f"posexplode({array_of(percentiles)}) AS (index, pct)")
        .selectExpr("entity_type", "pct", "amounts", "estimates[index] AS approx_total")
    )


def _feature_values(
    labelled_df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return unpivoted (`category`, `feature`, `value`) rows, and a table of all category-feature pairs."""
    values_df = unpivot_features(labelled_df, ["v1_category AS category"], features)
    schema = {"category": "string", "feature": "string"}
    return values_df, constant_table(
        labelled_df.sparkSession, list(product(CATEGORIES, features)), schema
    )


def describe_features_by_label(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the mean and exact median of each feature per category, ignoring nulls."""
    values_df, groups_df = _feature_values(labelled_df, features)
    stats_df = compute_exact_stats(values_df, groups_df.columns, {"median_value": 0.5})
    return fill_missing_groups(stats_df, groups_df, ["n"]).selectExpr(
        *groups_df.columns, "n AS jobs", "mean AS mean_value", "median_value"
    )


def estimate_feature_medians(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute approximate medians, using one small sketch per category and feature."""
    values_df, groups_df = _feature_values(labelled_df, features)
    agg_exprs = {
        "jobs": "count(value)",
        "approx_median": f"approx_percentile(value, 0.5, {QUANTILE_ACCURACY})",
    }
    return fill_missing_groups(
        values_df.groupBy(*groups_df.columns).agg(*columns(agg_exprs)),
        groups_df,
        ["jobs"],
    )


def profile_report(
    state_df: DataFrame,
    events_df: DataFrame,
    labels_df: DataFrame,
    include_day_zero: bool = False,
) -> DataFrame:
    """Build the full profile as rows of `report`, `item`, `figure` and `share`.

    The coverage, staleness and funnel reports share a single scan of the job state.
    """
    bucket_expr = staleness_bucket("days_since_last_job_event", include_day_zero)
    job_reports = {
        "coverage": COVERAGE,
        "staleness": _bucket_conditions("own_bucket"),
        "funnel": FUNNEL,
    }
    row_exprs = (
        {"report": literal(report), "item": literal(item), **_jobs_and_share(condition)}
        for report, conditions in job_reports.items()
        for item, condition in conditions.items()
    )
    job_counts_df = tabulate(
        state_df.selectExpr("*", f"{bucket_expr} AS own_bucket"), row_exprs
    )
    activity_df = activity_histogram(events_df).selectExpr(
        "*", "explode(if(bin = 1, array('median', '1'), array(string(bin)))) AS item"
    )

    def build_section(
        df: DataFrame, report: str, item: str, metric: str, share: str = "NULL"
    ):
        return df.selectExpr(
            f"{report} AS report",
            f"{item} AS item",
            f"double({metric}) AS figure",
            f"double({share}) AS share",
        )

    activity_metric = "if(item = 'median', median_events, accounts)"
    return union_all(
        [
            build_section(
                job_counts_df,
                "report",
                "item",
                "jobs",
                "if(report = 'staleness', NULL, share)",
            ),
            build_section(
                count_by_category(events_df),
                "'action_categories'",
                "action_category",
                "events",
            ),
            build_section(activity_df, "'account_activity'", "item", activity_metric),
            build_section(
                class_balance(labels_df), "'labels'", "category", "jobs", "share"
            ),
        ]
    )
