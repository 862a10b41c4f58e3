"""Profiling stage and standalone reports on jobs, amounts and labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.dates import days_since
from jobtriage.functions.sql import literal
from jobtriage.operators import profiling
from jobtriage.operators.features import select_features
from jobtriage.operators.labels import attach_labels, class_balance
from jobtriage.operators.revisions import Tables
from jobtriage.plans.inputs import (
    validate_sources,
    load_current,
    load_state_with_engagement,
    load_labels,
    load_state,
)
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import APPOINTMENT, EVENTS, INVOICE, JOB, QUOTE
from jobtriage.sources.storage import Folder, Output

_FUNNEL_CHILDREN = (QUOTE, INVOICE, APPOINTMENT)


def profile_job_book(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return a combined report of coverage, staleness, funnel, engagement and class balance."""
    sources = validate_sources(spark, source, labels=True)
    report = profiling.profile_report(
        load_state(spark, sources, as_of, policy),
        sources.read(EVENTS),
        load_labels(spark, sources),
        policy.bucket_day_zero,
    )
    return Output(spark, output).write("profile_report", report)


def entity_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count jobs with each child entity type, and jobs with none (ghost leads)."""
    counts = profiling.count_jobs(load_state(spark, source), profiling.COVERAGE)
    return counts.selectExpr("item AS entity_type", "jobs", "share")


def staleness_distribution(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count jobs bucketed by days since the last job event, ignoring child entity events."""
    jobs = load_current(spark, source, JOB)
    days_expr = days_since("last_job_event_ts", literal(as_of))
    return profiling.count_by_staleness(jobs, days_expr, policy.bucket_day_zero)


def job_age_distribution(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count jobs by days since creation, using the staleness buckets."""
    jobs = load_current(spark, source, JOB)
    days_expr = days_since("job_created_timestamp", literal(as_of))
    return profiling.count_by_staleness(jobs, days_expr, policy.bucket_day_zero)


def conversion_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the jobs that reach each funnel stage, from lead to paid invoice."""
    state = load_state(spark, source, children=_FUNNEL_CHILDREN)
    counts = profiling.count_jobs(state, profiling.FUNNEL)
    return counts.selectExpr(
        "position AS stage_number", "item AS stage", "jobs", "share"
    )


def funnel_by_lead_source(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate funnel conversion and money at risk by lead source and month."""
    state = load_state(spark, source, children=_FUNNEL_CHILDREN)
    return profiling.funnel_by_source_and_month(state)


def status_lifecycle_crosstab(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate job status and the stage derived from child entities to reveal stale statuses."""
    return profiling.crosstab_status_by_stage(load_state(spark, source))


def _load_documents(spark: SparkSession, source: Source) -> Tables:
    return {entity: load_current(spark, source, entity) for entity in (QUOTE, INVOICE)}


def amount_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for quote and invoice totals, including exact quartiles."""
    return profiling.describe_amounts(_load_documents(spark, source))


def approx_amount_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate quartiles and tail quantiles of quote and invoice totals."""
    return profiling.estimate_amount_quantiles(_load_documents(spark, source), percents)


def label_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the class balance of the training labels."""
    return class_balance(load_labels(spark, source))


def _load_key_features(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    state = load_state_with_engagement(
        spark, source, as_of, DEFAULT_POLICY, profiling.KEY_FEATURES
    )
    labelled = attach_labels(state, load_labels(spark, source), "inner")
    return select_features(labelled, ["v1_category", *profiling.KEY_FEATURES])


def label_feature_profile(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean and exact median of the key features for each label category."""
    labelled = _load_key_features(spark, source, as_of)
    return profiling.describe_features_by_label(labelled, profiling.KEY_FEATURES)


def approx_label_feature_medians(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the approximate median of the key features for each label category."""
    labelled = _load_key_features(spark, source, as_of)
    return profiling.estimate_feature_medians(labelled, profiling.KEY_FEATURES)
