"""Account engagement and product usage reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtriage.operators import engagement
from jobtriage.operators.labels import attach_labels
from jobtriage.plans.inputs import load, load_current, load_labels
from jobtriage.policy import DEFAULT_AS_OF
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import EVENTS, JOB
from jobtriage.vocabulary import ACTION_CATEGORIES


def action_category_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count front-end events by action category."""
    return engagement.count_by_category(load(spark, source, EVENTS))


def account_activity_histogram(
    spark: SparkSession, source: Source, bins: int = 25
) -> DataFrame:
    """Return a histogram of event counts per account, along with the median."""
    return engagement.activity_histogram(load(spark, source, EVENTS), bins)


def account_engagement(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute event volume, variety, recency and frequency per account."""
    return engagement.measure_engagement(load(spark, source, EVENTS), as_of)


def action_category_pivot(
    spark: SparkSession, source: Source, categories: Sequence[str] = ACTION_CATEGORIES
) -> DataFrame:
    """Pivot each account's event counts into one column per action category."""
    return engagement.pivot_categories(load(spark, source, EVENTS), categories)


def event_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and maximum gap between consecutive events per account."""
    return engagement.compute_event_gaps(load(spark, source, EVENTS))


def approx_active_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts for each date with events."""
    return engagement.estimate_active_accounts(load(spark, source, EVENTS))


def engagement_vs_cold_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the share of cold jobs across account engagement bands."""
    labelled_jobs = attach_labels(
        load_current(spark, source, JOB), load_labels(spark, source), "inner"
    )
    return engagement.cold_share_by_band(labelled_jobs, load(spark, source, EVENTS))
