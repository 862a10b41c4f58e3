"""Data quality reports for the source tables. Review these before relying on the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtriage.operators import quality
from jobtriage.operators.revisions import audit_latest_flags, get_current_rows
from jobtriage.plans.inputs import load, load_entities, load_logs
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import EVENTS


def source_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the total rows and the rows retained by extraction for each of the six sources."""
    return quality.count_source_rows(
        load_logs(spark, source), load(spark, source, EVENTS)
    )


def revision_log_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report entities whose latest-state flag is missing, stale or set more than once."""
    return audit_latest_flags(load_logs(spark, source))


def orphan_children(spark: SparkSession, source: Source) -> DataFrame:
    """Find child entities with no matching job, which are excluded from labels, features and money totals."""
    return quality.find_orphans(load_entities(spark, source))


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the type, nulls, distinct values and range of each column in the current rows and events."""
    logs = load_logs(spark, source)
    tables = {
        entity.log: get_current_rows(log_df, entity, whole=True)
        for entity, log_df in logs.items()
    }
    return quality.profile_columns({**tables, EVENTS: load(spark, source, EVENTS)})


def approx_column_distincts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a lightweight profile of all stored rows: exact null and approximate distinct counts."""
    tables = {entity.log: log_df for entity, log_df in load_logs(spark, source).items()}
    return quality.estimate_column_distincts(
        {**tables, EVENTS: load(spark, source, EVENTS)}
    )
