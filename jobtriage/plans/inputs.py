"""Shared helpers for validating sources and loading input DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtriage.operators.engagement import category_count_exprs, measure_engagement
from jobtriage.operators.facts import JobFactTables
from jobtriage.operators.revisions import Tables, get_current_rows
from jobtriage.operators.state import build_job_state
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from jobtriage.sources.catalog import Source, Sources
from jobtriage.sources.schemas import CHILD_ENTITIES, ENTITIES, EVENTS, JOB, Entity


def load(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Load a full source table."""
    return Sources.of(spark, source).read(table_name)


def load_logs(spark: SparkSession, source: Source) -> Tables:
    """Load the five revision logs."""
    sources = Sources.of(spark, source)
    sources.check(entity.log for entity in ENTITIES)
    return {entity: sources.read(entity.log) for entity in ENTITIES}


def load_entities(
    spark: SparkSession, source: Source, entities: Sequence[Entity] = ENTITIES
) -> Tables:
    """Load each entity's revision log, falling back to its snapshot table if there is no log."""
    sources = Sources.of(spark, source)
    sources.check(map(sources.entity_table, entities))
    return {entity: sources.read(sources.entity_table(entity)) for entity in entities}


def load_current(spark: SparkSession, source: Source, entity: Entity) -> DataFrame:
    """Load the current row of each entity of the given type."""
    return get_current_rows(load_entities(spark, source, [entity])[entity], entity)


def load_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Load the training labels as stored."""
    sources = Sources.of(spark, source)
    return sources.read(sources.label_table())


def load_state(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    children: Sequence[Entity] = CHILD_ENTITIES,
) -> DataFrame:
    """Load the state of each current job, reading only the child entity types in `children`."""
    tables = load_entities(spark, source, [JOB, *children])
    return build_job_state(JobFactTables.current(tables, policy), as_of)


def load_state_with_engagement(
    spark: SparkSession,
    source: Source,
    as_of: date,
    policy: Policy,
    feature_names: Sequence[str],
) -> DataFrame:
    """Load the state of each current job with the account engagement metrics the given features need."""
    by_category = not category_count_exprs().keys().isdisjoint(feature_names)
    fact_tables = JobFactTables.current(load_entities(spark, source), policy)
    engagement = measure_engagement(load(spark, source, EVENTS), as_of, by_category)
    return build_job_state(fact_tables.with_accounts(engagement), as_of)


def core_tables(sources: Sources) -> list[str]:
    """Return the names of the five entity tables and the events table."""
    return [*map(sources.entity_table, ENTITIES), EVENTS]


def validate_sources(
    spark: SparkSession, source: Source, labels: bool = False
) -> Sources:
    """Check the entity, event and optionally label tables for required columns, and return the sources."""
    sources = Sources.of(spark, source)
    table_names = core_tables(sources)
    sources.check([*table_names, sources.label_table()] if labels else table_names)
    return sources
