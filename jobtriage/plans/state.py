"""Intermediate state behind labels and features, for debugging how a job was classified."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.keys import JOB_KEY
from jobtriage.functions.sql import to_select_exprs
from jobtriage.operators.facts import CHILD_FACTS, CLEAN_STATUS, JobFactTables
from jobtriage.operators.state import latest_events
from jobtriage.plans.inputs import load_current, load_entities, load_state
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import CHILD_ENTITIES, INVOICE, QUOTE, Entity


def job_state(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return every job with its child entity aggregates, including jobs with no child records."""
    return load_state(spark, source, as_of, policy).selectExpr(
        *JOB_KEY,
        "job_key",
        f"{CLEAN_STATUS} AS status_clean",
        *(f"{entity.name}_count" for entity in CHILD_ENTITIES),
        "open_quotes",
        *(f"has_{state}_quote" for state in ("draft", "sent", "approved")),
        *(f"has_{state}_invoice" for state in ("draft", "sent", "overdue", "settled")),
        "has_future_appointment",
        "work_done",
        "last_activity_ts",
        "idle_days",
        "money_at_risk",
    )


def _load_document_states(
    spark: SparkSession, source: Source, entity: Entity, *flag_names: str
) -> DataFrame:
    flag_exprs = to_select_exprs(
        {name: CHILD_FACTS[entity][name] for name in flag_names}
    )
    return load_current(spark, source, entity).selectExpr(
        *entity.key, "job_id", "total", *flag_exprs
    )


def quote_states(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the triage state of each current quote, whose raw status and flags can conflict."""
    flag_names = (
        "is_draft",
        "is_sent",
        "was_sent",
        "is_approved",
        "is_at_risk",
        "is_open",
    )
    return _load_document_states(spark, source, QUOTE, *flag_names)


def invoice_states(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the triage state of each current invoice, whose status and payment data can conflict."""
    flag_names = (
        "is_draft",
        "is_sent",
        "is_overdue",
        "has_payment",
        "is_settled",
        "is_at_risk",
    )
    return _load_document_states(spark, source, INVOICE, *flag_names)


def activity_union(spark: SparkSession, source: Source) -> DataFrame:
    """Return each job's latest event per entity type (job or child), to trace its recent activity."""
    return latest_events(JobFactTables.current(load_entities(spark, source)))


def ghost_leads(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return leads with no quote, invoice, appointment or estimate, regardless of age."""
    return (
        load_state(spark, source, as_of)
        .filter("NOT has_engagement")
        .selectExpr(*JOB_KEY, "job_title", "status", "age_days")
    )
