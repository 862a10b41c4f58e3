"""Point-in-time reports, backfills and incremental refreshes based on the revision logs.

All of them use each entity's highest revision loaded at the time. The latest-state flag is ignored
because it only reflects the current state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.keys import JOB_KEY
from jobtriage.functions.sql import columns, case_when, literal, is_in
from jobtriage.operators import history
from jobtriage.operators.facts import JobFactTables
from jobtriage.operators.revisions import (
    AS_OF_DATE,
    REVISION,
    Tables,
    get_latest_revisions,
    filter_loaded_between,
)
from jobtriage.operators.rules import LABEL_COLUMNS, RULE_OUTPUT_COLUMNS, apply_rules
from jobtriage.operators.state import build_job_state, build_job_state_by_day
from jobtriage.plans.fact_store import FactStore
from jobtriage.plans.inputs import load, load_logs
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import INVOICE, JOB, QUOTE
from jobtriage.sources.storage import Folder, Output
from jobtriage.sources.upserts import UpsertTable

DEFAULT_LOAD_DATES = (
    DEFAULT_AS_OF - timedelta(weeks=2),
    DEFAULT_AS_OF - timedelta(weeks=1),
)


def job_status_history(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each job's status intervals and their duration in days."""
    return history.build_status_intervals(load(spark, source, JOB.log), as_of)


def daily_money_at_risk(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    """Compute the point-in-time total money at risk for each day up to the as-of date."""
    quotes = load(spark, source, QUOTE.log)
    invoices = load(spark, source, INVOICE.log)
    return history.money_at_risk_by_day(quotes, invoices, as_of, days)


def backfill_labels(
    logs: Tables, days: Sequence[date], path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write and return rule labels for the given dates, leaving other date partitions untouched."""
    state = build_job_state_by_day(
        JobFactTables.known_on(logs, max(days), policy), days
    )
    labels = apply_rules(state, policy).selectExpr(*LABEL_COLUMNS, AS_OF_DATE)
    writer = labels.write.partitionBy(AS_OF_DATE).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")
    stored_labels = labels.sparkSession.read.schema(labels.schema).parquet(path)
    return stored_labels.filter(is_in(AS_OF_DATE, days))


def weekly_label_backfill(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    weeks: int = 4,
) -> DataFrame:
    """Backfill weekly labels into `label_history` and count week-over-week category transitions."""
    days = [as_of - timedelta(weeks=weeks_ago) for weeks_ago in range(weeks)]
    path = Output(spark, output).path("label_history")
    labels = backfill_labels(load_logs(spark, source), days, path, policy)
    return history.count_category_transitions(labels, days)


def refresh_labels(
    table: UpsertTable, fact_store: FactStore, logs: Tables, day: date
) -> None:
    """Refresh a label table as of `day`, upserting only new and changed jobs.

    `day` must not be in the future. Only log rows loaded since the last refresh are read, but every job
    is re-evaluated from its stored facts because elapsed time alone can change its category or reason.
    """
    version = day.toordinal()
    last_refresh = max(
        (date.fromordinal(v) for v in table.versions() if v < version), default=None
    )
    incoming = {
        entity: filter_loaded_between(log, last_refresh, day)
        for entity, log in logs.items()
    }
    fact_store.merge(JobFactTables.of(incoming, fact_store.policy), version)

    state = build_job_state(fact_store.whole(), day)
    labels = apply_rules(state, fact_store.policy).selectExpr(
        *JOB_KEY, *RULE_OUTPUT_COLUMNS
    )
    if last_refresh is None:
        changes = labels.selectExpr("*", "string(NULL) AS previous_category")
    else:
        changes = history.find_changed_labels(labels, table.read(before=version))
    table.upsert(changes.selectExpr("*", f"{literal(day)} AS changed_on"), version)


def refresh_job_labels(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh `current_labels` to the as-of date and return each job with its change type.

    If the table does not exist, it is first initialised as of the previous day.
    """
    logs = load_logs(spark, source)
    folder = Output(spark, output).folder
    table = UpsertTable(spark, f"{folder}/current_labels", JOB_KEY)
    fact_store = FactStore(spark, folder, policy)
    if not table.exists():
        refresh_labels(table, fact_store, logs, as_of - timedelta(days=1))
    refresh_labels(table, fact_store, logs, as_of)
    is_unchanged = f"changed_on < {literal(as_of)}"
    change_cases = [
        (is_unchanged, "'unchanged'"),
        ("previous_category IS NULL", "'inserted'"),
    ]
    return table.read(before=as_of.toordinal() + 1).selectExpr(
        *JOB_KEY,
        f"if({is_unchanged}, v1_category, previous_category) AS previous_category",
        *RULE_OUTPUT_COLUMNS,
        f"{case_when(change_cases, otherwise=literal('updated'))} AS change_kind",
    )


def merge_loads(table: UpsertTable, log: DataFrame, load_dates: Sequence[date]) -> None:
    """Upsert a revision log into a table. A new table is loaded in batches split at `load_dates`.

    Loads can arrive out of order, so an existing table may be missing rows from any date. All log rows
    are compared with it regardless of load time, and only new keys and higher revisions are written.
    """
    if table.exists():
        stored_revisions = (
            table.history()
            .groupBy(*table.keys)
            .agg(*columns({"stored": f"max({REVISION})"}))
        )
        joined = get_latest_revisions(log, table.keys, whole=True).join(
            stored_revisions, table.keys, "left"
        )
        changes = joined.filter(f"stored IS NULL OR {REVISION} > stored").selectExpr(
            *log.columns
        )
        table.upsert(changes, table.next_version())
        return
    for start, end in pairwise([None, *sorted(load_dates), None]):
        revisions = get_latest_revisions(
            filter_loaded_between(log, start, end), table.keys, whole=True
        )
        table.upsert(revisions, table.next_version())


def merge_quote_revisions(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    load_dates: Sequence[date] = DEFAULT_LOAD_DATES,
) -> DataFrame:
    """Incrementally upsert revisions into `latest_quotes` and return each quote with its change type.

    Changes are relative to the initial load, which covers rows loaded before the earliest of `load_dates`.
    On later calls, the source may contain the full log or only new loads, in any order.
    """
    table = UpsertTable(
        spark, f"{Output(spark, output).folder}/latest_quotes", QUOTE.key, REVISION
    )
    merge_loads(table, load(spark, source, QUOTE.log), load_dates)

    initial_snapshot = table.read(before=1).selectExpr(
        *QUOTE.key, f"{REVISION} AS built_at"
    )
    change_cases = [
        ("built_at IS NULL", "'inserted'"),
        (f"{REVISION} > built_at", "'updated'"),
    ]
    return (
        table.read()
        .join(initial_snapshot, list(QUOTE.key), "left")
        .selectExpr(
            *QUOTE.key,
            "job_id",
            REVISION,
            "quote_status",
            "is_approved",
            "is_deleted",
            "total",
            "issued_timestamp",
            "last_quote_event_ts",
            f"{case_when(change_cases, otherwise=literal('unchanged'))} AS change_kind",
        )
    )
