"""Streaming jobs over the revision logs: latest state, emergency alerts, labels and money at risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobtriage.functions.keys import ENTITY_KEY, JOB_KEY
from jobtriage.functions.sql import columns, is_in
from jobtriage.operators.exposure import EXPOSURE_TOTALS, add_amount_at_risk
from jobtriage.operators.facts import (
    CLEAN_STATUS,
    RULE_FACTS,
    JobFactTables,
    emergency_condition,
)
from jobtriage.operators.joins import fits_broadcast
from jobtriage.operators.revisions import REVISION, get_latest_revisions
from jobtriage.operators.rules import RULE_OUTPUT_COLUMNS, apply_rules
from jobtriage.operators.state import build_job_state
from jobtriage.operators.tables import filter_computed
from jobtriage.plans.fact_store import FactStore
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from jobtriage.sources import files
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import ENTITIES, INVOICE, JOB, QUOTE
from jobtriage.sources.storage import Folder, materialize
from jobtriage.sources.streams import DEFAULT_BATCH_BYTES, BatchBytes
from jobtriage.streaming.job import (
    StreamJob,
    upsert_running_totals,
    cached,
    with_stored_row,
)
from jobtriage.vocabulary import JOB_CLOSED


class LatestJobs(StreamJob):
    """Upserts each job's highest revision into `latest_jobs`. Batches never read the stored table."""

    inputs = (JOB.log,)

    def __init__(self, spark: SparkSession, folder: Folder = None) -> None:
        super().__init__(spark, folder)
        self.jobs = self._table("latest_jobs", JOB_KEY, precedence=REVISION)

    def prepare(self, revisions_df: DataFrame) -> DataFrame:
        return revisions_df.selectExpr(
            *JOB_KEY,
            REVISION,
            "job_title",
            "job_description",
            "status",
            "lead_source",
            "customer_id",
            "job_created_timestamp",
            "last_job_event_ts",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.jobs.upsert(get_latest_revisions(batch, JOB_KEY, whole=True), batch_id)

    def result(self) -> DataFrame:
        return self.jobs.read()


class EmergencyAlerts(StreamJob):
    """Records in `alerts` the earliest revision in which a recent, open job has emergency keywords.

    Each job's alert is written once and updated only if an earlier revision arrives late.
    """

    inputs = (JOB.log,)

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder = None,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, folder)
        self.policy = policy
        self.alerts = self._table("alerts", JOB_KEY)

    def prepare(self, revisions_df: DataFrame) -> DataFrame:
        deadline = f"job_created_timestamp + INTERVAL {self.policy.emergency_days} DAYS"
        is_closed = is_in(CLEAN_STATUS, (*JOB_CLOSED, "invoiced"))
        recent_open_df = revisions_df.filter(
            f"last_job_event_ts < {deadline} AND NOT {is_closed}"
        )
        emergencies_df = filter_computed(
            recent_open_df, emergency_condition(self.policy)
        )
        return emergencies_df.selectExpr(
            *JOB_KEY, REVISION, "job_title", "last_job_event_ts"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        value_columns = [name for name in batch.columns if name not in JOB_KEY]
        earliest_exprs = {name: f"min_by({name}, {REVISION})" for name in value_columns}
        alerts_df = batch.groupBy(*JOB_KEY).agg(*columns(earliest_exprs))
        if self.alerts.exists(before=batch_id):
            is_new_or_earlier = f"stored IS NULL OR {REVISION} < stored.{REVISION}"
            joined_df = with_stored_row(self.alerts, materialize(alerts_df), batch_id)
            alerts_df = joined_df.filter(is_new_or_earlier).drop("stored")
        self.alerts.upsert(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class JobLabels(StreamJob):
    """Incrementally updates `labels` from all five logs, relabelling only the jobs a batch affects.

    Facts are also stored for every entity, so a child record may arrive before its job. To refresh
    job ages, restart with a later `as_of`: starting with changed settings relabels every job.
    """

    inputs = tuple(entity.log for entity in ENTITIES)

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder = None,
        as_of: date = DEFAULT_AS_OF,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, folder)
        self.as_of = as_of
        self.policy = policy
        self.facts = FactStore(spark, self.folder, policy)
        self.labels = self._table("labels", JOB_KEY)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        fact_tables = JobFactTables.of(
            dict(zip(ENTITIES, streams, strict=True)), self.policy
        )
        jobs_df = fact_tables.jobs.selectExpr(
            *JOB_KEY, REVISION, *RULE_FACTS
        ).selectExpr("struct(*) AS job")
        return jobs_df.unionByName(
            fact_tables.children.selectExpr("struct(*) AS child"),
            allowMissingColumns=True,
        )

    def writer(
        self, source: Source, batch_bytes: BatchBytes = DEFAULT_BATCH_BYTES
    ) -> DataStreamWriter:
        settings_path = f"{self.folder}/_label_settings"
        settings = repr((self.as_of, self.policy))
        if files.read_text(self.spark, settings_path) != settings:
            self.facts.require_same_wording()
            if self.labels.exists():
                files.write_text(self.spark, settings_path, "")
                self._judge(self.facts.whole())
            files.write_text(self.spark, settings_path, settings)
        return super().writer(source, batch_bytes)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_df:
            # Populate the cache first, or the two concurrent writes would each scan the source files.
            cached_df.count()
            jobs_df = cached_df.filter("job IS NOT NULL").selectExpr("job.*")
            children_df = cached_df.filter("child IS NOT NULL").selectExpr("child.*")
            merged_facts = self.facts.merge(
                JobFactTables(jobs_df, children_df), batch_id
            )
        self._judge(self._affected_by(merged_facts) if batch_id else merged_facts)

    def _affected_by(self, merged_facts: JobFactTables) -> JobFactTables:
        with cached(
            merged_facts.children.selectExpr(*ENTITY_KEY, "job_id")
        ) as children_df:
            return self.facts.affected_by(JobFactTables(merged_facts.jobs, children_df))

    def _judge(self, fact_tables: JobFactTables) -> None:
        """Apply the rules and upsert the labels. Safe to retry, as labels depend only on the facts."""
        labelled_df = apply_rules(build_job_state(fact_tables, self.as_of), self.policy)
        output_df = labelled_df.selectExpr(
            *JOB_KEY, "rule_number", *RULE_OUTPUT_COLUMNS
        )
        self.labels.upsert(output_df, self.labels.next_version())

    def result(self) -> DataFrame:
        return self.labels.read()


class MoneyAtRisk(StreamJob):
    """Incrementally updates `account_totals` with the amount delta of each quote or invoice.

    An account's unchanged documents are never summed again, regardless of how many it has.
    """

    inputs = (QUOTE.log, INVOICE.log)

    def __init__(self, spark: SparkSession, folder: Folder = None) -> None:
        super().__init__(spark, folder)
        self.documents = self._table("documents", ENTITY_KEY, precedence=REVISION)
        self.totals = self._table("account_totals", ["account_id"])

    def prepare(self, quotes_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
        return add_amount_at_risk(quotes_df, invoices_df).drop("loaded_ts")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upserted_df = self.documents.upsert(
            get_latest_revisions(batch, ENTITY_KEY), batch_id
        )
        latest_amount = f"max_by(amount, {REVISION})"
        previous_amount = (
            f"coalesce({latest_amount} FILTER (WHERE _version < {batch_id}), 0)"
        )
        keys_df = upserted_df.selectExpr(*ENTITY_KEY)
        # If the keys are too large to broadcast, a join would shuffle and sort all documents,
        # so rely on the filter after the aggregation instead.
        history_df = self.documents.history(
            keys=F.broadcast(keys_df) if fits_broadcast(keys_df) else None
        )
        deltas_df = (
            history_df.groupBy(*ENTITY_KEY)
            .agg(
                *columns(
                    {
                        "amount": f"{latest_amount} - {previous_amount}",
                        "last_version": "max(_version)",
                    }
                )
            )
            .filter(f"last_version = {batch_id}")
            .groupBy("account_id")
            .agg(*columns(EXPOSURE_TOTALS))
        )
        upsert_running_totals(
            self.totals, deltas_df, batch_id, add=list(EXPOSURE_TOTALS)
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def stream_job_state_upsert(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the job log into a table of each job's latest state and return the table."""
    return LatestJobs(spark, output).catch_up(source, batch_bytes)


def stream_emergency_alerts(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    policy: Policy = DEFAULT_POLICY,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the job log into a table with one alert per emergency job and return the table."""
    return EmergencyAlerts(spark, output, policy).catch_up(source, batch_bytes)


def stream_job_labels(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    batch_bytes: BatchBytes = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the five revision logs into a table of each job's rule label and return the table."""
    return JobLabels(spark, output, as_of, policy).catch_up(source, batch_bytes)


def stream_money_at_risk(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    batch_bytes: BatchBytes = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream quotes and invoices into a table of money at risk per account and return the table."""
    return MoneyAtRisk(spark, output).catch_up(source, batch_bytes)
