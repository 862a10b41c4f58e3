"""Persisted entity facts, used to relabel jobs without rereading the revision logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.keys import ENTITY_KEY, JOB_KEY
from jobtriage.operators.facts import RULE_FACTS, JobFactTables
from jobtriage.operators.joins import broadcast_if_small
from jobtriage.operators.revisions import REVISION, get_latest_revisions
from jobtriage.operators.tables import union_all
from jobtriage.policy import Policy
from jobtriage.sources import files
from jobtriage.sources.storage import materialize, run_concurrently
from jobtriage.sources.upserts import BUCKETS, UpsertTable

# Above this many jobs, their child keys span every bucket and are too large to broadcast.
MAX_LOOKED_UP_JOBS = 100_000
# Above this many keys, a lookup hits 95% of the buckets, so bucket pruning is not worth the extra pass.
MAX_BUCKETED_KEYS = 3 * BUCKETS


class FactStore:
    """Rule inputs for the latest revision of each job and child entity, stored in two narrow tables.

    A third table indexes children by every job they have ever referenced. Keywords are matched when a
    revision is merged, so a policy with different keywords requires a new store.
    """

    def __init__(self, spark: SparkSession, folder: str, policy: Policy) -> None:
        self.spark = spark
        self.folder = folder
        self.policy = policy
        self.jobs = UpsertTable(
            spark, f"{folder}/job_facts", JOB_KEY, precedence=REVISION
        )
        self.children = UpsertTable(
            spark, f"{folder}/child_facts", ENTITY_KEY, precedence=REVISION
        )
        self.links = UpsertTable(
            spark, f"{folder}/job_children", (*ENTITY_KEY, "job_id"), found_by=JOB_KEY
        )

    def merge(self, incoming: JobFactTables, version: int) -> JobFactTables:
        """Upsert the incoming revisions and return the rows written."""
        self.require_same_wording()
        jobs = get_latest_revisions(
            incoming.jobs.selectExpr(*JOB_KEY, REVISION, *RULE_FACTS), JOB_KEY
        )
        children = get_latest_revisions(incoming.children.drop("loaded_ts"), ENTITY_KEY)

        def upsert_children() -> DataFrame:
            upserted = self.children.upsert(children, version)
            self.links.upsert(
                upserted.filter("job_id IS NOT NULL").selectExpr(*self.links.keys),
                version,
            )
            return upserted

        upserts = [lambda: self.jobs.upsert(jobs, version), upsert_children]
        return JobFactTables(*run_concurrently(self.spark, upserts), self.policy)

    def whole(self) -> JobFactTables:
        """Return the fact tables for all jobs."""
        return JobFactTables(self.jobs.history(), self.children.history(), self.policy)

    def affected_by(self, merged: JobFactTables) -> JobFactTables:
        """Return the fact tables for jobs referenced by any revision of the newly merged entities.

        Reassigning a child also affects its previous job. Children are therefore looked up by every job
        they have ever referenced. All their revisions are returned, but only the latest is used downstream.

        Above `MAX_LOOKED_UP_JOBS`, that lookup would add a full shuffle of the link and child tables.
        All children are returned instead, as those of other jobs do not affect the result.
        """
        incoming = merged.children.dropna(subset=ENTITY_KEY)
        incoming_keys = broadcast_if_small(incoming.selectExpr(*ENTITY_KEY))
        # The latest version holds the incoming rows themselves. This filter prunes its scan from the plan.
        is_prior_version = f"_version < {self.children.versions()[-1]}"
        prior_rows = _read_rows_for_keys(
            self.children, incoming_keys, incoming.count()
        ).filter(is_prior_version)
        job_keys = union_all(
            df.selectExpr(*JOB_KEY) for df in (prior_rows, incoming, merged.jobs)
        ).distinct()
        job_keys = broadcast_if_small(materialize(job_keys))
        job_count = job_keys.count()
        jobs = _read_rows_for_keys(self.jobs, job_keys, job_count)
        if job_count > MAX_LOOKED_UP_JOBS:
            return JobFactTables(jobs, self.children.history(), self.policy)
        links = _read_rows_for_keys(self.links, job_keys, job_count)
        child_keys = materialize(links.selectExpr(*ENTITY_KEY).distinct())
        children = _read_rows_for_keys(
            self.children, broadcast_if_small(child_keys), job_count
        )
        return JobFactTables(jobs, children, self.policy)

    def require_same_wording(self) -> None:
        """Raise `ValueError` if the policy's keywords differ from those used to build the store."""
        keywords_path = f"{self.folder}/_fact_wording"
        keywords = repr(
            (sorted(self.policy.emergency_words), sorted(self.policy.demo_words))
        )
        if not self.jobs.exists():
            files.write_text(self.spark, keywords_path, keywords)
        elif files.read_text(self.spark, keywords_path) != keywords:
            raise ValueError(
                f"the facts in {self.folder} rest on other words; use a new folder"
            )


def _read_rows_for_keys(
    table: UpsertTable, keys: DataFrame, approx_key_count: int
) -> DataFrame:
    """Read the rows matching the given distinct keys. `approx_key_count` affects only the query plan."""
    if approx_key_count <= MAX_BUCKETED_KEYS:
        return table.history(keys=keys)
    df = table.history()
    return df.join(keys, table.found_by).selectExpr(*df.columns)
