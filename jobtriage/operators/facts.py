"""Extract the facts needed for triage from the five entity tables.

Rows are projected to facts right after the scan, where free text is reduced to flags so it is never
shuffled. The four child entity types share one schema, so a single aggregation handles them all.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from jobtriage.functions import documents
from jobtriage.functions.keys import JOB_KEY
from jobtriage.functions.sql import to_select_exprs, array_of
from jobtriage.functions.text import clean_text, joined, lower_text, contains_any
from jobtriage.operators.joins import make_account_join
from jobtriage.operators.revisions import (
    REVISION,
    Tables,
    entity_key,
    filter_flagged_latest,
    filter_loaded_between,
)
from jobtriage.operators.tables import union_all
from jobtriage.policy import DEFAULT_POLICY, Policy
from jobtriage.sources.schemas import (
    APPOINTMENT,
    ESTIMATE,
    INVOICE,
    JOB,
    MONEY_TYPE,
    QUOTE,
    TIMESTAMP_TYPE,
)
from jobtriage.vocabulary import KNOWN_JOB_STATUSES

CLEAN_STATUS = clean_text("status")

# The status is also encoded as an integer, so queries that need no other strings have fixed-width rows
# and Spark can use hash aggregation instead of sort aggregation. This expression decodes it.
KNOWN_STATUS = f"{array_of(['other', *KNOWN_JOB_STATUSES])}[status_code]"

# The job facts that the rules depend on.
RULE_FACTS = (
    "status_code",
    "status_is_padded",
    "job_created_timestamp",
    "last_job_event_ts",
    "has_demo_wording",
    "reports_emergency",
)

# The shared child schema, with defaults for facts that do not apply to an entity type.
_NULL_FACTS = {
    "total": f"CAST(NULL AS {MONEY_TYPE})",
    "sent_ts": f"CAST(NULL AS {TIMESTAMP_TYPE})",
    "open_since": f"CAST(NULL AS {TIMESTAMP_TYPE})",
    "visit_ts": f"CAST(NULL AS {TIMESTAMP_TYPE})",
    "marks_demo": "false",
    "is_draft": "false",
    "is_sent": "false",
    "was_sent": "false",
    "is_at_risk": "false",
    "is_open": "false",
    "is_approved": "false",
    "is_overdue": "false",
    "has_payment": "false",
    "is_settled": "false",
    "is_completed": "false",
}

CHILD_FACTS = {
    QUOTE: {
        "total": "total",
        "sent_ts": f"if({documents.QUOTE_WAS_SENT}, issued_timestamp, NULL)",
        "open_since": documents.QUOTE_OPEN_SINCE,
        "marks_demo": "job_is_demo IS TRUE",
        "is_draft": documents.QUOTE_IS_DRAFT,
        "is_sent": documents.QUOTE_IS_SENT,
        "was_sent": documents.QUOTE_WAS_SENT,
        "is_at_risk": documents.QUOTE_IS_AT_RISK,
        "is_open": documents.QUOTE_IS_OPEN,
        "is_approved": documents.QUOTE_IS_APPROVED,
    },
    INVOICE: {
        "total": "total",
        "sent_ts": f"if({documents.INVOICE_WAS_SENT}, issued_timestamp, NULL)",
        "is_draft": documents.INVOICE_IS_DRAFT,
        "is_sent": documents.INVOICE_IS_SENT,
        "is_at_risk": documents.INVOICE_IS_AT_RISK,
        "is_overdue": documents.INVOICE_IS_OVERDUE,
        "has_payment": documents.INVOICE_HAS_PAYMENT,
        "is_settled": documents.INVOICE_IS_SETTLED,
    },
    APPOINTMENT: {
        "visit_ts": "start_date",
        "marks_demo": "job_is_demo IS TRUE",
        "is_completed": f"contains({lower_text('last_appt_event_type')}, 'completed')",
    },
    ESTIMATE: {
        "marks_demo": "job_is_demo IS TRUE",
    },
}


def emergency_condition(policy: Policy) -> str:
    """Return the SQL predicate that rules and alerts use to detect emergency keywords in a job."""
    return contains_any(
        joined("job_description", "job_title", " "), policy.emergency_words
    )


def extract_job_facts(jobs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Extract facts from each row of the job table, log or stream."""
    fact_exprs = {
        "status": "status",
        "job_title": "job_title",
        "lead_source": "lower(coalesce(lead_source, 'unknown'))",
        "status_code": f"array_position({array_of(KNOWN_JOB_STATUSES)}, {CLEAN_STATUS})",
        "status_is_padded": f"{CLEAN_STATUS} != {lower_text('status')}",
        "job_created_timestamp": "job_created_timestamp",
        "last_job_event_ts": "last_job_event_ts",
        "has_customer": "customer_id IS NOT NULL",
        "has_demo_wording": contains_any(
            joined("job_title", "job_description", ""), policy.demo_words
        ),
        "reports_emergency": emergency_condition(policy),
        # This feature concatenates the title first, so it can differ when a phrase spans both fields.
        "has_emergency_language": contains_any(
            joined("job_title", "job_description", " "), policy.emergency_words
        ),
    }
    return jobs.selectExpr(*JOB_KEY, *_log_columns(jobs), *to_select_exprs(fact_exprs))


def extract_child_facts(tables: Tables) -> DataFrame:
    """Extract facts from each row of the child tables, logs or streams and union the results."""
    children = {entity: df for entity, df in tables.items() if entity != JOB}
    if len({tuple(_log_columns(df)) for df in children.values()}) > 1:
        raise ValueError(
            "the child tables must be all revision logs or all plain tables"
        )
    return union_all(
        df.selectExpr(
            *entity_key(entity),
            "job_id",
            *_log_columns(df),
            f"{entity.event_column} AS last_event_ts",
            *to_select_exprs(_NULL_FACTS | CHILD_FACTS[entity]),
        )
        for entity, df in children.items()
    )


def _log_columns(df: DataFrame) -> list[str]:
    return [name for name in (REVISION, "loaded_ts") if name in df.columns]


@dataclass(frozen=True)
class JobFactTables:
    """Fact tables for jobs and their child entities. If an entity has several rows, the highest-ranked is used."""

    jobs: DataFrame
    children: DataFrame
    policy: Policy = DEFAULT_POLICY

    @classmethod
    def of(cls, tables: Tables, policy: Policy = DEFAULT_POLICY) -> JobFactTables:
        """Build fact tables from all rows, ignoring the latest-state flag."""
        return cls(
            extract_job_facts(tables[JOB], policy), extract_child_facts(tables), policy
        )

    @classmethod
    def current(cls, tables: Tables, policy: Policy = DEFAULT_POLICY) -> JobFactTables:
        """Build fact tables from the rows that the warehouse flags as latest."""
        return cls.of(
            {entity: filter_flagged_latest(df) for entity, df in tables.items()}, policy
        )

    @classmethod
    def known_on(
        cls, logs: Tables, as_of: date, policy: Policy = DEFAULT_POLICY
    ) -> JobFactTables:
        """Build point-in-time fact tables from the rows loaded before the start of `as_of`."""
        filtered_logs = {
            entity: filter_loaded_between(log, None, as_of)
            for entity, log in logs.items()
        }
        return cls.of(filtered_logs, policy)

    def with_accounts(self, accounts: DataFrame) -> JobFactTables:
        """Left join account columns onto each job, leaving them null if no account matches.

        This is the only join that does not use the job key. Running it while job rows are narrow
        avoids shuffling the wide job state.
        """
        return replace(self, jobs=make_account_join(accounts, "left")(self.jobs))
