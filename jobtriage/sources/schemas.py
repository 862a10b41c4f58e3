"""Schemas of the source tables. All timestamps are UTC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

Schema = Mapping[str, str]

TIMESTAMP_TYPE = "timestamp_ntz"
MONEY_TYPE = "decimal(18,2)"

# Metadata columns that a revision log adds to the entity's schema.
REVISION_COLUMNS = {
    "entity_revision": "int",
    "is_last_entity_revision": "boolean",
    "loaded_ts": TIMESTAMP_TYPE,
}


@dataclass(frozen=True)
class Entity:
    """An entity type in the source data: a job or one of its four child entities."""

    name: str
    event_column: str
    columns: Schema = field(compare=False, repr=False)

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def key(self) -> tuple[str, str]:
        return ("account_id", self.id_column)

    @property
    def log(self) -> str:
        """Name of the revision log table, which has one row per change."""
        return f"{self.name}_revisions"

    @property
    def table(self) -> str:
        """Name of the snapshot table, which has one row per entity."""
        return f"{self.name}s"


JOB = Entity(
    name="job",
    event_column="last_job_event_ts",
    columns={
        "entity_id": "bigint",
        "account_id": "string",
        "job_id": "bigint",
        "job_title": "string",
        "job_description": "string",
        "job_created_timestamp": TIMESTAMP_TYPE,
        "lead_source": "string",
        "lead_id": "bigint",
        "status": "string",
        "customer_id": "bigint",
        "customer_source": "string",
        "last_job_event_ts": TIMESTAMP_TYPE,
        "last_job_event_type": "string",
    },
)

QUOTE = Entity(
    name="quote",
    event_column="last_quote_event_ts",
    columns={
        "quote_id": "bigint",
        "account_id": "string",
        "job_id": "bigint",
        "issued_timestamp": TIMESTAMP_TYPE,
        "valid_until_timestamp": TIMESTAMP_TYPE,
        "is_approved": "boolean",
        "is_deleted": "boolean",
        "total": MONEY_TYPE,
        "quote_status": "string",
        "is_finalized": "boolean",
        "job_is_demo": "boolean",
        "last_quote_event_ts": TIMESTAMP_TYPE,
    },
)

INVOICE = Entity(
    name="invoice",
    event_column="last_invoice_event_ts",
    columns={
        "invoice_id": "bigint",
        "account_id": "string",
        "job_id": "bigint",
        "issued_timestamp": TIMESTAMP_TYPE,
        "paid_timestamp": TIMESTAMP_TYPE,
        "due_timestamp": TIMESTAMP_TYPE,
        "total": MONEY_TYPE,
        "invoice_status": "string",
        "is_finalized": "boolean",
        "is_overdue": "boolean",
        "invoice_type": "string",
        "last_invoice_event_ts": TIMESTAMP_TYPE,
    },
)

APPOINTMENT = Entity(
    name="appointment",
    event_column="last_appt_event_ts",
    columns={
        "appointment_id": "bigint",
        "account_id": "string",
        "job_id": "bigint",
        "start_date": TIMESTAMP_TYPE,
        "end_date": TIMESTAMP_TYPE,
        "created_date": TIMESTAMP_TYPE,
        "job_is_demo": "boolean",
        "last_appt_event_ts": TIMESTAMP_TYPE,
        "last_appt_event_type": "string",
    },
)

ESTIMATE = Entity(
    name="estimate",
    event_column="last_estimate_event_ts",
    columns={
        "estimate_id": "bigint",
        "account_id": "string",
        "job_id": "bigint",
        "estimate_job_description": "string",
        "cost": MONEY_TYPE,
        "duration": "int",
        "estimate_created_ts": TIMESTAMP_TYPE,
        "estimate_updated_ts": TIMESTAMP_TYPE,
        "job_is_demo": "boolean",
        "last_estimate_event_ts": TIMESTAMP_TYPE,
        "last_estimate_event_type": "string",
    },
)

CHILD_ENTITIES = (QUOTE, INVOICE, APPOINTMENT, ESTIMATE)
ENTITIES = (JOB, *CHILD_ENTITIES)

EVENTS = "fe_actions"
STORED_LABELS = "job_labels"
RULE_LABELS = "v1_labels"
COHORT = "cohort_accounts"
INVOICE_LINES = "invoice_csv_lines"
MODEL_WEIGHTS = "model_weights"

_LABEL_COLUMNS = {"account_id": "string", "job_id": "bigint", "v1_category": "string"}

SCHEMAS: Mapping[str, Schema] = {
    **{entity.log: {**entity.columns, **REVISION_COLUMNS} for entity in ENTITIES},
    **{entity.table: entity.columns for entity in ENTITIES},
    EVENTS: {
        "account_id": "string",
        "action_timestamp": TIMESTAMP_TYPE,
        "action_date": "date",
        "event_name": "string",
        "action_category": "string",
    },
    STORED_LABELS: _LABEL_COLUMNS,
    RULE_LABELS: _LABEL_COLUMNS,
    COHORT: {"account_id": "string"},
    INVOICE_LINES: {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    MODEL_WEIGHTS: {
        "feature": "string",
        "no_action": "decimal(12,7)",
        "cold": "decimal(12,7)",
        "follow_up": "decimal(12,7)",
        "urgent": "decimal(12,7)",
    },
}

# Columns that are read only if present in the source table.
OPTIONAL_COLUMNS: Mapping[str, Schema] = dict.fromkeys(
    (STORED_LABELS, RULE_LABELS), {"v1_money_at_risk": "decimal(28,2)"}
)

# Tables with a free-text column, which may contain line breaks.
FREE_TEXT_TABLES = (JOB.log, JOB.table, ESTIMATE.log, ESTIMATE.table, INVOICE_LINES)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
