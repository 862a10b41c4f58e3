"""Builders for small test source tables. All accounts, jobs and amounts are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from jobtriage.operators.scoring import INTERCEPT, SCORECARD_INPUTS
from jobtriage.sources import schemas
from jobtriage.sources.schemas import (
    APPOINTMENT,
    ENTITIES,
    ESTIMATE,
    INVOICE,
    JOB,
    QUOTE,
    Entity,
)
from jobtriage.vocabulary import ACTION_CATEGORIES, CATEGORIES, WEIGHT_COLUMNS

AS_OF = datetime(2026, 3, 23)

TABLES = (
    *(entity.log for entity in ENTITIES),
    schemas.EVENTS,
    schemas.STORED_LABELS,
    schemas.COHORT,
    schemas.INVOICE_LINES,
    schemas.MODEL_WEIGHTS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(12,7)": pa.decimal128(12, 7),
}


def ago(days: float, microseconds: int = 0) -> datetime:
    return AS_OF - timedelta(days=days, microseconds=microseconds)


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    """Write rows to one Parquet file using the source table's schema. Missing columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in schemas.SCHEMAS[table].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class Book:
    """Builds source tables row by row. Log rows default to revision 1, flagged as latest, a day before `AS_OF`."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = defaultdict(list)

    def add(self, table: str, **values) -> Book:
        self.rows[table].append(values)
        return self

    def revision(self, entity: Entity, job_id: int | None, **values) -> Book:
        defaults = {
            entity.id_column: len(self.rows[entity.log]) + 1,
            "account_id": "A",
            "job_id": job_id,
            entity.event_column: ago(values.pop("idle", 1)),
            "entity_revision": 1,
            "is_last_entity_revision": True,
            "loaded_ts": ago(1),
        }
        return self.add(entity.log, **(defaults | values))

    def job(self, job_id: int, age: float | None = 20, **values) -> Book:
        created_ts = None if age is None else ago(age)
        defaults = {
            "status": "New",
            "job_title": "fence repair",
            "job_created_timestamp": created_ts,
        }
        return self.revision(JOB, job_id, entity_id=job_id, **(defaults | values))

    def quote(self, job_id: int | None, status: str | None = "Sent", **values) -> Book:
        return self.revision(QUOTE, job_id, quote_status=status, **values)

    def invoice(
        self, job_id: int | None, status: str | None = "Sent", **values
    ) -> Book:
        return self.revision(INVOICE, job_id, invoice_status=status, **values)

    def appointment(
        self, job_id: int | None, event_type: str | None = "Scheduled", **values
    ) -> Book:
        return self.revision(
            APPOINTMENT, job_id, last_appt_event_type=event_type, **values
        )

    def estimate(self, job_id: int | None, **values) -> Book:
        return self.revision(ESTIMATE, job_id, **values)

    def write(self, folder: Path) -> str:
        for table in TABLES:
            write_rows(table, self.rows[table], folder / f"{table}.parquet")
        return str(folder)

    def land(self, folder: Path, row_slice: slice = slice(None)) -> str:
        """Append a slice of each table's rows as a new Parquet file in that table's folder."""
        for table in TABLES:
            file_index = len(list((folder / table).glob("*")))
            write_rows(
                table,
                self.rows[table][row_slice],
                folder / table / f"{file_index}.parquet",
            )
        return str(folder)


# Skewed so that one account has about half of the rows. The last two sort differently in UTF-16 and UTF-8.
_ACCOUNTS = ["big"] * 7 + ["a", "A", "a ", "it's ${x}\\", "é|1", "\uffee", "\U0001f527"]
_DAYS = [
    -2,
    -1,
    0,
    1,
    2,
    3,
    4,
    7,
    8,
    13,
    14,
    15,
    29,
    30,
    31,
    59,
    60,
    61,
    90,
    200,
    365,
    366,
    500,
]
_TEXTS = ["fence", "roof", "gate", "tap", "", "LEAK", "no hot", "water", "de", "mo"]
_TEXTS += ['a,"b"\\', " x\r\ny\rz\n", "Größe 请 👍", "deck " * 3000 + "burst"]
_CHOICES = {
    "status": "New,New,new,Quoted,Confirmed,Confirmed\t,Scheduled,Scheduled,Work Completed,"
    "Invoiced,Paid,DONE, Done ,\u2003completed\xa0,Cancelled,On Hold,",
    "lead_source": "direct,DIRECT,marketplace,o'brien ${ads}\\,repeat,unknown,, direct ,van",
    "quote_status": "Draft,created,Sent,Sent,ISSUED, Sent,Approved,Rejected,Expired,",
    "invoice_status": "Draft,Created,Sent,issued,OVERDUE,Paid,Paid\t,Void,",
    "last_appt_event_type": "Scheduled,Scheduled,Cancelled,VisitCompleted,Not Completed,",
    "action_category": ",".join([*ACTION_CATEGORIES, "quote sent", "Note Added ", ""]),
}
_AMOUNTS = ["0", "0.01", "-40.50", "100", "100", "250.75", "1999.99", "123456789.12"]

# Raw field values for imported invoice lines, many of them deliberately malformed.
_ID_FIELDS = [
    "1",
    "22",
    "007",
    '"5"',
    "9223372036854775807",
    "9223372036854775808",
    "-1",
    " 1",
    "",
]
_TIME_FIELDS = [
    "2026-02-28",
    "2026-02-30",
    "0000-00-00",
    "2025-10-05 02:30:00",
    "31/01/2026",
    "",
]
_TIME_FIELDS += [
    "2026-01-01T00:10:00+10:30",
    "2026-01-01 23:59:59-03:30",
    "2026-01-01T24:00:00Z",
]
_LINE_FIELDS = {
    "bigint": _ID_FIELDS,
    "string": [
        "Sent",
        "A",
        '"x, y"',
        '"say ""hi"""',
        "a\\",
        '"b\\"',
        " pad ",
        '""',
        "",
    ],
    "boolean": ["true", "FALSE", "True", "yes", "1", ""],
    schemas.MONEY_TYPE: [
        "10",
        "-3.5",
        '"640.25"',
        "1.234",
        '"1,250.00"',
        "1e3",
        "9" * 16,
        "9" * 17,
        "",
    ],
    schemas.TIMESTAMP_TYPE: _TIME_FIELDS,
}


def make_random_book(seed: int, n_ids: int = 60) -> Book:
    """Generate random rows constrained only by the source guarantees, with boundary values for every threshold."""
    rng, builder = random.Random(seed), Book()

    def random_timestamp() -> datetime:
        return ago(rng.choice(_DAYS), rng.choice([0, 0, 1, -1, 5_400_250_000]))

    def random_id() -> int:
        return rng.randrange(n_ids) + rng.choice([0] * 9 + [2**40])

    def random_value(column: str, dtype: str):
        generators = {
            "string": lambda: rng.choice(
                _CHOICES[column].split(",") if column in _CHOICES else _TEXTS
            ),
            "int": lambda: rng.randrange(9),
            "bigint": random_id,
            "boolean": lambda: rng.random()
            < (0.03 if column == "job_is_demo" else 0.3),
            "date": lambda: random_timestamp().date(),
            schemas.MONEY_TYPE: lambda: Decimal(rng.choice(_AMOUNTS)),
            schemas.TIMESTAMP_TYPE: random_timestamp,
        }
        return None if rng.random() < 0.15 else generators[dtype]()

    def add_random_row(table: str, **overrides) -> None:
        row = {
            column: random_value(column, dtype)
            for column, dtype in schemas.SCHEMAS[table].items()
        }
        for _ in range(rng.choice([1, 1, 1, 2])):
            builder.add(table, **(row | overrides))

    def random_keys(count: int) -> list[tuple[str, int]]:
        return sorted({(rng.choice(_ACCOUNTS), random_id()) for _ in range(count)})

    for entity, count in zip(
        ENTITIES, (16 * n_ids, 6 * n_ids, 4 * n_ids, 2 * n_ids, 2 * n_ids)
    ):
        for account_id, entity_id in random_keys(count):
            for revision in rng.sample(range(1, 12), rng.choice([1, 2, 3, 7])):
                revision_fields = {
                    "entity_revision": revision,
                    "is_last_entity_revision": rng.random() < 0.6,
                }
                id_fields = {entity.id_column: entity_id, "entity_id": entity_id}
                add_random_row(
                    entity.log,
                    account_id=account_id,
                    loaded_ts=random_timestamp(),
                    **id_fields,
                    **revision_fields,
                )
    for account_id, job_id in random_keys(14 * n_ids):
        category = rng.choice([*CATEGORIES, *CATEGORIES, "urgent", "Unsure", None])
        add_random_row(
            schemas.STORED_LABELS,
            account_id=account_id,
            job_id=job_id,
            v1_category=category,
        )
    for _ in range(8 * n_ids):
        add_random_row(
            schemas.EVENTS,
            account_id=rng.choice([*_ACCOUNTS[:-1], "no jobs", "", None]),
        )
    builder.add(schemas.EVENTS, account_id="undated")
    builder.add(schemas.EVENTS, account_id="once", action_timestamp=ago(1))
    for account_id in ("big", "big", "a", "no jobs", "absent"):
        builder.add(schemas.COHORT, account_id=account_id)
    for feature in (INTERCEPT, *SCORECARD_INPUTS[:-1], "quote_count"):
        scale = 100 if feature.startswith("days") else 10
        weights = {
            column: Decimal(rng.randrange(-3, 4)) / scale for column in WEIGHT_COLUMNS
        }
        builder.add(schemas.MODEL_WEIGHTS, feature=feature, **weights)
    for line_id in range(6 * n_ids):
        fields = [rng.choice(_LINE_FIELDS[dtype]) for dtype in INVOICE.columns.values()]
        fields = rng.choice(
            [fields] * 8 + [fields[:-1], [*fields, ""], list(INVOICE.columns), []]
        )
        line_text = None if line_id % 50 == 0 else ",".join(fields)
        builder.add(
            schemas.INVOICE_LINES,
            line_id=line_id,
            file_name=rng.choice("aAb"),
            line_text=line_text,
        )
    for rows in builder.rows.values():
        rng.shuffle(rows)
    return builder
