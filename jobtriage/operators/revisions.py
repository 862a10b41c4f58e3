"""Deduplicate revision logs from one row per change to one row per entity.

All deduplication uses aggregates. With map-side partial aggregation, an entity with many revisions
or duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField

from jobtriage.functions.dates import midnight_utc
from jobtriage.functions.keys import ENTITY_KEY, format_key
from jobtriage.functions.sql import (
    to_select_exprs,
    array_of,
    columns,
    case_when,
    literal,
)
from jobtriage.operators.tables import union_all
from jobtriage.sources.schemas import Entity

REVISION = "entity_revision"
IS_LAST = "is_last_entity_revision"
AS_OF_DATE = "as_of_date"

Tables = Mapping[Entity, DataFrame]


def filter_flagged_latest(df: DataFrame) -> DataFrame:
    """Return the rows flagged as latest by the warehouse, or all rows if the flag column is absent."""
    return df.filter(IS_LAST) if IS_LAST in df.columns else df


def filter_loaded_between(
    log_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return the rows loaded between midnight UTC on `start` (inclusive) and `end` (exclusive)."""
    if start is not None:
        log_df = log_df.filter(f"loaded_ts >= {midnight_utc(start)}")
    return log_df if end is None else log_df.filter(f"loaded_ts < {midnight_utc(end)}")


def get_latest_revisions(
    df: DataFrame, key_cols: Sequence[str], whole: bool = False
) -> DataFrame:
    """Deduplicate to the highest revision per key, or the latest event if there is no revision column.

    Rows with the same key and revision are duplicates, so columns can be aggregated independently.
    This lets Spark prune unused columns at the scan and use a hash aggregate when no string columns
    remain. If all columns are needed, aggregating the row as a struct with `whole=True` is cheaper.
    """
    order_by = REVISION
    if REVISION not in df.columns:
        event_ts_col = next(name for name in df.columns if name.endswith("_event_ts"))
        order_by = f"coalesce({event_ts_col}, {midnight_utc(date.min)})"
    agg_exprs = {
        field.name: _latest_value(field, order_by)
        for field in df.schema
        if field.name not in key_cols
    }
    grouped = df.groupBy(*key_cols)
    if whole:
        latest_row_expr = f"max_by(struct({', '.join(agg_exprs)}), {order_by})"
        latest_df = grouped.agg(*columns({"row": latest_row_expr})).selectExpr(
            *key_cols, "row.*"
        )
    else:
        latest_df = grouped.agg(*columns(agg_exprs))
    return latest_df.selectExpr(*df.columns)


def _latest_value(field: StructField, order_by: str) -> str:
    if field.name == order_by:
        return f"max({order_by})"
    if field.dataType == BooleanType() and not field.nullable:
        # Shuffles a single number, whereas `max_by` needs both the value and its revision.
        return f"max(if({field.name}, {order_by}, NULL)) <=> max({order_by})"
    return f"max_by({field.name}, {order_by})"


def explode_as_of_dates(log_df: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Explode each row into one row per `as_of_date` later than its load date."""
    exploded_df = log_df.selectExpr(
        "*", f"explode({array_of(as_of_dates)}) AS {AS_OF_DATE}"
    )
    return exploded_df.filter(f"date(loaded_ts) < {AS_OF_DATE}")


def get_current_rows(df: DataFrame, entity: Entity, whole: bool = False) -> DataFrame:
    """Return each entity's highest revision flagged as latest. Entities with no flagged row are dropped."""
    return get_latest_revisions(filter_flagged_latest(df), entity.key, whole)


def with_text_keys(df: DataFrame, entity: Entity) -> DataFrame:
    """Add `entity_key` and `job_key`."""
    key_exprs = {
        "entity_key": format_key(entity.id_column),
        "job_key": format_key("job_id"),
    }
    return df.selectExpr("*", *to_select_exprs(key_exprs))


def entity_key(entity: Entity) -> list[str]:
    """Return select expressions for the composite key that identifies an entity across all entity types."""
    return to_select_exprs(
        dict(zip(ENTITY_KEY, [literal(entity.name), "account_id", entity.id_column]))
    )


def audit_latest_flags(logs: Tables) -> DataFrame:
    """Return entities whose latest-revision flag is missing, stale or set on multiple revisions."""
    revisions_df = union_all(
        log_df.selectExpr(
            *entity_key(entity), REVISION, f"if({IS_LAST}, {REVISION}, NULL) AS marked"
        )
        for entity, log_df in logs.items()
    )
    agg_exprs = {
        "highest_revision": f"max({REVISION})",
        "highest_flagged": "max(marked)",
        "flagged_revisions": "count(DISTINCT marked)",
    }
    problem_expr = case_when(
        [
            ("flagged_revisions = 0", "'no_flag'"),
            ("highest_flagged < highest_revision", "'stale_flag'"),
            ("flagged_revisions > 1", "'several_flags'"),
        ]
    )
    return (
        revisions_df.groupBy(*ENTITY_KEY)
        .agg(*columns(agg_exprs))
        .selectExpr(*ENTITY_KEY, f"{problem_expr} AS problem", *agg_exprs)
        .filter("problem IS NOT NULL")
    )
