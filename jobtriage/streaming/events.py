"""Streaming jobs that aggregate front-end events into account engagement and daily counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtriage.functions.sql import to_select_exprs, columns
from jobtriage.operators.engagement import ACTION_VELOCITY
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import EVENTS
from jobtriage.sources.storage import Folder
from jobtriage.sources.streams import DEFAULT_BATCH_BYTES
from jobtriage.streaming.job import StreamJob, upsert_running_totals


class _EventTotals(StreamJob):
    """Maintains running `totals` and an exact distinct count of `member` values for each key.

    Streaming does not support distinct aggregations, and a set per key would grow unbounded in a single
    state row. Instead, the state has one small row per key and one per (key, member) pair. Each micro-batch
    emits its updated rows, and members seen for the first time increment the stored count.
    """

    inputs = (EVENTS,)
    output_mode = "update"

    table_name: str
    keys: Mapping[str, str]
    totals: Mapping[str, str]
    member: str
    member_count: str
    derived: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: Folder = None) -> None:
        super().__init__(spark, folder)
        self.table = self._table(self.table_name, list(self.keys))

    def prepare(self, events: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
        column_exprs = {**self.keys, "batch": "current_timestamp()"}
        keyed_events = events.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        )
        by_key = list(self.keys)
        by_member = [*self.keys, self.member]
        flag_exprs = {
            "is_total": f"grouping({self.member}) = 1",
            "is_new": "min(batch) = max(batch)",
        }
        return (
            keyed_events.dropna(subset=by_key)
            .groupingSets([by_key, by_member], *by_member)
            .agg(*columns({**self.totals, **flag_exprs}))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = {
            name: f"max({name}) FILTER (WHERE is_total)" for name in self.totals
        }
        agg_exprs[self.member_count] = f"count({self.member}) FILTER (WHERE is_new)"
        updates = batch_df.groupBy(*self.keys).agg(*columns(agg_exprs))
        updates = updates.selectExpr("*", *to_select_exprs(self.derived))
        upsert_running_totals(self.table, updates, batch_id, add=[self.member_count])

    def result(self) -> DataFrame:
        return self.table.read()


class AccountEngagement(_EventTotals):
    """Maintains `account_engagement`: action and category counts, date range and velocity per account."""

    table_name = "account_engagement"
    keys = {"account_id": "account_id"}
    totals = {
        "fe_total_action_count": "count(*)",
        "first_action_date": "min(action_date)",
        "last_action_date": "max(action_date)",
    }
    member = "action_category"
    member_count = "fe_distinct_action_categories"
    derived = {"fe_action_velocity": ACTION_VELOCITY}


class DailyActionCounts(_EventTotals):
    """Maintains `daily_action_counts`: event and distinct account counts per UTC day and category."""

    table_name = "daily_action_counts"
    keys = {"event_day": "date(action_timestamp)", "action_category": "action_category"}
    totals = {"events": "count(*)"}
    member = "account_id"
    member_count = "accounts"


def stream_account_engagement(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update each account's stored engagement features from the event stream and return them."""
    return (
        AccountEngagement(spark, output)
        .catch_up(source, batch_bytes)
        .selectExpr(
            "account_id",
            "fe_total_action_count",
            "fe_distinct_action_categories",
            "first_action_date",
            "last_action_date",
            "fe_action_velocity",
        )
    )


def stream_daily_action_counts(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update the stored daily counts from the event stream, including late events, and return them."""
    return DailyActionCounts(spark, output).catch_up(source, batch_bytes)
