"""Account engagement metrics from front-end events. Each row counts as one event, including duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from jobtriage.functions.sql import (
    to_select_exprs,
    columns,
    case_when,
    literal,
    is_in,
    safe_divide,
)
from jobtriage.operators.tables import tabulate
from jobtriage.sources.storage import materialize
from jobtriage.vocabulary import ACTION_CATEGORIES, COLD

ACTION_VELOCITY = (
    "fe_total_action_count / (datediff(last_action_date, first_action_date) + 1)"
)

# Maps each band's label to the minimum event count of an account in that band.
ENGAGEMENT_BANDS = {"0": 0, "1-9": 1, "10-99": 10, "100-999": 100, "1000+": 1000}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def category_count_exprs(
    categories: Sequence[str] = ACTION_CATEGORIES,
) -> dict[str, str]:
    """Build one count expression per action category, named like `fe_quote_sent_count`."""
    return {
        f"fe_{name.lower().replace(' ', '_')}_count": f"count_if(action_category = {literal(name)})"
        for name in categories
    }


def measure_engagement(
    events: DataFrame, as_of: date, by_category: bool = False
) -> DataFrame:
    """Compute each account's event count, distinct categories, recency, velocity and optional category counts."""
    agg_exprs = {
        "fe_total_action_count": "count(*)",
        "fe_distinct_action_categories": "count(DISTINCT action_category)",
        "first_action_date": "min(action_date)",
        "last_action_date": "max(action_date)",
        **(category_count_exprs() if by_category else {}),
    }
    derived_exprs = {
        "fe_days_since_last_action": f"bigint(datediff({literal(as_of)}, last_action_date))",
        "fe_action_velocity": ACTION_VELOCITY,
    }
    return _aggregate_by_account(events, agg_exprs).selectExpr(
        "*", *to_select_exprs(derived_exprs)
    )


def pivot_categories(
    events: DataFrame, categories: Sequence[str] = ACTION_CATEGORIES
) -> DataFrame:
    """Count each account's events per listed category, with all remaining events in `fe_other_count`."""
    other_count = f"count_if(({is_in('action_category', categories)}) IS NOT TRUE)"
    return _aggregate_by_account(
        events, {**category_count_exprs(categories), "fe_other_count": other_count}
    )


def _aggregate_by_account(events: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
    return (
        events.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(*columns(agg_exprs))
    )


def count_by_category(events: DataFrame) -> DataFrame:
    """Count events per action category, using exact string matching."""
    return (
        events.filter("action_category IS NOT NULL")
        .groupBy("action_category")
        .agg(*columns({"events": "count(*)"}))
    )


def activity_histogram(events: DataFrame, bins: int = 25) -> DataFrame:
    """Build an equal-width histogram of event counts per account, with the exact median.

    Each bin includes its lower edge, and the last also includes its upper edge. Returns no rows if
    there are no accounts.
    """
    # N events produce fewer than sqrt(2N) distinct counts, which keeps the exact median cheap.
    frequencies_df = materialize(
        _aggregate_by_account(events, {"events": "count(*)"})
        .groupBy("events")
        .agg(*columns({"accounts": "count(*)"}))
    )
    low, high, median = frequencies_df.selectExpr(
        "coalesce(min(events), 0)",
        "coalesce(max(events), 0)",
        "percentile(events, 0.5, accounts)",
    ).first()
    if low < high:
        # Use integer arithmetic so that a count on a bin edge always falls in the upper bin.
        bin_expr = f"least((events - {low}) * {bins} DIV {high - low} + 1, {bins})"
    else:
        low, high, bin_expr = low - 0.5, high + 0.5, str(bins // 2 + 1)
    edges = [low + (high - low) * step / bins for step in range(bins + 1)]
    row_exprs = (
        {
            "bin": literal(bin_number),
            "bin_low": literal(edges[bin_number - 1]),
            "bin_high": literal(edges[bin_number]),
            "accounts": f"sum(if(bin = {bin_number}, accounts, 0))",
            "median_events": f"double({literal(median)})",
        }
        for bin_number in range(1, bins + 1)
    )
    binned_df = frequencies_df.selectExpr("accounts", f"{bin_expr} AS bin")
    return tabulate(binned_df, row_exprs).filter("accounts IS NOT NULL")


def compute_event_gaps(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Compute the mean and maximum time between each account's consecutive events, in seconds.

    Gaps are computed within time buckets and then between them, so a high-volume account is never
    sorted in a single task. The mean needs no sort: it is the total span divided by the number of gaps.

    Each task collects a bucket's distinct timestamps before the shuffle, so it shuffles each timestamp
    once regardless of duplicate rows, without repeating the account id for each one.
    """
    epoch_seconds = (
        "CAST(action_timestamp - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6))"
    )
    gaps = "zip_with(times, slice(times, 2, size(times)), (earlier, later) -> later - earlier)"
    span_exprs = {
        "first": "times[0]",
        "last": "element_at(times, -1)",
        "longest": f"coalesce(array_max({gaps}), 0)",
    }
    buckets_df = (
        events.filter("account_id IS NOT NULL AND action_timestamp IS NOT NULL")
        .selectExpr("account_id", f"bigint({epoch_seconds} * 1000000) AS micros")
        .selectExpr("*", f"micros DIV {bucket_seconds * 1_000_000} AS block")
        .groupBy("account_id", "block")
        .agg(
            *columns({"events": "count(*)", "times": "sort_array(collect_set(micros))"})
        )
        .selectExpr("account_id", "events", *to_select_exprs(span_exprs))
    )
    return _merge_spans(buckets_df, ["account_id"]).selectExpr(
        "account_id",
        "events",
        f"{safe_divide('last - first', 'events - 1')} / 1e6 AS mean_gap_seconds",
        "if(events > 1, longest / 1e6, NULL) AS max_gap_seconds",
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge disjoint time spans per key, keeping the `longest` gap within or between them."""
    gap = f"first - lag(last) OVER (PARTITION BY {', '.join(keys)} ORDER BY first)"
    agg_exprs = {
        "events": "sum(events)",
        "first": "min(first)",
        "last": "max(last)",
        "longest": "max(greatest(longest, gap))",
    }
    return (
        spans.selectExpr("*", f"{gap} AS gap").groupBy(*keys).agg(*columns(agg_exprs))
    )


def estimate_active_accounts(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct active accounts over trailing windows, for each date that has events.

    Events are scanned once into daily HyperLogLog sketches. Only the sketches are replicated to later dates.
    """
    # Hash account ids first because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(account_id), {SKETCH_BITS})"
    daily_df = (
        events.filter("account_id IS NOT NULL AND action_date IS NOT NULL")
        .groupBy("action_date")
        .agg(*columns({"events": "count(*)", "accounts": sketch_expr}))
    )
    active_exprs = {
        f"active_{days}d": f"hll_sketch_estimate(hll_union_agg(if(age < {days}, accounts, NULL)))"
        for days in window_days
    }
    return (
        daily_df.selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .selectExpr(
            "date_add(action_date, age) AS action_date", "age", "events", "accounts"
        )
        .groupBy("action_date")
        .agg(*columns({"events": "max(events) FILTER (WHERE age = 0)", **active_exprs}))
        .filter("events IS NOT NULL")
    )


def cold_share_by_band(labelled_jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of cold jobs per engagement band, both pooled and averaged over accounts."""
    agg_exprs = {"jobs": "count(*)", "cold": f"count_if(v1_category = {literal(COLD)})"}
    band_expr = case_when(
        (f"coalesce(events, 0) >= {min_events}", literal(label))
        for label, min_events in reversed(ENGAGEMENT_BANDS.items())
    )
    accounts = (
        labelled_jobs.groupBy("account_id")
        .agg(*columns(agg_exprs))
        .join(
            _aggregate_by_account(events, {"events": "count(*)"}), "account_id", "left"
        )
        .selectExpr("jobs", "cold", f"{band_expr} AS band")
    )

    def build_row_exprs(label: str) -> dict[str, str]:
        band_filter = f"FILTER (WHERE band = {literal(label)})"
        return {
            "band": literal(label),
            "accounts": f"count(*) {band_filter}",
            "jobs": f"coalesce(sum(jobs) {band_filter}, 0)",
            "cold_count": f"coalesce(sum(cold) {band_filter}, 0)",
            "cold_share": safe_divide(
                f"sum(cold) {band_filter}", f"sum(jobs) {band_filter}"
            ),
            "mean_account_cold_share": f"avg(cold / jobs) {band_filter}",
        }

    return tabulate(accounts, map(build_row_exprs, ENGAGEMENT_BANDS))
