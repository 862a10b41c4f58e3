"""Derive history from the revision logs: status intervals, label transitions and daily money at risk."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from jobtriage.functions.dates import days_between, midnight_utc
from jobtriage.functions.keys import ENTITY_KEY, JOB_KEY
from jobtriage.functions.sql import to_select_exprs, columns, literal, money
from jobtriage.operators.exposure import EXPOSURE_TOTALS, add_amount_at_risk
from jobtriage.operators.facts import CLEAN_STATUS
from jobtriage.operators.revisions import (
    AS_OF_DATE,
    REVISION,
    get_latest_revisions,
    filter_loaded_between,
)
from jobtriage.operators.rules import RULE_OUTPUT_COLUMNS

# Revisions are 32-bit, so this bounds both the block size and the number of blocks per job.
REVISIONS_PER_BLOCK = 2**12


def build_status_intervals(
    job_log: DataFrame, as_of: date, revisions_per_block: int = REVISIONS_PER_BLOCK
) -> DataFrame:
    """Return one row per run of consecutive revisions with the same cleaned status (gaps and islands).

    Runs are found within blocks of revisions. Only the first and last run of each block are then merged
    across blocks, so a job with a very long history is never sorted in a single task.
    """
    revisions = job_log.selectExpr(
        *JOB_KEY,
        REVISION,
        f"floor({REVISION} / {revisions_per_block}) AS block",
        f"{CLEAN_STATUS} AS status_clean",
        "last_job_event_ts AS entered_ts",
    ).distinct()
    intervals = _merge_runs_across_blocks(_find_runs_within_blocks(revisions))
    end_ts = f"if(is_latest, {midnight_utc(as_of)}, left_ts)"
    return intervals.selectExpr(
        "*", f"{days_between('entered_ts', end_ts)} AS days_in_status"
    )


def _find_runs_within_blocks(revisions: DataFrame) -> DataFrame:
    block_partition = "PARTITION BY account_id, job_id, block"
    revision_window = f"({block_partition} ORDER BY {REVISION})"
    window_exprs = {
        "previous_status": f"lag(status_clean) OVER {revision_window}",
        "previous_revision": f"lag({REVISION}) OVER {revision_window}",
        "block_end": f"max({REVISION}) OVER ({block_partition})",
    }
    run_exprs = {
        "first_revision": REVISION,
        "last_revision": f"coalesce(lead(previous_revision) OVER {revision_window}, block_end)",
        "left_ts": f"lead(entered_ts) OVER {revision_window}",
        "opens_block": "previous_status IS NULL",
        "closes_block": f"lead({REVISION}) OVER {revision_window} IS NULL",
    }
    return (
        revisions.selectExpr("*", *to_select_exprs(window_exprs))
        .filter("previous_status IS DISTINCT FROM status_clean")
        .selectExpr(
            *JOB_KEY, "block", "status_clean", "entered_ts", *to_select_exprs(run_exprs)
        )
    )


def _merge_runs_across_blocks(runs: DataFrame) -> DataFrame:
    # Interior runs are already complete, so they stay partitioned by block.
    runs = runs.selectExpr("*", "if(opens_block OR closes_block, NULL, block) AS lane")
    run_window = "PARTITION BY account_id, job_id, lane ORDER BY first_revision"
    boundary_exprs = {
        "continues": f"opens_block AND status_clean <=> lag(status_clean) OVER ({run_window})",
        "is_continued": f"closes_block AND status_clean <=> lead(status_clean) OVER ({run_window})",
        "next_entered_ts": f"if(closes_block, lead(entered_ts) OVER ({run_window}), left_ts)",
        "is_latest": f"closes_block AND lead(first_revision) OVER ({run_window}) IS NULL",
    }
    interval_start = "if(continues, NULL, struct(first_revision, entered_ts))"
    return (
        runs.selectExpr("*", *to_select_exprs(boundary_exprs))
        .selectExpr(
            "*",
            f"last({interval_start}, true) OVER ({run_window} ROWS UNBOUNDED PRECEDING) AS start",
        )
        .filter("NOT is_continued")
        .selectExpr(
            *JOB_KEY,
            "start.first_revision",
            "last_revision",
            "status_clean",
            "start.entered_ts",
            "next_entered_ts AS left_ts",
            "is_latest",
        )
    )


def money_at_risk_by_day(
    quote_log: DataFrame, invoice_log: DataFrame, end_date: date, num_days: int
) -> DataFrame:
    """Compute total money at risk as known at the start of each of the `num_days` days up to `end_date`.

    Document amounts are converted to deltas, which are summed into a daily running total. This avoids
    replicating documents for every day, and no window partition holds more than `num_days` rows.
    """
    start_date = literal(end_date - timedelta(days=num_days - 1))
    revisions = filter_loaded_between(
        add_amount_at_risk(quote_log, invoice_log), None, end_date
    ).selectExpr(
        *ENTITY_KEY,
        f"greatest(date_add(date(loaded_ts), 1), {start_date}) AS {AS_OF_DATE}",
        REVISION,
        "amount",
    )
    document_window = f"PARTITION BY {', '.join(ENTITY_KEY)} ORDER BY {AS_OF_DATE}"
    deltas = (
        get_latest_revisions(revisions, [*ENTITY_KEY, AS_OF_DATE])
        .selectExpr(
            "*",
            f"max({REVISION}) OVER ({document_window} ROWS UNBOUNDED PRECEDING) AS highest",
        )
        .filter(f"{REVISION} = highest")
        .selectExpr(
            "entity_type",
            AS_OF_DATE,
            f"amount - lag(amount, 1, 0) OVER ({document_window}) AS change",
        )
    )
    date_spine = quote_log.sparkSession.range(num_days, numPartitions=1).selectExpr(
        "explode(array('quote', 'invoice')) AS entity_type",
        f"date_add({start_date}, int(id)) AS {AS_OF_DATE}",
        "0 AS change",
    )
    running_total = f"sum(change) OVER (PARTITION BY entity_type ORDER BY {AS_OF_DATE})"
    return (
        deltas.unionByName(date_spine)
        .groupBy("entity_type", AS_OF_DATE)
        .agg(*columns({"change": "sum(change)"}))
        .selectExpr("*", f"{running_total} AS amount")
        .groupBy(AS_OF_DATE)
        .agg(*columns(EXPOSURE_TOTALS))
    )


def count_category_transitions(
    labels_by_day: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Aggregate job counts and money at risk by category transition between consecutive `dates`."""
    # Loads are append-only, so a job present on one date is present on all later dates.
    job_window = f"OVER (PARTITION BY account_id, job_id ORDER BY {AS_OF_DATE})"
    return (
        labels_by_day.selectExpr(
            AS_OF_DATE,
            f"lag(v1_category, 1, 'Absent') {job_window} AS previous_category",
            "v1_category AS category",
            "v1_money_at_risk",
        )
        .filter(f"{AS_OF_DATE} > {literal(min(dates))}")
        .groupBy(AS_OF_DATE, "previous_category", "category")
        .agg(
            *columns(
                {"jobs": "count(*)", "money_at_risk": money("sum(v1_money_at_risk)")}
            )
        )
    )


def find_changed_labels(labels: DataFrame, stored_labels: DataFrame) -> DataFrame:
    """Return labels that are new or differ from the stored ones, with their `previous_category`."""
    rule_output = f"struct({', '.join(RULE_OUTPUT_COLUMNS)})"
    return (
        labels.join(
            stored_labels.selectExpr(*JOB_KEY, f"{rule_output} AS stored"),
            list(JOB_KEY),
            "left",
        )
        .filter(f"stored IS DISTINCT FROM {rule_output}")
        .selectExpr(*labels.columns, "stored.v1_category AS previous_category")
    )
