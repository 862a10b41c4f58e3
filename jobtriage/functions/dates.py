"""Date arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from jobtriage.functions.sql import case_when

# Maps each bucket label to its inclusive upper bound in days. Bounds follow the triage thresholds.
STALENESS_BUCKETS = {
    "0-3d": 3,
    "4-7d": 7,
    "8-14d": 14,
    "15-30d": 30,
    "31-60d": 60,
    "61-90d": 90,
    "91-180d": 180,
    "181-365d": 365,
    "365d+": None,
}


def midnight_utc(day: date) -> str:
    """Return a timestamp literal for 00:00 UTC on the given date."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def days_since(timestamp: str, as_of: str) -> str:
    """Return the days from `timestamp` to 00:00 on `as_of`, floored. Negative for later timestamps.

    `datediff` alone counts date boundaries, which overcounts by one unless the timestamp is midnight.
    """
    return f"bigint(datediff({as_of}, date({timestamp} - INTERVAL 1 MICROSECOND)) - 1)"


def days_between(start: str, end: str) -> str:
    """Return the number of days from `start` to `end`, floored."""
    return f"bigint(floor(CAST({end} - {start} AS DECIMAL(20, 6)) / 86400))"


def staleness_bucket(days: str, include_day_zero: bool = False) -> str:
    """Map a day count to its bucket (1 to 9). Null, negative and, by default, zero counts map to null."""
    is_excluded = f"{days} IS NULL OR {days} < {0 if include_day_zero else 1}"
    bucket_cases = [
        (f"{days} <= {max_days}", str(bucket))
        for bucket, max_days in enumerate(STALENESS_BUCKETS.values(), start=1)
        if max_days is not None
    ]
    return case_when(
        [(is_excluded, "NULL"), *bucket_cases], otherwise=str(len(STALENESS_BUCKETS))
    )
