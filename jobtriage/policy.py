"""Triage configuration: keyword lists and day thresholds."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date

# Ages are measured at 00:00 UTC on the as-of date, never the current time, so runs are reproducible.
DEFAULT_AS_OF = date(2026, 3, 23)
DEFAULT_SEED = 42


@dataclass(frozen=True)
class Policy:
    """Settings for the triage rules. Day ranges are inclusive."""

    # Keywords that flag an emergency or a demo job, matched as case-insensitive substrings.
    emergency_words: tuple[str, ...] = (
        "leak",
        "flood",
        "urgent",
        "asap",
        "broken",
        "no hot water",
        "safety",
        "emergency",
        "burst",
        "damage",
        "dangerous",
    )
    demo_words: tuple[str, ...] = ("demo", "test")

    # Emergency keywords apply only to jobs younger than this.
    emergency_days: int = 14
    # Age ranges in which an open quote counts as a warm lead or as awaiting a response.
    warm_quote_days: tuple[int, int] = (3, 14)
    waiting_quote_days: tuple[int, int] = (15, 60)
    # Days of inactivity: the range for a quiet job and the minimum for a cold job.
    quiet_days: tuple[int, int] = (14, 60)
    cold_days: int = 60
    # Minimum age for a lead with no engagement to count as a ghost lead.
    ghost_days: int = 30
    # Fallback idle days for a job with no timestamps.
    unknown_idle_days: int = 999
    # If True, activity within the last day goes in the first staleness bucket; otherwise it has no bucket.
    bucket_day_zero: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if not _is_valid_setting(value, field.default):
                raise ValueError(
                    f"{field.name} must be like {field.default!r}, not {value!r}"
                )


def _is_valid_setting(value: object, default: object) -> bool:
    """Check that a value has the same type and structure as its default.

    Bare strings and empty keywords are rejected because they would match almost any text.
    """
    if type(value) is not type(default):
        return False
    if not isinstance(value, tuple):
        return True
    if isinstance(default[0], str):
        return all(isinstance(word, str) and word for word in value)
    return [type(bound) for bound in value] == [int, int] and value[0] <= value[1]


DEFAULT_POLICY = Policy()
