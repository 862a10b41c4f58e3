"""Triage of trade jobs on Spark: which job needs attention, why, and what to do next."""

from jobtriage.policy import DEFAULT_AS_OF, Policy
from jobtriage.session import build_session
from jobtriage.sources.catalog import SourceError, Sources

__all__ = ["DEFAULT_AS_OF", "Policy", "SourceError", "Sources", "build_session"]
