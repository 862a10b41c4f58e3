"""Normalising statuses and searching free text."""

from __future__ import annotations

from collections.abc import Sequence

from jobtriage.functions.sql import literal

# Every character with the Unicode White_Space property. Spark's `trim` strips only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def lower_text(text: str) -> str:
    """Lowercase the text, treating null as an empty string."""
    return f"lower(coalesce({text}, ''))"


def clean_text(text: str) -> str:
    """Lowercase the text and trim whitespace, treating null as an empty string."""
    return f"btrim({lower_text(text)}, {literal(WHITE_SPACE)})"


def joined(first: str, second: str, separator: str) -> str:
    """Concatenate two strings. Nulls are treated as empty, so the separator is always included."""
    return (
        f"concat(coalesce({first}, ''), {literal(separator)}, coalesce({second}, ''))"
    )


def contains_any(text: str, keywords: Sequence[str]) -> str:
    """Check whether the text contains any keyword as a case-insensitive substring.

    Spark lowercases the text once for all keywords, and separate searches are faster than a single regex.
    """
    conditions = (
        f"contains(lower({text}), {literal(keyword.lower())})" for keyword in keywords
    )
    return f"({' OR '.join(conditions) or 'false'})"
