"""Conversions between category names and their ordinal codes on the attention scale."""

from __future__ import annotations

from jobtriage.functions.sql import array_of, case_when, literal
from jobtriage.vocabulary import CATEGORIES


def category_code(category: str) -> str:
    """Map a category name to its code (0 to 3), or null if there is no exact match."""
    return case_when(
        (f"{category} = {literal(name)}", str(code))
        for code, name in enumerate(CATEGORIES)
    )


def category_name(code: str) -> str:
    """Map a code to its category name, or null if the code is outside 0 to 3."""
    return f"get({array_of(CATEGORIES)}, {code})"
