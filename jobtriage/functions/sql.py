"""Helpers for building column expressions as Spark SQL strings.

Rules, features and reports are `name: expression` mappings. SQL strings read like their
definitions, and each expression is sent to the JVM in one call instead of one per operator.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# `$` is escaped as well because Spark expands `${name}` in SQL text, even inside quotes.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def literal(value: str | bool | int | float | date | None) -> str:
    """Format a value as a SQL literal. Strings are escaped, so values taken from the data are safe."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def is_in(expression: str, values: Iterable) -> str:
    """Build an `IN` predicate that tests the expression against the given values."""
    return f"{expression} IN ({', '.join(map(literal, values))})"


def array_of(values: Iterable) -> str:
    """Build an array literal."""
    return f"array({', '.join(map(literal, values))})"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return f"struct({', '.join(to_select_exprs(fields))})"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a `CASE` expression from ordered `(condition, result)` pairs. Null conditions count as false."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def flag(condition: str) -> str:
    """Return 1 where the condition is true, otherwise 0."""
    return f"if({condition}, 1, 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, or null if the denominator is 0."""
    return f"try_divide(double({numerator}), {denominator})"


def money(amount: str) -> str:
    """Cast a monetary amount to `DECIMAL(28, 2)`, treating null as 0."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(28, 2))"


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert named expressions to aliased SQL strings for `selectExpr`."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert named expressions to aliased columns for `agg`."""
    return [F.expr(expression) for expression in to_select_exprs(expressions)]
