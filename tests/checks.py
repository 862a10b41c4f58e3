"""Shared test assertions and a failure injection helper."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterable
from functools import cache
from unittest import mock

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, Row

from jobtriage.sql_definitions import build_definition_query
from tests.books import TABLES

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each source table in `folder`."""
    connection = duckdb.connect(config={"threads": 2})
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    return connection


def run_sql_definition(definition_name: str, folder: str) -> pd.DataFrame:
    """Run a SQL definition in DuckDB and return the result as a pandas DataFrame."""
    return database(folder).sql(build_definition_query(definition_name)).df()


def collect_by_job_id(df: DataFrame) -> dict[int, Row]:
    return {row.job_id: row for row in df.collect()}


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and other values exactly."""

    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_definition(df: DataFrame, definition_name: str, folder: str) -> None:
    """Assert that `df` has the same schema and rows as the result of a SQL definition."""
    expected = database(folder).sql(build_definition_query(definition_name))
    dtypes = [str(dtype).lower() for dtype in expected.types]
    schema = [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    assert df.dtypes == schema, f"{df.dtypes} != {schema}"
    assert_same_rows(df.collect(), expected.fetchall())


def assert_stratified(assignments: list[tuple]) -> None:
    """Assert that 30% (rounded up) of the `(class, split)` pairs are in the test set, stratified by class."""
    class_counts = Counter(label for label, _ in assignments)
    test_counts = Counter(label for label, split in assignments if split == "test")
    assert {split for _, split in assignments} <= {"train", "test"}
    assert test_counts.total() == -(-3 * len(assignments) // 10)
    for label, count in class_counts.items():
        assert (
            abs(test_counts[label] - count * test_counts.total() / len(assignments)) < 1
        )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(target, attribute: str, call_number: int = 1, after: bool = False):
    """Return a patch that makes the nth call to a function raise `Stopped`, before or after it runs."""
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    return mock.patch.object(target, attribute, wrapper)
