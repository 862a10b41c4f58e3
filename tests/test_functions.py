"""Test the SQL expression builders against plain Python results. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from jobtriage.functions import parsing
from jobtriage.functions.categories import category_code, category_name
from jobtriage.functions.dates import (
    days_between,
    days_since,
    midnight_utc,
    staleness_bucket,
)
from jobtriage.functions.sql import literal
from jobtriage.functions.text import clean_text, contains_any
from tests.books import AS_OF, ago


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: str, values) -> list:
        df = spark.createDataFrame(pa.table({"x": list(values)}))
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression: str, cases: dict) -> None:
        assert dict(zip(cases, evaluate(expression, cases))) == cases

    return assert_cases


def test_literals_round_trip(spark):
    texts = [
        "",
        "it's",
        "a\\nb\\",
        "${env:HOME}",
        "\\u0041",
        "50\\%",
        "\0\t\r\n",
        "请👍",
        "'; --",
    ]
    values = [*texts, None, True, -(2**63), 1e-300, -0.1, date(2026, 3, 23)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize(
    "expression",
    [
        days_since("to_timestamp_ntz(x)", literal(AS_OF.date())),
        days_between("to_timestamp_ntz(x)", midnight_utc(AS_OF.date())),
    ],
)
def test_days_are_floored(check, expression):
    timestamps = [
        ago(days, offset)
        for days in (-1, -0.25, 0, 0.25, 1, 169, 25000)
        for offset in (-1, 0, 1)
    ]
    check(
        expression,
        {
            None: None,
            **{str(timestamp): (AS_OF - timestamp).days for timestamp in timestamps},
        },
    )


def test_staleness_bucket_upper_bounds_are_inclusive(check):
    check(
        staleness_bucket("x"),
        {None: None, -1: None, 0: None, 1: 1, 3: 1, 4: 2, 365: 8, 366: 9},
    )
    check(staleness_bucket("x", include_day_zero=True), {-1: None, 0: 1, 4: 2})


def test_clean_text_strips_unicode_whitespace(check):
    cases = {
        None: "",
        " On Hold\t": "on hold",
        "\xa0DONE\u3000\x85": "done",
        "\u200bx": "\u200bx",
    }
    check(clean_text("x"), cases)


def test_contains_any_matches_literal_substrings(check):
    check(
        contains_any("x", ["test", "A.B"]), {"LATEST": True, "a.b": True, "axb": False}
    )
    check(contains_any("x", []), {"anything": False})


def test_category_lookup_requires_exact_match(check):
    check(
        category_code("x"),
        {"NoAction": 0, "Urgent": 3, "urgent": None, "Cold ": None, None: None},
    )
    check(category_name("int(x)"), {-1: None, 2: "Require Follow Up", 4: None})


def test_parse_id_accepts_only_ascii_digits_within_bigint_range(check):
    invalid = ["", " 1", "1\n", "+1", "-1", "1.0", "١", str(2**63)]
    check(
        parsing.parse_id("x"),
        {"007": 7, str(2**63 - 1): 2**63 - 1, **dict.fromkeys(invalid)},
    )


def test_parse_money_never_rounds(check):
    valid = {text: Decimal(text) for text in ("0", "-85.5", "9" * 16 + ".99")}
    invalid = ["1.234", "1.", ".5", "+1", "1e3", "1,250.00", "NaN", "9" * 17]
    check(parsing.parse_money("x"), valid | dict.fromkeys(invalid))


def test_parse_flag_accepts_only_true_or_false(check):
    check(
        parsing.parse_flag("x"),
        {"TRUE": True, "False": False, "t": None, "1": None, "true ": None},
    )


def test_parse_time_converts_to_utc(check):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-10-05 02:30:00": datetime(2025, 10, 5, 2, 30),
        "2026-01-01T05:00:00Z": datetime(2026, 1, 1, 5),
        "2026-01-01T05:00:00+10:00": datetime(2025, 12, 31, 19),
        "2026-01-01 05:00:00-00:30": datetime(2026, 1, 1, 5, 30),
        "2026-01-01 23:00:00+23:00": datetime(2026, 1, 1),
    }
    invalid = [
        "2026-02-29",
        "0000-01-01",
        "2026-1-1",
        "2026-01-01Z",
        "2026-01-01 05:00",
    ]
    invalid += ["2026-01-01 24:00:00", "2026-01-01 05:00:60", "2026-01-01 05:00:00.5"]
    invalid += [
        "2026-01-01 05:00:00+10:60",
        " 2026-01-01",
        "now",
        "0001-01-01 00:00:00+01:00",
    ]
    check(parsing.parse_time("x"), valid | dict.fromkeys(invalid))
    fractional_cases = {
        "2026-01-01 05:00:00.000123+01:00": datetime(2026, 1, 1, 4, 0, 0, 123)
    }
    check(parsing.parse_time("x", fractions=True), fractional_cases)


def test_csv_fields_round_trip(evaluate):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('ab ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(500)
    ]
    records.append(['"x",' * 20_000, ""])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert evaluate(parsing.parse_csv_fields("x"), lines) == records
