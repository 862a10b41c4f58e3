"""Parse lines from imported invoice files. Malformed lines never raise an error."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobtriage.functions.parsing import (
    parse_csv_fields,
    parse_flag,
    parse_id,
    parse_money,
    parse_time,
)
from jobtriage.functions.sql import to_select_exprs, columns, case_when, money
from jobtriage.operators.tables import filter_computed
from jobtriage.sources.schemas import INVOICE, MONEY_TYPE, TIMESTAMP_TYPE

_PARSERS = {
    "bigint": parse_id,
    "boolean": parse_flag,
    "string": lambda text: f"nullif({text}, '')",
    MONEY_TYPE: parse_money,
    TIMESTAMP_TYPE: parse_time,
}

# The validation outcome of a line. Anything other than 'skipped' or 'accepted' is a quarantine reason.
_OUTCOME = case_when(
    [
        (
            "coalesce(line_text, '') = '' OR startswith(line_text, 'invoice_id,')",
            "'skipped'",
        ),
        (f"size(fields) != {len(INVOICE.columns)}", "'field_count'"),
        (f"{parse_id('get(fields, 0)')} IS NULL", "'bad_invoice_id'"),
        ("get(fields, 1) = ''", "'no_account'"),
    ],
    otherwise="'accepted'",
)
_IS_REJECTED = "outcome NOT IN ('accepted', 'skipped')"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `outcome` and typed invoice columns to each line. Unparseable values become null."""
    typed_exprs = {
        name: _PARSERS[data_type](f"get(fields, {index})")
        for index, (name, data_type) in enumerate(INVOICE.columns.items())
    }
    split_lines = lines.selectExpr("*", f"{parse_csv_fields('line_text')} AS fields")
    return split_lines.selectExpr(
        *lines.columns, f"{_OUTCOME} AS outcome", *to_select_exprs(typed_exprs)
    )


def select_accepted_invoices(parsed: DataFrame) -> DataFrame:
    """Return a typed invoice record for each accepted line."""
    return filter_computed(parsed, "outcome = 'accepted'").selectExpr(
        "line_id", *INVOICE.columns
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return each rejected line with its raw text and rejection reason."""
    return filter_computed(parsed, _IS_REJECTED).selectExpr(
        "line_id", "file_name", "outcome AS reason", "line_text"
    )


def count_outcomes(parsed: DataFrame) -> DataFrame:
    """Count lines by outcome and sum the accepted invoice totals for each file."""
    outcome_aggs = {
        "line_count": "count(*)",
        "accepted": "count_if(outcome = 'accepted')",
        "rejected": f"count_if({_IS_REJECTED})",
        "skipped": "count_if(outcome = 'skipped')",
        "accepted_total": money("sum(total) FILTER (WHERE outcome = 'accepted')"),
    }
    return parsed.groupBy("file_name").agg(*columns(outcome_aggs))
