"""Parse strings into typed values. Invalid input becomes null instead of raising an error."""

from __future__ import annotations

from jobtriage.functions.sql import literal

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"

# Matches one CSV field and its trailing comma. Possessive quantifiers keep matching linear in line length.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def _if_matches(text: str, pattern: str, value: str) -> str:
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"if({text} RLIKE {anchored_pattern}, {value}, NULL)"


def parse_id(text: str) -> str:
    """Parse ASCII digits as a bigint. Null on overflow."""
    return _if_matches(text, r"\d+", f"try_cast({text} AS BIGINT)")


def parse_money(text: str) -> str:
    """Parse an amount with an optional minus, up to 16 integer digits and up to two decimals. Never rounds."""
    return _if_matches(
        text, r"-?\d{1,16}(?:\.\d\d?)?", f"try_cast({text} AS DECIMAL(18, 2))"
    )


def parse_flag(text: str) -> str:
    """Parse `true` or `false` (case-insensitive) as a boolean."""
    return _if_matches(text, "(?i)true|false", f"try_cast({text} AS BOOLEAN)")


def parse_time(text: str, fractions: bool = False) -> str:
    """Parse an ISO date or timestamp to UTC. Values without `Z` or an offset are assumed to be UTC.

    The offset is applied arithmetically, so the result is independent of the session time zone.
    """
    fraction_pattern = r"(?:\.\d{1,9})?" if fractions else ""
    pattern = rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}:[0-5]\d{fraction_pattern}(?:Z|[+-]{_TIME_PATTERN})?)?"
    has_offset = f"length({text}) >= 25 AND substr({text}, -6, 1) IN ('+', '-')"
    local_ts = f"try_cast(left({text}, length({text}) - 6) AS TIMESTAMP_NTZ)"
    shifted_ts = f"{local_ts} - try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)"
    in_range_ts = f"if(year({shifted_ts}) BETWEEN 1 AND 9999, {shifted_ts}, NULL)"
    utc_ts = f"if({has_offset}, {in_range_ts}, try_cast({text} AS TIMESTAMP_NTZ))"
    return _if_matches(text, pattern, utc_ts)


def parse_csv_fields(line: str) -> str:
    """Split a CSV record into unquoted fields. Backslashes are literal and whitespace is preserved."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(_CSV_FIELD_PATTERN)}, 1)"
    )
    is_quoted = """field LIKE '"%"'"""
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    parsed_fields = (
        f"transform({raw_fields}, field -> if({is_quoted}, {unquoted}, field))"
    )
    return f"""if(contains({line}, '"'), {parsed_fields}, split({line}, ','))"""
