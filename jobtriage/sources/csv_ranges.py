"""Read large CSV files in parallel byte ranges, with support for multiline quoted fields.

A task that starts in the middle of such a file cannot tell whether its first line starts a record or
continues a field. A *quote transition* (`turning`) is a line that starts outside a quoted field and
ends inside one, or vice versa.

1. The first pass counts the quote transitions in each range. The running sum over a file's ranges
   determines which ranges start inside quotes.
2. Each task can then classify its lines. Single-line records stay in their partition. Only the lines
   of multiline records are shuffled and reassembled.

The first pass also validates each line's quoting for both possible starting states. Files with an
unreliable count, for example due to an unclosed quote, fall back to a sequential reader.
"""

from __future__ import annotations

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtriage.functions.sql import to_select_exprs, columns, case_when, literal
from jobtriage.sources import files
from jobtriage.sources.storage import materialize

log = logging.getLogger(__name__)

# By default, the range size is the total input size divided by the core count, clamped to these limits.
MIN_RANGE_BYTES = 16 << 20
MAX_RANGE_BYTES = 128 << 20
# The range size grows to cap the range count, which keeps the broadcast range table under 16 MB.
MAX_RANGES = 200_000

# File extensions of Hadoop's non-splittable compression codecs.
_UNSPLITTABLE_FILE_PATTERN = r"(?i)\.(deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_HEAD_BYTES = 1 << 16

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
# A quote inside an unquoted field is a literal character, as in `5" pipe`.
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,\\r]*+)'
_REMAINING_FIELDS_PATTERN = f"(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = f'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'
# Valid line patterns, keyed by (starts inside quotes, is a quote transition).
_LINE_PATTERNS = {
    (False, False): f"{_FIELD_PATTERN}{_REMAINING_FIELDS_PATTERN}",
    (False, True): _UNCLOSED_QUOTE_PATTERN,
    (True, True): f'{_QUOTED_CONTENT_PATTERN}"{_REMAINING_FIELDS_PATTERN}',
    (True, False): f'{_QUOTED_CONTENT_PATTERN}(?:",{_UNCLOSED_QUOTE_PATTERN})?',
}
_RANGE_KEY = ["file", "start"]


class SplitFiles(NamedTuple):
    """The raw `record` text from the split files, and a `_metadata` predicate that matches those files."""

    records: DataFrame
    covers: Column


def split_large_files(
    spark: SparkSession, path: str, is_header: Column, range_bytes: int | None = None
) -> SplitFiles | None:
    """Return the records of files that span more than two ranges, or None if there are no such files.

    `is_header` tests whether a `record` is the expected header. Headers and empty lines are dropped.
    In CRLF files, line breaks inside fields are normalized to LF. Files with a mismatched header,
    ambiguous quoting or a compression codec other than bzip2 are not split.
    """
    if range_bytes is not None and range_bytes < 1:
        raise ValueError("range_bytes must be positive")
    is_splittable = ~F.col("_metadata.file_name").rlike(_UNSPLITTABLE_FILE_PATTERN)
    listing = spark.read.format("binaryFile").load(path).filter(is_splittable)
    size_stats = listing.selectExpr(
        "sum(length)", "max(length)", "max_by(path, length)"
    )
    total_bytes, largest_bytes, largest_path = size_stats.first()
    if not total_bytes:
        return None
    default_bytes = min(
        max(total_bytes // spark.sparkContext.defaultParallelism, MIN_RANGE_BYTES),
        MAX_RANGE_BYTES,
    )
    range_bytes = max(range_bytes or default_bytes, total_bytes // MAX_RANGES)
    # A file with CR-only line endings would be read as a single line.
    if largest_bytes <= 2 * range_bytes or b"\n" not in files.read_bytes(
        spark, largest_path, _HEAD_BYTES
    ):
        return None

    should_split = is_splittable & (F.col("_metadata.file_size") > 2 * range_bytes)
    lines = _with_quote_transitions(
        _read_lines_in_fixed_ranges(spark, path, should_split, range_bytes)
    )
    ranges = materialize(_summarize_ranges(lines, is_header))
    errors_expr = "sort_array(collect_set(if(clear, NULL, (path, fault))))"
    rejected_files, has_multiline = ranges.selectExpr(
        errors_expr, "any(any_broken)"
    ).first()
    for file in rejected_files:
        log.warning("%s cannot be split among tasks: %s", file.path, file.fault)
    should_split &= ~F.col("_metadata.file_path").isin(
        [file.path for file in rejected_files]
    )
    offsets = ranges.filter("clear").select(*_RANGE_KEY, "turns_before", "crlf")
    return SplitFiles(
        _assemble_records(lines.join(F.broadcast(offsets), _RANGE_KEY), has_multiline),
        should_split,
    )


def _read_lines_in_fixed_ranges(
    spark: SparkSession, path: str, file_filter: Column, range_bytes: int
) -> DataFrame:
    """Read lines from the matching files, with one task per range and the same ranges on every pass.

    Spark splits files based on the config of the session that opened them and, by default, the current
    core count. The files are therefore opened in an isolated session whose config never changes.
    """
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        # Keys outside the `spark.` namespace are file system settings, such as credentials.
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            read_session.conf.set(name, value)
    read_session.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    read_session.conf.set("spark.sql.files.openCostInBytes", range_bytes)
    read_session.conf.unset("spark.sql.files.maxPartitionNum")
    metadata_exprs = {
        "path": "_metadata.file_path",
        "file": "xxhash64(path)",
        "start": "_metadata.file_block_start",
    }
    lines = (
        read_session.read.text(path, lineSep="\n")
        .filter(file_filter)
        .select("value", "_metadata")
    )

    view = f"csv_lines_{uuid.uuid4().hex}"
    lines.selectExpr("value", *to_select_exprs(metadata_exprs)).createGlobalTempView(
        view
    )
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _line_match_expr(inside: bool, is_transition: bool) -> str:
    anchored_pattern = rf"\A{_LINE_PATTERNS[inside, is_transition]}\r?\z"
    return f"value RLIKE {literal(anchored_pattern)}"


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add the line `number`, transition flag (`turning`) and prior transition count (`turns`) per range.

    A window function would shuffle all the text. Instead, rows are numbered before and after duplicating
    each transition line, so the difference between the numbers is the running count of transitions.
    """
    has_odd_quotes = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    is_transition = f"{has_odd_quotes} AND ({_line_match_expr(False, True)} OR {_line_match_expr(True, True)})"
    # The lower 33 bits of this ID are the row number within the partition.
    row_number = f"monotonically_increasing_id() % {1 << 33}"
    return (
        lines.selectExpr("*", f"{row_number} AS number", f"{is_transition} AS turning")
        .selectExpr(
            "*", "explode(if(turning, array(false, true), array(false))) AS doubled"
        )
        .selectExpr("*", f"{row_number} - number AS turns")
        .filter("NOT doubled")
    )


def _line_ending_expr(inside: bool) -> str:
    """Build SQL classifying a line ending as `open`, `lf`, `crlf` or `unclear`, given the initial quote state."""
    cases = [
        (
            f"NOT if(turning, {_line_match_expr(inside, True)}, {_line_match_expr(inside, False)})",
            "'unclear'",
        ),
        # Spark's single-record parser treats U+FFFF as a line break.
        (r"contains(value, '\uffff')", "'unclear'"),
        (f"turning != {inside}", "'open'"),
        (r"endswith(value, '\r')", "'crlf'"),
    ]
    return case_when(cases, "'lf'")


def _summarize_ranges(lines: DataFrame, is_header: Column) -> DataFrame:
    """Return each range's `turns_before`, with its file's `crlf` flag and validation result (`clear`, `fault`)."""
    classified_lines = lines.selectExpr(
        "*",
        "turns % 2 AS parity",
        f"{_line_ending_expr(inside=False)} AS if_outside",
        f"{_line_ending_expr(inside=True)} AS if_inside",
        r"if(start = 0 AND number = 0, rtrim('\r', value), NULL) AS record",
    )
    line_stats = classified_lines.groupBy(
        "path", *_RANGE_KEY, "parity", "if_outside", "if_inside"
    ).agg(
        *columns(
            {
                "n": "count(*)",
                "n_turns": "count_if(turning)",
                "first": "min(number)",
                "last": "max(number)",
            }
        ),
        F.bool_and(F.col("record").isNull() | is_header).alias("headed"),
    )
    file_window = "OVER (PARTITION BY file)"
    preceding_window = "OVER (PARTITION BY file ORDER BY start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    has_crlf = f"bool_or(ending = 'crlf') {file_window}"
    # The last line does not need a line terminator.
    has_lf = f"bool_or(ending = 'lf' AND (n > 1 OR (start, last) != last_in_file)) {file_window}"
    first_ambiguous_line = f"min(if(ending = 'unclear', line, NULL)) {file_window}"
    error_cases = [
        (f"NOT bool_and(headed) {file_window}", "'its first line is not the header'"),
        (
            f"{first_ambiguous_line} IS NOT NULL",
            f"concat('the quoting is unclear at line ', {first_ambiguous_line})",
        ),
        (f"sum(n_turns) {file_window} % 2 = 1", "'a quote is never closed'"),
        (f"{has_lf} AND {has_crlf}", "'its records end in different ways'"),
    ]
    file_exprs = {
        "any_broken": f"sum(n_turns) {file_window} > 0",
        "crlf": has_crlf,
        "fault": case_when(error_cases),
    }
    return (
        line_stats.selectExpr(
            "*", f"coalesce(sum(n_turns) {preceding_window}, 0) AS turns_before"
        )
        .selectExpr("*", f"max((start, last)) {file_window} AS last_in_file")
        .selectExpr("*", f"coalesce(sum(n) {preceding_window}, 0) + first + 1 AS line")
        .selectExpr(
            "*", "if(turns_before % 2 = parity, if_outside, if_inside) AS ending"
        )
        .selectExpr("path", *_RANGE_KEY, "turns_before", *to_select_exprs(file_exprs))
        .distinct()
        .selectExpr("*", "fault IS NULL AS clear")
    )


def _assemble_records(lines: DataFrame, has_multiline: bool) -> DataFrame:
    """Reassemble lines into records. A file's n-th multiline record spans quote transitions 2n to 2n + 1."""
    data_lines = lines.filter("start > 0 OR number > 0").selectExpr(
        *_RANGE_KEY,
        "number",
        r"if(crlf AND endswith(value, '\r'), left(value, length(value) - 1), value) AS text",
        "turning OR (turns_before + turns) % 2 = 1 AS broken",
        "(turns_before + turns) DIV 2 AS broken_number",
    )
    single_line_records = data_lines.filter("NOT broken AND text != ''").selectExpr(
        "text AS record"
    )
    if not has_multiline:
        return single_line_records
    concat_expr = r"array_join(sort_array(collect_list(struct(start, number, text))).text, '\n') AS record"
    multiline_records = (
        data_lines.filter("broken")
        .groupBy("file", "broken_number")
        .agg(F.expr(concat_expr))
    )
    return single_line_records.union(multiline_records.select("record"))
