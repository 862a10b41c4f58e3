"""Read and write CSV tables with a header, preserving text, IDs and timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jobtriage.functions.parsing import parse_time
from jobtriage.functions.sql import to_select_exprs
from jobtriage.sources.csv_ranges import split_large_files
from jobtriage.sources.schemas import TIMESTAMP_TYPE, Schema

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep files small, because splitting a file with multiline fields takes extra passes.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder. Nulls and empty strings are both written as empty fields."""
    df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path, mode=mode)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or folder."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    multiline: bool = True,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read the columns in `schema` by name and cast them to their declared types.

    Columns may appear in any order and extra columns are ignored, but all files in a folder must have
    the same header. Empty fields and unparseable values become null.

    Large files are split across tasks. With `multiline`, fields may contain line breaks, so splitting
    takes an extra pass in ranges of `range_bytes` (see `csv_ranges`). Without it, an incomplete record
    raises an error, so that unexpected multiline input cannot silently corrupt rows.
    """
    raw_schema = StructType(
        [StructField(name, StringType()) for name in read_csv_header(spark, path)]
    )
    parse_options = (
        {"multiLine": True}
        if multiline
        else {"mode": "FAILFAST", "columnPruning": False}
    )
    raw_df = spark.read.options(
        **_CSV_OPTIONS, **parse_options, enforceSchema=False
    ).csv(path, raw_schema)
    if multiline:
        raw_df = _with_large_files_split(raw_df, path, raw_schema, range_bytes)
    return raw_df.selectExpr(
        *to_select_exprs(
            {name: _try_cast_expr(name, dtype) for name, dtype in schema.items()}
        )
    )


def _with_large_files_split(
    unsplit_df: DataFrame, path: str, raw_schema: StructType, range_bytes: int | None
) -> DataFrame:
    """Return the same rows as `unsplit_df`, with large files split across multiple tasks."""
    positional_ddl = ", ".join(
        f"field_{position} string" for position in range(len(raw_schema))
    )
    fields = F.from_csv("record", positional_ddl, _CSV_OPTIONS)
    is_header = fields == F.struct(*map(F.lit, raw_schema.names))
    split_files = split_large_files(
        unsplit_df.sparkSession, path, is_header, range_bytes
    )
    if split_files is None:
        return unsplit_df
    # The generator blocks predicate pushdown, which would otherwise reparse the record for each filter.
    parsed_df = split_files.records.select(F.inline(F.array(fields)))
    return unsplit_df.filter(~split_files.covers).union(parsed_df)


def _try_cast_expr(column: str, data_type: str) -> str:
    if data_type == TIMESTAMP_TYPE:
        return parse_time(column, fractions=True)
    if data_type in ("int", "bigint"):
        # DataFrame libraries write nullable integer IDs as floats, such as `17.0`.
        column = f"if(endswith({column}, '.0'), left({column}, length({column}) - 2), {column})"
    return f"try_cast({column} AS {data_type})"
