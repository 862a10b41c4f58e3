"""Data quality checks on source tables: row counts, column profiles and orphaned child records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from jobtriage.functions.keys import ENTITY_KEY, JOB_KEY
from jobtriage.functions.sql import columns, literal, safe_divide, struct_of
from jobtriage.operators.engagement import SKETCH_BITS
from jobtriage.operators.joins import compute_salt_counts, join_in_shards
from jobtriage.operators.revisions import (
    IS_LAST,
    Tables,
    get_current_rows,
    entity_key,
    filter_flagged_latest,
)
from jobtriage.operators.tables import (
    fill_missing_groups,
    constant_table,
    union_all,
    tabulate,
)
from jobtriage.sources.schemas import (
    ESTIMATE,
    EVENTS,
    INVOICE,
    JOB,
    MONEY_TYPE,
    QUOTE,
    TIMESTAMP_TYPE,
)

_CHILD_AMOUNTS = {QUOTE: "total", INVOICE: "total", ESTIMATE: "cost"}


def count_source_rows(logs: Tables, events_df: DataFrame) -> DataFrame:
    """Count stored rows, extracted rows and accounts for each revision log and the events table."""
    stored_rows_agg = {"stored_rows": "count(*)"}
    counts_by_table = {
        entity.log: log_df.groupBy(*entity.key)
        .agg(*columns({**stored_rows_agg, "is_kept": f"bool_or({IS_LAST})"}))
        .groupBy("account_id")
        .agg(
            *columns(
                {
                    "stored_rows": "sum(stored_rows)",
                    "extracted_rows": "count_if(is_kept)",
                }
            )
        )
        for entity, log_df in logs.items()
    }
    counts_by_table[EVENTS] = events_df.groupBy("account_id").agg(
        *columns({**stored_rows_agg, "extracted_rows": "count(*)"})
    )
    return union_all(
        account_counts_df.selectExpr(
            f"{literal(table_name)} AS table_name",
            "coalesce(sum(stored_rows), 0) AS stored_rows",
            "coalesce(sum(extracted_rows), 0) AS extracted_rows",
            "count(account_id) AS accounts",
        )
        for table_name, account_counts_df in counts_by_table.items()
    )


def find_orphans(tables: Tables) -> DataFrame:
    """Return current child records whose `job_id` is null or matches no job in their account."""
    child_entities = [entity for entity in tables if entity != JOB]
    children_df = union_all(
        get_current_rows(tables[child], child).selectExpr(
            *entity_key(child),
            "job_id",
            f"{_CHILD_AMOUNTS.get(child, 'NULL')} AS amount",
        )
        for child in child_entities
    )
    job_keys_df = filter_flagged_latest(tables[JOB]).selectExpr(*JOB_KEY).distinct()
    foreign_keys_df = union_all(
        filter_flagged_latest(tables[child]).selectExpr(*JOB_KEY)
        for child in child_entities
    )
    salt_counts = compute_salt_counts(foreign_keys_df, JOB_KEY)
    orphans_df = join_in_shards(
        children_df, job_keys_df, JOB_KEY, "left_anti", "xxhash64(own_id)", salt_counts
    )
    problem_expr = "if(job_id IS NULL, 'no_job_id', 'unknown_job')"
    return orphans_df.selectExpr(
        *ENTITY_KEY, "job_id", f"{problem_expr} AS problem", "amount"
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the data type, null count, exact distinct count and range of every column in `tables`.

    Each table is scanned once. Columns are unpivoted and first grouped by value, which distributes
    the work across all tasks, and then aggregated per column.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        indexed_dtypes = list(enumerate(df.dtypes, start=len(column_metadata)))
        column_metadata += [
            (index, table_name, name, dtype) for index, (name, dtype) in indexed_dtypes
        ]
        structs_sql = ", ".join(
            _cell_struct(index, name, dtype) for index, (name, dtype) in indexed_dtypes
        )
        unpivoted_dfs.append(df.selectExpr(f"inline(array({structs_sql}))"))

    is_null = " AND ".join(f"{field} IS NULL" for field in _SLOT_TYPES)
    count_exprs = {
        "row_count": "sum(cells)",
        "null_count": f"sum(if({is_null}, cells, 0))",
        "distinct_count": f"count_if(NOT ({is_null}))",
    }
    min_max_exprs = {
        f"{agg_func}_value": _extreme_as_text(agg_func) for agg_func in ("min", "max")
    }
    profile_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_number", *_SLOT_TYPES)
        .agg(*columns({"cells": "count(*)"}))
        .groupBy("column_number")
        .agg(*columns(count_exprs | min_max_exprs))
    )
    metadata_schema = {
        "table_name": "string",
        "column_name": "string",
        "data_type": "string",
    }
    metadata_df = constant_table(
        profile_df.sparkSession,
        column_metadata,
        {"column_number": "int", **metadata_schema},
    )
    return fill_missing_groups(
        profile_df, metadata_df, zero=list(count_exprs)
    ).selectExpr(
        *metadata_schema,
        "row_count",
        "null_count",
        f"{safe_divide('null_count', 'row_count')} AS null_rate",
        "distinct_count",
        *min_max_exprs,
    )


# Each value goes in the struct field whose type preserves its sort order. Booleans and dates sort as strings.
_SLOT_TYPES = {
    "whole": "bigint",
    "amount": MONEY_TYPE,
    "real": "double",
    "time": TIMESTAMP_TYPE,
    "text": "string",
}
_SLOT_BY_TYPE = {
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "whole"),
    **dict.fromkeys(("string", "boolean", "date"), "text"),
    MONEY_TYPE: "amount",
    TIMESTAMP_TYPE: "time",
}


def _cell_struct(column_number: int, column_name: str, data_type: str) -> str:
    value_field = _SLOT_BY_TYPE.get(data_type, "real")
    field_exprs = {
        field: f"CAST({f'`{column_name}`' if field == value_field else 'NULL'} AS {field_type})"
        for field, field_type in _SLOT_TYPES.items()
    }
    return struct_of({"column_number": str(column_number), **field_exprs})


def _extreme_as_text(agg_func: str) -> str:
    string_exprs = {field: f"string({agg_func}({field}))" for field in _SLOT_TYPES}
    string_exprs["time"] = f"substring_index({string_exprs['time']}, '.', 1)"
    return f"coalesce({', '.join(string_exprs.values())})"


def estimate_column_distincts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column, without shuffling rows."""

    def build_row_exprs(table_name: str, column_name: str) -> dict[str, str]:
        # Hash the values so the HLL sketch accepts any type and does not ignore empty strings.
        hash_expr = f"if(`{column_name}` IS NULL, NULL, xxhash64(`{column_name}`))"
        return {
            "table_name": literal(table_name),
            "column_name": literal(column_name),
            "row_count": "count(*)",
            "null_count": f"count(*) - count(`{column_name}`)",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS}))",
        }

    return union_all(
        tabulate(
            df, (build_row_exprs(table_name, column_name) for column_name in df.columns)
        )
        for table_name, df in tables.items()
    )
