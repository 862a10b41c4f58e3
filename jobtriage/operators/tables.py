"""DataFrame helpers for unions, unpivoting and reports with a fixed set of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtriage.functions.sql import literal, struct_of
from jobtriage.sources.schemas import Schema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def filter_computed(df: DataFrame, condition: str) -> DataFrame:
    """Filter on an expensive condition, evaluating it only once.

    Predicate pushdown inlines the definition of every referenced column, and the filter evaluates
    each copy separately. Filtering on a generator's output prevents the pushdown.
    """
    return (
        df.selectExpr("*", f"{condition} AS _holds")
        .selectExpr("*", "explode(array(_holds)) AS _kept")
        .filter("_kept")
        .drop("_holds", "_kept")
    )


def constant_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, this needs no Python worker."""
    values = ", ".join(
        f"({', '.join(map(literal, row))})" for row in rows or [[None] * len(schema)]
    )
    cast_exprs = [
        f"CAST(col{i} AS {schema[name]}) AS `{name}`"
        for i, name in enumerate(schema, 1)
    ]
    df = spark.sql(f"SELECT {', '.join(cast_exprs)} FROM VALUES {values}").coalesce(1)
    return df if rows else df.filter("false")


def tabulate(df: DataFrame, row_exprs: Iterable[Mapping[str, str]]) -> DataFrame:
    """Build a report with one row per mapping of column names to aggregate expressions.

    All rows are computed in a single pass that shuffles one row per task. Report rows may cover
    overlapping input, may reference grand totals, and are emitted even when no input row matches.
    """
    report_col = F.expr(f"array({', '.join(map(struct_of, row_exprs))}) AS report")
    return df.agg(report_col).selectExpr("inline(report)")


def fill_missing_groups(
    summary_df: DataFrame, domain_df: DataFrame, zero: Sequence[str] = ()
) -> DataFrame:
    """Return a summary row for every group in `domain_df`, filling nulls in the `zero` columns with 0.

    The summary has at most as many rows as the fixed domain, which bounds the broadcast size.
    """
    join_keys = [name for name in domain_df.columns if name in summary_df.columns]
    return domain_df.join(F.broadcast(summary_df), join_keys, "left").fillna(
        0, list(zero)
    )


def unpivot_features(
    df: DataFrame, id_columns: Sequence[str], feature_names: Sequence[str]
) -> DataFrame:
    """Unpivot feature columns into `feature` and `value` (double), one row per input row and feature."""
    structs = [
        struct_of({"feature": literal(name), "value": f"double({name})"})
        for name in feature_names
    ]
    return df.selectExpr(*id_columns, f"inline(array({', '.join(structs)}))")
