"""Join large, wide DataFrames to lookup tables with unique keys while shuffling as few rows as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtriage.operators.joins import (
    MAX_BROADCAST_BYTES,
    compute_salt_counts,
    join_in_shards,
)

# Maximum number of 64-bit key hashes to broadcast when prefiltering rows against a lookup table.
MAX_FILTER_KEYS = 1_000_000


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    weight: str = "copies",
) -> DataFrame:
    """Run a shuffle join with skewed keys salted. The `weight` column holds each lookup row's match count.

    Salting by partition id separates even exact duplicates and is deterministic across task retries.
    """
    return join_in_shards(
        rows,
        table,
        keys,
        how,
        "spark_partition_id()",
        compute_salt_counts(table, keys, weight),
    )


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str, weight: str = "size"
) -> DataFrame:
    """Use a broadcast join if `table` is under the size limit even as JSON; otherwise use `salted_join`."""
    n_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if n_bytes < MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, [key], how, weight)


def with_lookup_struct(
    rows: DataFrame, key: Column, table: DataFrame, name: str, weight: str = "copies"
) -> DataFrame:
    """Add a struct column `name` with the row of the materialized `table` that matches `key`, or null if none does.

    If the table has at most `MAX_FILTER_KEYS` keys, their hashes are broadcast first so that unmatched rows
    skip the shuffle, at the cost of scanning `rows` twice. Otherwise all rows are shuffled.
    """
    wrapped_df = rows.select(F.struct("*").alias("row"), key.alias("key"))
    lookup_df = table.selectExpr("key", "struct(*) AS entry", f"{weight} AS copies")
    use_prefilter = table.count() <= MAX_FILTER_KEYS
    candidates_df = (
        _filter_by_key_hash(wrapped_df, table, ["key"], "left_semi")
        if use_prefilter
        else wrapped_df
    )
    joined_df = salted_join(candidates_df, lookup_df, ["key"], "left")
    if use_prefilter:
        joined_df = joined_df.unionByName(
            _filter_by_key_hash(wrapped_df, table, ["key"], "left_anti"),
            allowMissingColumns=True,
        )
    return joined_df.select("row.*", F.col("entry").alias(name))


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join on key hash, with rare false positives. Return all rows if the materialized `table` is too large."""
    return (
        _filter_by_key_hash(rows, table, keys, "left_semi")
        if table.count() <= MAX_FILTER_KEYS
        else rows
    )


def anti_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], weight: str = "count"
) -> DataFrame:
    """Return rows with no match in the materialized `table`. Keys must be short, as small key sets are broadcast."""
    if table.count() <= MAX_FILTER_KEYS // 4:
        return rows.join(F.broadcast(table.select(*keys)), list(keys), "left_anti")
    wrapped_df = rows.select(F.struct("*").alias("_row"), *keys)
    return salted_join(wrapped_df, table, keys, "left_anti", weight).select("_row.*")


def _filter_by_key_hash(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    hashes_df = table.select(F.xxhash64(*keys).alias("_hash"))
    return rows.join(
        F.broadcast(hashes_df), F.xxhash64(*keys) == hashes_df["_hash"], how
    )


def with_group_total(
    rows: DataFrame, group_col: str, value: str, name: str
) -> DataFrame:
    """Add the sum of `value` per `group_col` to the materialized `rows` as `name`. Null keys form one group."""
    keyed_df = rows.withColumn("_group", F.to_json(F.struct(group_col)))
    totals_df = keyed_df.groupBy("_group").agg(
        F.sum(value).alias(name), F.count("*").alias("_size")
    )
    return broadcast_or_salted_join(
        keyed_df, totals_df, "_group", "inner", "_size"
    ).drop("_group", "_size")
