"""Skew-resistant many-to-one joins that keep a hot key, such as a large account, from overloading one task."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtriage.functions.sql import is_in
from jobtriage.sources.storage import materialize

ROWS_PER_SHARD = 20_000
MAX_SALT_BUCKETS = 10_000
# Caps the broadcast list of hot keys. Any key beyond the cap has under 0.01% of the rows
# and is joined without salting.
MAX_HOT_KEYS = 10_000

MAX_BROADCAST_BYTES = 16 * 1024**2
_BYTES_PER_ROW = 16

Cohort = DataFrame | Collection[str]


def _key_hash(keys: Sequence[str]) -> str:
    """Hash the join key so null keys are salted like any other. A collision only salts one extra key."""
    return f"xxhash64({', '.join(keys)})"


def compute_salt_counts(
    rows: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the hash of each hot key with the number of salt buckets it needs.

    Each row counts as `weight` rows, so pre-aggregated counts can be passed instead of raw rows.
    """
    return (
        rows.selectExpr(f"{_key_hash(keys)} AS _key", f"{weight} AS _weight")
        .groupBy("_key")
        .agg(
            F.expr(
                f"int(least(ceil(sum(_weight) / {ROWS_PER_SHARD}), {MAX_SALT_BUCKETS})) AS _shards"
            )
        )
        .filter("_shards > 1")
        .orderBy(F.desc("_shards"), "_key")
        .limit(MAX_HOT_KEYS)
    )


def join_in_shards(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: str,
    salt_counts: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup table with one row per key, salting hot keys.

    The integer expression `salt_by` assigns a hot key's rows to salt buckets, and only that key's lookup
    row is replicated to each. Pass `salt_counts` from `compute_salt_counts` to count a cheaper input or
    reuse counts across joins. Approximate counts are enough, as they never affect the result.
    """
    key_hash = _key_hash(keys)
    hot_keys = F.broadcast(
        compute_salt_counts(rows, keys) if salt_counts is None else salt_counts
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        is_hot_key = F.expr(f"_key = {key_hash}")
        return df.join(hot_keys, is_hot_key, "left").selectExpr(*df.columns, salt_expr)

    salted_rows = add_salt(
        rows, f"int(pmod({salt_by}, coalesce(_shards, 1))) AS _shard"
    )
    salted_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_shards, 1) - 1)) AS _shard"
    )
    return _select_left_columns_first(
        rows, salted_rows.join(salted_lookup, [*keys, "_shard"], how).drop("_shard")
    )


def _select_left_columns_first(rows: DataFrame, joined: DataFrame) -> DataFrame:
    return joined.selectExpr(*dict.fromkeys([*rows.columns, *joined.columns]))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a materialised DataFrame of primitive columns is small enough to broadcast."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_size = " + ".join([str(_BYTES_PER_ROW + 8 * len(rows.columns)), *string_sizes])
    (total_bytes,) = rows.selectExpr(f"coalesce(sum({row_size}), 0)").first()
    return total_bytes < MAX_BROADCAST_BYTES


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialised keys if they fit, so a lookup shuffles only matching rows."""
    return F.broadcast(keys) if fits_broadcast(keys) else keys


def make_account_join(
    accounts: DataFrame, how: str, skew_reference: DataFrame | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins rows to a table with one row per account.

    The table size is measured once. A small table is broadcast, which avoids a shuffle. Otherwise,
    large accounts are salted, with salt counts computed once from `skew_reference` if it is given.
    Filter rows before the join, as predicates are not pushed down through the salting.
    """
    accounts = materialize(accounts)
    can_broadcast, salt_counts = fits_broadcast(accounts), None
    if not can_broadcast and skew_reference is not None:
        salt_counts = materialize(compute_salt_counts(skew_reference, ["account_id"]))

    def join_accounts(rows: DataFrame) -> DataFrame:
        if can_broadcast:
            return _select_left_columns_first(
                rows, rows.join(F.broadcast(accounts), "account_id", how)
            )
        # The partition ID spreads even exact duplicates across buckets and is stable across task retries.
        salt_columns = [
            name for name in ("job_id", "action_timestamp") if name in rows.columns
        ]
        salt_by = f"xxhash64({', '.join(['spark_partition_id()', *salt_columns])})"
        return join_in_shards(rows, accounts, ["account_id"], how, salt_by, salt_counts)

    return join_accounts


def make_cohort_filter(
    cohort: Cohort | None, skew_reference: DataFrame | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters rows to the cohort's accounts, or keeps all rows if `cohort` is None.

    A list of IDs becomes a predicate pushed down to the scan. A DataFrame is semi-joined via `make_account_join`.
    """
    if cohort is None:
        return lambda rows: rows
    if isinstance(cohort, str):
        raise TypeError(
            "a cohort is a table or a collection of account ids, not one text"
        )
    if isinstance(cohort, DataFrame):
        return make_account_join(
            cohort.select("account_id").distinct(), "left_semi", skew_reference
        )
    in_cohort = is_in("account_id", sorted(set(cohort))) if cohort else "false"
    return lambda rows: rows.filter(in_cohort)
