"""Running totals, ranks and exact quantiles that never sort a whole group in one task.

A window partition is processed by a single task, regardless of its size. These operators split the
sort order into consecutive blocks and compute offsets as prefix sums of the block totals. Each block
is then sorted independently and its offset is added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtriage.functions.sql import to_select_exprs, array_of, columns, literal
from jobtriage.sources.storage import materialize

BLOCK = "block"

# Log-scale bucketing: values within about 1% of each other share a block. The full range of doubles
# needs under 150,000 blocks, and duplicate values are pre-aggregated into one row.
_VALUE_BLOCK = "int(signum(value) * ceil(log1p(abs(value)) * 100))"


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    weight_cols: Sequence[str],
    block_filter: str | None = None,
) -> DataFrame:
    """Add the inclusive running total `W_running` and group total `W_total` for each weight column W.

    `df` is read twice and must have a `block` column that is non-decreasing in `order_by` order.

    To look up a few positions in a few groups, pass a `block_filter` predicate on `W_before`,
    `W_in_block` and `W_total` that selects their blocks. The list of matching blocks is broadcast,
    and rows in all other blocks are neither shuffled nor returned.
    """
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    offset_exprs, running_exprs = {}, {}
    for weight_col in weight_cols:
        block_sum_col = f"{weight_col}_in_block"
        offset_exprs[f"{weight_col}_total"] = (
            f"sum({block_sum_col}) OVER ({partition_by})"
        )
        offset_exprs[f"{weight_col}_before"] = (
            f"sum({block_sum_col}) OVER ({partition_by} ORDER BY {BLOCK}) - {block_sum_col}"
        )
        running_exprs[f"{weight_col}_running"] = (
            f"{weight_col}_before + sum({weight_col}) OVER "
            f"({partition_by}, {BLOCK} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
        )
    blocks_df = (
        df.groupBy(*group_cols, BLOCK)
        .agg(
            *columns(
                {
                    f"{weight_col}_in_block": f"sum({weight_col})"
                    for weight_col in weight_cols
                }
            )
        )
        .selectExpr("*", *to_select_exprs(offset_exprs))
    )
    if block_filter is not None:
        blocks_df = F.broadcast(blocks_df.filter(block_filter))
    total_cols = [f"{weight_col}_total" for weight_col in weight_cols]
    return df.join(blocks_df, [*group_cols, BLOCK]).selectExpr(
        *df.columns, *total_cols, *to_select_exprs(running_exprs)
    )


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    within: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Add a global row number starting at 1. `order_by` must not produce ties.

    `within` maps additional rank column names to their grouping columns. Blocks are range
    partitions over the full sort key, so neither a skewed value nor a large group ends up in one
    task. They are materialised because the sampled range boundaries differ between runs.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {BLOCK}",
            "monotonically_increasing_id() AS _id",
        )
    )
    # One row per partition. IDs are consecutive within a partition.
    partition_stats_df = sorted_df.groupBy(BLOCK).agg(
        *columns({"first": "min(_id)", "size": "count(*)"})
    )
    offsets, next_rank = {}, 1
    for block, first_id, row_count in sorted(partition_stats_df.collect()):
        offsets[block] = next_rank - first_id
        next_rank += row_count
    offsets_expr = array_of(
        offsets.get(block, 0) for block in range(max(offsets, default=0) + 1)
    )
    ranked_df = sorted_df.selectExpr(
        *df.columns, f"_id + {offsets_expr}[{BLOCK}] AS {rank_col}", BLOCK
    )

    for group_rank_col, group_cols in (within or {}).items():
        numbered_df = add_running_totals(
            ranked_df.selectExpr("*", "1L AS row"), group_cols, rank_col, ["row"]
        )
        ranked_df = numbered_df.selectExpr(
            *ranked_df.columns, f"row_running AS {group_rank_col}"
        )
    return ranked_df.drop(BLOCK)


def compute_exact_stats(
    df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `n`, `mean`, `lowest`, `highest` and named quantiles of non-null `value` for a few groups.

    Quantile p is the linearly interpolated value at position p * (n - 1). Spark's `percentile`
    gives the same result but holds all distinct values of a group in one task's memory.
    """
    value_counts_df = materialize(
        df.filter("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(*columns({"n": "count(*)"}))
        .selectExpr("*", "value * n AS mass", f"{_VALUE_BLOCK} AS {BLOCK}")
    )
    positions = {
        name: f"({literal(float(p))} * (n_total - 1))" for name, p in quantiles.items()
    }
    block_filter = " OR ".join(
        f"({position} > n_before - 1 AND {position} < n_before + n_in_block)"
        for position in ("0", "n_total - 1", *positions.values())
    )
    candidates_df = add_running_totals(
        value_counts_df, group_cols, "value", ["n", "mass"], block_filter
    )

    def value_at(index: str) -> str:
        return f"min(double(value)) FILTER (WHERE n_running > {index})"

    agg_exprs = {
        "n": "max(n_total)",
        "mean": "double(max(mass_total)) / max(n_total)",
        "lowest": "min(value)",
        "highest": "max(value)",
    }
    for name, position in positions.items():
        lower = value_at(f"floor{position}")
        upper = value_at(f"ceil{position}")
        agg_exprs[name] = f"{lower} + ({upper} - {lower}) * max({position} % 1)"
    return candidates_df.groupBy(*group_cols).agg(*columns(agg_exprs))
