"""Pearson correlations of features with the target and with each other."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from jobtriage.functions.sql import array_of, columns
from jobtriage.operators.tables import fill_missing_groups, constant_table

TARGET = "target"


def correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return `feature_a`, `feature_b` and `correlation` for each column pair, computed in a single pass.

    Each pair uses the rows where both columns are non-null, and is null if either is constant on those rows.
    One small aggregation grouped by pair compiles far better than a wide one with a column per pair.
    """
    col_names = list(dict.fromkeys(name for pair in pairs for name in pair))
    left_cols, right_cols = zip(*pairs)

    def build_value_expr(cols: Sequence[str]) -> str:
        return f"row[{array_of(map(col_names.index, cols))}[pair]]"

    # `corr` fails on a constant column, whose computed variance may not even be exactly 0.
    both_vary = "min(a) < max(a) AND min(b) < max(b)"
    pearson = "covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b))"
    correlations_df = (
        df.selectExpr(
            f"array({', '.join(f'double({name})' for name in col_names)}) AS row"
        )
        .selectExpr("row", f"explode({array_of(range(len(pairs)))}) AS pair")
        .selectExpr(
            "pair",
            f"{build_value_expr(left_cols)} AS a",
            f"{build_value_expr(right_cols)} AS b",
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            *columns(
                {
                    "correlation": f"if({both_vary}, greatest(least({pearson}, 1), -1), NULL)"
                }
            )
        )
    )
    schema = {"pair": "int", "feature_a": "string", "feature_b": "string"}
    pairs_df = constant_table(
        df.sparkSession, [(i, *pair) for i, pair in enumerate(pairs)], schema
    )
    return fill_missing_groups(correlations_df, pairs_df).drop("pair")


def rank_by_target_correlation(
    matrix: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Rank features by absolute correlation with the target, breaking ties by name."""
    # Round so that floating-point summation order cannot break ties between equally correlated features.
    order_by = "round(abs(correlation), 9) DESC NULLS LAST, feature_a"
    labelled_df = matrix.filter(f"{TARGET} IS NOT NULL")
    return correlate(
        labelled_df, [(name, TARGET) for name in feature_names]
    ).selectExpr(
        "feature_a AS feature",
        "correlation",
        f"row_number() OVER (PARTITION BY feature_b ORDER BY {order_by}) AS strength_rank",
    )


def correlate_top_features(
    matrix: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Return the full symmetric correlation matrix of the top-ranked features and the target, in long format."""
    top_features = sorted(
        row.feature for row in ranking.filter(f"strength_rank <= {top_n}").collect()
    )
    upper_triangle = correlate(
        matrix, list(combinations_with_replacement([*top_features, TARGET], 2))
    )
    symmetric_pairs = "array(struct(feature_a, feature_b), struct(feature_b feature_a, feature_a feature_b))"
    return upper_triangle.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "correlation"
    )
