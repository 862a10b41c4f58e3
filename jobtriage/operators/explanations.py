"""Explain a linear model's predictions as per-feature contributions relative to the average job."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import mean

from pyspark.sql import DataFrame

from jobtriage.functions.keys import JOB_KEY
from jobtriage.functions.sql import (
    to_select_exprs,
    array_of,
    case_when,
    literal,
    struct_of,
)
from jobtriage.operators.features import model_input
from jobtriage.operators.scoring import Scorecard, score

# Contributions equal to this many decimals are tied, so floating-point error does not affect ranks.
_RANK_DECIMALS = 9


def compute_feature_means(
    features: DataFrame, feature_names: Sequence[str]
) -> dict[str, float]:
    """Return the mean of each encoded feature over all jobs. A constant feature returns its exact value."""
    mean_exprs = {
        name: f"coalesce(if(min({name}) = max({name}), min({name}), avg({name})), 0D)"
        for name in feature_names
    }
    inputs_df = features.selectExpr(
        *to_select_exprs({name: model_input(name) for name in feature_names})
    )
    return inputs_df.selectExpr(*to_select_exprs(mean_exprs)).first().asDict()


def explain_scores(
    features: DataFrame, scorecard: Scorecard, feature_names: Sequence[str]
) -> DataFrame:
    """One row for each job and named feature, with its `contribution` to the `predicted_category`.

    A category's lead is its score less the mean score of all categories. A contribution is the part of
    the predicted category's lead that comes from the feature differing from the average job's, so a
    job's contributions add up to its lead less the average job's. Rank 1 is the strongest push toward
    the prediction, and ties go by name.

    The encoded features are read twice and should be materialised. They are ranked within their own row,
    so nothing is shuffled.
    """
    feature_means = compute_feature_means(features, feature_names)
    mean_weights = {
        name: mean(weights.get(name, 0.0) for weights in scorecard.values())
        for name in feature_names
    }
    centered_weights = {
        f"predicted_category = {literal(category)}": [
            weights.get(name, 0.0) - mean_weights[name] for name in feature_names
        ]
        for category, weights in scorecard.items()
    }
    contribution_exprs = {
        f"_push{index}": f"({model_input(name)} - {literal(feature_means[name])}) * _leads[{index}] + 0D"
        for index, name in enumerate(feature_names)
    }
    terms = (
        {
            "against": f"-round({contribution_col}, {_RANK_DECIMALS})",
            "feature": literal(name),
            "feature_value": model_input(name),
            "contribution": contribution_col,
        }
        for name, contribution_col in zip(feature_names, contribution_exprs)
    )
    ranked_terms_expr = f"posexplode(sort_array(array({', '.join(map(struct_of, terms))}))) AS (place, term)"
    job_cols = [*JOB_KEY, "predicted_category"]
    return (
        score(features, scorecard)
        .selectExpr(
            "*",
            f"{case_when(zip(centered_weights, map(array_of, centered_weights.values())))} AS _leads",
        )
        .selectExpr("*", *to_select_exprs(contribution_exprs))
        .selectExpr(*job_cols, ranked_terms_expr)
        .selectExpr(*job_cols, "term.*", "place + 1 AS contribution_rank")
        .drop("against")
    )
