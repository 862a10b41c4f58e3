"""Category probabilities from linear weights, computed as plain column arithmetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from jobtriage.functions.sql import to_select_exprs, case_when, literal, is_in
from jobtriage.operators.features import model_input
from jobtriage.vocabulary import CATEGORIES, PROBABILITY_COLUMNS, WEIGHT_COLUMNS

INTERCEPT = "intercept"

# The unscaled features that a stored scorecard can use.
SCORECARD_INPUTS = (
    "days_since_last_activity",
    "has_paid_invoice",
    "has_overdue_invoice",
    "log_money_at_risk",
    "status_is_cancelled",
    "has_emergency_language",
    "work_done_no_invoice",
    "approved_no_next_step",
    "draft_quote_unsent",
    "draft_invoice_unsent",
    "estimate_no_quote",
)

# Scores within this tolerance are tied, so floating-point error (0.1 + 0.2 > 0.3) cannot break a tie.
_TIE_TOLERANCE = 1e-10

# Maps each category the model can predict to its feature weights and `intercept`.
Scorecard = Mapping[str, Mapping[str, float]]


def read_scorecard(
    weights_df: DataFrame, feature_names: Sequence[str] = SCORECARD_INPUTS
) -> Scorecard:
    """Read a scorecard from a table with one row per feature, ignoring unlisted features."""
    rows = sorted(
        weights_df.filter(is_in("feature", (INTERCEPT, *feature_names))).collect()
    )
    return {
        category: {row.feature: float(row[column]) for row in rows}
        for category, column in zip(CATEGORIES, WEIGHT_COLUMNS)
    }


def score(features_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add `predicted_category`, the four probabilities and `confidence`, the largest of them.

    Probabilities are the softmax of the linear scores, taken relative to the highest so that none
    overflows. Ties go to the lower category, and one missing from the scorecard has probability 0.
    """
    codes = [code for code, category in enumerate(CATEGORIES) if category in scorecard]
    scores = {
        f"_score{code}": _linear_score_expr(scorecard[CATEGORIES[code]])
        for code in codes
    }
    max_score = f"greatest(double('-inf'), {', '.join(scores)})"
    exp_scores = {f"_odds{code}": f"exp(_score{code} - {max_score})" for code in codes}
    prediction = case_when(
        (
            f"_score{code} >= {max_score} - {literal(_TIE_TOLERANCE)}",
            literal(CATEGORIES[code]),
        )
        for code in codes
    )
    exp_sum = f"({' + '.join(exp_scores)})"
    probabilities = {
        name: f"_odds{code} / {exp_sum}" if code in codes else "0D"
        for code, name in enumerate(PROBABILITY_COLUMNS)
    }
    return (
        features_df.selectExpr("*", *to_select_exprs(scores))
        .selectExpr(
            "*", f"{prediction} AS predicted_category", *to_select_exprs(exp_scores)
        )
        .selectExpr(
            *features_df.columns,
            "predicted_category",
            *to_select_exprs(probabilities),
            f"1 / {exp_sum} AS confidence",
        )
    )


def _linear_score_expr(weights: Mapping[str, float]) -> str:
    terms = [
        f"{literal(weight)} * {model_input(name)}"
        for name, weight in weights.items()
        if weight and name != INTERCEPT
    ]
    return " + ".join([literal(float(weights.get(INTERCEPT, 0))), *terms])
