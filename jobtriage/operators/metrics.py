"""Classification metrics for scored jobs. Every input row must have a `target`."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from jobtriage.functions.categories import category_code, category_name
from jobtriage.functions.sql import to_select_exprs, columns, literal, safe_divide
from jobtriage.operators.ordering import BLOCK, add_running_totals
from jobtriage.operators.tables import tabulate
from jobtriage.sources.storage import materialize
from jobtriage.vocabulary import CATEGORIES, PROBABILITY_COLUMNS

MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"
SCORE_NAMES = ("precision_score", "recall_score", "f1_score")

_ROUNDED_PROBABILITY = "floor(probability * 1000000 + 0.5) / 1000000"
# Bucket thresholds by log-odds, in steps of 0.1% of the odds, to spread values clustered near 0 or 1.
# All doubles from 0 to 1 map to fewer than a million blocks.
_THRESHOLD_BLOCK = (
    "-floor(1000 * ln(greatest(threshold, 1e-300) / greatest(1 - threshold, 1e-300)))"
)

# The input columns of `evaluate_holdout`, and the run-level metrics aggregated from its output.
HOLDOUT_INPUTS = ("target", "split", "predicted_category", *PROBABILITY_COLUMNS)
HOLDOUT_TOTALS = {
    "n_train": "sum(labelled_jobs - support)",
    "n_test": "sum(support)",
    "accuracy": safe_divide("sum(correct)", "sum(support)"),
    "macro_auc": "avg(auc)",
}


def _count_confusion_cells(scored: DataFrame) -> DataFrame:
    return (
        scored.selectExpr(
            "target", f"{category_code('predicted_category')} AS predicted"
        )
        .groupBy("target", "predicted")
        .agg(*columns({"jobs": "count(*)"}))
    )


def _sum_jobs_where(condition: str) -> str:
    return f"coalesce(sum(jobs) FILTER (WHERE {condition}), 0)"


def _ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce({safe_divide(numerator, denominator)}, 0)"


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Return all 16 confusion matrix cells, each with its job count and share of the actual class."""

    def build_row(actual: int, predicted: int) -> dict[str, str]:
        job_count = _sum_jobs_where(f"target = {actual} AND predicted = {predicted}")
        return {
            "actual_category": literal(CATEGORIES[actual]),
            "predicted_category": literal(CATEGORIES[predicted]),
            "jobs": job_count,
            "share": safe_divide(job_count, _sum_jobs_where(f"target = {actual}")),
        }

    pairs = product(range(len(CATEGORIES)), repeat=2)
    return tabulate(
        _count_confusion_cells(scored), (build_row(*pair) for pair in pairs)
    )


def compute_class_metrics(scored: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 per category. Undefined ratios default to 0."""
    row_exprs = (
        {
            "category": literal(category),
            "support": _sum_jobs_where(f"target = {code}"),
            "predicted": _sum_jobs_where(f"predicted = {code}"),
            "correct": _sum_jobs_where(f"target = {code} AND predicted = {code}"),
        }
        for code, category in enumerate(CATEGORIES)
    )
    metric_exprs = {
        "precision_score": _ratio_or_zero("correct", "predicted"),
        "recall_score": _ratio_or_zero("correct", "support"),
        "f1_score": _ratio_or_zero("2 * correct", "predicted + support"),
    }
    return tabulate(_count_confusion_cells(scored), row_exprs).selectExpr(
        "*", *to_select_exprs(metric_exprs)
    )


def with_averages(class_metrics: DataFrame) -> DataFrame:
    """Return the scores from `compute_class_metrics` with macro averages, support-weighted averages and accuracy."""

    def build_row(category: str, condition: str, weight: str) -> dict[str, str]:
        def sum_filtered(expr: str) -> str:
            return f"sum({expr}) FILTER (WHERE {condition})"

        means = {
            name: _ratio_or_zero(
                sum_filtered(f"{name} * {weight}"), sum_filtered(weight)
            )
            for name in SCORE_NAMES
        }
        return {
            "category": literal(category),
            **means,
            "support": sum_filtered("support"),
            "accuracy": _ratio_or_zero("sum(correct)", "sum(support)"),
        }

    row_exprs = [
        build_row(category, f"category = {literal(category)}", "1")
        for category in CATEGORIES
    ]
    row_exprs += [
        build_row(MACRO_AVERAGE, "true", "1"),
        build_row(WEIGHTED_AVERAGE, "true", "support"),
    ]
    return tabulate(class_metrics, row_exprs)


def threshold_counts(scored: DataFrame, exact: bool = False) -> DataFrame:
    """Count the positives and negatives at and above each distinct probability, per category.

    Unless `exact` is set, probabilities are rounded to six decimals, capping each curve at a million points.
    """
    count_aggs = {
        "positives": "count_if(is_positive)",
        "negatives": "count_if(NOT is_positive)",
    }
    threshold_expr = "probability" if exact else _ROUNDED_PROBABILITY
    thresholds = materialize(
        scored.selectExpr(
            "target",
            f"posexplode(array({', '.join(PROBABILITY_COLUMNS)})) AS (code, probability)",
        )
        .selectExpr(
            "code", f"{threshold_expr} AS threshold", "target = code AS is_positive"
        )
        .groupBy("code", "threshold")
        .agg(*columns(count_aggs))
        .selectExpr("*", "1L AS points", f"{_THRESHOLD_BLOCK} AS {BLOCK}")
    )
    return add_running_totals(
        thresholds, ["code"], "threshold DESC", [*count_aggs, "points"]
    )


def roc_points(thresholds: DataFrame) -> DataFrame:
    """Return the one-vs-rest ROC curve for each category that has both positives and negatives.

    Point 0 is the origin and has a null threshold. Collinear points are kept.
    """
    point = (
        "struct(points_running AS point_number, "
        "CAST(threshold AS DECIMAL(7, 6)) AS threshold, "
        "negatives_running / negatives_total AS fpr, positives_running / positives_total AS tpr)"
    )
    origin = "struct(0L AS point_number, NULL AS threshold, 0D AS fpr, 0D AS tpr)"
    return thresholds.filter("positives_total > 0 AND negatives_total > 0").selectExpr(
        f"{category_name('code')} AS category",
        f"inline(if(points_running = 1, array({origin}, {point}), array({point})))",
    )


def compute_roc_auc(thresholds: DataFrame) -> DataFrame:
    """Compute ROC AUC per category, and the macro average over categories where it is defined.

    AUC is the probability that a positive scores higher than a negative, with ties counting as half.
    It is computed from the running counts, which avoids pairwise comparisons.
    """
    concordant_pairs = "sum(negatives * (positives_running - positives / 2))"
    auc_aggs = {
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "auc": safe_divide(concordant_pairs, "double(sum(positives)) * sum(negatives)"),
    }
    row_exprs = [
        {
            "category": literal(category),
            "positives": f"coalesce(max(positives) FILTER (WHERE code = {code}), 0)",
            "negatives": f"coalesce(max(negatives) FILTER (WHERE code = {code}), 0)",
            "auc": f"max(auc) FILTER (WHERE code = {code})",
        }
        for code, category in enumerate(CATEGORIES)
    ]
    macro_avg_exprs = {"positives": "NULL", "negatives": "NULL", "auc": "avg(auc)"}
    row_exprs.append({"category": literal(MACRO_AVERAGE), **macro_avg_exprs})
    return tabulate(thresholds.groupBy("code").agg(*columns(auc_aggs)), row_exprs)


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Return each category's labelled job count, with its metrics and ROC AUC on the test split.

    AUC uses unrounded probabilities. `scored` is read several times and should be materialised.
    """
    label_counts = tabulate(
        scored,
        (
            {
                "category": literal(category),
                "labelled_jobs": f"count_if(target = {code})",
            }
            for code, category in enumerate(CATEGORIES)
        ),
    )
    test_jobs = held_out(scored)
    auc_scores = compute_roc_auc(threshold_counts(test_jobs, exact=True)).selectExpr(
        "category", "auc"
    )
    return label_counts.join(compute_class_metrics(test_jobs), "category").join(
        auc_scores, "category"
    )


def held_out(scored: DataFrame) -> DataFrame:
    """Return the jobs in the test split."""
    return scored.filter("split = 'test'")
