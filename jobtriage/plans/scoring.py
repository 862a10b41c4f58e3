"""Score jobs with the stored scorecard in `model_weights` and evaluate it against the labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.keys import JOB_KEY
from jobtriage.operators import metrics, outcomes
from jobtriage.operators.features import FeatureEncoder, select_features
from jobtriage.operators.labels import attach_labels
from jobtriage.operators.scoring import SCORECARD_INPUTS, read_scorecard, score
from jobtriage.plans.inputs import load, load_labels, load_state
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import MODEL_WEIGHTS
from jobtriage.sources.storage import materialize
from jobtriage.vocabulary import PROBABILITY_COLUMNS


def build_scorecard_inputs(
    state: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the encoded scorecard inputs plus the requested features or job state columns.

    The inputs are materialised because imputing missing values requires medians over all jobs.
    """
    inputs = materialize(select_features(state, [*SCORECARD_INPUTS, *extra_columns]))
    return FeatureEncoder.fit(inputs, SCORECARD_INPUTS).encode(inputs)


def score_state(
    state: DataFrame, source: Source, extra_columns: Sequence[str]
) -> DataFrame:
    """Score the job state with the stored scorecard, including `extra_columns` in the result."""
    scorecard = read_scorecard(load(state.sparkSession, source, MODEL_WEIGHTS))
    return score(build_scorecard_inputs(state, extra_columns), scorecard)


def _load_scores_with_labels(
    spark: SparkSession, source: Source, as_of: date, policy: Policy
) -> DataFrame:
    state = load_state(spark, source, as_of, policy)
    labelled = attach_labels(state, load_labels(spark, source), "left")
    return score_state(labelled, source, ["money_at_risk", "v1_category", "target"])


def _load_labelled_scores(
    spark: SparkSession, source: Source, as_of: date, policy: Policy
) -> DataFrame:
    return _load_scores_with_labels(spark, source, as_of, policy).filter(
        "target IS NOT NULL"
    )


def score_jobs(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each job's four class probabilities, predicted category, confidence and money at risk."""
    scored = score_state(
        load_state(spark, source, as_of, policy), source, ["money_at_risk"]
    )
    return scored.selectExpr(
        *JOB_KEY,
        "predicted_category",
        *PROBABILITY_COLUMNS,
        "confidence",
        "money_at_risk",
    )


def confusion_matrix(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count labelled jobs by actual and predicted category."""
    return metrics.confusion_counts(_load_labelled_scores(spark, source, as_of, policy))


def classification_report(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute per-category precision, recall and F1, their averages and the overall accuracy."""
    scored = _load_labelled_scores(spark, source, as_of, policy)
    return metrics.with_averages(metrics.compute_class_metrics(scored))


def roc_curves(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the one-vs-rest ROC curve for each category over all labelled jobs."""
    scored = _load_labelled_scores(spark, source, as_of, policy)
    return metrics.roc_points(metrics.threshold_counts(scored))


def roc_auc(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the ROC AUC for each category and the macro average."""
    scored = _load_labelled_scores(spark, source, as_of, policy)
    return metrics.compute_roc_auc(metrics.threshold_counts(scored))


def rule_vs_model_counts(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare category counts for stored labels and predictions, and report their agreement."""
    return outcomes.compare_with_labels(
        _load_scores_with_labels(spark, source, as_of, policy)
    )


def rule_model_disagreements(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the jobs whose predicted category differs from the stored label."""
    return outcomes.find_disagreements(
        _load_labelled_scores(spark, source, as_of, policy)
    )
