"""Modelling stage: label preparation, training, evaluation and scoring."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.keys import JOB_KEY
from jobtriage.functions.sql import to_select_exprs, case_when, literal, struct_of
from jobtriage.operators import labels, metrics
from jobtriage.operators.actions import ACTION_INPUTS
from jobtriage.operators.features import MODEL_FEATURES, FeatureEncoder
from jobtriage.operators.labels import DEFAULT_NOISE_RATE, DEFAULT_TEST_SHARE
from jobtriage.operators.training import (
    DEFAULT_C,
    CategoryModel,
    build_training_examples,
    fit_scaler_and_count_classes,
    train,
)
from jobtriage.plans.features import (
    FEATURE_LIST,
    FEATURES,
    encode_jobs,
    load_features,
    write_features,
)
from jobtriage.plans.inputs import load_labels
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, DEFAULT_SEED, Policy
from jobtriage.sources.catalog import Source
from jobtriage.sources.storage import Folder, Output, Scratch, materialize
from jobtriage.vocabulary import CATEGORIES, PROBABILITY_COLUMNS, WEIGHT_COLUMNS

log = logging.getLogger(__name__)

MODEL = "model"
SCORED_JOBS = "scored_jobs"
STRONGEST_FEATURES = 18

# Features included alongside each score to help explain it.
CONTEXT_FEATURES = (
    "days_since_created",
    "days_since_last_activity",
    "money_at_risk",
    "total_entity_count",
    "completeness_score",
    "lifecycle_stage",
    "has_emergency_language",
    "has_overdue_invoice",
    "fe_total_action_count",
    "fe_has_any_action",
)
_SCORE_COLUMNS = (
    "job_key",
    *JOB_KEY,
    "status",
    "v1_category",
    "target",
    "split",
    "predicted_category",
    *PROBABILITY_COLUMNS,
    "confidence",
)
_PREDICTION_COLUMNS = (
    *JOB_KEY,
    "predicted_category",
    "confidence",
    *PROBABILITY_COLUMNS,
)


def label_noise(
    spark: SparkSession,
    source: Source,
    noise_rate: float = DEFAULT_NOISE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the training labels with a seeded sample reassigned to an adjacent category."""
    valid_labels = labels.usable_labels(load_labels(spark, source))
    return labels.add_label_noise(valid_labels, noise_rate, seed).drop("target")


def stratified_split(
    spark: SparkSession,
    source: Source,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign labelled jobs to a deterministic train/test split, stratified by category."""
    valid_labels = materialize(labels.usable_labels(load_labels(spark, source)))
    return labels.add_stratified_split(valid_labels, test_share, seed).drop("target")


def balanced_class_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Add a class weight to each labelled job so that all categories contribute equally."""
    valid_labels = materialize(
        labels.usable_labels(load_labels(spark, source)).drop("v1_category")
    )
    weight_expr = labels.class_weight(labels.count_class_sizes(valid_labels))
    return valid_labels.selectExpr("*", f"{weight_expr} AS class_weight")


def standard_scale(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Standardise every job's features using the mean and standard deviation of the labelled jobs."""
    raw_features, encoder = load_features(spark, source, as_of, policy, MODEL_FEATURES)
    matrix = encoder.encode(raw_features)
    scaler, _ = fit_scaler_and_count_classes(
        build_training_examples(matrix, encoder.names), encoder.names
    )
    scaled_exprs = {name: scaler.scaled(name) for name in encoder.names}
    return matrix.selectExpr(*JOB_KEY, "target", *to_select_exprs(scaled_exprs))


def fit_category_model(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Fit the model on all labelled jobs, then write and return its ranked coefficients.

    The result is empty if the labels contain fewer than two categories, as there is nothing to fit.
    """
    coefficients, _ = _fit_on_all_jobs(spark, source, as_of, policy)
    return Output(spark, output).write("model_coefficients", coefficients)


def _fit_on_all_jobs(
    spark: SparkSession, source: Source, as_of: date, policy: Policy
) -> tuple[DataFrame, FeatureEncoder]:
    with Scratch(spark) as scratch:
        raw_features, encoder = load_features(
            spark, source, as_of, policy, MODEL_FEATURES, scratch
        )
        coefficients = train(encoder.encode(raw_features), encoder).coefficient_table(
            spark
        )
        return (
            coefficients.filter(
                literal(len(labels.count_class_sizes(raw_features)) > 1)
            ),
            encoder,
        )


def _split_train_score(
    matrix: DataFrame, encoder: FeatureEncoder, seed: int
) -> tuple[CategoryModel, DataFrame]:
    matrix = labels.add_stratified_split(matrix, DEFAULT_TEST_SHARE, seed)
    model = train(matrix.filter("split = 'train'"), encoder)
    return model, model.score(matrix)


def holdout_report(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on 70% of the labelled jobs and report per-category metrics on the 30% holdout set."""
    with Scratch(spark) as scratch:
        raw_features, encoder = load_features(
            spark, source, as_of, policy, MODEL_FEATURES, scratch
        )
        _, scored = _split_train_score(encoder.encode(raw_features), encoder, seed)
        labelled_scores = materialize(
            scored.filter("target IS NOT NULL").select(*metrics.HOLDOUT_INPUTS)
        )
    return metrics.evaluate_holdout(labelled_scores)


def _describe_run(holdout_metrics: DataFrame, n_features: int) -> DataFrame:
    metadata_exprs = {
        "model_type": "'LogisticRegression'",
        "class_weight": "'balanced'",
        "c": literal(DEFAULT_C),
        "n_features": literal(n_features),
        **metrics.HOLDOUT_TOTALS,
    }
    return holdout_metrics.selectExpr(*to_select_exprs(metadata_exprs))


def model_metadata(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write and return a one-row training summary: settings, split sizes, accuracy and macro AUC."""
    metadata = _describe_run(
        holdout_report(spark, source, as_of, policy, seed), len(MODEL_FEATURES)
    )
    return Output(spark, output).write("model_metadata", metadata)


def _top_coefficients(
    coefficients: DataFrame, encoder: FeatureEncoder, top: int
) -> DataFrame:
    weight_structs = ", ".join(
        struct_of({"category": literal(category), "weight": column})
        for category, column in zip(CATEGORIES, WEIGHT_COLUMNS)
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY category ORDER BY weight DESC, feature)"
    )
    branches = (
        (f"feature = {literal(name)}", literal(value))
        for name, value in encoder.lead_sources.items()
    )
    return (
        coefficients.filter(f"weight_rank <= {top}")
        .selectExpr("feature", "weight_rank", f"inline(array({weight_structs}))")
        .selectExpr("*", f"{rank_expr} AS rank_in_category")
        .selectExpr("*", f"string({case_when(branches)}) AS lead_source")
    )


def top_coefficients(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    top: int = STRONGEST_FEATURES,
) -> DataFrame:
    """Return the model's top features with their weight and rank in each category.

    For one-hot lead source features, `lead_source` holds the original value.
    """
    return _top_coefficients(*_fit_on_all_jobs(spark, source, as_of, policy), top)


def write_model(output: Output, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train on the stored features and write the scored jobs, the model and its evaluation reports.

    Scored jobs include the features needed to assign actions, avoiding a join in the next stage.
    """
    spark = output.spark
    encoder = FeatureEncoder.from_rows(output.read(FEATURE_LIST).collect())
    model, scored = _split_train_score(output.read(FEATURES), encoder, seed)
    output_columns = dict.fromkeys((*_SCORE_COLUMNS, *CONTEXT_FEATURES, *ACTION_INPUTS))
    scored = output.write(SCORED_JOBS, scored.selectExpr(*output_columns))

    test_jobs = metrics.held_out(scored)
    coefficients = model.coefficient_table(spark)
    written_tables = output.write_all(
        {
            MODEL: model.to_table(spark),
            "model_coefficients": coefficients,
            "top_coefficients": _top_coefficients(
                coefficients, encoder, STRONGEST_FEATURES
            ),
            "holdout_report": metrics.evaluate_holdout(scored),
            "confusion_matrix": metrics.confusion_counts(test_jobs),
            "roc_curves": metrics.roc_points(metrics.threshold_counts(test_jobs)),
        }
    )
    metadata = output.write(
        "model_metadata",
        _describe_run(written_tables["holdout_report"], len(encoder.names)),
    )
    if log.isEnabledFor(logging.INFO):
        log.info("trained %s", metadata.first().asDict())
    return scored


def train_and_score_jobs(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the features, train and evaluate the model, and return every job with its score."""
    output_folder = Output(spark, output)
    write_features(spark, source, output_folder, as_of, policy)
    context_exprs = {name: f"double({name})" for name in CONTEXT_FEATURES}
    return write_model(output_folder, seed).selectExpr(
        *_SCORE_COLUMNS, *to_select_exprs(context_exprs)
    )


def score_with_saved_model(
    spark: SparkSession,
    source: Source,
    model_path: str,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score every job in one pass using a previous run's `model` table. Labels are not required."""
    model = CategoryModel.from_table(spark.read.parquet(model_path))
    scored = model.score(encode_jobs(spark, source, as_of, policy, model.encoder))
    return scored.selectExpr(*_PREDICTION_COLUMNS)


def score_unlabelled_jobs(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train and save a model, then reload it to score the jobs that have no valid label."""
    output_folder = Output(spark, output)
    with Scratch(spark) as scratch:
        raw_features, encoder = load_features(
            spark, source, as_of, policy, MODEL_FEATURES, scratch
        )
        output_folder.write(
            MODEL, train(encoder.encode(raw_features), encoder).to_table(spark)
        )

        model = CategoryModel.from_table(output_folder.read(MODEL))
        scored = model.score(
            model.encoder.encode(raw_features.filter("target IS NULL"))
        )
        return output_folder.write(
            "scored_unlabelled_jobs", scored.selectExpr(*_PREDICTION_COLUMNS)
        )
