"""Model diagnostics: per-job score explanations and feature group ablation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from jobtriage.functions.sql import to_select_exprs, literal
from jobtriage.operators import metrics
from jobtriage.operators.explanations import explain_scores
from jobtriage.operators.features import FEATURE_GROUPS, MODEL_FEATURES, model_input
from jobtriage.operators.labels import DEFAULT_TEST_SHARE, add_stratified_split
from jobtriage.operators.scoring import SCORECARD_INPUTS, read_scorecard
from jobtriage.operators.tables import constant_table
from jobtriage.operators.training import CategoryModel, train_per_encoder
from jobtriage.plans.features import encode_jobs, load_features
from jobtriage.plans.inputs import load, load_state
from jobtriage.plans.scoring import build_scorecard_inputs
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, DEFAULT_SEED, Policy
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import MODEL_WEIGHTS
from jobtriage.sources.storage import Scratch, materialize

# Name of the baseline trial, which keeps all feature groups.
NO_DROPPED_GROUP = "none"

_ABLATION_SCHEMA = {
    "dropped_group": "string",
    "n_features": "int",
    "n_train": "bigint",
    "n_test": "bigint",
    "accuracy": "double",
    "macro_auc": "double",
}


def explain_job_scores(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute feature contributions to each job's predicted category, relative to the average job.

    Uses the `model` table of a previous training run at `model_path`, or the stored scorecard by default.
    """
    if model_path is None:
        features_df = build_scorecard_inputs(load_state(spark, source, as_of, policy))
        return explain_scores(
            features_df,
            read_scorecard(load(spark, source, MODEL_WEIGHTS)),
            SCORECARD_INPUTS,
        )
    model = CategoryModel.from_table(spark.read.parquet(model_path))
    features_df = materialize(encode_jobs(spark, source, as_of, policy, model.encoder))
    return explain_scores(features_df, model.scorecard(), model.encoder.names)


def feature_group_ablation(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Retrain without each feature group in turn and report the drop in holdout AUC.

    Features are built and split once. Each trial then fits a separate model on the full training set
    and scores only the test set.
    """
    dropped_groups = {NO_DROPPED_GROUP: (), **FEATURE_GROUPS}
    with Scratch(spark) as scratch:
        unencoded_df, encoder = load_features(
            spark, source, as_of, policy, MODEL_FEATURES, scratch
        )
        labelled_df = add_stratified_split(
            encoder.encode(unencoded_df), DEFAULT_TEST_SHARE, seed
        ).filter("target IS NOT NULL")
        train_df = labelled_df.filter("split = 'train'")
        models = train_per_encoder(
            train_df, [encoder.without(names) for names in dropped_groups.values()]
        )
        input_exprs = {name: model_input(name) for name in encoder.names}
        test_df = scratch.store(
            metrics.held_out(labelled_df).selectExpr(
                "target", "split", *to_select_exprs(input_exprs)
            )
        )
        n_train = train_df.count()
        results = {
            group: _evaluate_ablation(model, n_train, test_df)
            for group, model in zip(dropped_groups, models)
        }
    results_df = constant_table(
        spark, [(group, *result) for group, result in results.items()], _ABLATION_SCHEMA
    )
    return results_df.selectExpr(
        "*", f"{literal(results[NO_DROPPED_GROUP].macro_auc)} - macro_auc AS auc_loss"
    )


def _evaluate_ablation(model: CategoryModel, n_train: int, test_df: DataFrame) -> Row:
    metrics_df = metrics.evaluate_holdout(
        materialize(model.score(test_df).select(*metrics.HOLDOUT_INPUTS))
    )
    metric_exprs = {
        "n_features": literal(len(model.encoder.names)),
        **metrics.HOLDOUT_TOTALS,
    }
    return metrics_df.selectExpr(
        *to_select_exprs(metric_exprs | {"n_train": literal(n_train)})
    ).first()
