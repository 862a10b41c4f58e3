"""Tests for the Newton solver used on large training sets, checked against the reference model."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from jobtriage.operators import newton, training
from jobtriage.operators.features import MODEL_FEATURES, FeatureEncoder
from jobtriage.plans import diagnostics, modelling
from jobtriage.vocabulary import CATEGORIES, COLD, URGENT
from tests.exact_model import ReferenceModel
from tests.test_model import (
    PROBABILITIES,
    assert_near_optimal,
    fit_reference_model,
    to_indexed_pandas,
    inputs,
    load_reference_matrix,
    get_weights,
)


@pytest.fixture
def always_newton(monkeypatch):
    monkeypatch.setattr(training, "MAX_MLLIB_JOBS", 0)
    monkeypatch.setattr(training, "fit_regression", None)


def test_large_training_set_converges_in_few_spark_jobs(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(110_000, 6)).cumsum(axis=1)
    targets = (3 * features[:, :4] + rng.gumbel(size=(len(features), 4))).argmax(axis=1)
    columns = dict(zip("abcdef", features.T))
    train_df = spark.createDataFrame(
        pa.table({**columns, "target": targets.astype("int32")})
    )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "large fit")
    try:
        model = training.train(train_df, FeatureEncoder(tuple(columns), {}, {}))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_near_optimal(get_weights(model), ReferenceModel(features, targets))
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("large fit")) <= 16
    )


@pytest.mark.parametrize("copies", [5, 100])
def test_newton_converges_quickly_under_quasi_complete_separation(
    spark, always_newton, copies
):
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.normal(size=(3000, 4)), rng.random(3000) < 0.06])
    targets = np.where(
        features[:, 4], 0, (features[:, :4] + rng.gumbel(size=(3000, 4))).argmax(axis=1)
    )
    features = np.tile(features, (copies, 1))
    targets = np.tile(targets, copies)
    columns = dict(zip(("a", "b", "c", "d", "cancelled"), features.T))
    train_df = spark.createDataFrame(
        pa.table({**columns, "target": targets.astype("int32")})
    ).coalesce(4)

    with patch.object(
        newton._NewtonState,
        "advance",
        autospec=True,
        side_effect=newton._NewtonState.advance,
    ) as advance_spy:
        model = training.train(train_df, FeatureEncoder(tuple(columns), {}, {}))
    assert np.allclose(
        get_weights(model)[:, 1:],
        ReferenceModel(features, targets).weights[:, 1:],
        atol=0.003,
    )
    assert advance_spy.call_count <= 11


def test_incremental_hessian_update_uses_only_affected_rows():
    rng = np.random.default_rng(0)
    examples = np.column_stack(
        [np.arange(900) % 3, rng.normal(size=900), rng.random(900) < 0.1]
    )
    (batch,) = newton._pack_blocks(
        [pa.record_batch([examples.tolist()], names=["example"])]
    )
    block = [field[0].as_py() for field in batch]

    def compute_sums(weights, base_weights):
        return newton._block_sums(
            np.zeros(2),
            dict.fromkeys(range(3), 300),
            [([0, 1], weights, base_weights)],
            block,
        )[0]

    old_weights = rng.normal(size=(3, 3))
    new_weights = old_weights + np.outer([2, -1, -1], [0, 0, 1])
    with patch.object(
        newton, "_corrections", wraps=newton._corrections
    ) as corrections_spy:
        loss, gradient, hessian_delta = compute_sums(new_weights, old_weights)
    assert corrections_spy.call_args.args[0].shape[1] == examples[:, 2].sum()
    for actual, expected in zip(
        (loss, gradient, compute_sums(old_weights, None)[2] + hessian_delta),
        compute_sums(new_weights, None),
    ):
        assert np.allclose(actual, expected)
    assert not compute_sums(old_weights, old_weights)[2].any()


@pytest.mark.parametrize("tables", ["sample_tables", "messy_tables"])
def test_newton_converges_on_full_feature_set(spark, request, always_newton, tables):
    matrix = load_reference_matrix(request.getfixturevalue(tables))
    columns = dict(
        zip(MODEL_FEATURES, inputs(matrix).T),
        target=pa.array(matrix.target, pa.int32()),
    )
    train_df = spark.createDataFrame(pa.table(columns)).repartition(3)
    model = training.train(train_df, FeatureEncoder(MODEL_FEATURES, {}, {}))
    reference = fit_reference_model(matrix)

    assert_near_optimal(get_weights(model), reference)
    assert get_weights(model)[:, 0].sum() == pytest.approx(0, abs=1e-9)
    assert np.allclose(list(model.scaler.means.values()), reference.means)
    assert np.allclose(
        list(map(model.scaler.divisor, MODEL_FEATURES)), reference.deviations
    )


def test_newton_handles_missing_class_constant_feature_and_outlier(
    spark, always_newton
):
    rng = np.random.default_rng(0)
    amount, extra = rng.lognormal(6, 1, (2, 400))
    targets = np.where(np.log(extra) + rng.normal(size=400) > 6.5, 3, 1)
    amount[0] = 1e7
    columns = {
        "amount": amount,
        "both": amount + extra,
        "twin": amount,
        "fixed": [0.1] * 400,
    }
    columns["count"] = np.arange(400) - 200
    train_df = spark.createDataFrame(
        pa.table({**columns, "target": pa.array(targets, pa.int32())})
    )
    model = training.train(
        train_df.repartition(5, "target"), FeatureEncoder(tuple(columns), {}, {})
    )

    assert list(model.coefficients) == [COLD, URGENT]
    assert model.coefficients[COLD]["fixed"] == model.scaler.deviations["fixed"] == 0
    assert_near_optimal(
        get_weights(model),
        ReferenceModel(np.column_stack(list(columns.values())), targets),
    )


def test_models_trained_in_shared_passes_converge_independently(
    spark, messy_tables, always_newton
):
    labelled = load_reference_matrix(messy_tables).dropna(subset="target")
    features = inputs(labelled)
    targets = labelled.target.to_numpy("int32")
    train_df = spark.createDataFrame(
        pa.table(dict(zip(MODEL_FEATURES, features.T), target=targets))
    )
    subsets = [slice(5, None), slice(None, 20), slice(None, None, -2)]
    models = training.train_per_encoder(
        train_df, [FeatureEncoder(MODEL_FEATURES[subset], {}, {}) for subset in subsets]
    )
    for model, subset in zip(models, subsets, strict=True):
        assert_near_optimal(
            get_weights(model), ReferenceModel(features[:, subset], targets)
        )


def test_ablation_packs_training_data_once(spark, sample_tables, always_newton):
    with patch.object(newton, "packed", wraps=newton.packed) as packed_spy:
        trials = diagnostics.feature_group_ablation(spark, sample_tables).collect()
    auc_losses = {trial.dropped_group: trial.auc_loss for trial in trials}
    assert packed_spy.call_count == 1 and len(auc_losses) == 8
    assert (
        min(auc_losses["recency"], auc_losses["behavioural"]) > 0.02
        and abs(auc_losses["frequency"]) < 0.01
    )


def test_newton_top_coefficients_match_reference_model(
    spark, sample_tables, always_newton
):
    expected = dict(
        zip(
            MODEL_FEATURES,
            fit_reference_model(load_reference_matrix(sample_tables)).weights[:, 1:].T,
        )
    )
    magnitudes = sorted(
        (abs(weights).max() for weights in expected.values()), reverse=True
    )
    top_rows = modelling.top_coefficients(spark, sample_tables).collect()
    assert len(top_rows) == 72
    for row in top_rows:
        assert row.weight == pytest.approx(
            expected[row.feature][CATEGORIES.index(row.category)], abs=0.003
        )
        assert abs(expected[row.feature]).max() == pytest.approx(
            magnitudes[row.weight_rank - 1], abs=0.003
        )


def test_newton_scores_for_unlabelled_jobs_match_reference_model(
    spark, sample_tables, always_newton
):
    matrix = load_reference_matrix(sample_tables)
    unlabelled = matrix[matrix.target.isna()]
    scored = to_indexed_pandas(modelling.score_unlabelled_jobs(spark, sample_tables))
    assert list(scored.index) == list(unlabelled.index)
    assert np.allclose(
        scored[PROBABILITIES],
        fit_reference_model(matrix).probabilities(inputs(unlabelled)),
        atol=0.001,
    )
