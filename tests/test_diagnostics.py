"""Test that feature contributions are additive and each ablation trial matches a reference fit without its group."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from jobtriage.operators.explanations import explain_scores
from jobtriage.operators.features import FEATURE_GROUPS, MODEL_FEATURES
from jobtriage.operators.scoring import INTERCEPT
from jobtriage.plans import diagnostics, modelling
from jobtriage.plans.features import build_feature_matrix
from jobtriage.sources.storage import Output, Scratch, get_checkpoint_folder
from jobtriage.vocabulary import COLD, URGENT, WEIGHT_COLUMNS
from tests.checks import Stopped
from tests.exact_model import ReferenceModel, area_under_curve
from tests.test_model import JOB_KEY, to_indexed_pandas, inputs, load_reference_matrix


def test_contributions_match_hand_computed_values(spark, capsys):
    rows = [("A", 1, 0.0, 5.0, 0.1), ("A", 2, 1.0, 6.0, 0.1), ("A", 3, 8.0, None, 0.1)]
    jobs_df = spark.createDataFrame(
        rows, "account_id string, job_id long, x double, unweighed double, fixed double"
    )
    scorecard = {COLD: {INTERCEPT: 9.0, "x": -1.0, "fixed": 7.0}, URGENT: {"x": 3.0}}
    contributions_df = explain_scores(jobs_df, scorecard, ["x", "unweighed", "fixed"])
    assert [
        tuple(row)[1:] for row in contributions_df.where("job_id != 2").collect()
    ] == [
        (1, COLD, "x", 0.0, 6.0, 1),
        (1, COLD, "fixed", 0.1, 0.0, 2),
        (1, COLD, "unweighed", 5.0, 0.0, 3),
        (3, URGENT, "x", 8.0, 10.0, 1),
        (3, URGENT, "fixed", 0.1, 0.0, 2),
        (3, URGENT, "unweighed", 0.0, 0.0, 3),
    ]
    contributions_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_trained_model_contributions_sum_to_centred_margin(
    spark, messy_tables, tmp_path
):
    scored_pdf = to_indexed_pandas(
        modelling.train_and_score_jobs(spark, messy_tables, tmp_path)
    )
    model_path = Output(spark, tmp_path).path(modelling.MODEL)
    contributions_pdf = diagnostics.explain_job_scores(
        spark, messy_tables, model_path
    ).toPandas()
    by_job = contributions_pdf.sort_values("contribution_rank").groupby(JOB_KEY)

    model = pd.read_parquet(model_path).set_index("feature")
    coefs = model.loc[list(MODEL_FEATURES)]
    weight_columns = list(WEIGHT_COLUMNS)
    scaled = (
        inputs(load_reference_matrix(messy_tables)) - coefs["mean"].values
    ) / coefs.deviation.replace(0, 1).values
    scores = (
        scaled @ coefs[weight_columns].values
        + model.loc[[INTERCEPT], weight_columns].values
    )
    margins = scores - scores.mean(axis=1, keepdims=True)
    centred_margins = (margins - margins.mean(axis=0))[
        np.arange(len(margins)), scores.argmax(axis=1)
    ]
    assert np.allclose(by_job.contribution.sum(), centred_margins)
    assert list(by_job.predicted_category.first()) == list(
        scored_pdf.predicted_category
    )
    for _, job in by_job:
        assert sorted(job.feature) == sorted(MODEL_FEATURES)
        assert job.contribution.round(9).is_monotonic_decreasing


def test_ablation_trials_match_reference_model_within_tolerance(spark, sample_tables):
    trials = {
        row.dropped_group: row
        for row in diagnostics.feature_group_ablation(spark, sample_tables).collect()
    }
    assert [63 - row.n_features for row in trials.values()] == [
        0,
        5,
        5,
        16,
        11,
        13,
        8,
        5,
    ]

    split = to_indexed_pandas(
        modelling.train_and_score_jobs(spark, sample_tables)
    ).split
    matrix = load_reference_matrix(sample_tables)
    training = matrix[split == "train"]
    test = matrix[split == "test"]
    targets = test.target.to_numpy(int)
    for group, trial in trials.items():
        feature_mask = ~np.isin(MODEL_FEATURES, FEATURE_GROUPS.get(group, ()))
        reference_model = ReferenceModel(
            inputs(training)[:, feature_mask], training.target.to_numpy(int)
        )
        probabilities = reference_model.probabilities(inputs(test)[:, feature_mask])
        macro_auc = np.mean(
            [
                area_under_curve(probabilities[:, code], targets == code)
                for code in range(4)
            ]
        )
        assert (trial.n_train, trial.n_test) == (len(training), len(test))
        assert trial.accuracy == pytest.approx(
            np.mean(probabilities.argmax(axis=1) == targets), abs=0.005
        )
        assert trial.macro_auc == pytest.approx(macro_auc, abs=0.001)
        assert trial.auc_loss == trials["none"].macro_auc - trial.macro_auc
    assert min(trials["recency"].auc_loss, trials["behavioural"].auc_loss) > 0.02


def test_ablation_metrics_are_null_without_labels(spark, empty_tables):
    trials = diagnostics.feature_group_ablation(spark, empty_tables).collect()
    assert [tuple(row)[2:] for row in trials] == [(0, 0, None, None, None)] * 8


def test_build_feature_matrix_leaves_no_temp_tables(spark, messy_tables, tmp_path):
    checkpoint_folder = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    files_before = set(checkpoint_folder.rglob("*.parquet"))
    build_feature_matrix(spark, messy_tables, tmp_path)
    assert set(checkpoint_folder.rglob("*.parquet")) == files_before


def test_scratch_space_removes_only_its_own_tables_even_on_failure(spark, tmp_path):
    source_df = Output(spark, tmp_path).write("source", spark.range(3))
    with pytest.raises(Stopped), Scratch(spark) as scratch:
        first_df = scratch.replace(source_df, source_df)
        second_df = scratch.replace(first_df, first_df)
        paths = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (source_df, first_df, second_df)
        ]
        assert [path.exists() for path in paths] == [True, False, True]
        raise Stopped
    assert [path.exists() for path in paths] == [True, False, False]
