"""Tests for training and scoring, checked against the reference model and the holdout set."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from jobtriage.operators import metrics, regression
from jobtriage.operators.features import (
    EXTENDED_FEATURES,
    MISSING_MARKERS,
    MODEL_FEATURES,
    FeatureEncoder,
)
from jobtriage.operators.scoring import INTERCEPT, score
from jobtriage.operators.training import CategoryModel, train
from jobtriage.plans import modelling
from jobtriage.plans.features import (
    feature_list,
    impute_recency_features,
    load_features,
    recency_features,
)
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY
from jobtriage.sources.schemas import STORED_LABELS
from jobtriage.sources.storage import Output, Scratch
from jobtriage.vocabulary import (
    CATEGORIES,
    COLD,
    PROBABILITY_COLUMNS,
    URGENT,
    WEIGHT_COLUMNS,
)
from tests.books import Book, make_random_book
from tests.checks import assert_stratified, collect_by_job_id, run_sql_definition
from tests.exact_model import ReferenceModel, area_under_curve

JOB_KEY = ["account_id", "job_id"]
PROBABILITIES = list(PROBABILITY_COLUMNS)


def load_reference_matrix(input_dir: str) -> pd.DataFrame:
    return (
        run_sql_definition("build_feature_matrix", input_dir)
        .set_index(JOB_KEY)
        .sort_index()
    )


def inputs(matrix: pd.DataFrame) -> np.ndarray:
    return matrix[list(MODEL_FEATURES)].fillna(MISSING_MARKERS).to_numpy(float)


def fit_reference_model(matrix: pd.DataFrame) -> ReferenceModel:
    labelled = matrix[matrix.target.notna()]
    return ReferenceModel(inputs(labelled), labelled.target.to_numpy(int))


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toPandas().set_index(JOB_KEY).sort_index()


def get_weights(model: CategoryModel) -> np.ndarray:
    return np.array([list(row.values()) for row in model.coefficients.values()])


def assert_near_optimal(weights: np.ndarray, reference: ReferenceModel) -> None:
    assert reference.objective(weights) <= 1.0001 * reference.objective(
        reference.weights
    )


def assert_consistent_predictions(scored: pd.DataFrame) -> None:
    probabilities = scored[PROBABILITIES].to_numpy()
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert np.array_equal(scored.confidence, probabilities.max(axis=1))
    assert list(scored.predicted_category) == [
        CATEGORIES[i] for i in probabilities.argmax(axis=1)
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "messy_tables"])
def test_training_converges_to_reference_optimum(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    coefficients = (
        modelling.fit_category_model(spark, input_dir).toPandas().set_index("feature")
    )
    weights = (
        coefficients.loc[[INTERCEPT, *MODEL_FEATURES], list(WEIGHT_COLUMNS)]
        .to_numpy()
        .T
    )
    assert_near_optimal(weights, fit_reference_model(load_reference_matrix(input_dir)))
    assert weights[:, 0].sum() == pytest.approx(0, abs=1e-9)

    ranked = coefficients.drop(INTERCEPT)
    assert list(ranked.weight_rank) == list(range(1, 64))
    assert ranked[list(WEIGHT_COLUMNS)].abs().max(axis=1).is_monotonic_decreasing


def test_training_handles_missing_class_constant_feature_and_outlier(spark):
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
    train_df = spark.createDataFrame(
        pa.table({**columns, "target": pa.array(targets, pa.int32())})
    )
    model = train(train_df, FeatureEncoder(tuple(columns), {}, {}))

    assert list(model.coefficients) == [COLD, URGENT]
    assert model.coefficients[COLD]["fixed"] == 0
    assert_near_optimal(
        get_weights(model),
        ReferenceModel(np.column_stack(list(columns.values())), targets),
    )
    assert CategoryModel.from_table(model.to_table(spark)) == model
    assert model.coefficient_table(spark).where("no_action IS NOT NULL").isEmpty()
    assert model.score(train_df).where("prob_null + prob_followup > 0").isEmpty()


def test_training_converges_quickly_with_collinear_features(
    spark, messy_tables, monkeypatch
):
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 40)
    labelled = load_reference_matrix(messy_tables).dropna(subset="target")
    columns = dict(
        zip(MODEL_FEATURES, inputs(labelled).T),
        target=labelled.target.to_numpy("int32"),
    )
    model = train(
        spark.createDataFrame(pa.table(columns)), FeatureEncoder(MODEL_FEATURES, {}, {})
    )
    assert_near_optimal(get_weights(model), fit_reference_model(labelled))


def test_single_class_produces_no_coefficients(spark, tmp_path):
    book = Book().job(1).job(2, age=90)
    for job_id in (1, 2):
        book.add(STORED_LABELS, account_id="A", job_id=job_id, v1_category=COLD)
    assert modelling.fit_category_model(spark, book.write(tmp_path)).isEmpty()


def test_scoring_avoids_overflow_and_breaks_ties_by_lowest_category(spark):
    scorecard = {
        "NoAction": {"x": -1e6},
        "Cold": {INTERCEPT: 0.3},
        "Require Follow Up": {INTERCEPT: 0.1, "one": 0.2},
        "Urgent": {"x": 1e6},
    }
    scored = score(
        spark.range(-1, 2).selectExpr("id AS x", "1 AS one"), scorecard
    ).collect()
    assert [row.predicted_category for row in scored] == ["NoAction", "Cold", "Urgent"]
    assert [row.prob_urgent for row in scored[::2]] == [0, 1]


def test_imputes_missing_recency_with_median_or_sentinel(spark, tmp_path):
    book = (
        Book().job(1, age=1).job(2, age=2).job(3, age=3).job(4, age=10).job(5, age=None)
    )
    imputed = collect_by_job_id(
        impute_recency_features(spark, book.write(tmp_path / "fit"), tmp_path)
    )[5]
    assert (imputed.days_since_created, imputed.days_since_quote_sent) == (2.5, -1)

    saved_encoder = FeatureEncoder.from_rows(
        Output(spark, tmp_path).read("recency_medians").collect()
    )
    new_df = recency_features(
        spark, Book().job(6, age=None).job(7, age=99).write(tmp_path / "new")
    )
    assert collect_by_job_id(saved_encoder.encode(new_df))[6].days_since_created == 2.5


def test_feature_list_records_order_and_encoding(spark, messy_tables):
    features = feature_list(spark, messy_tables).toPandas().set_index("feature")
    assert list(features.index) == list(
        run_sql_definition("standard_scale", messy_tables).columns[3:]
    )
    assert list(features.position) == list(range(1, 64))
    medians = (
        run_sql_definition("recency_features", messy_tables)
        .drop(columns=JOB_KEY)
        .median()
    )
    assert features["median"].dropna().to_dict() == medians.to_dict()
    ranks = run_sql_definition("lead_source_ranks", messy_tables).sort_values(
        "source_rank"
    )
    assert list(features.lead_source.dropna()) == list(ranks.source[:5])


class TestModellingStage:
    @pytest.fixture(scope="class")
    @staticmethod
    def output(spark, tmp_path_factory):
        return Output(spark, tmp_path_factory.mktemp("model"))

    @pytest.fixture(scope="class")
    @staticmethod
    def scored(spark, sample_tables, output):
        return to_indexed_pandas(
            modelling.train_and_score_jobs(spark, sample_tables, output.folder)
        )

    def test_scores_every_job_and_preserves_context_features(
        self, scored, sample_tables
    ):
        passthrough_cols = [
            "job_key",
            "status",
            "v1_category",
            *modelling.CONTEXT_FEATURES,
        ]
        pd.testing.assert_frame_equal(
            scored[passthrough_cols],
            load_reference_matrix(sample_tables)[passthrough_cols],
        )
        assert_consistent_predictions(scored)

    def test_only_labelled_jobs_are_split(self, scored):
        assert list(scored.split == "unlabelled") == list(scored.target.isna())
        labelled = scored[scored.target.notna()]
        assert_stratified(list(zip(labelled.target, labelled.split)))

    def test_scores_match_reference_model_fitted_on_train_split(
        self, scored, sample_tables
    ):
        matrix = load_reference_matrix(sample_tables)
        expected = fit_reference_model(matrix[scored.split == "train"]).probabilities(
            inputs(matrix)
        )
        assert np.abs(scored[PROBABILITIES].to_numpy() - expected).mean() < 0.001

    def test_reports_match_holdout_metrics(self, scored, output):
        holdout = scored[scored.split == "test"]
        is_correct = holdout.predicted_category == holdout.v1_category
        report = output.read("holdout_report").toPandas().set_index("category")
        for category, column in zip(CATEGORIES, PROBABILITY_COLUMNS):
            is_positive = holdout.v1_category == category
            row = report.loc[category]
            assert row.labelled_jobs == (scored.v1_category == category).sum()
            assert row.recall_score == pytest.approx(is_correct[is_positive].mean())
            assert (
                row.precision_score
                == is_correct[holdout.predicted_category == category].mean()
            )
            expected_auc = area_under_curve(
                holdout[column].to_numpy(), is_positive.to_numpy()
            )
            assert row.auc == pytest.approx(expected_auc, abs=1e-4)
            assert row.recall_score >= 0.55 and row.auc >= 0.8

        metadata = output.read("model_metadata").first()
        expected_counts = (63, (scored.split == "train").sum(), len(holdout))
        assert metadata[:6] == ("LogisticRegression", "balanced", 1, *expected_counts)
        assert metadata.accuracy == is_correct.mean() >= 0.68
        assert metadata.macro_auc == pytest.approx(report.auc.mean())
        assert metadata.macro_auc >= 0.86
        assert output.read("confusion_matrix").toPandas().jobs.sum() == len(holdout)
        assert output.read("roc_curves").where("fpr = 1 AND tpr = 1").count() == 4

    def test_standalone_metadata_matches_saved_metadata(
        self, spark, sample_tables, scored, output
    ):
        standalone = modelling.model_metadata(spark, sample_tables).first()
        assert tuple(standalone) == pytest.approx(
            tuple(output.read("model_metadata").first()), abs=0.003
        )


def test_holdout_report_counts_each_test_job_once(spark, messy_tables):
    report = (
        modelling.holdout_report(spark, messy_tables).toPandas().set_index("category")
    )
    class_counts = (
        load_reference_matrix(messy_tables)
        .dropna(subset="target")
        .v1_category.value_counts()
    )
    assert report.labelled_jobs.to_dict() == class_counts.to_dict()
    assert (
        report.support.sum()
        == report.predicted.sum()
        == -(-3 * class_counts.sum() // 10)
    )


def test_holdout_auc_distinguishes_nearly_equal_scores(spark):
    rows = [
        (target, 1 - p_urgent, 0.0, 0.0, p_urgent)
        for target, p_urgent in [(0, 0.0), (0, 1e-9), (3, 2e-9)]
    ]
    scored_df = spark.createDataFrame(rows, ["target", *PROBABILITIES])
    holdout_df = scored_df.selectExpr(
        "*", "'test' AS split", "'NoAction' AS predicted_category"
    )
    auc_by_category = {
        row.category: row.auc for row in metrics.evaluate_holdout(holdout_df).collect()
    }
    assert [auc_by_category[category] for category in CATEGORIES] == [1, None, None, 1]


def test_top_coefficients_are_ranked_per_category(spark, messy_tables):
    top = modelling.top_coefficients(spark, messy_tables, top=5).toPandas()
    expected = pd.DataFrame(
        fit_reference_model(load_reference_matrix(messy_tables)).weights[:, 1:],
        CATEGORIES,
        MODEL_FEATURES,
    )
    assert set(top.feature) == set(expected.abs().max().nlargest(5).index)
    for category, rows in top.sort_values("rank_in_category").groupby("category"):
        assert rows.weight.is_monotonic_decreasing
        assert np.allclose(rows.weight, expected.loc[category, rows.feature], atol=0.02)


def test_top_coefficients_include_lead_source_names(spark, messy_tables):
    top_df = modelling.top_coefficients(spark, messy_tables, top=63).where(
        "lead_source IS NOT NULL"
    )
    encoding_df = feature_list(spark, messy_tables).where("lead_source IS NOT NULL")
    feature_sources = set(top_df.select("feature", "lead_source").collect())
    assert len(feature_sources) == 5 and feature_sources == set(
        encoding_df.select("feature", "lead_source").collect()
    )


@pytest.mark.parametrize("names", [MODEL_FEATURES, EXTENDED_FEATURES])
def test_features_round_trip_through_narrow_scratch_table(spark, messy_tables, names):
    expected_df, encoder = load_features(
        spark, messy_tables, DEFAULT_AS_OF, DEFAULT_POLICY, names
    )
    with Scratch(spark) as scratch:
        stored_df, stored_encoder = load_features(
            spark, messy_tables, DEFAULT_AS_OF, DEFAULT_POLICY, names, scratch
        )
        assert stored_df.dtypes == expected_df.dtypes and stored_encoder == encoder
        assert sorted(stored_df.collect()) == sorted(expected_df.collect())
        assert len(spark.read.parquet(*stored_df.inputFiles()).columns) < 0.6 * len(
            expected_df.columns
        )


def test_saved_model_scores_are_independent_of_other_jobs_in_batch(
    spark, messy_tables, tmp_path
):
    scored = to_indexed_pandas(
        modelling.score_unlabelled_jobs(spark, messy_tables, tmp_path)
    )
    matrix = load_reference_matrix(messy_tables)
    unlabelled = matrix[matrix.target.isna()]
    assert list(scored.index) == list(unlabelled.index)
    expected = fit_reference_model(matrix).probabilities(inputs(unlabelled))
    assert np.abs(scored[PROBABILITIES].to_numpy() - expected).mean() < 0.001
    assert_consistent_predictions(scored)

    # Add enough jobs that refitting the encoder would change every median and the lead source ranking.
    extended_book = make_random_book(seed=7)
    for job_id in range(1000):
        extended_book.job(
            job_id, account_id="new", age=900, idle=900, lead_source="radio"
        )
        extended_book.quote(job_id, account_id="new", total=Decimal(10**9))
    model_path = Output(spark, tmp_path).path(modelling.MODEL)
    rescored_df = modelling.score_with_saved_model(
        spark, extended_book.write(tmp_path / "later"), model_path
    )
    pd.testing.assert_frame_equal(
        to_indexed_pandas(rescored_df).loc[scored.index], scored
    )
