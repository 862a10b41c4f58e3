"""Tests for pipeline stages run as jobs: outputs, reruns and recovery after a failure."""

from dataclasses import replace

import pytest

from jobtriage import Sources
from jobtriage.operators.actions import ACTION_COLUMNS
from jobtriage.plans import end_to_end
from jobtriage.plans.delivery import deliver_next_actions
from jobtriage.plans.end_to_end import TriageRun, triage_end_to_end
from jobtriage.plans.extraction import extract_and_label_jobs, extract_cohort_state
from jobtriage.plans.modelling import train_and_score_jobs
from jobtriage.sources.schemas import EVENTS, QUOTE, REVISION_COLUMNS
from jobtriage.sources.storage import Output
from jobtriage.vocabulary import CATEGORIES
from tests.books import Book
from tests.checks import (
    Stopped,
    assert_same_rows,
    database,
    run_sql_definition,
    inject_failure,
)

JOB_KEY = ["account_id", "job_id"]


def test_extraction_writes_rule_labels_with_category_noise(
    spark, messy_tables, tmp_path
):
    labels_pdf = extract_and_label_jobs(spark, messy_tables, tmp_path).toPandas()
    expected_pdf = run_sql_definition("rule_labels", messy_tables).drop(
        columns="rule_number"
    )
    noise_free_pdf = labels_pdf.assign(v1_category=labels_pdf.rule_category).astype(
        {"v1_money_at_risk": float}
    )
    assert_same_rows(
        noise_free_pdf[expected_pdf.columns].itertuples(index=False),
        expected_pdf.itertuples(index=False),
    )
    category_offsets = labels_pdf.v1_category.map(
        CATEGORIES.index
    ) - labels_pdf.rule_category.map(CATEGORIES.index)
    assert set(category_offsets) == {-1, 0, 1}

    report_rows = Output(spark, tmp_path).read("extraction_report").collect()
    counts_pdf = run_sql_definition("source_row_counts", messy_tables)
    table_counts = dict(
        zip(
            counts_pdf.table_name.str.replace("_revision", ""),
            counts_pdf.extracted_rows,
        )
    )
    category_counts = labels_pdf.v1_category.value_counts().to_dict()
    assert {
        row.item: row.row_count for row in report_rows
    } == table_counts | category_counts


def test_extracting_new_cohort_overwrites_previous_output(
    spark, messy_tables, tmp_path
):
    extract_cohort_state(spark, messy_tables, tmp_path)
    entities_df = extract_cohort_state(spark, messy_tables, tmp_path, cohort=["A"])
    assert {row.account_id for row in entities_df.collect()} == {"A"}
    output = Output(spark, tmp_path)
    expected_events = database(messy_tables).sql(
        "SELECT * FROM fe_actions WHERE account_id = 'A'"
    )
    assert_same_rows(output.read(EVENTS).collect(), expected_events.fetchall())
    expected_columns = [*QUOTE.columns, *REVISION_COLUMNS, "entity_key", "job_key"]
    assert output.read(QUOTE.table).columns == expected_columns


def test_model_scores_are_delivered_with_exact_types(spark, messy_tables, tmp_path):
    scored_df = train_and_score_jobs(spark, messy_tables)
    delivered_df = deliver_next_actions(spark, messy_tables, tmp_path, scored=scored_df)
    assert delivered_df.dtypes == deliver_next_actions(spark, messy_tables).dtypes
    prediction_columns = [*JOB_KEY, "predicted_category", "confidence"]
    assert_same_rows(
        delivered_df.select(prediction_columns).collect(),
        scored_df.select(prediction_columns).collect(),
    )
    summary_df = (
        Output(spark, tmp_path)
        .read("account_summary")
        .select("account_id", "total_money_at_risk")
    )
    totals_df = delivered_df.groupBy("account_id").sum("money_at_risk")
    assert summary_df.dtypes[1][1] == "decimal(28,2)" and dict(
        summary_df.collect()
    ) == dict(totals_df.collect())


class TestEndToEnd:
    @pytest.fixture(scope="class")
    @staticmethod
    def run(spark, sample_tables, tmp_path_factory):
        return TriageRun(
            Sources(spark, sample_tables), Output(spark, tmp_path_factory.mktemp("run"))
        )

    @pytest.fixture(scope="class")
    @staticmethod
    def resumed_stages(run):
        """Return the stages executed on retry after a failure midway through the features stage."""
        with inject_failure(end_to_end, "write_correlations"), pytest.raises(Stopped):
            run.run()
        return run.run()

    @pytest.fixture(scope="class")
    @staticmethod
    def result(spark, sample_tables, run, resumed_stages):
        with inject_failure(TriageRun, "run_stage"):
            return triage_end_to_end(spark, sample_tables, run.output.folder)

    def test_restart_runs_only_incomplete_stages(self, resumed_stages):
        assert resumed_stages == ["features", "model", "deliver"]

    def test_model_recovers_rules_from_noisy_labels(self, result, sample_tables):
        jobs_pdf = result.toPandas().set_index(JOB_KEY).sort_index()
        rule_labels_pdf = (
            run_sql_definition("rule_labels", sample_tables)
            .set_index(JOB_KEY)
            .sort_index()
        )
        money_at_risk_pdf = (
            run_sql_definition("job_money_at_risk", sample_tables)
            .set_index(JOB_KEY)
            .sort_index()
        )
        assert jobs_pdf.rule_category.equals(rule_labels_pdf.v1_category)
        assert jobs_pdf.money_at_risk.astype(float).equals(
            money_at_risk_pdf.money_at_risk
        )
        assert 0.05 < (jobs_pdf.v1_category != jobs_pdf.rule_category).mean() < 0.12
        assert (jobs_pdf.predicted_category == jobs_pdf.rule_category).mean() >= 0.75

    def test_scores_without_label_columns_produce_same_actions(
        self, spark, result, sample_tables
    ):
        scores_df = result.drop(
            "rule_category", "v1_category", "money_at_risk", *ACTION_COLUMNS
        )
        delivered_df = deliver_next_actions(spark, sample_tables, scored=scores_df)
        shared_columns = [*JOB_KEY, *ACTION_COLUMNS, "money_at_risk"]
        assert_same_rows(
            delivered_df.select(shared_columns).collect(),
            result.select(shared_columns).collect(),
        )

    def test_account_summary_reconciles_and_is_stored_in_rank_order(
        self, run, result, sample_tables
    ):
        summary_glob = f"{run.output.path('account_summary')}/*.parquet"
        summary_pdf = database(sample_tables).read_parquet(summary_glob).df()
        assert list(summary_pdf.risk_rank) == list(range(1, len(summary_pdf) + 1))
        assert summary_pdf.total_money_at_risk.is_monotonic_decreasing
        job_count, total_at_risk = result.selectExpr(
            "count(*)", "double(sum(money_at_risk))"
        ).first()
        assert summary_pdf.total_jobs.sum() == job_count
        assert summary_pdf.total_money_at_risk.sum() == pytest.approx(total_at_risk)

    def test_stored_features_match_labels_on_money_at_risk(self, run, result):
        features_df, labels_df = (
            run.output.read(name) for name in ("features", "v1_labels")
        )
        shared_columns = [*JOB_KEY, "v1_money_at_risk"]
        assert_same_rows(
            features_df.select(shared_columns).collect(),
            labels_df.select(shared_columns).collect(),
        )
        assert run.output.read("model_metadata").first().n_features == 63

    def test_rejects_upstream_stages_run_with_different_settings(self, run, result):
        with pytest.raises(RuntimeError, match="needs stage features"):
            replace(run, seed=1).run_stage("model")


def test_rerunning_stage_invalidates_downstream_stages(spark, empty_tables, tmp_path):
    run = TriageRun(Sources(spark, empty_tables), Output(spark, tmp_path))
    assert run.run() == list(end_to_end.STAGES)
    run.run_stage("model")
    assert run.run() == ["deliver"]
    assert run.result().isEmpty()


def test_new_source_file_invalidates_completed_stages(spark, tmp_path):
    def make_run() -> TriageRun:
        return TriageRun(
            Sources(spark, tmp_path / "source"), Output(spark, tmp_path / "out")
        )

    Book().job(1).land(tmp_path / "source")
    make_run().run_stage("extract")
    make_run().run_stage("profile")
    Book().job(2).land(tmp_path / "source")
    with pytest.raises(RuntimeError, match="needs stage extract"):
        make_run().run_stage("profile")
