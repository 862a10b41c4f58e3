"""Tests that every job expressible in SQL exactly matches its SQL definition run on DuckDB."""

import pytest

from jobtriage.registry import JOBS
from jobtriage.sql_definitions import list_definition_names
from tests.checks import run_sql_definition

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if name in list_definition_names()]

# Jobs that together cover nearly every operator.
BROAD_JOBS = [
    "extract_cohort_state",
    "ingest_invoice_csv",
    "rule_labels",
    "profile_job_book",
    "build_extended_feature_matrix",
    "roc_curves",
    "explain_job_scores",
    "deliver_next_actions",
    "urgent_worklist",
    "backtest_money_recovery",
]

# Jobs that fit parameters to their input or must return rows even when the input is empty.
JOBS_WITH_AN_EMPTY_CASE = [
    "source_row_counts",
    "column_profile",
    "export_jobs_csv",
    "rule_hit_counts",
    "daily_money_at_risk",
    "weekly_label_backfill",
    "profile_job_book",
    "amount_distribution",
    "engagement_vs_cold_share",
    "correlation_matrix",
    "balanced_class_weights",
    "classification_report",
    "roc_auc",
    "explain_job_scores",
    "deliver_next_actions",
    "backtest_money_recovery",
]


def test_sample_tables_cover_every_rule_and_action(sample_tables):
    assert run_sql_definition("rule_labels", sample_tables).rule_number.nunique() == 19
    assert (
        run_sql_definition(
            "assign_next_action", sample_tables
        ).next_action_reason.nunique()
        == 11
    )
