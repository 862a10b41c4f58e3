"""Tests for the physical plan properties that let the jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from jobtriage.registry import JOBS


@pytest.fixture
def plans_of(spark, messy_tables, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's checkpoints and final result."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        df.explain("formatted")
        return original_checkpoint(df)

    def explain_job(job_name: str) -> str:
        JOBS[job_name](spark, messy_tables).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return explain_job


def find_plan_nodes(plan: str, operator: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {operator}\b", node)
    ]


def test_labelling_scans_each_log_once_and_shuffles_no_text_columns(plans_of):
    plan = plans_of("urgent_jobs")
    scans = find_plan_nodes(plan, "Scan parquet")
    shuffles = find_plan_nodes(plan, "Exchange")
    assert len(scans) == 5
    assert all("EqualTo(is_last_entity_revision,true)" in scan for scan in scans)
    assert len(shuffles) == 3
    assert not any(
        re.search("job_title|job_description|status#", node) for node in shuffles
    )
    assert not find_plan_nodes(plan, "SortAggregate")


def test_backtest_pushes_down_date_filters_and_joins_without_extra_shuffle(plans_of):
    plan = plans_of("backtest_money_recovery")
    assert all(
        "LessThan(loaded_ts" in scan for scan in find_plan_nodes(plan, "Scan parquet")
    )
    assert len(find_plan_nodes(plan, "Exchange")) == 5


def test_entity_coverage_prunes_unused_columns(plans_of):
    scans = "".join(find_plan_nodes(plans_of("entity_coverage"), "Scan parquet"))
    assert not re.search("job_description|status|total|_ts|timestamp", scans)


@pytest.mark.parametrize(
    "name",
    [
        "amount_distribution",
        "daily_money_at_risk",
        "event_gaps",
        "target_correlation",
        "roc_curves",
        "urgent_worklist",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_unpartitioned_windows(plans_of, name):
    plan = plans_of(name)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    unpartitioned_pattern = (
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )"
    )
    assert find_plan_nodes(plan, "Window") and not re.search(
        unpartitioned_pattern, plan
    )
