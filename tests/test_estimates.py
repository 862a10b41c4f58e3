"""Test approximate aggregation jobs against exact brute-force results."""

from datetime import timedelta

import pandas as pd
import pytest

from jobtriage.plans.audits import approx_column_distincts
from jobtriage.plans.engagement import approx_active_accounts
from jobtriage.plans.profiling import (
    approx_amount_quantiles,
    approx_label_feature_medians,
)
from jobtriage.sources.schemas import ENTITIES, EVENTS, SCHEMAS
from tests.checks import database, run_sql_definition


@pytest.fixture(params=["sample_tables", "messy_tables", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= 0.05 * exact


def assert_near_quantile(
    estimate: float | None, values: pd.Series, quantile: float
) -> None:
    if values.empty:
        assert estimate is None
        return
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_amount_quantiles(spark, folder):
    children = run_sql_definition("current_children", folder)
    rows = approx_amount_quantiles(spark, folder).collect()
    assert len({row[:2] for row in rows}) == 10
    for row in rows:
        totals = children.amount[children.entity_type == row.entity_type].dropna()
        assert row.amounts == len(totals)
        assert_near_quantile(row.approx_total, totals, row.pct / 100)


def test_feature_medians(spark, folder):
    exact = run_sql_definition("key_feature_values", folder)
    rows = approx_label_feature_medians(spark, folder).collect()
    assert len({row[:2] for row in rows}) == 20
    for row in rows:
        values = exact.value[
            (exact.category == row.category) & (exact.feature == row.feature)
        ]
        assert row.jobs == len(values)
        assert_near_quantile(row.approx_median, values, 0.5)


def test_column_distinct_counts(spark, folder):
    rows = approx_column_distincts(spark, folder).collect()
    tables = [*(entity.log for entity in ENTITIES), EVENTS]
    assert [row[:2] for row in rows] == [
        (name, column) for name in tables for column in SCHEMAS[name]
    ]
    for table, column, row_count, null_count, estimate in rows:
        count_exprs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        (exact,) = database(folder).sql(f"SELECT {count_exprs} FROM {table}").fetchall()
        assert (row_count, null_count) == exact[:2]
        assert_near_count(estimate, exact[2])


def test_active_accounts(spark, folder):
    query_template = (
        "SELECT action_date, list(account_id) FROM fe_actions WHERE {} GROUP BY ALL"
    )
    not_null_filter = "account_id IS NOT NULL AND action_date IS NOT NULL"
    accounts_by_day = dict(
        database(folder).sql(query_template.format(not_null_filter)).fetchall()
    )
    rows = approx_active_accounts(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(accounts_by_day[day])) for day in accounts_by_day
    )
    for row in rows:
        for window_days in (1, 7, 30):
            days = (
                row.action_date - timedelta(days=offset)
                for offset in range(window_days)
            )
            active_accounts = {
                account for day in days for account in accounts_by_day.get(day, [])
            }
            assert_near_count(row[f"active_{window_days}d"], len(active_accounts))
