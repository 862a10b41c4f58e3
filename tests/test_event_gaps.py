"""Test the shuffle count and edge-case handling of `event_gaps`."""

from datetime import datetime

from jobtriage.plans.engagement import event_gaps
from jobtriage.sources.schemas import EVENTS
from tests.books import Book, ago
from tests.checks import assert_same_rows


def test_plan_has_two_shuffles_and_one_window(spark, messy_tables, capsys):
    event_gaps(spark, messy_tables).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and plan.count("Window ") == 1


def test_handles_nulls_duplicates_and_pre_epoch_events(spark, tmp_path):
    timestamps_by_account = {
        None: [ago(1), ago(2)],
        "undated": [None],
        "": [ago(1), None],
        "repeated": [ago(1)] * 3,
        "close": [ago(1, 1), ago(1, 7), ago(1, 3), ago(1, 3)],
        "epoch": [
            datetime(1970, 1, 1, 0, 50),
            datetime(1969, 12, 31, 23, 10),
            datetime(1969, 12, 31, 22, 50),
        ],
    }
    builder = Book()
    for account_id, timestamps in timestamps_by_account.items():
        for timestamp in timestamps:
            builder.add(EVENTS, account_id=account_id, action_timestamp=timestamp)
    expected = [
        ("", 1, None, None),
        ("repeated", 3, 0.0, 0.0),
        ("close", 4, 2e-6, 4e-6),
        ("epoch", 3, 3600.0, 6000.0),
    ]
    assert_same_rows(event_gaps(spark, builder.write(tmp_path)).collect(), expected)
