"""Tests that skew-handling operators return exact results and distribute rows across partitions."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobtriage import DEFAULT_AS_OF, Sources
from jobtriage.operators import joins
from jobtriage.operators.engagement import activity_histogram, compute_event_gaps
from jobtriage.operators.history import build_status_intervals
from jobtriage.operators.joins import make_cohort_filter, join_in_shards
from jobtriage.operators.ordering import compute_exact_stats, rank_rows
from jobtriage.plans.extraction import write_current_tables
from jobtriage.plans.inputs import load
from jobtriage.registry import JOBS
from jobtriage.sources.schemas import COHORT, EVENTS, JOB
from jobtriage.sources.storage import Output
from tests.checks import assert_matches_definition, assert_same_rows


@pytest.fixture
def shuffled_joins(spark):
    """Disable auto-broadcast and partition coalescing so small DataFrames use shuffle joins."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def all_keys_hot(shuffled_joins, monkeypatch):
    """Treat every table as too large to broadcast and any key with more than two rows as hot."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 2)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame (50% one key, 25% null keys) and a lookup table covering most keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id % 50 END"
    skewed_df = spark.range(4000).selectExpr("id", f"{key_expr} AS key")
    return skewed_df, spark.range(40).selectExpr("id AS key", "id * 10 AS figure")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sharded_join_matches_plain_join(lopsided, all_keys_hot, how):
    skewed_df, lookup_df = lopsided
    sharded_df = join_in_shards(skewed_df, lookup_df, ["key"], how, "xxhash64(id)")
    expected_df = skewed_df.join(lookup_df, "key", how).select(sharded_df.columns)
    assert_same_rows(sharded_df.collect(), expected_df.collect())


def test_sharded_join_is_correct_when_hot_keys_exceed_limit(
    lopsided, all_keys_hot, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    skewed_df, lookup_df = lopsided
    sharded_df = join_in_shards(skewed_df, lookup_df, ["key"], "left", "xxhash64(id)")
    assert_same_rows(
        sharded_df.collect(),
        skewed_df.join(lookup_df, "key", "left").select(sharded_df.columns).collect(),
    )


def test_sharded_join_distributes_hot_key_across_partitions(lopsided, all_keys_hot):
    def get_max_partition_size(joined_df) -> int:
        rows = joined_df.selectExpr("spark_partition_id() AS task", "figure").collect()
        return max(Counter(row.task for row in rows).values())

    skewed_df, lookup_df = lopsided
    sharded_df = join_in_shards(skewed_df, lookup_df, ["key"], "left", "xxhash64(id)")
    assert get_max_partition_size(skewed_df.join(lookup_df, "key", "left")) >= 2000
    assert get_max_partition_size(sharded_df) < 1300


def test_cohort_filter_is_consistent_across_input_types(
    spark, messy_tables, shuffled_joins, monkeypatch
):
    events_df = load(spark, messy_tables, EVENTS)
    cohort_df = load(spark, messy_tables, COHORT)
    account_ids = [row.account_id for row in cohort_df.collect()]
    expected = [row for row in events_df.collect() if row.account_id in account_ids]
    assert_same_rows(make_cohort_filter(account_ids)(events_df).collect(), expected)
    assert_same_rows(make_cohort_filter(cohort_df)(events_df).collect(), expected)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(make_cohort_filter(cohort_df)(events_df).collect(), expected)
    assert make_cohort_filter([])(events_df).isEmpty()
    with pytest.raises(TypeError, match="not one text"):
        make_cohort_filter("big")


def test_large_cohort_preserves_predicate_pushdown_and_distributes_hot_accounts(
    spark, messy_tables, all_keys_hot, monkeypatch, capsys
):
    monkeypatch.setattr(Output, "write_all", lambda _, tables: tables)
    sources = Sources(spark, messy_tables)
    tables = write_current_tables(sources, Output(spark), sources.read(COHORT))
    event_rows = (
        tables.pop(EVENTS)
        .selectExpr("account_id", "spark_partition_id() AS task")
        .collect()
    )
    assert len({row.task for row in event_rows if row.account_id == "big"}) > 1
    for df in tables.values():
        df.explain("formatted")
        (pushed_filters,) = [
            line
            for line in capsys.readouterr().out.splitlines()
            if "PushedFilters" in line
        ]
        assert "EqualTo(is_last_entity_revision,true)" in pushed_filters


@pytest.mark.parametrize(
    "name", ["build_feature_matrix", "job_engagement_features", "orphan_children"]
)
def test_results_are_unchanged_when_all_joins_are_sharded(
    spark, messy_tables, all_keys_hot, name
):
    assert_matches_definition(JOBS[name](spark, messy_tables), name, messy_tables)


def test_ranks_are_exact_when_ties_and_groups_span_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, id % 17, 0) AS money",
        "if(id % 5 < 3, 'big', string(id % 40)) AS owner",
    )
    ranked_df = rank_rows(
        df, [F.desc("money"), "owner", "id"], "overall", {"own": ["owner"]}
    )
    expected, owner_counts = [], Counter()
    for row in sorted(df.collect(), key=lambda row: (-row.money, row.owner, row.id)):
        owner_counts[row.owner] += 1
        expected.append((*row, len(expected) + 1, owner_counts[row.owner]))
    assert_same_rows(ranked_df.collect(), expected)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "one": [5.0],
        "far apart": [-1e12, 1e-9],
        "ties": [0.0] * 400 + [1.0] * 400,
        "narrow": [1000 + rng.random() for _ in range(501)],
        "wide": [
            rng.choice([-1, 1, 1]) * rng.lognormvariate(5, 3) for _ in range(2000)
        ],
    }
    rows = [
        {"name": name, "value": value}
        for name in groups
        for value in [*groups[name], None]
    ]
    quantiles = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1}
    stats_df = compute_exact_stats(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["name"], quantiles
    )
    expected = [
        (
            name,
            len(values),
            np.mean(values),
            min(values),
            max(values),
            *np.quantile(values, list(quantiles.values())),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(stats_df.collect(), expected)


@pytest.mark.parametrize("revisions_per_block", [1, 2, 5])
def test_status_intervals_are_merged_across_blocks(
    spark, messy_tables, revisions_per_block
):
    intervals_df = build_status_intervals(
        load(spark, messy_tables, JOB.log), DEFAULT_AS_OF, revisions_per_block
    )
    assert_matches_definition(intervals_df, "job_status_history", messy_tables)


@pytest.mark.parametrize("block_seconds", [1, 200 * 86400, 10**10])
def test_finds_longest_gap_within_and_across_blocks(spark, messy_tables, block_seconds):
    gaps_df = compute_event_gaps(load(spark, messy_tables, EVENTS), block_seconds)
    assert_matches_definition(gaps_df, "event_gaps", messy_tables)


def test_histogram_puts_identical_event_counts_in_middle_bin(spark):
    bins = activity_histogram(
        spark.range(12).selectExpr("string(id % 3) AS account_id")
    ).collect()
    assert {row.bin: row.accounts for row in bins if row.accounts} == {13: 3}
    assert (bins[0].bin_low, bins[-1].bin_high, bins[0].median_events) == (3.5, 4.5, 4)
