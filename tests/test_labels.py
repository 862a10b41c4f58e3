"""Tests that label noise and the stratified split are deterministic and match the configured rates."""

import math

import pytest

from jobtriage.operators.labels import (
    add_label_noise,
    add_stratified_split,
    allocate_test_counts,
    usable_labels,
)
from jobtriage.plans.inputs import load_labels
from jobtriage.plans.modelling import label_noise, stratified_split
from jobtriage.vocabulary import CATEGORIES
from tests.checks import assert_same_rows, assert_stratified, run_sql_definition


def make_labels(spark, count: int):
    category_expr = (
        "elt(int(id % 4) + 1, 'NoAction', 'Cold', 'Require Follow Up', 'Urgent')"
    )
    return spark.range(count).selectExpr(
        "string(id % 3) AS account_id",
        "id AS job_id",
        f"{category_expr} AS v1_category",
    )


def test_noise_flips_labels_to_adjacent_categories_at_expected_rate(spark):
    noisy_df = add_label_noise(make_labels(spark, 200_000))
    flip_counts = {
        (CATEGORIES.index(before), CATEGORIES.index(after)): count
        for before, after, count in noisy_df.groupBy("v1_category", "noisy_category")
        .count()
        .collect()
        if before != after
    }
    assert set(flip_counts) == {(0, 1), (1, 0), (1, 2), (2, 1), (2, 3), (3, 2)}
    assert all(
        abs(count - 0.06 * 50_000) < math.sqrt(50_000) for count in flip_counts.values()
    )


def test_noise_depends_only_on_seed_and_job_key(spark, messy_tables):
    noisy_rows = label_noise(spark, messy_tables).collect()
    expected = run_sql_definition("usable_labels", messy_tables).iloc[:, :3]
    assert_same_rows([row[:3] for row in noisy_rows], expected.itertuples(index=False))

    subset_df = (
        usable_labels(load_labels(spark, messy_tables))
        .filter("job_id < 30")
        .repartition(7)
    )
    assert set(add_label_noise(subset_df).drop("target").collect()) < set(noisy_rows)
    assert set(label_noise(spark, messy_tables, seed=1).collect()) != set(noisy_rows)
    assert (
        label_noise(spark, messy_tables, 0)
        .filter("noisy_category != v1_category")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({}, {}),
        ({2: 1}, {2: 1}),
        ({0: 10}, {0: 3}),
        ({0: 1, 1: 1, 2: 1, 3: 1}, {0: 1, 1: 1, 2: 0, 3: 0}),
        ({0: 10**17, 3: 11}, {0: 3 * 10**16 + 1, 3: 3}),
    ],
)
def test_allocation_uses_largest_remainder_method(sizes, quotas):
    assert allocate_test_counts(sizes, 0.3) == quotas


@pytest.mark.parametrize("tables", ["messy_tables", "sample_tables", "empty_tables"])
def test_split_preserves_valid_labels_and_class_proportions(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = stratified_split(spark, input_dir).collect()
    expected = run_sql_definition("usable_labels", input_dir).iloc[:, :3]
    assert_same_rows([row[:3] for row in rows], expected.itertuples(index=False))
    assert_stratified([(row.v1_category, row.split) for row in rows])


def test_split_ignores_row_order_and_duplicates(spark, messy_tables):
    labels_df = load_labels(spark, messy_tables)
    shuffled_df = usable_labels(labels_df.union(labels_df).repartition(5))
    expected = stratified_split(spark, messy_tables).collect()
    assert_same_rows(
        add_stratified_split(shuffled_df).drop("target").collect(), expected
    )


def test_split_is_unbiased_by_account_job_id_range_and_label_noise(spark):
    split_df = add_stratified_split(
        add_label_noise(usable_labels(make_labels(spark, 60_000))), test_share=0.25
    )
    for group_expr in (
        "account_id",
        "job_id DIV 10000",
        "noisy_category = v1_category",
    ):
        grouped = split_df.selectExpr(
            f"{group_expr} AS part", "int(split = 'test') AS held"
        ).groupBy("part")
        assert all(
            abs(test_share - 0.25) < 0.02
            for _, test_share in grouped.avg("held").collect()
        )


def test_rejects_out_of_range_noise_rate_and_test_share(spark):
    with pytest.raises(ValueError, match="noise rate"):
        add_label_noise(make_labels(spark, 1), rate=12)
    with pytest.raises(ValueError, match="test share"):
        add_stratified_split(make_labels(spark, 1), test_share=30)
