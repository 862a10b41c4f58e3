"""Prepare training labels: label joins, label noise, stratified splits and class weights."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from jobtriage.functions.categories import category_code, category_name
from jobtriage.functions.keys import JOB_KEY, job_uniform_random, job_hash
from jobtriage.functions.sql import array_of, columns, case_when, literal, safe_divide
from jobtriage.operators.ordering import BLOCK, add_running_totals
from jobtriage.operators.tables import tabulate
from jobtriage.policy import DEFAULT_SEED
from jobtriage.vocabulary import CATEGORIES

DEFAULT_NOISE_RATE = 0.12
DEFAULT_TEST_SHARE = 0.3

ClassSizes = Mapping[int, int]


def usable_labels(labels: DataFrame) -> DataFrame:
    """Return one row per job whose label exactly matches one of the four categories."""
    return (
        labels.groupBy(*JOB_KEY)
        .agg(*columns({"target": f"max({category_code('v1_category')})"}))
        .filter("target IS NOT NULL")
        .selectExpr(*JOB_KEY, f"{category_name('target')} AS v1_category", "target")
    )


def attach_labels(jobs: DataFrame, labels: DataFrame, how: str) -> DataFrame:
    """Join jobs to their valid labels, adding `v1_category` and `target`."""
    return jobs.join(usable_labels(labels), list(JOB_KEY), how)


def attach_stored_labels(jobs: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join the stored `v1_category` onto each job. Unrecognised categories get a null `target`.

    `v1_money_at_risk` is included if `labels` has that column.
    """
    label_aggs = {
        name: f"max({name})"
        for name in ("v1_category", "v1_money_at_risk")
        if name in labels.columns
    }
    stored_labels = labels.groupBy(*JOB_KEY).agg(*columns(label_aggs))
    encoded_labels = stored_labels.selectExpr(
        "*", f"{category_code('v1_category')} AS target"
    )
    return jobs.join(encoded_labels, list(JOB_KEY), "left")


def class_balance(labels: DataFrame) -> DataFrame:
    """Return each category's job count and its share of all valid labels."""
    row_exprs = (
        {
            "target": literal(code),
            "category": literal(name),
            "jobs": f"count_if(target = {code})",
            "share": safe_divide(f"count_if(target = {code})", "count(*)"),
        }
        for code, name in enumerate(CATEGORIES)
    )
    return tabulate(usable_labels(labels), row_exprs)


def add_label_noise(
    labels: DataFrame, rate: float = DEFAULT_NOISE_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `noisy_category`, which shifts `v1_category` one level up or down with probability `rate`.

    Shifts are clamped to the category range. Rule-based labels are a pure function of the features,
    so without noise a model trained on them would score far better than it could in production.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the noise rate must lie from 0 to 1, not {rate}")
    random_expr = job_uniform_random(seed, "noise")
    shifts = [
        (f"{random_expr} < {literal(rate / 2)}", "-1"),
        (f"{random_expr} < {literal(float(rate))}", "1"),
    ]
    shifted_category = category_name(
        f"{category_code('v1_category')} + {case_when(shifts, otherwise='0')}"
    )
    return labels.selectExpr(
        "*", f"coalesce({shifted_category}, v1_category) AS noisy_category"
    )


def count_class_sizes(jobs: DataFrame) -> dict[int, int]:
    """Count jobs per `target` code, omitting empty classes."""
    counts = jobs.selectExpr(
        *(f"count_if(target = {code})" for code in range(len(CATEGORIES)))
    )
    return {code: size for code, size in enumerate(counts.first()) if size}


def class_weight(class_sizes: ClassSizes) -> str:
    """Return a SQL expression for sample weights that balance the classes and sum to the job count."""
    total = sum(class_sizes.values())
    weights = {
        code: total / (len(class_sizes) * size) for code, size in class_sizes.items()
    }
    return f"double({_lookup_by_target(weights)})"


def allocate_test_counts(class_sizes: ClassSizes, test_share: float) -> dict[int, int]:
    """Allocate `test_share` of all jobs, rounded up, across classes by the largest remainder method."""
    total = sum(class_sizes.values())
    test_size = math.ceil(Fraction(str(test_share)) * total)
    exact_quotas = {
        code: Fraction(size * test_size, total) for code, size in class_sizes.items()
    }
    test_counts = {code: math.floor(quota) for code, quota in exact_quotas.items()}
    by_remainder = sorted(
        class_sizes, key=lambda code: (test_counts[code] - exact_quotas[code], code)
    )
    for code in by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[code] += 1
    return test_counts


def add_stratified_split(
    jobs: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `split` column (`train`, `test` or `unlabelled`) with an exact test count per class.

    The jobs with the lowest seeded hashes in each class form the test set. Only each class's cutoff is
    collected, and every job is compared against it, so the full job rows are neither sorted nor
    shuffled. `jobs` is read several times and should be materialised.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie from 0 to 1, not {test_share}")
    class_sizes = count_class_sizes(jobs)
    test_count = _lookup_by_target(allocate_test_counts(class_sizes, test_share))
    split_hash = job_hash(seed, "split")
    # Use roughly sqrt(n) blocks of sqrt(n) jobs each.
    block_bits = max(sum(class_sizes.values()).bit_length() // 2, 1)
    hashed_jobs = jobs.filter("target IS NOT NULL").selectExpr(
        "target",
        f"{split_hash} AS draw",
        *JOB_KEY,
        f"shiftright({split_hash}, {64 - block_bits}) AS {BLOCK}",
        "1L AS n",
    )
    contains_cutoff = (
        f"n_before < {test_count} AND {test_count} <= n_before + n_in_block"
    )
    cutoff_rows = (
        add_running_totals(
            hashed_jobs, ["target"], "draw, account_id, job_id", ["n"], contains_cutoff
        )
        .filter(f"n_running = {test_count}")
        .selectExpr("target", "draw", *JOB_KEY)
        .collect()
    )
    cases = [("target IS NULL", "'unlabelled'")]
    for code, cutoff_hash, account_id, job_id in sorted(cutoff_rows):
        cutoff = f"({cutoff_hash}L, {literal(account_id)}, {job_id}L)"
        cases.append(
            (
                f"target = {code} AND ({split_hash}, account_id, job_id) <= {cutoff}",
                "'test'",
            )
        )
    return jobs.selectExpr(
        "*", f"{case_when(cases, otherwise=literal('train'))} AS split"
    )


def _lookup_by_target(values: Mapping[int, float]) -> str:
    return f"{array_of(values.get(code, 0) for code in range(len(CATEGORIES)))}[target]"
