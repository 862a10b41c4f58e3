"""Extraction stage: extract current rows from the revision logs and generate rule labels."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.sql import to_select_exprs, literal
from jobtriage.operators.joins import Cohort, make_cohort_filter
from jobtriage.operators.labels import DEFAULT_NOISE_RATE, add_label_noise
from jobtriage.operators.revisions import (
    REVISION,
    entity_key,
    filter_flagged_latest,
    get_latest_revisions,
    with_text_keys,
)
from jobtriage.operators.rules import LABEL_COLUMNS, apply_rules
from jobtriage.operators.tables import union_all, tabulate
from jobtriage.plans.inputs import (
    validate_sources,
    core_tables,
    load_entities,
    load_state,
)
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, DEFAULT_SEED, Policy
from jobtriage.sources.catalog import Source, Sources
from jobtriage.sources.schemas import COHORT, ENTITIES, EVENTS, RULE_LABELS
from jobtriage.sources.storage import Folder, Output
from jobtriage.vocabulary import CATEGORIES

log = logging.getLogger(__name__)

EXTRACTED_TABLES = (*(entity.table for entity in ENTITIES), EVENTS)


def extracted_sources(output: Output) -> Sources:
    """Return this stage's output tables as sources for downstream stages."""
    table_names = (*EXTRACTED_TABLES, RULE_LABELS)
    return Sources(
        output.spark, locations={name: output.path(name) for name in table_names}
    )


def write_current_tables(
    sources: Sources, output: Output, cohort: Cohort | None = None
) -> dict[str, DataFrame]:
    """Write the events and each entity's current rows with both text keys, optionally filtered to a cohort."""
    sources.protect(core_tables(sources), map(output.path, EXTRACTED_TABLES))
    latest = {
        entity: filter_flagged_latest(df)
        for entity, df in load_entities(sources.spark, sources).items()
    }
    events = sources.read(EVENTS)
    filter_cohort = make_cohort_filter(
        cohort, union_all(df.select("account_id") for df in (*latest.values(), events))
    )
    tables = {
        entity.table: with_text_keys(
            get_latest_revisions(filter_cohort(df), entity.key, whole=True), entity
        )
        for entity, df in latest.items()
    }
    return output.write_all({**tables, EVENTS: filter_cohort(events)})


def write_labels(
    output: Output, as_of: date, policy: Policy, noise_rate: float, seed: int
) -> DataFrame:
    """Label the extracted jobs, add noise, and write `v1_labels` and `extraction_report`."""
    state = load_state(output.spark, extracted_sources(output), as_of, policy)
    noisy_labels = add_label_noise(
        apply_rules(state, policy).selectExpr(*LABEL_COLUMNS), noise_rate, seed
    )
    output_columns = {name: name for name in LABEL_COLUMNS if name != "rule_number"}
    output_columns |= {"v1_category": "noisy_category", "rule_category": "v1_category"}
    labels = output.write(
        RULE_LABELS, noisy_labels.selectExpr(*to_select_exprs(output_columns))
    )
    report = output.write("extraction_report", _extraction_report(output))
    if log.isEnabledFor(logging.INFO):
        for row in report.collect():
            log.info("%s %s: %d", *row)
    return labels


def _extraction_report(output: Output) -> DataFrame:
    def build_row_exprs(report: str, item: str, count_expr: str) -> dict[str, str]:
        return {
            "report": literal(report),
            "item": literal(item),
            "row_count": count_expr,
        }

    table_counts = [
        tabulate(output.read(name), [build_row_exprs("table", name, "count(*)")])
        for name in EXTRACTED_TABLES
    ]
    category_exprs = [
        build_row_exprs("category", name, f"count_if(v1_category = {literal(name)})")
        for name in CATEGORIES
    ]
    return union_all(
        [*table_counts, tabulate(output.read(RULE_LABELS), category_exprs)]
    )


def extract_cohort_state(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    cohort: Cohort | None = None,
) -> DataFrame:
    """Extract the latest state of a cohort's entities and return one row per entity written.

    `cohort` is a list or DataFrame of account IDs and defaults to the `cohort_accounts` source table.
    """
    sources = validate_sources(spark, source)
    if cohort is None:
        sources.check([COHORT])
        cohort = sources.read(COHORT)
    tables = write_current_tables(sources, Output(spark, output), cohort)
    return union_all(
        tables[entity.table].selectExpr(
            *entity_key(entity),
            "job_id",
            (
                REVISION
                if REVISION in tables[entity.table].columns
                else f"int(NULL) AS {REVISION}"
            ),
            "entity_key",
            "job_key",
            f"{entity.event_column} AS last_event_ts",
        )
        for entity in ENTITIES
    )


def extract_and_label_jobs(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    noise_rate: float = DEFAULT_NOISE_RATE,
    seed: int = DEFAULT_SEED,
    cohort: Cohort | None = None,
) -> DataFrame:
    """Extract the six source tables, apply the rules to every job, add noise and return the labels.

    `rule_category` is the category before noise. The reason and money at risk always refer to it.
    """
    sources = validate_sources(spark, source)
    folder = Output(spark, output)
    write_current_tables(sources, folder, cohort)
    return write_labels(folder, as_of, policy, noise_rate, seed)
