"""Tests for discovering, validating and reading source tables in each supported format."""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobtriage import SourceError, Sources
from jobtriage.plans.end_to_end import triage_end_to_end
from jobtriage.plans.exchange import export_jobs_csv
from jobtriage.plans.extraction import extract_and_label_jobs, extract_cohort_state
from jobtriage.plans.features import entity_count_features
from jobtriage.plans.labelling import job_money_at_risk, rule_labels
from jobtriage.sources import storage
from jobtriage.sources.csv_tables import write_csv
from jobtriage.sources.schemas import (
    APPOINTMENT,
    ENTITIES,
    ESTIMATE,
    EVENTS,
    INVOICE,
    JOB,
    QUOTE,
    SCHEMAS,
)
from jobtriage.sources.storage import Output, materialize, get_checkpoint_folder
from jobtriage.sql_definitions import build_definition_query
from jobtriage.streaming.events import stream_daily_action_counts
from tests.books import Book, ago, write_rows
from tests.checks import (
    assert_matches_definition,
    assert_same_rows,
    collect_by_job_id,
    database,
)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Generate random text from characters and tokens that CSV readers often treat specially.
    tokens = [
        *"a,\"\\ \t\r\n#;'é请👍\0\ufeff\x85\u2028",
        "\r\n",
        '""',
        "null",
        "NaN",
        "job_title",
    ]
    rng, book = random.Random(5), Book()
    texts = [
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(1500)),
    ]
    for index, text in enumerate([*texts, "long, " * 20_000]):
        book.job(
            2**63 - 1 - index,
            job_title=text,
            job_description=rng.choice([*texts, None]),
            last_job_event_type=text,
            last_job_event_ts=ago(index, index),
        )
    source_dir = book.write(tmp_path / "source")
    export_jobs_csv(spark, source_dir, tmp_path / "out")
    rerun_df = export_jobs_csv(spark, source_dir, tmp_path / "out")
    assert_matches_definition(rerun_df, "export_jobs_csv", source_dir)


def test_reads_revision_logs_from_csv_folders(spark, messy_tables, tmp_path):
    for entity in ENTITIES:
        write_csv(
            Sources(spark, messy_tables).read(entity.log), str(tmp_path / entity.log)
        )
    sources = Sources(spark, tmp_path, multiline=[JOB.log, ESTIMATE.log, INVOICE.log])
    assert_matches_definition(rule_labels(spark, sources), "rule_labels", messy_tables)


def test_extraction_from_csv_snapshots_produces_same_labels(
    spark, messy_tables, tmp_path
):
    queries = {
        entity.table: build_definition_query(f"current_{entity.table}")
        for entity in ENTITIES
    }
    for name, query in {**queries, EVENTS: f"SELECT * FROM {EVENTS}"}.items():
        database(messy_tables).sql(query).select(*SCHEMAS[name]).write_csv(
            str(tmp_path / f"{name}.csv")
        )
    csv_labels_df = extract_and_label_jobs(
        spark, Sources(spark, tmp_path, multiline=SCHEMAS), tmp_path / "out"
    )
    assert_same_rows(
        csv_labels_df.collect(), extract_and_label_jobs(spark, messy_tables).collect()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_snapshots_do_not_require_revision_columns(spark, tmp_path, line_end):
    def write_entity_csv(entity, *rows: dict) -> None:
        header = ["note", *reversed(entity.columns)]
        lines = [header, *([row.get(name, "") for name in header] for row in rows)]
        text = "".join(",".join(line) + line_end for line in lines)
        (tmp_path / f"{entity.table}.csv").write_bytes(text.encode())

    job_key = {"account_id": "A", "job_id": "7"}
    timestamps = {
        "job_created_timestamp": "2026-03-01T10:00:00+10:00",
        "last_job_event_ts": "soon",
    }
    write_entity_csv(
        JOB, {**job_key, **timestamps, "entity_id": "7", "customer_id": "12.0"}
    )
    quote = {
        "quote_id": "1",
        "quote_status": "Sent",
        "is_approved": "False",
        "total": "99.5",
    }
    write_entity_csv(QUOTE, {**job_key, **quote, "issued_timestamp": "2026-03-18"})
    for entity in (INVOICE, APPOINTMENT, ESTIMATE):
        write_entity_csv(entity)

    job = Sources(spark, tmp_path).read(JOB.table).first()
    assert (job.entity_id, job.customer_id, job.last_job_event_ts) == (7, 12, None)
    assert job.job_created_timestamp == datetime(2026, 3, 1)
    label = collect_by_job_id(rule_labels(spark, tmp_path))[7]
    assert label.v1_reasoning == "Quote sent 5d ago, warm lead"
    assert label.v1_money_at_risk == Decimal("99.50")


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    header = ",".join(SCHEMAS[EVENTS])
    line = '"A, ""B""",2026-03-01 10:00:00,2026-03-01,tap,Note Added\n'
    (tmp_path / f"{EVENTS}.csv").write_text(f"{header}\n{line * 200_000}")
    events_df = Sources(spark, tmp_path).read(EVENTS)
    assert events_df.select(F.spark_partition_id()).distinct().count() > 1
    assert events_df.groupBy("account_id").count().collect() == [('A, "B"', 200_000)]


def test_line_breaks_in_csv_fields_require_multiline_option(spark, tmp_path):
    (tmp_path / f"{EVENTS}.csv").write_text(
        ",".join(SCHEMAS[EVENTS]) + '\nA,,,"two\nlines",Note Added\n'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Sources(spark, tmp_path).read(EVENTS).select("account_id").collect()
    assert (
        Sources(spark, tmp_path, multiline=[EVENTS]).read(EVENTS).first().event_name
        == "two\nlines"
    )


def test_deduplicates_entities_in_snapshot_tables(spark, tmp_path):
    book = (
        Book()
        .job(1)
        .job(1)
        .quote(1, total=Decimal(7))
        .quote(1, quote_id=1, total=Decimal(5), idle=9)
    )
    book.invoice(1, last_invoice_event_ts=None).invoice(
        1, invoice_id=1, last_invoice_event_ts=None
    )
    for entity in ENTITIES:
        write_rows(
            entity.table, book.rows[entity.log], tmp_path / f"{entity.table}.parquet"
        )
    assert entity_count_features(spark, tmp_path).select(
        "quote_count", "invoice_count"
    ).collect() == [(1, 1)]
    assert job_money_at_risk(spark, tmp_path).first().money_at_risk == 7


def test_partitioned_source_with_tz_aware_timestamps_conforms_to_schema(
    spark, messy_tables, tmp_path
):
    events_df = Sources(spark, messy_tables).read(EVENTS)
    utc_timestamp = F.expr("to_timestamp(string(action_timestamp) || 'Z')")
    source_df = events_df.withColumns(
        {"action_timestamp": utc_timestamp, "feed": F.lit("web")}
    )
    source_df.write.partitionBy("feed", "action_date").parquet(str(tmp_path / EVENTS))
    assert_same_rows(
        Sources(spark, tmp_path).read(EVENTS).collect(), events_df.collect()
    )

    counts_df = stream_daily_action_counts(spark, tmp_path, tmp_path / "out")
    assert_matches_definition(counts_df, "stream_daily_action_counts", messy_tables)


def test_reads_catalog_table_in_utc(spark):
    spark.sql(
        "SELECT 17 AS account_id, TIMESTAMP '2026-03-01 23:30:00Z' AS action_timestamp, "
        "DATE '2026-03-01' AS action_date, 'tap' AS event_name, NULL AS action_category, 1 AS extra"
    ).createOrReplaceTempView("warehouse_events")
    sources = Sources(spark, locations={EVENTS: "table:warehouse_events"})
    event = sources.read(EVENTS).first()
    assert (event.account_id, event.action_timestamp) == (
        "17",
        datetime(2026, 3, 1, 23, 30),
    )


@pytest.mark.parametrize("job", [extract_cohort_state, triage_end_to_end])
def test_missing_columns_fail_job_before_writing_output(spark, tmp_path, job):
    source_dir = Path(Book().job(1).write(tmp_path / "source"))
    quotes_path = source_dir / f"{QUOTE.log}.parquet"
    pq.write_table(
        pq.read_table(quotes_path).drop_columns(["total", "is_deleted"]), quotes_path
    )
    with pytest.raises(
        SourceError, match="quote_revisions .* columns: is_deleted, total"
    ):
        job(spark, source_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
    with pytest.raises(SourceError, match="is_deleted, total"):
        job_money_at_risk(spark, source_dir)


def test_source_error_names_missing_or_unknown_table(spark, tmp_path):
    with pytest.raises(SourceError, match="job_revisions"):
        rule_labels(spark, tmp_path)
    with pytest.raises(SourceError, match="jbos"):
        Sources(spark, locations={"jbos": str(tmp_path)})


def test_output_cannot_overwrite_source(spark, tmp_path):
    source_dir = Book().job(1).write(tmp_path)
    with pytest.raises(SourceError, match="would replace its own source"):
        extract_cohort_state(spark, source_dir, f"file:{source_dir}/.")
    assert (tmp_path / f"{EVENTS}.parquet").is_file()


def test_default_output_is_unique_subfolder_of_checkpoint_folder(spark):
    first_dir = Output(spark).folder
    second_dir = Output(spark).folder
    assert first_dir != second_dir
    assert second_dir.startswith(get_checkpoint_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_folder(master):
    session = mock.Mock(conf={})
    session.sparkContext.configure_mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_preserves_caller_session_config(spark):
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    session = spark.newSession()
    session.conf.unset(limit_key)
    materialize(session.range(1))
    assert session.conf.get(limit_key, None) is None
    first_ctx = storage._limit_codegen_method_size(session)
    second_ctx = storage._limit_codegen_method_size(session)
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert session.conf.get(limit_key) == "8000"
    assert session.conf.get(limit_key, None) is None
    session.conf.set(limit_key, "9000")
    materialize(session.range(1))
    assert session.conf.get(limit_key) == "9000"
