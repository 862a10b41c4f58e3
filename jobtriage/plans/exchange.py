"""CSV ingestion of invoice lines and CSV export of jobs for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtriage.operators.invoice_lines import (
    select_accepted_invoices,
    parse_lines,
    select_rejected_lines,
)
from jobtriage.operators.revisions import get_current_rows, with_text_keys
from jobtriage.plans.inputs import load
from jobtriage.sources.catalog import Source, Sources
from jobtriage.sources.csv_tables import read_csv, write_csv
from jobtriage.sources.schemas import INVOICE_LINES, JOB
from jobtriage.sources.storage import Folder, Output

IMPORTED_INVOICES = "imported_invoices"
INVOICE_QUARANTINE = "invoice_quarantine"


def ingest_invoice_csv(
    spark: SparkSession, source: Source, output: Folder = None
) -> DataFrame:
    """Load raw invoice lines into a typed table, quarantine invalid lines, and return the table."""
    parsed = parse_lines(load(spark, source, INVOICE_LINES))
    tables = {
        IMPORTED_INVOICES: select_accepted_invoices(parsed),
        INVOICE_QUARANTINE: select_rejected_lines(parsed),
    }
    return Output(spark, output).write_all(tables)[IMPORTED_INVOICES]


def invoice_csv_quarantine(
    spark: SparkSession, source: Source, output: Folder = None
) -> DataFrame:
    """Write and return the rejected invoice lines with their source file and rejection reason."""
    parsed = parse_lines(load(spark, source, INVOICE_LINES))
    return Output(spark, output).write(
        INVOICE_QUARANTINE, select_rejected_lines(parsed)
    )


def export_jobs_csv(
    spark: SparkSession, source: Source, output: Folder = None
) -> DataFrame:
    """Export the current jobs to the `jobs.csv` directory, then read the export back and return it."""
    sources = Sources.of(spark, source)
    schema = {**JOB.columns, "job_key": "string"}
    path = f"{Output(spark, output).folder}/{JOB.table}.csv"
    job_table = sources.entity_table(JOB)
    sources.protect([job_table], [path])
    jobs = with_text_keys(
        get_current_rows(sources.read(job_table), JOB, whole=True), JOB
    )
    write_csv(jobs.selectExpr(*schema), path, mode="overwrite")
    return read_csv(spark, path, schema)
