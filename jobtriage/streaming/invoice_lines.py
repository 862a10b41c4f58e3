"""Streaming job that ingests imported invoice lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtriage.operators import invoice_lines
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import INVOICE_LINES
from jobtriage.sources.storage import Folder, run_concurrently
from jobtriage.sources.streams import DEFAULT_BATCH_BYTES
from jobtriage.streaming.job import StreamJob, upsert_running_totals, cached


class InvoiceIngest(StreamJob):
    """Appends lines to `imported_invoices` or `invoice_quarantine`, and maintains a `load_report`.

    Both tables are partitioned by `batch_id`, so a replayed batch overwrites only its own partition.
    """

    inputs = (INVOICE_LINES,)

    def __init__(self, spark: SparkSession, folder: Folder = None) -> None:
        super().__init__(spark, folder)
        self.invoices_path = f"{self.folder}/imported_invoices"
        self.quarantine_path = f"{self.folder}/invoice_quarantine"
        self.report = self._table("load_report", ["file_name"])

    def prepare(self, lines: DataFrame) -> DataFrame:
        return invoice_lines.parse_lines(lines)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(df: DataFrame, path: str) -> None:
            df.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")

        with cached(batch_df) as parsed_df:
            counts = invoice_lines.count_outcomes(parsed_df)
            writes = [
                lambda: write_partition(
                    invoice_lines.select_accepted_invoices(parsed_df),
                    self.invoices_path,
                ),
                lambda: write_partition(
                    invoice_lines.select_rejected_lines(parsed_df), self.quarantine_path
                ),
                lambda: upsert_running_totals(
                    self.report, counts, batch_id, add=counts.drop("file_name").columns
                ),
            ]
            run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.report.read()


def stream_invoice_csv_ingest(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream invoice lines into a typed table, quarantine invalid ones, and return the per-file load report."""
    return InvoiceIngest(spark, output).catch_up(source, batch_bytes)
