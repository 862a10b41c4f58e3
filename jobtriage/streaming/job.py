"""Base class and helpers for streaming jobs with idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from jobtriage.functions.sql import to_select_exprs
from jobtriage.operators.joins import broadcast_if_small
from jobtriage.sources.catalog import Source, Sources
from jobtriage.sources.storage import Folder, Output, materialize
from jobtriage.sources.streams import DEFAULT_BATCH_BYTES, BatchBytes, read_stream
from jobtriage.sources.upserts import UpsertTable


def with_stored_row(table: UpsertTable, df: DataFrame, version: int) -> DataFrame:
    """Add a `stored` struct column with the table's row for each key before `version`, or null.

    `df` must be materialised. Reading only earlier versions gives a replayed batch the same result
    as its first attempt.
    """
    stored_df = table.read(
        before=version, keys=broadcast_if_small(df.selectExpr(*table.keys))
    )
    return df.join(
        stored_df.selectExpr(*table.keys, "struct(*) AS stored"), table.keys, "left"
    )


def upsert_running_totals(
    table: UpsertTable, df: DataFrame, version: int, add: Sequence[str]
) -> None:
    """Upsert `df`, adding the stored values to the columns in `add`. Keys in `df` must be unique."""
    # Materialising also fully consumes a replayed batch, which a stateful query needs to commit its state.
    df = materialize(df)
    if table.exists(before=version):
        update_exprs = {
            name: (
                f"CAST({name} + coalesce(stored.{name}, 0) AS {dtype})"
                if name in add
                else name
            )
            for name, dtype in df.dtypes
        }
        df = with_stored_row(table, df, version).selectExpr(
            *to_select_exprs(update_exprs)
        )
    table.upsert(df, version)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across several writes and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


class StreamJob(ABC):
    """Base class for a streaming query whose checkpoint and output tables share one folder.

    On restart, Spark replays the batch that was in progress. Each batch uses its batch ID as the
    table version, so a replay skips any writes that were already committed.
    """

    # Source table names, in the order their streams are passed to `prepare`.
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: Folder = None) -> None:
        self.spark = spark
        self.folder = Output(spark, folder).folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into a single stream whose batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table."""

    def writer(
        self, source: Source, batch_bytes: BatchBytes = DEFAULT_BATCH_BYTES
    ) -> DataStreamWriter:
        """Build the stream writer over the source folders. The caller sets a trigger and starts it."""
        sources = Sources.of(self.spark, source)
        return (
            self.prepare(
                *(read_stream(sources, name, batch_bytes) for name in self.inputs)
            )
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(self.apply)
        )

    def catch_up(
        self, source: Source, batch_bytes: BatchBytes = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.writer(source, batch_bytes).trigger(
            availableNow=True
        ).start().awaitTermination()
        return self.result()

    def _table(
        self, name: str, keys: Sequence[str], precedence: str = "_version"
    ) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", keys, precedence)
