"""Read source tables as Parquet file streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from jobtriage.sources import files
from jobtriage.sources.catalog import SourceError, Sources
from jobtriage.sources.schemas import SCHEMAS, to_ddl

DEFAULT_BATCH_BYTES = 4 * 1024**3

# A single limit for all sources, or per-source limits so that logs of different sizes can advance in sync.
BatchBytes = int | Mapping[str, int]


def read_stream(
    sources: Sources, name: str, batch_bytes: BatchBytes = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Return a streaming DataFrame over a source table's folder, using its declared schema.

    The folder is read in place, so a restart picks up all files added since the last run. Each micro-batch
    reads whole files totaling at most `batch_bytes`, but always at least one file. Raises `SourceError`
    if the source cannot be streamed, such as a single file or a catalog table.
    """
    spark, (source_format, folder) = sources.spark, sources.locate(name)
    if source_format != "parquet" or not files.is_folder(spark, folder):
        raise SourceError(
            f"to be streamed, {name} must be a folder of Parquet files, not {folder}"
        )
    if files.glob_exists(spark, f"{folder}/[^._]*"):
        sources.check([name])
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    max_bytes = batch_bytes[name] if isinstance(batch_bytes, Mapping) else batch_bytes
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(folder)
