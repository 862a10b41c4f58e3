"""Run vectorized functions over texts in Arrow batches of bounded byte size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtriage.llm.arrays import iter_bounded_slices, lengths_to_offsets, run_heads
from jobtriage.llm.cluster import ship_package_to_executors

# Vectorized code uses tens of bytes of memory per byte of text, so Spark's batches are split to this size.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most `max_bytes`. An oversized text gets its own slice."""
    return iter_bounded_slices(_estimate_row_bytes(texts), max_bytes)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted input to about `max_bytes` of `data` per batch without splitting a key's rows."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        group_offsets = np.append(
            np.flatnonzero(run_heads(combined[key].to_numpy())), len(combined)
        )
        slices = iter_bounded_slices(
            np.diff(
                lengths_to_offsets(_estimate_row_bytes(combined["data"]))[group_offsets]
            ),
            max_bytes,
        )
        pending = [
            combined[group_offsets[groups.start] : group_offsets[groups.stop]]
            for groups in slices
        ]
        # The last group may continue in the next batch, so keep it buffered.
        yield from pending[:-1]
        pending = pending[-1:]
    yield from pending


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to slices of texts, with nulls replaced by empty strings."""
    ship_package_to_executors(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield func(texts[row_slice].fill_null(""))
            _release_freed_memory()

    # Mark as nondeterministic so Spark does not evaluate the UDF twice when it is both filtered on and selected.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def _release_freed_memory() -> None:
    """Release unused allocator memory. Reused workers would otherwise retain every operator's peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package_to_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def content_digest(column: str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, used in keys in place of the text."""
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, dropping existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    with_struct_df = df.withColumn(temp_col, struct)
    fields = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)
