"""Storage for intermediate results and output tables.

Both are written to shared storage that every executor can access, so they survive executor loss.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtriage.session import SETTINGS
from jobtriage.sources.files import locate

# Small row groups reduce writer and reader memory usage, and let downstream stages split files.
_ROW_GROUP_BYTES = 16 << 20

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# Number of running actions per session that rely on the method limit override.
_method_limit_ref_counts: Counter[SparkSession] = Counter()
_method_limit_lock = threading.Lock()

T = TypeVar("T")

Folder = str | os.PathLike | None


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="jobtriage-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


@contextmanager
def _limit_codegen_method_size(spark: SparkSession) -> Iterator[None]:
    """For one action, make Spark split generated methods that are too large for the JVM to JIT-compile.

    Projections over all features exceed the JVM's limit and then run about ten times slower. An existing
    session setting is preserved. The override is reference-counted, so the last concurrent action unsets it.
    """
    with _method_limit_lock:
        is_managed = (
            spark in _method_limit_ref_counts
            or spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None
        )
        if is_managed:
            spark.conf.set(_HUGE_METHOD_LIMIT_KEY, SETTINGS[_HUGE_METHOD_LIMIT_KEY])
            _method_limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _method_limit_lock:
            if is_managed and (ref_count := _method_limit_ref_counts.pop(spark)) > 1:
                _method_limit_ref_counts[spark] = ref_count - 1
            elif is_managed:
                spark.conf.unset(_HUGE_METHOD_LIMIT_KEY)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to avoid recomputing it across multiple passes."""
    get_checkpoint_folder(rows.sparkSession)
    with _limit_codegen_method_size(rows.sparkSession):
        return rows.checkpoint()


@contextmanager
def cached_rows(rows: DataFrame) -> Iterator[RDD]:
    """Cache rows as an RDD of tuples for repeated passes in Python, and unpersist it on exit."""
    with _limit_codegen_method_size(rows.sparkSession):
        # The JVM pickles bytes as text. Re-pickle them once in Python to avoid decoding on every pass.
        cached_rdd = rows.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached_rdd
    finally:
        cached_rdd.unpersist()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def store(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the checkpoint folder as Parquet and read it back."""
    return materialize_parquet(rows, make_temp_path(rows.sparkSession, prefix))


class Scratch:
    """Context manager that stores intermediate tables in a temporary folder and deletes it on exit.

    Besides truncating lineage, operators materialize an aggregate before joining it back to its input.
    Otherwise the join reuses the aggregate's partitioning, and adaptive execution cannot split a skewed key.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = make_temp_path(spark, "scratch")
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def new_path(self) -> str:
        """Return a unique path that is deleted when the context exits."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet. The result is valid only until the context exits."""
        path = self.new_path()
        stored_df = materialize_parquet(rows, path)
        self._tables[stored_df] = path
        return stored_df

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the files of `previous_df` if this context stored it."""
        stored_df = self.store(rows)
        if previous_df in self._tables:
            self._remove(self._tables.pop(previous_df))
        return stored_df

    def _remove(self, scratch_path: str) -> None:
        file_system, hadoop_path = locate(self._spark, scratch_path)
        file_system.delete(hadoop_path, True)


def materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    with _limit_codegen_method_size(rows.sparkSession):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small jobs use executors that would sit idle during a large job's final tasks.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class Output:
    """A folder of Parquet tables. Defaults to a new path under the checkpoint folder."""

    def __init__(self, spark: SparkSession, folder: Folder = None) -> None:
        self.spark = spark
        if folder is None:
            folder = make_temp_path(spark, "jobtriage")
        self.folder = os.fspath(folder)
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self.path(name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        with _limit_codegen_method_size(self.spark):
            rows.write.parquet(self.path(name), mode="overwrite")
        self._schemas[name] = rows.schema
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and read them back."""
        writes = [partial(self.write, name, rows) for name, rows in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))
