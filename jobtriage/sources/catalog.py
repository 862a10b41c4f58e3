"""Resolve source table locations and read the tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Collection, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.sql import to_select_exprs
from jobtriage.sources import files
from jobtriage.sources.csv_tables import read_csv_header, read_csv
from jobtriage.sources.schemas import (
    FREE_TEXT_TABLES,
    OPTIONAL_COLUMNS,
    RULE_LABELS,
    SCHEMAS,
    STORED_LABELS,
    TIMESTAMP_TYPE,
    Entity,
    to_ddl,
)
from jobtriage.sources.storage import run_concurrently

TABLE_PREFIX = "table:"


class SourceError(ValueError):
    """A source table is missing, lacks a required column, or would be overwritten by the output."""


class Location(NamedTuple):
    """A table's location. `format` is `parquet`, `csv` or `table` (a catalog table)."""

    format: str
    path: str


class Sources:
    """Resolve, validate and read a job's input tables by logical name.

    Tables are looked up in `folder` as `NAME.parquet`, `NAME.csv` or `NAME/`, unless `locations`
    overrides this with a path or a catalog name of the form `table:catalog.schema.name`.

    Entities are read from their revision log (`job_revisions`) if it exists, and otherwise from a
    snapshot table with one row per entity (`jobs`), such as the extraction stage's output.

    Large CSV files are split across tasks. `multiline` lists the tables whose fields may contain line
    breaks; their files are split into ranges of `csv_range_bytes`, sized for the cluster by default.
    Each table's columns are validated before it is first read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        locations: Mapping[str, str] | None = None,
        multiline: Collection[str] = FREE_TEXT_TABLES,
        csv_range_bytes: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = None if folder is None else os.fspath(folder)
        self.locations = dict(locations or {})
        self.multiline = set(multiline)
        self.csv_range_bytes = csv_range_bytes
        if unknown := (self.locations.keys() | self.multiline) - SCHEMAS.keys():
            raise SourceError(f"unknown source tables: {', '.join(sorted(unknown))}")
        self._found: dict[str, Location] = {}
        self._columns: dict[str, list[str]] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Sources:
        """Create a `Sources` from a folder path, or return an existing instance unchanged."""
        return source if isinstance(source, Sources) else cls(spark, source)

    def find(self, name: str) -> Location | None:
        """Return a table's location, or None if it is not found."""
        if name not in self._found and (path := self._path_of(name)):
            self._found[name] = self._location_at(path)
        return self._found.get(name)

    def locate(self, name: str) -> Location:
        """Return a table's location, raising `SourceError` if it is not found."""
        location = self.find(name)
        if location is None:
            raise SourceError(
                f"source table {name} is not in {self.folder or 'the locations'}"
            )
        return location

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared columns and types."""
        self.check([name])
        optional = OPTIONAL_COLUMNS.get(name, {}).items()
        schema = {
            **SCHEMAS[name],
            **{
                column: dtype
                for column, dtype in optional
                if column in self._columns[name]
            },
        }
        location = self.locate(name)
        if location.format == "parquet":
            df = self.spark.read.schema(to_ddl(schema)).parquet(location.path)
            # Spark appends partition columns when reading a partitioned directory.
            return df if df.columns == list(schema) else df.selectExpr(*schema)
        if location.format == "csv":
            return read_csv(
                self.spark,
                location.path,
                schema,
                name in self.multiline,
                self.csv_range_bytes,
            )
        table = self.spark.table(location.path)
        stored_types = dict(table.dtypes)
        casts = {
            column: _cast_expr(column, stored_types.get(column), dtype)
            for column, dtype in schema.items()
        }
        return table.selectExpr(*to_select_exprs(casts))

    def entity_table(self, entity: Entity) -> str:
        """Return an entity's table name, preferring its revision log over its snapshot table."""
        return self._first_present(entity.log, entity.table)

    def label_table(self) -> str:
        """Return the training label table name, preferring stored labels over rule-based labels."""
        return self._first_present(STORED_LABELS, RULE_LABELS)

    def check(self, names: Iterable[str]) -> None:
        """Validate the tables, raising a `SourceError` that lists every missing table and column.

        Spark fills declared columns missing from the files with nulls, which would silently
        produce incorrect labels. Only Parquet footers and CSV headers are read here.
        """
        names = [name for name in names if name not in self._columns]
        results = run_concurrently(
            self.spark, [partial(self._problem, name) for name in names]
        )
        if errors := [error for error in results if error]:
            raise SourceError("; ".join(errors))

    def fingerprint(self, names: Iterable[str]) -> tuple:
        """Return a metadata-only fingerprint that changes when a table's location or files change."""
        locations = [self.locate(name) for name in names]
        file_metadata = [
            sorted(self.spark.table(path).inputFiles())
            for fmt, path in locations
            if fmt == "table"
        ]
        if paths := [path for fmt, path in locations if fmt != "table"]:
            files_df = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(paths)
            )
            file_metadata.append(
                files_df.selectExpr(
                    "bit_xor(xxhash64(path, length, modificationTime))"
                ).first()[0]
            )
        return locations, file_metadata

    def protect(self, names: Iterable[str], output_paths: Iterable[str]) -> None:
        """Raise a `SourceError` if writing to an output path would overwrite one of the given tables."""
        output_prefixes = tuple(
            f"{files.qualify_path(self.spark, path)}/" for path in output_paths
        )
        for fmt, path in map(self.locate, names):
            if (
                fmt != "table"
                and f"{files.qualify_path(self.spark, path)}/".startswith(
                    output_prefixes
                )
            ):
                raise SourceError(f"the output would replace its own source {path}")

    def _problem(self, name: str) -> str | None:
        location = self.find(name)
        if location is None:
            return f"source table {name} is missing"
        if location.format == "parquet":
            actual_columns = files.read_parquet_columns(self.spark, location.path)
        elif location.format == "csv":
            actual_columns = read_csv_header(self.spark, location.path)
        else:
            actual_columns = self.spark.table(location.path).columns
        if missing := [
            column for column in SCHEMAS[name] if column not in actual_columns
        ]:
            return f"{name} at {location.path} lacks required columns: {', '.join(missing)}"
        self._columns[name] = actual_columns
        return None

    def _first_present(self, preferred: str, fallback: str) -> str:
        return (
            fallback if not self.find(preferred) and self.find(fallback) else preferred
        )

    def _path_of(self, name: str) -> str | None:
        if name in self.locations or self.folder is None:
            return self.locations.get(name)
        candidates = (
            f"{self.folder}/{name}{suffix}" for suffix in (".parquet", ".csv", "")
        )
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def _location_at(self, path: str) -> Location:
        if path.startswith(TABLE_PREFIX):
            return Location("table", path.removeprefix(TABLE_PREFIX))
        if path.endswith(".parquet"):
            return Location("parquet", path)
        is_csv = path.endswith((".csv", ".csv.bz2", ".csv.gz")) or files.glob_exists(
            self.spark, f"{path}/*.csv*"
        )
        return Location("csv" if is_csv else "parquet", path)


Source = str | os.PathLike | Sources


def _cast_expr(column: str, stored_type: str | None, declared_type: str) -> str:
    if (stored_type, declared_type) == ("timestamp", TIMESTAMP_TYPE):
        # A plain cast would return local time in the session time zone instead of UTC.
        return f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    return f"CAST({column} AS {declared_type})"
