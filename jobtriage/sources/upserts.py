"""A keyed, merge-on-read table on plain Parquet that supports upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtriage.functions.sql import is_in
from jobtriage.sources import files

MERGE_PARTS = 8
BUCKETS = 4096

_ROWS_PER_PAGE = 2000
_COMMITTED = "_COMMITTED"


class _Part(NamedTuple):
    """A folder with the deduplicated rows of `MERGE_PARTS ** tier` upserts, ending at `version`."""

    version: int
    tier: int


class UpsertTable:
    """A versioned table with one row per key.

    An upsert writes only its own rows, as a new part that is committed by a marker file. Committed
    parts are immutable, so a failure at any point leaves the previous version readable. Reads
    deduplicate by key, keeping the row with the latest version, or with the highest `precedence` if
    that expression is given. Concurrent writers are not supported.

    Parts are partitioned and sorted by a hash bucket of the `found_by` lookup columns, which default to
    the key. Lookups filter on their keys' buckets, so Parquet skips all other row groups and pages.

    Tiered compaction merges the newest `MERGE_PARTS` parts of a tier into one part of the next. This keeps
    reads fast without touching older rows, and each row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: str = "_version",
        found_by: Sequence[str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.precedence = precedence
        self.found_by = list(found_by or keys)
        self._bucket = f"int(pmod(xxhash64({', '.join(self.found_by)}), {BUCKETS}))"
        self._schema: StructType | None = None
        # Cached on first write. With a single writer, the folder does not need to be listed again.
        self._known_parts: list[_Part] | None = None

    def versions(self) -> list[int]:
        """Return the committed versions that are still retained, oldest first."""
        return sorted({part.version for part in self._committed()})

    def next_version(self) -> int:
        """Return the lowest version that can still be committed."""
        return max(self.versions(), default=-1) + 1

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version is committed, optionally only counting those earlier than `before`."""
        return bool(self._parts(before))

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one before a version, optionally filtered to materialized `keys`."""
        return self._winners(self._parts(before), keys)

    def history(self, keys: DataFrame | None = None) -> DataFrame:
        """Return current and superseded rows with their `_version`, optionally filtered to materialized `keys`.

        The result always includes the rows that the latest upsert replaced.
        """
        return self._stack(self._parts(None), keys)

    def upsert(self, rows: DataFrame, version: int) -> DataFrame:
        """Commit `rows` as `version` unless it already exists, and return its rows. Keys must be unique."""
        self._known_parts, new_part = self._committed(), _Part(version, 0)
        if new_part not in self._known_parts:
            if version < self.next_version():
                raise ValueError(f"{self.path} already holds versions after {version}")
            latest_parts = self._parts(version)[-MERGE_PARTS:]
            while (
                len(latest_parts) == MERGE_PARTS
                and latest_parts[0].tier == latest_parts[-1].tier
            ):
                self._commit(
                    self._winners(latest_parts),
                    _Part(latest_parts[-1].version, latest_parts[-1].tier + 1),
                )
                latest_parts = self._parts(version)[-MERGE_PARTS:]
            self._commit(rows, new_part)
        return self._scan(new_part).drop("_bucket")

    def expired_folders(self, keep: int = MERGE_PARTS) -> list[str]:
        """List folders a retention job may delete, retaining the first version and the last `keep` versions."""
        versions = self.versions()
        retained_versions = [*versions[:1], *versions[-max(keep, 1) :]]
        live_parts = {
            part
            for v in retained_versions
            for part in (*self._parts(v), *self._parts(v + 1), _Part(v, 0))
        }
        return [
            self._folder(part)
            for part in sorted(self._committed())
            if part not in live_parts
        ]

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/version-{part.version:010d}-tier-{part.tier}"

    def _committed(self) -> list[_Part]:
        if self._known_parts is not None:
            return self._known_parts
        markers = files.glob(self.spark, f"{self.path}/*/{_COMMITTED}")
        folder_tokens = [marker.split("/")[-2].split("-") for marker in markers]
        if any(tokens[::2] != ["version", "tier"] for tokens in folder_tokens):
            raise ValueError(
                f"{self.path} holds a table in another layout; use a new folder"
            )
        return [_Part(*map(int, tokens[1::2])) for tokens in folder_tokens]

    def _parts(self, before: int | None) -> list[_Part]:
        """Return the minimal set of parts covering all upserts before a version, oldest first."""
        parts: list[_Part] = []
        for part in sorted(
            self._committed(), key=lambda part: (-part.tier, part.version)
        ):
            if (before is None or part.version < before) and (
                not parts or part.version > parts[-1].version
            ):
                parts.append(part)
        return parts

    def _winners(
        self, parts: Sequence[_Part], keys: DataFrame | None = None
    ) -> DataFrame:
        rows = self._stack(parts, keys)
        output_columns = rows.columns[:-1]
        if len(parts) > 1:
            value_columns = ", ".join(
                name for name in rows.columns if name not in self.keys
            )
            dedup_expr = F.expr(
                f"max_by(struct({value_columns}), {self.precedence}) AS row"
            )
            rows = (
                rows.groupBy(*self.keys).agg(dedup_expr).selectExpr(*self.keys, "row.*")
            )
        return rows.selectExpr(*output_columns)

    def _stack(self, parts: Sequence[_Part], keys: DataFrame | None) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"{self.path} holds no committed version")
        scans = (
            self._scan(part).selectExpr("*", f"{part.version}L AS _version")
            for part in parts
        )
        rows = reduce(DataFrame.union, scans)
        if keys is not None:
            (buckets,) = keys.selectExpr(f"collect_set({self._bucket})").first()
            if len(buckets) < BUCKETS:
                rows = rows.filter(is_in("_bucket", buckets) if buckets else "false")
            # Avoid a semi join: Spark would push it into every part, and one task would sort the keys per part.
            rows = rows.join(
                keys.select(*self.found_by).distinct(), self.found_by
            ).selectExpr(*rows.columns)
        return rows.drop("_bucket")

    def _scan(self, part: _Part) -> DataFrame:
        if self._schema is None:
            self._schema = self.spark.read.parquet(self._folder(part)).schema
        return self.spark.read.schema(self._schema).parquet(self._folder(part))

    def _commit(self, rows: DataFrame, part: _Part) -> None:
        bucketed_df = rows.selectExpr("*", f"{self._bucket} AS _bucket").hint(
            "rebalance", "_bucket"
        )
        writer = bucketed_df.sortWithinPartitions("_bucket").write.mode("overwrite")
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
            self._folder(part)
        )
        # Invalidate the cached listing first: if the write fails, the marker may or may not exist.
        known_parts, self._known_parts = self._known_parts, None
        files.write_text(self.spark, f"{self._folder(part)}/{_COMMITTED}", "")
        self._known_parts, self._schema = [*known_parts, part], bucketed_df.schema
