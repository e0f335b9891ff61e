"""Atomic commits across multiple Parquet tables.

Spark commits one directory at a time, but a load must update facts and dimensions together. Each write therefore goes
to a new directory, called a part, and a small manifest lists the parts of each table. Readers use the latest manifest,
so a job that fails before writing its manifest leaves no visible changes. This module never overwrites or deletes
files, so concurrent reads are safe.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc
from pyspark.sql.types import StructType

from tillwright.errors import ConstraintError, MissingInputError
from tillwright.operators.joins import count_rows_per_frame
from tillwright.operators.ordering import get_top_rows_per_group
from tillwright.session import create_local_dataframe, run_concurrently
from tillwright.sources import files
from tillwright.sources.journal import VersionLog

# Once a table has this many parts, the next append compacts the smaller half of them.
MAX_PARTS = 64


@dataclass(frozen=True)
class TableMetadata:
    """A table's JSON schema and part sizes in bytes. ``Snapshot.keyed`` sets ``key`` and ``precedence``."""

    schema: dict
    parts: dict[str, int]
    key: list[str] | None = None
    precedence: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """An immutable, point-in-time view of the tables at a location.

    Methods that make changes return a draft, which can be read and validated like any snapshot but is not visible to
    other readers until ``publish``. Marks are small JSON values committed with the tables; jobs use them to track
    progress.
    """

    spark: SparkSession
    location: str
    version: int
    tables: Mapping[str, TableMetadata]
    marks: Mapping[str, object]
    is_draft: bool = False

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Snapshot:
        """Load the latest snapshot, or the given version. A location that does not exist yet has no tables."""
        location = location.rstrip("/")
        manifest_log = _get_manifest_log(spark, location)
        version = manifest_log.latest_version() if version is None else version
        manifest = manifest_log.read(version)
        tables = {
            name: TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        return cls(spark, location, version, tables, manifest.get("marks", {}))

    def schema(self, name: str) -> StructType:
        """Return the table's declared schema."""
        if name not in self.tables:
            raise MissingInputError(f"{self.location} has no table {name}")
        return StructType.fromJson(self.tables[name].schema)

    def parts(self, name: str) -> list[str]:
        """Return the table's parts, oldest first, or an empty list if it does not exist or was never written to."""
        return list(self.tables[name].parts) if name in self.tables else []

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table or a subset of its parts. Keyed tables are deduplicated on read."""
        schema = self.schema(name)
        paths = [
            self._folder(name, part)
            for part in (self.parts(name) if parts is None else parts)
        ]
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )
        table = self.tables[name]
        if not table.key or len(paths) < 2:
            return df
        # Keys are unique within a part, so an extra sort before the shuffle would eliminate almost no rows.
        deduped_df = get_top_rows_per_group(
            df.repartition(*table.key), table.key, [asc(table.precedence)], 1, "_rank"
        )
        return deduped_df.select(*schema.names)

    def row_counts(self, names: Collection[str]) -> dict[str, int]:
        """Return the row count of each named table."""
        return count_rows_per_frame({name: self.read(name) for name in names})

    def create_missing(self, schemas: Mapping[str, StructType]) -> Snapshot:
        """Create empty tables where they do not exist. Existing tables are unchanged."""
        return self._with(
            {
                name: TableMetadata(s.jsonValue(), {})
                for name, s in schemas.items()
                if name not in self.tables
            }
        )

    def keyed(self, name: str, key: list[str], precedence: str) -> Snapshot:
        """Enable merge-on-read upserts: for each key, readers see the row with the lowest ``precedence`` value.

        Keys must be unique within each part. Superseded rows are dropped when their parts are compacted.
        """
        if precedence not in self.schema(name).names:
            raise ConstraintError(
                f"{name} at {self.location} has no column {precedence} to order its rows by"
            )
        return self._with(
            {
                name: dataclasses.replace(
                    self.tables[name], key=key, precedence=precedence
                )
            }
        )

    def attach(self, name: str, location: str, schema: StructType) -> Snapshot:
        """Register external Parquet data as the table's contents, without copying or ever modifying it."""
        file_system, path = files.resolve_hadoop_path(self.spark, location)
        part = file_system.makeQualified(path).toString()
        return self._with(
            {
                name: TableMetadata(
                    schema.jsonValue(),
                    {part: files.get_size_in_bytes(self.spark, part)},
                )
            }
        )

    def stage(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> Snapshot:
        """Stage table replacements and appends, running the writes concurrently."""
        writes = {
            name: partial(self._replaced, name, df)
            for name, df in (replace or {}).items()
        }
        writes |= {
            name: partial(self._appended, name, df)
            for name, df in (append or {}).items()
        }
        return self._with(run_concurrently(self.spark, writes))

    def emptied(self, name: str) -> Snapshot:
        """Truncate a table if it exists."""
        return (
            self._with({name: dataclasses.replace(self.tables[name], parts={})})
            if name in self.tables
            else self
        )

    def mark(self, **marks: object) -> Snapshot:
        """Add or update the marks committed with the snapshot."""
        merged = {**self.marks, **marks}
        return (
            self
            if merged == self.marks
            else dataclasses.replace(self, marks=merged, is_draft=True)
        )

    def publish(self) -> Snapshot:
        """Commit the draft as the next version. Fails if another job has published since the snapshot was opened."""
        if not self.is_draft:
            return self
        tables = {
            name: dataclasses.asdict(table) for name, table in self.tables.items()
        }
        _get_manifest_log(self.spark, self.location).write(
            self.version + 1, {"tables": tables, "marks": self.marks}
        )
        return dataclasses.replace(self, version=self.version + 1, is_draft=False)

    def _with(self, tables: Mapping[str, TableMetadata]) -> Snapshot:
        merged = {**self.tables, **tables}
        return (
            self
            if merged == self.tables
            else dataclasses.replace(self, tables=merged, is_draft=True)
        )

    def _folder(self, name: str, part: str) -> str:
        is_external = "/" in part
        return part if is_external else f"{self.location}/{name}/{part}"

    def _write_part(self, name: str, rows: DataFrame) -> dict[str, int]:
        part = uuid.uuid4().hex
        rows.write.parquet(self._folder(name, part))
        return {part: files.get_size_in_bytes(self.spark, self._folder(name, part))}

    def _replaced(self, name: str, rows: DataFrame) -> TableMetadata:
        return TableMetadata(
            rows.schema.toNullable().jsonValue(), self._write_part(name, rows)
        )

    def _appended(self, name: str, rows: DataFrame) -> TableMetadata:
        if name not in self.tables:
            return self._replaced(name, rows)
        table = self.tables[name]
        new_part = self._write_part(name, rows.to(self.schema(name)))
        if self.read(name, new_part).isEmpty():
            return table
        parts = table.parts
        if len(parts) >= MAX_PARTS:
            small_parts = sorted(parts, key=parts.get)[: MAX_PARTS // 2]
            merged_df = self.read(name, small_parts)
            compacted_part = self._write_part(
                name, merged_df.orderBy(*table.key) if table.key else merged_df
            )
            parts = {
                part: size for part, size in parts.items() if part not in small_parts
            } | compacted_part
        return dataclasses.replace(table, parts=parts | new_part)


def _get_manifest_log(spark: SparkSession, location: str) -> VersionLog:
    return VersionLog(spark, f"{location}/_manifests")
