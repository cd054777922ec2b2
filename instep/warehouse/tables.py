"""Create, read, replace and drop destination tables.

Parquet cannot be updated in place, so new rows are written to a *staged* table and swapped in: the old table is
renamed to *retired* and the staged table takes its name. If only a few partitions change, only their new rows are
staged. Renaming the staged table to *patch* commits that change. Its rows then overwrite the target partitions in an
idempotent step that can be retried. Each table must have only one writer at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from instep.errors import InvalidRequest, SwitchFailed, TableExists, TableNotFound
from instep.functions.cells import parse_literal
from instep.functions.columns import col
from instep.routing import TableName
from instep.schema import Table, TableSpec
from instep.scratch import scratch_path
from instep.session import run_concurrently, setting
from instep.warehouse.buckets import PARTITION, hash_partition_id, parts_wanted
from instep.warehouse.catalog import CatalogTable, clustered_by_clause, location_clause
from instep.warehouse.state import Layout, Progress, StoredTable, state_properties

log = logging.getLogger(__name__)

# Auxiliary tables are named <table><marker><role>, where the role is a report name, staged, patch or retired.
_AUXILIARY_TABLE_MARKER = "__instep_"
_STAGED = "staged"
_PATCH = "patch"
_RETIRED = "retired"
_CATALOG_NAME = re.compile(r"[A-Za-z0-9_]+")

# Unless this is disabled, Spark reads a bucket's files in separate tasks, and the file count grows with each rewrite.
_AUTO_BUCKETED_SCAN_SETTING = "spark.sql.sources.bucketing.autoBucketedScan.enabled"

SideJobs = Sequence[Callable[[], object]]


class Report(StrEnum):
    """Auxiliary tables that are renamed and dropped together with their parent table.

    They hold rejected rows and files, skipped history updates, keys that had multiple active versions when the table
    left history mode, totals after each batch, metadata for buffered out-of-order batches, and the identifiers of
    streamed rows that have already been counted.
    """

    REJECTED = "rejected"
    SKIPPED = "skipped"
    SEVERAL_ACTIVE = "several_active"
    TOTALS = "totals"
    HELD = "held"
    COUNTED = "counted"


@dataclass(frozen=True)
class Warehouse:
    """Manages the destination databases and their tables.

    New databases are created under ``location``, or in the catalog's default location. ``prefix`` is prepended to
    every database name to isolate warehouses that share a catalog. ``request`` is recorded as an idempotency key in
    every table this warehouse modifies, so that duplicate requests can be detected.
    """

    spark: SparkSession
    location: str | None = None
    prefix: str = ""
    bucket_bytes: int = 256 * 2**20
    request: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the cluster's shared directory, isolated from other runs."""
        return cls(
            spark, scratch_path(spark, "warehouse"), f"run_{uuid.uuid4().hex[:12]}_"
        )

    def entry(self, name: TableName, role: str | None = None) -> CatalogTable:
        """Return the catalog entry for a table, or for its auxiliary table with the given ``role``."""
        if (
            not all(map(_CATALOG_NAME.fullmatch, name))
            or _AUXILIARY_TABLE_MARKER in name.table.lower()
        ):
            raise InvalidRequest(
                f"{name} must consist of letters, digits and _, without {_AUXILIARY_TABLE_MARKER!r}"
            )
        suffix = _AUXILIARY_TABLE_MARKER + role if role else ""
        return CatalogTable(
            self.spark, self.prefix + name.database, name.table + suffix
        )

    def exists(self, name: TableName) -> bool:
        return self._holder(name) is not None

    def read(self, name: TableName) -> StoredTable:
        """Read a table without modifying it. An incomplete swap yields the old rows, an incomplete patch the new rows."""
        if (entry := self._holder(name)) is None:
            raise TableNotFound(f"{name} does not exist")
        stored = StoredTable.read(name, entry)
        if patch := self._unfinished_patch(stored):
            _, unaffected = stored.split(patch.layout.replaces)
            return replace(
                stored, table=unaffected.plus(patch.table.rows), progress=patch.progress
            )
        return stored

    def open(self, name: TableName) -> StoredTable:
        """Open a table for writing, first rolling back an interrupted swap or completing an interrupted patch."""
        if (entry := self._holder(name)) is None:
            raise TableNotFound(f"{name} does not exist")
        if entry == (retired := self.entry(name, _RETIRED)):
            log.warning("Restoring %s, whose replacement was interrupted.", name)
            retired.rename(self.entry(name))
            self.entry(name, _STAGED).drop()
        stored = StoredTable.read(name, self.entry(name))
        if patch := self._unfinished_patch(stored):
            self._complete(patch, stored)
            return self.read(name)
        return stored

    def rows(self, name: TableName) -> DataFrame:
        return self.read(name).table.rows

    def parts_wanted(self, stored: StoredTable) -> int | None:
        return parts_wanted(
            stored.table,
            stored.layout.parts or stored.layout.buckets,
            self.bucket_bytes,
        )

    def describe(self, name: TableName) -> TableSpec | None:
        """Return the stored schema using the source's types, or None if the table does not exist."""
        if not self.exists(name):
            return None
        spec = self.read(name).table.spec
        return spec.with_columns(
            replace(column, type=column.type.described) for column in spec.columns
        )

    def create(self, name: TableName, spec: TableSpec) -> None:
        """Create an empty table, and its database if needed."""
        self._claim(name, spec).create(
            spec.ddl, properties=self._state(spec, Progress(), Layout())
        )

    def store(
        self,
        name: TableName,
        table: Table,
        progress: Progress = Progress(),
        alongside: SideJobs = (),
    ) -> None:
        """Create and populate a table. It becomes visible only after the write and the ``alongside`` jobs succeed."""
        target = self._claim(name, table.spec)
        self._stage(
            name, table, progress, alongside, Layout(table.buckets, table.buckets)
        ).rename(target)

    def adopt(self, name: TableName, spec: TableSpec, path: str) -> None:
        """Register existing Parquet data as an external table without copying it. The files are never changed or deleted."""
        self._claim(name, spec).create(
            spec.ddl,
            location_clause(path),
            self._state(spec, Progress(), Layout(adopted=True)),
        )

    def publish(
        self,
        stored: StoredTable,
        table: Table,
        progress: Progress | None = None,
        alongside: SideJobs = (),
        parts: int | None = None,
    ) -> None:
        """Replace a table with new rows, which may be derived from it. On failure, the original is preserved.

        The ``alongside`` jobs run concurrently with the write and must succeed before the swap. An unbucketed table
        is partitioned only if ``parts`` is set.
        """
        name = stored.name
        current = self.entry(name)
        retired = self.entry(name, _RETIRED)
        if self._holder(name) != current:
            raise TableNotFound(f"{name} has gone since it was opened; open it again")
        retired.drop()
        layout = Layout(table.buckets or parts, table.buckets)
        staged = self._stage(
            name, table, progress or stored.progress, alongside, layout
        )
        try:
            current.rename(retired)
            staged.rename(current)
        except Exception as error:
            raise SwitchFailed(
                f"{name} was not replaced. The new rows are in {staged}. The original is in {current} or else "
                f"in {retired}, and is what the next use of the table will find."
            ) from error
        retired.drop()
        log.info("Replaced %s.", current)

    def patch(
        self,
        stored: StoredTable,
        partitions: Sequence[int],
        table: Table,
        progress: Progress,
        alongside: SideJobs = (),
    ) -> None:
        """Like :meth:`publish`, but overwrite only ``partitions``. Files in other partitions are left untouched."""
        staged = self._stage(
            stored.name, table, progress, alongside, Layout(replaces=partitions)
        )
        staged.rename(self.entry(stored.name, _PATCH))
        self._complete(self._unfinished_patch(stored), stored)

    def amend(
        self, stored: StoredTable, spec: TableSpec, progress: Progress | None = None
    ) -> None:
        """Update progress or schema metadata without rewriting data. The schema must satisfy :meth:`can_amend`."""
        entry = self.entry(stored.name)
        if added_columns := spec.columns[len(stored.table.spec.columns) :]:
            entry.add_columns(added_columns)
        entry.set_properties(
            self._state(spec, progress or stored.progress, stored.layout)
        )

    def can_amend(self, stored: StoredTable, spec: TableSpec) -> bool:
        """Return whether the existing files are compatible with ``spec``, which may append columns and change the key.

        They are incompatible if they might contain untracked columns (adopted data or an interrupted schema update), are
        partitioned or bucketed by another key, or if a new column has a binary default, which Spark's reader cannot fill in.
        """
        old = stored.table.spec
        existing = spec.columns[: len(old.columns)]
        added = spec.columns[len(old.columns) :]
        return (
            [(column.name, column.type) for column in existing]
            == [(column.name, column.type) for column in old.columns]
            and not stored.layout.adopted
            and not (
                (stored.layout.parts or stored.layout.buckets)
                and spec.business_key != old.business_key
            )
            and not any(
                column.type.spark == "binary" and column.default is not None
                for column in added
            )
            and self.entry(stored.name).rows().drop(PARTITION).columns == old.names
        )

    def append(self, stored: StoredTable, df: DataFrame) -> None:
        """Append rows to a table without a key, rewriting existing rows only when necessary."""
        df = stored.table.with_rows(df).project().rows
        if self.request is None and self.can_amend(stored, stored.table.spec):
            self.entry(stored.name).append(df)
        else:
            self.publish(stored, stored.table.plus(df))

    def rename(self, name: TableName, new_name: str) -> None:
        """Rename a table and its reports within the same database."""
        stored = self.open(name)
        target = name.sibling(new_name)
        self._claim(target, stored.table.spec)
        self.amend(stored, stored.table.spec)
        for temp_role in (_STAGED, _RETIRED):
            self.entry(name, temp_role).drop()
        for role in [*Report, None]:
            if (entry := self.entry(name, role)).exists():
                entry.rename(self.entry(target, role))

    def drop(self, name: TableName) -> None:
        """Drop a table and its auxiliary tables from the catalog, if they exist."""
        for role in [*Report, _STAGED, _RETIRED, None, _PATCH]:
            self.entry(name, role).drop()

    def record(
        self, name: TableName, report: Report, df: DataFrame, part: str = "all"
    ) -> int:
        """Overwrite partition ``part`` of a report, so that reruns are idempotent. Return the number of rows written."""
        entry = self.entry(name, report)
        if not entry.exists():
            entry.create_database(self._database_location(name))
            entry.create(df.schema.toNullable().toDDL(), "PARTITIONED BY (part string)")
        entry.overwrite_partition("part", part, df)
        if row_count := entry.rows().where(col("part") == part).count():
            log.info("Wrote %d rows to %s, part %s.", row_count, entry, part)
        else:
            entry.drop_partitions("part", [part])
        return row_count

    def report(self, name: TableName, report: Report) -> DataFrame | None:
        """Return a report's rows, including the ``part`` column, or None if the report does not exist."""
        entry = self.entry(name, report)
        return entry.rows() if entry.exists() else None

    def clear(self, name: TableName, report: Report) -> None:
        self.entry(name, report).drop()

    def _holder(self, name: TableName) -> CatalogTable | None:
        return next(
            filter(CatalogTable.exists, [self.entry(name), self.entry(name, _RETIRED)]),
            None,
        )

    def _claim(self, name: TableName, spec: TableSpec) -> CatalogTable:
        """Prepare for a new table: check that the name is unused, validate defaults, and create the database if needed."""
        if self.exists(name):
            raise TableExists(f"{name} already exists")
        for column in spec.columns:
            if column.default is not None:
                parse_literal(self.spark, column.default, column.type)
        entry = self.entry(name)
        entry.create_database(self._database_location(name))
        self.entry(name, _PATCH).drop()
        return entry

    def _stage(
        self,
        name: TableName,
        table: Table,
        progress: Progress,
        alongside: SideJobs,
        layout: Layout,
    ) -> CatalogTable:
        staged = self.entry(name, _STAGED)
        spec = table.spec
        staged.drop()
        partition_clause = f"PARTITIONED BY ({PARTITION} int) " if layout.parts else ""
        bucket_clause = clustered_by_clause(spec.key, layout.buckets)
        staged.create(
            spec.ddl,
            partition_clause + bucket_clause,
            self._state(spec, progress, layout),
        )
        try:
            with (
                setting(self.spark, _AUTO_BUCKETED_SCAN_SETTING, "false")
                if layout.buckets
                else nullcontext()
            ):
                run_concurrently(
                    self.spark,
                    lambda: staged.append(_partition_for_write(table, layout.parts)),
                    *alongside,
                )
        except Exception:
            staged.drop()
            raise
        return staged

    def _unfinished_patch(self, stored: StoredTable) -> StoredTable | None:
        entry = self.entry(stored.name, _PATCH)
        return (
            StoredTable.read(stored.name, entry)
            if stored.layout.parts and entry.exists()
            else None
        )

    def _complete(self, patch: StoredTable, stored: StoredTable) -> None:
        """Apply a patch. This is safe to retry after a failure at any step. Emptied partitions are not recreated."""
        entry = self.entry(stored.name)
        # An interrupted insert may have left files in partitions that are not yet registered in the catalog.
        entry.add_partitions(PARTITION, patch.layout.replaces)
        entry.drop_partitions(PARTITION, patch.layout.replaces)
        entry.append(_partition_for_write(patch.table, stored.layout.parts))
        entry.set_properties(
            state_properties(stored.table.spec, patch.progress, stored.layout)
        )
        self.entry(stored.name, _PATCH).drop()
        log.info("Replaced %d partitions of %s.", len(patch.layout.replaces), entry)

    def _state(
        self, spec: TableSpec, progress: Progress, layout: Layout
    ) -> dict[str, str]:
        return state_properties(
            spec, replace(progress, request=self.request or progress.request), layout
        )

    def _database_location(self, name: TableName) -> str | None:
        return self.location and f"{self.location}/{name.database.lower()}"


def _partition_for_write(table: Table, parts: int | None) -> DataFrame:
    """Return the rows to write. If partitioned but not bucketed, rebalance by partition ID, splitting skewed partitions."""
    df = table.project().rows
    if not parts:
        return df
    df = df.select("*", hash_partition_id(table.spec, parts))
    return df if table.buckets else df.hint("rebalance", col(PARTITION))
