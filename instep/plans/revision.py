"""Stage multiple changes to a stored table and commit them together in a single rewrite."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from instep.changes import DecodedChanges, ChangeSource
from instep.operators import live, replay
from instep.routing import TableName
from instep.schema import Table
from instep.session import run_concurrently
from instep.warehouse import Report, Warehouse
from instep.warehouse.buckets import bucket_table, find_affected_partitions


def report_part_after(last_batch: int | None) -> str:
    """Return the report partition for a run that starts after ``last_batch``. Retries get the same partition."""
    return "from_start" if last_batch is None else f"after_{last_batch}"


class Revision:
    """Staged changes to a table. Nothing is stored until :meth:`publish` commits them atomically."""

    def __init__(self, warehouse: Warehouse, name: TableName) -> None:
        self._warehouse = warehouse
        self._stored = warehouse.open(name)
        self._reports: dict[Report, list[DataFrame]] = defaultdict(list)
        self.table = self._stored.table
        self.progress = self._stored.progress
        self.report_part = report_part_after(self.progress.last_batch)
        # Optimized write paths, keyed by table state so that any further change invalidates them.
        self._shortcuts: dict[Table, Callable[..., None]] = {}

    def decode(self, source: ChangeSource) -> DecodedChanges:
        """Decode changes with the current schema. Materialize them for history tables, which read them repeatedly."""
        changes = source.decode(self.table.spec)
        return changes.stored() if self.table.spec.history else changes

    def good_changes(self, source: ChangeSource) -> DataFrame:
        """Decode changes and return the valid ones. Invalid ones are added to the ``REJECTED`` report."""
        changes = self.decode(source)
        self.report(Report.REJECTED, changes.rejected)
        return changes.good

    def change(
        self, operator: Callable[..., Table], *args: object, **kwargs: object
    ) -> None:
        """Apply an operator to the staged table."""
        self.table = operator(self.table, *args, **kwargs)

    def apply_batches(
        self, changes_df: DataFrame, keep_rewound_updates: bool = False
    ) -> None:
        """Apply valid changes according to the table's mode."""

        def replay_batches(table: Table, batches_df: DataFrame) -> Table:
            result = replay.apply_batches(table, batches_df, keep_rewound_updates)
            self.report(
                Report.SKIPPED, result.skipped.withColumn("key", to_json("key"))
            )
            return result.table

        self._merge(
            replay_batches if self.table.spec.history else live.apply_batches,
            changes_df,
        )

    def upsert(self, changes_df: DataFrame) -> None:
        self._merge(live.upsert, changes_df)

    def advance(self, **progress: object) -> None:
        self.progress = replace(self.progress, **progress)

    def count_update(self) -> None:
        """Assign a sequence number to a non-batch revision. If it fails, the next one reuses its report partition."""
        self.report_part = f"update_{self.progress.updates}"
        self.advance(updates=self.progress.updates + 1)

    def report(self, report: Report, df: DataFrame) -> None:
        """Stage rows for a report. On publish, all staged rows overwrite its ``report_part`` partition."""
        self._reports[report].append(df)

    def publish(self) -> Counter[Report]:
        """Write the reports, then commit the table. Return the number of rows added to each report.

        If a run fails between the two steps, the retry simply rewrites the reports.
        """
        report_counts: Counter[Report] = Counter()

        def write_report(report: Report) -> None:
            report_df = reduce(DataFrame.unionByName, self._reports[report])
            report_counts[report] = self._warehouse.record(
                self._stored.name, report, report_df, self.report_part
            )

        report_writers = [partial(write_report, report) for report in self._reports]
        if self.table in self._shortcuts:
            self._shortcuts[self.table](self.progress, report_writers)
        elif self.table is not self._stored.table:
            self._warehouse.publish(
                self._stored, self.table, self.progress, report_writers
            )
        else:
            run_concurrently(self._warehouse.spark, *report_writers)
            if self.progress != self._stored.progress:
                self._warehouse.amend(self._stored, self.table.spec, self.progress)
        return report_counts

    def _merge(
        self, operator: Callable[[Table, DataFrame], Table], changes_df: DataFrame
    ) -> None:
        """Apply an operator that modifies only the keys in ``changes_df``, pruning partitions if few are affected.

        A large unpartitioned table is partitioned by the first such batch so that later batches can be pruned.
        """
        warehouse, stored = self._warehouse, self._stored
        num_partitions = (
            warehouse.parts_wanted(stored) if self.table is stored.table else None
        )
        affected_partitions = (
            find_affected_partitions(changes_df, stored.table.spec, num_partitions)
            if num_partitions
            else None
        )
        if affected_partitions is not None and num_partitions == stored.layout.parts:
            affected, unaffected = stored.split(affected_partitions)
            merged = operator(affected, changes_df)
            self.table = unaffected.plus(merged.rows)
            self._shortcuts[self.table] = partial(
                warehouse.patch, stored, affected_partitions, merged
            )
        else:
            self.table = operator(bucket_table(self.table, num_partitions), changes_df)
            if affected_partitions is not None:
                self._shortcuts[self.table] = partial(
                    warehouse.publish, stored, self.table, parts=num_partitions
                )
