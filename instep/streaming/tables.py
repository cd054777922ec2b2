"""Incrementally update a stored table and its aggregates from a stream of numbered batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from instep.changes import ChangeSource
from instep.operators.audits import totals_by_batch
from instep.operators.monitoring import hourly_volume, get_change_timings
from instep.plans.revision import Revision
from instep.routing import TableName
from instep.schema import Table, TableSpec
from instep.scratch import checkpoint
from instep.sources.feeds import Feed
from instep.streaming.ordering import Subscription, start_ordered_stream
from instep.warehouse import Report, Warehouse

VOLUME = TableSpec.of(
    {
        "hour_start": "UTC_DATETIME",
        "kind": "STRING",
        "changes": "LONG",
        "late_changes": "LONG",
    },
    key=["hour_start", "kind"],
)

SourceReader = Callable[[DataFrame], ChangeSource]


@dataclass(frozen=True)
class ScheduledStep:
    """A one-time operation, such as a truncate or migration, that runs after all batches up to ``after_batch``.

    Its ``name`` is committed together with the changed rows, so a restart neither skips nor repeats it.
    """

    name: str
    after_batch: int
    change: Callable[[Table], Table]


def stream_changes(
    subscription: Subscription,
    warehouse: Warehouse,
    name: TableName,
    *,
    as_source: SourceReader = Feed,
    steps: Sequence[ScheduledStep] = (),
    keep_rewound_updates: bool = False,
) -> StreamingQuery:
    """Apply incoming batches to a table in any mode, with the same result as syncing the full backlog.

    ``as_source`` wraps the streamed rows in a change source: :class:`Feed` by default or, for example,
    :class:`ChangeFiles` for file listings. All batches and steps due in a micro-batch are committed in a single
    rewrite, and each batch is decoded with the table schema in effect at that point in the sequence.
    """

    def process_micro_batch(df: DataFrame, batches: list[int]) -> None:
        revision = Revision(warehouse, name)
        source = as_source(df)
        for _, group in groupby(
            batches, lambda batch: [step.after_batch < batch for step in steps]
        ):
            batch_group = list(group)
            _apply_steps(
                revision, [step for step in steps if step.after_batch < batch_group[0]]
            )
            changes = revision.good_changes(
                source.between(revision.progress.last_batch, batch_group[-1])
            )
            revision.apply_batches(changes, keep_rewound_updates)
            revision.advance(last_batch=batch_group[-1])
        _apply_steps(
            revision, [step for step in steps if step.after_batch <= batches[-1]]
        )
        revision.publish()

    warehouse.open(name).table.spec.require_key()
    return start_ordered_stream(subscription, warehouse, name, process_micro_batch)


def apply_pending_steps(
    warehouse: Warehouse, name: TableName, steps: Sequence[ScheduledStep]
) -> None:
    """Apply any scheduled steps that are still pending after a stream has permanently stopped."""
    revision = Revision(warehouse, name)
    _apply_steps(revision, steps)
    revision.publish()


def _apply_steps(revision: Revision, steps: Sequence[ScheduledStep]) -> None:
    for step in sorted(steps, key=lambda step: step.after_batch):
        if step.name not in revision.progress.steps:
            revision.change(step.change)
            revision.advance(steps=[*revision.progress.steps, step.name])


def stream_totals(
    subscription: Subscription,
    warehouse: Warehouse,
    name: TableName,
    group_column: str,
    amount_column: str,
    *,
    as_source: SourceReader = Feed,
) -> StreamingQuery:
    """Update a live table and write its totals by ``group_column`` after each batch to the ``TOTALS`` report."""

    def process_micro_batch(df: DataFrame, batches: list[int]) -> None:
        revision = Revision(warehouse, name)
        changes = revision.decode(as_source(df)).stored()
        revision.report(Report.REJECTED, changes.rejected)
        revision.report(
            Report.TOTALS,
            totals_by_batch(
                revision.table, changes.good, batches, group_column, amount_column
            ),
        )
        revision.apply_batches(changes.good)
        revision.advance(last_batch=batches[-1])
        revision.publish()

    return start_ordered_stream(subscription, warehouse, name, process_micro_batch)


def stream_volume(
    subscription: Subscription,
    warehouse: Warehouse,
    name: TableName,
    spec: TableSpec,
    changed_column: str,
    synced_column: str,
    *,
    as_source: SourceReader = Feed,
) -> StreamingQuery:
    """Count changes to a table with schema ``spec`` by event-time hour, and store the counts in table ``name``.

    Rows are counted on arrival, even if they are late or their batch is incomplete. Their arrival numbers are stored in
    the ``COUNTED`` report for deduplication. Each micro-batch reads back only the entries for the batches it covers.
    """

    def update_counts(df: DataFrame, _: int) -> None:
        revision = Revision(warehouse, name)
        source = as_source(df)
        revision.count_update()
        new_df = get_change_timings(
            source.decode(spec).good, changed_column, synced_column
        )
        if (batches := source.batches()) and (
            counted_df := warehouse.report(name, Report.COUNTED)
        ) is not None:
            seen_df = counted_df.where(
                col("batch_no").isin(batches) & (col("part") != revision.report_part)
            )
            new_df = new_df.join(seen_df, ["batch_no", "arrival"], "left_anti")
        new_df = checkpoint(new_df)
        hourly_groups = revision.table.rows.unionByName(hourly_volume(new_df)).groupBy(
            *VOLUME.key
        )
        revision.table = Table(
            hourly_groups.agg(
                *(F.sum(metric).alias(metric) for metric in VOLUME.values)
            ),
            VOLUME,
        )
        revision.report(
            Report.COUNTED,
            new_df.select("batch_no", "arrival").sortWithinPartitions("batch_no"),
        )
        revision.publish()

    if not warehouse.exists(name):
        warehouse.create(name, VOLUME)
    return subscription.start(warehouse.spark, update_counts)
