"""Assemble a stream of rows with delivery metadata into complete batches, each processed once and in order."""

from __future__ import annotations

import hashlib
import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from instep.changes import filter_batch_range, sort_batch_numbers
from instep.routing import TableName
from instep.scratch import temporary_checkpoints
from instep.session import rebind_to_session, create_local_df
from instep.streaming.deliveries import LABEL, DELIVERY_METADATA_SCHEMA, Inbox
from instep.warehouse import Report, Warehouse

log = logging.getLogger(__name__)

_PENDING_BATCH_SCHEMA = f"batch_no int, {DELIVERY_METADATA_SCHEMA}, arrived_rows bigint"


@dataclass(frozen=True, eq=False)
class Subscription:
    """An inbox to consume and the stream's checkpoint location on shared storage.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running. Otherwise it stops once caught
    up and can be restarted later. ``options`` such as ``maxBytesPerTrigger`` are passed to the file source.
    """

    inbox: Inbox
    checkpoint: str
    every: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def start(
        self, spark: SparkSession, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler(df, epoch_id)`` for every micro-batch, cleaning up its temporary checkpoints afterwards."""

        def on_micro_batch(micro_batch_df: DataFrame, epoch_id: int) -> None:
            with temporary_checkpoints(spark):
                handler(rebind_to_session(spark, micro_batch_df), epoch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = self.inbox.stream(spark, **self.options).writeStream.option(
            "checkpointLocation", self.checkpoint
        )
        return writer.foreachBatch(on_micro_batch).trigger(**trigger).start()


def start_ordered_stream(
    subscription: Subscription,
    warehouse: Warehouse,
    name: TableName,
    apply: Callable[[DataFrame, list[int]], None],
    get_last_applied: Callable[[], int | None] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply(df, batch_numbers)`` whenever the next batches are complete.

    ``apply`` must commit the last batch number atomically with its changes, for ``get_last_applied`` to read. By
    default, this is the named table's last batch. That number is the only state needed to skip duplicate
    deliveries and replayed micro-batches. There is no watermark, so late rows are never dropped.

    Out-of-order or incomplete batches stay pending in the inbox, and only their metadata and row counts are written
    to the table's ``HELD`` report. A batch marked as the first when the table already has batches also stays pending,
    until it is redelivered with its previous batch number. A row without a batch number fails the query.
    """
    spark = warehouse.spark
    get_last_applied = get_last_applied or (
        lambda: warehouse.open(name).progress.last_batch
    )
    stream_id = hashlib.sha256(subscription.checkpoint.encode()).hexdigest()[:16]

    def on_micro_batch(df: DataFrame, epoch_id: int) -> None:
        part = f"{stream_id}_{epoch_id}"
        last_batch = get_last_applied()
        counts = new_counts = (
            filter_batch_range(df, "batch_no", last_batch)
            .groupBy("batch_no", *LABEL)
            .count()
            .collect()
        )
        if (pending_df := warehouse.report(name, Report.HELD)) is not None:
            previous_df = pending_df.where(
                col("part").startswith(stream_id) & (col("part") != part)
            ).drop("part")
            counts = (
                new_counts
                + filter_batch_range(previous_df, "batch_no", last_batch).collect()
            )
        ready_batches = _get_next_complete_batches(counts, last_batch)

        has_pending = any(count.batch_no not in ready_batches for count in counts)
        if has_pending:
            pending_counts = [
                count for count in new_counts if count.batch_no not in ready_batches
            ]
            warehouse.record(
                name,
                Report.HELD,
                create_local_df(spark, _PENDING_BATCH_SCHEMA, pending_counts),
                part,
            )
        if ready_batches:
            apply(subscription.inbox.read(spark, ready_batches), list(ready_batches))
        if not has_pending:
            warehouse.clear(name, Report.HELD)

    return subscription.start(spark, on_micro_batch)


def _get_next_complete_batches(
    counts: Iterable[Row], last_batch: int | None
) -> dict[int, str]:
    """Return the consecutive complete batches after ``last_batch``, each mapped to a delivery with all its rows."""
    received: dict[int, Counter] = defaultdict(Counter)
    for batch_no, *metadata, count in counts:
        received[batch_no][*metadata] += count

    ready_batches = {}
    for batch_no in sort_batch_numbers(received):
        complete = [
            (delivery, follows)
            for (delivery, follows, size), count in received[batch_no].items()
            if count >= size
        ]
        eligible = [
            delivery for delivery, follows in complete if _is_due(follows, last_batch)
        ]
        if not eligible:
            if any(follows is None for _, follows in complete):
                log.error(
                    "Batch %s claims to be the first, but batch %s came before it. It is held.",
                    batch_no,
                    last_batch,
                )
            break
        ready_batches[batch_no], last_batch = eligible[0], batch_no
    return ready_batches


def _is_due(follows: int | None, last_batch: int | None) -> bool:
    return (
        follows is last_batch
        if None in (follows, last_batch)
        else follows <= last_batch
    )
