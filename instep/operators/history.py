"""Rewinds and deletes on a history table (a type 2 slowly changing dimension).

A version is *active* if its flag is true. *Closing* it clears the flag and sets its end time, usually one microsecond
before the next version starts. Neither operation groups versions by key, so both tolerate arbitrary key skew.
Replaces use :func:`instep.operators.live.upsert`, updates are in :mod:`instep.operators.history_updates`, and
:mod:`instep.operators.replay` applies whole batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, when

from instep.changes import DELETE, REWIND, arrival_order, of_kind
from instep.functions.columns import col, cols, is_true
from instep.functions.times import minus_one_microsecond
from instep.operators.skew import Lookup
from instep.schema import Table


def rewind(table: Table, changes: DataFrame) -> Table:
    """Truncate the history of each rewound key at its ``earliest_start`` so that it can be restated.

    Versions starting at or after the minimum rewind start are removed. Remaining active versions are closed by the
    first rewind in arrival order. Remaining inactive versions are not trimmed, even if they end after the cutoff.
    """
    key = table.spec.require_key()
    start = col(table.spec.require_history().start)
    cutoffs = (
        of_kind(changes, REWIND)
        .groupBy(*cols(key))
        .agg(
            F.min(start).alias("__cut"),
            minus_one_microsecond(min_by(start, arrival_order())).alias("__end"),
        )
    )
    versions = Lookup.of(cutoffs, key).join_to(table.rows, salt=start)
    return close_active_versions(
        table.with_rows(versions).where(~is_true(start >= col("__cut"))), col("__end")
    )


def delete(table: Table, changes: DataFrame) -> Table:
    """Close active versions at the exact end time given by the first delete for their key. No rows are removed."""
    key = table.spec.require_key()
    history = table.spec.require_history()
    end_times = (
        of_kind(changes, DELETE)
        .groupBy(*cols(key))
        .agg(min_by(col(history.end), arrival_order()).alias("__end"))
    )
    versions = Lookup.of(end_times, key).join_to(table.rows, salt=col(history.start))
    return close_active_versions(table.with_rows(versions), col("__end"))


def close_versions(table: Table, condition: Column, end: Column) -> Table:
    """Mark the versions matching ``condition`` as inactive and set their end time to ``end``."""
    history = table.spec.history
    return table.project(
        {
            history.end: when(condition, end).otherwise(col(history.end)),
            history.active: when(condition, False).otherwise(col(history.active)),
        }
    )


def close_active_versions(table: Table, end: Column) -> Table:
    """Close the active versions for which ``end`` is not null."""
    return close_versions(table, col(table.spec.history.active) & end.isNotNull(), end)
