"""Apply changes to live and soft-delete tables, which have one row per key.

All pending batches are reduced to one net change per key in a single aggregation, then applied to the table
in a single join. Map-side partial aggregation means that a hot key costs no more than any other, and
redelivered changes need no deduplication because duplicates cannot alter a maximum.
Net changes are broadcast when their measured size is small, which avoids shuffling or sorting the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    isnotnull,
    lag,
    last,
    lit,
    nvl2,
    when,
)

from instep.changes import (
    BATCH,
    DELETE,
    FILE,
    KIND,
    LIVE_CHANGE_KINDS,
    REPLACE,
    SEQ,
    UPDATE,
    arrival_order,
    as_single_batch,
    flag,
    of_kind,
    step_of,
)
from instep.functions.columns import (
    built_once,
    col,
    cols,
    is_distinct_from,
    is_true,
    typed_null,
    struct_of,
)
from instep.functions.times import time_literal
from instep.operators.skew import Lookup, deduplicate_by_key
from instep.schema import Table, TableSpec
from instep.session import estimate_size_bytes

# Tables smaller than this many bytes are joined to their changes without the broadcast size check.
TINY_TABLE_SETTING = "spark.instep.tinyTableBytes"
DEFAULT_TINY_TABLE = 2 * 2**20


def compute_net_changes(
    changes: DataFrame, spec: TableSpec, per: Sequence[str] = ()
) -> DataFrame:
    """Reduce the changes to one equivalent net change per key (and per ``per`` column).

    Changes apply by batch; within a batch replaces come first, then updates, then deletes, each in arrival
    order. The last replace or delete determines the kind. A replace sets every column, so each column simply
    takes the value that was set last.
    """
    grouped = changes.withColumn("__step", step_of(LIVE_CHANGE_KINDS)).groupBy(
        *cols([*spec.require_key(), *per])
    )
    return grouped.agg(*_last_value_aggregates(spec)).withColumns(
        _net_change_columns(spec)
    )


@built_once
def _last_value_aggregates(spec: TableSpec) -> list[Column]:
    """Build aggregates for the kind and each column: a struct of sort keys and last value, or null if never set."""
    filters = {KIND: col(KIND) != UPDATE} | {
        name: col(flag(name)) for name in spec.values
    }
    return [
        F.max(when(cond, struct_of(["__step", FILE, SEQ, name]))).alias(name)
        for name, cond in filters.items()
    ]


@built_once
def _net_change_columns(spec: TableSpec) -> dict[str, Column]:
    kind = coalesce(col(KIND)[KIND], lit(UPDATE))
    has_values = kind != DELETE
    values = {name: when(has_values, col(name)[name]) for name in spec.values}
    return (
        {KIND: kind}
        | values
        | {flag(name): isnotnull(col(name)) for name in spec.values}
    )


def merge(table: Table, net_changes: DataFrame) -> Table:
    """Merge at most one change per key into the table. Updates and deletes of missing keys are ignored."""
    spec, kind = table.spec, col("__change", KIND)
    net_changes, can_broadcast = _check_broadcastable(table, net_changes)
    if can_broadcast:
        retained = _join_changes(table, broadcast(net_changes), "left").where(
            kind.isNull() | (kind == UPDATE)
        )
        return _append_rows(
            retained.project(_updated_columns(spec)), of_kind(net_changes, REPLACE)
        )

    target = table.with_rows(table.rows.withColumn("__stored", lit(True)))
    joined = _join_changes(target, _align_to_buckets(table, net_changes), "full")
    return joined.where(
        (kind == REPLACE) | col("__stored") & ~is_true(kind == DELETE)
    ).project(_updated_columns(spec))


def _join_changes(table: Table, net_changes: DataFrame, how: str) -> Table:
    key = table.spec.require_key()
    values = table.spec.values
    change = struct_of([KIND, *values, *map(flag, values)]).alias("__change")
    return table.with_rows(
        table.rows.join(net_changes.select(*cols(key), change), key, how)
    )


@built_once
def _updated_columns(spec: TableSpec) -> dict[str, Column]:
    return {
        name: when(col("__change", flag(name)), col("__change", name)).otherwise(
            col(name)
        )
        for name in spec.values
    }


def apply_batches(table: Table, changes: DataFrame) -> Table:
    """Apply numbered batches in ascending order. A replace in a later batch reinserts a deleted key."""
    return merge(table, compute_net_changes(changes, table.spec))


def apply_batch(table: Table, changes: DataFrame) -> Table:
    """Apply all changes as one batch: updates apply after inserts, and deletes take precedence over both."""
    return apply_batches(table, as_single_batch(changes))


def partial_update(table: Table, changes: DataFrame) -> Table:
    """Apply only the updates. Each sets just its modified columns, possibly to null, and never inserts a row."""
    net, can_broadcast = _check_broadcastable(
        table,
        compute_net_changes(as_single_batch(of_kind(changes, UPDATE)), table.spec),
    )
    updates = broadcast(net) if can_broadcast else _align_to_buckets(table, net)
    return _join_changes(table, updates, "left").project(_updated_columns(table.spec))


def upsert(table: Table, changes: DataFrame) -> Table:
    """Apply only the replaces. The last to arrive for each primary key inserts or overwrites the whole row.

    A history table's primary key includes the start time, so its versions are loaded as given.
    """
    spec = table.spec
    spec.require_key()
    latest, can_broadcast = _check_broadcastable(table, get_latest_rows(changes, spec))
    if can_broadcast:
        unchanged = table.rows.join(
            broadcast(latest.select(*cols(spec.key))), spec.key, "left_anti"
        )
        return _append_rows(table.with_rows(unchanged).project(), latest)

    # Unlike an anti join plus a union, a full outer join reads unmaterialized changes only once.
    new_rows = _align_to_buckets(table, latest).select(
        *cols(spec.key), struct_of(spec.names).alias("__new")
    )
    return table.with_rows(table.rows.join(new_rows, spec.key, "full")).project(
        {
            name: nvl2("__new", col("__new", name), col(name))
            for name in spec.names
            if name not in spec.key
        }
    )


def get_latest_rows(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the last replace to arrive for each primary key, in the table's schema."""
    replaces = of_kind(changes, REPLACE).select(FILE, SEQ, *cols(spec.names))
    return deduplicate_by_key(replaces, spec.key, arrival_order()).select(
        *cols(spec.names)
    )


def deduplicate_replaces(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the replaces as rows for a table without a key, dropping only redelivered duplicates."""
    return (
        of_kind(changes, REPLACE)
        .select(FILE, SEQ, *cols(spec.names))
        .distinct()
        .drop(FILE, SEQ)
    )


def delete_by_key(table: Table, changes: DataFrame) -> Table:
    """Apply only the deletes. Rows are hard-deleted, even in soft-delete tables."""
    key = table.spec.require_key()
    deleted_keys, can_broadcast = _check_broadcastable(
        table, of_kind(changes, DELETE).select(*cols(key)).distinct()
    )
    keys = (
        broadcast(deleted_keys)
        if can_broadcast
        else _align_to_buckets(table, deleted_keys)
    )
    return table.with_rows(table.rows.join(keys, key, "left_anti")).project()


def has_rows_before(table: Table, synced_column: str, cutoff: datetime) -> bool:
    """Return whether any row was synced before the cutoff. File statistics usually answer this without a scan."""
    return not table.rows.where(
        _time_column(table.spec, synced_column) < time_literal(cutoff)
    ).isEmpty()


def truncate_before(table: Table, synced_column: str, cutoff: datetime) -> Table:
    """Remove the rows synced strictly before the cutoff. Rows with a null sync time are kept."""
    synced_at = _time_column(table.spec, synced_column)
    return table.where(synced_at.isNull() | (synced_at >= time_literal(cutoff)))


def soft_truncate_before(
    table: Table, synced_column: str, cutoff: datetime, deleted_column: str
) -> Table:
    """Soft-delete the rows that :func:`truncate_before` would remove. Other rows keep their flag, even if null."""
    table.spec.require_type(deleted_column, "boolean")
    is_stale = _time_column(table.spec, synced_column) < time_literal(cutoff)
    return table.project(
        {deleted_column: when(is_stale, True).otherwise(col(deleted_column))}
    )


def states_by_batch(
    table: Table, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each key's initial state (``__batch`` null) and its state after every batch that changes it.

    ``__state`` is a struct of ``columns``, or null while the key is absent; ``__earlier`` is the previous state.
    Changes are aggregated per batch first, so each key's window partition has at most one row per batch.
    """
    key = table.spec.require_key()
    spec = table.spec.with_columns(
        table.spec[name] for name in dict.fromkeys([*key, *columns])
    )
    initial_rows = table.project(spec=spec).rows.withColumns(
        {BATCH: typed_null("int"), KIND: lit(REPLACE)}
        | {flag(name): lit(True) for name in spec.values}
    )
    key_window = Window.partitionBy(*cols(key)).orderBy(BATCH)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def last_value(name: str, condition: Column) -> Column:
        return last(when(condition, struct_of([name])), ignorenulls=True).over(
            running_window
        )[name]

    filled = initial_rows.unionByName(
        compute_net_changes(changes, spec, per=[BATCH])
    ).withColumns(
        {KIND: last_value(KIND, col(KIND) != UPDATE)}
        | {name: last_value(name, col(flag(name))) for name in spec.values}
    )
    states = filled.select(
        *cols(key),
        BATCH,
        when(col(KIND) == REPLACE, struct_of(columns)).alias("__state"),
    )
    transitions = states.withColumn("__earlier", lag("__state").over(key_window))
    return transitions.where(is_distinct_from(col("__state"), col("__earlier")))


def _check_broadcastable(table: Table, df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the rows and whether they can be broadcast. Tiny tables skip the check, as shuffling them is faster."""
    if estimate_size_bytes(table.rows) < int(
        df.sparkSession.conf.get(TINY_TABLE_SETTING, str(DEFAULT_TINY_TABLE))
    ):
        return df, False
    lookup = Lookup.of(df, table.spec.key)
    return lookup.rows, lookup.is_small


def _append_rows(table: Table, rows: DataFrame) -> Table:
    return table.with_rows(
        table.rows.union(_align_to_buckets(table, rows.select(*cols(table.spec.names))))
    )


def _align_to_buckets(table: Table, df: DataFrame) -> DataFrame:
    """Repartition ``df`` to match the table's bucketing, if any, so that a join does not shuffle the table."""
    return df.repartition(table.buckets, *cols(table.spec.key)) if table.buckets else df


def _time_column(spec: TableSpec, name: str) -> Column:
    if spec[name].type.spark != "date":
        spec.require_type(name, "timestamp_ntz")
    return col(name)
