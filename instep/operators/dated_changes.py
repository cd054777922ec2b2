"""Apply effective-dated changes to a whole history table while preserving earlier history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from instep.column_types import ColumnType
from instep.errors import InvalidRequest
from instep.functions.cells import parse_literal
from instep.functions.columns import (
    col,
    cols,
    is_distinct_from,
    is_true,
    typed_null,
    struct_of,
)
from instep.functions.times import OPEN_END, minus_one_microsecond, time_literal
from instep.operators.history import close_versions
from instep.operators.skew import HotKeys
from instep.schema import ColumnSpec, Table


def get_latest_start(table: Table) -> datetime | None:
    """Return the latest version start time across all keys, or None for an empty table."""
    return table.rows.agg(F.max(col(table.spec.require_history().start))).first()[0]


def check_cutoffs(table: Table, cutoffs: Sequence[datetime]) -> DataFrame:
    """Report whether a dated change is ``allowed`` at each ``op_time``, meaning that no version starts later."""
    start = col(table.spec.require_history().start)
    stats = table.rows.agg(
        count("*").alias("versions"), F.max(start).alias("max_start")
    )
    per_cutoff = stats.select(
        explode(array(*map(time_literal, cutoffs))).alias("op_time"),
        "versions",
        "max_start",
    )
    return per_cutoff.withColumn("allowed", ~is_true(col("max_start") > col("op_time")))


def add_column(
    table: Table, column: str, column_type: str, default: str | None, at: datetime
) -> Table:
    """Add a column. Keys with an active version get the default from ``at`` onward, and earlier versions get null."""
    active = col(table.spec.require_history().active)
    new_column = ColumnSpec(column, ColumnType.of(column_type))
    evolved = table.project(
        {column: typed_null(new_column.type.spark)}, table.spec.plus(new_column)
    )
    return _set_column_from_time(
        evolved,
        column,
        parse_literal(table.rows.sparkSession, default, new_column.type),
        at,
        affected=active,
    )


def drop_column(table: Table, column: str, at: datetime) -> Table:
    """Soft-drop a column: set it to null from ``at`` onward, but keep it in the table for its historical values."""
    history = table.spec.require_history()
    column_spec = table.spec[column]
    if column_spec.key or column in history.names:
        raise InvalidRequest(
            f"{column!r} identifies or bounds versions and cannot be retired"
        )
    affected = col(history.active) & col(column).isNotNull()
    return _set_column_from_time(
        table, column, typed_null(column_spec.type.spark), at, affected
    )


def record_snapshot(
    table: Table,
    snapshot: DataFrame,
    unreadable_keys: DataFrame,
    compare_columns: Sequence[str],
    at: datetime,
) -> Table:
    """Merge a source snapshot taken at ``at``, with one row per key, into a history table.

    An active version is kept if it matches the snapshot on ``compare_columns``, and is closed otherwise.
    Unmatched snapshot rows are inserted as new versions. Rerunning with the same time replaces the earlier inserts.
    ``unreadable_keys`` holds the keys of source rows that could not be read. They are not treated as deleted, and
    stay unchanged unless the snapshot has a row for them.
    """
    spec, key = table.spec, table.spec.require_key()
    start, _, active = cols(spec.require_history().names)
    effective_time = time_literal(at)
    _require_no_later_versions(table, at)

    prior_versions = table.where(start < effective_time)
    unreadable = (
        unreadable_keys.select(*cols(key))
        .distinct()
        .join(snapshot, key, "left_anti")
        .withColumn("__unread", lit(True))
    )
    readable = snapshot.select(*cols(key), struct_of(compare_columns).alias("__source"))
    source = readable.unionByName(unreadable, allowMissingColumns=True)
    active_versions = prior_versions.rows.where(active)
    joined = HotKeys.find(active_versions, key).join(
        active_versions, source, salt=start
    )
    is_outdated = is_distinct_from(
        struct_of(compare_columns), col("__source")
    ) & isnull("__unread")

    unchanged_keys = joined.where(~is_outdated).select(*cols(key)).distinct()
    history_values = dict(
        zip(
            spec.history.names,
            [effective_time, time_literal(OPEN_END), lit(True)],
            strict=True,
        )
    )
    new_versions = snapshot.join(unchanged_keys, key, "left_anti").withColumns(
        history_values
    )
    closed = close_versions(
        table.with_rows(joined), is_outdated, minus_one_microsecond(effective_time)
    )
    return prior_versions.where(~is_true(active)).plus(closed.rows).plus(new_versions)


def _require_no_later_versions(table: Table, at: datetime) -> None:
    """Raise :class:`InvalidRequest` if any version starts after ``at``."""
    if not table.rows.where(col(table.spec.history.start) > time_literal(at)).isEmpty():
        raise InvalidRequest(
            f"the table cannot change at {at}: some versions start later"
        )


def _set_column_from_time(
    table: Table, column: str, value: Column, at: datetime, affected: Column
) -> Table:
    """Close the affected versions and, for each of their keys, upsert a version with ``value`` starting at ``at``.

    An existing version starting at ``at`` is reused; otherwise the key's latest affected version is copied. Either
    way it is the latest of those candidates, so one aggregation finds it without shuffling the rest of the history.
    """
    spec = table.spec
    effective_time = time_literal(at)
    start = col(spec.history.start)
    _require_no_later_versions(table, at)

    latest_versions = (
        table.rows.where(affected | (start == effective_time))
        .groupBy(*cols(spec.business_key))
        .agg(
            max_by(struct_of(spec.values), start).alias("__head"),
            bool_or(affected).alias("__affected"),
        )
        .where(isnotnull("__head"))
        .select(*cols(spec.business_key), "__head.*", "__affected")
    )
    new_versions = table.with_rows(latest_versions).project(
        {
            spec.history.start: effective_time,
            column: when(col("__affected"), value).otherwise(col(column)),
        }
    )
    return close_versions(
        table.where(start < effective_time),
        affected,
        minus_one_microsecond(effective_time),
    ).plus(new_versions.rows)
