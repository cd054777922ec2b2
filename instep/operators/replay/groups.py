"""Replay keys that each fit in a task, with one shuffle for any number of batches."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64

from instep.changes import BATCH, FILE, HISTORY_CHANGE_KINDS, SEQ, flag, step_of
from instep.functions.columns import col, cols
from instep.functions.times import OPEN_END, time_literal
from instep.operators.history_updates import (
    ReplayResult,
    initial_active_flag,
    inherited_columns,
    build_skip_report,
)
from instep.operators.replay import task
from instep.schema import Table, TableSpec
from instep.scratch import checkpoint

cloudpickle.register_pickle_by_value(task)

_ROWS_PER_GROUP = 10_000


def replay_in_groups(
    table: Table, changes: DataFrame, rows: int, keep_rewound_updates: bool
) -> ReplayResult:
    """Hash-partition about ``rows`` versions and changes into groups by key, and replay each group in a task."""
    spec = table.spec
    aliases = _column_aliases(table.spec)
    key = [aliases[name] for name in spec.business_key]
    events = (
        _union_versions_and_changes(table, changes)
        .select(*cols(aliases))
        .toDF(*aliases.values())
    )
    output_cols = {
        name: alias
        for name, alias in aliases.items()
        if not alias.startswith(task.FLAG_PREFIX)
    }

    def replay_group(group: pa.Table) -> pa.Table:
        return task.replay(group.drop_columns("group"), key, keep_rewound_updates)

    schema = (
        events.select(*output_cols.values()).schema.toNullable().add("reason", "string")
    )
    groups = events.withColumn(
        "group", pmod(xxhash64(*key), math.ceil((rows + 1) / _ROWS_PER_GROUP))
    )
    result = checkpoint(
        groups.groupBy("group").applyInArrow(replay_group, schema)
    ).toDF(*output_cols, "__reason")
    reason = col("__reason")
    versions = table.with_rows(result.where(reason.isNull())).project()
    return ReplayResult(
        versions, build_skip_report(result.where(reason.isNotNull()), spec, reason)
    )


def _column_aliases(spec: TableSpec) -> dict[str, str]:
    """Map column names to the aliases used in a task. Arrow functions do not support every source column name."""
    start, end, active = spec.history.names
    key_aliases = {name: f"key{index}" for index, name in enumerate(spec.business_key)}
    value_aliases = {
        name: f"cell{index}" for index, name in enumerate(inherited_columns(spec))
    } | {end: "end"}
    flag_aliases = {
        flag(name): task.FLAG_PREFIX + alias for name, alias in value_aliases.items()
    }
    metadata_aliases = {
        start: "start",
        active: "active",
        BATCH: "batch",
        "__step": "step",
        FILE: "file",
        SEQ: "seq",
    }
    return key_aliases | value_aliases | flag_aliases | metadata_aliases


def _union_versions_and_changes(table: Table, changes: DataFrame) -> DataFrame:
    """Union the stored versions with the changes, treating the versions as replaces that precede every batch."""
    spec, (_, end, active) = table.spec, table.spec.history.names
    modified_flags = {flag(name): lit(True) for name in spec.values}
    stored = table.rows.withColumns({"__step": lit(task.STORED_STEP)} | modified_flags)
    # An unmodified end time is inherited. The open-ended default only applies to an update resuming after a rewind.
    end_or_default = when(col(flag(end)), col(end)).otherwise(time_literal(OPEN_END))
    incoming = changes.withColumns(
        {
            "__step": step_of(HISTORY_CHANGE_KINDS),
            active: initial_active_flag(spec),
            end: end_or_default,
        }
    )
    return stored.unionByName(incoming, allowMissingColumns=True)
