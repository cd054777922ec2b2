"""Exclude the versions that no change affects, and replay the rest with a strategy chosen by each key's size."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, when, zeroifnull

from instep.changes import (
    BATCH,
    DELETE,
    ENVELOPE,
    KIND,
    REPLACE,
    REWIND,
    SEQ,
    UPDATE,
    as_single_batch,
    flag,
    of_kind,
)
from instep.errors import InvalidRequest
from instep.functions.columns import col, cols, is_true
from instep.operators import history, history_updates, live
from instep.operators.history_updates import ReplayResult
from instep.operators.replay.groups import replay_in_groups
from instep.operators.skew import Lookup
from instep.schema import Table
from instep.scratch import checkpoint, loop_storage
from instep.session import run_concurrently

# A key with more versions and changes than this is a hot key. A task holds all rows of a regular key in memory.
HEAVY_KEY_ROWS_SETTING = "spark.instep.heavyKeyRows"
DEFAULT_HEAVY_KEY_ROWS = 500_000


class _VersionSplit(NamedTuple):
    """A table's versions, split into those needed for replay (``reached``) and the unaffected rest (``settled``).

    ``rows`` counts the needed versions plus the changes. ``heavy`` holds the hot keys, or None if there are none.
    """

    reached: Table
    settled: Table
    rows: int
    heavy: DataFrame | None


def apply_batches(
    table: Table, changes: DataFrame, keep_rewound_updates: bool = False
) -> ReplayResult:
    """Apply numbered batches in ascending order. The changes are read several times, so materialize them first.

    A rewind leaves no active version, so updates to that key in the same batch are skipped. With
    ``keep_rewound_updates`` they instead resume from the key's latest remaining version, with an open end time.
    """
    if table.spec.require_history().start not in table.spec.key:
        raise InvalidRequest(
            "the primary key of a history table must include the start of its versions"
        )
    split = _set_aside_settled(table, changes)
    replayed = _replay_by_size(split, changes, keep_rewound_updates)
    return ReplayResult(split.settled.plus(replayed.table.rows), replayed.skipped)


def apply_batch(
    table: Table, changes: DataFrame, keep_rewound_updates: bool = False
) -> ReplayResult:
    """Apply all changes as one batch."""
    return apply_batches(table, as_single_batch(changes), keep_rewound_updates)


def update(table: Table, changes: DataFrame) -> ReplayResult:
    """Apply only the updates. An update that changes no values still adds a version."""
    return apply_batch(table, of_kind(changes, UPDATE))


def skipped_updates(table: Table, changes: DataFrame) -> DataFrame:
    """Return the updates that :func:`apply_batches` would skip, reading only the keys, time bounds and flags."""
    required_names = {*table.spec.key, *table.spec.require_history().names}
    spec = table.spec.with_columns(
        column for column in table.spec.columns if column.name in required_names
    )
    pruned_changes = checkpoint(
        changes.select(*cols([*ENVELOPE, *spec.names, *map(flag, spec.values)]))
    )
    return apply_batches(table.project(spec=spec), pruned_changes).skipped


def _replay_by_size(
    split: _VersionSplit, changes: DataFrame, keep_rewound_updates: bool
) -> ReplayResult:
    table = split.reached
    if split.heavy is None:
        return replay_in_groups(table, changes, split.rows, keep_rewound_updates)
    hot_keys = Lookup.of(split.heavy, table.spec.business_key)

    def join_hot_keys(how: str) -> tuple[Table, DataFrame]:
        versions = hot_keys.join_to(table.rows, col(table.spec.history.start), how)
        return table.with_rows(versions), hot_keys.join_to(changes, col(SEQ), how)

    regular, hot = run_concurrently(
        changes.sparkSession,
        lambda: replay_in_groups(
            *join_hot_keys("left_anti"), split.rows, keep_rewound_updates
        ),
        lambda: _replay_hot_keys(*join_hot_keys("left_semi"), keep_rewound_updates),
    )
    return ReplayResult(
        regular.table.plus(hot.table.rows), regular.skipped.unionByName(hot.skipped)
    )


def _replay_hot_keys(
    table: Table, changes: DataFrame, keep_rewound_updates: bool
) -> ReplayResult:
    with loop_storage(changes.sparkSession) as store:
        # Sorted Parquet enables data skipping when reading each batch range of the backlog.
        ordered = store(changes.sortWithinPartitions(BATCH, KIND))
        table, skipped = _replay_by_bisection(
            table.with_rows(store(table.rows)), ordered, keep_rewound_updates, store
        )
        return ReplayResult(
            table.with_rows(checkpoint(table.rows)), checkpoint(skipped)
        )


def _replay_by_bisection(
    table: Table,
    changes: DataFrame,
    keep_rewound_updates: bool,
    store: Callable[[DataFrame], DataFrame],
) -> ReplayResult:
    table, settled, row_count, hot_keys = _set_aside_settled(table, changes)
    if hot_keys is None:
        table, skipped = replay_in_groups(
            table, changes, row_count, keep_rewound_updates
        )
    elif (
        len(
            kinds_by_batch := dict(
                changes.groupBy(BATCH).agg(collect_set(KIND)).collect()
            )
        )
        == 1
    ):
        table, skipped = _replay_sequentially(
            table, changes, *kinds_by_batch.values(), keep_rewound_updates
        )
    else:
        in_first_half = col(BATCH) < sorted(kinds_by_batch)[len(kinds_by_batch) // 2]
        first_half = _replay_by_bisection(
            table, changes.where(in_first_half), keep_rewound_updates, store
        )
        intermediate = table.with_rows(store(first_half.table.rows))
        table, skipped = _replay_by_bisection(
            intermediate, changes.where(~in_first_half), keep_rewound_updates, store
        )
        skipped = first_half.skipped.unionByName(skipped)
    return ReplayResult(settled.plus(table.rows), skipped)


def _replay_sequentially(
    table: Table, batch: DataFrame, kinds: Collection[str], keep_rewound_updates: bool
) -> ReplayResult:
    if REWIND in kinds:
        table = history.rewind(table, batch)
    table, skipped = history_updates.update(table, batch, keep_rewound_updates)
    if REPLACE in kinds:
        table = live.upsert(table, batch)
    if DELETE in kinds:
        table = history.delete(table, batch)
    return ReplayResult(table, skipped)


def _set_aside_settled(table: Table, changes: DataFrame) -> _VersionSplit:
    """Separate the versions needed for replay from settled (unaffected) ones, using only keys, starts and flags.

    All versions of an unchanged key are settled. An inactive version can only be removed by a rewind or overwritten
    by a replace, so it is settled if it starts before all of those. The latest such version is still needed, since
    updates must start after it.
    """
    key, (start, _, active), row_count = (
        table.spec.require_key(),
        cols(table.spec.history.names),
        col("__rows"),
    )
    size_aggs = zeroifnull(F.sum(row_count)), zeroifnull(F.max(row_count))

    cutoff = F.min(when(col(KIND).isin(REWIND, REPLACE), start)).alias("__reach")
    changed = Lookup.of(
        changes.groupBy(*cols(key)).agg(cutoff, count("*").alias("__rows")),
        key,
        *size_aggs,
    )
    is_past = ~is_true(active | (start >= col("__reach")))
    boundary_aggs = F.max(when(is_past, start)).alias("__newest"), (
        count_if(~is_past) + 1
    ).alias("__rows")
    matched_versions = changed.join_to(table.rows, start, "inner")
    bounds = Lookup.of(
        matched_versions.groupBy(*cols(key)).agg(*boundary_aggs), key, *size_aggs
    )

    versions = table.with_rows(bounds.join_to(table.rows, salt=start))
    is_settled = row_count.isNull() | ~is_true(active) & is_true(
        start < col("__newest")
    )
    affected, settled = (
        versions.where(condition).project() for condition in (~is_settled, is_settled)
    )
    total_rows, max_rows = map(sum, zip(changed.measures, bounds.measures, strict=True))
    return _VersionSplit(
        affected,
        settled,
        total_rows,
        _find_hot_keys(changed.rows.union(bounds.rows), key, max_rows),
    )


def _find_hot_keys(
    counts: DataFrame, key: list[str], rows_upper_bound: int
) -> DataFrame | None:
    threshold = int(
        counts.sparkSession.conf.get(
            HEAVY_KEY_ROWS_SETTING, str(DEFAULT_HEAVY_KEY_ROWS)
        )
    )
    if rows_upper_bound <= threshold:
        return None
    hot_keys = (
        counts.groupBy(*cols(key))
        .agg(F.sum("__rows").alias("__rows"))
        .where(col("__rows") > threshold)
    )
    return None if hot_keys.isEmpty() else hot_keys.select(*cols(key))
