"""Apply a batch's updates to a history table, using skew-aware joins and windows that can split any hot key."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from instep.changes import (
    BATCH,
    FILE,
    REWIND,
    SEQ,
    UPDATE,
    arrival_order,
    flag,
    of_kind,
    rename_envelope_columns,
)
from instep.functions.columns import col, cols, is_true, struct_of
from instep.functions.times import OPEN_END, minus_one_microsecond, time_literal
from instep.operators.history import close_versions, close_active_versions
from instep.operators.skew import (
    HotKeys,
    Lookup,
    last_before,
    next_value,
    deduplicate_by_key,
)
from instep.schema import Table, TableSpec
from instep.scratch import checkpoint


class ReplayResult(NamedTuple):
    """The updated table and the skipped updates (``batch_no, file_id, seq``, ``key`` and ``reason``).

    The reason is the first that applies when the update is processed: the batch has ``rewound`` the key, the key
    has ``no_active`` or ``many_active`` versions, or the update is ``not_later`` than all of its versions.
    """

    table: Table
    skipped: DataFrame


def update(
    table: Table, batch: DataFrame, keep_rewound_updates: bool = False
) -> ReplayResult:
    """Apply a batch's updates, ordered by start and then arrival, as new versions that inherit unmodified values.

    An update applies only if its key has exactly one active version, which it closes, and all versions start earlier.
    A key's applied updates form a *chain*: the first update per start time after its latest version, through the first
    that clears the active flag. With ``keep_rewound_updates``, a chain also applies to a key left without an active
    version by a rewind in this batch. That chain inherits from the key's latest version and is open-ended.
    """
    spec = table.spec
    start = col(table.spec.require_history().start)
    updates = _deduplicate_by_start(of_kind(batch, UPDATE), spec).withColumn(
        spec.history.active, initial_active_flag(spec)
    )
    chain_bounds = Lookup.of(
        _add_chain_bounds(
            updates, _build_head_lookup(table, batch, keep_rewound_updates), spec
        ),
        spec.business_key,
    )
    versions = chain_bounds.join_to(table.rows, salt=start)
    applied_updates = chain_bounds.join_to(updates, salt=start).where(_in_chain(start))
    new_versions = _forward_fill_chains(
        versions.where(start == col("__base")), applied_updates, spec
    )
    return ReplayResult(
        close_active_versions(table.with_rows(versions), col("__end")).plus(
            new_versions
        ),
        _get_skipped_updates(batch, chain_bounds, spec),
    )


def build_skip_report(updates: DataFrame, spec: TableSpec, reason: Column) -> DataFrame:
    """Return ``batch_no``, ``file_id``, ``seq``, the business ``key`` as a struct, and the skip ``reason``."""
    key = struct_of(spec.business_key).alias("key")
    return rename_envelope_columns(
        updates.select(BATCH, FILE, SEQ, key, reason.alias("reason"))
    )


def inherited_columns(spec: TableSpec) -> list[str]:
    """Return the columns an update inherits from the previous version when unset, excluding the active flag."""
    return [
        name
        for name in spec.values
        if name not in (spec.history.start, spec.history.active)
    ]


def initial_active_flag(spec: TableSpec) -> Column:
    """Return a new version's active flag. If the change leaves it unset, it inherits true from the active version."""
    return when(col(flag(spec.history.active)), col(spec.history.active)).otherwise(
        True
    )


def _deduplicate_by_start(updates: DataFrame, spec: TableSpec) -> DataFrame:
    return deduplicate_by_key(
        updates, [*spec.require_key(), spec.history.start], arrival_order(), pick=min_by
    )


def _build_head_lookup(
    table: Table, batch: DataFrame, keep_rewound_updates: bool
) -> Lookup:
    """Map each key to its ``__newest`` start, its ``__base`` version's start and any skip reason (``__refusal``)."""
    key = cols(table.spec.business_key)
    history = table.spec.history
    start = col(history.start)
    active = col(history.active)
    rewinds = of_kind(batch, REWIND).select(*key, lit(True).alias("__rewound"))
    per_key = (
        table.rows.select(*key, start, active)
        .unionByName(rewinds, allowMissingColumns=True)
        .groupBy(*key)
    )

    active_count = count_if(active)
    is_rewound = bool_or("__rewound")
    base_start = when(active_count == 1, F.max(when(active, start))).when(
        is_rewound & keep_rewound_updates, F.max(start)
    )
    skip_reason = when(is_rewound, "rewound").when(active_count > 1, "many_active")
    heads = per_key.agg(
        F.max(start).alias("__newest"),
        base_start.alias("__base"),
        skip_reason.alias("__refusal"),
    )
    return Lookup.of(heads, table.spec.business_key)


def _add_chain_bounds(
    updates: DataFrame, head_lookup: Lookup, spec: TableSpec
) -> DataFrame:
    """Add the base version's new ``__end`` and the chain's cutoff (``__stop``) to each updated key's lookup row."""
    start = col(spec.history.start)
    eligible_start = when(_follows_base(start), start)
    chain_bounds = (
        head_lookup.join_to(updates, salt=start)
        .groupBy(*cols(spec.business_key), "__newest", "__base", "__refusal")
        .agg(
            minus_one_microsecond(F.min(eligible_start)).alias("__end"),
            F.min(when(~is_true(col(spec.history.active)), eligible_start)).alias(
                "__stop"
            ),
        )
    )
    return chain_bounds.withColumn(
        "__refusal", coalesce("__refusal", when(isnull("__base"), "no_active"))
    )


def _follows_base(start: Column) -> Column:
    return isnotnull("__base") & (start > col("__newest"))


def _in_chain(start: Column) -> Column:
    return _follows_base(start) & ~is_true(start > col("__stop"))


def _forward_fill_chains(
    base_versions: DataFrame, updates: DataFrame, spec: TableSpec
) -> DataFrame:
    """Convert updates to versions, forward-filling unmodified values and closing each before the next starts."""
    start, end, active = cols(spec.history.names)
    fill_columns = inherited_columns(spec)
    seed_rows = base_versions.withColumns(
        {spec.history.end: when(active, end).otherwise(time_literal(OPEN_END))}
        | {flag(name): lit(True) for name in fill_columns}
    )
    columns = cols([*spec.names, *map(flag, fill_columns), "__base"])
    chain_rows = checkpoint(seed_rows.select(*columns).union(updates.select(*columns)))

    previous_values = {
        f"__had_{name}": last_before(when(col(flag(name)), struct_of([name])))
        for name in fill_columns
    }
    chains = HotKeys.find(chain_rows, spec.business_key).scan(
        chain_rows, [start], previous_values | {"__next": next_value(start)}
    )
    filled = chains.where(start > col("__base")).withColumns(
        {
            name: when(col(flag(name)), col(name)).otherwise(col(f"__had_{name}", name))
            for name in fill_columns
        }
    )
    return close_versions(
        Table(filled, spec), isnotnull("__next"), minus_one_microsecond(col("__next"))
    ).rows


def _get_skipped_updates(
    batch: DataFrame, chain_bounds: Lookup, spec: TableSpec
) -> DataFrame:
    """Return a deduplicated report of the updates that are not part of any chain."""
    start = col(spec.history.start)
    id_columns = cols([*spec.business_key, spec.history.start, BATCH, FILE, SEQ])
    all_updates = (
        of_kind(batch, UPDATE).select(*id_columns).withColumn("__first", lit(False))
    )
    first_updates = _deduplicate_by_start(all_updates, spec).withColumn(
        "__first", lit(True)
    )
    deduplicated = (
        all_updates.unionByName(first_updates)
        .groupBy(*id_columns)
        .agg(bool_or("__first").alias("__first"))
    )
    with_bounds = chain_bounds.join_to(deduplicated, salt=arrival_order())
    reason = (
        when(~_follows_base(start), coalesce("__refusal", lit("not_later")))
        .when(start >= col("__stop"), "no_active")
        .otherwise("not_later")
    )
    return build_skip_report(
        with_bounds.where(~(col("__first") & _in_chain(start))), spec, reason
    )
