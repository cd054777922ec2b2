"""Compare adjacent versions in a history table for integrity checks, audit trails and compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    count,
    explode,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from instep.changes import BATCH
from instep.functions.columns import col, cols, is_distinct_from, struct_of
from instep.functions.times import minus_one_microsecond
from instep.operators.live import states_by_batch
from instep.operators.skew import HotKeys, last_before, next_value
from instep.schema import Table
from instep.scratch import checkpoint


def audit(table: Table) -> DataFrame:
    """Check for overlaps, gaps, and invalid active flags or end times. Return one row per version and ``finding``."""
    key = table.spec.require_key()
    history = table.spec.require_history()
    start, end, active, next_start = cols([*history.names, "__next"])
    checks = {
        "overlap": end >= next_start,
        "gap": end < minus_one_microsecond(next_start),
        "active_not_last": active & next_start.isNotNull(),
        "inverted": end < start,
        "null_end": end.isNull(),
        "null_flag": active.isNull(),
    }
    versions_df = table.rows.select(*cols(key), start, end, active)
    windowed_df = HotKeys.find(versions_df, key).scan(
        versions_df, [start], {"__next": next_value(start)}
    )
    findings = array(
        *(when(condition, finding) for finding, condition in checks.items())
    )
    return windowed_df.select(
        *cols(key), start, explode(findings).alias("finding")
    ).dropna(subset="finding")


def get_column_changes(table: Table, columns: Sequence[str]) -> DataFrame:
    """Return one row per version and column that differs from the previous version, with values cast to strings."""
    key = table.spec.require_key()
    start = col(table.spec.require_history().start)

    def diff_column(name: str) -> Column:
        old, new = col("__previous", name), col(name)
        string_values = old.cast("string").alias("old_value"), new.cast("string").alias(
            "new_value"
        )
        return when(
            is_distinct_from(old, new),
            struct(lit(name).alias("col_name"), *string_values),
        )

    versions_df = table.rows.select(*cols(key), start, *cols(columns))
    return (
        HotKeys.find(versions_df, key)
        .scan(versions_df, [start], {"__previous": last_before(struct_of(columns))})
        .dropna(subset="__previous")
        .select(*cols(key), start, inline(array(*map(diff_column, columns))))
        .dropna(subset="col_name")
    )


def collapse_versions(table: Table, tracked_columns: Sequence[str]) -> DataFrame:
    """Merge runs of contiguous versions with equal values in ``tracked_columns``.

    Each merged row takes its start from the first version and all other columns from the last.
    ``versions`` holds the number of versions merged.
    """
    spec, key = table.spec, table.spec.require_key()
    start, end, active = cols(spec.require_history().names)
    hot_keys = HotKeys.find(table.rows, key)

    # A run continues if the previous version has equal values, is inactive, and ends a microsecond before this start.
    version_state = struct(
        struct_of(tracked_columns).alias("cells"),
        end.alias("ends"),
        active.alias("active"),
    )
    expected_previous = version_state.withField(
        "ends", minus_one_microsecond(start)
    ).withField("active", lit(False))
    marked_df = (
        hot_keys.scan(table.rows, [start], {"__previous": last_before(version_state)})
        .withColumn(
            "__opens",
            when(is_distinct_from(col("__previous"), expected_previous), start),
        )
        .drop("__previous")
    )
    if hot_keys.hot is not None:
        marked_df = checkpoint(marked_df)
    runs_df = (
        hot_keys.scan(marked_df, [start], {"__opened": last_before(col("__opens"))})
        .groupBy(*cols(key), coalesce("__opens", "__opened").alias("__run"))
        .agg(
            max_by(struct_of(spec.names), start).alias("__last"),
            count("*").alias("versions"),
        )
    )
    return (
        runs_df.select("__last.*", "versions", "__run")
        .withColumn(spec.history.start, col("__run"))
        .drop("__run")
    )


def history_from_changes(
    table: Table,
    changes_df: DataFrame,
    batch_ids: Sequence[int],
    columns: Sequence[str],
) -> DataFrame:
    """Rebuild history at batch granularity for a table that was synced in live mode.

    State 0 is ``table``, and state i is the table after the i-th batch in ``batch_ids``. Returns one row for each
    maximal run of consecutive states in which a key exists with the same values in ``columns``.
    """
    key = cols(table.spec.require_key())
    batch_array = lit(list(batch_ids)).cast("array<int>")
    state_index = zeroifnull(array_position(batch_array, col(BATCH))).cast("int")
    next_index = lead(state_index).over(Window.partitionBy(*key).orderBy(BATCH))
    runs_df = (
        states_by_batch(table, changes_df, columns)
        .withColumn("__following", next_index)
        .dropna(subset="__state")
    )
    return runs_df.select(
        *key,
        state_index.alias("first_state"),
        coalesce(col("__following") - 1, lit(len(batch_ids))).alias("last_state"),
        "__state.*",
        isnull("__following").alias("is_active"),
    )
