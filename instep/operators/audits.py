"""Exact audits of the actual or expected effects of a sync on a table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    explode,
    isnotnull,
    last,
    lead,
    lit,
    stack,
    when,
    zeroifnull,
)

from instep.changes import (
    BATCH,
    DELETE,
    ENVELOPE,
    FILE,
    GOOD,
    KIND,
    LIVE_CHANGE_KINDS,
    REPLACE,
    SEQ,
    UPDATE,
    of_kind,
    step_of,
    rename_envelope_columns,
)
from instep.functions.columns import (
    col,
    cols,
    is_distinct_from,
    is_true,
    concat_matching_names,
    struct_of,
)
from instep.operators.live import get_latest_rows, states_by_batch
from instep.operators.skew import HotKeys, preceding_rows, max_before
from instep.schema import Table
from instep.scratch import checkpoint


def reconcile(
    table: Table, extract: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Return keys whose ``drift`` from a decoded full extract is ``only_source``, ``only_stored`` or ``changed``."""
    key = table.spec.require_key()
    stored = col("__stored")
    source = col("__source")
    joined = table.rows.select(
        *cols(key), struct_of(compare_columns).alias("__stored")
    ).join(
        get_latest_rows(extract, table.spec).select(
            *cols(key), struct_of(compare_columns).alias("__source")
        ),
        key,
        "full",
    )
    drift = (
        when(stored.isNull(), "only_source")
        .when(source.isNull(), "only_stored")
        .otherwise("changed")
    )
    changed_columns = concat_matching_names(
        {name: is_distinct_from(stored[name], source[name]) for name in compare_columns}
    )
    return joined.where(is_distinct_from(stored, source)).select(
        *cols(key),
        drift.alias("drift"),
        when(drift == "changed", changed_columns).alias("changed_columns"),
    )


def count_batch_effects(table: Table, checked_changes: DataFrame) -> DataFrame:
    """Count, per batch, the changes that matched an existing key and those that did not.

    Change kinds apply in a fixed order within a batch, so the outcome of a key's changes follows from its counts
    per kind and whether it existed before the batch. Only those counts are sorted, never the individual changes.
    Stored rows are treated as inserts in an initial batch that precedes all others.
    """
    key = cols(table.spec.require_key())
    counts = (
        checked_changes.select(*ENVELOPE, *key, GOOD)
        .distinct()
        .groupBy(*key, BATCH)
        .agg(
            *(
                count_if(col(GOOD) & (col(KIND) == kind)).alias(f"__{kind}s")
                for kind in LIVE_CHANGE_KINDS
            ),
            count_if(~col(GOOD)).alias("__bad"),
        )
    )
    replaces, updates, deletes = (
        F.col(f"__{kind}s") for kind in (REPLACE, UPDATE, DELETE)
    )
    exists_after = when(deletes > 0, False).when(replaces > 0, True)
    existed_before = is_true(
        last(exists_after, ignorenulls=True).over(
            preceding_rows(Window.partitionBy(*key).orderBy(BATCH))
        )
    )
    stored = table.rows.select(*key, lit(1).alias("__replaces"))
    key_batch_counts = counts.unionByName(stored, allowMissingColumns=True).withColumn(
        "__existed", existed_before
    )

    is_present = col("__existed") | (replaces > 0)
    inserted = count_if(is_present & ~col("__existed"))
    updated = F.sum(when(is_present, updates).otherwise(0))
    deleted = count_if(is_present & (deletes > 0))
    per_batch = key_batch_counts.groupBy(col(BATCH).alias("batch_no")).agg(
        inserted.alias("inserted"),
        (F.sum(replaces) - inserted).alias("overwritten"),
        updated.alias("updated"),
        (F.sum(updates) - updated).alias("missed_updates"),
        deleted.alias("deleted"),
        (F.sum(deletes) - deleted).alias("missed_deletes"),
        F.sum("__bad").alias("bad_rows"),
    )
    # The unpartitioned window is safe because there is only one row per batch.
    rows_after = F.sum(col("inserted") - col("deleted")).over(
        Window.orderBy("batch_no")
    )
    return per_batch.withColumn("rows_after", rows_after).where(isnotnull("batch_no"))


def out_of_order_changes(
    table: Table, changes: DataFrame, time_column: str
) -> DataFrame:
    """Return changes applied after one with a later source time (``newest_before``). They may overwrite newer data."""
    key = table.spec.require_key()
    event_time = col(time_column)
    timestamped = of_kind(changes, REPLACE, UPDATE).where(event_time.isNotNull())
    deduplicated = checkpoint(
        timestamped.select(
            FILE,
            SEQ,
            BATCH,
            *cols(key),
            event_time,
            step_of(LIVE_CHANGE_KINDS).alias("__step"),
        ).distinct()
    )
    # Stored rows have a null step, so they sort before all changes to the same key.
    timeline = deduplicated.unionByName(
        table.rows.select(*cols(key), event_time), allowMissingColumns=True
    )
    apply_order = [col("__step"), col(FILE), col(SEQ)]
    with_running_max = HotKeys.find(timeline, key).scan(
        timeline, apply_order, {"newest_before": max_before(event_time)}
    )
    return rename_envelope_columns(
        with_running_max.where(event_time < col("newest_before")).drop("__step")
    )


def totals_by_batch(
    table: Table,
    changes: DataFrame,
    batches: Sequence[int],
    group_column: str,
    amount_column: str,
) -> DataFrame:
    """Return ``rows`` and the ``total`` of ``amount_column`` per ``group_column`` value after each of ``batches``.

    Totals are computed incrementally instead of rebuilding the table for each batch. Every change subtracts the
    old row from its group and adds the new one, and the totals are the running sums of these deltas.
    """
    unpivoted_states = stack(lit(2), lit(1), "__state", lit(-1), "__earlier").alias(
        "sign", "row"
    )
    row_deltas = (
        states_by_batch(table, changes, [group_column, amount_column])
        .select(BATCH, unpivoted_states)
        .where(isnotnull("row"))
    )
    signed_amount = when(col("sign") > 0, col("row", amount_column)).otherwise(
        -col("row", amount_column)
    )
    batch_deltas = row_deltas.groupBy(
        col("row", group_column).alias("label"), BATCH
    ).agg(F.sum("sign").alias("rows"), F.sum(signed_amount).alias("total"))
    group_window = Window.partitionBy("label").orderBy(BATCH)
    running_totals = batch_deltas.withColumns(
        {
            "until": lead(BATCH).over(group_window),
            "rows": F.sum("rows").over(group_window),
            "total": zeroifnull(F.sum("total").over(group_window)),
        }
    )
    batch_numbers = lit(list(batches)).cast("array<int>")
    covered_batches = F.filter(
        batch_numbers,
        lambda batch_no: ~is_true((batch_no < col(BATCH)) | (batch_no >= col("until"))),
    )
    return running_totals.where("rows > 0").select(
        explode(covered_batches).alias("batch_no"),
        col("label").alias(group_column),
        "rows",
        "total",
    )
