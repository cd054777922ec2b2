"""Jobs that modify the policy history table (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from instep.changes import DELETE, REPLACE, REWIND, UPDATE, as_single_batch
from instep.functions.times import MIN_HISTORY_TIME, format_timestamp_columns
from instep.jobs.inputs import (
    EXTRACT_STARTED_AT,
    POLICY_HISTORY,
    Inputs,
    format_validity_bounds,
)
from instep.operators import dated_changes, history, live, replay
from instep.plans.loads import resync
from instep.plans.migrations import Migration, migrate
from instep.plans.revision import Revision
from instep.plans.sync import sync_table
from instep.schema import Table
from instep.sources.feeds import Feed

ACCOUNT_HISTORY_BEGINS_AT = datetime(2025, 2, 1)
PROPOSED_CHANGE_TIMES = (
    datetime(2024, 9, 1),
    datetime(2025, 2, 28, 23, 59, 58, 999999),
    datetime(2025, 2, 28, 23, 59, 59),
    datetime(2025, 3, 1),
)


def history_rewind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the feed's rewinds, truncating each affected policy's history at the start of its restatement."""
    return _apply_change_kind(Inputs(spark, data_dir), REWIND, history.rewind)


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the feed's replace records, upserting versions as given without closing existing ones."""
    return _apply_change_kind(Inputs(spark, data_dir), REPLACE, live.upsert)


def history_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the feed's deletes, closing active versions without removing any rows."""
    return _apply_change_kind(Inputs(spark, data_dir), DELETE, history.delete)


def _apply_change_kind(
    inputs: Inputs, kind: str, operator: Callable[[Table, DataFrame], Table]
) -> DataFrame:
    return format_validity_bounds(
        operator(
            inputs.table("policy_history"), inputs.changes("policy_history", kind)
        ).rows
    )


def history_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the feed's updates, creating a version for each that carries unmodified values forward."""
    inputs = Inputs(spark, data_dir)
    return _apply_as_single_batch(inputs, inputs.feed("policy_history").of_kind(UPDATE))


def apply_history_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole feed to the history table as one batch: rewinds, updates, replaces, then deletes."""
    inputs = Inputs(spark, data_dir)
    return _apply_as_single_batch(inputs, inputs.feed("policy_history"))


def _apply_as_single_batch(inputs: Inputs, feed: Feed) -> DataFrame:
    warehouse, table_name = inputs.adopted("policy_history")
    revision = Revision(warehouse, table_name)
    revision.apply_batches(as_single_batch(revision.good_changes(feed)))
    revision.publish()
    return format_validity_bounds(warehouse.rows(table_name))


def sync_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending batches to the history table, reporting invalid rows and skipped updates."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.adopted("policy_history")
    sync_table(warehouse, table_name, inputs.feed("policy_history"), POLICY_HISTORY)
    return format_validity_bounds(warehouse.rows(table_name))


def sync_history_keep_rewound_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the history table, applying a rewound policy's updates on top of its latest remaining version."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.adopted("policy_history")
    sync_table(
        warehouse,
        table_name,
        inputs.feed("policy_history"),
        POLICY_HISTORY,
        keep_rewound_updates=True,
    )
    return format_validity_bounds(warehouse.rows(table_name))


def write_history_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply encrypted, compressed files to the history, stopping at the first batch with an invalid file or row."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.adopted("policy_history")
    sync_table(
        warehouse,
        table_name,
        inputs.files().for_table("policy_history"),
        POLICY_HISTORY,
        strict=True,
    )
    return format_validity_bounds(warehouse.rows(table_name))


def salvage_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the history from partly corrupt input: apply the valid rows of all valid files, and report the rest."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.adopted("policy_history")
    sync_table(
        warehouse,
        table_name,
        inputs.files().for_table("policy_history"),
        POLICY_HISTORY,
    )
    return format_validity_bounds(warehouse.rows(table_name))


def resync_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable history for accounts, then resync from a full extract: version changed accounts and close missing ones."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.adopted("accounts")
    migrate(
        warehouse,
        table_name,
        Migration("live_to_history", at=ACCOUNT_HISTORY_BEGINS_AT),
    )
    resync(
        warehouse, table_name, inputs.account_extract(), "synced_at", EXTRACT_STARTED_AT
    )
    return format_validity_bounds(warehouse.rows(table_name))


def find_skipped_history_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that a history sync would skip, with the reason, so that they can be resent."""
    inputs = Inputs(spark, data_dir)
    skipped_df = replay.skipped_updates(
        inputs.table("policy_history"), inputs.changes("policy_history")
    )
    return skipped_df.select("seq", "batch_no", "key.policy_id", "reason")


def history_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``excess`` column, set to 150 for current policies as of the history's latest start time."""
    return _apply_dated_migration(
        spark,
        data_dir,
        "history_add_column",
        column="excess",
        column_type="INT",
        default="150",
    )


def history_drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``members`` to null as of the history's latest start time, preserving its historical values."""
    return _apply_dated_migration(
        spark, data_dir, "history_drop_column", column="members"
    )


def _apply_dated_migration(
    spark: SparkSession, data_dir: str, kind: str, **arguments: str
) -> DataFrame:
    warehouse, table_name = Inputs(spark, data_dir).adopted("policy_history")
    effective_at = (
        dated_changes.get_latest_start(warehouse.read(table_name).table)
        or MIN_HISTORY_TIME
    )
    migrate(warehouse, table_name, Migration(kind, at=effective_at, **arguments))
    return format_validity_bounds(warehouse.rows(table_name))


def check_history_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which of the proposed effective times are allowed for a column change on the history table."""
    results_df = dated_changes.check_cutoffs(
        Inputs(spark, data_dir).table("policy_history"), PROPOSED_CHANGE_TIMES
    )
    return format_timestamp_columns(results_df, "op_time", "max_start")
