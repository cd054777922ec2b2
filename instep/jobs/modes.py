"""Jobs that migrate tables between live, soft-delete and history (SCD Type 2) modes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from instep.jobs.inputs import Inputs, format_validity_bounds
from instep.plans.migrations import Migration, migrate

HISTORY_BEGINS_AT = datetime(2025, 3, 1)


def live_to_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a soft-delete flag to accounts, initialized to false."""
    return _apply_mode_migration(
        spark,
        data_dir,
        "accounts",
        Migration("live_to_soft_delete", deleted_column="is_deleted"),
    )


def soft_delete_to_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge soft-deleted stock rows and drop the soft-delete flag."""
    return _apply_mode_migration(
        spark,
        data_dir,
        "stock_levels",
        Migration("soft_delete_to_live", deleted_column="is_deleted"),
    )


def live_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert accounts to history mode, using each row as the account's initial version."""
    return _apply_mode_migration(
        spark, data_dir, "accounts", Migration("live_to_history", at=HISTORY_BEGINS_AT)
    )


def soft_delete_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stock levels to history mode. Soft-deleted rows become versions closed before the history starts."""
    return _apply_mode_migration(
        spark,
        data_dir,
        "stock_levels",
        Migration("soft_delete_to_history", deleted_column="is_deleted"),
    )


def history_to_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each policy, marking it as soft-deleted unless it is active."""
    migration = Migration("history_to_soft_delete", deleted_column="is_deleted")
    return _apply_mode_migration(spark, data_dir, "policy_history", migration)


def history_to_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest active version of each policy and report policies with multiple active versions."""
    return _apply_mode_migration(
        spark, data_dir, "policy_history", Migration("history_to_live")
    )


def history_to_live_keep_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each policy, including deleted policies."""
    return _apply_mode_migration(
        spark,
        data_dir,
        "policy_history",
        Migration("history_to_live", keep_deleted_rows=True),
    )


def _apply_mode_migration(
    spark: SparkSession, data_dir: str, table: str, migration: Migration
) -> DataFrame:
    warehouse, table_name = Inputs(spark, data_dir).adopted(table)
    migrate(warehouse, table_name, migration)
    return format_validity_bounds(warehouse.rows(table_name))


def copy_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy stock levels into two history tables and return their union.

    ``plain`` treats ``is_deleted`` as a regular column, while ``flagged`` uses it as the soft-delete flag.
    """
    warehouse, table_name = Inputs(spark, data_dir).adopted("stock_levels")
    migrate(
        warehouse,
        table_name,
        Migration("copy_to_history", to="plain", at=HISTORY_BEGINS_AT),
    )
    migrate(
        warehouse,
        table_name,
        Migration("copy_to_history", to="flagged", deleted_column="is_deleted"),
    )
    plain_df, flagged_df = (
        warehouse.rows(table_name.sibling(copy_name)).select(
            lit(copy_name).alias("copy_name"), "*"
        )
        for copy_name in ("plain", "flagged")
    )
    return format_validity_bounds(
        plain_df.unionByName(flagged_df, allowMissingColumns=True)
    )
