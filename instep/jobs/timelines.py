"""Jobs that query, audit and rebuild row history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from instep.jobs.inputs import Inputs, format_validity_bounds
from instep.operators import temporal, timelines

POLICY_TERMS = ("cover", "premium", "members")


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the policies as of noon on 1 September 2024."""
    return format_validity_bounds(
        temporal.as_of(
            Inputs(spark, data_dir).table("policy_history"), datetime(2024, 9, 1, 12)
        )
    )


def enrich_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket to its policy's cover and premium as of the time the ticket was opened."""
    inputs = Inputs(spark, data_dir)
    tickets_df = inputs.table("tickets").rows.select(
        "ticket_id", "policy_id", "opened_at"
    )
    columns = ["cover", "premium", "valid_from"]
    return format_validity_bounds(
        temporal.join_as_of(
            tickets_df, "opened_at", inputs.table("policy_history"), columns
        )
    )


def history_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total premium of policies in force, per cover, at each midnight over one year."""
    policies = Inputs(spark, data_dir).table("policy_history")
    totals_df = temporal.daily_totals(
        policies, date(2024, 3, 1), date(2025, 3, 1), "cover", "premium"
    )
    widened_df = totals_df.withColumn("total", col("total").cast("decimal(38,2)"))
    return widened_df.withColumnsRenamed(
        {"day": "as_of_day", "keys": "policies", "total": "total_premium"}
    )


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report policy versions with an overlap, a gap, or an invalid active flag or end timestamp."""
    return format_validity_bounds(
        timelines.audit(Inputs(spark, data_dir).table("policy_history"))
    )


def history_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change to a policy term with its timestamp, old value and new value."""
    return format_validity_bounds(
        timelines.get_column_changes(
            Inputs(spark, data_dir).table("policy_history"), POLICY_TERMS
        )
    )


def collapse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent policy versions that have identical terms."""
    return format_validity_bounds(
        timelines.collapse_versions(
            Inputs(spark, data_dir).table("policy_history"), POLICY_TERMS
        )
    )


def history_from_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-batch history of each account's tier, balance and verification from the live change feed."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs.table("accounts")
    batches = inputs.feed("accounts").batches()
    tracked_columns = ["tier", "balance", "verified"]
    return timelines.history_from_changes(
        accounts, inputs.changes("accounts"), batches, tracked_columns
    )
