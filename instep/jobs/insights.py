"""Jobs that monitor and audit the change feeds."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from instep.changes import DELETE
from instep.jobs.inputs import ACCOUNTS, FEEDS, TABLE_SPECS, Inputs
from instep.operators import audits, cascade, forecast, monitoring

HOT_KEY_MIN_SHARE = Decimal("0.005")


def reconcile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile accounts against a full source extract and report the rows and columns that differ."""
    inputs = Inputs(spark, data_dir)
    compare_cols = ACCOUNTS.without("synced_at").values
    return audits.reconcile(
        inputs.table("accounts"),
        inputs.account_extract().decode(ACCOUNTS).good,
        compare_cols,
    )


def audit_batch_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account changes by batch and outcome, including updates and deletes that match no row."""
    inputs = Inputs(spark, data_dir)
    return audits.count_batch_effects(
        inputs.table("accounts"), inputs.feed("accounts").decode(ACCOUNTS).checked
    )


def find_out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account changes that are applied after a newer change and may overwrite it with stale data."""
    inputs = Inputs(spark, data_dir)
    out_of_order_df = audits.out_of_order_changes(
        inputs.table("accounts"), inputs.changes("accounts"), "changed_at"
    )
    return out_of_order_df.select(
        "seq", "batch_no", "account_id", "changed_at", "newest_before"
    )


def cascade_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that would be removed by cascading the feed's deletes through ``parent_id``."""
    inputs = Inputs(spark, data_dir)
    deletes_df = inputs.feed("accounts").of_kind(DELETE).rows
    return cascade.cascade_deletes(
        inputs.table("accounts").rows, "account_id", "parent_id", deletes_df
    )


def sync_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch quantiles of source-to-load lag for account changes, in microseconds."""
    return monitoring.lag_quantiles(
        Inputs(spark, data_dir).changes("accounts"), "changed_at", "synced_at"
    )


def estimate_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts changed, per batch and cumulatively."""
    return monitoring.estimate_changed_keys(
        Inputs(spark, data_dir).feed("accounts").rows, "batch_no", "account_id"
    )


def find_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the account, SKU and policy keys that each make up at least 0.5% of their feed."""
    inputs = Inputs(spark, data_dir)
    per_feed_dfs = (
        monitoring.hot_keys(
            inputs.feed(table).rows, TABLE_SPECS[table].key[0], HOT_KEY_MIN_SHARE
        ).withColumn("feed", lit(feed))
        for table, feed in FEEDS.items()
    )
    hot_keys_df = reduce(DataFrame.unionByName, per_feed_dfs)
    return hot_keys_df.select(
        "feed", "key_id", col("key_rows").alias("est_rows"), "feed_rows"
    )


def predict_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's probability of changing in the last batch, training on the earlier batches."""
    inputs = Inputs(spark, data_dir)
    return forecast.predict_changed_keys(
        inputs.table("accounts"), inputs.feed("accounts")
    )
