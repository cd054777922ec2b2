"""Metrics for monitoring a sync: data freshness, backlog size and skew."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    exists,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from instep.changes import (
    BATCH,
    FILE,
    KIND,
    REPLACE,
    SEQ,
    UPDATE,
    arrival_order,
    of_kind,
)
from instep.functions.columns import col
from instep.functions.times import micros_between, start_of_hour
from instep.operators.skew import Lookup
from instep.scratch import checkpoint

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Quantiles have a relative rank error of at most 1/_QUANTILE_ACCURACY. Distinct counts have a 0.8% standard error.
_QUANTILE_ACCURACY = 2000
_HLL_LG_CONFIG_K = 14


def lag_quantiles(
    changes: DataFrame, changed_column: str, synced_column: str
) -> DataFrame:
    """Summarize each batch's source-to-load lag in microseconds: row count, :data:`QUANTILES` and maximum."""
    lag = micros_between(col(changed_column), col(synced_column)).alias("lag")
    lags = (
        of_kind(changes, REPLACE, UPDATE)
        .select(BATCH, FILE, SEQ, lag)
        .dropna(subset="lag")
        .distinct()
    )
    batch_stats = checkpoint(
        lags.groupBy(BATCH).agg(
            count("*").alias("lag_rows"),
            percentile_approx(
                "lag", list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("lag").alias("max_lag"),
        )
    )
    result = batch_stats.withColumns(
        {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
    )
    # Spark's sketch uses doubles, which lose precision on the centuries-long lags caused by placeholder timestamps.
    if not batch_stats.where(
        exists("quantiles", lambda lag: F.abs(lag) >= 2**53)
    ).isEmpty():
        lag_as_double = col("lag").cast("double")
        exact_lags = (
            F.min(when(lag_as_double == col(name), col("lag"))).alias(name)
            for name in QUANTILES
        )
        lags_with_stats = Lookup.of(result, [BATCH]).join_to(lags, salt=col(SEQ))
        result = lags_with_stats.groupBy(BATCH, "lag_rows", "max_lag").agg(*exact_lags)
    return result.select(
        col(BATCH).alias("batch_no"), "lag_rows", *QUANTILES, "max_lag"
    )


def get_change_timings(
    changes: DataFrame, changed_column: str, synced_column: str
) -> DataFrame:
    """Return each distinct replace and update with its event-time hour and whether it synced over an hour ``late``."""
    changed_at = col(changed_column)
    timestamped_changes = of_kind(changes, REPLACE, UPDATE).where(
        changed_at.isNotNull()
    )
    return timestamped_changes.select(
        col(BATCH).alias("batch_no"),
        arrival_order().alias("arrival"),
        col(KIND).alias("kind"),
        start_of_hour(changed_at).alias("hour_start"),
        (col(synced_column) > changed_at + expr("INTERVAL 1 HOUR")).alias("late"),
    ).distinct()


def hourly_volume(timings: DataFrame) -> DataFrame:
    """Count total and late changes per hour and kind, given the output of :func:`get_change_timings`."""
    counts = count("*").alias("changes"), count_if("late").alias("late_changes")
    return timings.groupBy("hour_start", "kind").agg(*counts)


def estimate_changed_keys(
    feed: DataFrame, batch_column: str, key_column: str
) -> DataFrame:
    """Return each batch's row count and its approximate distinct key counts, both per batch and cumulative.

    Each batch is reduced to a fixed-size HLL sketch, so keys are never shuffled and the window has one row per batch.
    """
    batch = col(batch_column)
    sketches = feed.groupBy(batch).agg(
        count("*").alias("delivered_rows"),
        hll_sketch_agg(col(key_column), _HLL_LG_CONFIG_K).alias("keys"),
    )
    cumulative_sketch = hll_union_agg("keys").over(Window.orderBy(batch))
    return sketches.select(
        batch,
        "delivered_rows",
        hll_sketch_estimate("keys").alias("batch_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def hot_keys(feed: DataFrame, key_column: str, min_share: Decimal) -> DataFrame:
    """Return ``key_id``, ``key_rows`` and ``feed_rows`` for keys with at least ``min_share`` of non-null-key rows."""
    keys = feed.select(col(key_column).alias("key_id")).dropna()
    return (
        keys.groupBy("key_id")
        .agg(count("*").alias("key_rows"))
        .withColumn("feed_rows", keys.agg(count("*")).scalar())
        .where(col("key_rows") >= col("feed_rows") * min_share)
    )
