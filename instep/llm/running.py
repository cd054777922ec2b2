"""Seeded shuffles and distributed running totals that avoid a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from instep.functions.columns import col
from instep.session import shuffle_partitions

# Buckets are hash-partitioned, so several are needed per partition to balance the load.
_BUCKETS_PER_PARTITION = 8


def bucket_count(spark: SparkSession) -> int:
    return _BUCKETS_PER_PARTITION * shuffle_partitions(spark)


def draw(seed: int, *values: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the values."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(1 << 53)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the precision loss of doubles."""
    return call_function("div", dividend, lit(divisor))


def add_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    bucket: Column,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum ``<name>_before`` and a group total ``<name>_total`` for each named value.

    Rows are grouped by ``by`` and sorted by ``bucket``, then ``order``; null keys form their own group. Each bucket is
    summed independently and offset by the totals of the preceding buckets, so groups may be arbitrarily skewed.
    ``df`` is read twice.
    """
    bucket_keys = ["__group", "__bucket"]
    bucketed = df.withColumns(
        {"__group": struct(*by) if by else lit(0), "__bucket": bucket}
    )
    bucket_sums = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )

    group_window = Window.partitionBy("__group")
    offsets = bucket_sums.select(
        *bucket_keys,
        *(
            (F.sum(name).over(group_window.orderBy("__bucket")) - col(name)).alias(
                f"{name}_before"
            )
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in values),
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before") + F.sum(v).over(running_window) - v
        for name, v in values.items()
    }
    return (
        bucketed.join(offsets, bucket_keys).withColumns(prefix_sums).drop(*bucket_keys)
    )


def fraction_to_bucket(spark: SparkSession, fraction: Column) -> Column:
    """Map a value uniformly distributed between 0 and 1 to a bucket for :func:`add_running_totals`."""
    return floor(fraction * bucket_count(spark))
