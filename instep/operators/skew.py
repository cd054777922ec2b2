"""Skew-resistant aggregations, joins and ordered windows by key.

A history table has one row per version, so a single hot key can be too large for one task. Adaptive query
execution cannot help here: it splits neither a window nor a join with an aggregate on one side. Every operation in
this module returns the same rows as its standard equivalent, and falls back to it when there are no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from instep.functions.columns import col, cols, struct_of
from instep.scratch import checkpoint, checkpoint_with_metrics
from instep.session import shuffle_partitions

# A key with up to this many rows is never split.
HOT_KEY_ROWS_SETTING = "spark.instep.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# A lookup is broadcast only if its measured row count and size are both within these limits.
BROADCAST_ROWS_SETTING = "spark.instep.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
BROADCAST_BYTES_SETTING = "spark.instep.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# A hot key holds more than 1/MAX_HOT_KEYS of all rows, which bounds the size of the broadcast hot key list.
MAX_HOT_KEYS = 4096

# A hot key's splits are hash partitioned, so the load is only balanced with several splits per partition.
# A salt bucket (part) in a join costs one extra row on the other side; a slice in a scan costs a task and a file.
_PARTS_PER_PARTITION = 64
_SLICES_PER_PARTITION = 4

_BYTES_PER_VALUE = 8


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Column,
    pick: Callable[[Column, Column], Column] = max_by,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` for each key, or the least if ``pick`` is ``min_by``.

    This uses an aggregate rather than a ranking window, so partial aggregation reduces a hot key to one row per task.
    """
    value_columns = [name for name in df.columns if name not in key]
    if not value_columns:
        return df.distinct()
    return (
        df.groupBy(*cols(key))
        .agg(pick(struct_of(value_columns), order_by).alias("__row"))
        .select(*cols(key), "__row.*")
    )


class WindowValue(NamedTuple):
    """A window expression that reads ``value`` from other rows with the same key.

    ``over`` evaluates it over an ordered window. When a key is split into slices, ``summary`` aggregates each
    slice, and ``combine`` merges a row's result within its slice with the result from the other slices' summaries.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


WindowValues = Mapping[str, WindowValue]


def last_before(value: Column) -> WindowValue:
    """Return the last non-null value in the preceding rows."""
    return WindowValue(
        value,
        over=lambda value, window: last(value, ignorenulls=True).over(
            preceding_rows(window)
        ),
        summary=lambda value, order_by: max_by(value, when(isnotnull(value), order_by)),
        combine=coalesce,
    )


def max_before(value: Column) -> WindowValue:
    """Return the maximum value in the preceding rows."""
    return WindowValue(
        value,
        over=lambda value, window: F.max(value).over(preceding_rows(window)),
        summary=lambda value, order_by: F.max(value),
        combine=greatest,
    )


def next_value(value: Column) -> WindowValue:
    """Return the value from the next row. ``value`` must never be null."""
    return WindowValue(
        value,
        over=lambda value, window: lead(value).over(window),
        summary=min_by,
        combine=coalesce,
    )


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Skewed keys, each with more rows than an average shuffle partition.

    ``hot`` lists each key with its number of salt buckets for joins (``__parts``). ``slices`` is the total number
    of range partitions that a scan uses for all hot keys.
    """

    key: list[str]
    hot: DataFrame | None = None
    slices: int = 1

    @classmethod
    def find(cls, df: DataFrame, key: list[str]) -> HotKeys:
        """Detect hot keys by counting rows per key. Only the key columns are read."""
        return cls.among(
            df.groupBy(*cols(key)).agg(count("*").alias("__rows")), key, col("__rows")
        )

    @classmethod
    def among(cls, counts_df: DataFrame, key: list[str], row_count: Column) -> HotKeys:
        """Detect hot keys from precomputed counts. ``counts_df`` must have one row per key."""
        spark = counts_df.sparkSession
        total_rows, max_key_rows = (
            counts_df.agg(F.sum(row_count), F.max(row_count)).fillna(0).first()
        )
        threshold = max(
            get_hot_key_threshold(spark),
            math.ceil(total_rows / min(MAX_HOT_KEYS, shuffle_partitions(spark))),
        )
        if max_key_rows <= threshold:
            return cls(key)
        num_salts = ceil(row_count * _PARTS_PER_PARTITION / threshold).alias("__parts")
        hot_keys_df = checkpoint(
            counts_df.where(row_count > threshold).select(*cols(key), num_salts)
        )
        return cls(
            key,
            broadcast(hot_keys_df),
            math.ceil(total_rows * _SLICES_PER_PARTITION / threshold),
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, salt: Column, how: str = "left"
    ) -> DataFrame:
        """Join ``df`` to a lookup with at most one row per key, salting hot keys by the hash of ``salt``."""
        if self.hot is None:
            return df.join(lookup_df, self.key, how)

        def add_salt(side_df: DataFrame, salt_bucket: Column) -> DataFrame:
            return (
                side_df.join(self.hot, self.key, "left")
                .withColumn("__part", salt_bucket)
                .drop("__parts")
            )

        num_salts = coalesce("__parts", lit(1))
        salted_df = add_salt(df, pmod(xxhash64(salt), num_salts) + 1)
        replicated_df = add_salt(lookup_df, explode(sequence(lit(1), num_salts)))
        return salted_df.join(replicated_df, [*self.key, "__part"], how).drop("__part")

    def scan(
        self, df: DataFrame, order_by: Sequence[Column], window_values: WindowValues
    ) -> DataFrame:
        """Add a column for each of ``window_values``, partitioning by key and ordering by ``order_by``."""
        key_window = Window.partitionBy(*cols(self.key)).orderBy(*order_by)
        window_columns = {
            name: w.over(w.value, key_window) for name, w in window_values.items()
        }
        if self.hot is None:
            return df.withColumns(window_columns)
        regular_df, hot_df = (
            df.join(self.hot, self.key, how) for how in ("left_anti", "left_semi")
        )
        return regular_df.withColumns(window_columns).unionByName(
            self._scan_in_slices(hot_df, order_by, window_values)
        )

    def _scan_in_slices(
        self, df: DataFrame, order_by: Sequence[Column], window_values: WindowValues
    ) -> DataFrame:
        """Range partition the rows, evaluate the window per slice, and merge in the other slices' summaries."""
        key = cols(self.key)
        slice_key = [*cols(self.key), "__slice"]
        partitioned_df = df.repartitionByRange(self.slices, *key, *order_by)
        # Spark recomputes the range boundaries for every job, so checkpoint to keep them stable.
        sliced_df = checkpoint(
            partitioned_df.withColumn("__slice", spark_partition_id())
        )

        summaries_df = sliced_df.groupBy(*slice_key).agg(
            *(
                w.summary(w.value, struct(*order_by)).alias(name)
                for name, w in window_values.items()
            )
        )
        key_window = Window.partitionBy(*key).orderBy("__slice")
        slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
        carry = struct(
            *(
                w.over(col(name), key_window).alias(name)
                for name, w in window_values.items()
            )
        )
        # Small enough to broadcast: one summary per slice, plus one for each hot key that starts mid-slice.
        joined_df = sliced_df.join(
            broadcast(summaries_df.select(*slice_key, carry.alias("__offer"))),
            [*self.key, "__slice"],
        )
        window_columns = {
            name: w.combine(w.over(w.value, slice_window), col("__offer", name))
            for name, w in window_values.items()
        }
        return joined_df.withColumns(window_columns).drop("__slice", "__offer")


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with at most one row per key, checkpointed and sized once for many-to-one joins."""

    key: list[str]
    rows: DataFrame
    is_small: bool
    measures: Sequence[Any]

    @classmethod
    def of(cls, lookup_df: DataFrame, key: list[str], *metrics: Column) -> Lookup:
        """Checkpoint and size the lookup, computing any additional ``metrics`` in the same pass."""
        conf = lookup_df.sparkSession.conf
        lengths = list(_value_lengths(lookup_df.schema))
        variable_lengths = (
            zeroifnull(length) for length in lengths if length is not None
        )
        row_bytes = sum(variable_lengths, lit(len(lengths) * _BYTES_PER_VALUE))
        df, (row_count, total_bytes, *metric_values) = checkpoint_with_metrics(
            lookup_df, count("*"), F.sum(row_bytes), *metrics
        )
        within_row_limit = row_count <= int(
            conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
        )
        within_byte_limit = (total_bytes or 0) <= int(
            conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        return cls(key, df, within_row_limit and within_byte_limit, metric_values)

    def join_to(self, df: DataFrame, salt: Column, how: str = "left") -> DataFrame:
        """Join the lookup to ``df``. Broadcast it if small to avoid a shuffle; otherwise use a salted join."""
        if self.is_small:
            return df.join(broadcast(self.rows), self.key, how)
        return HotKeys.find(df, self.key).join(df, self.rows, salt, how)


def _value_lengths(data_type: DataType, *path: str) -> Iterator[Column | None]:
    """Yield a byte length expression for each leaf field, or None if the field is fixed-width."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _value_lengths(field.dataType, *path, field.name)
    elif isinstance(data_type, StringType | BinaryType) or not isinstance(
        data_type, AtomicType
    ):
        yield octet_length(col(*path).cast("string"))
    else:
        yield None
