"""Point-in-time queries on history tables.

A version is valid from its start to its end, both inclusive. A null end is open-ended, and the active
flag is ignored. When versions overlap, the valid version with the latest start takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from instep.functions.columns import any_null, col, cols, is_true, struct_of
from instep.functions.times import (
    EPOCH,
    OPEN_END,
    minus_one_microsecond,
    micros_between,
    time_literal,
)
from instep.operators.skew import (
    HotKeys,
    preceding_rows,
    max_before,
    last_before,
    deduplicate_by_key,
)
from instep.schema import Table
from instep.scratch import checkpoint

# Time is binned into aligned blocks of 2^0 to 2^57 microseconds. Two of the largest span 1970 to the year 9999.
_MAX_BLOCK_BITS = 57

_DAYS_PER_MASK = 62


def as_of(table: Table, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the table at ``timestamp``, with one row for each key that had a valid version."""
    start, end, _ = cols(table.spec.require_history().names)
    time = time_literal(timestamp)
    valid_df = table.rows.where((start <= time) & (end.isNull() | (end >= time)))
    return deduplicate_by_key(valid_df, table.spec.require_key(), start).select(
        *cols(table.spec.names)
    )


def join_as_of(
    facts_df: DataFrame, time_column: str, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Left join each fact to the ``columns`` of the version valid for its key at the fact's timestamp.

    A range join would pair every fact of a hot key with all of its versions. Instead, facts and versions are sorted
    into one timeline and each fact is matched to the latest preceding version. A second lookup is needed only when
    that version has expired while an older one is still valid.
    """
    key = table.spec.require_key()
    time, fact, version, latest = cols(["__time", "__fact", "__version", "__latest"])
    probe_df = facts_df.select(
        *cols(key), col(time_column).alias("__time"), struct("*").alias("__fact")
    )
    is_unmatchable = any_null([*key, "__time"])
    timeline_df = _get_validity_intervals(table, columns).unionByName(
        probe_df.where(~is_unmatchable), allowMissingColumns=True
    )

    # Versions sort before facts with the same timestamp. The hash lets facts sharing a timestamp span partitions.
    order_by = [time, when(fact.isNotNull(), xxhash64(fact))]
    window_values = {
        "__latest": last_before(version),
        "__reach": max_before(version["ends"]),
    }
    ends_before_previous = latest["ends"] > version["ends"]
    needs_older_version = fact.isNotNull() & is_true(
        (latest["ends"] < time) & (col("__reach") >= time)
    )
    hot_keys = HotKeys.find(timeline_df, key)
    windowed_df = checkpoint(
        hot_keys.scan(timeline_df, order_by, window_values).where(
            fact.isNotNull() | ends_before_previous
        )
    )

    resolved_df = windowed_df.where(fact.isNotNull() & ~needs_older_version)
    result_df = resolved_df.select(
        fact, when(latest["ends"] >= time, latest["cells"]).alias("__cells")
    )
    if not (unresolved_df := windowed_df.where(needs_older_version)).isEmpty():
        result_df = result_df.union(
            _match_overlapping_versions(
                unresolved_df, windowed_df.where(ends_before_previous), hot_keys
            )
        )
    unmatchable_df = probe_df.where(is_unmatchable).select(fact)
    return result_df.unionByName(unmatchable_df, allowMissingColumns=True).select(
        "__fact.*", "__cells.*"
    )


def _get_validity_intervals(table: Table, columns: Sequence[str]) -> DataFrame:
    """Return the versions with a non-empty validity interval, using each start as ``__time``."""
    start, end, _ = cols(table.spec.require_history().names)
    effective_end = coalesce(end, time_literal(OPEN_END))
    version = struct(
        start.alias("starts"),
        effective_end.alias("ends"),
        struct_of(columns).alias("cells"),
    )
    key = cols(table.spec.business_key)
    return table.rows.where(effective_end >= start).select(
        *key, start.alias("__time"), version.alias("__version")
    )


def _match_overlapping_versions(
    facts_df: DataFrame, overlaps_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Match facts to versions (``__latest``) that end after their successor (``__version``).

    The interval between the two ends is covered by aligned blocks, at most two of each size. A fact falls in
    one block of each size, so an equi-join on blocks finds its version with a fixed number of rows per fact.
    """
    epoch = time_literal(EPOCH)
    time_key = [*hot_keys.key, "__time"]
    block_key = [*hot_keys.key, "__bits", "__block"]

    def explode_block_sizes(df: DataFrame, **time_columns: str) -> DataFrame:
        micros_df = df.withColumns(
            {
                name: micros_between(epoch, F.col(source))
                for name, source in time_columns.items()
            }
        )
        return micros_df.withColumn(
            "__bits", explode(sequence(lit(0), lit(_MAX_BLOCK_BITS)))
        )

    first_block = expr("shiftright(__after, __bits) + 1")
    last_block = expr("shiftright(__through + 1, __bits) - 1")
    version_blocks_df = (
        explode_block_sizes(
            overlaps_df, __after="__version.ends", __through="__latest.ends"
        )
        .where(first_block <= last_block)
        .withColumn("__block", explode(array(first_block, last_block)))
        .groupBy(*cols(block_key))
        .agg(F.max("__latest").alias("__owner"))
    )
    fact_times_df = facts_df.select(*cols(time_key)).distinct()
    fact_blocks_df = explode_block_sizes(fact_times_df, __at="__time").withColumn(
        "__block", expr("shiftright(__at, __bits)")
    )

    def find_hot_keys(df: DataFrame, join_key: list[str]) -> HotKeys:
        return HotKeys(join_key) if hot_keys.hot is None else HotKeys.find(df, join_key)

    matches_df = find_hot_keys(fact_blocks_df, block_key).join(
        fact_blocks_df, version_blocks_df, salt=col("__time"), how="inner"
    )
    latest_df = matches_df.groupBy(*cols(time_key)).agg(
        F.max("__owner")["cells"].alias("__cells")
    )
    return (
        find_hot_keys(facts_df, time_key)
        .join(facts_df, latest_df, salt=col("__fact"))
        .select("__fact", "__cells")
    )


def daily_totals(
    table: Table, first_day: date, last_day: date, group_column: str, amount_column: str
) -> DataFrame:
    """Per ``day`` and ``group_column``, count the ``keys`` valid at midnight and sum ``amount_column`` as ``total``.

    Versions are never exploded into days. Each becomes a bitmask of the midnights at which it is valid, excluding
    those covered by later versions, and masks are exploded only after aggregation. However many versions a key has,
    its number of distinct masks is bounded by the number of possible day ranges in one mask.
    """
    key = cols(table.spec.require_key())
    start = col(table.spec.require_history().start)
    version = struct(
        start.alias("starts"),
        col(group_column).alias("label"),
        col(amount_column).alias("amount"),
    )
    period_key = [*key, "__offset"]
    masks_df = (
        _day_masks(table, first_day, last_day)
        .groupBy(*period_key, "__days")
        .agg(F.max(version).alias("__version"))
    )

    later_versions = preceding_rows(
        Window.partitionBy(*period_key).orderBy(desc("__version.starts"))
    )
    uncovered_mask = bitwise_not(zeroifnull(bit_or("__days").over(later_versions)))
    day = date_add(lit(first_day), col("__offset") + col("bit"))
    return (
        masks_df.select(
            "__offset",
            col("__days").bitwiseAND(uncovered_mask).alias("__days"),
            "__version.*",
        )
        .groupBy("__offset", "__days", "label")
        .agg(count("*").alias("keys"), F.sum("amount").alias("total"))
        .withColumn("bit", explode(sequence(lit(0), lit(_DAYS_PER_MASK - 1))))
        .where(getbit("__days", "bit") == 1)
        .groupBy(day.alias("day"), col("label").alias(group_column))
        .agg(F.sum("keys").alias("keys"), zeroifnull(F.sum("total")).alias("total"))
    )


def _day_masks(table: Table, first_day: date, last_day: date) -> DataFrame:
    """Return one row per version and ``_DAYS_PER_MASK``-day period in which it is valid at any midnight.

    The period starts ``__offset`` days after ``first_day``, and bit n of ``__days`` represents its n-th day.
    """
    start, end, _ = cols(table.spec.history.names)
    origin = lit(first_day)
    width = lit(_DAYS_PER_MASK)
    offset = col("__offset")
    ranges_df = table.rows.withColumns(
        {
            "__first": greatest(
                datediff(minus_one_microsecond(start).cast("date"), origin) + 1, lit(0)
            ),
            "__last": least(
                datediff(end.cast("date"), origin), lit((last_day - first_day).days)
            ),
        }
    )
    first, last = col("__first"), col("__last")
    offsets = sequence(first - first % width, last, width)
    day_mask = _bit_mask(least(last - offset + 1, width)) - _bit_mask(
        greatest(first - offset, lit(0))
    )
    return (
        ranges_df.where(first <= last)
        .withColumn("__offset", explode(offsets))
        .withColumn("__days", day_mask)
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)
