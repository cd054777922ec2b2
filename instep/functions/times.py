"""Helpers for UTC timestamps stored as ``timestamp_ntz``. All are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hour, lit, make_dt_interval, overlay

from instep.functions.columns import col

# Sentinels: OPEN_END ends a current version; MIN_HISTORY_TIME is both bounds of a row deleted before history began.
OPEN_END = datetime(9999, 12, 31, 23, 59, 59, 999999)
MIN_HISTORY_TIME = datetime(1000, 1, 1)

EPOCH = datetime(1970, 1, 1)


def from_epoch(seconds: int, nanos: int = 0) -> datetime:
    """Build a cutoff from epoch seconds and nanoseconds, rounding up to microseconds to keep ``<`` exact."""
    return EPOCH + timedelta(seconds=seconds, microseconds=-(-nanos // 1000))


def time_literal(moment: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC, whereas ``lit`` would use the system time zone."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def minus_one_microsecond(timestamp: Column) -> Column:
    """Return the inclusive end of a version whose successor starts at ``timestamp``."""
    return timestamp - expr("INTERVAL 1 MICROSECOND")


def micros_between(start: Column, end: Column) -> Column:
    seconds = (end - start).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate to the hour. ``date_trunc`` would shift timestamps in a DST gap of the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``. ``date_format`` would shift values in the session zone's DST gaps."""
    return overlay(lit("0000-00-00 00:00:00.000000"), timestamp.cast("string"), 1)


def format_timestamp_columns(df: DataFrame, *names: str) -> DataFrame:
    """Format the named columns as strings, for consumers such as pandas that cannot represent years 1000 and 9999."""
    return df.withColumns(
        {name: format_timestamp(col(name)) for name in names if name in df.columns}
    )
