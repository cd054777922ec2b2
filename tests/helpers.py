"""Builders for small test tables and feeds, and order-insensitive row assertions."""

import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from unittest import mock

from instep.functions.columns import quote
from instep.routing import TableName
from instep.schema import HistoryColumns, Table, TableSpec
from instep.session import create_local_df
from instep.sources.feeds import Feed

NULL, SAME = "~null~", "~same~"

TABLE_NAME = TableName("db", "t")
PAIRS_SPEC = TableSpec.of({"id": "INT", "a": "INT", "b": "STRING"}, key=["id"])
HISTORY_SPEC = TableSpec.of(
    {
        "id": "INT",
        "data": "STRING",
        "valid_from": "UTC_DATETIME",
        "valid_to": "UTC_DATETIME",
        "is_active": "BOOLEAN",
    },
    key=["id", "valid_from"],
    history=HistoryColumns(),
)


class SimulatedCrash(BaseException):
    """Simulate a process crash, bypassing any cleanup in ``except Exception`` handlers."""


def inject_failure(target, method, error=SimulatedCrash):
    return mock.patch.object(target, method, side_effect=error)


def list_catalog_tables(warehouse):
    return sorted(
        row.tableName
        for row in warehouse.spark.sql(
            f"SHOW TABLES IN {warehouse.prefix}{TABLE_NAME.database}"
        ).collect()
    )


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def day(number):
    """Return the timestamp for a test day. Day 9 falls in the DST gap of the test session's time zone."""
    return datetime(2024, 3, 1, 2, 30) + timedelta(days=number)


def microsecond_before(timestamp):
    return timestamp - timedelta(microseconds=1)


def table(spark, spec, rows):
    return Table(create_local_df(spark, spec.ddl, rows), spec)


def feed_schema(spec):
    key = spec.business_key
    column_defs = (
        f"{quote(name)} {spec[name].type.spark if name in key else 'string'}"
        for name in spec.names
    )
    return "seq bigint, batch_no int, kind string, " + ", ".join(column_defs)


def feed(spark, spec, rows):
    """Build a feed from (batch, kind, cells...) rows in arrival order, converting non-key cells to strings."""
    key = spec.business_key
    sequenced_rows = [
        (
            seq,
            batch,
            kind,
            *(
                cell if cell is None or name in key else str(cell)
                for name, cell in zip(spec.names, cells)
            ),
        )
        for seq, (batch, kind, *cells) in enumerate(rows, start=1)
    ]
    return Feed(create_local_df(spark, feed_schema(spec), sequenced_rows))


def make_extract_feed(spark, spec, rows):
    return Feed.from_extract(
        feed(spark, spec, [(0, "", *row) for row in rows]).rows.drop("batch_no", "kind")
    )


def good(spark, spec, rows):
    return feed(spark, spec, rows).decode(spec).good


def feed_from_changes(spark, spec, changes):
    """Build a feed from reference model changes. The key columns must come first in ``spec``."""

    def encode_cell(change, name):
        if name not in change.values:
            return SAME
        return NULL if change.values[name] is None else str(change.values[name])

    rows = [
        (
            c.seq,
            c.batch,
            c.kind,
            *c.key,
            *(encode_cell(c, name) for name in spec.values),
        )
        for c in changes
    ]
    return Feed(create_local_df(spark, feed_schema(spec), rows))


def flatten_keyed_rows(spec, keyed_rows):
    """Flatten a reference model's (key, non-key values) pairs into row tuples."""
    return [(*key, *(row[name] for name in spec.values)) for key, row in keyed_rows]


def assert_rows_equal(actual, expected):
    df = actual.rows if isinstance(actual, Table) else actual
    actual_rows = Counter(map(tuple, df.collect()))
    expected_rows = Counter(map(tuple, expected))
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {str(sorted(extra, key=str)[:4])[:2000]}; "
        f"{len(missing)} missing rows, such as {str(sorted(missing, key=str)[:4])[:2000]}"
    )
