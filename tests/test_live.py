import random
from collections import Counter
from datetime import datetime

import pytest

from instep import InvalidRequest, TableSpec
from instep.functions.times import from_epoch
from instep.operators import audits, live, skew
from tests.helpers import (
    NULL,
    PAIRS_SPEC,
    SAME,
    assert_rows_equal,
    feed_from_changes,
    flatten_keyed_rows,
    good,
    explain_plan,
    table,
)
from tests.models import Change, apply_live

ROWS = [(1, 2, "3"), (4, 5, "6"), (7, 8, "9"), (10, 11, "12")]
SPECIAL_NAMES_SPEC = TableSpec.of(
    {"id": "INT", "site.code": "STRING", "a b": "INT", "`select`": "STRING"},
    ["id", "site.code"],
)


@pytest.fixture(params=["unmeasured", "broadcast", "too large to broadcast"])
def any_size(request, configure):
    """Run a test with each size-dependent strategy for merging changes into a table."""
    if request.param != "unmeasured":
        configure(live.TINY_TABLE_SETTING, 0)
    if request.param == "too large to broadcast":
        configure(skew.BROADCAST_ROWS_SETTING, 0)


@pytest.mark.parametrize(
    "operator",
    [live.apply_batches, live.partial_update, live.upsert, live.delete_by_key],
)
def test_batch_is_broadcast_only_within_byte_limit(spark, configure, operator):
    configure(live.TINY_TABLE_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    changes = good(
        spark,
        PAIRS_SPEC,
        [(1, kind, 4, 0, "x") for kind in ("replace", "update", "delete")],
    )
    plan = explain_plan(operator(table(spark, PAIRS_SPEC, ROWS), changes).rows)
    assert (
        "BroadcastHashJoin" in plan
        and "Exchange hash" not in plan
        and "Sort" not in plan
    )
    configure(skew.BROADCAST_BYTES_SETTING, 7)
    assert "Broadcast" not in explain_plan(
        operator(table(spark, PAIRS_SPEC, ROWS), changes).rows
    )


def test_partial_update_sets_only_modified_columns(spark, any_size):
    changes = [
        (4, SAME, 1),
        (7, 10, SAME),
        (10, SAME, SAME),
        (1, NULL, ""),
        (1, SAME, None),
        (100, 1, 1),
        (None, 1, 1),
    ]
    updated = live.partial_update(
        table(spark, PAIRS_SPEC, ROWS),
        good(spark, PAIRS_SPEC, [(1, "update", *c) for c in changes]),
    )
    assert_rows_equal(
        updated, [(1, None, ""), (4, 5, "1"), (7, 10, "9"), (10, 11, "12")]
    )


def test_upsert_keeps_latest_full_row(spark, any_size):
    changes = [
        (2, "replace", 4, 0, "early"),
        (1, "replace", 4, None, SAME),
        (1, "replace", 5, 5, "new"),
    ]
    assert_rows_equal(
        live.upsert(
            table(spark, PAIRS_SPEC, ROWS[:2]), good(spark, PAIRS_SPEC, changes)
        ),
        [ROWS[0], (4, None, SAME), (5, 5, "new")],
    )


def test_delete_ignores_unknown_keys_and_non_key_columns(spark, any_size):
    changes = [(1, "delete", key, SAME, SAME) for key in (4, 7, 7, 100)]
    assert_rows_equal(
        live.delete_by_key(
            table(spark, PAIRS_SPEC, ROWS), good(spark, PAIRS_SPEC, changes)
        ),
        [ROWS[0], ROWS[3]],
    )


def test_batch_applies_replaces_then_updates_then_deletes(spark):
    changes = [
        (1, "delete", 1, None, None),
        (1, "update", 2, 9, SAME),
        (1, "replace", 1, 0, "x"),
        (1, "replace", 2, 0, "x"),
    ]
    assert_rows_equal(
        live.apply_batch(
            table(spark, PAIRS_SPEC, []), good(spark, PAIRS_SPEC, changes)
        ),
        [(2, 9, "x")],
    )


def test_keys_compare_bytewise_in_key_only_table(spark, any_size):
    spec = TableSpec.of({"raw": "BINARY", "name": "STRING"}, ["raw", "name"])
    all_bytes = bytes(range(256))
    rows = [(all_bytes, name) for name in ["é", "é", "É", "é "]]
    changes = [
        (1, "delete", *rows[0]),
        (1, "update", *rows[1]),
        (1, "replace", b"", ""),
    ]
    assert_rows_equal(
        live.apply_batches(table(spark, spec, rows), good(spark, spec, changes)),
        [*rows[1:], (b"", "")],
    )


def test_rejects_table_without_primary_key(spark):
    with pytest.raises(InvalidRequest, match="primary key"):
        live.apply_batch(
            table(spark, PAIRS_SPEC.with_key([]), ROWS), good(spark, PAIRS_SPEC, [])
        )


def test_truncation_cutoff_is_exclusive_with_microsecond_precision(spark):
    spec = TableSpec.of({"a": "INT", "synced": "UTC_DATETIME", "gone": "BOOLEAN"})
    timestamps = [
        datetime(2038, 1, 19, 3, 14, 7, micros)
        for micros in (123455, 123457, 123458, 123460)
    ]
    stored = table(
        spark,
        spec,
        list(zip(range(5), [*timestamps, None], [False, None, None, True, False])),
    )
    cutoff = from_epoch(2147483647, 123458000)
    assert_rows_equal(
        live.truncate_before(stored, "synced", cutoff).rows.select("a"),
        [(2,), (3,), (4,)],
    )
    assert_rows_equal(
        live.soft_truncate_before(stored, "synced", cutoff, "gone").rows.drop("synced"),
        enumerate([True, True, None, True, False]),
    )


@pytest.fixture(scope="module")
def backlog():
    """Return stored rows and out-of-order changes with duplicates. About a third of the changes target one key."""
    rng = random.Random(5)
    keys = [(i // 2, "aA"[i % 2]) for i in range(800)]

    def generate_values():
        return {
            "a b": rng.choice([None, 1, 2, 3]),
            "`select`": rng.choice([None, "", "x", "y"]),
        }

    changes = []
    for seq in rng.sample(range(-9999, 9999), 5000):
        kind = rng.choices(["replace", "update", "delete"], [2, 7, 1])[0]
        values = {
            name: value
            for name, value in generate_values().items()
            if kind == "replace" or rng.random() < 0.4
        }
        changes.append(
            Change(
                rng.choice([-1, 0, 4, 9]),
                seq,
                kind,
                keys[0] if seq % 3 == 0 else rng.choice(keys),
                values,
            )
        )
    return {key: generate_values() for key in keys[::3]}, changes + changes[::9]


def test_apply_batches_matches_reference_model(spark, any_size, backlog):
    stored, changes = backlog
    decoded = (
        feed_from_changes(spark, SPECIAL_NAMES_SPEC, changes)
        .decode(SPECIAL_NAMES_SPEC)
        .good
    )
    result = live.apply_batches(
        table(
            spark,
            SPECIAL_NAMES_SPEC,
            flatten_keyed_rows(SPECIAL_NAMES_SPEC, stored.items()),
        ),
        decoded,
    )
    assert_rows_equal(
        result,
        flatten_keyed_rows(SPECIAL_NAMES_SPEC, apply_live(stored, changes).items()),
    )


def test_totals_match_full_recompute_after_each_batch(spark, backlog):
    (stored, changes), batches, expected = backlog, [-1, 0, 2, 4, 9], []
    for batch in batches:
        rows = apply_live(
            stored, [change for change in changes if change.batch <= batch]
        ).values()
        for label, count in Counter(row["`select`"] for row in rows).items():
            expected.append(
                (
                    batch,
                    label,
                    count,
                    sum(row["a b"] or 0 for row in rows if row["`select`"] == label),
                )
            )
    initial_table = table(
        spark,
        SPECIAL_NAMES_SPEC,
        flatten_keyed_rows(SPECIAL_NAMES_SPEC, stored.items()),
    )
    decoded = (
        feed_from_changes(spark, SPECIAL_NAMES_SPEC, changes)
        .decode(SPECIAL_NAMES_SPEC)
        .good
    )
    assert_rows_equal(
        audits.totals_by_batch(initial_table, decoded, batches, "`select`", "a b"),
        expected,
    )


def test_wide_table_with_large_composite_key(spark):
    spec = TableSpec.of(
        {f"c{n}": "LONG" if n % 2 else "DECIMAL(9,0)" for n in range(150)},
        [f"c{n}" for n in range(30)],
    )
    changes = [
        (1, "replace", *range(150)),
        (2, "update", *range(30), *[SAME] * 119, -1),
    ]
    assert_rows_equal(
        live.apply_batches(table(spark, spec, []), good(spark, spec, changes)),
        [(*range(149), -1)],
    )
