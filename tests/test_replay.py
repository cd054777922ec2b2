import random
from unittest import mock

import pytest

from instep import InvalidRequest
from instep.operators import history_updates, replay, skew
from instep.schema import HistoryColumns, TableSpec
from tests.helpers import (
    SAME,
    HISTORY_SPEC,
    assert_rows_equal,
    microsecond_before,
    day,
    feed_from_changes,
    flatten_keyed_rows,
    good,
    explain_plan,
    inject_failure,
    table,
)
from tests.models import OPEN_END, Change, apply_history

COMPOSITE_KEY_SPEC = TableSpec.of(
    {
        "id": "INT",
        "site.code": "STRING",
        "a": "INT",
        "b `c`": "STRING",
        "valid_from": "UTC_DATETIME",
        "valid_to": "UTC_DATETIME",
        "is_active": "BOOLEAN",
    },
    key=["id", "site.code", "valid_from"],
    history=HistoryColumns(),
)

SEED_ROWS = [
    (1, "d", day(23), microsecond_before(day(24)), False),
    (1, "a", day(24), OPEN_END, True),
    (2, "e", day(23), microsecond_before(day(24)), False),
    (2, "b", day(24), OPEN_END, True),
    (3, "c", day(24), OPEN_END, True),
]


def test_update_adds_versions_and_ignores_unknown_keys(spark):
    changes = [
        (1, "update", key, data, day(n), None, None)
        for key, data, n in [(1, "f", 25), (2, SAME, 26), (5, SAME, 26)]
    ]
    result = replay.update(
        table(spark, HISTORY_SPEC, SEED_ROWS), good(spark, HISTORY_SPEC, changes)
    )
    assert_rows_equal(
        result.table,
        [
            SEED_ROWS[0],
            (1, "a", day(24), microsecond_before(day(25)), False),
            (1, "f", day(25), OPEN_END, True),
            SEED_ROWS[2],
            (2, "b", day(24), microsecond_before(day(26)), False),
            (2, "b", day(26), OPEN_END, True),
            SEED_ROWS[4],
        ],
    )
    assert_rows_equal(
        result.skipped.select("seq", "key.id", "reason"), [(3, 5, "no_active")]
    )


def test_out_of_order_updates_are_applied_by_start_time(spark):
    changes = [
        (1, "update", 1, data, day(n), None, None)
        for data, n in [("f", 27), (SAME, 26), ("ff", 25)]
    ]
    result = replay.update(
        table(spark, HISTORY_SPEC, [SEED_ROWS[1]]), good(spark, HISTORY_SPEC, changes)
    )
    assert_rows_equal(
        result.table,
        [
            (1, "a", day(24), microsecond_before(day(25)), False),
            (1, "ff", day(25), microsecond_before(day(26)), False),
            (1, "ff", day(26), microsecond_before(day(27)), False),
            (1, "f", day(27), OPEN_END, True),
        ],
    )


def test_empty_changes_leave_table_unchanged(spark):
    result = replay.apply_batches(
        table(spark, HISTORY_SPEC, SEED_ROWS), good(spark, HISTORY_SPEC, [])
    )
    assert_rows_equal(result.table, SEED_ROWS)
    assert result.skipped.isEmpty()


@pytest.mark.parametrize("key", [[], ["id"], ["valid_from"]])
def test_primary_key_requires_business_key_and_start_time(spark, key):
    with pytest.raises(InvalidRequest, match="primary key"):
        replay.apply_batches(
            table(spark, HISTORY_SPEC.with_key(key), []), good(spark, HISTORY_SPEC, [])
        )


def random_history(seed, batches):
    """Generate skewed versions and changes: a few hot keys and many small keys with frequent start time collisions."""
    rng = random.Random(seed)

    def generate_version(start, active_probability):
        return {
            "a": rng.choice([None, 1, 2, 3]),
            "b `c`": rng.choice([None, "", "x", "y"]),
            "valid_from": day(start),
            "valid_to": rng.choice([None, OPEN_END, day(start + 1)]),
            "is_active": (
                True if rng.random() < active_probability else rng.choice([False, None])
            ),
        }

    stored, changes = [], []
    for i in range(600):
        key, is_hot = (i // 2, "ab"[i % 2]), i < 4
        slots_per_day = 64 if is_hot else 1
        starts = sorted(
            rng.sample(range(4 * slots_per_day), rng.randint(0, 3) * slots_per_day)
        )
        stored += [
            (
                key,
                generate_version(
                    start / slots_per_day,
                    0.9 if start == starts[-1] else 0.1 / slots_per_day,
                ),
            )
            for start in starts
        ]
        for batch_index, batch in enumerate(batches):
            kinds = rng.choices(
                ["earliest_start", "update", "replace", "delete"],
                [2, 12, 4, 1],
                k=rng.randint(0, 5),
            )
            for kind in kinds + ["update"] * 120 * is_hot:
                start = (
                    2 * batch_index
                    + rng.randint(-slots_per_day, 6 * slots_per_day) / slots_per_day
                )
                values = generate_version(start, 1 - 0.15 / slots_per_day**0.5)
                if kind == "update":
                    update_probability = 0.4 / slots_per_day**0.5
                    values = {
                        n: v
                        for n, v in values.items()
                        if n == "valid_from" or rng.random() < update_probability
                    }
                if kind == "delete":
                    values = {"valid_to": day(start)}
                changes.append((batch, kind, key, values))
    rng.shuffle(changes)
    changes = [
        Change(batch, seq - 500, kind, key, values)
        for seq, (batch, kind, key, values) in enumerate(changes)
    ]
    return stored, changes + rng.sample(changes, 200)


def assert_matches_model(spark, stored, changes, keep):
    versions, skipped = apply_history(stored, changes, keep)
    decoded = (
        feed_from_changes(spark, COMPOSITE_KEY_SPEC, changes)
        .decode(COMPOSITE_KEY_SPEC)
        .good
    )
    result = replay.apply_batches(
        table(
            spark, COMPOSITE_KEY_SPEC, flatten_keyed_rows(COMPOSITE_KEY_SPEC, stored)
        ),
        decoded,
        keep,
    )
    assert set(skipped.values()) == {"rewound", "no_active", "many_active", "not_later"}
    assert_rows_equal(result.table, flatten_keyed_rows(COMPOSITE_KEY_SPEC, versions))
    assert_rows_equal(result.skipped.select("seq", "reason"), skipped.items())


@pytest.mark.parametrize("keep", [False, True])
def test_apply_batches_matches_reference_model(spark, keep):
    assert_matches_model(
        spark, *random_history(1, [-3, 0, 1, 2, 7, 8, 2**31 - 1]), keep
    )


def test_long_backlog_matches_reference_model(spark):
    assert_matches_model(spark, *random_history(2, range(40)), keep=True)


@pytest.mark.parametrize("keep", [False, True])
def test_stepwise_replay_of_heavy_keys_matches_reference_model(spark, configure, keep):
    configure(replay.HEAVY_KEY_ROWS_SETTING, 6)
    assert_matches_model(spark, *random_history(1, [-3, 0, 2**31 - 1]), keep)


def test_heavy_keys_avoid_joins_and_windows_when_each_batch_fits_in_task(
    spark, configure
):
    configure(replay.HEAVY_KEY_ROWS_SETTING, 700)
    with inject_failure(history_updates, "update"):
        assert_matches_model(spark, *random_history(4, range(12)), keep=True)


def test_heavy_key_without_changes_is_preserved(spark, configure):
    configure(replay.HEAVY_KEY_ROWS_SETTING, 2)
    stored = [(0, "busy", day(n), None, True) for n in range(3)]
    changes = [(1, "replace", key, "new", day(0), None, None) for key in range(1, 5)]
    result = replay.apply_batches(
        table(spark, HISTORY_SPEC, stored), good(spark, HISTORY_SPEC, changes)
    )
    assert_rows_equal(result.table, stored + [change[2:] for change in changes])


def test_heavy_keys_with_many_deactivations_replay_across_tasks_without_broadcast(
    spark, configure
):
    configure(replay.HEAVY_KEY_ROWS_SETTING, 6)
    configure(skew.HOT_KEY_ROWS_SETTING, 2)
    configure(skew.BROADCAST_ROWS_SETTING, 0)
    configure("spark.sql.shuffle.partitions", 32)
    stored, changes = random_history(3, [1, 3])
    deactivations = [
        Change(
            3,
            10**6 + 20 * key_id + n,
            "update",
            (key_id, "a"),
            {"valid_from": day(n), "is_active": False},
        )
        for key_id in range(100)
        for n in range(0, 14, 2)
    ]
    assert_matches_model(spark, stored, changes + deactivations, keep=True)


def test_small_batch_does_not_shuffle_unaffected_keys(spark):
    stored = [(key, "old", day(0), OPEN_END, True) for key in range(50)]
    changes = good(spark, HISTORY_SPEC, [(1, "delete", 0, None, None, day(1), None)])
    result = replay.apply_batches(table(spark, HISTORY_SPEC, stored), changes)
    assert_rows_equal(result.table, [(0, "old", day(0), day(1), False), *stored[1:]])
    plan = explain_plan(result.table.rows)
    assert (
        "BroadcastHashJoin" in plan
        and "Exchange hash" not in plan
        and "Sort" not in plan
    )


def test_replays_only_potentially_affected_versions(spark, slicing):
    stored = [
        (key, "old", day(n), day(n + 1), n == 9)
        for key in range(1, 4)
        for n in range(10)
    ]
    changes = [
        (1, "delete", 1, None, None, day(10), None),
        (2, "earliest_start", 2, None, day(7), None, None),
    ]
    with mock.patch.object(
        replay.batches, "replay_in_groups", wraps=replay.batches.replay_in_groups
    ) as replay_spy:
        result = replay.apply_batches(
            table(spark, HISTORY_SPEC, stored), good(spark, HISTORY_SPEC, changes)
        )
    assert_rows_equal(replay_spy.call_args.args[0], stored[8:10] + stored[16:20])
    assert_rows_equal(
        result.table,
        [*stored[:9], (1, "old", day(9), day(10), False), *stored[10:17], *stored[20:]],
    )
