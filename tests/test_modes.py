from datetime import datetime, timezone

import pytest

from instep import HistoryColumns, InvalidRequest, TableSpec
from instep.functions.times import MIN_HISTORY_TIME, OPEN_END
from instep.operators import modes
from tests.helpers import HISTORY_SPEC, assert_rows_equal, day, table

LIVE_SPEC = TableSpec.of({"id": "INT"}, ["id"])
SOFT_DELETE_SPEC = TableSpec.of(
    {"id": "INT", "synced_at": "UTC_DATETIME", "gone": "BOOLEAN"},
    ["id"],
    deleted="gone",
)
HISTORY_ROWS = [
    (1, "old", day(0), day(1), False),
    (1, "new", day(1), OPEN_END, True),
    (2, "first", day(2), OPEN_END, True),
    (2, "second", day(3), OPEN_END, True),
    (2, None, day(4), day(5), None),
    (3, "deleted", day(5), day(6), False),
]


def test_converts_between_live_and_soft_delete(spark):
    soft_delete_table = modes.live_to_soft_delete(
        table(spark, LIVE_SPEC, [(1,)]), "gone"
    )
    assert soft_delete_table.spec.deleted == "gone"
    assert_rows_equal(soft_delete_table, [(1, False)])

    live_table = modes.soft_delete_to_live(
        table(
            spark,
            SOFT_DELETE_SPEC,
            [(1, None, False), (2, None, True), (3, None, None)],
        ),
        "gone",
    )
    assert live_table.spec.deleted is None
    assert_rows_equal(live_table, [(1, None), (3, None)])


def test_history_start_defaults_to_current_time(spark):
    called_at = datetime.now(timezone.utc).replace(tzinfo=None)
    versions = modes.live_to_history(
        table(spark, LIVE_SPEC, [(1,), (2,)]),
        history=HistoryColumns("_from", "_to", "_now"),
    )
    [(start, end, active)] = versions.rows.drop("id").distinct().collect()
    assert called_at <= start <= datetime.now(timezone.utc).replace(tzinfo=None)
    assert (end, active, versions.spec.key) == (OPEN_END, True, ["id", "_from"])


def test_soft_deleted_rows_close_at_min_time_and_count_toward_max_sync_time(spark):
    stored = table(
        spark,
        SOFT_DELETE_SPEC,
        [(1, day(0), False), (2, day(9), True), (3, None, None)],
    )
    assert_rows_equal(
        modes.soft_delete_to_history(stored, "gone"),
        [
            (1, day(0), day(9), OPEN_END, True),
            (2, day(9), MIN_HISTORY_TIME, MIN_HISTORY_TIME, False),
            (3, None, day(9), OPEN_END, True),
        ],
    )


def test_sync_time_is_required_only_when_active_rows_exist(spark):
    assert (
        modes.soft_delete_to_history(
            table(spark, SOFT_DELETE_SPEC, [(1, None, True)]), "gone"
        ).rows.count()
        == 1
    )
    with pytest.raises(InvalidRequest):
        modes.soft_delete_to_history(
            table(spark, SOFT_DELETE_SPEC, [(1, None, None)]), "gone"
        )


def test_converts_history_to_live_and_soft_delete(spark):
    stored = table(spark, HISTORY_SPEC, HISTORY_ROWS)
    assert modes.history_to_live(stored).spec == TableSpec.of(
        {"id": "INT", "data": "STRING"}, ["id"]
    )
    assert_rows_equal(modes.history_to_live(stored), [(1, "new"), (2, "second")])
    assert_rows_equal(
        modes.history_to_live(stored, keep_deleted_rows=True),
        [(1, "new"), (2, None), (3, "deleted")],
    )
    assert_rows_equal(
        modes.history_to_soft_delete(stored, "gone"),
        [(1, "new", False), (2, None, True), (3, "deleted", True)],
    )
    assert_rows_equal(
        modes.find_keys_with_multiple_active(stored).select(
            "key.id", "active_versions"
        ),
        [(2, 2)],
    )


def test_table_without_business_key_keeps_all_versions(spark):
    stored = table(spark, HISTORY_SPEC.with_key(["valid_from"]), HISTORY_ROWS)
    assert_rows_equal(
        modes.history_to_soft_delete(stored, "gone"),
        [(*row[:2], not row[4]) for row in HISTORY_ROWS],
    )
    assert_rows_equal(
        modes.history_to_live(stored, keep_deleted_rows=True),
        [row[:2] for row in HISTORY_ROWS],
    )
