import pytest

from instep import InvalidRequest
from instep.operators import dated_changes, history, live
from tests.helpers import (
    HISTORY_SPEC,
    assert_rows_equal,
    microsecond_before,
    day,
    good,
    table,
)
from tests.models import OPEN_END

SEED_ROWS = [
    (1, "d", day(23), microsecond_before(day(24)), False),
    (1, "a", day(24), OPEN_END, True),
    (2, "e", day(22), microsecond_before(day(23)), None),
    (2, "e", day(23), microsecond_before(day(24)), False),
    (2, "b", day(24), OPEN_END, True),
    (3, "c", day(24), OPEN_END, True),
]


def test_rewind_deletes_and_closes_versions_without_truncating_inactive_ones(
    spark, slicing
):
    start_days = [(1, 23.5), (2, 27), (2, 26), (5, 26)]
    changes = good(
        spark,
        HISTORY_SPEC,
        [(1, "earliest_start", key, None, day(n), None, None) for key, n in start_days],
    )
    assert_rows_equal(
        history.rewind(table(spark, HISTORY_SPEC, SEED_ROWS), changes),
        [
            SEED_ROWS[0],
            SEED_ROWS[2],
            SEED_ROWS[3],
            (2, "b", day(24), microsecond_before(day(27)), False),
            SEED_ROWS[5],
        ],
    )


def test_first_delete_closes_active_version_at_exact_timestamp(spark, slicing):
    end_days = [(1, 25), (2, 20), (2, 26), (5, 26)]
    changes = good(
        spark,
        HISTORY_SPEC,
        [(1, "delete", key, None, None, day(n), None) for key, n in end_days],
    )
    assert_rows_equal(
        history.delete(table(spark, HISTORY_SPEC, SEED_ROWS), changes),
        [
            SEED_ROWS[0],
            (1, "a", day(24), day(25), False),
            SEED_ROWS[2],
            SEED_ROWS[3],
            (2, "b", day(24), day(20), False),
            SEED_ROWS[5],
        ],
    )


def test_upsert_loads_versions_unchanged(spark):
    changes = [
        (1, "replace", 3, "x", day(24).isoformat() + ".000Z", None, None),
        (1, "replace", 1, "y", day(30), OPEN_END, 1),
    ]
    assert_rows_equal(
        live.upsert(
            table(spark, HISTORY_SPEC, SEED_ROWS), good(spark, HISTORY_SPEC, changes)
        ),
        [
            *SEED_ROWS[:5],
            (3, "x", day(24), None, None),
            (1, "y", day(30), OPEN_END, True),
        ],
    )


DATED_ROWS = [
    (1, "past", day(0), day(1), False),
    (2, "now", day(0), day(99), True),
    (3, "then", day(5), day(99), True),
    (4, "older", day(0), None, True),
    (4, None, day(1), day(98), True),
    (5, "open", day(0), day(99), True),
    (5, "shut", day(5), day(6), False),
    (6, "shut", day(5), day(6), None),
]


def test_add_column_creates_new_version_for_active_keys(spark):
    valid_to = microsecond_before(day(5))
    assert_rows_equal(
        dated_changes.add_column(
            table(spark, HISTORY_SPEC, DATED_ROWS), "n", "INT", "3", day(5)
        ),
        [
            (*DATED_ROWS[0], None),
            (2, "now", day(0), valid_to, False, None),
            (2, "now", day(5), day(99), True, 3),
            (*DATED_ROWS[2], 3),
            (4, "older", day(0), valid_to, False, None),
            (4, None, day(1), valid_to, False, None),
            (4, None, day(5), day(98), True, 3),
            (5, "open", day(0), valid_to, False, None),
            (*DATED_ROWS[6], 3),
            (*DATED_ROWS[7], None),
        ],
    )


def test_drop_column_preserves_historical_values(spark):
    valid_to = microsecond_before(day(5))
    assert_rows_equal(
        dated_changes.drop_column(
            table(spark, HISTORY_SPEC, DATED_ROWS), "data", day(5)
        ),
        [
            DATED_ROWS[0],
            (2, "now", day(0), valid_to, False),
            (2, None, day(5), day(99), True),
            (3, None, day(5), day(99), True),
            (4, "older", day(0), valid_to, False),
            DATED_ROWS[4],
            (4, None, day(5), None, True),
            (5, "open", day(0), valid_to, False),
            (5, None, day(5), day(6), False),
            DATED_ROWS[7],
        ],
    )


def test_schema_change_before_latest_version_start_is_rejected(spark):
    with pytest.raises(InvalidRequest, match="start later"):
        dated_changes.add_column(
            table(spark, HISTORY_SPEC, DATED_ROWS),
            "n",
            "INT",
            "3",
            microsecond_before(day(5)),
        )
    with pytest.raises(InvalidRequest, match="start later"):
        dated_changes.drop_column(
            table(spark, HISTORY_SPEC, DATED_ROWS), "data", microsecond_before(day(5))
        )


def test_schema_changes_on_empty_table(spark):
    altered_table = dated_changes.add_column(
        table(spark, HISTORY_SPEC, []), "n", "INT", "3", day(0)
    )
    assert altered_table.spec.names == [*HISTORY_SPEC.names, "n"]
    assert_rows_equal(dated_changes.drop_column(altered_table, "n", day(0)), [])
