import json
from dataclasses import replace

import pytest

from instep import Feed, InvalidRequest, TableSpec
from instep.changes import format_unmodified_columns
from instep.session import create_local_df
from tests.helpers import (
    NULL,
    PAIRS_SPEC,
    SAME,
    HISTORY_SPEC,
    assert_rows_equal,
    day,
    feed,
    good,
)


def test_decode_distinguishes_set_null_and_unmodified_cells(spark):
    changes = [
        (1, "update", 1, SAME, NULL),
        (1, "update", 2, None, ""),
        (1, "replace", 3, None, SAME),
        (1, "replace", 4, 5, f" {NULL}"),
        (1, "delete", 5, "junk", "junk"),
    ]
    assert_rows_equal(
        good(spark, PAIRS_SPEC, changes).select(
            "id", "a", "b", format_unmodified_columns(PAIRS_SPEC)
        ),
        [
            (1, None, None, "a"),
            (2, None, "", "a"),
            (3, None, SAME, ""),
            (4, 5, f" {NULL}", ""),
            (5, None, None, ""),
        ],
    )


def test_invalid_rows_are_rejected_once_with_cause_and_raw_values(spark):
    invalid_feed = feed(
        spark,
        PAIRS_SPEC,
        [
            (1, "Replace", None, "x", "b"),
            (2, "replace", None, SAME, "b"),
            (3, "delete", None, "x", ""),
        ],
    )
    changes = replace(
        invalid_feed, rows=invalid_feed.rows.union(invalid_feed.rows)
    ).decode(PAIRS_SPEC)
    assert changes.good.isEmpty()
    assert_rows_equal(
        changes.rejected.select("batch_no", "cause", "bad_columns"),
        [
            (1, "unknown_kind", "kind"),
            (2, "invalid_cell", "id,a"),
            (3, "incomplete", "id"),
        ],
    )
    assert json.loads(changes.rejected.where("batch_no = 2").first().cells) == {
        "a": SAME,
        "b": "b",
    }


def test_history_changes_require_validity_bound_and_ignore_unused_columns(spark):
    changes = feed(
        spark,
        HISTORY_SPEC,
        [
            (1, "earliest_start", 1, "x", day(1), "junk", "junk"),
            (1, "delete", 1, "x", "junk", day(2), "junk"),
            (1, "earliest_start", 1, "x", NULL, day(2), True),
            (1, "update", 1, "x", SAME, day(2), True),
            (1, "delete", 1, "x", day(1), None, True),
        ],
    ).decode(HISTORY_SPEC)
    assert_rows_equal(
        changes.good.select(*HISTORY_SPEC.values),
        [(None, day(1), None, None), (None, None, day(2), None)],
    )
    assert_rows_equal(
        changes.rejected.select("seq", "bad_columns"),
        [(3, "valid_from"), (4, "valid_from"), (5, "valid_to")],
    )


@pytest.mark.parametrize(
    ("kind", "needed", "spare"),
    [
        ("earliest_start", "valid_from", "valid_to"),
        ("update", "valid_from", "valid_to"),
        ("delete", "valid_to", "valid_from"),
    ],
)
def test_decode_raises_on_missing_required_column(spark, kind, needed, spare):
    df = feed(spark, HISTORY_SPEC, [(1, kind, 1, "x", day(1), day(2), True)]).rows
    assert Feed(df.drop(spare)).decode(HISTORY_SPEC).good.count() == 1
    with pytest.raises(InvalidRequest, match=needed):
        Feed(df.drop(needed)).decode(HISTORY_SPEC)


def test_default_applies_only_when_replace_omits_column(spark):
    spec = TableSpec.of({"id": "INT", "n": "INT"}, ["id"], defaults={"n": "7"})
    changes = [
        (1, "replace", 1, None),
        (1, "replace", 2, NULL),
        (1, "replace", 3, 3),
        (1, "update", 4, None),
    ]
    assert_rows_equal(
        good(spark, spec, changes).select("id", "n"),
        [(1, 7), (2, None), (3, 3), (4, None)],
    )


def test_markers_and_metadata_column_names_are_configurable(spark):
    spec = TableSpec.of({"seq": "STRING", "kind": "STRING", "desc": "INT"}, ["seq"])
    df = create_local_df(
        spark,
        "n int, lot int, op string, seq string, kind string, desc string",
        [(1, 1, "update", "nil", "nil", "0")],
    )
    source = Feed(
        df,
        null_marker="nil",
        same_marker="0",
        seq_column="n",
        batch_column="lot",
        kind_column="op",
    )
    assert_rows_equal(
        source.decode(spec).good.select("seq", "kind", format_unmodified_columns(spec)),
        [("nil", None, "desc")],
    )
