"""Test the in-memory replay against the row-by-row reference model on many small, dense timelines, without Spark."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from instep.changes import HISTORY_CHANGE_KINDS
from instep.operators.replay.task import STORED_STEP, replay
from tests.helpers import day
from tests.models import OPEN_END, Change, apply_history

TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "step": pa.int64(),
        "file": pa.int64(),
        "seq": pa.int64(),
        "start": TIMESTAMP_TYPE,
        "end": TIMESTAMP_TYPE,
    }
    | {
        "active": pa.bool_(),
        "cell": pa.int32(),
        "sets_end": pa.bool_(),
        "sets_cell": pa.bool_(),
    }
)

keys = st.sampled_from("aab")
times = st.integers(0, 9).map(day)
cells = {
    "cell": st.none() | st.integers(0, 99),
    "valid_to": st.none() | times,
    "is_active": st.sampled_from([True, True, False, None]),
}
versions = st.fixed_dictionaries({"valid_from": times} | cells)
updates = st.tuples(
    st.just("update"), st.fixed_dictionaries({"valid_from": times}, optional=cells)
)
other_changes = (
    st.tuples(st.just("replace"), versions)
    | st.tuples(st.just("earliest_start"), st.fixed_dictionaries({"valid_from": times}))
    | st.tuples(st.just("delete"), st.fixed_dictionaries({"valid_to": times}))
)
tables = st.lists(
    st.tuples(keys, versions),
    min_size=1,
    max_size=4,
    unique_by=lambda row: (row[0], row[1]["valid_from"]),
)


def backlogs(change_strategy, max_size):
    return st.lists(
        st.tuples(st.integers(-1, 2), keys, change_strategy), max_size=max_size
    )


def make_task_row(key, step, seq, values):
    fields = (
        values.get("valid_from"),
        values.get("valid_to", OPEN_END),
        values.get("is_active", True),
        values.get("cell"),
    )
    modified_flags = "valid_to" in values, "cell" in values
    return dict(
        zip(SCHEMA.names, [key, step, None, seq, *fields, *modified_flags], strict=True)
    )


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(tables, backlogs(updates, 12), backlogs(other_changes, 6), st.booleans())
def test_group_replay_matches_reference_model(
    stored, update_events, other_events, keep_rewound
):
    events = enumerate(update_events + other_events)
    changes = [
        Change(batch, seq, kind, key, values)
        for seq, (batch, key, (kind, values)) in events
    ]
    rows = [
        make_task_row(
            c.key, c.batch * 4 + HISTORY_CHANGE_KINDS.index(c.kind), c.seq, c.values
        )
        for c in changes + changes[::2]
    ]
    rows += [make_task_row(key, STORED_STEP, None, version) for key, version in stored]
    result = replay(
        pa.Table.from_pylist(rows[::-1], SCHEMA), ["key"], keep_rewound
    ).to_pylist()

    expected, skipped = apply_history(stored, changes, keep_rewound)
    actual = [
        (row["key"], row["start"], row["end"], row["active"], row["cell"])
        for row in result
        if not row["reason"]
    ]
    assert sorted(actual) == sorted(
        (k, v["valid_from"], v["valid_to"], v["is_active"], v["cell"])
        for k, v in expected
    )
    assert sorted(
        (row["seq"], row["reason"]) for row in result if row["reason"]
    ) == sorted(skipped.items())
