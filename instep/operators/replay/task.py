"""Replay batches inside a Spark task, on one group that contains all rows for its keys.

Each step of each batch is vectorized across all keys in the group. Steps only manipulate row indices; column
values are gathered once, at the end. This module is pickled by value and sent to the workers, so it must not
import the rest of the package.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A change's step is its batch number times four, plus its kind's ordinal. Stored versions precede every batch.
REWIND, UPDATE, REPLACE, DELETE = TURNS = range(4)
STORED_STEP = -(2**40) * len(TURNS) + REPLACE

FLAG_PREFIX = "sets_"

_SKIP_REASONS = pa.array([None, "rewound", "no_active", "many_active", "not_later"])
_APPLIED, _REWOUND, _NO_ACTIVE, _MANY_ACTIVE, _NOT_LATER = range(len(_SKIP_REASONS))

_NO_ROW = -1
_EARLIEST = np.iinfo(np.int64).min
_LATEST = np.iinfo(np.int64).max


def replay(rows: pa.Table, key: Sequence[str], keep_rewound_updates: bool) -> pa.Table:
    """Replay a group and return the resulting versions (null ``reason``) and skipped updates (non-null ``reason``).

    ``rows`` holds stored versions and changes: the ``key``, ``step``, ``file``, ``seq``, ``start``, ``end``,
    ``active`` and any value columns. Updates inherit the columns whose ``sets_<column>`` flag is false.
    """
    key_ids = _dense_rank(
        *(pc.rank(rows[name], tiebreaker="dense").to_numpy() for name in key)
    )
    apply_order = _get_apply_order(rows, key_ids)
    rows = rows.take(apply_order)
    timelines = _Timelines(rows, key_ids[apply_order], keep_rewound_updates)
    timelines.apply(np.arange(len(rows)))
    return _build_result(rows, timelines)


def _get_apply_order(rows: pa.Table, key: np.ndarray) -> np.ndarray:
    """Return the row indices in apply order, dropping duplicate changes."""
    step, file, seq = (_to_int64_array(rows[name]) for name in ("step", "file", "seq"))
    position = np.where(step == STORED_STEP, np.arange(len(rows)), seq)
    return np.unique(_dense_rank(step, key, file, position), return_index=True)[1]


class _Timelines:
    """A group's replay state, as arrays with one entry per row. Each step takes the row indices of its changes.

    Any stored row, replace or update can become a version; ``versions`` indexes those currently in the table. Rows
    with the same ``place`` have the same key and start. ``parent`` is the version that an applied update inherits from,
    and ``reopens`` is true if that parent was inactive. ``closed_by`` is the change that closed a version.
    """

    def __init__(
        self, rows: pa.Table, key: np.ndarray, keep_rewound_updates: bool
    ) -> None:
        row_count = len(rows)
        self.key = key
        self.keep_rewound_updates = keep_rewound_updates
        self.step = _to_int64_array(rows["step"])
        self.start = _to_int64_array(rows["start"])
        self.place = _dense_rank(self.key, self.start)
        self.active = rows["active"].fill_null(False).to_numpy().copy()
        self.versions = np.empty(0, np.int64)
        self.closed_by = np.full(row_count, _NO_ROW)
        self.parent = np.arange(row_count)
        self.reopens = np.zeros(row_count, bool)
        self.reason = np.full(row_count, _APPLIED)
        self.rewound_at = np.full(self.key.max() + 1, _EARLIEST)

    def apply(self, changes: np.ndarray) -> None:
        """Apply steps by recursive bisection, excluding settled versions to avoid quadratic time on a long backlog."""
        steps = self.step[changes]
        if steps[0] == steps[-1]:
            [self.rewind, self.update, self.replace, self.close_active][
                steps[0] % len(TURNS)
            ](changes)
            return
        settled = self._set_aside_settled(changes)
        for half in np.split(
            changes, [np.searchsorted(steps, max(steps[len(steps) // 2], steps[0] + 1))]
        ):
            self.apply(half)
        self.versions = np.append(self.versions, settled)

    def rewind(self, changes: np.ndarray) -> None:
        """Remove each key's versions from its earliest rewind time on, and close the remaining active ones."""
        self.versions = self.versions[self._start_before(changes)]
        self.close_active(changes)
        self.rewound_at[self.key[changes]] = self.step[changes]

    def replace(self, changes: np.ndarray) -> None:
        """Upsert versions, keeping the last change for each key and start time."""
        version_ids, last = np.unique(self.place[changes[::-1]], return_index=True)
        self.versions = np.append(
            self.versions[~np.isin(self.place[self.versions], version_ids)],
            changes[::-1][last],
        )

    def close_active(self, changes: np.ndarray) -> None:
        """Close each key's active versions using its first change."""
        first_change = self._per_key(np.minimum, changes, changes, _LATEST)[
            self.key[self.versions]
        ]
        should_close = self.active[self.versions] & (first_change != _LATEST)
        self._close(self.versions[should_close], first_change[should_close])

    def update(self, changes: np.ndarray) -> None:
        """Apply the first update per start time after each key's latest version, until one clears the active flag."""
        versions = self.versions
        step = self.step[changes[0]]
        key_ids = self.key[versions]
        is_active = self.active[versions]
        latest_start = self._per_key(
            np.maximum, versions, self.start[versions], _EARLIEST
        )
        active_count = self._per_key(np.add, versions[is_active], 1, 0)
        is_rewound = self.rewound_at == step - UPDATE + REWIND

        # An update chain needs a base to inherit from: the only active version, or the latest one after a rewind.
        is_resumed = (
            self.keep_rewound_updates
            & is_rewound[key_ids]
            & (self.start[versions] == latest_start[key_ids])
        )
        base_versions = versions[is_active & (active_count[key_ids] == 1) | is_resumed]
        base_by_key = self._per_key(np.maximum, base_versions, base_versions, _NO_ROW)

        changes = changes[np.argsort(self.place[changes], kind="stable")]
        key = self.key[changes]
        start = self.start[changes]
        follows_base = (base_by_key[key] != _NO_ROW) & (start > latest_start[key])
        is_candidate = follows_base & _is_run_start(self.place[changes])
        deactivations = changes[is_candidate & ~self.active[changes]]
        cutoff = self._per_key(
            np.minimum, deactivations, self.start[deactivations], _LATEST
        )[key]
        is_applied = is_candidate & (start <= cutoff)
        self.reason[changes] = np.select(
            [
                is_applied,
                start >= cutoff,
                follows_base,
                is_rewound[key],
                active_count[key] == 0,
                active_count[key] > 1,
            ],
            [_APPLIED, _NO_ACTIVE, _NOT_LATER, _REWOUND, _NO_ACTIVE, _MANY_ACTIVE],
            _NOT_LATER,
        )
        self._add_chains(changes[is_applied], base_by_key)

    def _add_chains(self, added: np.ndarray, base_by_key: np.ndarray) -> None:
        """Add versions, linking each to its predecessor and closing the predecessor if it is active."""
        parents = np.where(
            _is_run_start(self.key[added]),
            base_by_key[self.key[added]],
            np.roll(added, 1),
        )
        is_active = self.active[parents]
        self.versions, self.parent[added], self.reopens[added] = (
            np.append(self.versions, added),
            parents,
            ~is_active,
        )
        self._close(parents[is_active], added[is_active])

    def _set_aside_settled(self, changes: np.ndarray) -> np.ndarray:
        """Remove and return inactive versions that start before all rewinds and replaces, except each key's latest."""
        versions = self.versions
        is_rewrite = np.isin(self.step[changes] % len(TURNS), [REWIND, REPLACE])
        is_past = ~self.active[versions] & self._start_before(changes[is_rewrite])
        latest_start = self._per_key(
            np.maximum, versions[is_past], self.start[versions[is_past]], _EARLIEST
        )
        is_settled = is_past & (self.start[versions] < latest_start[self.key[versions]])
        self.versions = versions[~is_settled]
        return versions[is_settled]

    def _start_before(self, changes: np.ndarray) -> np.ndarray:
        """Return a mask of the versions that start before all changes to their key."""
        earliest_start = self._per_key(
            np.minimum, changes, self.start[changes], _LATEST
        )
        return self.start[self.versions] < earliest_start[self.key[self.versions]]

    def _close(self, versions: np.ndarray, changes: np.ndarray) -> None:
        self.active[versions], self.closed_by[versions] = False, changes

    def _per_key(
        self,
        reduction: np.ufunc,
        rows: np.ndarray,
        values: np.ndarray | int,
        initial: int,
    ) -> np.ndarray:
        reduced = np.full(len(self.rewound_at), initial)
        reduction.at(reduced, self.key[rows], values)
        return reduced


def _build_result(rows: pa.Table, keys: _Timelines) -> pa.Table:
    indices = np.sort(np.append(keys.versions, np.flatnonzero(keys.reason != _APPLIED)))
    columns = {}
    for name in rows.column_names:
        if FLAG_PREFIX + name in rows.column_names:
            is_set = rows[FLAG_PREFIX + name].to_numpy() | (
                keys.reopens if name == "end" else False
            )
            columns[name] = rows[name].take(
                _nearest_ancestors(keys.parent, is_set)[indices]
            )
        elif not name.startswith(FLAG_PREFIX):
            columns[name] = rows[name].take(indices)

    is_closed = keys.closed_by[indices] != _NO_ROW
    closing_indices = pa.array(keys.closed_by[indices], mask=~is_closed)
    columns["end"] = pc.if_else(
        is_closed, _get_end_times(rows).take(closing_indices), columns["end"]
    )
    columns["active"] = pc.if_else(is_closed, False, columns["active"])
    return pa.table(columns | {"reason": _SKIP_REASONS.take(keys.reason[indices])})


def _get_end_times(changes: pa.Table) -> pa.ChunkedArray:
    """Return the time at which each change closes versions: a delete's end, otherwise start minus one microsecond."""
    previous_end = pc.subtract(changes["start"], pa.scalar(1, pa.duration("us")))
    return pc.if_else(
        _to_int64_array(changes["step"]) % len(TURNS) == DELETE,
        changes["end"],
        previous_end,
    )


def _nearest_ancestors(parent: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Find each row's nearest ancestor (including itself) where ``mask`` is true, using pointer jumping."""
    ancestors = np.where(mask, np.arange(len(parent)), parent)
    while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
        ancestors = next_ancestors
    return ancestors


def _to_int64_array(values: pa.ChunkedArray) -> np.ndarray:
    return values.cast(pa.int64()).fill_null(0).to_numpy()


def _dense_rank(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based dense rank, ordered lexicographically by ``columns``."""
    order = np.lexsort(columns[::-1])
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.any(
        [np.diff(column[order]) != 0 for column in columns], axis=0
    ).cumsum()
    return ranks


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=_NO_ROW) != 0
