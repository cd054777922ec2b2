"""Row-by-row reference implementations of the CDC rules, used to verify the set-based operators."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import groupby

MICROSECOND = timedelta(microseconds=1)
OPEN_END = datetime.max


@dataclass(frozen=True)
class Change:
    """A valid change record. ``values`` holds only the columns that it sets."""

    batch: int
    seq: object
    kind: str
    key: tuple
    values: dict


def apply_live(existing_rows, changes):
    """Return a copy of ``existing_rows``, a mapping of primary key to non-key columns, with all changes applied."""
    table = {key: dict(row) for key, row in existing_rows.items()}
    for change in sorted(
        changes,
        key=lambda c: (c.batch, ["replace", "update", "delete"].index(c.kind), c.seq),
    ):
        if change.kind == "replace":
            table[change.key] = dict(change.values)
        elif change.kind == "delete":
            table.pop(change.key, None)
        elif change.key in table:
            table[change.key].update(change.values)
    return table


def apply_history(existing_versions, changes, keep_rewound_updates=False):
    """Apply changes to a list of (key, version) pairs. Return the resulting pairs and the skip reasons by seq."""
    table = defaultdict(dict)
    for key, version in existing_versions:
        table[key][version["valid_from"]] = dict(version)
    skip_reasons = {}
    deduplicated = {change.seq: change for change in changes}.values()
    for (_, key), group in groupby(
        sorted(deduplicated, key=lambda c: (c.batch, c.key, c.seq)),
        lambda c: (c.batch, c.key),
    ):
        changes_by_kind = defaultdict(list)
        for change in group:
            changes_by_kind[change.kind].append(change)
        _apply_batch_to_key(
            table[key], changes_by_kind, keep_rewound_updates, skip_reasons
        )
    return [
        (key, version)
        for key, versions in table.items()
        for version in versions.values()
    ], skip_reasons


def _apply_batch_to_key(versions, changes_by_kind, keep_rewound_updates, skip_reasons):
    def get_active_versions():
        return [version for version in versions.values() if version["is_active"]]

    def close_active_versions(valid_to):
        for version in get_active_versions():
            version.update(is_active=False, valid_to=valid_to)

    for change in changes_by_kind["earliest_start"]:
        for start in [
            start for start in versions if start >= change.values["valid_from"]
        ]:
            del versions[start]
        close_active_versions(change.values["valid_from"] - MICROSECOND)

    rewound = bool(changes_by_kind["earliest_start"])
    for change in sorted(
        changes_by_kind["update"], key=lambda c: (c.values["valid_from"], c.seq)
    ):
        start = change.values["valid_from"]
        if rewound and keep_rewound_updates and versions and start > max(versions):
            versions[start] = {
                **versions[max(versions)],
                "valid_to": OPEN_END,
                "is_active": True,
                **change.values,
            }
            rewound = False
        elif rewound:
            skip_reasons[change.seq] = "rewound"
        elif len(active_versions := get_active_versions()) != 1:
            skip_reasons[change.seq] = "many_active" if active_versions else "no_active"
        elif start <= max(versions):
            skip_reasons[change.seq] = "not_later"
        else:
            new_version = {**active_versions[0], **change.values}
            close_active_versions(start - MICROSECOND)
            versions[start] = new_version

    for change in changes_by_kind["replace"]:
        versions[change.values["valid_from"]] = dict(change.values)
    for change in changes_by_kind["delete"]:
        close_active_versions(change.values["valid_to"])
