"""Feed Arrow batches to task code in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_SIZE = 1 << 20


def iter_chunks(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Texts or lists in slices of about a million bytes or elements. A longer value is never cut."""
    for column in columns:
        measure = (
            pc.list_value_length
            if pa.types.is_nested(column.type)
            else pc.binary_length
        )
        ends = np.cumsum(measure(column).fill_null(0).to_numpy(), dtype=np.int64)
        firsts, sizes = find_runs(ends // _CHUNK_SIZE)
        yield from map(column.slice, firsts, sizes)


def concat_with_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of binary values, end to end, and the bounds between them."""
    values = texts.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum([0, *map(len, values)])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key``, so that no group is divided. Each has ``rows`` and a group at most."""
    held = None
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            more = batch.slice(first, rows)
            held = more if held is None else pa.concat_batches([held, more])
            keys = held[key].to_numpy()
            if complete := int(np.searchsorted(keys, keys[-1])):
                yield held.slice(0, complete)
                held = held.slice(complete)
    if held is not None:
        yield held


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and how long it is."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    firsts = np.flatnonzero(is_first)
    return firsts, np.diff(firsts, append=len(values))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]
