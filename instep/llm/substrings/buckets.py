"""Find duplicate windows among bucketed segments, within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from instep.llm.batches import concat_with_offsets, expand_counts, find_runs
from instep.llm.rows import IDENTITY_SCHEMA
from instep.llm.substrings.suffix_sort import SuffixSorter

RESULT_SCHEMA = f"{IDENTITY_SCHEMA}, start int, end int, lead int, bytes binary"


def sort_buckets(
    segments: pa.RecordBatch, length: int, next_bin_width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans of complete buckets (with null ``bytes``) and the segments for the next level.

    A bucket split from an oversized one (``is_part``) cannot detect duplicates in the other parts. It forwards one
    copy of each distinct window, in segments whose anchor offsets (``lead``) fall in one bin of ``next_bin_width``.
    """
    data, bounds = concat_with_offsets(segments["bytes"])
    starts, sizes = bounds[:-1], np.diff(bounds)
    bucket = expand_counts(find_runs(segments["bucket"].to_numpy())[1])[0]
    max_size = int(sizes.max())
    sorter = SuffixSorter(data, max_size)

    # Deduplicate whole segments first, so that a passage with many copies enters the main sort only once.
    canonical = sorter.first_equal(bucket * (max_size + 1) + sizes, starts, sizes)
    is_repeated = _has_duplicate(canonical)
    is_canonical = canonical == np.arange(len(canonical))
    is_part = segments["is_part"].to_numpy(zero_copy_only=False)
    has_other_segments = np.bincount(bucket, is_canonical)[bucket] > 1

    # Equal windows have the same anchor offset (lead).
    segment, offset = expand_counts(
        np.where(is_canonical & (has_other_segments | is_part), sizes - length + 1, 0)
    )
    lead = segments["lead"].to_numpy()[segment] - offset
    matches = sorter.first_equal(
        bucket[segment] * length + lead,
        starts[segment] + offset,
        np.full(len(lead), length),
    )

    def build_batch(
        indices: np.ndarray, low: np.ndarray, high: np.ndarray, with_bytes: bool = False
    ) -> pa.RecordBatch:
        doc_offsets = segments["start"].to_numpy()[indices]
        positions = (
            doc_offsets + low,
            doc_offsets + high,
            segments["lead"].to_numpy()[indices] - low,
        )
        byte_ranges = zip(starts[indices] + low, starts[indices] + high, strict=True)
        content = (
            [data[a:b].tobytes() for a, b in byte_ranges]
            if with_bytes
            else [None] * len(indices)
        )
        columns = [
            segments["identity"].take(indices),
            *(pa.array(values, pa.int32()) for values in positions),
        ]
        names = ["identity", "start", "end", "lead", "bytes"]
        return pa.record_batch([*columns, pa.array(content, pa.binary())], names)

    def merge_windows(
        windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge windows into one span per label. A segment's windows overlap at its anchor, so there are no gaps."""
        first, count = find_runs(labels[windows])
        return (
            segment[windows[first]],
            offset[windows[first]],
            offset[windows[first + count - 1]] + length,
        )

    yield build_batch(np.flatnonzero(is_repeated), 0, sizes[is_repeated])
    yield build_batch(
        *merge_windows(
            np.flatnonzero(_has_duplicate(matches) & ~is_repeated[segment]), segment
        )
    )
    distinct = np.flatnonzero((matches == np.arange(len(matches))) & is_part[segment])
    yield build_batch(
        *merge_windows(distinct, segment * length + lead // next_bin_width),
        with_bytes=True,
    )


def _has_duplicate(first_equal: np.ndarray) -> np.ndarray:
    return np.bincount(first_equal)[first_equal] > 1
