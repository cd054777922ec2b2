"""Group the windows of a text into segments by their anchors, which are minimizers (Roberts et al., 2004)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from instep.llm.batches import concat_with_offsets, iter_chunks, find_runs
from instep.llm.substrings.suffix_sort import PrefixHashes

_WINDOWS_PER_CHUNK = 1 << 16
_SEGMENT_DTYPE = np.dtype(
    [("text", "i4"), ("start", "i4"), ("windows", "i4"), ("lead", "i4"), ("key", "i8")]
)


def count_anchor_positions(length: int) -> int:
    """Return the number of possible anchor positions in a window. An anchor is a quarter of the window length."""
    return length - max(length // 4, 1) + 1


def extract_segments(text: Column | str, length: int) -> Column:
    """Return an array of segments that covers all windows of a binary column.

    Each segment has ``windows`` consecutive windows beginning at ``start``. Their anchor has hash ``key`` and is at
    byte offset ``lead`` in the first window. A segment with a null key is a known duplicate and needs no matching.
    """

    def segment_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(texts):
            data, text_offsets = concat_with_offsets(chunk)
            raw_segments = np.concatenate(
                [
                    np.empty(0, _SEGMENT_DTYPE),
                    *_iter_segments(data, text_offsets, length),
                ]
            )
            segments, is_duplicate = _collapse_periodic_segments(
                data, raw_segments, length
            )
            fields = {
                "start": pa.array(
                    segments["start"] - text_offsets[segments["text"]], pa.int32()
                ),
                "windows": pa.array(segments["windows"]),
                "lead": pa.array(segments["lead"]),
                "key": pa.array(segments["key"], mask=is_duplicate),
            }
            offsets = np.searchsorted(
                segments["text"], np.arange(len(text_offsets))
            ).astype(np.int32)
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
            )

    return arrow_udf(
        segment_texts, "array<struct<start: int, windows: int, lead: int, key: long>>"
    )(text)


def _iter_segments(
    data: np.ndarray, text_offsets: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield the segments of concatenated texts, skipping windows that cross a text boundary."""
    n_positions = count_anchor_positions(length)
    window_ends = text_offsets[1:] - length + 1
    bounds = np.concatenate([text_offsets, window_ends])
    for start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        hashes = PrefixHashes(
            data[start : start + _WINDOWS_PER_CHUNK + length - 1]
        ).of_all(length - n_positions + 1)
        anchors = _leftmost_minima(hashes, n_positions)
        splits = np.union1d(
            find_runs(anchors)[0],
            bounds[(bounds > start) & (bounds < start + len(anchors))] - start,
        )
        text_idx = np.searchsorted(text_offsets, start + splits, side="right") - 1
        sizes = np.diff(splits, append=len(anchors))
        keys = hashes[anchors[splits]].view(np.int64)
        segments = np.rec.fromarrays(
            [text_idx, start + splits, sizes, anchors[splits] - splits, keys],
            _SEGMENT_DTYPE,
        )
        yield segments[start + splits < window_ends[text_idx]]


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding argmin over ``width`` hashes. The low 32 bits of each hash are replaced by its index."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _collapse_periodic_segments(
    data: np.ndarray, segments: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of equal segments into its first segment plus a known duplicate that covers the whole run.

    Returns the segments and a mask of the known duplicates. Periodic text like ``"na na na ..."`` would otherwise
    produce a segment every few bytes.
    """
    previous, current = segments[:-1], segments[1:]
    differs = np.ones(len(segments), bool)
    differs[1:] = np.any(
        [previous[field] != current[field] for field in ("text", "key", "windows")],
        axis=0,
    )
    run_starts, counts = find_runs(np.cumsum(differs))
    keep_mask = np.ones(len(segments), bool)
    is_duplicate = np.zeros(len(segments), bool)
    for first, count in zip(run_starts[counts > 2], counts[counts > 2], strict=True):
        start = segments["start"][first]
        period = segments["windows"][first]
        run_bytes = data[start : start + count * period + length - 1]
        if np.array_equal(run_bytes[period:], run_bytes[:-period]):
            segments["start"][first + 1], segments["windows"][first + 1] = (
                start,
                count * period,
            )
            is_duplicate[first + 1], keep_mask[first + 2 : first + count] = True, False
    return segments[keep_mask], is_duplicate[keep_mask]
