"""Bit-sliced Hamming distance search over small buckets within a task, at 64 comparisons per machine word.

Fingerprints are transposed into bit planes, in blocks of 64: word ``b`` of a block holds bit ``b`` of each fingerprint,
one per lane. The distances from a probe to a block are also bit-sliced, with one word per counter bit.
"""

from __future__ import annotations

import numpy as np

from instep.llm.batches import expand_counts, find_runs

LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_CHUNK = 1 << 14


def find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that connect the fingerprints of a bucket that are within Hamming distance ``radius``.

    ``buckets`` must be sorted. At most one edge is returned per fingerprint, regardless of how many pairs match.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(buckets))
    bucket_starts, sizes = find_runs(buckets)
    last = np.repeat(bucket_starts + sizes - 1, sizes)
    # Each fingerprint probes the blocks that hold the subsequent fingerprints of its bucket.
    probes, block_offsets = expand_counts(
        np.where(indices < last, last // LANES - (indices + 1) // LANES + 1, 0)
    )
    blocks = (probes + 1) // LANES + block_offsets

    roots = indices.copy()
    for start in range(0, len(probes), _BLOCKS_PER_CHUNK):
        probe = probes[start : start + _BLOCKS_PER_CHUNK]
        block = blocks[start : start + _BLOCKS_PER_CHUNK]
        lanes = _lane_range_mask(probe + 1 - block * LANES, last[probe] - block * LANES)
        matches = find_lanes_within_radius(
            planes, fingerprints[probe], block, lanes, radius
        )
        hits = np.flatnonzero(matches)
        hit, lane = np.nonzero(_unpack_bits(matches[hits]))
        roots = _union_sets(roots, probe[hits[hit]], block[hits[hit]] * LANES + lane)
    has_parent = roots != indices
    return fingerprints[has_parent], fingerprints[roots[has_parent]]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: 64-bit words indexed by bit and block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view(np.uint64)


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> np.ndarray:
    """For each signed probe, return a bitmask of the ``lanes`` of its block within Hamming distance ``radius``."""
    # Bias the counters so that a lane overflows exactly when its distance exceeds the radius.
    n_digits = max(radius.bit_length(), 1)
    bias = (1 << n_digits) - 1 - radius
    counter = [
        np.full(len(probes), _ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(n_digits)
    ]
    matches, pending = np.zeros(len(probes), np.uint64), np.arange(len(probes))
    for bit in range(0, 64, 2):
        diff_lo, diff_hi = (
            planes[b][blocks] ^ (-(probes >> b & 1)).view(np.uint64)
            for b in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes at once and leaves a single carry for the higher digits.
        half_sum = diff_lo ^ diff_hi
        counter[0], carry = counter[0] ^ half_sum, (diff_lo & diff_hi) | (
            counter[0] & half_sum
        )
        for digit in range(1, n_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lanes = lanes & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            # Prune blocks whose lanes have all overflowed.
            active = np.flatnonzero(lanes)
            pending, probes, blocks, lanes, *counter = (
                a[active] for a in (pending, probes, blocks, lanes, *counter)
            )
    matches[pending] = lanes
    return matches


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _lane_range_mask(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    n_below = np.maximum(first, 0).astype(np.uint64)
    n_above = np.maximum(LANES - 1 - last, 0).astype(np.uint64)
    return (_ALL_LANES << n_below) & (_ALL_LANES >> n_above)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. On input and output, ``roots`` maps each element directly to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
