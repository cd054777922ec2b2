"""Find similar fingerprints by hashing them into buckets of bounded size (LSH banding).

Two fingerprints within Hamming distance ``radius`` match on at least one of any ``radius + 1`` disjoint bands of bits,
so each is assigned to one bucket per band (Manku et al., 2007). The same holds for the remaining bits within a bucket,
so oversized buckets are split recursively, whether they come from a large corpus or from many near-duplicate texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from instep.functions.columns import col
from instep.llm.batches import rebatch_by_key
from instep.llm.simhash.bit_planes import find_spanning_edges
from instep.operators.skew import Lookup

_MEMBERS_PER_CHUNK = 1 << 14


def find_edges(
    fingerprints: DataFrame,
    radius: int,
    bucket_size: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return edges ``(one, other)`` between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within ``radius`` would.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", _MEMBERS_PER_CHUNK):
            edges = find_spanning_edges(
                batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy(), radius
            )
            yield pa.record_batch(list(edges), names=["one", "other"])

    members = reduce(
        DataFrame.union,
        iter_small_buckets(fingerprints, radius, bucket_size, materialize),
    )
    partitioned = (
        members.select("bucket", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return partitioned.mapInArrow(compare_batches, "one long, other long")


def iter_small_buckets(
    fingerprints: DataFrame,
    radius: int,
    bucket_size: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield the members of buckets that need no further splitting, one DataFrame per level.

    Splitting terminates because members are distinct and each level leaves fewer bits in which they can differ.
    """
    members = fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), col("fingerprint").alias("free")
    )
    free_bits = 64
    while band_width := min(free_bits // (radius + 1), 32):
        members = _split_buckets(members, radius + 1, band_width)
        free_bits = free_bits - band_width
        sizes = members.groupBy("bucket").count()
        oversized = Lookup.of(
            sizes.where(col("count") > bucket_size).select("bucket"), ["bucket"]
        )
        if oversized.rows.isEmpty():
            break
        yield oversized.join_to(members, col("fingerprint"), "left_anti")
        members = materialize(
            oversized.join_to(members, col("fingerprint"), "left_semi")
        )
    yield members


def _split_buckets(members: DataFrame, n_bands: int, width: int) -> DataFrame:
    """Assign each member to one bucket per band of ``width`` bits, and remove that band from its ``free`` bits."""
    free, children = col("free"), []
    for shift in range(0, n_bands * width, width):
        upper = shiftrightunsigned(free, shift)
        bucket = xxhash64("bucket", lit(shift), upper.bitwiseAND((1 << width) - 1))
        remaining = shiftleft(shiftrightunsigned(upper, width), shift).bitwiseOR(
            free.bitwiseAND((1 << shift) - 1)
        )
        children.append(struct(bucket.alias("bucket"), remaining.alias("free")))
    return members.select("fingerprint", inline(array(*children)))
