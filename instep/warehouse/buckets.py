"""Decide when to hash-partition a table by business key, and how many partitions to use.

Large live tables are bucketed so that merges do not shuffle them, and each bucket is stored in a partition so that small
batches rewrite only a few partitions. History tables are only partitioned, because one skewed key could fill a bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from instep.functions.columns import cols
from instep.schema import Table, TableSpec
from instep.session import estimate_size_bytes, shuffle_partitions

PARTITION = "__partition"

# Spark's default bucket limit per table, and a partition count that a metastore can comfortably handle.
MAX_BUCKETS = 100_000
MAX_PARTITIONS = 10_000

# Hash partitions may be smaller or larger than their target size by this factor.
_SIZE_TOLERANCE_FACTOR = 4

# Affected partitions are written twice, so beyond this fraction a full table rewrite is just as cheap.
_MAX_AFFECTED_FRACTION = 1 / 3


def parts_wanted(
    table: Table, current_parts: int | None, target_bytes: int
) -> int | None:
    """Return how many hash partitions of roughly ``target_bytes`` a table should have, or None for no partitioning.

    A table is partitioned only once it is large enough to give each shuffle partition a reasonable amount of data.
    ``current_parts`` is kept until the table outgrows it by the size tolerance factor.
    """
    if not table.spec.business_key:
        return None
    estimated_parts = estimate_size_bytes(table.rows) / target_bytes
    min_parts = shuffle_partitions(table.rows.sparkSession)
    threshold = (
        current_parts * _SIZE_TOLERANCE_FACTOR
        if current_parts
        else min_parts / _SIZE_TOLERANCE_FACTOR
    )
    return (
        current_parts
        if estimated_parts < threshold
        else min(MAX_BUCKETS, max(min_parts, math.ceil(estimated_parts)))
    )


def bucket_table(table: Table, num_buckets: int | None) -> Table:
    """Bucket a live table by key. A large merge needs this shuffle anyway, and later merges can then skip it."""
    if table.spec.history or num_buckets in (None, table.buckets):
        return table
    return Table(
        table.rows.repartition(num_buckets, *cols(table.spec.key)),
        table.spec,
        num_buckets,
    )


def hash_partition_id(spec: TableSpec, parts: int) -> Column:
    """Compute the partition ID with Spark's bucketing hash, so that no bucket spans multiple partitions."""
    return (pmod(F.hash(*cols(spec.business_key)), lit(parts)) % MAX_PARTITIONS).alias(
        PARTITION
    )


def find_affected_partitions(
    changes_df: DataFrame, spec: TableSpec, parts: int
) -> list[int] | None:
    """Return the partitions containing the changed keys, or None if there are too many for a partial rewrite.

    The first rows are checked first, which avoids a full scan when they already span too many partitions.
    """
    num_partitions = min(parts, MAX_PARTITIONS)
    partition_ids_df = changes_df.select(hash_partition_id(spec, parts))
    affected, max_affected = (
        partition_ids_df.take(num_partitions),
        _MAX_AFFECTED_FRACTION * num_partitions,
    )
    if len(affected) == num_partitions and len(set(affected)) <= max_affected:
        affected = partition_ids_df.distinct().collect()
    return (
        sorted(partition_id for (partition_id,) in set(affected))
        if len(set(affected)) <= max_affected
        else None
    )
