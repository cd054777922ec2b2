"""Split a corpus into shards stratified by source.

Rows are shuffled and ranked within each source. Dividing the rank by the source's size spreads them evenly from 0 to
1, so sorting all rows by that fraction interleaves the sources proportionally. Shards are equal ranges of this order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from instep.functions.columns import col
from instep.llm.rows import MEMBER_KEY, DocumentIndex, unpack_rows
from instep.llm.running import (
    fraction_to_bucket,
    integer_divide,
    draw,
    add_running_totals,
)


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, source_col: str = "source"
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not on input order or
    partitioning. Null is treated as its own source. Every row gets a unique slot, even with a null id or text, and
    duplicate rows are shuffled independently. With fewer rows than shards, some shards are empty. Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark, one = docs.sparkSession, lit(1)
    doc_index = DocumentIndex.of(docs, col(source_col).alias("source"))

    sort_key = draw(seed, *MEMBER_KEY)
    ranked = add_running_totals(
        doc_index.rows,
        {"peers": one},
        fraction_to_bucket(spark, sort_key),
        [sort_key, *MEMBER_KEY],
        by=["source"],
    )
    # Give each source its own random offset, otherwise all small sources would land in the middle shard.
    fraction = (col("peers_before") + draw(seed, "source")) / col("peers_total")
    fractional_ranks = ranked.select(*MEMBER_KEY, "source", fraction.alias("fraction"))
    global_ranks = add_running_totals(
        fractional_ranks,
        {"rows": one},
        fraction_to_bucket(spark, col("fraction")),
        ["fraction", "source"],
    )

    position = col("rows_before")
    total = col("rows_total")
    shard = integer_divide(position * num_shards, total)
    shard_start = integer_divide(shard * total + (num_shards - 1), num_shards)
    assignments = global_ranks.select(
        *MEMBER_KEY,
        shard.cast("int").alias("shard"),
        (position - shard_start).alias("slot"),
    )
    return unpack_rows(doc_index.fetch(assignments), "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    source_col: str = "source",
) -> None:
    """Write Parquet to a new directory partitioned by ``shard``. Reading a shard's files by name gives slot order."""
    assign_shards(docs, num_shards, seed, source_col).orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
