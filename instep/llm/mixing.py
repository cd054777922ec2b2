"""Mix sources to target weights, so that any contiguous range of the mixture also approximates those weights.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into
fixed-size blocks. The mixture is a sequence of slots, one per block. Slot ``i`` maps to the point
``i / golden ratio`` modulo 1 and is assigned to the source whose cumulative weight interval contains that point.
A source's n-th slot holds its n-th block. Points are rounded to a lattice with one point per slot, so each source
gets exactly as many slots as it has blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from instep.functions.columns import col
from instep.llm.rows import MEMBER_KEY, DocumentIndex, unpack_rows
from instep.llm.running import (
    bucket_count,
    fraction_to_bucket,
    integer_divide,
    draw,
    add_running_totals,
)
from instep.llm.text import word_count
from instep.operators.skew import Lookup
from instep.scratch import checkpoint

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_NUM_STRIDE_CANDIDATES = 64


@dataclass(frozen=True, eq=False)
class Mixture:
    """A mixing plan for the documents indexed by ``roster``.

    ``members`` has one row per input row, with its ``size`` and its source's ``source_size`` and ``target``.
    ``pieces`` has one row per document segment in a block: the ``slot``, the ``offset`` within it, the ``epoch``, and
    the document's token span (``first_token``, ``length``). Both include the ``identity`` and ``repeat`` columns.
    """

    roster: DocumentIndex
    members: DataFrame
    pieces: DataFrame

    def blocks(self) -> DataFrame:
        """Return the document segments in each slot. Only the last block of a source can be partial."""
        return self.pieces.select(
            "slot",
            "offset",
            "source.*",
            "identity.doc_id",
            "epoch",
            "first_token",
            "length",
        )

    def usage(self) -> DataFrame:
        """Return the number of tokens sampled from each input row across all epochs, as ``taken``."""
        token_counts = self.pieces.groupBy(*MEMBER_KEY).agg(
            F.sum("length").alias("taken")
        )
        member_usage = self.members.join(token_counts, MEMBER_KEY, "left").fillna(
            {"taken": 0}
        )
        return member_usage.select(
            "identity.doc_id", "size", "source_size", "target", "taken", "source.*"
        )

    def documents(self) -> DataFrame:
        """Return the full input rows in mixture order, once per epoch.

        A document truncated by its source's token target is included if at least half of it is sampled.
        """
        doc_epochs = self.pieces.groupBy(*MEMBER_KEY, "epoch", "size").agg(
            F.min(struct("slot", "offset")).alias("place"),
            F.sum("length").alias("taken"),
        )
        selected = doc_epochs.where(2 * col("taken") >= col("size")).select(
            *MEMBER_KEY, "place"
        )
        return unpack_rows(self.roster.fetch(selected).orderBy("place"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_size: int = 2048,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` times the corpus token count, allocated by the ``weight`` of each ``source``.

    ``size`` is a document's token count and defaults to its word count. Each source is capped at ``max_epochs`` times
    its size, and any shortfall is redistributed to the others by weight. Token targets are rounded down.

    Null is treated as a regular source, and sources without a weight contribute nothing. Null or empty text has size
    0 and is never sampled. Duplicate rows and rows with a null id count as separate documents. Other columns are
    ignored, and empty input produces an empty mixture. The result is deterministic for the same rows and seed,
    regardless of partitioning.
    """
    if budget < 0 or max_epochs < 0 or block_size < 1:
        raise ValueError(
            "budget and max_epochs cannot be negative, and a block holds at least one token"
        )
    token_count = greatest(
        (word_count("text") if size is None else size).cast("long"), lit(0)
    )
    # Wrap the source in a struct to make the join key null-safe.
    source = struct(col("source").alias("source")).alias("source")
    doc_index = DocumentIndex.of(docs, source, token_count.alias("size"))

    sizes = doc_index.rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight_sums = (
        weights.select(source, "weight")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = Lookup.of(
        sizes.join(weight_sums.where("weight > 0"), "source", "left").fillna(
            {"weight": 0}
        ),
        ["source"],
    )
    target = _compute_token_target(sources.rows, budget, max_epochs)
    target_columns = {"target": target, "quota": floor(target)}

    members = sources.join_to(
        doc_index.rows, salt=struct(*MEMBER_KEY), how="inner"
    ).withColumns(target_columns)
    block_count = integer_divide(floor(target) + (block_size - 1), block_size).alias(
        "blocks"
    )
    slots = schedule_blocks(sources.rows.select("source", block_count))
    return Mixture(
        doc_index,
        members,
        _split_into_blocks(members, block_size, seed).join(slots, ["source", "block"]),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: list[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and null last."""
    order = col("source").asc_nulls_last()
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    # Spark recomputes range partition boundaries for every job, so checkpoint to keep them stable.
    sources = checkpoint(partitioned.withColumn("range", spark_partition_id()))
    ranked = add_running_totals(sources, {"sources": lit(1)}, col("range"), [order])
    return ranked.select(
        "source",
        lit(pattern)[(col("sources_before") % len(pattern)).cast("int")].alias(
            "weight"
        ),
    )


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot``, contiguous from 0, to each ``block`` of every ``source``, given its ``blocks`` count."""
    spark = sources.sparkSession
    position = draw(0, "source")
    active_sources = sources.where("blocks > 0")
    num_sources, num_slots = (
        active_sources.agg(count("*"), F.sum("blocks")).fillna(0).first()
    )
    intervals = add_running_totals(
        active_sources,
        {"blocks": col("blocks")},
        fraction_to_bucket(spark, position),
        [position, "source"],
    )
    low = col("blocks_before")
    high = col("blocks_before") + col("blocks") - 1

    # Bin points and intervals into cells to turn the range join into an equi-join. With one cell per source, each
    # point has two candidate intervals on average.
    width = num_slots // max(num_sources, bucket_count(spark)) + 1
    cells = intervals.withColumn(
        "cell",
        explode(sequence(integer_divide(low, width), integer_divide(high, width))),
    )
    point = (
        col("slot").cast("decimal(19,0)")
        * find_golden_stride(num_slots)
        % max(num_slots, 1)
    ).cast("long")
    points = (
        spark.range(num_slots)
        .toDF("slot")
        .withColumns({"point": point, "cell": integer_divide(point, width)})
    )
    assignments = checkpoint(
        points.join(cells, "cell")
        .where(col("point").between(low, high))
        .select("slot", "source")
    )

    bucket = fraction_to_bucket(spark, col("slot") / max(num_slots, 1))
    ranked = add_running_totals(
        assignments, {"slots": lit(1)}, bucket, ["slot"], by=["source"]
    )
    return ranked.select("slot", "source", col("slots_before").alias("block"))


def find_golden_stride(num_slots: int) -> int:
    """Find a stride near ``num_slots / golden ratio`` that visits every slot exactly once.

    The sequence's discrepancy is bounded by the sum of the continued fraction terms of ``stride / num_slots``, so
    the candidate with the smallest sum is chosen.
    """

    def sum_partial_quotients(divisor: int) -> int:
        total, dividend = 0, num_slots
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    nearest = round(num_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(nearest - _NUM_STRIDE_CANDIDATES, 1),
        min(nearest + _NUM_STRIDE_CANDIDATES, num_slots),
    )
    coprime_strides = [
        stride for stride in candidates if math.gcd(stride, num_slots) == 1
    ]
    return min(
        coprime_strides,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - nearest)),
        default=1,
    )


def _compute_token_target(
    sources: DataFrame, budget: float, max_epochs: float
) -> Column:
    """Compute each source's token target by water-filling.

    Increases the level (tokens per unit of weight) until the sources below their epoch cap cover the remaining budget.
    """
    weight = col("weight")
    max_tokens = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= max_tokens)
        # Sum as decimals so the result does not depend on row order.
        uncapped_weight_sum = F.sum(
            when(~is_capped, weight).cast("decimal(38,18)")
        ).cast("double")
        sums = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size"))),
            uncapped_weight_sum,
        )
        total_size, capped_size, uncapped_weight = (
            sums.toDF("total", "full", "remaining").fillna(0).first()
        )
        next_level = (
            (budget * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(weight * level, max_tokens)
        level = next_level


def _split_into_blocks(members: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Reshuffle each source's documents every epoch and split its token stream into blocks, up to its quota."""
    last_epoch = integer_divide(col("quota") - 1, col("source_size"))
    exploded = members.where("size > 0 AND quota > 0").withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    )
    shuffle_key = draw(seed, *MEMBER_KEY, "epoch")
    bucket = fraction_to_bucket(members.sparkSession, shuffle_key)
    order = [shuffle_key, *MEMBER_KEY]
    with_offsets = add_running_totals(
        exploded, {"tokens": col("size")}, bucket, order, by=["source", "epoch"]
    )

    start = col("epoch") * col("source_size") + col("tokens_before")
    end = least(start + col("size"), col("quota"))
    block_ids = sequence(
        integer_divide(start, block_size), integer_divide(end - 1, block_size)
    )
    block_start = col("block") * block_size
    span_start = greatest(start, block_start)
    span_end = least(end, block_start + block_size)
    span_cols = {
        "offset": span_start - block_start,
        "first_token": span_start - start,
        "length": span_end - span_start,
    }
    segments = (
        with_offsets.where(start < end)
        .withColumn("block", explode(block_ids))
        .withColumns(span_cols)
    )
    return segments.select(*MEMBER_KEY, "size", "source", "block", "epoch", *span_cols)
