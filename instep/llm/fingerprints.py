"""Fingerprint texts with FracMinHash, which keeps every shingle hash below a fixed fraction of the hash range.

Whether a shingle is retained does not depend on the rest of its text. A sketch therefore grows with its text, and
the sketch of a set of texts is the union of their sketches. Unlike fixed-size sketches, this supports containment
queries, such as finding a paragraph in a book.

See Irber et al. (2022), "Lightweight compositional analysis of metagenomes with FracMinHash".
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    conv,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from instep.functions.columns import col
from instep.llm.rows import identity
from instep.llm.text import let, shingle_hashes
from instep.operators.skew import Lookup

DEFAULT_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def fingerprint_documents(
    docs: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add or replace the ``sketch`` column with the :func:`sketch` of each row's full text.

    This is a row-wise transformation with no shuffle, so duplicates, nulls and empty input need no special handling.
    """
    return docs.withColumn("sketch", sketch("text", fraction, shingle_words))


def sketch(
    text: Column | str,
    fraction: float = DEFAULT_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the sorted, distinct 63-bit hashes of lowercased word shingles below ``fraction`` of the hash range.

    The sketch is empty for null or empty text, and for short text whose hashes all happen to exceed the threshold.
    """
    hashes = transform(
        shingle_hashes(lower(text), shingle_words),
        lambda value: shiftrightunsigned(value, 1),
    )
    return sort_array(array_distinct(downsample_sketch(hashes, fraction)))


def downsample_sketch(hashes: Column, fraction: float) -> Column:
    """Downsample a sketch to a smaller fraction, giving the same result as sketching at that fraction directly.

    Sketches are only comparable at the same fraction.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    max_hash = math.ceil(fraction * 2**63) - 1
    return F.filter(hashes, lambda value: value <= max_hash)


def merge_sketches(*sketches: Column) -> Column:
    """Return the sorted union of the given sketches."""
    return sort_array(array_distinct(concat(*sketches)))


def estimate_containment(queries: DataFrame, collection: DataFrame) -> DataFrame:
    """Estimate the fraction of each distinct query row's shingles that occur anywhere in ``collection``.

    Both inputs need a ``sketch`` column. The collection's merged sketch is too large for a single row, so it is
    stored as a lookup table of hashes. Returns ``doc_id``, the ``shared`` hash count and ``containment``, which is 0
    for an empty sketch or collection.
    """
    lookup = Lookup.of(
        collection.select(
            explode("sketch").alias("hash"), lit(1).alias("hit")
        ).distinct(),
        ["hash"],
    )
    sketches = queries.select(identity(queries), "sketch").dropDuplicates(["identity"])
    joined = lookup.join_to(
        sketches.select("identity", explode_outer("sketch").alias("hash")),
        salt=col("identity"),
    )
    aggregates = count("hit").alias("shared"), (count("hit") / count("*")).alias(
        "containment"
    )
    return (
        joined.groupBy("identity")
        .agg(*aggregates)
        .select("identity.doc_id", "shared", "containment")
    )


def compare_sketches(left: Column, right: Column) -> Column:
    """Return a struct with the estimated ``resemblance`` (Jaccard) and the ``containment`` of ``left`` in ``right``.

    Both are 1 for equal sketches, including two empty ones, and 0 if only one is empty. The estimates are based on
    the ``shared`` hash count and are unreliable for sketches with few hashes.
    """

    def build_estimates(intersection_size: Column) -> Column:
        union_size = size(left) + size(right) - intersection_size
        both_empty = (union_size == 0).cast("double")
        return struct(
            coalesce(try_divide(intersection_size, union_size), both_empty).alias(
                "resemblance"
            ),
            coalesce(try_divide(intersection_size, size(left)), both_empty).alias(
                "containment"
            ),
            intersection_size.alias("shared"),
        )

    return let(size(array_intersect(left, right)), build_estimates)


def to_hex(hashes: Column) -> Column:
    """Serialise a sketch to a string with 16 hex digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_hex(fingerprint: Column) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda digits: conv(digits, 16, 10).cast("long"))
