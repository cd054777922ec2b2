"""Spark pipeline for substring deduplication: bucket the segments, find the repeated spans, and remove them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from instep.functions.columns import col
from instep.llm.batches import rebatch_by_key
from instep.llm.rows import fetch, identity, pack_rows
from instep.llm.running import integer_divide
from instep.llm.substrings.anchors import count_anchor_positions, extract_segments
from instep.llm.substrings.buckets import RESULT_SCHEMA, sort_buckets
from instep.llm.text import let, to_utf8
from instep.operators.skew import HotKeys
from instep.scratch import checkpoint, loop_storage

Materializer = Callable[[DataFrame], DataFrame]

_SEGMENTS_PER_CHUNK = 2048
_NARROWING_FACTOR = 8


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, bucket_size: int = 1024
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one text. Matches are computed on the
    original input and never cross documents. Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans as ``start`` and exclusive ``end``, and the ``kept`` bytes. A span may split a multi-byte
    character; use ``make_valid_utf8`` to repair the output. ``bucket_size`` limits how many segments are sorted
    together and does not affect the result.

    A null text is treated as empty. Identical rows count as duplicates, ids may be null or non-unique, other columns
    are ignored, and empty input produces empty output.
    """
    if length < 1 or bucket_size < 2:
        raise ValueError(
            "the length must be at least 1, and the bucket size at least 2"
        )
    texts = docs.select("doc_id", to_utf8("text").alias("bytes"))
    with loop_storage(docs.sparkSession) as materialize:
        spans = reduce(
            DataFrame.union,
            _find_repeated_spans(texts, length, bucket_size, materialize),
        )
        bounds = (
            sort_array(collect_list(name)).alias(f"{name}s")
            for name in ("start", "end")
        )
        removed = checkpoint(
            spans.groupBy("identity")
            .agg(*bounds)
            .select("identity", _merge_spans().alias("removed"))
        )

    data = col("row", "bytes")
    spans = coalesce("removed", array())
    output_cols = {
        "n_bytes": F.length(data).cast("long"),
        "removed": spans,
        "kept": _remove_spans(data, spans),
    }
    return (
        pack_rows(texts)
        .join(removed, "identity", "left")
        .withColumns(output_cols)
        .select("row.doc_id", *output_cols)
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, bucket_size: int, materialize: Materializer
) -> Iterator[DataFrame]:
    """Yield repeated spans ``(identity, start, end)`` level by level. Spans may overlap."""
    anchored = materialize(
        texts.select(identity(texts), "bytes").select(
            "identity", inline(extract_segments("bytes", length))
        )
    )
    end = (col("start") + col("windows") + (length - 1)).alias("end")
    yield anchored.where(col("key").isNull()).select(
        "identity", "start", end
    ).distinct()

    candidates = _filter_shared_keys(
        anchored.where(col("key").isNotNull()), bucket_size, materialize
    )
    segments = _extract_segment_bytes(
        texts, materialize(_group_by_document(candidates)), length
    )
    bin_width = count_anchor_positions(length)
    for level in count():
        bin_width = math.ceil(bin_width / _NARROWING_FACTOR)
        result = materialize(_repartition_and_sort_buckets(segments, length, bin_width))
        yield result.where(col("bytes").isNull()).select("identity", "start", "end")
        pending = result.where(col("bytes").isNotNull())
        if pending.isEmpty():
            return
        segments = _filter_shared_keys(
            pending.withColumn("key", _refine_bucket_key(length, bin_width, level)),
            bucket_size,
            materialize,
        )


def _filter_shared_keys(
    segments: DataFrame, bucket_size: int, materialize: Materializer
) -> DataFrame:
    """Keep segments whose key occurs more than once, and add the number of ``parts`` to split their bucket into."""
    sizes = materialize(segments.groupBy("key").count().where("count > 1"))
    parts = sizes.select("key", ceil(col("count") / bucket_size).alias("parts"))
    return HotKeys.among(sizes, ["key"], col("count")).join(
        segments, parts, struct("identity", "start"), "inner"
    )


def _group_by_document(segments: DataFrame) -> DataFrame:
    """Collect each document's segments into the ``wanted`` array.

    The segments of a duplicated row are listed exactly twice, regardless of the number of copies.
    """
    distinct = collect_set(struct("start", "windows", "lead", "key", "parts"))
    n_copies = when(F.count("*") > size(distinct), 2).otherwise(1)
    return segments.groupBy("identity").agg(
        flatten(array_repeat(distinct, n_copies)).alias("wanted")
    )


def _extract_segment_bytes(
    texts: DataFrame, doc_segments: DataFrame, length: int
) -> DataFrame:
    """Return one row per segment in the ``wanted`` array, with its ``bytes`` sliced from the text."""

    def slice_segments(data: Column) -> Column:
        def add_bytes(segment: Column) -> Column:
            return segment.withField(
                "bytes", substr(data, segment.start + 1, segment.windows + (length - 1))
            )

        return transform("wanted", add_bytes)

    return fetch(texts, doc_segments).select(
        "identity", inline(let(col("row", "bytes"), slice_segments))
    )


def _repartition_and_sort_buckets(
    segments: DataFrame, length: int, next_bin_width: int
) -> DataFrame:
    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", _SEGMENTS_PER_CHUNK):
            yield from sort_buckets(batch, length, next_bin_width)

    bucket = xxhash64(
        "key", pmod(xxhash64("key", "identity", "start"), col("parts"))
    ).alias("bucket")
    salted = segments.select(
        bucket,
        (col("parts") > 1).alias("is_part"),
        "identity",
        "start",
        "lead",
        "bytes",
    )
    return (
        salted.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(sort_batches, RESULT_SCHEMA)
    )


def _refine_bucket_key(length: int, bin_width: int, level: int) -> Column:
    """Hash the bytes shared by all windows whose anchor offsets (``lead``) fall in the same bin of ``bin_width``.

    At a width of 1 this hashes the whole window. An oversized bucket then holds only duplicates, and each of its parts
    forwards a single copy.
    """
    shared_bytes = substr(
        "bytes", col("lead") % bin_width + 1, lit(length - bin_width + 1)
    )
    return xxhash64(lit(level), integer_divide(col("lead"), bin_width), shared_bytes)


def _merge_spans() -> Column:
    """Merge spans given as independently sorted ``starts`` and ``ends``. A start past the previous end marks a gap."""

    def merge(starts: Column, ends: Column) -> Column:
        span_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        span_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            span_starts,
            span_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        col("starts"), lambda starts: let(col("ends"), lambda ends: merge(starts, ends))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. They are joined as strings, which Spark neither validates nor modifies."""

    def slice_gaps(content: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, F.length(content))
        return zip_with(
            starts,
            ends,
            lambda start, end: substr(content, start + 1, end - start).cast("string"),
        )

    return array_join(let(data, slice_gaps), "").cast("binary")
