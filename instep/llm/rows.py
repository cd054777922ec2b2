"""Helpers for processing narrow projections and joining the results back to full documents.

Operators rank, group and join on a few numeric columns per document. Text is only shuffled by the join that applies
the result. Input columns are packed into one struct to avoid name collisions with intermediate columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from instep.functions.columns import col, cols, struct_of
from instep.operators.skew import HotKeys, get_hot_key_threshold
from instep.scratch import checkpoint
from instep.session import shuffle_partitions

_IDENTITY_TYPE = "struct<doc_id: long, content: long>"
IDENTITY_SCHEMA = f"identity {_IDENTITY_TYPE}"

# The columns that uniquely identify a row in a DocumentIndex.
MEMBER_KEY = ["identity", "repeat"]

_REPEAT_CHUNK_SIZE = 1 << 12


def identity(docs: DataFrame) -> Column:
    """Build the ``identity`` join key from a row's id and a hash of all its columns.

    Unlike the id alone, it is never null and is only shared by duplicate rows.
    """
    columns = cols(docs.columns)
    content_hash = xxhash64(
        *(column.cast("string") for column in columns), *map(isnull, columns)
    )
    # Make the fields nullable to match stored rows. Otherwise a join would cast one side, adding a shuffle.
    return struct("doc_id", content_hash).cast(_IDENTITY_TYPE).alias("identity")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each document's columns into a ``row`` struct and add its ``identity``."""
    # If identity came first, Catalyst would infer a constraint from it for every subset of the unpacked columns.
    return docs.select(struct_of(docs.columns).alias("row"), identity(docs))


def fetch(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Join the packed ``row`` to ``selected`` on ``identity``. Documents are deduplicated first to avoid fan-out."""
    return _pack_distinct_rows(docs).join(selected, "identity")


def unpack_rows(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, which replace any fields of the same name."""
    field_names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed.select(*(col("row", name) for name in field_names), *extra_cols)


@dataclass(frozen=True, eq=False)
class DocumentIndex:
    """A narrow index of ``docs`` with each row's ``identity``, extra columns and a zero-based ``repeat`` number.

    ``repeat`` distinguishes duplicate rows, so a seeded shuffle places them independently. Duplicates are counted and
    then expanded again in batches, so a heavily duplicated row does not overload a single task.
    """

    docs: DataFrame
    rows: DataFrame
    frequent: HotKeys

    @classmethod
    def of(cls, docs: DataFrame, *extra_cols: Column) -> DocumentIndex:
        spark = docs.sparkSession
        projected = docs.select(identity(docs), *extra_cols)
        row_count = col("count")
        counts = checkpoint(projected.groupBy(*projected.columns).count())
        hot_keys = HotKeys.among(counts, ["identity"], row_count)

        batch_size = min(_REPEAT_CHUNK_SIZE, get_hot_key_threshold(spark))
        batches = counts.withColumn(
            "first", explode(sequence(lit(0), row_count - 1, lit(batch_size)))
        )
        if hot_keys.hot is not None:
            batches = batches.repartition(
                shuffle_partitions(spark), "identity", "first"
            )
        repeat_numbers = sequence(
            "first", least(col("first") + batch_size, row_count) - 1
        )
        return cls(
            docs,
            batches.select(*projected.columns, explode(repeat_numbers).alias("repeat")),
            hot_keys,
        )

    def fetch(self, selected: DataFrame) -> DataFrame:
        """Join the packed ``row`` to each selected index row, using a salted join for hot keys."""
        return self.frequent.join(
            selected, _pack_distinct_rows(self.docs), col("repeat"), "inner"
        )


def _pack_distinct_rows(docs: DataFrame) -> DataFrame:
    return pack_rows(docs).dropDuplicates(["identity"])
