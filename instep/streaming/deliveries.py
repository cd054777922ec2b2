"""Producer side of a stream: add delivery metadata to batches and write them to a folder.

A file source guarantees neither ordering nor atomic visibility of a write's files, and batch numbers may have
gaps. Every row therefore includes its delivery ID (``__delivery``), the previous batch number (``__follows``) and
the batch's expected row count (``__batch_rows``).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, map_from_arrays

from instep.changes import sort_batch_numbers
from instep.session import create_local_df

DELIVERY_METADATA_SCHEMA = "__delivery string, __follows int, __batch_rows bigint"
DELIVERY, FOLLOWS, BATCH_ROWS = LABEL = ("__delivery", "__follows", "__batch_rows")

# Use small row groups because decoding is expensive per byte and each row group is read by a single task.
_ROW_GROUP_BYTES = 4 * 2**20


class Batch(NamedTuple):
    number: int
    follows: int | None
    rows: int


def list_batches(df: DataFrame, *, follows: int | None) -> list[Batch]:
    """List the batches in ``df`` in order. ``follows`` is the last batch already sent, or None if there is none."""
    row_counts = dict(df.groupBy("batch_no").count().collect())
    return [
        Batch(number, prev, row_counts[number])
        for prev, number in pairwise([follows, *sort_batch_numbers(row_counts)])
    ]


@dataclass(frozen=True)
class Inbox:
    """A shared folder of Parquet deliveries whose rows have the declared ``schema`` plus delivery metadata.

    A delivery must be retained until its batches are applied, because pending batches are not copied elsewhere.
    """

    folder: str
    schema: str

    def deliver(self, df: DataFrame, batches: Sequence[Batch]) -> None:
        """Write the given complete batches from ``df`` as one delivery. Redelivering a batch is safe."""
        delivery_id = uuid.uuid4().hex
        metadata_rows = [
            (batch.number, delivery_id, batch.follows, batch.rows) for batch in batches
        ]
        metadata_df = create_local_df(
            df.sparkSession, f"batch_no int, {DELIVERY_METADATA_SCHEMA}", metadata_rows
        )
        filtered_df = df.where(df["batch_no"].isin([batch.number for batch in batches]))
        delivery_df = filtered_df.join(broadcast(metadata_df), "batch_no")
        delivery_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{self.folder}/{delivery_id}"
        )

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Read the deliveries as a stream. ``options`` such as ``maxBytesPerTrigger`` are passed to the file source."""
        return (
            spark.readStream.schema(f"{self.schema}, {DELIVERY_METADATA_SCHEMA}")
            .options(**options)
            .parquet(f"{self.folder}/*")
        )

    def read(self, spark: SparkSession, deliveries: Mapping[int, str]) -> DataFrame:
        """Read each batch in ``deliveries`` from the delivery it maps to."""
        folders = sorted(
            f"{self.folder}/{delivery_id}" for delivery_id in set(deliveries.values())
        )
        df = spark.read.schema(f"{self.schema}, {DELIVERY_METADATA_SCHEMA}").parquet(
            *folders
        )
        batch = col("batch_no")
        delivery_map = map_from_arrays(
            lit(list(deliveries)), lit(list(deliveries.values()))
        )
        return df.where(
            batch.isin(*deliveries) & (col(DELIVERY) == delivery_map[batch])
        ).drop(*LABEL)
