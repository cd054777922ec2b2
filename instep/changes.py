"""The schema of decoded change records, which sources produce and operators apply.

A change record has the target table's typed columns plus internal columns. Throughout the library, internal columns
start with two underscores, a prefix that table columns must not use.

``__batch``, ``__kind``
    The batch number and the change kind: ``replace``, ``update``, ``delete`` or ``earliest_start``.
``__file``, ``__seq``
    The arrival order: the file (null in a feed), then the position. Changes that match on both are duplicates.
``__sets_<column>``
    A flag for each non-key column, which distinguishes "set to null" from "unmodified" in an update.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, when

from instep.errors import InvalidRequest
from instep.functions.columns import built_once, col, concat_matching_names
from instep.schema import TableSpec
from instep.scratch import checkpoint

REPLACE = "replace"
UPDATE = "update"
DELETE = "delete"
REWIND = "earliest_start"

# Change kinds, in the order they are applied within a batch.
LIVE_CHANGE_KINDS = (REPLACE, UPDATE, DELETE)
HISTORY_CHANGE_KINDS = (REWIND, UPDATE, REPLACE, DELETE)

BATCH, KIND, FILE, SEQ = ENVELOPE = ("__batch", "__kind", "__file", "__seq")
GOOD, FAULT = "__good", "__fault"


@dataclass(frozen=True, eq=False)
class DecodedChanges:
    """Decoded changes. ``checked`` holds every row, flagged valid in ``__good`` or with its error in ``__fault``."""

    checked: DataFrame
    is_stored: bool = False

    @property
    def good(self) -> DataFrame:
        return self.checked.where(GOOD).drop(GOOD, FAULT)

    @property
    def bad(self) -> DataFrame:
        """The rows that failed validation, with invalid cells set to null."""
        return self.checked.where(~col(GOOD))

    @property
    def rejected(self) -> DataFrame:
        """The deduplicated invalid changes, with their ``cause``, ``bad_columns`` and original ``cells`` as JSON."""
        return rename_envelope_columns(
            self.bad.select(BATCH, FILE, SEQ, KIND, f"{FAULT}.*").distinct()
        )

    def stored(self) -> DecodedChanges:
        """Checkpoint the changes so that downstream consumers do not decode them again."""
        return (
            self
            if self.is_stored
            else DecodedChanges(checkpoint(self.checked), is_stored=True)
        )


class ChangeSource(Protocol):
    """Numbered batches of changes for one table, not yet decoded."""

    def batches(self) -> list[int]:
        """Return the batch numbers in ascending order."""

    def is_empty(self) -> bool:
        """Return whether the source has no batches."""

    def between(self, after: int | None, through: int | None = None) -> ChangeSource:
        """Return the batches in the range ``(after, through]``. See :func:`filter_batch_range`."""

    def decode(self, spec: TableSpec) -> DecodedChanges:
        """Cast and validate the changes against a table spec."""


def get_change_kinds(spec: TableSpec) -> tuple[str, ...]:
    return HISTORY_CHANGE_KINDS if spec.history else LIVE_CHANGE_KINDS


def get_required_columns(spec: TableSpec, kind: str) -> list[str]:
    """Return the columns required to apply a change of this kind."""
    if not spec.history:
        return spec.business_key
    return [
        *spec.business_key,
        spec.history.end if kind == DELETE else spec.history.start,
    ]


def flag(name: str) -> str:
    """Return the name of the flag that indicates whether a change sets this column."""
    return f"__sets_{name}"


def format_unmodified_columns(spec: TableSpec) -> Column:
    """Return the comma-separated names of the columns that an update does not modify."""
    return concat_matching_names({name: ~col(flag(name)) for name in spec.values})


def arrival_order() -> Column:
    return struct(FILE, SEQ)


@built_once
def step_of(kinds: tuple[str, ...]) -> Column:
    """Build a numeric sort key that orders changes by batch, then by their kind's position in ``kinds``."""
    kind = col(KIND)
    kind_index = coalesce(
        *(when(kind == name, index) for index, name in enumerate(kinds))
    )
    return col(BATCH).cast("bigint") * len(kinds) + kind_index


def of_kind(changes: DataFrame, *kinds: str) -> DataFrame:
    return changes.where(col(KIND).isin(*kinds))


def as_single_batch(changes: DataFrame) -> DataFrame:
    return changes.withColumn(BATCH, lit(0))


def rename_envelope_columns(changes: DataFrame) -> DataFrame:
    """Rename the envelope columns to the names used in reports."""
    return changes.withColumnsRenamed(
        {BATCH: "batch_no", KIND: "kind", FILE: "file_id", SEQ: "seq"}
    )


def collect_batch_numbers(df: DataFrame, batch_column: str) -> list[int]:
    return sort_batch_numbers(
        {
            batch_number
            for (batch_number,) in df.select(col(batch_column)).distinct().collect()
        }
    )


def sort_batch_numbers(batch_numbers: Collection[int | None]) -> list[int]:
    if None in batch_numbers:
        raise InvalidRequest("changes without a batch number cannot be put in order")
    return sorted(batch_numbers)


def filter_batch_range(
    df: DataFrame, batch_column: str, after: int | None, through: int | None = None
) -> DataFrame:
    """Filter to rows with a batch number in ``(after, through]``. None leaves that side unbounded.

    Rows with a null batch number are kept so that they are rejected downstream instead of silently dropped.
    """
    batch = col(batch_column)
    if after is not None:
        df = df.where(batch.isNull() | (batch > after))
    return df if through is None else df.where(batch.isNull() | (batch <= through))
