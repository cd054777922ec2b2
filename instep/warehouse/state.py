"""Stored table metadata, kept in a single table property so that it is committed together with the data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from instep.errors import SyncError
from instep.functions.columns import col
from instep.routing import TableName
from instep.schema import Table, TableSpec
from instep.warehouse.buckets import PARTITION
from instep.warehouse.catalog import CatalogTable

# The state is hex-encoded JSON, because Spark redacts plain-text properties that mention a column like "url" or "token".
STATE_PROPERTY = "instep.state"


@dataclass(frozen=True)
class Progress:
    """A table's sync progress: the last applied batch, completed scheduled steps, and the last numbered request.

    ``updates`` counts changes that are not tracked by batch number.
    """

    last_batch: int | None = None
    steps: Sequence[str] = ()
    request: str | None = None
    updates: int = 0


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: ``parts`` hash partitions, optionally with ``buckets``, or ``adopted`` external files.

    For a patch table, ``replaces`` lists the partitions to overwrite in the target table.
    """

    parts: int | None = None
    buckets: int | None = None
    adopted: bool = False
    replaces: Sequence[int] = ()


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A snapshot of a table taken when it was opened. Its rows cannot be read after the table is replaced."""

    name: TableName
    table: Table
    progress: Progress
    layout: Layout

    @classmethod
    def read(cls, name: TableName, entry: CatalogTable) -> StoredTable:
        encoded_state = entry.properties().get(STATE_PROPERTY)
        if encoded_state is None:
            raise SyncError(
                f"{name} has no recorded schema: it was not made by this library"
            )
        state = json.loads(bytes.fromhex(encoded_state))
        spec = TableSpec.from_dict(state.pop("spec"))
        progress = Progress(**state.pop("progress"))
        layout = Layout(**state)
        # Spark only looks up partition file sizes when the query has a partition filter.
        df = entry.rows().where(col(PARTITION) >= 0) if layout.parts else entry.rows()
        return cls(name, Table(df, spec, layout.buckets).project(), progress, layout)

    def split(self, partitions: Sequence[int]) -> tuple[Table, Table]:
        """Split the table into rows inside and outside ``partitions``. Partition pruning applies to both results."""
        # The filter can still reference the partition column even though the table's projection dropped it.
        is_selected = col(PARTITION).isin(partitions)
        return tuple(
            Table(self.table.rows.where(predicate), self.table.spec)
            for predicate in (is_selected, ~is_selected)
        )


def state_properties(
    spec: TableSpec, progress: Progress, layout: Layout
) -> dict[str, str]:
    """Serialize the schema, progress and layout as table properties for :meth:`StoredTable.read`."""
    state = {"spec": spec.to_dict(), "progress": asdict(progress), **asdict(layout)}
    return {STATE_PROPERTY: json.dumps(state).encode().hex()}
