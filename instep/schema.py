"""Table schema definitions, and the ``Table`` wrapper (a DataFrame and its schema) used by all operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame

from instep.column_types import ColumnType
from instep.errors import InvalidRequest
from instep.functions.columns import cols, quote

INTERNAL_COLUMN_PREFIX = "__"

# The string that represents null in column defaults and migration values.
NULL_LITERAL = "NULL"


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``default`` is the value, as a string, used when a load omits the column."""

    name: str
    type: ColumnType
    key: bool = False
    default: str | None = None

    def __post_init__(self) -> None:
        if self.default == NULL_LITERAL:
            object.__setattr__(self, "default", None)


@dataclass(frozen=True)
class HistoryColumns:
    """Column names for a history table's validity interval and active flag. The end is inclusive."""

    start: str = "valid_from"
    end: str = "valid_to"
    active: str = "is_active"

    @property
    def names(self) -> tuple[str, str, str]:
        return self.start, self.end, self.active

    @property
    def columns(self) -> tuple[ColumnSpec, ...]:
        timestamp_type = ColumnType("NAIVE_DATETIME")
        return (
            ColumnSpec(self.start, timestamp_type, key=True),
            ColumnSpec(self.end, timestamp_type),
            ColumnSpec(self.active, ColumnType("BOOLEAN")),
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns and its mode.

    A *live* table has one row per key. A *soft-delete* table also has a deletion flag, named by ``deleted``.
    A *history* (SCD Type 2) table has one row per version of a key, with validity columns named in ``history``.
    """

    columns: tuple[ColumnSpec, ...]
    deleted: str | None = None
    history: HistoryColumns | None = None

    def __post_init__(self) -> None:
        if not self.columns:
            raise InvalidRequest("a table needs at least one column")
        seen = set()
        for name in self.names:
            if not name or name.startswith(INTERNAL_COLUMN_PREFIX):
                raise InvalidRequest(
                    f"a column name cannot be empty or start with {INTERNAL_COLUMN_PREFIX!r}: {name!r}"
                )
            if "${" in name:
                raise InvalidRequest(
                    f"Spark would take part of the column name {name!r} for a variable"
                )
            if name.lower() in seen:
                raise InvalidRequest(
                    f"the column name {name!r} is taken (Spark ignores the case of names)"
                )
            seen.add(name.lower())
        if self.deleted:
            self.require_type(self.deleted, "boolean")
        for column in self.history.columns if self.history else ():
            self.require_type(column.name, column.type.spark)

    @classmethod
    def of(
        cls,
        columns: Mapping[str, str],
        key: Sequence[str] = (),
        *,
        defaults: Mapping[str, str] | None = None,
        deleted: str | None = None,
        history: HistoryColumns | None = None,
    ) -> TableSpec:
        """Build a table spec, e.g. ``TableSpec.of({"id": "LONG", "price": "DECIMAL(9,2)"}, key=["id"])``."""
        defaults = defaults or {}
        if unknown_columns := sorted({*key, *defaults} - set(columns)):
            raise InvalidRequest(f"no such columns: {unknown_columns}")
        column_specs = (
            ColumnSpec(
                name, ColumnType.of(declaration), name in key, defaults.get(name)
            )
            for name, declaration in columns.items()
        )
        return cls(tuple(column_specs), deleted, history)

    @classmethod
    def from_dict(cls, spec_dict: Mapping[str, Any]) -> TableSpec:
        """Deserialize a spec in the :meth:`to_dict` format. Only ``columns`` is required."""
        history = spec_dict.get("history")
        return cls.of(
            **{
                **spec_dict,
                "history": None if history is None else HistoryColumns(**history),
            }
        )

    def to_dict(self) -> dict[str, Any]:
        """Return the schema as a JSON-serializable dict for table properties and requests."""
        return {
            "columns": self.declarations,
            "key": self.key,
            "defaults": {
                column.name: column.default
                for column in self.columns
                if column.default is not None
            },
            "deleted": self.deleted,
            "history": asdict(self.history) if self.history else None,
        }

    def __getitem__(self, name: str) -> ColumnSpec:
        for column in self.columns:
            if column.name == name:
                return column
        raise InvalidRequest(f"no such column: {name!r}")

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def declarations(self) -> dict[str, str]:
        return {column.name: str(column.type) for column in self.columns}

    @property
    def key(self) -> list[str]:
        return [column.name for column in self.columns if column.key]

    @property
    def business_key(self) -> list[str]:
        """The columns that identify a source row: the primary key, excluding a history table's start column."""
        return [
            name for name in self.key if not self.history or name != self.history.start
        ]

    @property
    def values(self) -> list[str]:
        """The columns that are not part of the business key."""
        key = self.business_key
        return [name for name in self.names if name not in key]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for ``spark.read.schema``."""
        return ", ".join(
            f"{quote(column.name)} {column.type.spark}" for column in self.columns
        )

    def require_key(self) -> list[str]:
        if not self.business_key:
            raise InvalidRequest(
                "changes cannot be applied to a table without a primary key"
            )
        return self.business_key

    def require_history(self) -> HistoryColumns:
        if not self.history:
            raise InvalidRequest("the table keeps no history")
        return self.history

    def require_type(self, name: str, spark_type: str) -> None:
        if self[name].type.spark != spark_type:
            raise InvalidRequest(
                f"the column {name!r} must be {spark_type}, not {self[name].type}"
            )

    def with_columns(self, columns: Iterable[ColumnSpec]) -> TableSpec:
        """Return a spec with the given columns. The table mode is cleared if a column it requires is missing."""
        columns = tuple(columns)
        names = {column.name for column in columns}
        keeps_history = self.history and names.issuperset(self.history.names)
        return TableSpec(
            columns,
            self.deleted if self.deleted in names else None,
            self.history if keeps_history else None,
        )

    def plus(self, *columns: ColumnSpec) -> TableSpec:
        return self.with_columns(self.columns + columns)

    def without(self, *names: str) -> TableSpec:
        dropped_columns = [self[name] for name in names]
        return self.with_columns(
            column for column in self.columns if column not in dropped_columns
        )

    def with_types(self, types: Mapping[str, str]) -> TableSpec:
        retyped_columns = {
            name: ColumnSpec(name, ColumnType.of(types[name]), self[name].key)
            for name in types
        }
        return self.with_columns(
            retyped_columns.get(column.name, column) for column in self.columns
        )

    def with_key(self, key: Sequence[str]) -> TableSpec:
        key_columns = [self[name] for name in key]
        return self.with_columns(
            replace(column, key=column in key_columns) for column in self.columns
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A DataFrame and its table spec.

    ``buckets`` is the bucket count, set only while the rows are hash bucketed by key. Changes are then shuffled
    to match, and the result is written to the same buckets, so the table itself is never shuffled.
    """

    rows: DataFrame
    spec: TableSpec
    buckets: int | None = None

    def with_rows(self, df: DataFrame) -> Table:
        return replace(self, rows=df)

    def plus(self, df: DataFrame) -> Table:
        return Table(self.rows.unionByName(df), self.spec)

    def where(self, condition: Column | str) -> Table:
        return self.with_rows(self.rows.where(condition))

    def project(
        self,
        expressions: dict[str, Column] | None = None,
        spec: TableSpec | None = None,
    ) -> Table:
        """Add or replace columns from ``expressions``, then select those in ``spec`` (default: the current spec)."""
        df = self.rows.withColumns(expressions) if expressions else self.rows
        spec = spec or self.spec
        return replace(self, rows=df.select(*cols(spec.names)), spec=spec)
