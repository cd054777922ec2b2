"""Qualified table names and routing from source tables to destination tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from instep.errors import InvalidRequest

SCHEMA_SEPARATOR = "__"


class TableName(NamedTuple):
    database: str
    table: str

    @classmethod
    def parse(cls, qualified_name: str) -> TableName:
        """Parse a name of the form ``database.table``."""
        database, _, table = qualified_name.partition(".")
        if not database or not table:
            raise InvalidRequest(
                f"{qualified_name!r} is not of the form database.table"
            )
        return cls(database, table)

    def __str__(self) -> str:
        return f"{self.database}.{self.table}"

    def sibling(self, table: str) -> TableName:
        return TableName(self.database, table)


@dataclass(frozen=True)
class Routing:
    """Rules for mapping source tables to destination tables.

    If ``database`` is set, all tables are written to it as ``<schema>__<table>``. Otherwise, each source schema
    maps to the database given in ``mapping``, defaulting to the schema's name.
    """

    database: str | None = None
    mapping: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, database: str | None = None, mapping: str = "") -> Routing:
        """Build routing rules from a ``schema=database;schema=database`` mapping string. Names are trimmed."""
        database_by_schema = {}
        for entry in filter(None, mapping.split(";")):
            names = [name.strip() for name in entry.split("=")]
            if len(names) != 2 or not all(names):
                raise InvalidRequest(f"{entry!r} is not one schema=database pair")
            database_by_schema[names[0]] = names[1]
        return cls(database or None, database_by_schema)

    def name(self, schema: str, table: str) -> TableName:
        if self.database:
            return TableName(self.database, f"{schema}{SCHEMA_SEPARATOR}{table}")
        return TableName(self.mapping.get(schema, schema), table)
