"""Spark catalog operations and SQL helpers used by the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from instep.functions.cells import parse_literal
from instep.functions.columns import quote
from instep.schema import ColumnSpec
from instep.session import evaluate

# The dollar sign is escaped because Spark would otherwise substitute ${...} inside a literal.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def sql_string(text: str) -> str:
    return "'" + text.translate(_STRING_ESCAPES) + "'"


@dataclass(frozen=True)
class CatalogTable:
    """A reference to a catalog table, which may not exist yet."""

    spark: SparkSession
    database: str
    table: str

    def __str__(self) -> str:
        return f"{quote(self.database)}.{quote(self.table)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def rows(self) -> DataFrame:
        return self.spark.table(str(self))

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self}").collect())

    def create_database(self, location: str | None) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(self.database)} {location_clause(location)}"
        )

    def create(
        self,
        columns_ddl: str,
        layout_ddl: str = "",
        properties: Mapping[str, str] | None = None,
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE {self} ({columns_ddl}) USING parquet {layout_ddl} {_tblproperties_clause(properties)}"
        )

    def set_properties(self, properties: Mapping[str, str]) -> None:
        self.spark.sql(f"ALTER TABLE {self} SET {_tblproperties_clause(properties)}")

    def add_columns(self, columns: Sequence[ColumnSpec]) -> None:
        """Add columns to the table. Spark fills in their defaults when reading files that lack them."""
        self.spark.sql(
            f"ALTER TABLE {self} ADD COLUMNS ({', '.join(map(self._definition, columns))})"
        )

    def append(self, df: DataFrame) -> None:
        df.write.insertInto(str(self))

    def overwrite_partition(self, column: str, value: str, df: DataFrame) -> None:
        self.spark.sql(
            f"INSERT OVERWRITE {self} PARTITION ({column} = {sql_string(value)}) TABLE {{rows}}",
            rows=df,
        )

    def add_partitions(self, column: str, values: Sequence[str | int]) -> None:
        if values:
            self.spark.sql(
                f"ALTER TABLE {self} ADD IF NOT EXISTS {' '.join(_partition_clauses(column, values))}"
            )

    def drop_partitions(self, column: str, values: Sequence[str | int]) -> None:
        if values:
            self.spark.sql(
                f"ALTER TABLE {self} DROP IF EXISTS {', '.join(_partition_clauses(column, values))}"
            )

    def rename(self, target: CatalogTable) -> None:
        self.spark.sql(f"ALTER TABLE {self} RENAME TO {target}")

    def drop(self) -> None:
        """Drop the table if it exists. Data files are deleted for managed tables, but never for external tables."""
        if self.exists():
            self.spark.sql(f"DROP TABLE {self}")

    def _definition(self, column: ColumnSpec) -> str:
        definition = f"{quote(column.name)} {column.type.spark}"
        if column.default is None:
            return definition
        default_text = evaluate(
            self.spark,
            parse_literal(self.spark, column.default, column.type).cast("string"),
        )
        return f"{definition} DEFAULT CAST({sql_string(default_text)} AS {column.type.spark})"


def location_clause(path: str | None) -> str:
    return f"LOCATION {sql_string(path)}" if path else ""


def clustered_by_clause(key_columns: Sequence[str], num_buckets: int | None) -> str:
    return (
        f"CLUSTERED BY ({', '.join(map(quote, key_columns))}) INTO {num_buckets} BUCKETS"
        if num_buckets
        else ""
    )


def _partition_clauses(column: str, values: Sequence[str | int]) -> list[str]:
    return [f"PARTITION ({column} = {sql_string(str(value))})" for value in values]


def _tblproperties_clause(properties: Mapping[str, str] | None) -> str:
    pairs = [
        f"{sql_string(name)} = {sql_string(value)}"
        for name, value in (properties or {}).items()
    ]
    return f"TBLPROPERTIES ({', '.join(pairs)})" if pairs else ""
