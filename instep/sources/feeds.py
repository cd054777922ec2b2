"""Change feeds and full extracts provided as tables of string columns."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from instep.changes import (
    BATCH,
    FILE,
    KIND,
    REPLACE,
    SEQ,
    DecodedChanges,
    collect_batch_numbers,
    filter_batch_range,
    get_change_kinds,
    get_required_columns,
)
from instep.errors import InvalidRequest
from instep.functions.columns import col, typed_null
from instep.schema import TableSpec
from instep.sources.decode import NULL_MARKER, SAME_MARKER, decode_cells


@dataclass(frozen=True, eq=False)
class Feed:
    """A change feed whose rows have a sequence number, batch number, change kind, typed key and string values.

    Columns are matched by name. A column missing from the feed is treated as omitted in every row, and columns
    not in the target table are ignored. Rows with the same sequence number are redelivered duplicates.
    """

    rows: DataFrame
    null_marker: str = "~null~"
    same_marker: str = "~same~"
    seq_column: str = "seq"
    batch_column: str = "batch_no"
    kind_column: str = "kind"

    @classmethod
    def from_extract(cls, df: DataFrame, **options: str) -> Feed:
        """Create a feed from a full extract, treating every row as a replace with no batch number."""
        changes_df = df.withColumns({BATCH: typed_null("int"), KIND: lit(REPLACE)})
        return cls(changes_df, batch_column=BATCH, kind_column=KIND, **options)

    def batches(self) -> list[int]:
        return collect_batch_numbers(self.rows, self.batch_column)

    def is_empty(self) -> bool:
        return self.rows.isEmpty()

    def between(self, after: int | None, through: int | None = None) -> Feed:
        return replace(
            self, rows=filter_batch_range(self.rows, self.batch_column, after, through)
        )

    def of_kind(self, kind: str) -> Feed:
        """Filter to one change kind. Making the kind a literal lets Spark prune unused columns from the scan."""
        filtered_df = self.rows.where(col(self.kind_column) == kind)
        return replace(self, rows=filtered_df.withColumn(self.kind_column, lit(kind)))

    def decode(self, spec: TableSpec) -> DecodedChanges:
        self._require_needed_columns(spec)
        column_exprs = {
            BATCH: col(self.batch_column).cast("int"),
            KIND: col(self.kind_column),
            FILE: typed_null("bigint"),
            SEQ: col(self.seq_column).cast("bigint"),
            NULL_MARKER: lit(self.null_marker),
            SAME_MARKER: lit(self.same_marker),
        }
        source_types = dict(self.rows.dtypes)
        key_columns = spec.business_key
        for name in spec.names:
            target_type = spec[name].type.spark if name in key_columns else "string"
            if source_types.get(name) != target_type:
                column_exprs[name] = (
                    col(name).try_cast(target_type)
                    if name in source_types
                    else typed_null(target_type)
                )
        return DecodedChanges(
            decode_cells(self.rows.withColumns(column_exprs), spec, typed=key_columns)
        )

    def _require_needed_columns(self, spec: TableSpec) -> None:
        """Reject the entire feed if it is missing a key or bound column that its rows require."""
        for kind in get_change_kinds(spec):
            missing = [
                name
                for name in get_required_columns(spec, kind)
                if name not in self.rows.columns
            ]
            if missing and not self.of_kind(kind).rows.isEmpty():
                raise InvalidRequest(f"{kind} changes need the columns {missing}")
