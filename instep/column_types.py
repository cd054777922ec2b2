"""Logical column types declared by sources, and their mapping to destination storage types."""

from __future__ import annotations

import re
from dataclasses import dataclass

from instep.errors import InvalidRequest

# Logical types without parameters, mapped to (storage type, Spark type).
FIXED_TYPES = {
    "BOOLEAN": ("BOOL", "boolean"),
    "SHORT": ("SMALLINT", "smallint"),
    "INT": ("INT", "int"),
    "LONG": ("BIGINT", "bigint"),
    "FLOAT": ("FLOAT", "float"),
    "DOUBLE": ("DOUBLE", "double"),
    "NAIVE_DATE": ("DATE", "date"),
    "NAIVE_DATETIME": ("DATETIME(6)", "timestamp_ntz"),
    "UTC_DATETIME": ("DATETIME(6)", "timestamp_ntz"),
    "BINARY": ("BLOB", "binary"),
    "JSON": ("JSON", "string"),
}

# Logical types that are stored as text, and the maximum size in bytes of each text storage type.
TEXT_TYPES = ("STRING", "XML", "UNSPECIFIED")
TEXT_TYPE_MAX_BYTES = {
    "TINYTEXT": 255,
    "TEXT": 65535,
    "MEDIUMTEXT": 16777215,
    "LONGTEXT": 2147483647,
}
LARGEST_TEXT_TYPE = "LONGTEXT"

# Decimal limits: the default precision, the maximum stored scale, and Spark's maximum precision.
DEFAULT_PRECISION = 10
MAX_SCALE = 30
MAX_SPARK_PRECISION = 38

_TYPE_DECLARATION_PATTERN = re.compile(r"([A-Z_]+)(?:\((\d+)(?:, ?(\d+))?\))?")


@dataclass(frozen=True)
class ColumnType:
    """A logical type with its parameters, such as ``LONG``, ``DECIMAL(14,2)`` or ``STRING(200)``."""

    logical: str
    precision: int | None = None
    scale: int | None = None
    byte_length: int | None = None

    @classmethod
    def of(cls, declaration: str) -> ColumnType:
        """Parse a type declaration, defaulting missing decimal parameters and capping the scale."""
        match = _TYPE_DECLARATION_PATTERN.fullmatch(declaration)
        logical, first_param, second_param = (
            match.groups() if match else (None, None, None)
        )
        if logical == "DECIMAL":
            return cls(
                logical,
                precision=int(first_param or DEFAULT_PRECISION),
                scale=min(int(second_param or 0), MAX_SCALE),
            )
        if logical in TEXT_TYPES and second_param is None:
            return cls(logical, byte_length=int(first_param or 0) or None)
        if logical in FIXED_TYPES and first_param is None:
            return cls(logical)
        raise InvalidRequest(f"{declaration!r} is not a column type")

    def __str__(self) -> str:
        if self.logical == "DECIMAL":
            return f"DECIMAL({self.precision},{self.scale})"
        return (
            f"{self.logical}({self.byte_length})" if self.byte_length else self.logical
        )

    @property
    def stored(self) -> str:
        """The storage type. Two declarations with the same storage type need no conversion."""
        if self.logical in FIXED_TYPES:
            return FIXED_TYPES[self.logical][0]
        if self.logical == "DECIMAL":
            return str(self)
        candidates = (
            text_type
            for text_type, max_bytes in TEXT_TYPE_MAX_BYTES.items()
            if self.byte_length and self.byte_length <= max_bytes
        )
        return next(candidates, LARGEST_TEXT_TYPE)

    @property
    def spark(self) -> str:
        """The Spark type. Decimals that Spark cannot represent are kept as strings to avoid precision loss."""
        if self.logical in FIXED_TYPES:
            return FIXED_TYPES[self.logical][1]
        if (
            self.logical == "DECIMAL"
            and 1 <= self.precision <= MAX_SPARK_PRECISION
            and self.scale <= self.precision
        ):
            return str(self).lower()
        return "string"

    @property
    def described(self) -> ColumnType:
        """The type reported by the destination, which reflects only what the storage type preserves."""
        if self.logical in TEXT_TYPES:
            return ColumnType("STRING", byte_length=TEXT_TYPE_MAX_BYTES[self.stored])
        return ColumnType("NAIVE_DATETIME") if self.logical == "UTC_DATETIME" else self
