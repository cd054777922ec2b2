"""Stream a CSV file into Arrow tables of strings, keeping only one block in memory at a time.

Parsing is delegated to Arrow, which is too lenient for change files: it accepts unclosed quotes, treats a bare carriage
return as a record terminator, and strips a byte order mark. It is therefore only given complete, validated records.
This module is pickled by value for the workers, so it must not import the rest of the package.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

# Codec names supported in a file listing, mapped to functions that open a decompressed stream.
CODECS = {
    "off": lambda stream: stream,
    "gzip": lambda stream: gzip.GzipFile(fileobj=stream),
    "zstd": lambda stream: pa.CompressedInputStream(stream, "zstd"),
}

# Exceptions raised when reading a corrupt or malformed file.
READ_ERRORS = (OSError, EOFError, zlib.error, ValueError)

BLOCK_BYTES = 1 << 20

# Close to Spark's row size limit. Without a cap, an unclosed quote would load the rest of the file into memory.
_MAX_RECORD_BYTES = 1 << 30

# Quoting only begins at the start of a field. The first alternatives in _CELLS and _COMPLETE_RECORDS are fast paths.
_QUOTED_FIELD = rb'(?<![^,\n])(?:"[^"]*+")++(?!")'
_CELLS = (
    rb'(?:(?<![^,\n])(?:"[^"]*+",)++|[^"\n]++|%s(?=,|\r?\n)|(?<=[^,\n])")*+'
    % _QUOTED_FIELD
)
_COMPLETE_RECORDS = re.compile(rb'(?:[^"]*\n|%s\n)*+' % _CELLS)
_FIRST_RECORD = re.compile(rb"(?:\r?\n)*+%s" % _CELLS)
_TEXT_AFTER_QUOTE = re.compile(rb"%s%s(?:[^\r]|\r[^\n])" % (_CELLS, _QUOTED_FIELD))
_BARE_CARRIAGE_RETURN = re.compile(rb"\r(?!\n)")
_INVALID_UTF8_BYTE = b"\xff"


def read_tables(
    chunks: Iterable[bytes | None], codec: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Yield all records, header first, as tables with equal column counts. A null chunk means decryption failed."""
    stream = io.BufferedReader(_ChunkStream(chunks))
    if codec != "off" and not stream.peek(1):
        raise EOFError("the compressed stream has no bytes")
    num_columns = None
    for records in _iter_record_blocks(CODECS[codec](stream), block_bytes):
        if (
            first_record := _FIRST_RECORD.match(records)[0]
            .replace(b"\r\n", b"")
            .strip(b"\n")
        ):
            table = _parse_records(records, most_cells=first_record.count(b",") + 1)
            num_columns = num_columns or table.num_columns
            if table.num_columns != num_columns:
                raise ValueError(
                    f"a record has {table.num_columns} cells, the header {num_columns}"
                )
            yield table


def _iter_record_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    """Yield blocks that end on a record boundary. The read size doubles within a long record to keep runtime linear."""
    buffer = b""
    while block := stream.read(max(block_bytes, len(buffer))):
        if buffer:
            end = _COMPLETE_RECORDS.match(buffer).end()
            yield buffer[:end]
            buffer = buffer[end:]
            if _TEXT_AFTER_QUOTE.match(buffer) or len(buffer) > _MAX_RECORD_BYTES:
                raise ValueError(
                    "a quote does not end its cell, or a record is longer than a gigabyte"
                )
        buffer += block
    buffer += b"\r\n"
    if not _COMPLETE_RECORDS.fullmatch(buffer):
        raise ValueError("a quote is not closed at the end of its cell")
    yield buffer


def _parse_records(records: bytes, most_cells: int) -> pa.Table:
    records.decode()
    masked, bare_cr_count = _BARE_CARRIAGE_RETURN.subn(_INVALID_UTF8_BYTE, records)
    table = csv.read_csv(
        pa.BufferReader(b"\n" + masked),
        csv.ReadOptions(
            use_threads=False,
            block_size=len(masked) + 1,
            autogenerate_column_names=True,
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            check_utf8=False,
            column_types={f"f{n}": pa.string() for n in range(most_cells)},
        ),
    )
    if bare_cr_count:
        return pa.table(
            [
                pc.replace_substring(column, _INVALID_UTF8_BYTE, b"\r")
                for column in table.columns
            ],
            table.schema,
        )
    return table


class _ChunkStream(io.RawIOBase):
    """A readable stream over consecutive byte chunks."""

    def __init__(self, chunks: Iterable[bytes | None]) -> None:
        self._pieces = iter(chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        for chunk in self._pieces:
            if chunk is None:
                raise ValueError("the file cannot be decrypted")
            self._current = io.BytesIO(chunk)
            if chunk:
                break
        return self._current.readinto(buffer)
