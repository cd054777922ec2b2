"""Parse the raw bytes of change files into CSV records inside Spark tasks.

Spark's built-in CSV source is unsuitable: it infers the codec from the file name, cannot read decrypted bytes,
and applies one header to all files in a scan. This module is pickled by value for the workers, so it must not
import anything from the package except :mod:`csv_text`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from instep.sources.csv_text import BLOCK_BYTES, READ_ERRORS, read_tables

# Columns that describe an input file chunk, and columns that report the file's status.
CODEC = "__codec"
CONTENT = "__content"
IS_LAST = "__is_last"
STATUS, DETAIL = "__status", "__detail"

# Number of consecutive records from a file that stay together when repartitioning.
CHUNK_ROWS = 4096

_PARTS_PER_BATCH = 512


class HeaderRule(NamedTuple):
    """Header validation rules: table columns, required columns per change kind, and kinds that reject unknown ones."""

    columns: Sequence[str]
    needed: Mapping[str, Sequence[str]]
    closed_kinds: Sequence[str]

    def objection(self, header: list[str], kind: str) -> str | None:
        names = set(header)
        if len(names) < len(header):
            return "the header repeats a name"
        if missing := [name for name in self.needed[kind] if name not in names]:
            return f"the header lacks {missing}"
        if kind in self.closed_kinds and (
            unknown := sorted(names.difference(self.columns))
        ):
            return f"the table lacks {unknown}"
        return None


class FileStatus(NamedTuple):
    status: str
    detail: str | None = None


def parse_file(
    chunks: Iterable[bytes | None], codec: str, kind: str, rule: HeaderRule
) -> Iterator[pa.Table | FileStatus]:
    """Incrementally yield a file's records using the target table's column names, followed by the file's status."""
    header = header_error = None
    try:
        for table in read_tables(chunks, codec):
            if header is None:
                header, table = [
                    column[0].as_py() for column in table.columns
                ], table.slice(1)
                header_error = rule.objection(header, kind)
            if not header_error:
                yield table.rename_columns(header).select(
                    [name for name in header if name in rule.columns]
                )
    except READ_ERRORS as error:
        yield FileStatus("unreadable", str(error))
    else:
        yield (
            FileStatus("bad_header", header_error)
            if header_error
            else FileStatus("ok" if header else "empty")
        )


def split_files(
    batches: Iterable[pa.RecordBatch], rule: HeaderRule
) -> Iterator[pa.RecordBatch]:
    """Yield each file's records, numbered from 1 in ``__seq``, plus one status row per file.

    Files are read in a single pass, so a large file may fail after some records have been emitted. In that case, its
    status row has the ``__seq`` of the last emitted record. Files that already have a status are not read. Every row
    inherits its file's metadata columns.
    """
    output = _OutputBuffer(rule.columns)
    for metadata, entry, chunks in _iter_files(batches):
        status, row_count = entry[STATUS], 0
        for result in (
            [FileStatus(status)]
            if status
            else parse_file(chunks, entry[CODEC], entry["__kind"], rule)
        ):
            if isinstance(result, FileStatus):
                output.add_verdict(
                    metadata,
                    result,
                    row_count if row_count and result.status != "ok" else None,
                )
            else:
                output.add_records(metadata, result, row_count + 1)
                row_count += len(result)
            if output.is_full:
                yield from output.flush()
    yield from output.flush()


def _iter_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, dict, Iterator[bytes | None]]]:
    """Yield each file's metadata, read options and chunk iterator. The iterator is only valid until the next file."""

    def iter_all_chunks() -> Iterator[tuple[pa.RecordBatch, dict, bytes | None]]:
        for batch in batches:
            metadata = batch.drop_columns([STATUS, CODEC, CONTENT, IS_LAST])
            for row_index, entry in enumerate(
                batch.select([STATUS, CODEC, IS_LAST, "__kind"]).to_pylist()
            ):
                yield metadata.slice(row_index, 1), entry, batch[CONTENT][
                    row_index
                ].as_py()

    def iter_remaining_chunks(entry: dict) -> Iterator[bytes | None]:
        while not entry[IS_LAST]:
            _, entry, chunk = next(chunks)
            yield chunk

    chunks = iter_all_chunks()
    for metadata, entry, first_chunk in chunks:
        remaining_chunks = iter_remaining_chunks(entry)
        yield metadata, entry, chain([first_chunk], remaining_chunks)
        for _ in remaining_chunks:
            pass


class _OutputBuffer:
    """Buffers the records and status rows of many small files into a few Arrow batches."""

    def __init__(self, columns: Sequence[str]) -> None:
        self._no_texts = pa.schema(
            dict.fromkeys([STATUS, DETAIL, *columns], pa.string())
        ).empty_table()
        self._records = []
        self._verdicts = []
        self._bytes = 0

    @property
    def is_full(self) -> bool:
        return self._bytes >= BLOCK_BYTES or len(self._verdicts) >= _PARTS_PER_BATCH

    def add_records(
        self, metadata: pa.RecordBatch, cells: pa.Table, start_seq: int
    ) -> None:
        self._records.append(
            (metadata, cells, np.arange(start_seq, start_seq + len(cells)))
        )
        self._bytes += cells.get_total_buffer_size()

    def add_verdict(
        self, metadata: pa.RecordBatch, file_status: FileStatus, seq: int | None
    ) -> None:
        self._verdicts.append((metadata, *file_status, seq))

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self._records:
            files, cells, seqs = zip(*self._records, strict=True)
            file_indices = np.repeat(np.arange(len(files)), list(map(len, cells)))
            yield from self._rows(
                pa.Table.from_batches(files).take(file_indices),
                np.concatenate(seqs),
                cells,
            )
        if self._verdicts:
            files, statuses, details, seqs = zip(*self._verdicts, strict=True)
            status_table = pa.table({STATUS: statuses, DETAIL: details})
            yield from self._rows(pa.Table.from_batches(files), seqs, [status_table])
        self._records, self._verdicts, self._bytes = [], [], 0

    def _rows(
        self, metadata: pa.Table, seqs: Sequence, string_tables: Sequence[pa.Table]
    ) -> list[pa.RecordBatch]:
        combined = pa.concat_tables(
            [self._no_texts, *string_tables], promote_options="default"
        )
        columns = [*metadata.columns, pa.array(seqs, pa.int64()), *combined.columns]
        return (
            pa.table(columns, [*metadata.column_names, "__seq", *combined.column_names])
            .combine_chunks()
            .to_batches()
        )
