"""Read listed files in chunks, directly from storage, inside Spark tasks.

Spark's built-in file sources list directories on one machine, skip names starting with ``_`` or ``.``, and load a file
as a single value. This module is pickled by value for the workers, so it must not import the rest of the package.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs

# Column indicating whether another chunk of the same file follows.
HAS_MORE = "__has_more"

AES_BLOCK_BYTES = 16

_LOCATION = re.compile(r"(?:([a-z][a-z0-9+.-]*://[^/]*)|file:(?=/))?(.*)", re.DOTALL)


def read_pieces(
    listings: Iterable[pa.RecordBatch], folder: str, piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per file chunk, in order, with its listing entry. A missing file produces a single null chunk.

    Each chunk of an encrypted file starts with the previous chunk's last block, which is its initialization vector.
    Storage connection and read errors fail the task, so the affected files are not wrongly rejected as invalid.
    """
    get_filesystem = cache(_get_filesystem)
    for listing in listings:
        row_indices = []
        chunks = []
        has_more_flags = []
        buffered_bytes = 0
        for row_index, file in enumerate(
            listing.select(["file_name", "cipher"]).to_pylist()
        ):
            overlap = AES_BLOCK_BYTES if file["cipher"] == "aes" else 0
            for chunk, has_more in _pieces(
                _open(folder, file["file_name"], get_filesystem), piece_bytes, overlap
            ):
                if buffered_bytes >= piece_bytes:
                    yield _with_chunks(
                        listing.take(row_indices), chunks, has_more_flags
                    )
                    row_indices = []
                    chunks = []
                    has_more_flags = []
                    buffered_bytes = 0
                row_indices.append(row_index)
                chunks.append(chunk)
                has_more_flags.append(has_more)
                buffered_bytes += len(chunk or b"")
        if row_indices:
            yield _with_chunks(listing.take(row_indices), chunks, has_more_flags)


def _open(
    folder: str,
    name: str | None,
    get_filesystem: Callable[[str | None], tuple[fs.FileSystem, str]],
) -> pa.NativeFile | None:
    """Open a path relative to ``folder``, an absolute path on its file system, or a URI. No escaping is applied."""
    if not name or "\0" in name:
        return None
    (file_store, path), (folder_store, base_path) = (
        _LOCATION.fullmatch(text).groups() for text in (name, folder)
    )
    filesystem, root = get_filesystem(file_store or folder_store)
    path = root.rstrip("/") + posixpath.join(base_path, path)
    if filesystem.get_file_info(path).is_file:
        return filesystem.open_input_file(path)
    if not folder_store and not posixpath.isdir(base_path):
        raise FileNotFoundError(f"this executor cannot see {folder}")
    return None


def _get_filesystem(store: str | None) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(f"{re.sub('^s3a:', 's3:', store)}/")
        if store
        else (fs.LocalFileSystem(), "")
    )


def _pieces(
    file: pa.NativeFile | None, piece_bytes: int, overlap: int
) -> Iterator[tuple[bytes | None, bool]]:
    if file is None:
        yield None, False
        return
    with file:
        size = file.size()
        for start in range(0, max(size - overlap, 1), piece_bytes):
            end = min(start + piece_bytes + overlap, size)
            yield file.read_at(end - start, start), end < size


def _with_chunks(
    entries: pa.RecordBatch, chunks: list[bytes | None], has_more_flags: list[bool]
) -> pa.RecordBatch:
    batch = entries.append_column("file_bytes", pa.array(chunks, pa.binary()))
    return batch.append_column(HAS_MORE, pa.array(has_more_flags))
