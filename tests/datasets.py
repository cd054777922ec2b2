"""Load test tables independently of the library, via DuckDB and as changes for the row-by-row reference models."""

import base64
import gzip
import math
import re
import zlib
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import zstandard

from instep.jobs.inputs import FEEDS, POLICY_HISTORY, TABLE_SPECS, TICKETS
from tests.helpers import NULL, SAME, assert_rows_equal, flatten_keyed_rows
from tests.models import Change, apply_history, apply_live

FILE_TARGETS = ("tickets", "policy_history")


def query_duckdb(folder, sql):
    """Run a DuckDB query over the Parquet tables in a folder and return the column names and rows."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    result = connection.execute(sql)
    return [column[0] for column in result.description], result.fetchall()


def records(folder, table):
    columns, rows = query_duckdb(folder, f"SELECT DISTINCT * FROM {table}")
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(result, folder, sql):
    columns, rows = query_duckdb(folder, sql)
    assert result.columns == columns
    assert_rows_equal(result, rows)


def read_stored_rows(folder, table):
    spec = TABLE_SPECS[table]
    return [
        (
            tuple(row[name] for name in spec.business_key),
            {name: row[name] for name in spec.values},
        )
        for row in records(folder, table)
    ]


def parse_value(text, column_type):
    """Parse a cell as the given column type. Raise ValueError if it is invalid."""

    def require(condition):
        if not condition:
            raise ValueError(text)

    def require_match(pattern):
        require(re.fullmatch(pattern, text, re.ASCII))

    base_type = column_type.spark.partition("(")[0]
    if base_type == "boolean" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    if bits := {"boolean": 15, "smallint": 15, "int": 31, "bigint": 63}.get(base_type):
        require_match(r"[+-]?\d+")
        require(-(2**bits) <= int(text) < 2**bits)
        return bool(int(text)) if base_type == "boolean" else int(text)
    if base_type == "decimal":
        require_match(r"[+-]?\d+(\.\d+)?")
        value = Decimal(text).quantize(
            Decimal(1).scaleb(-column_type.scale), ROUND_HALF_UP, Context(prec=999)
        )
        require(value.copy_abs() < 10 ** (column_type.precision - column_type.scale))
        return value
    if base_type in ("float", "double"):
        require_match(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?")
        with np.errstate(over="ignore"):
            value = float(np.float32(text) if base_type == "float" else text)
        require(math.isfinite(value))
        return value
    if base_type == "date":
        require_match(r"[1-9]\d\d\d-\d\d-\d\d")
        return date.fromisoformat(text)
    if base_type == "timestamp_ntz":
        require_match(
            r"[1-9]\d\d\d-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?Z?"
        )
        return datetime.fromisoformat(text.rstrip("Z")[:26])
    if base_type == "binary":
        require_match(r"([A-Za-z\d+/]{4})*([A-Za-z\d+/]{2}==|[A-Za-z\d+/]{3}=)?")
        return base64.b64decode(text)
    return text


def change_kinds(spec):
    return ["replace", "update", "delete"] + ["earliest_start"] * bool(spec.history)


def required_validity_columns(spec, kind):
    return ["valid_to" if kind == "delete" else "valid_from"] if spec.history else []


def read_cells(spec, columns, kind, cells, null_marker, same_marker):
    values = {}
    for name in columns:
        text = cells.get(name)
        if kind != "update" or text not in (None, same_marker):
            values[name] = (
                None
                if text in (None, null_marker)
                else parse_value(text, spec[name].type)
            )
    return values


def to_change(spec, batch, seq, kind, cells, markers, key=None):
    """Parse a row into a Change, or return None if it is invalid. If ``key`` is omitted, read it from the cells."""
    columns = (
        spec.values
        if kind in ("replace", "update")
        else required_validity_columns(spec, kind)
    )
    try:
        key = key or tuple(
            map(
                read_cells(spec, spec.business_key, kind, cells, *markers).get,
                spec.business_key,
            )
        )
        values = read_cells(spec, columns, kind, cells, *markers)
    except ValueError:
        return None
    if (
        kind not in change_kinds(spec)
        or None in key
        or None in map(values.get, required_validity_columns(spec, kind))
    ):
        return None
    return Change(batch, seq, kind, key, values)


@cache
def feed_changes(folder, table):
    """Parse a table's deduplicated feed, returning a Change for each valid row and None for each invalid row."""
    spec = TABLE_SPECS[table]
    return [
        to_change(
            spec,
            row["batch_no"],
            row["seq"],
            row["kind"],
            row,
            (NULL, SAME),
            tuple(map(row.get, spec.business_key)),
        )
        for row in records(folder, FEEDS[table])
    ]


def split_csv(text):
    cell_pattern = re.compile(
        r'(?:"((?:[^"]|"")*+)"|((?!")(?:[^,\r\n]|\r(?!\n))*+))(,|\r?\n|\Z)'
    )
    rows, row, position = [], [], 0
    while position < len(text) or row:
        match = cell_pattern.match(text, position)
        if not match:
            raise ValueError("malformed quoting")
        row.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        position = match.end()
        if match[3] != ",":
            rows += [row] if row != [""] or match[1] is not None else []
            row = []
    if len({len(row) for row in rows}) > 1:
        raise ValueError("uneven records")
    return rows


def decompress(data, codec):
    if data is None or (not data and codec != "off"):
        raise ValueError("no content")
    if codec != "zstd":
        return gzip.decompress(data) if codec == "gzip" else data
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    content = decompressor.decompress(data)
    if not decompressor.eof:
        raise ValueError("cut off")
    return content + (
        decompress(decompressor.unused_data, codec) if decompressor.unused_data else b""
    )


def read_delivered_file(entry):
    """Return a delivered file's status and its records as dicts keyed by column name."""
    if entry.kind is None:
        return "unlisted", []
    spec = (
        TABLE_SPECS[entry.target_table] if entry.target_table in FILE_TARGETS else None
    )
    if not spec or entry.kind not in change_kinds(spec):
        return "bad_entry", []
    if entry.codec not in ("off", "gzip", "zstd") or entry.cipher not in (
        "none",
        "aes",
    ):
        return "bad_entry", []
    if entry.file_bytes is None:
        return "missing", []
    try:
        rows = split_csv(
            decompress(
                entry.decrypted if entry.cipher == "aes" else entry.file_bytes,
                entry.codec,
            ).decode()
        )
    except (ValueError, OSError, EOFError, zlib.error, zstandard.ZstdError):
        return "unreadable", []
    if not rows:
        return "empty", []
    header = set(rows[0])
    reject_extra_columns = entry.kind == "replace" or (
        entry.kind == "update" and not spec.history
    )
    has_required_columns = header >= {
        *spec.business_key,
        *required_validity_columns(spec, entry.kind),
    }
    if (
        len(header) < len(rows[0])
        or not has_required_columns
        or (reject_extra_columns and header - set(spec.names))
    ):
        return "bad_header", []
    return "ok", [dict(zip(rows[0], row)) for row in rows[1:]]


@cache
def delivered_files(spark, folder):
    """Return (manifest entry, status, records, Change or None per record) per file. Spark only handles AES decoding."""
    manifest_df, blobs_df = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("batch_files", "file_blobs")
    )
    entries_df = manifest_df.join(blobs_df, "file_id", "full").selectExpr(
        "*", "try_aes_decrypt(file_bytes, aes_key, 'CBC') AS decrypted"
    )
    files = []
    for entry in entries_df.collect():
        status, rows = read_delivered_file(entry)
        markers = entry.null_marker, entry.same_marker
        changes = [
            to_change(
                TABLE_SPECS[entry.target_table],
                entry.batch_no,
                (entry.file_id, row_no),
                entry.kind,
                row,
                markers,
            )
            for row_no, row in enumerate(rows, start=1)
        ]
        files.append((entry, status, rows, changes))
    return files


def read_file_changes(spark, folder, table, strict=False):
    """Return the valid changes in a table's files. With ``strict``, stop before the first batch with errors."""
    files = [
        file for file in delivered_files(spark, folder) if file[0].target_table == table
    ]
    invalid_batches = [
        entry.batch_no
        for entry, status, _, changes in files
        if status not in ("ok", "empty") or None in changes
    ]
    cutoff_batch = min(invalid_batches) if strict and invalid_batches else math.inf
    return [
        change
        for *_, changes in files
        for change in changes
        if change and change.batch < cutoff_batch
    ]


def good_changes(data_dir, table):
    return list(filter(None, feed_changes(data_dir, table)))


def expected_history(data_dir, changes, keep_rewound_updates=False):
    versions, _ = apply_history(
        read_stored_rows(data_dir, "policy_history"), changes, keep_rewound_updates
    )
    for _, version in versions:
        for bound in ("valid_from", "valid_to"):
            version[bound] = version[bound] and version[bound].isoformat(
                " ", "microseconds"
            )
    return flatten_keyed_rows(POLICY_HISTORY, versions)


def expected_tickets(data_dir, changes):
    return flatten_keyed_rows(
        TICKETS,
        apply_live(dict(read_stored_rows(data_dir, "tickets")), changes).items(),
    )
