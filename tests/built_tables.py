"""Generate small source tables that cover edge cases. All values, keys and corruption are synthetic.

Every table has nulls and extreme values. One hot key accounts for a third of each feed, rows are redelivered, and batch
numbers have gaps. The first two batches are clean; later ones contain invalid rows and corrupt or missing files.
"""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from instep.jobs.inputs import FEEDS, TABLE_SPECS, build_feed_schema
from instep.session import create_local_df
from instep.sources.files import BLOB_SCHEMA, LISTING_SCHEMA
from tests.change_files import COMPRESSORS, AES_KEY, encrypt
from tests.datasets import (
    FILE_TARGETS,
    change_kinds,
    required_validity_columns,
    parse_value,
)
from tests.helpers import NULL, SAME

NUM_KEYS = 300
BATCHES = [-2, 0, 3, 5, 40]
CLEAN_BATCHES = BATCHES[:2]
CATALOG_SCHEMA = "table_id bigint, col_name string, col_no int, is_key boolean, num_precision int, num_scale int, byte_length int"

SAMPLE_CELLS = {
    "boolean": ["true", "TRUE", "7", "False"],
    "smallint": ["-32768", "+007"],
    "int": ["2147483647", "-1", "0"],
    "bigint": ["0", "1", "17", "-9223372036854775808"],
    "decimal": ["0.5", "-99.995", "12345.6789"],
    "float": ["0.25", "-1e3"],
    "double": ["0.1", "2E-300"],
    "date": ["1000-01-01", "2024-02-29"],
    "binary": ["", "AAH/"],
    "string": ["", "a", "A", "a ", "é", "12", 'x,"y"\r\n\\'],
}


class _DataGenerator:
    """Generates rows for all tables from a single seeded random number generator."""

    def __init__(self, spark):
        self.spark, self.rng = spark, random.Random(21)

    def key(self, spec, key_id=None):
        if key_id is None:
            key_id = (
                0
                if self.rng.random() < 1 / 3
                else int(NUM_KEYS * 1.1 * self.rng.random() ** 4)
            )
        return [key_id, self.rng.choice(["é", "É", "é "])][: len(spec.business_key)]

    def text(self, column_type, batch_idx):
        if column_type.spark != "timestamp_ntz":
            return self.rng.choice(SAMPLE_CELLS[column_type.spark.partition("(")[0]])
        recent = datetime(2025, 3, 1, 2, 30) + timedelta(
            days=8 * batch_idx + self.rng.randint(-9, 9) - 300 * (batch_idx < 0)
        )
        return self.rng.choices(
            [recent, datetime(1000, 1, 1), datetime.max], [400, 1, 1]
        )[0].isoformat()

    def cell(self, spec, name, kind, batch, markers):
        if batch not in CLEAN_BATCHES and self.rng.random() < 0.01:
            return " 1"
        if name in required_validity_columns(spec, kind) or self.rng.random() < 0.5:
            return self.text(spec[name].type, BATCHES.index(batch))
        return self.rng.choices(markers, [1, 9 * (kind == "update")])[0]

    def kind(self, spec):
        return self.rng.choices(
            change_kinds(spec), [5, 20, 1, 1][: len(change_kinds(spec))]
        )[0]

    def stored(self, spec):
        def generate_value(name):
            is_null = name not in spec.key and self.rng.random() < 0.2
            return (
                None
                if is_null
                else parse_value(self.text(spec[name].type, -1), spec[name].type)
            )

        key_ids = [*range(NUM_KEYS), *[0] * 20, *range(0, NUM_KEYS, 3)]
        rows = [
            (*self.key(spec, key_id), *map(generate_value, spec.values))
            for key_id in key_ids
        ]
        return list(
            {
                tuple(row[spec.names.index(name)] for name in spec.key): row
                for row in rows
            }.values()
        )

    def feed(self, spec):
        rows = []
        for seq in self.rng.sample(range(-(10**12), 10**12), 1500):
            batch, kind = self.rng.choice(BATCHES), self.kind(spec)
            cells = [
                self.cell(spec, name, kind, batch, [NULL, SAME]) for name in spec.values
            ]
            rows.append((seq, batch, kind, *self.key(spec), *cells))
        null_rows = [
            (10**12 + n, BATCHES[-1], kind, *[None] * len(spec.names))
            for n, kind in enumerate(["update", "?"])
        ]
        return rows + rows[::7] + null_rows

    def file(self, target, batch):
        """Generate a change file, returning its listing entry (without a file ID) and its content."""
        spec = TABLE_SPECS[target]
        markers = self.rng.choice([[NULL, SAME], ["\\N", "-"]])
        kind = self.kind(spec)
        codec = self.rng.choice(list(COMPRESSORS))
        aes_key = self.rng.choice([None, AES_KEY])
        columns = [
            name
            for name in spec.values
            if name in required_validity_columns(spec, kind) or self.rng.random() < 0.7
        ]
        self.rng.shuffle(columns)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=self.rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerow([*columns, *spec.business_key])
        for _ in range(self.rng.choice([0, 1, 30])):
            writer.writerow(
                [
                    *(self.cell(spec, name, kind, batch, markers) for name in columns),
                    *self.key(spec),
                ]
            )
        content = COMPRESSORS[codec](buffer.getvalue().encode())
        content = encrypt(self.spark, content) if aes_key else content
        if batch not in CLEAN_BATCHES:
            content = self.rng.choices(
                [content, content[: len(content) // 2], b"", None], [6, 1, 1, 1]
            )[0]
        return (
            batch,
            target,
            kind,
            "changes.gz",
            codec,
            "aes" if aes_key else "none",
            aes_key,
            *markers,
        ), content


def build_tables(spark, folder):
    def write_parquet(name, schema, rows):
        pq.write_table(
            create_local_df(spark, schema, rows).toArrow(), folder / f"{name}.parquet"
        )

    generator = _DataGenerator(spark)
    for table, spec in TABLE_SPECS.items():
        write_parquet(table, spec.ddl, generator.stored(spec))
    for table, feed in FEEDS.items():
        write_parquet(
            feed, build_feed_schema(table), generator.feed(TABLE_SPECS[table])
        )
    upserts = [
        (seq, *cells)
        for seq, _, kind, *cells in generator.feed(TABLE_SPECS["accounts"])
        if kind in ("replace", "?")
    ]
    write_parquet(
        "account_extract",
        build_feed_schema("accounts").replace("batch_no int, kind string, ", ""),
        upserts,
    )

    files = [
        generator.file(target, batch)
        for target in FILE_TARGETS
        for batch in BATCHES * 8
    ]
    blobs = [
        (file_id, content)
        for file_id, (_, content) in enumerate(files)
        if content is not None
    ]
    write_parquet(
        "batch_files",
        LISTING_SCHEMA,
        [(file_id, *entry) for file_id, (entry, _) in enumerate(files)],
    )
    write_parquet("file_blobs", BLOB_SCHEMA, [*blobs, (-1, b"unlisted")])

    columns = [
        (1, "id", 1, True, None, None, None),
        (1, "a.b", 2, False, 65, 31, 0),
        (2, "ID", 1, False, 0, 2, 256),
    ]
    stored = [
        (*column, db_type)
        for column, db_type in zip(columns, ["BIGINT", "DECIMAL", "ENUM"], strict=True)
    ]
    requested = [
        (*column, "shop", f"t{column[0]}", "DECIMAL")
        for column in [*columns, (3, *columns[0][1:])]
    ]
    write_parquet("stored_columns", f"{CATALOG_SCHEMA}, db_type string", stored)
    write_parquet(
        "requested_columns",
        f"{CATALOG_SCHEMA}, src_schema string, src_table string, logical_type string",
        requested,
    )

    line_items = [(n // 4, n % 4, n % 50 or None, n % 7) for n in range(400)]
    write_parquet(
        "lineitem",
        "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_suppkey bigint",
        line_items + line_items[:2],
    )
