"""Change files: CSV with a header, optionally compressed, then optionally encrypted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    concat_ws,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    octet_length,
    overlay,
    struct,
    substring,
    try_aes_decrypt,
    when,
)
from pyspark.sql.types import StructType

from instep.changes import (
    BATCH,
    FAULT,
    FILE,
    GOOD,
    KIND,
    REPLACE,
    SEQ,
    UPDATE,
    DecodedChanges,
    collect_batch_numbers,
    filter_batch_range,
    get_change_kinds,
    get_required_columns,
)
from instep.functions.columns import col, cols, is_true, typed_null, quote
from instep.operators.skew import Lookup
from instep.schema import TableSpec
from instep.scratch import checkpoint_with_metrics
from instep.session import (
    create_local_df,
    resolve_uri,
    shuffle_partitions,
    repartition_if_small,
)
from instep.sources import csv_records, csv_text, folders
from instep.sources.csv_records import CODEC, CONTENT, DETAIL, IS_LAST, STATUS
from instep.sources.csv_text import CODECS
from instep.sources.decode import NULL_MARKER, SAME_MARKER, decode_cells
from instep.sources.feeds import Feed
from instep.sources.folders import AES_BLOCK_BYTES, HAS_MORE

for task_module in (csv_records, csv_text, folders):
    cloudpickle.register_pickle_by_value(task_module)

LISTING_SCHEMA = (
    "file_id bigint, batch_no int, target_table string, kind string, file_name string, "
    "codec string, cipher string, aes_key binary, null_marker string, same_marker string"
)
BLOB_SCHEMA = "file_id bigint, file_bytes binary"

CIPHERS = ("none", "aes")
VALID_STATUSES = ("ok", "empty")

# Chunk size in bytes for reading and decrypting files stored in a folder.
PIECE_BYTES_SETTING = "spark.instep.filePieceBytes"
DEFAULT_PIECE_BYTES = 4 * 2**20

_AES_KEY_BYTES = (16, 24, 32)


@dataclass(frozen=True, eq=False)
class ParsedFiles:
    """The status of every listed file, and the records of the valid files."""

    rows: DataFrame
    spec: TableSpec

    @property
    def records(self) -> DataFrame:
        """Return ``file_id``, a 1-based ``row_no`` and the raw strings. Columns missing from the header are null."""
        records_df = self.rows.where(isnull(STATUS))
        return records_df.select(
            col(FILE).alias("file_id"), col(SEQ).alias("row_no"), *cols(self.spec.names)
        )

    @property
    def faulty(self) -> DataFrame:
        """Return the rejected files and their error causes, with the schema of :attr:`DecodedChanges.rejected`."""
        return DecodedChanges(
            self.rows.withColumns(
                {GOOD: col(STATUS).isin(*VALID_STATUSES), FAULT: _file_error()}
            )
        ).rejected


@dataclass(frozen=True, eq=False)
class ChangeFiles:
    """A file listing (:data:`LISTING_SCHEMA`) and its content ``store``: a folder or a table (:data:`BLOB_SCHEMA`).

    Files are ordered by ``file_id``. Each has its own codec, cipher, key, markers and header, none of which are
    inferred from its name. For a folder store, ``file_name`` is a relative path, an absolute path or a URI on a file
    system that Arrow can open from every executor. No directory listing is performed, and files can be any size.
    """

    listing: DataFrame
    store: DataFrame | str

    def pieces(self) -> DataFrame:
        """Return the listing entries with ``file_bytes``, one row per file chunk, ordered within each partition."""
        if isinstance(self.store, str):
            return self._pieces_from_folder()
        # Filter by file ID range so the scan skips blobs from old, already applied batches.
        min_file_id, max_file_id = self.listing.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        blobs_df = self.store.where(col("file_id").between(min_file_id, max_file_id))
        # Unlike one outer join, these two joins let Spark broadcast a small listing instead of shuffling the blobs.
        matched_df = repartition_if_small(blobs_df).join(self.listing, "file_id")
        missing_df = self.listing.join(blobs_df, "file_id", "left_anti")
        return matched_df.unionByName(missing_df, allowMissingColumns=True).withColumn(
            HAS_MORE, lit(False)
        )

    def _pieces_from_folder(self) -> DataFrame:
        spark = self.listing.sparkSession
        configured_bytes = int(
            spark.conf.get(PIECE_BYTES_SETTING, str(DEFAULT_PIECE_BYTES))
        )
        chunk_bytes = max(configured_bytes // AES_BLOCK_BYTES, 1) * AES_BLOCK_BYTES
        listing_df = self.listing.select(StructType.fromDDL(LISTING_SCHEMA).names)
        schema = (
            listing_df.schema.toNullable()
            .add("file_bytes", "binary")
            .add(HAS_MORE, "boolean")
        )
        read_chunks = partial(
            folders.read_pieces,
            folder=resolve_uri(spark, self.store),
            piece_bytes=chunk_bytes,
        )
        return listing_df.repartition(shuffle_partitions(spark), "file_id").mapInArrow(
            read_chunks, schema
        )

    def where(self, condition: Column | str) -> ChangeFiles:
        """Filter to the files whose listing entry matches ``condition``."""
        return replace(self, listing=self.listing.where(condition))

    def for_table(self, target_table: str) -> ChangeFiles:
        return self.where(col("target_table") == target_table)

    def batches(self) -> list[int]:
        return collect_batch_numbers(self.listing, "batch_no")

    def is_empty(self) -> bool:
        return self.listing.isEmpty()

    def between(self, after: int | None, through: int | None = None) -> ChangeFiles:
        return replace(
            self, listing=filter_batch_range(self.listing, "batch_no", after, through)
        )

    def parse(self, spec: TableSpec) -> ParsedFiles:
        """Decrypt, decompress and parse every listed file, materializing the result for reuse."""
        return ParsedFiles(
            _materialize_valid_file_records(_split_into_records(self, spec)), spec
        )

    def decode(self, spec: TableSpec) -> DecodedChanges:
        """Parse the files into typed changes. An invalid file produces one rejected row with a null ``seq``."""
        decoded_df = _decode_files(self, spec)
        status = col(STATUS)
        validated_df = decoded_df.where(
            status.isNull() | ~status.isin(*VALID_STATUSES)
        ).withColumns(
            {
                GOOD: col(GOOD) & status.isNull(),
                FAULT: when(status.isNull(), col(FAULT)).otherwise(_file_error()),
            }
        )
        return DecodedChanges(
            _materialize_valid_file_records(validated_df).drop(STATUS, DETAIL),
            is_stored=True,
        )


def file_list(
    spark: SparkSession,
    batch_no: int,
    files: Mapping[str, Sequence[str]],
    *,
    codec: str = "off",
    keys: Mapping[str, bytes] | None = None,
    null_marker: str = Feed.null_marker,
    same_marker: str = Feed.same_marker,
) -> DataFrame:
    """Build the file listing for one table's batch from the ordered file names of each change kind.

    If ``keys`` (a mapping of file names to AES keys) is provided, all files are assumed to be encrypted.
    """
    kind_name_pairs = [(kind, name) for kind, names in files.items() for name in names]
    cipher, keys = ("none", {}) if keys is None else ("aes", keys)
    entries = [
        (
            file_id,
            batch_no,
            None,
            kind,
            name,
            codec,
            cipher,
            keys.get(name),
            null_marker,
            same_marker,
        )
        for file_id, (kind, name) in enumerate(kind_name_pairs, start=1)
    ]
    return create_local_df(spark, LISTING_SCHEMA, entries)


def check_files(files: ChangeFiles, specs: Mapping[str, TableSpec]) -> DataFrame:
    """Validate a delivery against ``specs`` without loading it, returning one row per listed or delivered file.

    ``status`` is the first of ``unlisted``, ``bad_entry``, ``missing``, ``unreadable``, ``empty``,
    ``bad_header`` and ``ok`` that applies. Valid files also report ``data_rows`` and ``bad_rows``.
    Unlisted files in a folder have no ``file_id``, so they are not reported.
    """
    unknown_target_df = files.listing.where(~is_true(col("target_table").isin(*specs)))
    status_dfs = [
        *(_count_rows(files.for_table(target), spec) for target, spec in specs.items()),
        unknown_target_df.select("file_id", lit("bad_entry").alias("status")),
    ]
    if isinstance(files.store, DataFrame):
        unlisted_df = files.store.join(files.listing, "file_id", "left_anti")
        status_dfs.append(
            unlisted_df.select("file_id", lit("unlisted").alias("status"))
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), status_dfs)


def _count_rows(files: ChangeFiles, spec: TableSpec) -> DataFrame:
    is_valid_file = F.max(STATUS).isin(*VALID_STATUSES)
    is_record = isnull(STATUS)
    grouped_by_file = _decode_files(files, spec).groupBy(col(FILE).alias("file_id"))
    return grouped_by_file.agg(
        F.max(STATUS).alias("status"),
        when(is_valid_file, count_if(is_record)).alias("data_rows"),
        when(is_valid_file, count_if(is_record & ~col(GOOD))).alias("bad_rows"),
    )


def _file_error() -> Column:
    cause = concat_ws(": ", STATUS, DETAIL)
    return struct(
        cause.alias("cause"),
        typed_null("string").alias("bad_columns"),
        typed_null("string").alias("cells"),
    )


def _decode_files(files: ChangeFiles, spec: TableSpec) -> DataFrame:
    """Decode file records, repartitioning first because a compressed file is parsed by one task and may be large."""
    records_df = _split_into_records(files, spec).repartition(
        col(FILE), floor(col(SEQ) / csv_records.CHUNK_ROWS)
    )
    return decode_cells(records_df, spec, keep=[STATUS, DETAIL])


def _split_into_records(files: ChangeFiles, spec: TableSpec) -> DataFrame:
    """Return one status row per listed file, plus one row with a null ``__status`` per parsed record."""
    rule = csv_records.HeaderRule(
        columns=spec.names,
        needed={
            kind: get_required_columns(spec, kind) for kind in get_change_kinds(spec)
        },
        closed_kinds=[REPLACE] if spec.history else [REPLACE, UPDATE],
    )
    decrypted_df = _decrypt(files, spec)
    metadata_fields = [
        f"{name} {dtype}"
        for name, dtype in decrypted_df.drop(STATUS, CODEC, CONTENT, IS_LAST).dtypes
    ]
    string_fields = [f"{quote(name)} string" for name in [STATUS, DETAIL, *spec.names]]
    schema = ", ".join([*metadata_fields, f"{SEQ} bigint", *string_fields])
    return decrypted_df.mapInArrow(partial(csv_records.split_files, rule=rule), schema)


def _decrypt(files: ChangeFiles, spec: TableSpec) -> DataFrame:
    """Decrypt the chunks of each listed file, setting a status on files that are rejected before parsing.

    Keys are only passed as column data and are dropped here, so they never reach plan text, stored rows or results.
    """
    kind, codec, cipher, key, chunk = cols(
        ["kind", "codec", "cipher", "aes_key", "file_bytes"]
    )
    is_valid = (
        kind.isin(*get_change_kinds(spec)) & codec.isin(*CODECS) & cipher.isin(*CIPHERS)
    )

    # Spark only decrypts padded input. Build a padding block by encrypting b"" with the chunk's last block as the IV.
    mode = (lit("CBC"), lit("PKCS"))
    size = octet_length(chunk)
    padding = aes_encrypt(
        lit(b""), key, *mode, substring(chunk, -AES_BLOCK_BYTES, AES_BLOCK_BYTES)
    )
    padded = when(
        col(HAS_MORE), overlay(chunk, padding, size - (AES_BLOCK_BYTES - 1))
    ).otherwise(chunk)
    is_decryptable = (size >= 2 * AES_BLOCK_BYTES) & octet_length(key).isin(
        *_AES_KEY_BYTES
    )
    return files.pieces().select(
        col("file_id").cast("bigint").alias(FILE),
        col("batch_no").cast("int").alias(BATCH),
        kind.alias(KIND),
        col("null_marker").alias(NULL_MARKER),
        col("same_marker").alias(SAME_MARKER),
        codec.alias(CODEC),
        when(~is_true(is_valid), "bad_entry")
        .when(chunk.isNull(), "missing")
        .alias(STATUS),
        when(cipher == "none", chunk)
        .when(is_decryptable, try_aes_decrypt(padded, key, *mode))
        .alias(CONTENT),
        (~col(HAS_MORE)).alias(IS_LAST),
    )


def _materialize_valid_file_records(df: DataFrame) -> DataFrame:
    """Checkpoint the parsed rows and drop the records of files that failed partway through parsing."""
    is_partial_failure = isnotnull(STATUS) & isnotnull(SEQ)
    checkpointed_df, (failure_count,) = checkpoint_with_metrics(
        df, count_if(is_partial_failure)
    )
    if not failure_count:
        return checkpointed_df
    failed_files = Lookup.of(
        checkpointed_df.where(is_partial_failure).select(BATCH, FILE).distinct(),
        [BATCH, FILE],
    )
    records_df = failed_files.join_to(
        checkpointed_df.where(isnull(STATUS)), col(SEQ), "left_anti"
    )
    return records_df.unionByName(
        checkpointed_df.where(isnotnull(STATUS)).withColumn(SEQ, typed_null("bigint"))
    )
