"""Jobs that read, decode and validate incoming changes without applying them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from instep.changes import format_unmodified_columns, rename_envelope_columns
from instep.jobs.inputs import (
    ACCOUNTS,
    FEEDS,
    POLICY_HISTORY,
    TABLE_SPECS,
    TICKETS,
    Inputs,
    routed,
)
from instep.operators.live import compute_net_changes
from instep.schema import Table, TableSpec
from instep.sources.files import check_files
from instep.warehouse import Report, Warehouse

QUARANTINE = TableSpec.of(
    {
        "feed": "STRING",
        "seq": "LONG",
        "batch_no": "INT",
        "kind": "STRING",
        "bad_columns": "STRING",
        "cause": "STRING",
        "cells": "JSON",
    },
    key=["feed", "seq"],
)
STAGED_TICKET_CHANGES = TableSpec.of(
    {"file_id": "LONG", "row_no": "LONG", "batch_no": "INT", "kind": "STRING"}
    | TICKETS.declarations
    | {"unmodified": "STRING"},
    key=["file_id", "row_no"],
)
NET_ACCOUNT_CHANGES = TableSpec.of(
    {"account_id": "LONG", "kind": "STRING"}
    | ACCOUNTS.declarations
    | {"unmodified": "STRING"},
    key=["account_id"],
)


def read_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plaintext ticket files as string columns in arrival order, mapping fields by each file's header."""
    return _parse_ticket_records(spark, data_dir, "codec = 'off' AND cipher = 'none'")


def read_compressed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read GZIP and ZSTD ticket files as string columns, using the listed codec regardless of file name."""
    return _parse_ticket_records(
        spark, data_dir, "codec IN ('gzip', 'zstd') AND cipher = 'none'"
    )


def read_encrypted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read AES-encrypted, optionally compressed ticket files as string columns, decrypting each with its own key."""
    return _parse_ticket_records(spark, data_dir, "cipher = 'aes'")


def _parse_ticket_records(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    parsed = (
        Inputs(spark, data_dir)
        .files()
        .for_table("tickets")
        .where(condition)
        .parse(TICKETS)
    )
    Warehouse.scratch(spark).record(routed("tickets"), Report.REJECTED, parsed.faulty)
    return parsed.records


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid account changes, typed and deduplicated, with the columns each update leaves ``unmodified``."""
    changes = Inputs(spark, data_dir).feed("accounts").decode(ACCOUNTS)
    Warehouse.scratch(spark).record(
        routed("accounts"), Report.REJECTED, changes.rejected
    )
    return (
        _format_changes(changes.good, ACCOUNTS)
        .select("seq", "batch_no", "kind", *ACCOUNTS.names, "unmodified")
        .distinct()
    )


def _format_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    return rename_envelope_columns(changes).withColumn(
        "unmodified", format_unmodified_columns(spec)
    )


def stage_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid rows of all valid ticket files in one typed change table, and report the rest."""
    changes = Inputs(spark, data_dir).files().for_table("tickets").decode(TICKETS)
    staged_table = Table(
        _format_changes(changes.good, TICKETS).withColumnRenamed("seq", "row_no"),
        STAGED_TICKET_CHANGES,
    )
    warehouse = Warehouse.scratch(spark)
    table_name = routed("ticket_changes")
    warehouse.store(
        table_name,
        staged_table,
        alongside=[
            partial(warehouse.record, table_name, Report.REJECTED, changes.rejected)
        ],
    )
    return warehouse.rows(table_name)


def check_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed or delivered file can be loaded, and its number of invalid rows."""
    return check_files(
        Inputs(spark, data_dir).files(),
        {"tickets": TICKETS, "policy_history": POLICY_HISTORY},
    )


def quarantine_bad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows from all feeds with their raw values, and list the invalid columns of each row."""
    inputs = Inputs(spark, data_dir)
    rejected_dfs = (
        inputs.feed(target)
        .decode(TABLE_SPECS[target])
        .rejected.withColumn("feed", lit(feed))
        for target, feed in FEEDS.items()
    )
    warehouse = Warehouse.scratch(spark)
    table_name = routed("quarantine")
    warehouse.store(
        table_name, Table(reduce(DataFrame.unionByName, rejected_dfs), QUARANTINE)
    )
    return warehouse.rows(table_name).drop("cause", "cells")


def compact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the pending account batches into one batch with a single net change per account, and store it."""
    net_changes_df = compute_net_changes(
        Inputs(spark, data_dir).changes("accounts"), ACCOUNTS
    )
    warehouse = Warehouse.scratch(spark)
    table_name = routed("net_account_changes")
    warehouse.store(
        table_name,
        Table(_format_changes(net_changes_df, ACCOUNTS), NET_ACCOUNT_CHANGES),
    )
    return warehouse.rows(table_name)
