"""Jobs that apply schema and primary key changes, or validate them in advance."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.errors import KeyConflict
from instep.jobs.inputs import ACCOUNTS, STOCK_LEVELS, TICKETS, Inputs
from instep.operators import evolve, keys
from instep.plans import migrations
from instep.plans.loads import load_extract
from instep.plans.migrations import Migration, migrate
from instep.schema import TableSpec

log = logging.getLogger(__name__)


def alter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate stock levels to a target schema that changes column types, adds one column and drops another."""
    target_spec = TableSpec.of(
        {
            "depot": "STRING",
            "sku_id": "LONG",
            "on_hand": "LONG",
            "unit_cost": "DECIMAL(12,2)",
            "counted_on": "NAIVE_DATETIME",
            "bin_code": "STRING",
            "synced_at": "UTC_DATETIME",
            "is_deleted": "BOOLEAN",
            "reorder_level": "INT",
        },
        key=["depot", "sku_id"],
    )
    warehouse, table_name = Inputs(spark, data_dir).adopted("stock_levels")
    migrations.alter_table(warehouse, table_name, target_spec, drop_columns=True)
    return warehouse.rows(table_name)


def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three columns to accounts. The target schema omits ``note``, which is kept as ``drop_columns`` is off."""
    added_spec = TableSpec.of(
        {"locale": "STRING", "credit": "DECIMAL(38,34)", "closed_on": "NAIVE_DATE"}
    )
    warehouse, table_name = Inputs(spark, data_dir).stored("accounts")
    migrations.alter_table(
        warehouse, table_name, ACCOUNTS.without("note").plus(*added_spec.columns)
    )
    return warehouse.rows(table_name)


def change_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast six columns of the tickets table to new types."""
    target_types = {
        "severity": "STRING",
        "replies": "LONG",
        "refund": "DECIMAL(12,1)",
        "mood": "DOUBLE",
        "due_on": "NAIVE_DATETIME",
        "opened_at": "NAIVE_DATE",
    }
    warehouse, table_name = Inputs(spark, data_dir).adopted("tickets")
    migrations.alter_table(warehouse, table_name, TICKETS.with_types(target_types))
    return warehouse.rows(table_name)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the large columns from tickets. Omitted columns are only dropped when ``drop_columns=True``."""
    target_spec = TICKETS.without("thumb", "form_xml", "body")
    warehouse, table_name = Inputs(spark, data_dir).adopted("tickets")
    migrations.alter_table(warehouse, table_name, target_spec)
    migrations.alter_table(warehouse, table_name, target_spec, drop_columns=True)
    return warehouse.rows(table_name)


def rekey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild stock levels with a string ``sku_id``, then make it the sole primary key column if it is unique."""
    lot_spec = TableSpec.of({"lot_no": "LONG"})
    target_spec = (
        STOCK_LEVELS.with_types({"sku_id": "STRING"})
        .without("weight_kg")
        .plus(*lot_spec.columns)
    )
    warehouse, table_name = Inputs(spark, data_dir).adopted("stock_levels")
    migrations.alter_table(warehouse, table_name, target_spec, drop_columns=True)
    try:
        migrations.alter_table(
            warehouse, table_name, target_spec.with_key(["sku_id"]), drop_columns=True
        )
    except KeyConflict as conflict:
        log.warning("%s keeps its composite key: %s", table_name, conflict)
    return warehouse.rows(table_name)


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview schema evolution on accounts without writing: cast columns, add ``region`` and drop ``note``."""
    region_spec = TableSpec.of(
        {"region": "STRING(64)"}, defaults={"region": "unassigned"}
    )
    retyped_spec = ACCOUNTS.with_types(
        {"parent_id": "STRING", "balance": "DECIMAL(18,4)", "changed_at": "NAIVE_DATE"}
    )
    target_spec = retyped_spec.without("note").plus(*region_spec.columns)
    return evolve.evolve_schema(
        Inputs(spark, data_dir).table("accounts"), target_spec, drop_columns=True
    ).rows


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``note`` to ``remark`` in the accounts table."""
    warehouse, table_name = Inputs(spark, data_dir).adopted("accounts")
    migrate(
        warehouse, table_name, Migration("rename_column", column="note", to="remark")
    )
    return warehouse.rows(table_name)


def copy_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stock table's ``unit_cost`` and ``depot`` to new columns in a single rewrite."""
    warehouse, table_name = Inputs(spark, data_dir).adopted("stock_levels")
    migrate(
        warehouse,
        table_name,
        Migration("copy_column", column="unit_cost", to="list_cost"),
        Migration("copy_column", column="depot", to="home_depot"),
    )
    return warehouse.rows(table_name)


def add_column_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two columns with persistent defaults to accounts, then load an extract that omits both."""
    inputs = Inputs(spark, data_dir)
    warehouse, table_name = inputs.stored("accounts")
    for column, column_type, default in [
        ("credit_limit", "INT", "250"),
        ("review_at", "UTC_DATETIME", "2025-06-30T08:15:00.5Z"),
    ]:
        migration = Migration(
            "add_column_with_default",
            column=column,
            column_type=column_type,
            default=default,
        )
        migrate(warehouse, table_name, migration)
    load_extract(warehouse, table_name, inputs.account_extract())
    return warehouse.rows(table_name)


def set_column_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill five columns of the tickets table from string literals in a single rewrite."""
    values = {
        "urgent": "TRUE",
        "refund": "12.5",
        "opened_at": "2025-03-01T06:30:00.1234567Z",
        "thumb": "AAH/",
        "body": "NULL",
    }
    warehouse, table_name = Inputs(spark, data_dir).adopted("tickets")
    migrate(
        warehouse,
        table_name,
        *(
            Migration("set_column_value", column=column, value=values[column])
            for column in values
        ),
    )
    return warehouse.rows(table_name)


def check_type_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the stock table that a narrowing cast would reject or alter."""
    target_types = {"on_hand": "SHORT", "unit_cost": "DECIMAL(4,2)", "bin_code": "INT"}
    return evolve.check_type_changes(
        Inputs(spark, data_dir).table("stock_levels"), target_types
    )


def find_rekey_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null values that prevent using ``email`` as the primary key of accounts."""
    accounts_df = Inputs(spark, data_dir).table("accounts").rows
    agg_exprs = F.min("account_id").alias("first_account"), F.max("account_id").alias(
        "last_account"
    )
    return keys.find_key_conflicts(accounts_df, ["email"], *agg_exprs)


def profile_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile four candidate primary keys for ``lineitem``, which has no declared key."""
    candidates = [
        ["l_orderkey"],
        ["l_orderkey", "l_linenumber"],
        ["l_partkey", "l_suppkey"],
        ["l_orderkey", "l_partkey", "l_suppkey"],
    ]
    return keys.profile_key_candidates(
        Inputs(spark, data_dir).read("lineitem"), candidates
    )
