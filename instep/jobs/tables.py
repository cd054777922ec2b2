"""Jobs that create, describe, copy, rename and drop tables, and plan catalog-wide DDL changes."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from instep.jobs.inputs import TABLE_SPECS, Inputs, format_validity_bounds, routed
from instep.operators import catalog
from instep.plans.migrations import Migration, migrate
from instep.routing import Routing, TableName
from instep.schema import TableSpec
from instep.session import create_local_df, run_concurrently
from instep.warehouse import Warehouse

SCHEMA_MAPPING = "shop=retail; shop_eu = retail;billing=finance"


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a destination table for each source table, and return one summary row per table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        *(
            partial(warehouse.store, routed(table), inputs.table(table))
            for table in TABLE_SPECS
        ),
    )
    summary_dfs = (
        stored.table.rows.agg(
            lit(str(stored.name)).alias("dest_table"),
            lit(",".join(stored.table.spec.key)).alias("key_columns"),
            lit(len(stored.table.spec.columns)).alias("n_columns"),
            count("*").alias("stored_rows"),
        )
        for stored in map(warehouse.read, map(routed, TABLE_SPECS))
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tickets table, then look up its column metadata by table name."""
    warehouse, table_name = Inputs(spark, data_dir).stored("tickets")
    return _describe_columns(spark, warehouse.describe(table_name))


def _describe_columns(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return create_local_df(
        spark,
        "col_name string, col_no int, logical_type string, is_key boolean, "
        "num_precision int, num_scale int, byte_length int",
        [
            (
                c.name,
                position,
                c.type.logical,
                c.key,
                c.type.precision,
                c.type.scale,
                c.type.byte_length,
            )
            for position, c in enumerate(spec.columns, start=1)
        ],
    )


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the tickets table, drop the original and read the backup."""
    warehouse, table_name = Inputs(spark, data_dir).stored("tickets")
    migrate(warehouse, table_name, Migration("copy_table", to="tickets_backup"))
    migrate(warehouse, table_name, Migration("drop_table"))
    return warehouse.rows(table_name.sibling("tickets_backup"))


def rename_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``policy_history`` to ``policy_archive`` and read it by its new destination name."""
    warehouse, table_name = Inputs(spark, data_dir).stored("policy_history")
    archive_name = routed("policy_archive")
    migrate(warehouse, table_name, Migration("rename_table", to=archive_name.table))
    return format_validity_bounds(warehouse.rows(archive_name))


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create three tables, drop one of them twice, drop a nonexistent table and return each table's status."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    qualify_name = partial(TableName, "lake")
    tables = ["accounts", "stock_levels", "tickets"]
    run_concurrently(
        spark,
        *(
            partial(warehouse.store, qualify_name(table), inputs.table(table))
            for table in tables
        ),
    )
    for table in ["stock_levels", "stock_levels", "ghost"]:
        migrate(warehouse, qualify_name(table), Migration("drop_table"))
    return reduce(
        DataFrame.unionByName,
        (
            _get_table_status(warehouse, qualify_name(table))
            for table in [*tables, "ghost"]
        ),
    )


def _get_table_status(warehouse: Warehouse, name: TableName) -> DataFrame:
    if not warehouse.exists(name):
        schema = "dest_table string, present boolean, stored_rows bigint"
        return create_local_df(warehouse.spark, schema, [(name.table, False, None)])
    status_df = warehouse.rows(name).agg(lit(name.table), lit(True), count("*"))
    return status_df.toDF("dest_table", "present", "stored_rows")


def describe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every column in an existing destination catalog using source logical types."""
    return catalog.describe_columns(Inputs(spark, data_dir).read("stored_columns"))


def plan_create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the storage type and Spark type of each requested source column."""
    return catalog.plan_columns(Inputs(spark, data_dir).read("requested_columns"))


def plan_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which requested tables must be created, rebuilt or altered, with and without dropping columns."""
    inputs = Inputs(spark, data_dir)
    return catalog.plan_schema_changes(
        inputs.read("stored_columns"), inputs.read("requested_columns")
    )


def route_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve destination table names under fixed-database and schema-mapped routing, and flag name collisions."""
    routing_configs = {
        "fixed": Routing.from_settings(database="lake", mapping=SCHEMA_MAPPING),
        "mapped": Routing.from_settings(mapping=SCHEMA_MAPPING),
    }
    return catalog.route_tables(
        Inputs(spark, data_dir).read("requested_columns"), routing_configs
    )
