"""Schema planning for all tables of a destination at once, using catalogs with one row per column.

A catalog has ``table_id, col_name, col_no, is_key, num_precision, num_scale, byte_length``, and either the
``db_type`` that a database reports or the ``logical_type`` that a source requests.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    format_string,
    inline,
    isnull,
    least,
    lit,
    nullifzero,
    replace,
    struct,
    when,
    zeroifnull,
)

from instep.column_types import (
    DEFAULT_PRECISION,
    FIXED_TYPES,
    LARGEST_TEXT_TYPE,
    MAX_SCALE,
    MAX_SPARK_PRECISION,
    TEXT_TYPE_MAX_BYTES,
)
from instep.functions.columns import is_true, lookup
from instep.routing import SCHEMA_SEPARATOR, Routing
from instep.schema import TableSpec

# The database types that map to each logical type. Any other database type is UNSPECIFIED.
DATABASE_TYPES = {
    "BOOLEAN": ("BOOLEAN", "TINYINT"),
    "SHORT": ("SMALLINT",),
    "INT": ("MEDIUMINT", "INT"),
    "LONG": ("BIGINT",),
    "FLOAT": ("FLOAT",),
    "DOUBLE": ("DOUBLE",),
    "DECIMAL": ("DECIMAL",),
    "JSON": ("JSON",),
    "NAIVE_DATE": ("DATE", "YEAR"),
    "NAIVE_DATETIME": ("DATETIME", "TIME", "TIMESTAMP"),
    "BINARY": (
        "BIT",
        "BINARY",
        "VARBINARY",
        "TINYBLOB",
        "BLOB",
        "MEDIUMBLOB",
        "LONGBLOB",
    ),
    "STRING": (
        "CHAR",
        "VARCHAR",
        "TINYTEXT",
        "TEXT",
        "MEDIUMTEXT",
        "LONGTEXT",
        "GEOGRAPHY",
        "GEOGRAPHYPOINT",
    ),
}

# Database types whose reported length does not bound their text representation.
UNBOUNDED_TEXT_TYPES = ("GEOGRAPHY", "GEOGRAPHYPOINT")

# Schema for persisting the output of plan_schema_changes.
DECISIONS_SPEC = TableSpec.of(
    {
        "table_id": "LONG",
        "dropping": "BOOLEAN",
        "decision": "STRING",
        "added": "LONG",
        "retyped": "LONG",
        "unlisted": "LONG",
    },
    key=["table_id", "dropping"],
)


def describe_columns(stored_catalog: DataFrame) -> DataFrame:
    """Convert a database catalog to logical types, keeping only the parameters that apply to each type."""
    logical_types = {
        db_type: logical_type
        for logical_type, db_types in DATABASE_TYPES.items()
        for db_type in db_types
    }
    db_type = col("db_type")
    logical_type = col("logical_type")
    unbounded_length = when(
        db_type.isin(*UNBOUNDED_TEXT_TYPES), TEXT_TYPE_MAX_BYTES[LARGEST_TEXT_TYPE]
    )
    return stored_catalog.withColumn(
        "logical_type", coalesce(lookup(db_type, logical_types), lit("UNSPECIFIED"))
    ).select(
        "table_id",
        "col_name",
        "col_no",
        "logical_type",
        "is_key",
        when(logical_type == "DECIMAL", col("num_precision")).alias("num_precision"),
        when(logical_type == "DECIMAL", col("num_scale")).alias("num_scale"),
        unbounded_length.when(logical_type == "STRING", col("byte_length")).alias(
            "byte_length"
        ),
    )


def plan_columns(catalog: DataFrame) -> DataFrame:
    """Resolve the ``stored_type`` and ``spark_type`` of every column, using the same rules as :class:`ColumnType`."""
    logical_type = col("logical_type")
    length = nullifzero("byte_length")
    precision = coalesce("num_precision", lit(DEFAULT_PRECISION))
    scale = least(zeroifnull("num_scale"), lit(MAX_SCALE))
    decimal_type = when(
        logical_type == "DECIMAL", format_string("DECIMAL(%s,%s)", precision, scale)
    )
    fits_spark_decimal = precision.between(1, MAX_SPARK_PRECISION) & scale.between(
        0, precision
    )

    stored_type = coalesce(
        lookup(
            logical_type, {name: stored for name, (stored, _) in FIXED_TYPES.items()}
        ),
        decimal_type,
        *(
            when(length <= max_bytes, text_type)
            for text_type, max_bytes in TEXT_TYPE_MAX_BYTES.items()
        ),
        lit(LARGEST_TEXT_TYPE),
    )
    spark_type = coalesce(
        lookup(logical_type, {name: spark for name, (_, spark) in FIXED_TYPES.items()}),
        when(fits_spark_decimal, replace(decimal_type, lit("DECIMAL"), lit("decimal"))),
        lit("string"),
    )
    id_columns = ["table_id", "col_name", "col_no", "is_key"]
    return catalog.select(
        *id_columns, stored_type.alias("stored_type"), spark_type.alias("spark_type")
    )


def plan_schema_changes(
    stored_catalog: DataFrame, requested_catalog: DataFrame
) -> DataFrame:
    """Choose an action for every requested table: ``create``, ``rebuild``, ``alter`` or ``none``.

    Returns two rows per table, with column ``dropping`` disabled and enabled.
    """
    old_columns, new_columns = (
        plan_columns(catalog).select(
            "table_id", "col_name", struct("is_key", "stored_type").alias(name)
        )
        for catalog, name in [
            (describe_columns(stored_catalog), "old"),
            (requested_catalog, "new"),
        ]
    )
    was_key = is_true(col("old.is_key"))
    is_key = is_true(col("new.is_key"))
    type_changed = col("old.stored_type") != col("new.stored_type")
    table_diffs = (
        old_columns.join(new_columns, ["table_id", "col_name"], "full")
        .groupBy("table_id")
        .agg(
            count("old").alias("stored"),
            count("new").alias("requested"),
            count_if(isnull("old")).alias("added"),
            count_if(type_changed).alias("retyped"),
            count_if(isnull("new")).alias("unlisted"),
            bool_or((was_key != is_key) | is_key & type_changed).alias("rekeyed"),
        )
    )
    decision = (
        when(col("stored") == 0, "create")
        .when(col("rekeyed"), "rebuild")
        .when(expr("added > 0 OR retyped > 0 OR dropping AND unlisted > 0"), "alter")
        .otherwise("none")
    )
    requests = table_diffs.where("requested > 0").withColumn(
        "dropping", explode(lit([False, True]))
    )
    return requests.select(
        "table_id",
        "dropping",
        decision.alias("decision"),
        "added",
        "retyped",
        "unlisted",
    )


def route_tables(
    sources: DataFrame, routing_by_setup: Mapping[str, Routing]
) -> DataFrame:
    """Map each ``src_schema, src_table`` to its destination per setup, flagging name collisions in ``collides``."""
    routes = array(
        *(
            _build_destination(setup, routing)
            for setup, routing in routing_by_setup.items()
        )
    )
    routed = (
        sources.select("src_schema", "src_table").distinct().select("*", inline(routes))
    )
    source_count = count("*").over(
        Window.partitionBy("setup", "dest_database", "dest_table")
    )
    output_columns = ["setup", "src_schema", "src_table", "dest_database", "dest_table"]
    return routed.select(*output_columns, (source_count > 1).alias("collides"))


def _build_destination(setup: str, routing: Routing) -> Column:
    schema = col("src_schema")
    table = col("src_table")
    if routing.database:
        database = lit(routing.database)
        table = concat(schema, lit(SCHEMA_SEPARATOR), table)
    else:
        database = coalesce(lookup(schema, routing.mapping), schema)
    return struct(
        lit(setup).alias("setup"),
        database.alias("dest_database"),
        table.alias("dest_table"),
    )
