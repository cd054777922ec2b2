import json

import pytest

from instep import HistoryColumns, InvalidRequest, Routing, TableName, TableSpec
from instep.column_types import ColumnType
from tests.helpers import PAIRS_SPEC, HISTORY_SPEC


@pytest.mark.parametrize(
    ("declared", "stored", "spark_type", "described"),
    [
        ("BOOLEAN", "BOOL", "boolean", "BOOLEAN"),
        ("SHORT", "SMALLINT", "smallint", "SHORT"),
        ("UTC_DATETIME", "DATETIME(6)", "timestamp_ntz", "NAIVE_DATETIME"),
        ("JSON", "JSON", "string", "JSON"),
        ("DECIMAL", "DECIMAL(10,0)", "decimal(10,0)", "DECIMAL(10,0)"),
        ("DECIMAL(10,5)", "DECIMAL(10,5)", "decimal(10,5)", "DECIMAL(10,5)"),
        ("DECIMAL(38,31)", "DECIMAL(38,30)", "decimal(38,30)", "DECIMAL(38,30)"),
        ("DECIMAL(65,30)", "DECIMAL(65,30)", "string", "DECIMAL(65,30)"),
        ("STRING(1)", "TINYTEXT", "string", "STRING(255)"),
        ("STRING(256)", "TEXT", "string", "STRING(65535)"),
        ("STRING(65536)", "MEDIUMTEXT", "string", "STRING(16777215)"),
        ("STRING(16777216)", "LONGTEXT", "string", "STRING(2147483647)"),
        ("STRING(0)", "LONGTEXT", "string", "STRING(2147483647)"),
        ("XML", "LONGTEXT", "string", "STRING(2147483647)"),
        ("UNSPECIFIED", "LONGTEXT", "string", "STRING(2147483647)"),
    ],
)
def test_column_type_mappings(declared, stored, spark_type, described):
    column_type = ColumnType.of(declared)
    assert (column_type.stored, column_type.spark, str(column_type.described)) == (
        stored,
        spark_type,
        described,
    )


@pytest.mark.parametrize(
    "declare",
    [
        lambda: TableSpec.of({}),
        lambda: TableSpec.of({"a": "INTEGER"}),
        lambda: TableSpec.of({"a": "INT(4)"}),
        lambda: TableSpec.of({"a": "INT", "A": "INT"}),
        lambda: TableSpec.of({"__a": "INT"}),
        lambda: TableSpec.of({"${env:HOME}": "INT"}),
        lambda: TableSpec.of({"a": "INT"}, key=["b"]),
        lambda: TableSpec.of({"a": "INT"}, deleted="a"),
        lambda: TableSpec.of({"a": "INT"}, history=HistoryColumns()),
    ],
)
def test_rejects_invalid_schemas(declare):
    with pytest.raises(InvalidRequest):
        declare()


def test_schema_json_round_trip():
    soft_delete_spec = TableSpec.of(
        {"k": "STRING(9)", "gone": "BOOLEAN"},
        ["k"],
        defaults={"gone": "false"},
        deleted="gone",
    )
    for spec in (PAIRS_SPEC, HISTORY_SPEC, soft_delete_spec):
        assert TableSpec.from_dict(json.loads(json.dumps(spec.to_dict()))) == spec


def test_business_key_excludes_start_time():
    assert (HISTORY_SPEC.key, HISTORY_SPEC.business_key) == (
        ["id", "valid_from"],
        ["id"],
    )


def test_schemas_are_mapped_to_databases():
    routing = Routing.from_settings(mapping="a=b; c = d;")
    assert [routing.name(schema, "t") for schema in "ace"] == [
        TableName(database, "t") for database in "bde"
    ]


def test_fixed_database_overrides_mapping():
    assert Routing.from_settings("db", "a=b").name("a", "t") == TableName("db", "a__t")


@pytest.mark.parametrize("mapping", ["a", "a=b=c", "a=", "=b", "a=b; ;c=d"])
def test_rejects_malformed_mapping(mapping):
    with pytest.raises(InvalidRequest):
        Routing.from_settings(mapping=mapping)
