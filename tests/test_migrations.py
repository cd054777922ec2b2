from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from instep import (
    InvalidRequest,
    KeyConflict,
    Migration,
    Report,
    SyncError,
    TableExists,
    TableNotFound,
    TableSpec,
    alter_table,
    migrate,
)
from instep.operators import evolve
from instep.plans.migrations import MIGRATION_KINDS
from tests.helpers import (
    TABLE_NAME,
    PAIRS_SPEC,
    HISTORY_SPEC,
    assert_rows_equal,
    microsecond_before,
    list_catalog_tables,
    day,
    feed,
    table,
)
from tests.models import OPEN_END

ROWS = [(1, 5, "6"), (2, 5, None)]


@pytest.fixture(autouse=True)
def stored(spark, warehouse):
    warehouse.store(TABLE_NAME, table(spark, PAIRS_SPEC, ROWS))


def get_table_spec(warehouse, name=TABLE_NAME):
    return warehouse.open(name).table.spec


def assert_warehouse_unchanged(warehouse):
    assert get_table_spec(warehouse) == PAIRS_SPEC
    assert_rows_equal(warehouse.rows(TABLE_NAME), ROWS)
    assert list_catalog_tables(warehouse) == ["t"]


def test_type_change_preserves_column_order(warehouse):
    target_spec = TableSpec.of(
        {"c": "LONG", "b": "DECIMAL(10,5)", "a": "STRING", "id": "INT"}, ["id"]
    )
    assert (
        str(alter_table(warehouse, TABLE_NAME, target_spec)) == "added c; retyped a, b"
    )
    assert_rows_equal(
        warehouse.rows(TABLE_NAME), [(1, "5", Decimal(6), None), (2, "5", None, None)]
    )


def test_equivalent_schemas_produce_no_change():
    old = TableSpec.of(
        {"a": "INT", "b": "STRING(10)", "c": "NAIVE_DATETIME", "d": "XML", "e": "INT"},
        ["a", "b"],
    )
    new = TableSpec.of(
        {"d": "STRING", "c": "UTC_DATETIME", "b": "STRING(255)", "a": "INT"}, ["b", "a"]
    )
    change = evolve.compare_schemas(old, new)
    assert (change.spec, str(change)) == (old, "no change")


def test_metadata_only_changes_do_not_rewrite_data_files(warehouse):
    files = warehouse.rows(TABLE_NAME).inputFiles()
    extended_spec = PAIRS_SPEC.plus(*TableSpec.of({"c.d": "NAIVE_DATE"}).columns)
    for target_spec in [
        PAIRS_SPEC.without("b"),
        extended_spec,
        extended_spec,
        extended_spec.with_key(["id", "a"]),
    ]:
        alter_table(warehouse, TABLE_NAME, target_spec)
    assert sorted(warehouse.rows(TABLE_NAME).inputFiles()) == sorted(files)
    assert get_table_spec(warehouse) == extended_spec.with_key(["id", "a"])
    assert_rows_equal(warehouse.rows(TABLE_NAME), [(*row, None) for row in ROWS])


def test_dropped_column_is_null_when_added_again(warehouse):
    alter_table(warehouse, TABLE_NAME, PAIRS_SPEC.without("id"), drop_columns=True)
    assert get_table_spec(warehouse).key == []
    alter_table(warehouse, TABLE_NAME, PAIRS_SPEC.with_key([]))
    assert_rows_equal(warehouse.rows(TABLE_NAME), [(5, "6", None), (5, None, None)])


def test_key_type_change_rebuilds_table_with_warning(warehouse, caplog):
    assert alter_table(
        warehouse, TABLE_NAME, TableSpec.of({"id": "STRING"}, ["id"])
    ).rekeyed
    assert "rebuilt" in caplog.text
    assert_rows_equal(warehouse.rows(TABLE_NAME), [("1", 5, "6"), ("2", 5, None)])


@pytest.mark.parametrize("key", ["a", "b"], ids=["repeated", "null"])
def test_rejects_primary_key_with_duplicates_or_nulls(warehouse, key):
    with pytest.raises(KeyConflict):
        alter_table(warehouse, TABLE_NAME, PAIRS_SPEC.with_key([key]))
    assert_warehouse_unchanged(warehouse)


def test_alter_table_fails_on_invalid_cast(warehouse):
    with pytest.raises(PySparkException, match="column b is no valid NAIVE_DATE"):
        alter_table(warehouse, TABLE_NAME, PAIRS_SPEC.with_types({"b": "NAIVE_DATE"}))
    assert_warehouse_unchanged(warehouse)


def test_schema_evolution_operators_compose(spark):
    evolved = evolve.add_columns(table(spark, PAIRS_SPEC, ROWS), {"c": "BOOLEAN"})
    evolved = evolve.drop_columns(
        evolve.change_column_types(evolved, {"b": "INT"}), ["a"]
    )
    assert evolve.rekey(evolved, []).spec == TableSpec.of(
        {"id": "INT", "b": "INT", "c": "BOOLEAN"}
    )
    assert_rows_equal(evolved, [(1, 6, None), (2, None, None)])


@pytest.mark.parametrize(
    ("kind", "arguments"),
    [
        ("rename_column", {"column": "z", "to": "c"}),
        ("rename_column", {"column": "a", "to": "B"}),
        ("copy_column", {"column": "z", "to": "c"}),
        ("copy_column", {"column": "a", "to": "b"}),
        ("set_column_value", {"column": "z", "value": "1"}),
        ("set_column_value", {"column": "a", "value": "one"}),
        ("set_column_value", {"column": "id", "value": "1"}),
        (
            "add_column_with_default",
            {"column": "c", "column_type": "INT", "default": "one"},
        ),
        (
            "add_column_with_default",
            {"column": "a", "column_type": "INT", "default": "1"},
        ),
        ("soft_delete_to_live", {"deleted_column": "a"}),
        ("history_to_live", {}),
        ("copy_to_history", {"to": "u", "deleted_column": "z"}),
        ("shuffle_columns", {}),
        ("copy_column", {"column": "a"}),
        ("drop_table", {"cascade": True}),
    ],
)
def test_invalid_migration_leaves_warehouse_unchanged(warehouse, kind, arguments):
    with pytest.raises(SyncError):
        migrate(warehouse, TABLE_NAME, Migration(kind, **arguments))
    assert_warehouse_unchanged(warehouse)


def test_multiple_migrations_fail_atomically(warehouse):
    assert len(MIGRATION_KINDS) == 16
    with pytest.raises(InvalidRequest):
        migrate(
            warehouse,
            TABLE_NAME,
            Migration("set_column_value", column="a", value="0"),
            Migration("drop_table"),
        )
    assert_warehouse_unchanged(warehouse)


def test_primary_key_includes_renamed_column_but_not_its_copy(warehouse):
    migrate(
        warehouse,
        TABLE_NAME,
        Migration("rename_column", column="id", to="n o"),
        Migration("copy_column", column="n o", to="id"),
    )
    assert get_table_spec(warehouse) == TableSpec.of(
        {"n o": "INT", "a": "INT", "b": "STRING", "id": "INT"}, ["n o"]
    )
    assert_rows_equal(warehouse.rows(TABLE_NAME), [(*row, row[0]) for row in ROWS])


def test_dropping_source_table_preserves_copy(warehouse):
    copy_migration = Migration("copy_table", to="u")
    migrate(warehouse, TABLE_NAME, copy_migration)
    with pytest.raises(TableExists):
        migrate(warehouse, TABLE_NAME, copy_migration)
    migrate(warehouse, TABLE_NAME, Migration("drop_table"))
    with pytest.raises(TableNotFound):
        migrate(warehouse, TABLE_NAME, copy_migration)
    assert get_table_spec(warehouse, TABLE_NAME.sibling("u")) == PAIRS_SPEC
    assert_rows_equal(warehouse.rows(TABLE_NAME.sibling("u")), ROWS)


def test_round_trip_through_all_sync_modes(warehouse):
    for migration in [
        Migration("live_to_history", at=day(0)),
        Migration("rename_column", column="valid_from", to="since"),
        Migration(
            "history_add_column",
            column="synced_at",
            column_type="UTC_DATETIME",
            default=str(day(3)),
            at=day(1),
        ),
        Migration("history_drop_column", column="b", at=day(2)),
    ]:
        migrate(warehouse, TABLE_NAME, migration)
    assert_rows_equal(
        warehouse.rows(TABLE_NAME).where("id = 1"),
        [
            (1, 5, "6", day(0), microsecond_before(day(1)), False, None),
            (1, 5, "6", day(1), microsecond_before(day(2)), False, day(3)),
            (1, 5, None, day(2), OPEN_END, True, day(3)),
        ],
    )
    for kind in [
        "history_to_soft_delete",
        "soft_delete_to_live",
        "live_to_soft_delete",
        "soft_delete_to_history",
    ]:
        migrate(warehouse, TABLE_NAME, Migration(kind, deleted_column="gone"))
    assert get_table_spec(warehouse).key == ["id", "valid_from"]
    migrate(warehouse, TABLE_NAME, Migration("history_to_live"))
    assert_rows_equal(
        warehouse.rows(TABLE_NAME), [(1, 5, None, day(3)), (2, 5, None, day(3))]
    )


def test_history_to_live_reports_keys_with_multiple_active_versions(spark, warehouse):
    name = TABLE_NAME.sibling("versions")
    warehouse.store(
        name,
        table(spark, HISTORY_SPEC, [(7, "x", day(n), None, True) for n in range(3)]),
    )
    migrate(warehouse, name, Migration("history_to_live"))
    assert_rows_equal(
        warehouse.report(name, Report.SEVERAL_ACTIVE).drop("part"), [('{"id":7}', 3)]
    )
