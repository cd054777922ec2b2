from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from instep import (
    InvalidRequest,
    Report,
    SwitchFailed,
    Table,
    TableExists,
    TableName,
    TableNotFound,
    Warehouse,
    alter_table,
)
from instep.session import create_local_df
from instep.warehouse import Progress
from instep.warehouse.catalog import CatalogTable
from tests.helpers import (
    TABLE_NAME,
    PAIRS_SPEC,
    SimulatedCrash,
    assert_rows_equal,
    list_catalog_tables,
    feed,
    good,
    table,
)

ROWS = [(1, 1, "x"), (2, None, "")]


@pytest.fixture
def stored(spark, warehouse):
    warehouse.store(TABLE_NAME, table(spark, PAIRS_SPEC, ROWS))
    return warehouse.open(TABLE_NAME)


def list_table_directories(warehouse):
    return sorted(
        path.name
        for path in Path(
            urlparse(warehouse.location).path, TABLE_NAME.database
        ).iterdir()
    )


def inject_rename_failure(monkeypatch, fail_on_call, error):
    rename_calls = []
    original_rename = CatalogTable.rename

    def failing_rename(source, target):
        rename_calls.append(source)
        if len(rename_calls) == fail_on_call:
            raise error
        original_rename(source, target)

    monkeypatch.setattr(CatalogTable, "rename", failing_rename)


def test_create_and_describe(warehouse):
    assert warehouse.describe(TABLE_NAME) is None
    warehouse.create(TABLE_NAME, PAIRS_SPEC)
    assert warehouse.describe(TABLE_NAME) == PAIRS_SPEC.with_types(
        {"b": "STRING(2147483647)"}
    )
    assert_rows_equal(warehouse.rows(TABLE_NAME), [])
    with pytest.raises(TableExists):
        warehouse.create(TABLE_NAME, PAIRS_SPEC)


def test_table_names_are_unprefixed_by_default(spark):
    Warehouse(spark).store(
        TableName("lake", "crm__pairs"), table(spark, PAIRS_SPEC, ROWS)
    )
    assert_rows_equal(spark.sql("SELECT * FROM lake.crm__pairs"), ROWS)


@pytest.mark.parametrize(
    "name", ["a b", "a.b", "../a", "", "t__instep_staged", "T__INSTEP_staged"]
)
def test_create_rejects_invalid_table_names(warehouse, name):
    with pytest.raises(InvalidRequest):
        warehouse.create(TABLE_NAME.sibling(name), PAIRS_SPEC)


def test_publish_can_overwrite_its_source_table(warehouse, stored):
    warehouse.publish(stored, stored.table.where("id = 2"), Progress(last_batch=4))
    reopened = warehouse.open(TABLE_NAME)
    assert_rows_equal(reopened.table, ROWS[1:])
    assert (reopened.table.spec, reopened.progress.last_batch) == (PAIRS_SPEC, 4)
    assert list_catalog_tables(warehouse) == list_table_directories(warehouse) == ["t"]


def test_failed_publish_preserves_original_and_cleans_up_staging(warehouse, stored):
    with pytest.raises(PySparkException, match="no such luck"):
        warehouse.publish(
            stored,
            stored.table.project(
                {"b": expr("IF(id = 2, raise_error('no such luck'), b)")}
            ),
        )
    with pytest.raises(ZeroDivisionError):
        warehouse.publish(
            stored, stored.table.where("false"), alongside=[lambda: 1 / 0]
        )
    assert_rows_equal(warehouse.rows(TABLE_NAME), ROWS)
    assert list_catalog_tables(warehouse) == list_table_directories(warehouse) == ["t"]


@pytest.mark.parametrize("move", [1, 2])
def test_failed_swap_reports_staging_table_name(warehouse, stored, monkeypatch, move):
    inject_rename_failure(monkeypatch, move, OSError())
    with pytest.raises(SwitchFailed, match="t__instep_staged"):
        warehouse.publish(stored, stored.table.where("id = 2"))
    assert_rows_equal(warehouse.entry(TABLE_NAME, "staged").rows(), ROWS[1:])
    assert_rows_equal(warehouse.rows(TABLE_NAME), ROWS)


@pytest.mark.parametrize("move", [1, 2])
def test_open_recovers_from_crash_during_swap(warehouse, stored, monkeypatch, move):
    inject_rename_failure(monkeypatch, move, SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        warehouse.publish(stored, stored.table.where("id = 2"), Progress(last_batch=1))
    recovered = warehouse.open(TABLE_NAME)
    assert recovered.progress.last_batch is None
    assert_rows_equal(recovered.table, ROWS)
    warehouse.publish(recovered, recovered.table.where("id = 1"))
    assert_rows_equal(warehouse.rows(TABLE_NAME), ROWS[:1])
    assert list_catalog_tables(warehouse) == ["t"]


def test_publish_retry_without_reopening_fails_and_preserves_original(
    warehouse, stored, monkeypatch
):
    inject_rename_failure(monkeypatch, 2, OSError())
    with pytest.raises(SwitchFailed):
        warehouse.publish(stored, stored.table.where("id = 2"))
    with pytest.raises(TableNotFound, match="open it again"):
        warehouse.publish(stored, stored.table.where("id = 2"))
    assert_rows_equal(warehouse.open(TABLE_NAME).table, ROWS)


def test_read_during_swap_returns_original_without_affecting_publish(
    warehouse, stored, monkeypatch
):
    original_rename = CatalogTable.rename
    read_results = []

    def read_then_rename(source, target):
        read_results.append(
            (warehouse.exists(TABLE_NAME), warehouse.rows(TABLE_NAME).count())
        )
        original_rename(source, target)

    monkeypatch.setattr(CatalogTable, "rename", read_then_rename)
    warehouse.publish(stored, stored.table.where("id = 2"))
    assert read_results == [(True, 2), (True, 2)]
    assert_rows_equal(warehouse.rows(TABLE_NAME), ROWS[1:])


def test_reports_are_renamed_and_dropped_with_table(spark, warehouse, stored):
    for partition, notes in [
        ("1", "a"),
        ("2", "b"),
        ("3", "x"),
        ("2", "cd"),
        ("3", ""),
    ]:
        warehouse.record(
            TABLE_NAME,
            Report.REJECTED,
            create_local_df(spark, "note string", list(notes)),
            partition,
        )
    assert (
        spark.sql(
            f"SHOW PARTITIONS {warehouse.entry(TABLE_NAME, Report.REJECTED)}"
        ).count()
        == 2
    )
    warehouse.rename(TABLE_NAME, "u")
    renamed = TABLE_NAME.sibling("u")
    assert not warehouse.exists(TABLE_NAME)
    assert warehouse.open(renamed).table.spec == PAIRS_SPEC
    assert_rows_equal(
        warehouse.report(renamed, Report.REJECTED), [("a", "1"), ("c", "2"), ("d", "2")]
    )

    warehouse.drop(renamed)
    warehouse.drop(renamed)
    assert list_catalog_tables(warehouse) == list_table_directories(warehouse) == []


def test_rename_rejects_missing_source_or_existing_target(warehouse, stored):
    with pytest.raises(TableNotFound):
        warehouse.rename(TABLE_NAME.sibling("ghost"), "u")
    with pytest.raises(TableExists):
        warehouse.rename(TABLE_NAME, "t")


def test_external_table_files_are_not_modified(spark, warehouse, tmp_path):
    source = tmp_path / "my data"
    table(spark, PAIRS_SPEC, ROWS).rows.write.parquet(str(source))
    files = sorted(source.iterdir())

    warehouse.adopt(TABLE_NAME.sibling("first"), PAIRS_SPEC, str(source))
    warehouse.rename(TABLE_NAME.sibling("first"), TABLE_NAME.table)
    warehouse.append(
        warehouse.open(TABLE_NAME), table(spark, PAIRS_SPEC, [(3, 3, "z")]).rows
    )
    warehouse.adopt(TABLE_NAME.sibling("second"), PAIRS_SPEC, str(source))
    warehouse.drop(TABLE_NAME.sibling("second"))

    assert_rows_equal(warehouse.rows(TABLE_NAME), [*ROWS, (3, 3, "z")])
    assert sorted(source.iterdir()) == files
