"""Check physical plans for the optimizations that keep jobs efficient on large tables."""

import re
from datetime import datetime

import pytest

from instep.jobs import live as live_jobs
from instep.jobs.inputs import TICKETS, Inputs
from instep.operators import history, live, temporal
from instep.sources.files import check_files
from tests.helpers import explain_plan


@pytest.fixture
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.001"))


def get_scan_metadata(df, field):
    """Return the values of a scan metadata field, such as PushedFilters, from the formatted plan."""
    return re.findall(rf"^{field}: (.*)$", explain_plan(df, "formatted"), re.MULTILINE)


def test_backlog_is_parsed_once_and_partially_aggregated_before_single_shuffle(inputs):
    plan = explain_plan(
        live.apply_batches(inputs.table("accounts"), inputs.changes("accounts")).rows
    )
    assert plan.count("Exchange") == plan.count("FileScan") == 2
    assert plan.rindex("Exchange") < plan.index("partial_max")
    assert plan.count("RLIKE(balance") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_delete_prunes_value_columns(spark, inputs):
    result_df = live_jobs.delete_by_key(spark, inputs.folder)
    assert "struct<kind:string,sku_id:bigint,depot:string>" in get_scan_metadata(
        result_df, "ReadSchema"
    )


def test_batch_filter_is_pushed_down(inputs):
    pending = (
        inputs.feed("accounts").between(after=6).decode(inputs.table("accounts").spec)
    )
    assert (
        "GreaterThan(batch_no,6)" in get_scan_metadata(pending.good, "PushedFilters")[0]
    )


def test_timestamp_filters_are_pushed_down(inputs):
    timestamp = datetime(2024, 9, 1)
    truncated_df = live.truncate_before(
        inputs.table("accounts"), "synced_at", timestamp
    ).rows
    assert (
        "GreaterThanOrEqual(synced_at"
        in get_scan_metadata(truncated_df, "PushedFilters")[0]
    )
    snapshot_df = temporal.as_of(inputs.table("policy_history"), timestamp)
    assert (
        "LessThanOrEqual(valid_from"
        in get_scan_metadata(snapshot_df, "PushedFilters")[0]
    )


@pytest.mark.parametrize("step", [history.rewind, history.delete])
def test_small_lookup_avoids_shuffling_history_table(inputs, step):
    assert "Exchange hash" not in explain_plan(
        step(inputs.table("policy_history"), inputs.changes("policy_history")).rows
    )


def test_file_bytes_are_scanned_once_with_file_id_range_pushdown(inputs):
    checked_df = check_files(inputs.files(), {"tickets": TICKETS})
    assert (
        sum(
            "file_bytes" in schema
            for schema in get_scan_metadata(checked_df, "ReadSchema")
        )
        == 1
    )
    assert any(
        "GreaterThanOrEqual(file_id" in filters
        for filters in get_scan_metadata(checked_df, "PushedFilters")
    )
