"""Test jobs with no SQL equivalent against row-by-row reference models and their accuracy guarantees."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from instep.jobs import history, ingest, insights, live, schemas, tables
from instep.jobs.inputs import TICKETS
from tests.datasets import (
    delivered_files,
    expected_history,
    expected_tickets,
    read_file_changes,
    good_changes,
    query_duckdb,
    read_stored_rows,
)
from tests.helpers import assert_rows_equal
from tests.models import MICROSECOND, apply_history


@pytest.mark.parametrize(
    ("job", "selects"),
    [
        (
            ingest.read_change_files,
            lambda entry: entry.cipher == "none" and entry.codec == "off",
        ),
        (
            ingest.read_compressed_changes,
            lambda entry: entry.cipher == "none" and entry.codec != "off",
        ),
        (ingest.read_encrypted_changes, lambda entry: entry.cipher == "aes"),
    ],
)
def test_reads_change_files(spark, data_dir, job, selects):
    expected = [
        (entry.file_id, row_number, *map(row.get, TICKETS.names))
        for entry, _, rows, _ in delivered_files(spark, data_dir)
        if entry.target_table == "tickets" and selects(entry)
        for row_number, row in enumerate(rows, start=1)
    ]
    assert expected
    assert_rows_equal(job(spark, data_dir), expected)


def test_check_change_files(spark, data_dir):
    expected = [
        (
            entry.file_id,
            status,
            *(
                (len(changes), changes.count(None))
                if status in ("ok", "empty")
                else (None, None)
            ),
        )
        for entry, status, _, changes in delivered_files(spark, data_dir)
    ]
    assert_rows_equal(ingest.check_change_files(spark, data_dir), expected)


def test_stage_file_changes(spark, data_dir):
    def format_unmodified_columns(change):
        return ",".join(
            name
            for name in TICKETS.values
            if change.kind == "update" and name not in change.values
        )

    expected = [
        (
            *change.seq,
            change.batch,
            change.kind,
            *change.key,
            *map(change.values.get, TICKETS.values),
            format_unmodified_columns(change),
        )
        for change in read_file_changes(spark, data_dir, "tickets")
    ]
    assert_rows_equal(ingest.stage_file_changes(spark, data_dir), expected)


def test_write_batch_files(spark, data_dir):
    changes = read_file_changes(spark, data_dir, "tickets", strict=True)
    assert_rows_equal(
        live.write_batch_files(spark, data_dir), expected_tickets(data_dir, changes)
    )


@pytest.mark.parametrize(
    ("job", "strict"),
    [(history.write_history_batch_files, True), (history.salvage_history_files, False)],
)
def test_history_from_files(spark, data_dir, job, strict):
    assert_rows_equal(
        job(spark, data_dir),
        expected_history(
            data_dir, read_file_changes(spark, data_dir, "policy_history", strict)
        ),
    )


@pytest.mark.parametrize(
    ("job", "keep"),
    [
        (history.sync_history_table, False),
        (history.sync_history_keep_rewound_updates, True),
    ],
)
def test_history_from_change_feed(spark, data_dir, job, keep):
    assert_rows_equal(
        job(spark, data_dir),
        expected_history(data_dir, good_changes(data_dir, "policy_history"), keep),
    )


def test_find_skipped_history_updates(spark, data_dir):
    changes = good_changes(data_dir, "policy_history")
    _, skipped = apply_history(read_stored_rows(data_dir, "policy_history"), changes)
    expected = [
        (change.seq, change.batch, *change.key, skipped[change.seq])
        for change in changes
        if change.seq in skipped
    ]
    assert_rows_equal(history.find_skipped_history_updates(spark, data_dir), expected)


def test_describe_table(spark, data_root):
    default_attrs = (False, None, None, None)
    assert_rows_equal(
        tables.describe_table(spark, str(data_root / "sf0.001")),
        [
            ("ticket_id", 1, "LONG", True, None, None, None),
            ("policy_id", 2, "LONG", *default_attrs),
            ("urgent", 3, "BOOLEAN", *default_attrs),
            ("severity", 4, "SHORT", *default_attrs),
            ("replies", 5, "INT", *default_attrs),
            ("refund", 6, "DECIMAL", False, 12, 3, None),
            ("mood", 7, "FLOAT", *default_attrs),
            ("hours_spent", 8, "DOUBLE", *default_attrs),
            ("due_on", 9, "NAIVE_DATE", *default_attrs),
            ("opened_at", 10, "NAIVE_DATETIME", *default_attrs),
            ("thumb", 11, "BINARY", *default_attrs),
            ("attrs", 12, "JSON", *default_attrs),
            ("form_xml", 13, "STRING", False, None, None, 2147483647),
            ("body", 14, "STRING", False, None, None, 16777215),
            ("synced_at", 15, "NAIVE_DATETIME", *default_attrs),
        ],
    )


def test_lag_quantiles_are_within_rank_error(spark, data_dir):
    lags = defaultdict(list)
    for change in good_changes(data_dir, "accounts"):
        if change.values.get("changed_at") and change.values.get("synced_at"):
            lags[change.batch].append(
                (change.values["synced_at"] - change.values["changed_at"])
                // MICROSECOND
            )
    result = insights.sync_lag_quantiles(spark, data_dir).collect()
    assert sorted(row.batch_no for row in result) == sorted(lags)
    for row in result:
        sorted_lags = sorted(lags[row.batch_no])
        assert (row.lag_rows, row.max_lag) == (len(sorted_lags), sorted_lags[-1])
        for quantile, lag in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert lag in sorted_lags
            assert bisect_left(sorted_lags, lag) / len(sorted_lags) <= quantile + 0.002
            assert bisect_right(sorted_lags, lag) / len(sorted_lags) >= quantile - 0.002


def test_changed_keys_are_estimated_within_five_percent(spark, data_dir):
    _, exact_counts = query_duckdb(
        data_dir,
        """SELECT batch_no, count(*), count(DISTINCT account_id),
                  (SELECT count(DISTINCT account_id) FROM account_changes e WHERE e.batch_no <= c.batch_no)
           FROM account_changes c GROUP BY batch_no ORDER BY batch_no""",
    )
    for row, expected in zip(
        sorted(insights.estimate_changed_keys(spark, data_dir).collect()),
        exact_counts,
        strict=True,
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=3)


def test_candidate_key_cardinality_is_estimated_within_three_percent(spark, data_dir):
    result = schemas.profile_key_candidates(spark, data_dir).collect()
    assert len({row.candidate for row in result}) == 4
    for row in result:
        not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in row.candidate.split(",")
        )
        count_exprs = f"count(*), count(*) FILTER ({not_null}), count(DISTINCT ({row.candidate})) FILTER ({not_null})"
        [(total, non_null_count, distinct_count)] = query_duckdb(
            data_dir, f"SELECT {count_exprs} FROM lineitem"
        )[1]
        assert (row.total_rows, row.null_rows) == (total, total - non_null_count)
        assert row.est_distinct == pytest.approx(distinct_count, rel=0.03, abs=3)
        assert row.plausible == (
            total == non_null_count and row.est_distinct >= 0.97 * total - 3
        )


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_predictions_meet_baselines_on_holdout_batch(spark, data_dir):
    columns, rows = query_duckdb(
        data_dir,
        """WITH ranked AS (SELECT *, dense_rank() OVER (ORDER BY batch_no DESC) AS age FROM account_changes)
           SELECT account_id, count(DISTINCT seq) FILTER (age > 1) AS earlier_changes,
                  count(*) FILTER (age = 1) > 0 AS changed, count(*) FILTER (age = 2) > 0 AS changed_before
           FROM accounts LEFT JOIN ranked USING (account_id) GROUP BY account_id""",
    )
    predictions = insights.predict_changed_keys(spark, data_dir)
    assert_rows_equal(predictions.drop("chance"), [row[:3] for row in rows])

    result = predictions.toPandas()
    base_rate = pd.DataFrame(rows, columns=columns).changed_before.mean()
    assert result.chance.between(0, 1).all()
    baseline_auc = compute_roc_auc(result.earlier_changes, result.changed)
    assert compute_roc_auc(result.chance, result.changed) >= baseline_auc - 0.01
    assert np.mean((result.chance - result.changed) ** 2) <= np.mean(
        (base_rate - result.changed) ** 2
    )
