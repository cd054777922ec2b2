import random
from datetime import datetime

import pytest

from instep import Feed, TableSpec
from instep.operators import keys, monitoring
from instep.operators.cascade import cascade_deletes
from instep.operators.forecast import predict_changed_keys
from instep.session import create_local_df
from tests.helpers import assert_rows_equal, day, good, table
from tests.models import MICROSECOND

ID_ONLY_SPEC = TableSpec.of({"id": "INT"}, ["id"])


def test_cascade_deletes_follow_long_chains_and_terminate_on_cycles(spark, slicing):
    rng = random.Random(3)
    parents = {n: n - 1 for n in range(200)}
    parents |= {
        200: 201,
        201: 202,
        202: 200,
        203: 203,
        204: 200,
        205: 206,
        206: 205,
        207: None,
        208: 99_999,
    }
    parents |= {n: rng.choice([150, rng.randrange(1500)]) for n in range(209, 1500)}
    deleted_ids = [0, 20, 205, 205, 99_999, None, 700]

    expected = []
    for node in parents:
        path = [node]
        while (
            path[-1] in parents
            and path[-1] not in deleted_ids
            and path[-1] not in path[:-1]
        ):
            path.append(parents[path[-1]])
        if path[-1] in parents and path[-1] in deleted_ids:
            expected.append((node, path[-1], len(path) - 1))

    df = create_local_df(spark, "id int, parent int", list(parents.items()))
    assert_rows_equal(
        cascade_deletes(
            df,
            "id",
            "parent",
            create_local_df(spark, "id int", [(n,) for n in deleted_ids]),
        ),
        expected,
    )


def predict_change_probabilities(spark, changes):
    changes_df = create_local_df(
        spark,
        "seq bigint, batch_no int, id int",
        [(seq, *change) for seq, change in enumerate(changes)],
    )
    target_table = table(spark, ID_ONLY_SPEC, [(n,) for n in range(100)])
    return dict(
        predict_changed_keys(target_table, Feed(changes_df))
        .select("id", "chance")
        .collect()
    )


def test_holdout_batch_does_not_leak_into_predictions(spark):
    rng = random.Random(4)
    training_changes = [
        (batch, key)
        for batch in range(5)
        for key in range(100)
        if rng.random() < key / 100
    ]
    predictions = predict_change_probabilities(spark, [*training_changes, (9, None)])
    assert predictions == predict_change_probabilities(
        spark, [*training_changes, *((9, key) for key in range(50))]
    )
    assert predictions[0] < predictions[99]


@pytest.mark.parametrize("changes", [[], [(1, 1)], [(1, 1), (2, 2)]])
def test_predictions_are_valid_with_little_or_no_history(spark, changes):
    assert all(
        0 <= probability <= 1
        for probability in predict_change_probabilities(spark, changes).values()
    )


def test_only_unique_non_null_key_candidates_are_plausible(spark):
    df = spark.range(200_000).selectExpr(
        "id DIV 4 AS a", "id % 4 AS b", "nullif(id, 7) AS c", "CAST(NULL AS int) AS d"
    )
    profile = keys.profile_key_candidates(df, [["a", "b"], ["a"], ["c"], ["d"]])
    assert_rows_equal(
        profile.select("candidate", "null_rows", "plausible"),
        [("a,b", 0, True), ("a", 0, False), ("c", 1, False), ("d", 200_000, False)],
    )


def test_lag_quantiles_return_observed_values_for_sentinel_timestamps(spark):
    spec = TableSpec.of(
        {"id": "INT", "changed": "UTC_DATETIME", "synced": "UTC_DATETIME"}, ["id"]
    )
    change_time_by_batch = {
        1: datetime(1000, 1, 1, microsecond=1),
        2: datetime.max,
        3: day(0),
    }
    changes = good(
        spark,
        spec,
        [
            (batch, "update", 1, time, day(9))
            for batch, time in change_time_by_batch.items()
        ],
    )
    expected = [
        (batch, 1, *[(day(9) - time) // MICROSECOND] * 4)
        for batch, time in change_time_by_batch.items()
    ]
    assert_rows_equal(monitoring.lag_quantiles(changes, "changed", "synced"), expected)


def test_estimate_changed_keys_ignores_null_keys(spark):
    df = create_local_df(
        spark, "batch int, id bigint", [(1, None), (2, 5), (2, 5), (3, None)]
    )
    assert_rows_equal(
        monitoring.estimate_changed_keys(df, "batch", "id"),
        [(1, 1, 0, 0), (2, 2, 1, 1), (3, 1, 0, 1)],
    )
