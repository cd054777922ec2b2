import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from instep.operators.skew import HotKeys, max_before, last_before, next_value

ROW_COUNT = 600_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: key 0 has a third of the rows, with tightly clustered positions and mostly null values."""
    return spark.range(ROW_COUNT).selectExpr(
        "IF(id % 3 = 0, 0, id DIV 9 + 1) AS key",
        "IF(id % 100 = 0, id * id + id, id) * 2 + IF(id % 100 = 0, 1, 0) AS position",
        "id % 2 AS phase",
        "IF(id % 3 > 0 OR id % 200001 = 0, hash(id), NULL) AS value",
    )


@pytest.fixture(scope="module")
def keys(rows):
    return HotKeys.find(rows, ["key"])


@pytest.fixture(autouse=True)
def fixed_partitions(configure):
    """Disable auto-broadcast and partition coalescing, which would hide how the small test data is distributed."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def max_hot_rows_per_task(df, computed_column):
    by_task = (
        df.withColumn("task", spark_partition_id()).where("key = 0").groupBy("task")
    )
    return max(
        row.rows
        for row in by_task.agg(
            count("*").alias("rows"), F.max(computed_column)
        ).collect()
    )


def test_evenly_distributed_keys_are_not_hot(rows):
    assert HotKeys.find(rows.where("key > 0"), ["key"]).hot is None


def test_scan_distributes_hot_key_evenly_across_partitions(rows, keys):
    assert [row.key for row in keys.hot.collect()] == [0]
    scanned_df = keys.scan(
        rows, [col("position")], {"next": next_value(col("position"))}
    )
    assert max_hot_rows_per_task(scanned_df, "next") < ROW_COUNT / 10


def test_salted_join_distributes_hot_key_without_dropping_or_duplicating_rows(
    rows, keys
):
    joined_df = keys.join(
        rows,
        rows.selectExpr("key", "-key AS negated").distinct(),
        col("position"),
        "inner",
    )
    assert tuple(
        joined_df.selectExpr("count(*)", "count_if(key = -negated)").first()
    ) == (ROW_COUNT, ROW_COUNT)
    assert max_hot_rows_per_task(joined_df, "negated") < ROW_COUNT / 10


def test_sliced_scan_matches_window_partitioned_by_key(rows, keys):
    value = col("value")
    position = col("position")
    window_functions = {
        "latest": last_before(value),
        "most": max_before(value),
        "next": next_value(position),
    }
    scanned_df = keys.scan(rows, [col("phase"), position], window_functions)
    window = "PARTITION BY key ORDER BY phase, position"
    expected_df = rows.selectExpr(
        "*",
        f"lag(value) IGNORE NULLS OVER ({window}) AS latest",
        f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS most",
        f"lead(position) OVER ({window}) AS next",
    )
    assert scanned_df.count() == ROW_COUNT
    assert expected_df.exceptAll(scanned_df.select(expected_df.columns)).isEmpty()
