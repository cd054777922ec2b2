"""Traverse parent references to find the rows affected by cascading deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, struct, when

from instep.functions.columns import col, is_true
from instep.operators.skew import HotKeys, get_hot_key_threshold
from instep.scratch import checkpoint, loop_storage


def cascade_deletes(
    df: DataFrame, key_column: str, parent_column: str, deleted: DataFrame
) -> DataFrame:
    """Return deleted rows and their descendants, with the nearest deleted row (``deleted_via``) and ``hops`` to it.

    Uses pointer jumping: each iteration extends a row's ancestor path with the path that starts at its endpoint.
    Path length doubles each time, so the number of joins is logarithmic in the depth. Paths are dropped at a null or
    missing parent. If an iteration reaches no deleted row, no later one can, so the loop also terminates on cycles.
    """
    paths = _init_paths(df, key_column, parent_column, deleted)
    resolved_paths = None
    is_resolved = col("arrived")
    with loop_storage(df.sparkSession) as materialize:
        while True:
            observation = Observation()
            paths = materialize(
                paths.observe(
                    observation,
                    count_if(is_resolved).alias("arrived"),
                    count("*").alias("all"),
                )
            )
            resolved_count, pending_count = (
                observation.get["arrived"],
                observation.get["all"] - observation.get["arrived"],
            )
            resolved_paths = (
                paths.where(is_resolved)
                if resolved_paths is None
                else resolved_paths.union(paths.where(is_resolved))
            )
            if not resolved_count or not pending_count:
                return checkpoint(resolved_paths.drop("arrived")).toDF(
                    key_column, "deleted_via", "hops"
                )
            paths = _extend_paths(
                paths.where(~is_resolved), resolved_paths, pending_count
            )


def _init_paths(
    df: DataFrame, key_column: str, parent_column: str, deleted: DataFrame
) -> DataFrame:
    """Build the initial paths: deleted rows are resolved at zero hops, and all other rows point to their parent."""
    deleted_keys = deleted.select(
        col(key_column).alias("origin"), lit(True).alias("is_hit")
    ).distinct()
    edges = df.select(
        col(key_column).alias("origin"), col(parent_column).alias("parent")
    )
    is_deleted = is_true(col("is_hit"))
    paths = edges.join(deleted_keys, "origin", "left").select(
        "origin",
        when(is_deleted, col("origin")).otherwise(col("parent")).alias("reached"),
        when(is_deleted, 0).otherwise(1).alias("hops"),
        is_deleted.alias("arrived"),
    )
    return paths.dropna(subset="reached")


def _extend_paths(
    pending_paths: DataFrame, resolved_paths: DataFrame, pending_count: int
) -> DataFrame:
    """Join each pending path to the path that starts at its endpoint. The join key may be heavily skewed."""
    may_be_skewed = pending_count > get_hot_key_threshold(pending_paths.sparkSession)
    hot_keys = (
        HotKeys.find(pending_paths, ["reached"])
        if may_be_skewed
        else HotKeys(["reached"])
    )
    next_paths = pending_paths.union(resolved_paths).select(
        col("origin").alias("reached"),
        struct("reached", "hops", "arrived").alias("onward"),
    )
    return hot_keys.join(
        pending_paths, next_paths, salt=col("origin"), how="inner"
    ).select(
        "origin",
        "onward.reached",
        (col("hops") + F.col("onward.hops")).alias("hops"),
        "onward.arrived",
    )
