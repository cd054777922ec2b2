"""Checkpoints and intermediate results, written to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from instep.errors import SyncError
from instep.session import setting

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise SyncError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="instep-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, with a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (checkpoint_paths := _temporary_folders.get()) is not None:
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def checkpoint_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, Sequence[Any]]:
    """Checkpoint a DataFrame and compute aggregate ``metrics`` in the same pass, avoiding an extra job."""
    observed_df = df.observe(
        "measures", *(metric.alias(f"_{i}") for i, metric in enumerate(metrics))
    )
    checkpointed_df = checkpoint(observed_df)
    # An Observation would wait for a listener event, which a busy cluster may drop.
    metrics_row = observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed_df, [metrics_row.get(i) for i in range(len(metrics))]


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints created in this context. Results that depend on them must be written first."""
    checkpoint_paths: list[str] = []
    token = _temporary_folders.set(checkpoint_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in checkpoint_paths:
            _delete_scratch_path(spark, path)


@contextmanager
def loop_storage(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes an iteration's result to Parquet and reads it back. Files are deleted on exit.

    A checkpoint would retain its plan's size estimate, which each iteration's joins multiply until query planning
    stalls. Reading back from Parquet gives accurate size statistics. Upstream shuffle files are also deleted
    immediately instead of accumulating until the next garbage collection.
    """
    scratch_dir = scratch_path(spark, "loop")
    iteration_counter = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(iteration_counter)}"
        with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        _delete_scratch_path(spark, scratch_dir)


def _delete_scratch_path(spark: SparkSession, scratch_dir: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
