"""Spark session utilities: local session setup, small local DataFrames, and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Recommended but optional Spark configs. The library only applies them to sessions it creates.
RECOMMENDED_SETTINGS = {
    # Clean up unreferenced checkpoints. Streaming queries create new ones for every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Decoding about twenty columns or more generates a method that is too long for the JVM to compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One sync generates more classes than the default cache holds, so the next sync would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local runs have few cores and small files. Smaller splits and shuffle partitions improve core utilization.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}

_SMALL_BYTES_PER_CORE = 4 * 2**20


def local_session(cores: int | str = "*", **settings: str) -> SparkSession:
    """Get or create a local session for tests and experiments. On a cluster, use the cluster's own session."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("instep")
    return builder.config(
        map=RECOMMENDED_SETTINGS | LOCAL_SETTINGS | settings
    ).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If contexts overlap, the first one restores the original value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a scan, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores, since it is often a single row group read by one task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _SMALL_BYTES_PER_CORE
        else df
    )


def resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve an existing folder to a fully qualified URI using the cluster's default file system and mount table."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .resolvePath(path)
        .toString()
    )


def create_local_df(
    spark: SparkSession, schema: str | StructType, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow embeds them in the plan and avoids Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate(spark: SparkSession, value: Column) -> Any:
    """Evaluate an expression that has no column references."""
    return spark.sql("VALUES (0)").select(value).first()[0]


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a micro-batch DataFrame from the stream's private session to ``spark`` and its configuration."""
    return create_local_df(spark, df.schema, []).union(df)


def run_concurrently[T](
    spark: SparkSession, *jobs: Callable[[], T], max_workers: int = 8
) -> list[T]:
    """Run independent Spark jobs concurrently, waiting for all of them to finish before raising the first error."""
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
