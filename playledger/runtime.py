"""Spark session setup, shared scratch storage, and caching and checkpointing helpers."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"

# Task startup overhead roughly equals the cost of processing this many rows.
_MIN_ROWS_PER_TASK = 5000

# Default upper limit on rows per task, assuming narrow rows.
ROWS_PER_TASK = 1_000_000

# A task can run several sorts over this many rows in about 200 MB of memory.
ROWS_PER_SORT = 250_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split partitions skewed by popular tracks, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run compiles several hundred small classes, and streams need the same ones every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("playledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, as it does in tests."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Where that is unset, a folder in the session's SQL warehouse stands in, which is shared too.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/playledger/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[None]:
    """Cache DataFrames for the duration of the block. Lost partitions are recomputed."""
    for df in dfs:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(dfs):
            df.unpersist()


def get_max_partitions(spark: SparkSession) -> int:
    """Return the partition cap: the larger of shuffle partitions and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def choose_partition_count(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Choose a partition count for ``row_count`` rows before a fan-out or CPU-intensive step.

    Adaptive query execution sizes partitions by bytes alone and would give such a step too few.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(2, usable_cores, math.ceil(row_count / rows_per_task))


def run_in_parallel(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one independent Spark action per item concurrently, sharing cluster resources."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
