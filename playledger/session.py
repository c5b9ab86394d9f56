"""Spark session setup, shared scratch storage and checkpoints that survive executor loss."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from playledger.files import HadoopDirectory

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    # Spark defaults, set explicitly because they handle skewed join keys and output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Capturing a call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Large enough to cache all of a micro-batch's generated code, so the next batch can reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Input size at which it is worth running an extra job to reduce shuffle volume.
BULKY_BYTES = 8 << 20

# Parquet options for large tables, where file size matters more than speed.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

# Parquet options for rows of about 1 MB or more. Spark decodes thousands of rows per batch, but a
# batch never spans row groups, and by default Parquet checks row group size only every 100 rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("playledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for work whose cost depends on file count rather than data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source files of ``df``."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    # Spark reports Long.MaxValue for sources of unknown size.
    return sum(size for size in sizes if size < sys.maxsize)


def is_large_input(df: DataFrame) -> bool:
    return source_bytes(df) >= BULKY_BYTES


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="playledger-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    folder = f"{get_shared_folder(spark)}/playledger/{prefix}-{uuid.uuid4().hex}"
    if (tracked_folders := _temporary_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and checkpoints created inside the block."""
    tracked_folders: list[str] = []
    token = _temporary_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in tracked_folders:
            HadoopDirectory(spark, folder).remove()


def checkpoint(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to the shared folder and reading it back.

    ``DataFrame.checkpoint`` keeps the optimizer's size estimate, however inaccurate. Written files
    have a known size, so a stale estimate cannot cause a large table to be broadcast.

    Args:
        options: Parquet writer options, such as ``LARGE_ROW_WRITE_OPTIONS``.
    """
    spark = df.sparkSession
    location = new_scratch_folder(spark, "checkpoint")
    df.write.options(**(options or {})).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def checkpoint_and_measure(
    df: DataFrame, options: Mapping[str, str] | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = checkpoint(df.observe(observation, *metric_cols), options)
    return checkpointed_df, observation.get


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_and_measure(df, rows_saved=count("*"))
    return checkpointed_df, metrics["rows_saved"]


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, waiting for all before raising the first error."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
