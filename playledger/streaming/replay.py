"""Replay of stored events through a streaming job to backfill its tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor
from pyspark.sql.streaming import DataStreamWriter

from playledger.files import HadoopDirectory
from playledger.operators.numbering import global_row_index, with_position
from playledger.session import new_scratch_folder
from playledger.streaming.sink import run_available_now
from playledger.warehouse import Warehouse

REPLAY_BATCHES = 3
MAX_REPLAY_BATCH_ROWS = 1_000_000_000

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def replay(
    events: DataFrame, job: StreamJob, min_batches: int = REPLAY_BATCHES
) -> Warehouse:
    """Run ``job`` over all ``events`` in their stored order, and return its new warehouse.

    The events are delivered as files in at least ``min_batches`` batches of bounded size. The
    stream stops after each batch and restarts from its checkpoint, like a scheduled job.
    """
    spark = events.sparkSession
    replay_dir = HadoopDirectory(spark, new_scratch_folder(spark, "replay"))
    warehouse = Warehouse.scratch(spark)
    events_with_position = with_position(events)
    row_index, row_count = global_row_index(events_with_position)
    batch_id = floor(
        row_index / min(max(row_count, 1) / min_batches, MAX_REPLAY_BATCH_ROWS)
    ).alias("wave")
    events_with_position.select(*events.columns, batch_id).write.partitionBy(
        "wave"
    ).parquet(replay_dir / "waiting")

    HadoopDirectory(spark, replay_dir / "landed").create()
    reader = spark.readStream.schema(events.schema)
    writer = job(
        reader.parquet(replay_dir / "landed", recursiveFileLookup=True), warehouse
    )
    for name in replay_dir.children("waiting"):
        replay_dir.move(f"waiting/{name}", f"landed/{name.replace('=', '-')}")
        run_available_now(writer)
    return warehouse
