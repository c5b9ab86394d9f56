"""Exactly-once delivery of micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playledger.session import temporary_scratch
from playledger.warehouse import TableSpec, Warehouse

BATCH_MARK = "stream_batch"
BATCHES_PER_COMPACTION = 50


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. After a restart, Spark may redeliver it with the same ID."""

    rows: DataFrame
    number: int
    warehouse: Warehouse

    @property
    def marks(self) -> dict[str, int]:
        """Progress markers to commit atomically with the batch's writes."""
        return {BATCH_MARK: self.number}

    def is_new_to(self, spec: TableSpec) -> bool:
        return self.warehouse.state(spec.name).marks.get(BATCH_MARK, -1) < self.number


def build_table_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    process_batch: Callable[[MicroBatch], None],
    follow_up: Callable[[Warehouse], None] | None = None,
) -> DataStreamWriter:
    """Build a writer that processes each batch unless it is already committed to table ``spec``.

    ``process_batch`` must commit that table last, with the batch's progress markers. The checkpoint
    is stored in the table's directory, so a restarted stream resumes, while a dropped and recreated
    table starts from scratch. Small appends are compacted periodically, and intermediate results
    are cleaned up after each batch. The caller sets a trigger and starts the writer.

    Args:
        follow_up: An idempotent post-commit hook. It also runs for batches that were already
            committed.
    """
    warehouse.create(spec)
    checkpoint_dir = f"{spec.name}/_stream-{warehouse.state(spec.name).created_in}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, batch_id, warehouse)
        with temporary_scratch(warehouse.spark):
            if batch.is_new_to(spec):
                process_batch(batch)
            if follow_up:
                follow_up(warehouse)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            warehouse.compact(spec.name)

    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.root / checkpoint_dir
    )
    return writer.foreachBatch(process_batch_once)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start the stream and block until it has processed all available data and stopped."""
    writer.trigger(availableNow=True).start().awaitTermination()
