"""Checkpoint an incremental batch and use its keys to pre-filter a much larger history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from playledger.functions.dates import to_event_date
from playledger.operators.joins import split_by_bloom_filter
from playledger.session import checkpoint

# Each hash is eight bytes, so this caps the broadcast keys at 16 MB.
MAX_BROADCAST_HASHES = 2_000_000


@dataclass(frozen=True)
class CheckpointedBatch:
    """Checkpointed rows with their count and distinct dates (``None`` for null timestamps)."""

    rows: DataFrame
    size: int
    days: frozenset[dt.date | None]

    @classmethod
    def of(cls, df: DataFrame, time_column: str = "ts") -> CheckpointedBatch:
        checkpointed = checkpoint(df)
        daily_counts = dict(
            checkpointed.groupBy(to_event_date(time_column)).count().collect()
        )
        return cls(checkpointed, sum(daily_counts.values()), frozenset(daily_counts))

    def thin_out(
        self,
        history: DataFrame,
        on: Sequence[str],
        history_on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Pre-filter ``history`` to a superset of the rows whose keys appear in the batch.

        If the batch is small enough, its key hashes are broadcast so that unrelated rows are
        dropped before any shuffle. Otherwise ``history`` is returned unfiltered. Null keys compare
        as equal.
        """
        if self.size > MAX_BROADCAST_HASHES:
            return history
        hashes = broadcast(self.rows.select(xxhash64(*on).alias("_batch_hash")))
        in_batch = xxhash64(*(history_on or on)) == col("_batch_hash")
        return history.join(hashes, in_batch, "left_semi")

    def sieve(self, history: DataFrame, on: Sequence[str]) -> DataFrame:
        """Apply :meth:`thin_out`, or a fixed-size Bloom filter if the batch is too big to broadcast."""
        filtered = self.thin_out(history, on)
        return (
            split_by_bloom_filter(history, self.rows, on)[0]
            if filtered is history
            else filtered
        )
