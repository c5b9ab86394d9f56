"""A summary table of plays per day and level, refreshed incrementally by date partition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from playledger.functions.dates import to_event_date
from playledger.functions.events import get_timestamped_plays, user_id_or_null
from playledger.operators.batches import CheckpointedBatch
from playledger.sources.dataset import Dataset
from playledger.warehouse import Field, TableSpec, Warehouse

DAILY_PLAYS = TableSpec(
    "daily_plays",
    (
        Field("play_date", "date", required=True),
        Field("level"),
        Field("play_count", "bigint", required=True),
        Field("listener_count", "bigint", required=True),
    ),
    key=("play_date", "level"),
    partition_by="play_date",
)


def summarise_daily_plays(plays: DataFrame) -> DataFrame:
    return (
        plays.distinct()
        .groupBy(to_event_date("ts").alias("play_date"), "level")
        .agg(
            count("*").alias("play_count"),
            count_distinct(user_id_or_null()).alias("listener_count"),
        )
    )


def rebuild_summary(warehouse: Warehouse, events: DataFrame) -> None:
    """Rebuild the summary table from all ``events``, partitioned by date."""
    warehouse.create(DAILY_PLAYS)
    warehouse.replace(
        DAILY_PLAYS.name, summarise_daily_plays(get_timestamped_plays(events))
    )


def refresh_summary(
    warehouse: Warehouse, history: Dataset, new_events: DataFrame
) -> frozenset[dt.date]:
    """Recompute the date partitions that have plays in ``new_events``, and return those dates.

    Distinct listener counts are not additive, so each affected date is re-aggregated from both
    ``history`` and the new batch. Other dates are neither read nor written.
    """
    batch = CheckpointedBatch.of(get_timestamped_plays(new_events))
    plays = get_timestamped_plays(history.events_on(batch.days)).union(batch.rows)
    warehouse.replace_partitions(
        DAILY_PLAYS.name, summarise_daily_plays(plays), batch.days
    )
    return batch.days


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from staging, then refresh the dates affected by the new batch."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rebuild_summary(warehouse, dataset.events)
    refreshed_dates = refresh_summary(warehouse, dataset, dataset.delivered_events)
    is_refreshed = col("play_date").isin(sorted(refreshed_dates))
    return warehouse.read(DAILY_PLAYS.name).withColumn("refreshed", is_refreshed)
