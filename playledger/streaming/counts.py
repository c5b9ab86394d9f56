"""Streaming play counts: per hour and level, and per artist over a 24-hour sliding window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, when
from pyspark.sql.streaming import DataStreamWriter

from playledger.functions.dates import to_event_date, hour_start, floor_to_interval
from playledger.functions.events import PLAY_KEY, get_timestamped_plays, is_known_user
from playledger.operators.batches import CheckpointedBatch
from playledger.reports.charts import rank_by_plays
from playledger.session import checkpoint
from playledger.sources.dataset import Dataset
from playledger.star.facts import FACT_INPUT_COLUMNS, StagedFacts, prepare_play_batch
from playledger.streaming.replay import replay
from playledger.streaming.sink import MicroBatch, build_table_writer
from playledger.tables import STAGING_EVENTS
from playledger.warehouse import Field, TableSpec, Warehouse

CHART_HOURS = 24
PANE_HOURS = 6

HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    (
        Field("hour_start", "timestamp_ntz", required=True),
        Field("level"),
        Field("play_count", "bigint", required=True),
        Field("listener_count", "bigint", required=True),
    ),
    key=("hour_start", "level"),
    sort_by=("hour_start",),
)

COUNTED_PLAYS = TableSpec(
    "counted_plays",
    (*STAGING_EVENTS.pick(PLAY_KEY), Field("play_date", "date", required=True)),
    key=tuple(PLAY_KEY),
    partition_by="play_date",
)

ARTIST_PANES = TableSpec(
    "artist_panes",
    (
        Field("pane_start", "timestamp_ntz", required=True),
        Field("artist_id", required=True),
        Field("songplay_count", "bigint", required=True),
        Field("play_date", "date", required=True),
    ),
    key=("pane_start", "artist_id"),
    partition_by="play_date",
)


def count_hourly_plays(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain exact play and listener counts per hour and level, deduplicating resent plays."""
    warehouse.create(HOURLY_PLAYS)
    return build_table_writer(
        get_timestamped_plays(events), warehouse, COUNTED_PLAYS, _count_new_plays
    )


def count_artist_panes(
    events: DataFrame, warehouse: Warehouse, songs: DataFrame
) -> DataStreamWriter:
    """Maintain songplay counts per artist and six-hour pane for :func:`build_sliding_chart`."""

    def process_batch(batch: MicroBatch) -> None:
        plays, catalog = prepare_play_batch(batch.rows, songs)
        pane_start = floor_to_interval("start_time", PANE_HOURS * 60)
        increments = StagedFacts(plays.rows, catalog).count_by(
            "artist_id", pane_start=pane_start
        )
        totals = (
            warehouse.read(ARTIST_PANES.name, plays.days)
            .unionByName(
                increments.withColumn("play_date", to_event_date("pane_start"))
            )
            .groupBy("play_date", *ARTIST_PANES.key)
            .agg(F.sum("songplay_count").alias("songplay_count"))
        )
        warehouse.replace_partitions(
            ARTIST_PANES.name, totals, plays.days, marks=batch.marks
        )

    return build_table_writer(
        events.select(*FACT_INPUT_COLUMNS), warehouse, ARTIST_PANES, process_batch
    )


def build_sliding_chart(panes: DataFrame, size: int = 10) -> DataFrame:
    """Return the top artists in each 24-hour window, sliding by one pane."""
    window = F.window("pane_start", f"{CHART_HOURS} hours", f"{PANE_HOURS} hours")
    counts = (
        panes.groupBy(window, "artist_id")
        .agg(F.sum("songplay_count").alias("songplay_count"))
        .withColumn("window_start", col("window.start"))
    )
    top_artists = rank_by_plays(counts, "window_start", "artist_id", size)
    return top_artists.select(
        "window_start", "chart_position", "artist_id", "songplay_count"
    )


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events as a stream and return the resulting hourly counts."""
    events = Dataset(spark, data_dir).events.select("page", *PLAY_KEY)
    return replay(events, count_hourly_plays).read(HOURLY_PLAYS.name)


def stream_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events as a stream and return the top ten artists per 24-hour sliding window."""
    dataset = Dataset(spark, data_dir)
    job = partial(count_artist_panes, songs=dataset.songs)
    return build_sliding_chart(
        replay(dataset.events.select(*FACT_INPUT_COLUMNS), job).read(ARTIST_PANES.name)
    )


def _count_new_plays(batch: MicroBatch) -> None:
    """Add previously unseen plays and listeners to the totals, then record the plays as counted."""
    warehouse = batch.warehouse
    incoming = CheckpointedBatch.of(batch.rows)
    counted_df = incoming.thin_out(
        warehouse.read(COUNTED_PLAYS.name, incoming.days), ["userid"]
    )
    plays = checkpoint(
        incoming.rows.withColumn("is_new", lit(True))
        .union(counted_df.select(*PLAY_KEY, lit(False)))
        .groupBy(*PLAY_KEY)
        .agg(every("is_new").alias("is_new"))
    )
    if batch.is_new_to(HOURLY_PLAYS):
        increments = plays.groupBy(
            hour_start("ts").alias("hour_start"), "level", "userid"
        ).agg(
            count_if("is_new").alias("play_count"),
            when(is_known_user() & every("is_new"), 1)
            .otherwise(0)
            .alias("listener_count"),
        )
        totals = (
            warehouse.read(HOURLY_PLAYS.name)
            .unionByName(increments.drop("userid"))
            .groupBy(*HOURLY_PLAYS.key)
            .agg(
                *(F.sum(name).alias(name) for name in ("play_count", "listener_count"))
            )
        )
        warehouse.replace(HOURLY_PLAYS.name, totals, marks=batch.marks)
    new_plays = plays.filter("is_new").select(
        *PLAY_KEY, to_event_date("ts").alias("play_date")
    )
    warehouse.append(COUNTED_PLAYS.name, new_plays, marks=batch.marks)
