"""Attribution of likes, dislikes and saves to the preceding song play."""

from __future__ import annotations

import datetime as dt
from collections.abc import Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from playledger.functions.dates import to_event_date, hour_start
from playledger.functions.events import (
    PLAY_PAGE,
    SESSION_KEY,
    is_valid_session_event,
    is_play,
)
from playledger.operators.batches import CheckpointedBatch
from playledger.operators.sequences import SlicedWindow
from playledger.sources.dataset import Dataset
from playledger.streaming.replay import replay
from playledger.streaming.sink import MicroBatch, build_table_writer
from playledger.tables import STAGING_EVENTS
from playledger.warehouse import Field, TableSpec, Warehouse

REACTION_PAGES = ("Like", "Dislike", "SaveSong")
ATTRIBUTION_WINDOW_MINUTES = 10
PLAY_COLUMNS = [*SESSION_KEY, "ts", "artist", "song"]

SESSION_PLAYS = TableSpec(
    "session_plays",
    (*STAGING_EVENTS.pick(PLAY_COLUMNS), Field("play_date", "date", required=True)),
    partition_by="play_date",
)

REACTIONS = TableSpec(
    "play_reactions",
    (
        Field("user_id", required=True),
        Field("session_id", "bigint", required=True),
        Field("reacted_at", "timestamp_ntz", required=True),
        Field("reaction", required=True),
        Field("played_at", "timestamp_ntz"),
        Field("artist"),
        Field("song"),
        Field("reaction_date", "date", required=True),
    ),
    key=("user_id", "session_id", "reacted_at", "reaction"),
    partition_by="reaction_date",
)


def track_reactions(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Store each reaction with its play, reattributing it if a late play is a closer match."""
    warehouse.create(REACTIONS)
    relevant_events = events.filter(
        is_valid_session_event() & col("page").isin(PLAY_PAGE, *REACTION_PAGES)
    )
    stream = relevant_events.select(*PLAY_COLUMNS, "page")
    return build_table_writer(stream, warehouse, SESSION_PLAYS, _attribute_batch)


def attribute_reactions(reactions: DataFrame, plays: DataFrame) -> DataFrame:
    """Attribute each distinct reaction to its session's latest play in the preceding ten minutes.

    This is an as-of join implemented as a union and a forward fill, which avoids generating
    reaction-play pairs. Plays sort before reactions with the same timestamp.
    """
    timeline = plays.select(*PLAY_COLUMNS).unionByName(
        reactions, allowMissingColumns=True
    )
    session_window = SlicedWindow(
        SESSION_KEY, ["ts", "page", "artist", "song"], hour_start("ts")
    )
    play_struct = when(isnull("page"), struct("ts", "artist", "song"))
    max_lag = make_dt_interval(mins=lit(ATTRIBUTION_WINDOW_MINUTES))
    expiry_hour = hour_start(col("ts") + max_lag)
    matched_play = when(col("latest.ts") >= col("ts") - max_lag, col("latest"))
    return session_window.with_last_known_nearby(
        timeline, play_struct, "latest", expiry_hour
    ).select(
        col("userid").alias("user_id"),
        col("sessionid").alias("session_id"),
        col("ts").alias("reacted_at"),
        col("page").alias("reaction"),
        matched_play["ts"].alias("played_at"),
        matched_play["artist"].alias("artist"),
        matched_play["song"].alias("song"),
    )


def stream_play_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events as a stream and return every reaction with its attributed song."""
    events = Dataset(spark, data_dir).events.select(*PLAY_COLUMNS, "page")
    return replay(events, track_reactions).read(REACTIONS.name).drop("reaction_date")


def _attribute_batch(batch: MicroBatch) -> None:
    """Idempotently recompute attribution for the affected dates, then append the new plays."""
    warehouse = batch.warehouse
    new_events = CheckpointedBatch.of(batch.rows.distinct())
    new_plays = new_events.rows.filter(is_play()).select(*PLAY_COLUMNS)
    new_reactions = new_events.rows.filter(~is_play()).select(
        *SESSION_KEY, "ts", "page"
    )

    reaction_dates = _with_adjacent_dates(new_events.days, +1)
    existing_reactions = warehouse.read(REACTIONS.name, reaction_dates)
    existing_plays = warehouse.read(
        SESSION_PLAYS.name, _with_adjacent_dates(new_events.days, -1)
    )
    # Sessions absent from this batch only need the plays already attributed to their reactions.
    plays = new_plays.union(
        new_events.sieve(existing_plays, SESSION_KEY).select(*PLAY_COLUMNS)
    ).union(
        existing_reactions.filter(isnotnull("played_at")).select(
            "user_id", "session_id", "played_at", "artist", "song"
        )
    )
    attributed = attribute_reactions(
        new_reactions.union(existing_reactions.select(*REACTIONS.key)), plays
    )
    reactions_with_date = attributed.withColumn(
        "reaction_date", to_event_date("reacted_at")
    )
    warehouse.replace_partitions(REACTIONS.name, reactions_with_date, reaction_dates)
    warehouse.append(
        SESSION_PLAYS.name,
        new_plays.withColumn("play_date", to_event_date("ts")),
        marks=batch.marks,
    )


def _with_adjacent_dates(days: Set[dt.date], offset: int) -> set[dt.date]:
    ordinals = (day.toordinal() + offset for day in days)
    return {
        *days,
        *(
            dt.date.fromordinal(n)
            for n in ordinals
            if 1 <= n <= dt.date.max.toordinal()
        ),
    }
