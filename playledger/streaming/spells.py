"""Sessionization of each user's plays into listening sessions, with a 30-minute inactivity gap."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval
from pyspark.sql.streaming import DataStreamWriter

from playledger.functions.dates import (
    get_covering_date_ranges,
    to_event_date,
    floor_to_interval,
    timestamp_literal,
)
from playledger.functions.events import is_valid_play
from playledger.operators.batches import CheckpointedBatch
from playledger.sources.dataset import Dataset
from playledger.streaming.replay import replay
from playledger.streaming.sink import MicroBatch, build_table_writer
from playledger.warehouse import Field, TableSpec, Warehouse

SESSION_GAP_MINUTES = 30

LISTENING_SESSIONS = TableSpec(
    "listening_spells",
    (
        Field("user_id", required=True),
        Field("first_play", "timestamp_ntz", required=True),
        Field("last_play", "timestamp_ntz", required=True),
        Field("play_count", "bigint", required=True),
        Field("end_date", "date", required=True),
    ),
    key=("user_id", "first_play"),
    sort_by=("first_play",),
    partition_by="end_date",
)


def track_spells(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each user's listening sessions; a late play may extend a session or merge two."""
    plays = events.filter(is_valid_play()).select(col("userid").alias("user_id"), "ts")
    return build_table_writer(plays, warehouse, LISTENING_SESSIONS, _merge_batch)


def build_partial_sessions(plays: DataFrame) -> DataFrame:
    """Pre-aggregate plays into one partial session per user and 30-minute interval.

    Plays in the same interval can never be further apart than the session gap.
    """
    partial_sessions = plays.groupBy(
        "user_id", floor_to_interval("ts", SESSION_GAP_MINUTES).alias("slot")
    ).agg(
        F.min("ts").alias("first_play"),
        F.max("ts").alias("last_play"),
        count("*").alias("play_count"),
    )
    return partial_sessions.drop("slot")


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial and existing sessions that overlap or are within the session gap.

    Each user has fewer than 100 input rows per day, so the window partitions stay small.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_play", "last_play")
    previous_end = F.max("last_play").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_play") > previous_end + make_dt_interval(
        mins=lit(SESSION_GAP_MINUTES)
    )
    return (
        partial_sessions.withColumn("after_silence", is_new_session)
        .withColumn("spell_no", count_if("after_silence").over(user_window))
        .groupBy("user_id", "spell_no")
        .agg(
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
            F.sum("play_count").alias("play_count"),
        )
        .drop("spell_no")
    )


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events as a stream and return every listening session, including open ones."""
    events = Dataset(spark, data_dir).events.select("page", "userid", "ts")
    return replay(events, track_spells).read(LISTENING_SESSIONS.name).drop("end_date")


def _merge_batch(batch: MicroBatch) -> None:
    warehouse = batch.warehouse
    partials = CheckpointedBatch.of(build_partial_sessions(batch.rows), "last_play")
    dates = partials.days | _find_affected_partitions(
        warehouse.read(LISTENING_SESSIONS.name), sorted(partials.days)
    )
    existing_sessions = warehouse.read(LISTENING_SESSIONS.name, dates).drop("end_date")
    sessions = merge_partial_sessions(existing_sessions.unionByName(partials.rows))
    sessions_with_date = sessions.withColumn("end_date", to_event_date("last_play"))
    warehouse.replace_partitions(
        LISTENING_SESSIONS.name, sessions_with_date, dates, marks=batch.marks
    )


def _find_affected_partitions(sessions: DataFrame, days: list[dt.date]) -> set[dt.date]:
    """Return the partitions of sessions, of any length, that a play on ``days`` could affect.

    Parquet statistics let Spark skip the other partitions without reading their rows.
    """
    gap = make_dt_interval(mins=lit(SESSION_GAP_MINUTES))
    one_day = make_dt_interval(days=lit(1))
    overlap_conditions = (
        (col("last_play") >= timestamp_literal(first_day) - gap)
        & (col("first_play") <= timestamp_literal(last_day) + one_day + gap)
        for first_day, last_day in get_covering_date_ranges(days)
    )
    end_dates = (
        sessions.filter(reduce(or_, overlap_conditions, lit(False)))
        .select("end_date")
        .distinct()
    )
    return {end_date for (end_date,) in end_dates.collect()}
