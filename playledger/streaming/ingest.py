"""Streaming ingestion of log files into staging, plays into the fact table, and user upserts."""

from __future__ import annotations

import math
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from playledger.functions.dates import to_event_date
from playledger.functions.events import is_play
from playledger.plans.incremental import update_star
from playledger.session import new_scratch_folder
from playledger.sources import folders, records
from playledger.sources.dataset import Dataset
from playledger.sources.manifest import EVENT_MANIFEST, Manifest
from playledger.star.facts import (
    FACT_INPUT_COLUMNS,
    prepare_play_batch,
    build_songplay_rows,
)
from playledger.star.keyed import get_latest_user_records, extract_user_records
from playledger.streaming.replay import REPLAY_BATCHES, replay
from playledger.streaming.sink import MicroBatch, run_available_now, build_table_writer
from playledger.tables import SONGPLAYS, STAGING_EVENTS, USERS
from playledger.warehouse import Field, TableSpec, Warehouse

USER_INPUT_COLUMNS = "ts userid firstname lastname gender level".split()

# Merge-on-read table with one row per user and batch until compacted; use `read_live_users`.
LIVE_USERS = TableSpec(
    "live_users",
    (
        *USERS.fields,
        Field("last_seen", "timestamp_ntz"),
        Field("event_count", "bigint"),
    ),
    key=USERS.key,
    sort_by=USERS.sort_by,
)


def ingest_logs(
    raw_lines: DataFrame, warehouse: Warehouse, manifest: Manifest = EVENT_MANIFEST
) -> DataStreamWriter:
    """Parse log lines and stage each valid one exactly once; invalid lines are stored as rejects.

    Adds a ``file_path`` column to event staging to record the source file. If the warehouse has a
    star schema, every batch also updates its dimensions, facts and pending plays.
    """

    def append_batch(batch: MicroBatch) -> None:
        warehouse.append(STAGING_EVENTS.name, batch.rows, marks=batch.marks)

    parsed = records.parse_log_lines(raw_lines, manifest)
    warehouse.create(STAGING_EVENTS)
    warehouse.widen(STAGING_EVENTS.name, "file_path")
    return build_table_writer(
        parsed, warehouse, STAGING_EVENTS, append_batch, follow_up=update_star
    )


def feed_songplays(
    events: DataFrame, warehouse: Warehouse, songs: DataFrame
) -> DataStreamWriter:
    """Append each batch's fact rows, continuing the table's existing ID sequence."""

    def append_batch(batch: MicroBatch) -> None:
        plays, catalog = prepare_play_batch(batch.rows, songs)
        warehouse.append(
            SONGPLAYS.name, build_songplay_rows(plays.rows, catalog), marks=batch.marks
        )

    return build_table_writer(
        events.select(*FACT_INPUT_COLUMNS), warehouse, SONGPLAYS, append_batch
    )


def track_users(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each user's latest attributes and running event count.

    Each batch appends a delta containing only its own users. Once the deltas are at least as large
    as the base data, the table is compacted, which keeps write volume proportional to the input.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        new_records = extract_user_records(batch.rows).withColumn("event_count", lit(1))
        sizes = list(warehouse.folder_sizes(LIVE_USERS.name).values())
        if sizes and sum(sizes[1:]) >= sizes[0]:
            all_records = warehouse.read(LIVE_USERS.name).unionByName(new_records)
            warehouse.replace(
                LIVE_USERS.name, _merge_user_records(all_records), marks=batch.marks
            )
        else:
            warehouse.append(
                LIVE_USERS.name, _merge_user_records(new_records), marks=batch.marks
            )

    return build_table_writer(
        events.select(*USER_INPUT_COLUMNS), warehouse, LIVE_USERS, upsert_batch
    )


def read_live_users(warehouse: Warehouse) -> DataFrame:
    """Return one merged row for each user written by :func:`track_users`."""
    return _merge_user_records(warehouse.read(LIVE_USERS.name))


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source logs in batches of days and summarise the staged events by file and date."""
    log_lines = Dataset(spark, data_dir).log_lines
    root = new_scratch_folder(spark, "logs")
    warehouse = Warehouse.scratch(spark)
    writer = ingest_logs(folders.stream_log_folder(spark, root), warehouse)

    file_date = coalesce(folders.file_date().cast("string"), lit(""))
    days = sorted(day for (day,) in log_lines.select(file_date).distinct().collect())
    for batch_days in batched(days, math.ceil(len(days) / REPLAY_BATCHES) or 1):
        folders.unpack_log_lines(log_lines.filter(file_date.isin(*batch_days)), root)
        run_available_now(writer)

    return (
        warehouse.read(STAGING_EVENTS.name)
        .groupBy("file_path", to_event_date("ts").alias("event_date"))
        .agg(
            count("*").alias("event_count"),
            count_if(is_play()).alias("play_count"),
            F.max("ts").alias("last_ts"),
        )
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events as a stream, join them to the song catalogue and return the fact table."""
    dataset = Dataset(spark, data_dir)
    job = partial(feed_songplays, songs=dataset.songs)
    return replay(dataset.events.select(*FACT_INPUT_COLUMNS), job).read(SONGPLAYS.name)


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events as streaming upserts and return the user dimension, one row per user."""
    events = Dataset(spark, data_dir).events.select(*USER_INPUT_COLUMNS)
    return read_live_users(replay(events, track_users))


def _merge_user_records(user_records: DataFrame) -> DataFrame:
    merged = get_latest_user_records(
        user_records, F.sum("event_count").alias("event_count")
    )
    return merged.select(*LIVE_USERS.columns)
