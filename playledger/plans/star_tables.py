"""Jobs that build star tables from staging and query the stored results."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from playledger.functions.dates import timestamp_literal
from playledger.plans.lifecycle import row_counts
from playledger.plans.loader import Loader, build_scratch_star, get_or_build_star
from playledger.quality.profile import profile_columns
from playledger.session import run_concurrently
from playledger.sources.dataset import Dataset
from playledger.tables import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS
from playledger.warehouse import RefusedWriteError, TableSpec, Warehouse
from playledger.warehouse.catalog import apply_colocated

HOLIDAYS_START = dt.datetime(2024, 12, 24, 18)
HOLIDAYS_END = dt.datetime(2025, 1, 2, 6)


def load_star_strict(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame
) -> DataFrame:
    """Overwrite each star table unless its input violates a not-null constraint; report per table.

    A table whose write is rejected keeps its existing rows and does not block the others.
    """
    loader = Loader(warehouse, strict=True, concurrent=False)

    def try_load_table(spec: TableSpec) -> DataFrame:
        try:
            (report,) = loader.fill_star(events, songs, [spec])
            refused = False
        except RefusedWriteError as exc:
            report, refused = exc.report, True
        return row_counts(warehouse, [spec]).select(
            "table_name",
            lit(report.offered_rows).cast("bigint").alias("offered_rows"),
            lit(report.rejected_rows).cast("bigint").alias("violating_rows"),
            lit(refused).alias("refused"),
            col("row_count").alias("stored_rows"),
        )

    tasks = [partial(try_load_table, spec) for spec in STAR_TABLES]
    return reduce(DataFrame.union, run_concurrently(warehouse.spark, tasks))


def read_plays_between(
    warehouse: Warehouse, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Read facts from ``start`` (inclusive) to ``end`` (exclusive), both naive UTC datetimes.

    The predicate is pushed down to the Parquet reader, which skips out-of-range pages in the
    time-sorted files.
    """
    start_time = col("start_time")
    in_range = (start_time >= timestamp_literal(start)) & (
        start_time < timestamp_literal(end)
    )
    return warehouse.read(SONGPLAYS.name).filter(in_range)


def summarise_artists(warehouse: Warehouse) -> DataFrame:
    """Count artist rows, songs and plays per artist, from three tables bucketed by ``artist_id``.

    Each table is aggregated to one row per artist before joining, so fan-out cannot inflate counts.
    """

    def summarise(artists: DataFrame, songs: DataFrame, plays: DataFrame) -> DataFrame:
        artists = artists.groupBy("artist_id").agg(count("*").alias("artist_rows"))
        songs = songs.groupBy("artist_id").agg(count("*").alias("song_rows"))
        plays = plays.groupBy("artist_id").agg(
            count("*").alias("songplay_count"),
            count_distinct("song_id").alias("songs_played"),
        )
        return (
            artists.join(songs, "artist_id", "left")
            .join(plays, "artist_id", "left")
            .fillna(0)
        )

    return apply_colocated(
        warehouse, [ARTISTS.name, SONGS.name, SONGPLAYS.name], summarise
    )


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all star tables, then return row, null and distinct counts for every column."""
    warehouse = build_scratch_star(Dataset(spark, data_dir), *STAR_TABLES)
    tables = {spec.name: warehouse.read(spec.name) for spec in STAR_TABLES}
    return profile_columns(tables).drop("empty_count", "max_bytes")


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: plays joined to the catalog, with ids starting at 0."""
    return build_scratch_star(Dataset(spark, data_dir), SONGPLAYS).read(SONGPLAYS.name)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension: distinct user attributes across all events."""
    return build_scratch_star(Dataset(spark, data_dir), USERS).read(USERS.name)


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the song dimension: one row per catalog record."""
    return build_scratch_star(Dataset(spark, data_dir), SONGS).read(SONGS.name)


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artist dimension: distinct artist attributes across the catalog."""
    return build_scratch_star(Dataset(spark, data_dir), ARTISTS).read(ARTISTS.name)


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension: calendar fields for every event."""
    return build_scratch_star(Dataset(spark, data_dir), TIME).read(TIME.name)


def plays_in_time_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = HOLIDAYS_START,
    end: dt.datetime = HOLIDAYS_END,
) -> DataFrame:
    """Return the facts in a time range, first building the time-sorted fact table if needed."""
    warehouse = get_or_build_star(Dataset(spark, data_dir), SONGPLAYS)
    return read_plays_between(warehouse, start, end).drop(SONGPLAYS.identity)


def colocated_artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each artist from the co-bucketed fact, song and artist tables."""
    return summarise_artists(
        get_or_build_star(Dataset(spark, data_dir), SONGPLAYS, SONGS, ARTISTS)
    )
