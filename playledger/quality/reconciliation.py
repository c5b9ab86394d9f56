"""Reconciliation checks for plays that the fact join drops, duplicates or rejects.

Both sides are pre-aggregated by title and artist name before joining, so these checks stay cheap
even when the fact join itself would explode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from playledger.functions.dates import to_event_date
from playledger.functions.events import all_not_null, is_play, user_id_or_null
from playledger.operators.joins import skew_join
from playledger.sources.dataset import Dataset
from playledger.star.facts import CATALOG_IDS

PLAYED_SONG_KEY = ["artist", "song"]


def rename_to_log_columns(songs: DataFrame) -> DataFrame:
    """Rename the catalogue's artist name and title columns to match the event log schema."""
    return songs.withColumnsRenamed({"artist_name": "artist", "title": "song"})


def count_plays(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``play_count`` and any additional aggregates per ``artist`` and ``song``."""
    plays = events.filter(is_play()).groupBy(*PLAYED_SONG_KEY)
    return plays.agg(count("*").alias("play_count"), *aggregates)


def filter_not_in_catalog(played_songs: DataFrame, songs: DataFrame) -> DataFrame:
    """Filter the distinct played songs to those with no exact match in the catalogue."""
    return played_songs.join(
        rename_to_log_columns(songs).select(*PLAYED_SONG_KEY).distinct(),
        PLAYED_SONG_KEY,
        "left_anti",
    )


def reconcile_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Reconcile daily row counts across events, plays, catalogue matches and stored facts."""
    event_counts = events.groupBy(
        to_event_date("ts").alias("event_date"),
        is_play().alias("is_play"),
        all_not_null("ts", "userid", "sessionid").alias("is_storable"),
        *(when(is_play(), col(name)).alias(name) for name in PLAYED_SONG_KEY),
    ).agg(count("*").alias("events"))
    catalog_counts = (
        rename_to_log_columns(songs)
        .groupBy(*PLAYED_SONG_KEY)
        .agg(
            count("*").alias("matches"),
            count_if(all_not_null(*CATALOG_IDS)).alias("usable"),
        )
    )
    match_count = coalesce("matches", lit(0))
    facts_per_event = when(col("is_storable"), coalesce("usable", lit(0))).otherwise(0)

    def count_plays_where(condition: Column) -> Column:
        return F.sum(when(col("is_play") & condition, col("events")).otherwise(0))

    return (
        skew_join(event_counts, catalog_counts, PLAYED_SONG_KEY, "left")
        .groupBy("event_date")
        .agg(
            F.sum("events").alias("event_count"),
            count_plays_where(lit(True)).alias("play_count"),
            count_plays_where(match_count == 0).alias("unmatched_count"),
            count_plays_where(match_count == 1).alias("single_count"),
            count_plays_where(match_count > 1).alias("multiple_count"),
            F.sum(col("events") * (match_count - facts_per_event)).alias(
                "rejected_count"
            ),
            F.sum(col("events") * facts_per_event).alias("songplay_count"),
        )
    )


def find_unmatched_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return played songs missing from the catalogue, with the reason and listener count."""
    played_songs = count_plays(
        events,
        count_distinct(user_id_or_null()).alias("listener_count"),
        F.max("ts").alias("last_played"),
    )
    known_artists = (
        rename_to_log_columns(songs)
        .select("artist", lit(True).alias("is_known"))
        .distinct()
    )
    reason = (
        when(~all_not_null(*PLAYED_SONG_KEY), "missing_field")
        .when(col("is_known"), "unknown_title")
        .otherwise("unknown_artist")
    )
    return skew_join(
        filter_not_in_catalog(played_songs, songs), known_artists, "artist", "left"
    ).select(
        *PLAYED_SONG_KEY,
        reason.alias("reason"),
        "play_count",
        "listener_count",
        "last_played",
    )


def find_ambiguous_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Find duplicate (artist name, title) catalogue keys and count the extra join rows they add."""
    duplicate_keys = (
        rename_to_log_columns(songs)
        .filter(all_not_null(*PLAYED_SONG_KEY))
        .groupBy(*PLAYED_SONG_KEY)
        .agg(
            count("*").alias("catalog_rows"),
            count_distinct("song_id").alias("song_id_count"),
            count_distinct("artist_id").alias("artist_id_count"),
        )
        .filter(col("catalog_rows") > 1)
    )
    return (
        duplicate_keys.join(count_plays(events), PLAYED_SONG_KEY, "left")
        .fillna(0, "play_count")
        .withColumn("surplus_pairs", col("play_count") * (col("catalog_rows") - 1))
        .withColumnsRenamed({"artist": "artist_name", "song": "title"})
    )


def play_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged event counts with fact row counts for each day."""
    dataset = Dataset(spark, data_dir)
    return reconcile_plays(dataset.events, dataset.songs)


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played songs that the fact load drops because they have no catalogue match."""
    dataset = Dataset(spark, data_dir)
    return find_unmatched_songs(dataset.events, dataset.songs)


def ambiguous_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue entries that cause the fact join to count a play more than once."""
    dataset = Dataset(spark, data_dir)
    return find_ambiguous_songs(dataset.events, dataset.songs)
