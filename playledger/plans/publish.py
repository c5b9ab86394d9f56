"""Tables for downstream consumers: deduplicated events and denormalised song plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playledger.functions.events import all_not_null
from playledger.operators.joins import find_hot_keys, salted_join
from playledger.sources.dataset import Dataset
from playledger.star.dimensions import with_calendar_columns
from playledger.star.facts import CATALOG_IDS, Facts
from playledger.star.keyed import deduplicate_artists, current_users
from playledger.tables import STAGING_EVENTS
from playledger.warehouse import Field, TableSpec, Warehouse

CLEAN_EVENTS = TableSpec(
    "clean_events", (*STAGING_EVENTS.fields, Field("copies", "bigint", required=True))
)

WIDE_PLAYS = TableSpec(
    "songplays_wide",
    (
        Field("start_time", "timestamp_ntz", required=True),
        Field("user_id", required=True),
        Field("level"),
        Field("gender"),
        Field("current_level"),
        Field("song_id", required=True),
        Field("title"),
        Field("artist_id", required=True),
        Field("artist_name"),
        Field("artist_location"),
        Field("year", "int"),
        Field("month", "int"),
        Field("hour", "int"),
        Field("weekday"),
    ),
    sort_by=("start_time",),
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its occurrence count in ``copies``."""
    return events.groupBy(*STAGING_EVENTS.columns).agg(count("*").alias("copies"))


def denormalise_facts(facts: Facts, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Enrich each fact with its user, song, artist and calendar attributes.

    Every lookup table is unique on its join key, so the output has exactly one row per fact.
    """
    users = current_users(events).select(
        "user_id", "gender", col("level").alias("current_level")
    )
    titles = (
        songs.filter(all_not_null(*CATALOG_IDS))
        .groupBy("song_id")
        .agg(F.max("title").alias("title"))
    )
    artists = deduplicate_artists(songs).select(
        "artist_id",
        col("name").alias("artist_name"),
        col("location").alias("artist_location"),
    )
    wide_df = facts.rows
    join_keys = (["user_id"], ["artist_id"], ["song_id"])
    for lookup_df, join_key, hot_keys in zip(
        (users, artists, titles), join_keys, find_hot_keys(wide_df, *join_keys)
    ):
        wide_df = salted_join(wide_df, lookup_df, join_key, hot_keys, "left")
    return with_calendar_columns(wide_df).select(*WIDE_PLAYS.columns)


def dedupe_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staged events, without duplicates from redelivery or reloading."""
    events = Dataset(spark, data_dir).events
    return Warehouse.scratch(spark).save(CLEAN_EVENTS, deduplicate_events(events))


def songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalised table of plays that analysts can query without joins."""
    dataset = Dataset(spark, data_dir)
    wide_df = denormalise_facts(dataset.facts, dataset.events, dataset.songs)
    return Warehouse.scratch(spark).save(WIDE_PLAYS, wide_df)
