"""Star schema tables at their declared grain: one row per key, with deterministic ids.

Deduplication uses a max aggregate, so it is partially aggregated before the shuffle and does not
depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, least, lit, unix_date

from playledger.functions.dates import to_event_date
from playledger.functions.events import all_not_null, is_known_user
from playledger.operators.ranking import max_per_key
from playledger.operators.stretches import number_rows_by_range
from playledger.sources.dataset import Dataset
from playledger.star.dimensions import (
    ARTIST_COLUMN_MAPPING,
    USER_COLUMN_MAPPING,
    song_rows,
    with_calendar_columns,
)
from playledger.star.facts import CATALOG_IDS, Facts
from playledger.tables import ARTISTS, SONGPLAYS, USERS

USER_PRECEDENCE = ["last_seen", "first_name", "last_name", "gender", "level"]

# In weeks since 1970. Out-of-range timestamps are clamped to the first or last week's bucket.
MAX_WEEK_INDEX = 8191


def extract_user_records(events: DataFrame) -> DataFrame:
    """Extract user attributes from each known-user event, with its timestamp as ``last_seen``."""
    renamed_df = events.filter(is_known_user()).withColumnsRenamed(
        {**USER_COLUMN_MAPPING, "ts": "last_seen"}
    )
    return renamed_df.select("user_id", *USER_PRECEDENCE)


def get_latest_user_records(user_records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each user's latest record. Null timestamps rank last; greater values break ties."""
    return max_per_key(user_records, ["user_id"], USER_PRECEDENCE, *aggregates)


def current_users(events: DataFrame) -> DataFrame:
    return get_latest_user_records(extract_user_records(events)).select(*USERS.columns)


def deduplicate_artists(songs: DataFrame) -> DataFrame:
    """Keep one row per artist id, preferring rows with both coordinates, then greater values."""
    artists = songs.filter(all_not_null("artist_id")).withColumnsRenamed(
        ARTIST_COLUMN_MAPPING
    )
    has_coords = all_not_null("latitude", "longitude").alias("located")
    deduped_df = max_per_key(
        artists, ["artist_id"], [has_coords, *ARTIST_COLUMN_MAPPING.values()]
    )
    return deduped_df.select(*ARTISTS.columns)


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    """Keep one row per song id, preferring the latest year, then greater values.

    Any known year takes precedence over the placeholder 0.
    """
    valid_songs = songs.filter(all_not_null(*CATALOG_IDS))
    order_by = ["year", "duration", "title", "artist_id"]
    return song_rows(max_per_key(valid_songs, ["song_id"], order_by))


def build_play_time_rows(facts: Facts) -> DataFrame:
    """Return calendar columns per distinct fact timestamp, so joins cannot duplicate facts."""
    return with_calendar_columns(facts.rows.select("start_time").distinct())


def assign_fact_ids(facts: Facts) -> DataFrame:
    """Assign sequential ids from 0, ordering facts by time and then by the remaining columns."""
    time_col, *tiebreakers = SONGPLAYS.input_columns
    week = (unix_date(to_event_date(time_col)) / 7).cast("int")
    bucket = least(greatest(week, lit(0)), lit(MAX_WEEK_INDEX))
    numbered_df = number_rows_by_range(
        facts.rows, bucket, time_col, SONGPLAYS.identity, ties=tiebreakers
    )
    return numbered_df.select(*SONGPLAYS.columns)


def users_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, with the attributes of their latest event."""
    return current_users(Dataset(spark, data_dir).events)


def artists_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist id, preferring records with coordinates."""
    return deduplicate_artists(Dataset(spark, data_dir).songs)


def time_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of calendar columns per distinct play timestamp."""
    return build_play_time_rows(Dataset(spark, data_dir).facts)


def songplay_id_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with gapless ids that are deterministic across rebuilds."""
    return assign_fact_ids(Dataset(spark, data_dir).facts)
