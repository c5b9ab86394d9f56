"""Build the rows that the load writes to the four dimension tables.

Every variant in staging is kept, so declared keys may have duplicates. See ``keyed`` for versions
deduplicated by key. Rows with nulls in required columns are left for the writer to reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playledger.functions.dates import calendar_parts
from playledger.star.facts import build_songplay_rows
from playledger.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS

# Mappings from staging column names to dimension column names.
USER_COLUMN_MAPPING = {
    "userid": "user_id",
    "firstname": "first_name",
    "lastname": "last_name",
}
ARTIST_COLUMN_MAPPING = {
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}


def build_user_rows(events: DataFrame) -> DataFrame:
    """Return distinct user attributes across all events; a user seen at two levels has two rows."""
    return (
        events.withColumnsRenamed(USER_COLUMN_MAPPING).select(*USERS.columns).distinct()
    )


def song_rows(songs: DataFrame) -> DataFrame:
    """Return one row per catalog row, casting the year to string and keeping its placeholder 0."""
    return songs.withColumn("year", col("year").cast("string")).select(*SONGS.columns)


def artist_rows(songs: DataFrame) -> DataFrame:
    """Return distinct artist attributes; an id credited under two names has two rows."""
    return (
        songs.withColumnsRenamed(ARTIST_COLUMN_MAPPING)
        .select(*ARTISTS.columns)
        .distinct()
    )


def time_rows(events: DataFrame) -> DataFrame:
    """Return calendar columns for every event; repeated timestamps produce duplicate rows."""
    return with_calendar_columns(events.select(col("ts").alias("start_time")))


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add calendar columns derived from ``start_time``."""
    return df.withColumns(calendar_parts("start_time"))


def build_star_rows(table_name: str, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the unvalidated rows to load into the named star schema table."""
    builders = {
        SONGPLAYS.name: lambda: build_songplay_rows(events, songs),
        USERS.name: lambda: build_user_rows(events),
        SONGS.name: lambda: song_rows(songs),
        ARTISTS.name: lambda: artist_rows(songs),
        TIME.name: lambda: time_rows(events),
    }
    return builders[table_name]()
