"""Table definitions for staging, the star schema and pending plays."""

from playledger.warehouse.spec import Field, TableSpec

STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        Field("artist"),
        Field("auth"),
        Field("firstname"),
        Field("gender"),
        Field("iteminsession"),
        Field("lastname"),
        Field("length", "double"),
        Field("level"),
        Field("location"),
        Field("method"),
        Field("page"),
        Field("registration", "bigint"),
        Field("sessionid", "bigint"),
        Field("song"),
        Field("status", "bigint"),
        Field("ts", "timestamp_ntz"),
        Field("useragent"),
        Field("userid"),
    ),
    partition_by="ts",
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Field("artist_id"),
        Field("artist_latitude", "double"),
        Field("artist_location"),
        Field("artist_longitude", "double"),
        Field("artist_name"),
        Field("duration", "double"),
        Field("num_songs", "bigint"),
        Field("song_id"),
        Field("title"),
        Field("year", "bigint"),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        Field("songplay_id", "bigint", required=True),
        Field("start_time", "timestamp_ntz", required=True),
        Field("user_id", required=True),
        Field("level"),
        Field("song_id", required=True),
        Field("artist_id", required=True),
        Field("session_id", required=True),
        Field("location"),
        Field("user_agent"),
    ),
    key=("songplay_id",),
    identity="songplay_id",
    distribute_by="artist_id",
    sort_by=("start_time",),
)

USERS = TableSpec(
    "users",
    (
        Field("user_id", required=True),
        Field("first_name"),
        Field("last_name"),
        Field("gender"),
        Field("level"),
    ),
    key=("user_id",),
    sort_by=("level",),
)

SONGS = TableSpec(
    "songs",
    (
        Field("song_id", required=True),
        Field("title"),
        Field("artist_id", required=True),
        Field("year"),
        Field("duration", "double"),
    ),
    key=("song_id",),
    distribute_by="artist_id",
)

ARTISTS = TableSpec(
    "artists",
    (
        Field("artist_id", required=True),
        Field("name"),
        Field("location"),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
    key=("artist_id",),
    distribute_by="artist_id",
)

TIME = TableSpec(
    "time",
    (
        Field("start_time", "timestamp_ntz", required=True),
        Field("hour", "int", required=True),
        Field("day", "int", required=True),
        Field("week", "int", required=True),
        Field("month", "int", required=True),
        Field("year", "int", required=True),
        Field("weekday", required=True),
    ),
    key=("start_time",),
    sort_by=("weekday",),
)

# Early-arriving facts: otherwise valid staged plays whose song is not in the catalogue yet.
PENDING_PLAYS = TableSpec(
    "waiting_plays",
    (
        *SONGPLAYS.pick(
            ["start_time", "user_id", "level", "session_id", "location", "user_agent"]
        ),
        *STAGING_SONGS.pick(["title", "artist_name"]),
    ),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
