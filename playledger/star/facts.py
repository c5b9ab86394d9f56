"""Build songplay facts by joining play events to the song catalog."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playledger.functions.dates import hour_start
from playledger.functions.events import all_not_null, is_known_user, is_play
from playledger.operators.batches import CheckpointedBatch
from playledger.operators.bundles import batched_shuffle_join
from playledger.operators.codebook import DictionaryEncoder
from playledger.operators.joins import find_hot_keys, skew_join
from playledger.operators.sequences import SlicedWindow
from playledger.session import ZSTD_WRITE_OPTIONS, checkpoint, is_broadcastable
from playledger.tables import SONGPLAYS

# The event columns needed to build facts.
FACT_INPUT_COLUMNS = (
    "page ts userid level sessionid location useragent artist song".split()
)

CATALOG_JOIN_KEY = ["title", "artist_name"]
CATALOG_IDS = ["song_id", "artist_id"]
REQUIRED_PLAY_COLUMNS = [
    name for name in SONGPLAYS.required_inputs if name not in CATALOG_IDS
]


def select_plays(events: DataFrame) -> DataFrame:
    """Return play events with the fact table's column names and the catalog join key."""
    return events.filter(is_play()).select(
        col("ts").alias("start_time"),
        col("userid").alias("user_id"),
        "level",
        col("sessionid").cast("string").alias("session_id"),
        "location",
        col("useragent").alias("user_agent"),
        col("song").alias("title"),
        col("artist").alias("artist_name"),
    )


def select_valid_plays(events: DataFrame) -> DataFrame:
    """Return plays with no nulls in the event columns that the fact table requires."""
    return select_plays(events).filter(all_not_null(*REQUIRED_PLAY_COLUMNS))


def select_valid_songs(songs: DataFrame) -> DataFrame:
    """Return the join key and ids of catalog rows where both ids are non-null."""
    return songs.filter(all_not_null(*CATALOG_IDS)).select(
        *CATALOG_JOIN_KEY, *CATALOG_IDS
    )


def build_songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner join plays to the catalog on exact title and artist name.

    Keys are not trimmed or case-folded. Unmatched plays are dropped, and duplicates on either side
    fan out. Rows with nulls in required columns are left for the writer to reject.

    There is no broadcast hint because the catalog grows over time: Spark broadcasts it while it is
    small, and otherwise splits the partitions skewed by popular songs.
    """
    catalog = songs.select(*CATALOG_JOIN_KEY, *CATALOG_IDS)
    return (
        select_plays(events)
        .join(catalog, CATALOG_JOIN_KEY)
        .select(*SONGPLAYS.input_columns)
    )


def build_encoded_songplay_rows(
    events: DataFrame, songs: DataFrame
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Like :func:`build_songplay_rows`, but with location and user agent dictionary-encoded.

    Returns the encoded rows and a function that decodes them. Uses a batched shuffle join if the
    catalog is too large to broadcast. The result is checkpointed so that validation and id
    assignment do not recompute the join.
    """
    columns_to_encode = ["location", "useragent"]
    encoder = DictionaryEncoder(events, columns_to_encode)
    encoded_df = encoder.encode(events, columns_to_encode)
    catalog = songs.select(*CATALOG_JOIN_KEY, *CATALOG_IDS)
    if is_broadcastable(catalog):
        joined_df = build_songplay_rows(encoded_df, songs)
    else:
        # Putting the artist first clusters equal artist ids in the output, which compresses better.
        join_key = ["artist_name", "title"]
        hot_hashes = _hot_key_hashes(events, ["artist", "song"]) + _hot_key_hashes(
            songs, join_key
        )
        joined_df = batched_shuffle_join(
            select_plays(encoded_df), catalog, join_key, hot_hashes
        )
    checkpointed_df = checkpoint(
        joined_df.select(*SONGPLAYS.input_columns), ZSTD_WRITE_OPTIONS
    )
    return checkpointed_df, partial(encoder.decode, columns=["location", "user_agent"])


def _hot_key_hashes(df: DataFrame, join_key: list[str]) -> list[int]:
    (hashes,) = find_hot_keys(df.filter(all_not_null(*join_key)), join_key)
    return hashes


def prepare_play_batch(
    events: DataFrame, songs: DataFrame
) -> tuple[CheckpointedBatch, DataFrame]:
    """Return a batch's checkpointed plays and the catalog prefiltered to candidate matches."""
    plays = CheckpointedBatch.of(events.filter(is_play()).select(*FACT_INPUT_COLUMNS))
    return plays, plays.thin_out(songs, ["song", "artist"], CATALOG_JOIN_KEY)


class Facts:
    """Songplay facts used as the input to reports."""

    def __init__(self, df: DataFrame):
        self.rows = df

    @property
    def of_listeners(self) -> DataFrame:
        """The facts filtered to known users."""
        return self.rows.filter(is_known_user("user_id"))

    def count_by(self, *columns: str, **derived: Column) -> DataFrame:
        """Compute ``songplay_count`` grouped by fact columns and values derived from the play."""
        group_keys = [*columns, *(expr.alias(name) for name, expr in derived.items())]
        return self.rows.groupBy(*group_keys).agg(count("*").alias("songplay_count"))


class StagedFacts(Facts):
    """Facts computed on demand from staging rows, matching what a load would write."""

    def __init__(self, events: DataFrame, songs: DataFrame):
        self._plays = select_valid_plays(events)
        self._catalog = select_valid_songs(songs)
        joined_df = self._plays.join(self._catalog, CATALOG_JOIN_KEY)
        super().__init__(joined_df.select(*SONGPLAYS.input_columns))

    def count_by(self, *columns: str, **derived: Column) -> DataFrame:
        """Pre-aggregate plays before joining the catalog, so that only counts are shuffled."""
        play_keys = [
            *(name for name in columns if name not in CATALOG_IDS),
            *(expr.alias(name) for name, expr in derived.items()),
        ]
        play_counts = self._plays.groupBy(*CATALOG_JOIN_KEY, *play_keys).agg(
            count("*").alias("_plays")
        )
        return (
            skew_join(play_counts, self._catalog, CATALOG_JOIN_KEY)
            .groupBy(*columns, *derived)
            .agg(F.sum("_plays").alias("songplay_count"))
        )


def session_plays_and_window(
    facts: Facts, column: str
) -> tuple[DataFrame, SlicedWindow]:
    """Return distinct plays of ``column`` per known-user session and the window ordering them."""
    session_key = ["user_id", "session_id"]
    order_by = ["start_time", column]
    window = SlicedWindow(session_key, order_by, hour_start("start_time"))
    return window.distinct(facts.of_listeners.select(*session_key, *order_by)), window
