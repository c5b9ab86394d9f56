"""Keys and predicates for the app's log events."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

PLAY_PAGE = "NextSong"
CLOSE_ACCOUNT_PAGE = "CloseAccount"

# Session ids are not unique across users.
SESSION_KEY = ["userid", "sessionid"]

# Deduplication key: plays that match on these columns are duplicates of the same event.
PLAY_KEY = ["userid", "sessionid", "iteminsession", "ts", "level"]


def is_play() -> Column:
    """Check for a song play. The page match is case-sensitive, so ``nextsong`` does not count."""
    return col("page") == PLAY_PAGE


def is_known_user(user_column: str = "userid") -> Column:
    """Check for a known user. The id is empty for logged-out events and null for malformed ones."""
    return col(user_column) != ""


def user_id_or_null(user_column: str = "userid") -> Column:
    """Return the user id, or null for unknown users so that distinct counts ignore them."""
    return when(is_known_user(user_column), col(user_column))


def all_not_null(*columns: str) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_valid_session_event() -> Column:
    """Check that an event has a known user, a session id and a timestamp."""
    return is_known_user() & all_not_null("sessionid", "ts")


def is_valid_play() -> Column:
    """Check that an event is a play with a known user and a timestamp."""
    return is_play() & is_known_user() & all_not_null("ts")


def get_timestamped_plays(events_df: DataFrame) -> DataFrame:
    """Return the key columns of every play that has a timestamp, including duplicates."""
    return events_df.filter(is_play() & all_not_null("ts")).select(*PLAY_KEY)
