"""App session analytics. A session is identified by the composite key (user id, session id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from playledger.functions.dates import hour_start, to_epoch_micros
from playledger.functions.events import (
    SESSION_KEY,
    all_not_null,
    is_valid_session_event,
    is_play,
)
from playledger.operators.joins import skew_join
from playledger.operators.repeats import distinct_wide_rows
from playledger.operators.sequences import SlicedWindow
from playledger.session import checkpoint
from playledger.sources.dataset import Dataset


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Deduplicate events and compute each session's time range, counts and entry and exit pages."""
    page_view = struct("ts", "page")
    session_artist_stats = (
        distinct_wide_rows(
            events.filter(all_not_null(*SESSION_KEY, "ts")), [*SESSION_KEY, "ts"]
        )
        .groupBy(*SESSION_KEY, when(is_play(), col("artist")).alias("played_artist"))
        .agg(
            F.min(page_view).alias("first_step"),
            F.max(page_view).alias("last_step"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
        )
    )
    first_view = F.min("first_step")
    last_view = F.max("last_step")
    return session_artist_stats.groupBy(
        col("userid").alias("user_id"), col("sessionid").alias("session_id")
    ).agg(
        first_view["ts"].alias("started"),
        last_view["ts"].alias("ended"),
        F.sum("events").alias("event_count"),
        F.sum("plays").alias("play_count"),
        count("played_artist").alias("artist_count"),
        first_view["page"].alias("entry_page"),
        last_view["page"].alias("exit_page"),
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count in-session page transitions and their share of all transitions from the source page."""
    page_views = (
        events.filter(is_valid_session_event() & all_not_null("page"))
        .select(*SESSION_KEY, "ts", col("page").alias("to_page"))
        .distinct()
    )
    session_window = SlicedWindow(SESSION_KEY, ["ts", "to_page"], hour_start("ts"))
    transitions = checkpoint(
        session_window.with_previous(page_views, "to_page", "from_page")
        .filter(all_not_null("from_page"))
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("step_count"))
    )
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("step_count").alias("departures")
    )
    return skew_join(transitions, outgoing_totals, "from_page").select(
        *transitions.columns,
        (col("step_count") / col("departures")).alias("step_share"),
    )


def compute_skip_rates(events: DataFrame, skip_threshold: float = 0.5) -> DataFrame:
    """Compute the skip rate of each song.

    A play is skipped if the next one starts before ``skip_threshold`` times the song's length has
    elapsed. The logs have no stop events, so the last play of each session is excluded.
    """
    plays = (
        events.filter(is_play() & is_valid_session_event())
        .select(*SESSION_KEY, "ts", "artist", "song", "length")
        .distinct()
        .withColumn("start", to_epoch_micros("ts"))
    )
    descending_window = SlicedWindow(
        SESSION_KEY, ["start"], hour_start("ts"), descending=True
    )
    is_skipped = (col("next_start") - col("start")) / 1e6 < col(
        "length"
    ) * skip_threshold
    return (
        descending_window.with_previous_distinct(plays, "next_start")
        .filter(all_not_null("next_start", "artist", "song") & (col("length") > 0))
        .groupBy("artist", "song")
        .agg(
            count("*").alias("judged_count"),
            count_if(is_skipped).alias("skipped_count"),
        )
        .withColumn("skip_rate", col("skipped_count") / col("judged_count"))
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per app session."""
    return summarise_sessions(Dataset(spark, data_dir).events)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and shares of page-to-page transitions in the app."""
    return count_page_transitions(Dataset(spark, data_dir).events)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each song is skipped before half of it has played."""
    return compute_skip_rates(Dataset(spark, data_dir).events)
