"""Listener profiles, engagement, retention and conversion to the paid level.

Events are deduplicated to one row per user and day or week before applying window functions, so
each user's window partition is bounded by the date range regardless of their event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from playledger.functions.dates import to_event_date, seconds_between, week_start
from playledger.functions.events import (
    all_not_null,
    is_valid_play,
    is_known_user,
    is_play,
)
from playledger.operators.joins import skew_join
from playledger.session import checkpoint
from playledger.sources.dataset import Dataset
from playledger.star.facts import Facts

ACTIVITY_PERIODS = (1, 7, 28)


def profile_listeners(facts: Facts) -> DataFrame:
    """Compute each listener's play, session, song and artist counts, paid share and top artist."""
    grouping_cols = ["session_id", "song_id", "artist_id"]
    subtotals = facts.of_listeners.groupingSets(
        [["user_id", column] for column in grouping_cols], "user_id", *grouping_cols
    ).agg(
        count("*").alias("plays"),
        count_if(col("level") == "paid").alias("paid_plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    is_artist_row = all_not_null("artist_id")
    artist_sort_key = when(is_artist_row, struct(-col("plays"), "artist_id"))
    return subtotals.groupBy("user_id").agg(
        F.sum(when(is_artist_row, col("plays"))).alias("songplay_count"),
        count("session_id").alias("session_count"),
        count("song_id").alias("song_count"),
        count("artist_id").alias("artist_count"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        (F.sum("paid_plays") / F.sum("plays")).alias("paid_share"),
        min_by("artist_id", artist_sort_key).alias("top_artist_id"),
    )


def count_active_users(
    events: DataFrame, periods: tuple[int, ...] = ACTIVITY_PERIODS
) -> DataFrame:
    """Count exact distinct users over the trailing periods ending on each day with activity.

    Each visit covers the days until that user's next visit, capped at the longest period. Visits
    are pre-aggregated by date and days covered, so only the counts are exploded across those days.
    """
    max_period = max(periods)
    next_visit = lead("visit").over(Window.partitionBy("userid").orderBy("visit"))
    days_covered = least(datediff(next_visit, "visit"), lit(max_period))
    days_since_visit = col("age")
    visit_count = col("count")
    return (
        events.filter(is_known_user() & all_not_null("ts"))
        .select("userid", to_event_date("ts").alias("visit"))
        .distinct()
        .withColumn("days_standing", days_covered)
        .groupBy("visit", "days_standing")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days_standing") - 1)))
        .groupBy(date_add("visit", days_since_visit).alias("activity_date"))
        .agg(
            F.min(days_since_visit).alias("days_quiet"),
            *(
                F.sum(when(days_since_visit < days, visit_count)).alias(
                    f"users_{days}d"
                )
                for days in periods
            ),
        )
        .filter(col("days_quiet") == 0)
        .drop("days_quiet")
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each first-play cohort that is active in each subsequent week."""
    first_week = F.min("week").over(Window.partitionBy("userid"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        events.filter(is_valid_play())
        .select("userid", week_start("ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_count"))
        .withColumn(
            "cohort_size", F.max("active_count").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_count") / col("cohort_size"))
        .select(
            "cohort_week", "weeks_since", "cohort_size", "active_count", "retention"
        )
    )


def find_streaks(events: DataFrame) -> DataFrame:
    """Summarise each listener's daily play streaks; ties for the longest go to the earliest."""
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = (
        events.filter(is_valid_play())
        .select(col("userid").alias("user_id"), to_event_date("ts").alias("day"))
        .distinct()
        .withColumn("streak", unix_date("day") - row_number)
        .groupBy("user_id", "streak")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
    )
    streak_sort_key = struct(-col("days"), "start")
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streak_count"),
        F.max("days").alias("longest_days"),
        min_by("start", streak_sort_key).alias("longest_start"),
        min_by("end", streak_sort_key).alias("longest_end"),
    )


def compute_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count free listeners who view the upgrade page, confirm, and then play as paid users.

    Each step is the user's earliest matching event strictly after the previous step. Users are
    grouped into cohorts by the week of their first free play.
    """
    valid_events = events.filter(is_known_user() & all_not_null("ts"))
    ts, level = col("ts"), col("level")
    users = (
        valid_events.filter(is_play())
        .groupBy("userid")
        .agg(
            F.min(when(level == "free", ts)).alias("entered"),
            F.max(when(level == "paid", ts)).alias("last_paid_play"),
        )
        .filter(all_not_null("entered"))
    )
    previous_step = "entered"
    for step, page in (("viewed", "Upgrade"), ("confirmed", "ConfirmUpgrade")):
        users = checkpoint(users)
        page_views = valid_events.filter(col("page") == page).select("userid", "ts")
        subsequent_views = skew_join(page_views, users, "userid").filter(
            ts > col(previous_step)
        )
        users = users.join(
            subsequent_views.groupBy("userid").agg(F.min(ts).alias(step)),
            "userid",
            "left",
        )
        previous_step = step

    return users.groupBy(week_start("entered").alias("cohort_week")).agg(
        count("entered").alias("free_count"),
        count("viewed").alias("viewed_count"),
        count("confirmed").alias("confirmed_count"),
        count_if(col("last_paid_play") > col("confirmed")).alias("paid_count"),
        avg(seconds_between("entered", "confirmed") / 3600).alias(
            "mean_hours_to_confirm"
        ),
    )


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listener with play volume, variety and share of paid plays."""
    return profile_listeners(Dataset(spark, data_dir).facts)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling daily, weekly and monthly active users for each day with activity."""
    return count_active_users(Dataset(spark, data_dir).events)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly listener retention, with cohorts defined by the week of first play."""
    return compute_weekly_retention(Dataset(spark, data_dir).events)


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's longest streak of consecutive days with a play."""
    return find_streaks(Dataset(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion funnel from first free play to first paid play, per weekly cohort."""
    return compute_upgrade_funnel(Dataset(spark, data_dir).events)
