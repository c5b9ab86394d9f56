"""Play counts by artist, subscription level, weekday, calendar period and decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    hour,
    isnull,
    lit,
    stack,
    when,
)

from playledger.functions.dates import calendar_parts, to_event_date, day_of_week_string
from playledger.functions.events import all_not_null, user_id_or_null
from playledger.operators.numbering import number_rows
from playledger.sources.dataset import Dataset
from playledger.star.facts import CATALOG_IDS, Facts
from playledger.tables import ARTISTS, SONGPLAYS, TIME
from playledger.warehouse.catalog import apply_colocated

SATURDAY = 6


def count_artist_plays(facts: Facts, artists: DataFrame) -> DataFrame:
    """Count plays per artist id and name.

    As in a plain join to the artist dimension, a play counts once per matching dimension row.
    Both sides are pre-aggregated, so the join fan-out is never materialised.
    """
    artist_row_counts = artists.groupBy("artist_id", "name").agg(
        count("*").alias("artist_rows")
    )
    return artist_row_counts.join(facts.count_by("artist_id"), "artist_id").select(
        col("name").alias("artist_name"),
        (col("songplay_count") * col("artist_rows")).alias("songplay_count"),
    )


def join_weekday(songplays: DataFrame, time_dim: DataFrame, weekday: int) -> DataFrame:
    """Return the facts for a weekday (0 is Sunday), once per matching time dimension row."""
    weekday_timestamps = time_dim.filter(col("weekday") == str(weekday)).select(
        "start_time"
    )
    return songplays.join(weekday_timestamps, "start_time").select(*SONGPLAYS.columns)


def build_weekly_heatmap(facts: Facts) -> DataFrame:
    """Count plays and listeners for all 168 hours of the week, zero-filling hours with no plays."""
    level = col("level")
    hourly_counts = facts.rows.groupBy(
        day_of_week_string("start_time").alias("weekday"),
        hour("start_time").alias("hour"),
    ).agg(
        count("*").alias("songplay_count"),
        count_if(level == "free").alias("free_count"),
        count_if(level == "paid").alias("paid_count"),
        count_distinct(user_id_or_null("user_id")).alias("listener_count"),
    )
    all_hours = facts.rows.sparkSession.range(7 * 24, numPartitions=1).select(
        floor(col("id") / 24).cast("string").alias("weekday"),
        (col("id") % 24).cast("int").alias("hour"),
    )
    return all_hours.join(hourly_counts, ["weekday", "hour"], "left").fillna(0)


def build_calendar_rollup(facts: Facts) -> DataFrame:
    """Count plays and exact distinct listeners and songs per day, month, year and in total.

    Facts are pre-aggregated to one row per (day, listener) and one per (day, song), so the
    grouping sets expand those rows rather than the full fact table.
    """
    null_id = lit(None).cast("string")
    stacked_ids = stack(
        lit(2),
        user_id_or_null("user_id"),
        null_id,
        lit(0),
        null_id,
        col("song_id"),
        lit(1),
    ).alias("user", "song", "plays")
    daily_counts = (
        facts.rows.select(to_event_date("start_time").alias("date"), stacked_ids)
        .groupBy("date", "user", "song")
        .agg(F.sum("plays").alias("plays"))
        .withColumns(calendar_parts("date"))
    )
    period_cols = ["year", "month", "day"]
    period_counts = daily_counts.groupingSets(
        [
            [*period_cols[:depth], "user", "song"]
            for depth in range(len(period_cols) + 1)
        ],
        *period_cols,
        "user",
        "song",
    ).agg(F.sum("plays").alias("plays"))
    # Add a row with zero plays so that the grand total exists even if there are no facts.
    placeholder_row = facts.rows.sparkSession.range(1, numPartitions=1).toDF("plays")
    grain = (
        when(isnull("year"), "total")
        .when(isnull("month"), "year")
        .when(isnull("day"), "month")
        .otherwise("day")
    )
    return (
        period_counts.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy(grain.alias("grain"), *period_cols)
        .agg(
            F.sum("plays").alias("songplay_count"),
            count("user").alias("listener_count"),
            count("song").alias("song_count"),
        )
    )


def compute_reach_by_decade(facts: Facts, songs: DataFrame) -> DataFrame:
    """Compute the share of each decade's songs that were played. Year 0 is treated as unknown."""
    year = F.max(when(col("year") > 0, col("year")))
    song_decades = (
        songs.filter(all_not_null(*CATALOG_IDS))
        .groupBy("song_id")
        .agg((year - year % 10).alias("decade"))
    )
    return (
        song_decades.join(facts.count_by("song_id"), "song_id", "left")
        .groupBy("decade")
        .agg(
            count("*").alias("song_count"),
            count("songplay_count").alias("played_count"),
            coalesce(F.sum("songplay_count"), lit(0)).alias("songplay_count"),
        )
        .withColumn("played_share", col("played_count") / col("song_count"))
    )


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all played artists, sorted by play count in descending order."""
    dataset = Dataset(spark, data_dir)
    if dataset.stores(SONGPLAYS, ARTISTS):
        counts = apply_colocated(
            dataset.warehouse,
            [SONGPLAYS.name, ARTISTS.name],
            lambda songplays, artists: count_artist_plays(Facts(songplays), artists),
        )
    else:
        counts = count_artist_plays(dataset.facts, dataset.dimension(ARTISTS))
    return counts.orderBy(desc("songplay_count"), "artist_name")


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by the user's subscription level at the time of each play."""
    return Dataset(spark, data_dir).facts.count_by("level")


def plays_on_weekday(
    spark: SparkSession, data_dir: str, weekday: int = SATURDAY
) -> DataFrame:
    """Return the plays on the given weekday, joined to the time dimension."""
    dataset = Dataset(spark, data_dir)
    songplays = dataset.facts.rows.filter(
        day_of_week_string("start_time") == str(weekday)
    )
    if SONGPLAYS.identity not in songplays.columns:
        songplays = number_rows(songplays, SONGPLAYS.identity)
    return join_weekday(songplays, dataset.dimension(TIME), weekday)


def listening_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by weekday and hour, for free and paid users."""
    return build_weekly_heatmap(Dataset(spark, data_dir).facts)


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and songs by day, with month, year and grand totals."""
    return build_calendar_rollup(Dataset(spark, data_dir).facts)


def catalog_reach_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of catalogue songs played at least once, by release decade."""
    dataset = Dataset(spark, data_dir)
    return compute_reach_by_decade(dataset.facts, dataset.songs)
