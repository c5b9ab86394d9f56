"""Charts and rankings of songs and artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lit,
    row_number,
    unix_date,
    when,
)

from playledger.functions.dates import week_start
from playledger.operators.joins import skew_join
from playledger.operators.numbering import running_totals
from playledger.operators.ranking import top_n_per_group
from playledger.session import checkpoint, checkpoint_and_measure
from playledger.sources.dataset import Dataset
from playledger.star.facts import Facts


def rank_by_plays(
    counts: DataFrame, group_col: str, id_col: str, top_n: int
) -> DataFrame:
    """Return each group's top N by plays, with ``chart_position``; ties go to the lowest id."""
    return top_n_per_group(
        counts, [group_col], [desc("songplay_count"), id_col], top_n, "chart_position"
    )


def build_song_chart(facts: Facts, top_n: int = 20) -> DataFrame:
    """Return each week's top songs, with the previous week's position and weeks on the chart."""
    weekly_counts = facts.count_by("song_id", week_start=week_start("start_time"))
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = datediff("week_start", lag("week_start").over(song_window)) == 7
    return rank_by_plays(weekly_counts, "week_start", "song_id", top_n).select(
        "week_start",
        "chart_position",
        "song_id",
        "songplay_count",
        when(charted_last_week, lag("chart_position").over(song_window)).alias(
            "previous_position"
        ),
        row_number().over(song_window).alias("weeks_on_chart"),
    )


def build_location_charts(facts: Facts, top_n: int = 5) -> DataFrame:
    """Return the top artists per listener location, with their share of that location's plays."""
    counts = facts.count_by("location", "artist_id").filter(col("location") != "")
    totals = counts.groupBy("location").agg(
        F.sum("songplay_count").alias("local_plays")
    )
    top_artists = rank_by_plays(counts, "location", "artist_id", top_n)
    return top_artists.join(totals, "location").select(
        "location",
        "chart_position",
        "artist_id",
        "songplay_count",
        (col("songplay_count") / col("local_plays")).alias("play_share"),
    )


def compute_play_concentration(facts: Facts) -> DataFrame:
    """Rank all artists by play count, with their individual and cumulative share of plays."""
    play_count = col("songplay_count")
    counts, totals = checkpoint_and_measure(
        facts.count_by("artist_id"), plays=F.sum(play_count)
    )
    ranked = running_totals(
        counts,
        [play_count.desc(), "artist_id"],
        chart_position=lit(1),
        running_plays=play_count,
    )
    total_plays = lit(totals["plays"]).cast("bigint")
    return ranked.select(
        "artist_id",
        "chart_position",
        "songplay_count",
        (play_count / total_plays).alias("play_share"),
        (col("running_plays") / total_plays).alias("running_share"),
    )


def find_trending_artists(
    facts: Facts, baseline_weeks: int = 4, min_plays: int = 10, min_growth: float = 2.0
) -> DataFrame:
    """Find weeks in which an artist's plays reach ``min_growth`` times their trailing average.

    A week is eligible only if the service had plays in each of its baseline weeks.
    """
    weekly_counts = checkpoint(
        facts.count_by("artist_id", week_start=week_start("start_time"))
    )
    baseline_window = (
        Window.partitionBy("artist_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    play_count = col("songplay_count")
    baseline = (
        coalesce(F.sum(play_count).over(baseline_window), lit(0)) / baseline_weeks
    )
    eligible_weeks = (
        weekly_counts.select("week_start")
        .distinct()
        .select(explode(_following_weeks(baseline_weeks)).alias("week_start"))
        .groupBy("week_start")
        .count()
        .filter(col("count") == baseline_weeks)
    )
    candidates = weekly_counts.withColumn("baseline", baseline).filter(
        (play_count >= min_plays) & (play_count >= min_growth * col("baseline"))
    )
    return skew_join(candidates, eligible_weeks, "week_start", "left_semi").select(
        "week_start", "artist_id", "songplay_count", "baseline"
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 songs for each week."""
    return build_song_chart(Dataset(spark, data_dir).facts)


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists in each listener location."""
    return build_location_charts(Dataset(spark, data_dir).facts)


def artist_play_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated plays are among artists, which also shows distribution key skew."""
    return compute_play_concentration(Dataset(spark, data_dir).facts)


def trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists whose weekly plays are at least double their trailing four-week average."""
    return find_trending_artists(Dataset(spark, data_dir).facts)


def _following_weeks(num_weeks: int) -> Column:
    return array(
        *(date_add("week_start", 7 * offset) for offset in range(1, num_weeks + 1))
    )
