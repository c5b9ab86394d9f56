"""Forecast next week's hourly plays as a weekly volume trend times hour-of-week seasonality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    hour,
    lit,
    make_dt_interval,
    pmod,
    when,
    zeroifnull,
)

from playledger.functions.dates import to_event_date, timestamp_literal
from playledger.functions.events import is_play
from playledger.session import checkpoint_and_measure
from playledger.sources.dataset import Dataset

FORECAST_START = dt.date(2025, 1, 20)
SUBSCRIPTION_LEVELS = ["free", "paid"]
HOURS_PER_WEEK = 7 * 24

# Exponential decay factor: each week's weight relative to the following week.
WEEK_DECAY = 0.7

# Added to the variance of the week index to shrink a slope fitted on only one or two weeks.
TREND_DAMPING = 0.25

# With this many historical plays, a level's own seasonality has the same weight as the prior.
SEASONALITY_PRIOR_PLAYS = 100_000


def forecast_week(events: DataFrame, start: dt.date = FORECAST_START) -> DataFrame:
    """Return forecast and actual plays per level and hour for the week beginning at ``start``.

    The forecast uses only plays before ``start``.
    """
    hour_offset = datediff(to_event_date("ts"), lit(start)) * 24 + hour("ts")
    before_end = col("ts") < timestamp_literal(start + dt.timedelta(weeks=1))
    past_plays = F.sum(when(col("week") < 0, col("plays")).otherwise(0))
    hourly_counts, totals = checkpoint_and_measure(
        events.filter(is_play() & col("level").isin(SUBSCRIPTION_LEVELS) & before_end)
        .groupBy(
            "level",
            floor(hour_offset / HOURS_PER_WEEK).alias("week"),
            pmod(hour_offset, HOURS_PER_WEEK).alias("slot"),
        )
        .agg(count("*").alias("plays")),
        past_plays=past_plays,
    )
    zero_counts = events.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        explode(lit(SUBSCRIPTION_LEVELS)), lit(0), col("id").cast("int"), lit(0)
    )
    slots = (
        hourly_counts.union(zero_counts)
        .groupBy("level", "slot")
        .agg(
            past_plays.alias("past_plays"),
            F.sum(when(col("week") == 0, col("plays"))).alias("actual_count"),
        )
    )
    return slots.join(_forecast_weekly_volume(hourly_counts), "level", "left").select(
        (timestamp_literal(start) + make_dt_interval(hours="slot")).alias("hour_start"),
        "level",
        "actual_count",
        (
            zeroifnull("volume") * _estimate_seasonal_share(totals["past_plays"] or 0)
        ).alias("forecast_count"),
    )


def forecast_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly plays per subscription level, alongside the actual counts."""
    return forecast_week(Dataset(spark, data_dir).events)


def _forecast_weekly_volume(hourly_counts: DataFrame) -> DataFrame:
    """Fit a weighted linear trend to each level's past weekly totals and evaluate it at week 0."""
    week, plays = col("week"), col("plays")
    weeks_ago = F.max(week).over(Window.partitionBy("level")) - week
    weekly_totals = (
        hourly_counts.filter(week < 0)
        .groupBy("level", "week")
        .agg(F.sum(plays).alias("plays"))
        .withColumn("weight", F.pow(WEEK_DECAY, weeks_ago))
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("weight")) / F.sum("weight")

    variance = weighted_mean(week * week) - weighted_mean(week) ** 2
    slope = (
        weighted_mean(week * plays) - weighted_mean(week) * weighted_mean(plays)
    ) / (variance + TREND_DAMPING)
    volume = greatest(weighted_mean(plays) - slope * weighted_mean(week), lit(0.0))
    return weekly_totals.groupBy("level").agg(volume.alias("volume"))


def _estimate_seasonal_share(total_past_plays: int) -> Column:
    """Estimate each hourly slot's share of its level's weekly plays.

    Individual slots are noisy, so each is shrunk towards a prior: the product of its day-of-week
    and hour-of-day shares across all levels. The shrinkage decreases as history grows.
    """

    def plays_per(*keys: Column | str) -> Column:
        return F.sum("past_plays").over(Window.partitionBy(*keys))

    weekday_share = plays_per(floor(col("slot") / 24)) / max(total_past_plays, 1)
    hour_share = plays_per(col("slot") % 24) / max(total_past_plays, 1)
    prior = SEASONALITY_PRIOR_PLAYS * weekday_share * hour_share
    return (col("past_plays") + prior) / (plays_per("level") + SEASONALITY_PRIOR_PLAYS)
