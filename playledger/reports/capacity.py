"""Capacity planning metrics for the streaming servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    concat,
    floor,
    inline,
    lit,
    make_dt_interval,
    min_by,
    minute,
    second,
    struct,
    transform,
)

from playledger.functions.dates import hour_start
from playledger.functions.events import all_not_null, is_play
from playledger.sources.dataset import Dataset

MAX_PLAY_SECONDS = 86_400


def compute_hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute each hour's peak concurrency, measured at play starts, and when it first occurred.

    Uses a sweep line: each play emits +1 at its start and -1 at its end. It also emits +1 at every
    hour boundary it reaches, so the running sum can be computed independently for each hour.
    Deltas are pre-aggregated by timestamp, so timestamp precision bounds the window partition size.
    """
    length = col("length")
    plays = (
        events.filter(
            is_play() & all_not_null("ts") & (length > 0) & (length <= MAX_PLAY_SECONDS)
        )
        .select("userid", "sessionid", "ts", "length")
        .distinct()
        .select("ts", ceil(length).alias("seconds"))
    )

    def make_delta(timestamp, delta: int, starts: int = 0):
        return struct(
            timestamp.alias("at"),
            lit(delta).alias("delta"),
            lit(starts).alias("starts"),
        )

    start, seconds = col("ts"), col("seconds")
    hours_crossed = floor((minute(start) * 60 + second(start) + seconds) / 3600).cast(
        "int"
    )
    carryover_deltas = transform(
        array_repeat(hour_start(start), hours_crossed),
        lambda first_hour, index: make_delta(
            first_hour + make_dt_interval(hours=index + 1), 1
        ),
    )
    start_end_deltas = array(
        make_delta(start, 1, starts=1),
        make_delta(start + make_dt_interval(secs=seconds), -1),
    )
    concurrent_plays = F.sum("delta").over(
        Window.partitionBy("hour_start").orderBy("at")
    )
    return (
        plays.select(inline(concat(start_end_deltas, carryover_deltas)))
        .groupBy("at")
        .agg(F.sum("delta").alias("delta"), F.sum("starts").alias("starts"))
        .withColumn("hour_start", hour_start("at"))
        .withColumn("running", concurrent_plays)
        .filter(col("starts") > 0)
        .groupBy("hour_start")
        .agg(
            F.sum("starts").alias("start_count"),
            F.max("running").alias("peak_count"),
            min_by("at", struct(-col("running"), "at")).alias("peak_at"),
        )
    )


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays in each hour, for capacity planning."""
    return compute_hourly_peak_concurrency(Dataset(spark, data_dir).events)
