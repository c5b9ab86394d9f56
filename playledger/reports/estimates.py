"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    format_string,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    to_json,
    year,
)

from playledger.functions.dates import to_event_date, seconds_between, week_start
from playledger.functions.events import (
    SESSION_KEY,
    all_not_null,
    is_valid_session_event,
    is_play,
)
from playledger.sources.dataset import Dataset
from playledger.star.facts import Facts
from playledger.warehouse import Field, TableSpec, Warehouse

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
AUDIENCE_PRECISION = 14

PERCENTILES = (50, 90, 99)
PERCENTILE_ACCURACY = 10_000

# The maximum error of a frequent-items sketch with m counters is this factor times N / m.
COUNTER_ERROR_FACTOR = 3.5
TASKS_PER_SKETCH_MERGE = 512

DAILY_AUDIENCE = TableSpec(
    "daily_audience",
    (
        Field("artist_id", required=True),
        Field("play_date", "date", required=True),
        Field("songplay_count", "bigint", required=True),
        Field("listeners", "binary", required=True),
    ),
    key=("artist_id", "play_date"),
    sort_by=("artist_id", "play_date"),
)


def sketch_daily_audience(facts: Facts) -> DataFrame:
    """Compute the exact play count and a HyperLogLog sketch of listeners per artist and day."""
    return facts.of_listeners.groupBy(
        "artist_id", to_event_date("start_time").alias("play_date")
    ).agg(
        count("*").alias("songplay_count"),
        hll_sketch_agg("user_id", AUDIENCE_PRECISION).alias("listeners"),
    )


def estimate_audience(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct listeners per artist, by month and ``all`` time."""
    month = format_string("%04d-%02d", year("play_date"), F.month("play_date"))
    return (
        daily_sketches.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("artist_id", "period")
        .agg(
            F.sum("songplay_count").alias("songplay_count"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("listener_estimate"),
        )
    )


def estimate_session_percentiles(
    events: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate session duration percentiles by start week, with a rank error of at most 0.01%."""
    sessions = (
        events.filter(is_valid_session_event())
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"))
    )
    durations = percentile_approx(
        seconds_between("started", "ended"),
        [p / 100 for p in percentiles],
        PERCENTILE_ACCURACY,
    )
    duration_by_percentile = map_from_arrays(lit(list(percentiles)), "durations")
    return (
        sessions.groupBy(week_start("started").alias("week_start"))
        .agg(count("*").alias("session_count"), durations.alias("durations"))
        .select(
            "*", explode(duration_by_percentile).alias("percentile", "duration_seconds")
        )
        .select("week_start", "percentile", "session_count", "duration_seconds")
    )


def estimate_heavy_hitters(
    events: DataFrame, min_share: float = 0.002, error_share: float = 0.0005
) -> DataFrame:
    """Find every song with at least ``min_share`` of all plays and estimate its play count.

    Estimates are accurate to within ``error_share`` of all plays, so songs with a share as low as
    ``min_share - 2 * error_share`` may also appear. A single pass builds one sketch per task, and
    these are merged in two stages, so the shuffle size does not grow with the number of songs.
    """
    num_counters = int(COUNTER_ERROR_FACTOR / error_share) + 1
    top_k = int(1 / (min_share - 2 * error_share)) + 1
    merge_group = floor(spark_partition_id() / TASKS_PER_SKETCH_MERGE)
    sketches = (
        events.filter(is_play() & all_not_null("artist", "song"))
        .select(
            to_json(array("artist", "song")).alias("name"), merge_group.alias("group")
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(name, {num_counters})").alias("sketch"),
            count("*").alias("plays"),
        )
    )
    # Group by a constant because Spark cannot combine an empty set of sketches.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("plays").alias("total_plays"),
    )
    song_key = from_json("item", "array<string>")
    top_items = expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        merged.select("total_plays", inline(top_items))
        .filter(col("count") >= (min_share - error_share) * col("total_plays"))
        .select(
            song_key[0].alias("artist"),
            song_key[1].alias("song"),
            col("count").alias("play_estimate"),
            "total_plays",
        )
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily listener sketches and roll them up into monthly and all-time estimates."""
    daily_sketches = sketch_daily_audience(Dataset(spark, data_dir).facts)
    return estimate_audience(
        Warehouse.scratch(spark).save(DAILY_AUDIENCE, daily_sketches)
    )


def approx_session_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 session durations for each week."""
    return estimate_session_percentiles(Dataset(spark, data_dir).events)


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs that account for at least 0.2% of all plays, with estimated counts."""
    return estimate_heavy_hitters(Dataset(spark, data_dir).events)
