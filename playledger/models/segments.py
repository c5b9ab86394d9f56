"""Segment listeners by the time of day at which they listen."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, floor, hour, lit

from playledger.functions.events import is_valid_play
from playledger.session import checkpoint, checkpoint_and_count, run_concurrently
from playledger.sources.dataset import Dataset

# One column per six-hour daypart, starting at midnight UTC.
SHARE_COLUMNS = ["night_share", "morning_share", "afternoon_share", "evening_share"]


def compute_daypart_shares(events: DataFrame, min_plays: int = 10) -> DataFrame:
    """Compute the fraction of plays in each daypart for listeners with at least ``min_plays``."""
    daypart = floor(hour("ts") / 6)
    shares = (
        (count_if(daypart == i) / count("*")).alias(name)
        for i, name in enumerate(SHARE_COLUMNS)
    )
    return (
        events.filter(is_valid_play())
        .groupBy(col("userid").alias("user_id"))
        .agg(count("*").alias("plays"), *shares)
        .filter(col("plays") >= min_plays)
        .drop("plays")
    )


def segment_listeners(
    shares: DataFrame, num_segments: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Add a ``segment`` column using k-means.

    A single run can converge to a poor local optimum, so the lowest-cost run is kept.
    """
    shares = checkpoint(shares)
    profiles, profile_count = checkpoint_and_count(
        shares.groupBy(*SHARE_COLUMNS).count()
    )
    if profile_count < 2:
        return shares.withColumn("segment", lit(0))

    assemble_features = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, weightCol="count", predictionCol="segment"
        )
        return kmeans.fit(assemble_features(profiles))

    models = run_concurrently(
        shares.sparkSession, [partial(fit, seed) for seed in range(num_restarts)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assemble_features(shares)).drop("features")


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments with similar daily listening patterns."""
    return segment_listeners(compute_daypart_shares(Dataset(spark, data_dir).events))
