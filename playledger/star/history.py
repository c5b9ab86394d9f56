"""User subscription level history as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playledger.functions.dates import hour_start
from playledger.functions.events import all_not_null, is_known_user
from playledger.operators.sequences import SlicedWindow
from playledger.session import checkpoint
from playledger.sources.dataset import Dataset


def build_level_periods(events: DataFrame) -> DataFrame:
    """Return one row per continuous period that a user spent at one subscription level.

    Each period ends when the next begins, and the current period has a null ``valid_to``. If
    several levels share a timestamp, the maximum is used.
    """
    user_window = SlicedWindow(["userid"], ["ts"], hour_start("ts"))
    levels = (
        events.filter(is_known_user() & all_not_null("ts", "level"))
        .groupBy("userid", "ts")
        .agg(F.max("level").alias("level"))
    )
    level_changes = checkpoint(
        user_window.with_previous(levels, "level", "level_before")
        .filter(~col("level").eqNullSafe(col("level_before")))
        .drop("level_before")
    )
    versioned_df = user_window.with_row_number(level_changes, "version_no")
    return (
        user_window.reversed()
        .with_previous(versioned_df, "ts", "valid_to")
        .select(
            col("userid").alias("user_id"),
            col("version_no").cast("int"),
            "level",
            col("ts").alias("valid_from"),
            "valid_to",
        )
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription level history as contiguous, non-overlapping periods."""
    return build_level_periods(Dataset(spark, data_dir).events)
