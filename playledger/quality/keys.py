"""Checks for primary key violations in dimensions and gaps in event sequence numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, isnull, lit

from playledger.functions.dates import format_timestamp
from playledger.functions.events import SESSION_KEY, all_not_null
from playledger.operators.sequences import SlicedWindow
from playledger.sources.dataset import Dataset
from playledger.star.dimensions import build_star_rows
from playledger.tables import ARTISTS, SONGS, TIME, USERS
from playledger.warehouse import TableSpec

ITEM_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"
ITEMS_PER_SLICE = 32_768


def find_key_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return the null and duplicate values of a table's single-column primary key."""
    (key,) = spec.key
    is_timestamp = dict(df.dtypes)[key] == "timestamp_ntz"
    key_value = format_timestamp(key) if is_timestamp else col(key).cast("string")
    return (
        df.groupBy(key)
        .agg(count("*").alias("n_rows"))
        .filter((col("n_rows") > 1) | isnull(key))
        .select(
            lit(spec.name).alias("table_name"), key_value.alias("key_value"), "n_rows"
        )
    )


def find_item_gaps(events: DataFrame) -> DataFrame:
    """Return the ranges of item numbers missing between consecutive items in each session."""
    is_valid = all_not_null(*SESSION_KEY) & col("iteminsession").rlike(
        ITEM_NUMBER_PATTERN
    )
    items = events.filter(is_valid).select(
        col("userid").alias("user_id"),
        col("sessionid").alias("session_id"),
        col("iteminsession").try_cast("bigint").alias("item"),
    )
    item = col("item")
    prev_item = col("item_before")
    session_window = SlicedWindow(
        ["user_id", "session_id"], ["item"], floor(item / ITEMS_PER_SLICE)
    )
    return (
        session_window.with_previous(items.distinct(), "item", "item_before")
        .filter(item - prev_item > 1)
        .select(
            "user_id",
            "session_id",
            (prev_item + 1).alias("first_missing"),
            (item - 1).alias("last_missing"),
            (item - prev_item - 1).alias("missing_count"),
        )
    )


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and null primary keys in the input rows of the four dimension tables."""
    dataset = Dataset(spark, data_dir)
    violations = (
        find_key_violations(
            spec, build_star_rows(spec.name, dataset.events, dataset.songs)
        )
        for spec in (USERS, SONGS, ARTISTS, TIME)
    )
    return reduce(DataFrame.union, violations)


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing log events from gaps in each session's item numbers."""
    return find_item_gaps(Dataset(spark, data_dir).events)
