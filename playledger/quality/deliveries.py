"""Checks on raw input for data that the staging loads would reject, skip or silently ignore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    element_at,
    explode,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    map_values,
    reverse,
    when,
)

from playledger.functions.dates import to_event_date
from playledger.operators.joins import skew_join
from playledger.session import checkpoint
from playledger.sources import records
from playledger.sources.dataset import Dataset
from playledger.sources.folders import file_date
from playledger.sources.manifest import EVENT_MANIFEST, Manifest
from playledger.tables import STAGING_EVENTS
from playledger.warehouse import Field, TableSpec, Warehouse
from playledger.warehouse.writer import REJECTION

QUARANTINE = TableSpec(
    "quarantine",
    (
        Field("source", required=True),
        Field("file_path", required=True),
        Field("reason", required=True),
        Field("column_name"),
        Field("raw_text", required=True),
    ),
)


def find_invalid_records(log_lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Return every record that staging would reject, with its raw text and rejection reason."""
    parsed_by_source = {
        "log": records.parse_log_lines(log_lines),
        "song": records.parse_song_files(song_files),
    }
    log_rejects, song_rejects = (
        records.rejected(df).withColumn("source", lit(source))
        for source, df in parsed_by_source.items()
    )
    return log_rejects.union(song_rejects).select(*QUARANTINE.columns)


def audit_log_files(
    log_lines: DataFrame, manifest: Manifest = EVENT_MANIFEST
) -> DataFrame:
    """Return blank, rejected and loaded line counts per file, with the loaded events' time range."""
    is_loaded = col(REJECTION).isNull()
    status = col("fate")
    is_blank = records.is_blank(col(REJECTION)["raw_text"])
    return (
        records.parse_records(log_lines, STAGING_EVENTS, manifest, keep_blank=True)
        .select(
            "file_path",
            file_date().alias("file_date"),
            when(is_loaded, "loaded")
            .when(is_blank, "blank")
            .otherwise("rejected")
            .alias("fate"),
            when(is_loaded, col("ts")).alias("ts"),
        )
        .groupBy("file_path", "file_date")
        .agg(
            count("*").alias("line_count"),
            count_if(status == "blank").alias("blank_count"),
            count_if(status == "rejected").alias("rejected_count"),
            count_if(status == "loaded").alias("loaded_count"),
            count_if((status == "loaded") & isnull("ts")).alias("undated_count"),
            count_if(to_event_date("ts") < col("file_date")).alias("late_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def count_json_keys(
    log_lines: DataFrame, manifest: Manifest = EVENT_MANIFEST
) -> DataFrame:
    """Count the objects in which each top-level key is present, null or absent, per file date.

    If an object has a duplicate key, its last value is used, as in the staging load.
    """

    def is_last_value_null(key: Column) -> Column:
        position_from_end = array_position(reverse(map_keys("members")), key).cast(
            "int"
        )
        return element_at(map_values("members"), -position_from_end).isNull()

    keys_with_any_null = map_keys(
        map_filter("members", lambda _, value: value.isNull())
    )
    null_keys = F.filter(keys_with_any_null, is_last_value_null)
    # Append a null sentinel key to count each object, so totals do not need a second parse.
    keys_with_sentinel = array_append(array_distinct(map_keys("members")), lit(None))
    counts = checkpoint(
        records.with_json_members(log_lines)
        .select(file_date(), null_keys, keys_with_sentinel)
        .toDF("file_date", "null_keys", "keys")
        .withColumn("json_key", explode("keys"))
        .groupBy("file_date", "json_key")
        .agg(
            count("*").alias("present_count"),
            count_if(array_contains("null_keys", col("json_key"))).alias("null_count"),
        )
    )
    totals = counts.filter(isnull("json_key")).select(
        "file_date", col("present_count").alias("object_count")
    )
    key_counts = counts.filter(isnotnull("json_key"))
    return skew_join(key_counts, totals, "file_date", nulls_equal=True).select(
        "file_date",
        "json_key",
        col("json_key").isin(manifest.top_level_keys).alias("in_manifest"),
        "present_count",
        "null_count",
        (col("object_count") - col("present_count")).alias("absent_count"),
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the incoming records that must be fixed before they can be loaded."""
    dataset = Dataset(spark, data_dir)
    invalid_df = find_invalid_records(dataset.log_lines, dataset.song_files)
    return Warehouse.scratch(spark).save(QUARANTINE, invalid_df)


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts by load status and late-arriving events for each incoming log file."""
    return audit_log_files(Dataset(spark, data_dir).log_lines)


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's log keys with the manifest to detect fields that the load ignores."""
    return count_json_keys(Dataset(spark, data_dir).log_lines)
