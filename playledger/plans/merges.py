"""Upserts of incoming batches into the dimensions that have one row per key.

Each merge is a single commit and is idempotent. The result contains every row with its
``outcome``: ``inserted``, ``updated`` or ``kept``. Audit columns record the table versions that
inserted and last changed each row, so the outcome is derived without diffing snapshots.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from playledger.functions.events import all_not_null
from playledger.sources.dataset import Dataset
from playledger.star.keyed import (
    USER_PRECEDENCE,
    deduplicate_artists,
    deduplicate_songs,
    get_latest_user_records,
    extract_user_records,
)
from playledger.tables import ARTISTS, SONGS, USERS
from playledger.warehouse import Field, TableSpec, Warehouse

AUDIT_FIELDS = (Field("inserted_in", "bigint"), Field("changed_in", "bigint"))
LAST_SEEN = Field("last_seen", "timestamp_ntz")

CURRENT_USERS = replace(
    USERS, name="current_users", fields=(*USERS.fields, LAST_SEEN, *AUDIT_FIELDS)
)
CURRENT_SONGS = replace(
    SONGS, name="current_songs", fields=(*SONGS.fields, *AUDIT_FIELDS)
)
CURRENT_ARTISTS = replace(
    ARTISTS, name="current_artists", fields=(*ARTISTS.fields, *AUDIT_FIELDS)
)


def upsert_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert each user's latest attributes. Late-arriving events never overwrite newer values."""
    old, new = col("old"), col("new")
    old_rank, new_rank = (
        struct(*(row[name] for name in USER_PRECEDENCE)) for row in (old, new)
    )
    latest = when(new_rank > old_rank, new).otherwise(old)
    return _upsert(
        warehouse,
        CURRENT_USERS,
        get_latest_user_records(extract_user_records(events)),
        latest,
    )


def upsert_songs(warehouse: Warehouse, songs: DataFrame) -> DataFrame:
    """Upsert songs, overwriting every column of a matched row, even with nulls."""
    return _upsert(warehouse, CURRENT_SONGS, deduplicate_songs(songs), col("new"))


def upsert_artists(warehouse: Warehouse, songs: DataFrame) -> DataFrame:
    """Upsert artists, keeping existing values where the incoming ones are null or empty.

    Latitude and longitude are updated only when both are present.
    """

    def update_if(column: str, condition: Column) -> Column:
        old = col("old")[column]
        new = col("new")[column]
        return when(condition, new).otherwise(old).alias(column)

    has_coordinates = all_not_null("new.latitude", "new.longitude")
    merged_values = struct(
        update_if("name", col("new.name") != ""),
        update_if("location", col("new.location") != ""),
        update_if("latitude", has_coordinates),
        update_if("longitude", has_coordinates),
    )
    return _upsert(
        warehouse, CURRENT_ARTISTS, deduplicate_artists(songs), merged_values
    )


def merge_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users from staging, then upsert users from the incoming logs."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    upsert_users(warehouse, dataset.events)
    return upsert_users(warehouse, dataset.delivered_events)


def merge_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load songs from staging, then upsert songs from the incoming song files."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    upsert_songs(warehouse, dataset.songs)
    return upsert_songs(warehouse, dataset.delivered_songs)


def merge_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load artists from staging, then upsert artists from the incoming song files."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    upsert_artists(warehouse, dataset.songs)
    return upsert_artists(warehouse, dataset.delivered_songs)


def _upsert(
    warehouse: Warehouse, spec: TableSpec, updates_df: DataFrame, when_matched: Column
) -> DataFrame:
    """Merge ``updates_df`` into the table and return all stored rows with their outcome.

    Args:
        when_matched: Values to write for a matched key, built from the ``old`` and ``new`` structs.
    """
    warehouse.create(spec)
    for field in AUDIT_FIELDS:
        warehouse.widen(spec.name, field.name, field.data_type)
    version = warehouse.state(spec.name).version + 1
    audit_columns = [field.name for field in AUDIT_FIELDS]
    value_columns = [
        name for name in spec.columns if name not in (*spec.key, *audit_columns)
    ]
    old, row, inserted_in, changed_in = map(col, ("old", "row", *audit_columns))

    target_df = warehouse.read(spec.name).select(
        *spec.key, struct(*value_columns).alias("old"), *audit_columns
    )
    source_df = updates_df.select(*spec.key, struct(*value_columns).alias("new"))
    merged_values = when(all_not_null("old", "new"), when_matched).otherwise(
        coalesce("old", "new")
    )
    merged_df = target_df.join(source_df, list(spec.key), "full").withColumn(
        "row", merged_values
    )
    versioned_df = merged_df.select(
        *spec.key,
        "row.*",
        when(old.isNotNull(), inserted_in).otherwise(version).alias("inserted_in"),
        when(old.eqNullSafe(row), changed_in).otherwise(version).alias("changed_in"),
    )
    warehouse.replace(spec.name, versioned_df, strict=True)

    outcome = when(inserted_in == version, "inserted").when(
        changed_in == version, "updated"
    )
    return (
        warehouse.read(spec.name)
        .withColumn("outcome", outcome.otherwise("kept"))
        .drop(*audit_columns)
    )
