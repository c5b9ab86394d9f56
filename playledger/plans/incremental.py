"""Incremental loading of log and song deliveries into a persistent warehouse.

A delivery is committed to staging first. Every other table records the staging versions it has
processed as watermarks and resumes from them, so a failure between any two commits neither loses
nor duplicates rows. Dimensions are written before facts, so every visible fact has its dimension
rows. Existing facts are never modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    octet_length,
    struct,
)

from playledger.functions.events import all_not_null
from playledger.operators.batches import CheckpointedBatch
from playledger.operators.joins import lookup_join, sieved_join, skew_join
from playledger.operators.ranking import max_per_key
from playledger.plans.loader import Loader, follows, get_staging_marks
from playledger.session import checkpoint, run_concurrently, temporary_scratch
from playledger.sources import folders, records
from playledger.sources.dataset import Dataset
from playledger.sources.manifest import EVENT_MANIFEST, Manifest
from playledger.star.dimensions import (
    artist_rows,
    song_rows,
    time_rows,
    build_user_rows,
)
from playledger.star.facts import (
    CATALOG_IDS,
    CATALOG_JOIN_KEY,
    prepare_play_batch,
    build_songplay_rows,
    select_valid_plays,
    select_valid_songs,
)
from playledger.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    PENDING_PLAYS,
)
from playledger.warehouse import RefusedWriteError, TableSpec, Warehouse, WriteReport
from playledger.warehouse.writer import REJECTION

# Keys used to deduplicate incoming records against staging.
EVENT_DEDUP_KEY = ["userid", "sessionid", "iteminsession", "ts"]
SONG_DEDUP_KEY = [*CATALOG_IDS, *CATALOG_JOIN_KEY]

SECOND_DELIVERY_START = dt.date(2025, 2, 3)


def apply_delivery(
    warehouse: Warehouse,
    log_lines: DataFrame | None = None,
    song_files: DataFrame | None = None,
    *,
    manifest: Manifest = EVENT_MANIFEST,
    strict: bool = False,
) -> DataFrame:
    """Stage new records from raw log lines, song files or both, then update the star schema.

    Returns the facts appended by this call. The load is idempotent: replaying a delivery, even
    after a failure, writes no duplicates. This also applies to rejected records, which are stored
    with their file path and rejection reason.

    Args:
        strict: Raise :class:`RefusedWriteError` and write nothing if any record is invalid.
    """
    start_version = warehouse.state(SONGPLAYS.name).version
    with temporary_scratch(warehouse.spark):
        batches = []
        if song_files is not None:
            parsed_df = checkpoint(records.parse_song_files(song_files))
            batches.append((STAGING_SONGS, parsed_df, unseen_songs))
        if log_lines is not None:
            parsed_df = checkpoint(records.parse_log_lines(log_lines, manifest))
            batches.append((STAGING_EVENTS, parsed_df, unseen_events))
        if strict:
            for spec, parsed_df, _ in batches:
                _raise_on_rejects(spec, parsed_df)
        for spec, parsed_df, deduplicate in batches:
            _append_to_staging(
                warehouse,
                spec,
                deduplicate(warehouse, records.select_valid_records(parsed_df)),
                parsed_df,
            )
        update_star(warehouse)
    return warehouse.read_appended(SONGPLAYS.name, start_version)


def unseen_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return the distinct events not yet in staging, reading only their date partitions."""
    batch = CheckpointedBatch.of(events.distinct())
    staged_events = warehouse.read(STAGING_EVENTS.name, batch.days)
    # Join on a struct so that null key fields compare as equal.
    dedup_key = struct(*EVENT_DEDUP_KEY).alias("_identity")
    existing_keys = (
        batch.sieve(staged_events, EVENT_DEDUP_KEY).select(dedup_key).distinct()
    )
    existing_keys = existing_keys.withColumn("_known", lit(True))
    joined_df = sieved_join(
        batch.rows.select("*", dedup_key), existing_keys, "_identity", "left"
    )
    return joined_df.filter(isnull("_known")).select(*events.columns)


def unseen_songs(warehouse: Warehouse, songs: DataFrame) -> DataFrame:
    """Return one record per ``SONG_DEDUP_KEY`` not yet in staging, dropping those with a null ID."""
    non_key_columns = [
        name for name in STAGING_SONGS.columns if name not in SONG_DEDUP_KEY
    ]
    deduplicated_df = max_per_key(
        songs.filter(all_not_null(*CATALOG_IDS)), SONG_DEDUP_KEY, non_key_columns
    )
    existing_keys = (
        warehouse.read(STAGING_SONGS.name).select(*SONG_DEDUP_KEY).distinct()
    )
    return skew_join(
        deduplicated_df, existing_keys, SONG_DEDUP_KEY, "left_anti", nulls_equal=True
    )


def update_star(warehouse: Warehouse) -> None:
    """Incrementally update the existing star tables from the rows appended to staging."""

    def select_new_users(events: DataFrame) -> DataFrame:
        return build_user_rows(events).subtract(warehouse.read(USERS.name))

    def select_new_artists(songs: DataFrame) -> DataFrame:
        return artist_rows(songs).subtract(warehouse.read(ARTISTS.name))

    dimensions = (
        (USERS, STAGING_EVENTS, select_new_users),
        (TIME, STAGING_EVENTS, time_rows),
        (SONGS, STAGING_SONGS, song_rows),
        (ARTISTS, STAGING_SONGS, select_new_artists),
    )
    existing_dimensions = [
        dimension for dimension in dimensions if warehouse.exists(dimension[0].name)
    ]
    run_concurrently(
        warehouse.spark,
        [
            partial(_append_incremental, warehouse, *dimension)
            for dimension in existing_dimensions
        ],
    )
    if warehouse.exists(SONGPLAYS.name):
        _append_new_facts(warehouse)
        sync_pending_plays(warehouse)


def sync_pending_plays(warehouse: Warehouse) -> None:
    """Sync the pending table with the plays that the fact load processed but matched to no song.

    The first run, and any run after staging has been reloaded, scans all staged events. Other runs
    scan only the new events.
    """
    warehouse.create(PENDING_PLAYS)
    (pending_events_version, pending_songs_version), (
        fact_events_version,
        fact_songs_version,
    ) = (pending_versions, fact_versions) = [
        [
            _last_processed_version(warehouse, spec, staging)
            for staging in STAGING_TABLES
        ]
        for spec in (PENDING_PLAYS, SONGPLAYS)
    ]
    if pending_versions == fact_versions:
        return
    store = warehouse.replace
    if any(
        map(
            warehouse.was_rewritten,
            (spec.name for spec in STAGING_TABLES),
            pending_versions,
        )
    ):
        plays = select_valid_plays(
            warehouse.read_as_of(STAGING_EVENTS.name, fact_events_version)
        )
    else:
        new_events = warehouse.read_appended(
            STAGING_EVENTS.name, pending_events_version, fact_events_version
        )
        plays = select_valid_plays(new_events)
        if pending_songs_version == fact_songs_version:
            store = warehouse.append
        else:
            plays = plays.unionByName(warehouse.read(PENDING_PLAYS.name))
    catalog = select_valid_songs(
        warehouse.read_as_of(STAGING_SONGS.name, fact_songs_version)
    )
    marks = dict(zip(map(follows, STAGING_TABLES), fact_versions))
    with temporary_scratch(warehouse.spark):
        store(PENDING_PLAYS.name, _find_unmatched_plays(plays, catalog), marks=marks)


def incremental_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from staging, then apply the log delivery and return only the appended facts."""
    dataset = Dataset(spark, data_dir)
    return apply_delivery(
        copy_warehouse(dataset, SONGPLAYS), log_lines=dataset.log_lines
    )


def late_catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts and pending plays, then return the plays backfilled by late-arriving songs."""
    dataset = Dataset(spark, data_dir)
    warehouse = copy_warehouse(dataset, SONGPLAYS, SONGS, ARTISTS)
    sync_pending_plays(warehouse)
    return apply_delivery(warehouse, song_files=dataset.song_files).drop(
        SONGPLAYS.identity
    )


def apply_deliveries(
    spark: SparkSession, data_dir: str, later_logs_from: dt.date = SECOND_DELIVERY_START
) -> DataFrame:
    """Load a warehouse, apply logs, songs and later logs, and return all facts with ``load_no``."""
    dataset = Dataset(spark, data_dir)
    warehouse = copy_warehouse(dataset, *STAR_TABLES)
    is_before_cutoff = coalesce(folders.file_date() < lit(later_logs_from), lit(False))
    deliveries = (
        {"log_lines": dataset.log_lines.filter(is_before_cutoff)},
        {"song_files": dataset.song_files},
        {"log_lines": dataset.log_lines.filter(~is_before_cutoff)},
    )
    load_no = lit(0)
    for delivery in deliveries:
        first_id = warehouse.state(SONGPLAYS.name).next_id
        load_no += (col(SONGPLAYS.identity) >= first_id).cast("int")
        apply_delivery(warehouse, **delivery)
    return warehouse.read(SONGPLAYS.name).withColumn("load_no", load_no)


def copy_warehouse(dataset: Dataset, *tables: TableSpec) -> Warehouse:
    """Create a scratch warehouse with the dataset's staging data and up-to-date star ``tables``."""
    warehouse = Warehouse.scratch(dataset.spark)
    loader = Loader(warehouse)
    steps = (loader.stage, partial(loader.fill_star, tables=tables))
    run_concurrently(
        dataset.spark, [partial(step, dataset.events, dataset.songs) for step in steps]
    )
    for spec in tables:
        warehouse.mark(spec.name, get_staging_marks(warehouse))
    return warehouse


def _text_bytes(*columns: str) -> Column:
    return octet_length(concat_ws("", *columns))


def _find_unmatched_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return plays with no catalog match. Missing keys are found first to avoid shuffling the rest."""
    play_keys, catalog_keys = (
        df.select(*CATALOG_JOIN_KEY).distinct() for df in (plays, catalog)
    )
    join_key = struct(*CATALOG_JOIN_KEY).alias("_name")
    missing_keys = skew_join(
        play_keys, catalog_keys, CATALOG_JOIN_KEY, "left_anti"
    ).select(join_key)
    key_bytes = _text_bytes(*(f"_name.{column}" for column in CATALOG_JOIN_KEY)) + 8 * (
        len(CATALOG_JOIN_KEY) + 1
    )
    keyed_plays = plays.select("*", join_key)
    return lookup_join(
        keyed_plays, missing_keys, "_name", variable_bytes=key_bytes, sparse=True
    ).drop("_name")


def _raise_on_rejects(spec: TableSpec, parsed_df: DataFrame) -> None:
    error_type = concat_ws(" in ", "reason", "column_name")
    if error_counts := dict(
        records.rejected(parsed_df).groupBy(error_type).count().collect()
    ):
        error_types = tuple(sorted(error_counts))
        raise RefusedWriteError(
            WriteReport(
                spec.name, parsed_df.count(), sum(error_counts.values()), error_types
            )
        )


def _append_to_staging(
    warehouse: Warehouse, spec: TableSpec, valid_df: DataFrame, parsed_df: DataFrame
) -> None:
    """Append ``valid_df`` and the rejects in ``parsed_df`` not already stored, in one commit."""
    rejected_df = parsed_df.filter(all_not_null(REJECTION)).drop("file_path")
    existing_rejects = warehouse.rejects(spec.name).select(REJECTION).distinct()
    new_rejects = skew_join(rejected_df, existing_rejects, REJECTION, "left_anti")
    warehouse.append(
        spec.name, valid_df.unionByName(new_rejects, allowMissingColumns=True)
    )


def _last_processed_version(
    warehouse: Warehouse, spec: TableSpec, staging: TableSpec
) -> int:
    table_state = warehouse.state(spec.name)
    if table_state.folders and follows(staging) not in table_state.marks:
        raise ValueError(f"{spec.name} was not filled from this warehouse's staging")
    return table_state.marks.get(
        follows(staging), warehouse.state(staging.name).created_in
    )


def _append_incremental(
    warehouse: Warehouse,
    spec: TableSpec,
    staging: TableSpec,
    select: Callable[[DataFrame], DataFrame],
) -> None:
    processed_version = _last_processed_version(warehouse, spec, staging)
    latest_version = warehouse.last_addition(staging.name)
    if processed_version < latest_version:
        new_rows = select(
            warehouse.read_appended(staging.name, processed_version, latest_version)
        )
        warehouse.append(spec.name, new_rows, marks={follows(staging): latest_version})


def _append_new_facts(warehouse: Warehouse) -> None:
    """Join new plays to the full catalog and pending plays to new songs; append in one commit."""
    marks = get_staging_marks(warehouse)
    fact_events_version, fact_songs_version = (
        _last_processed_version(warehouse, SONGPLAYS, staging)
        for staging in STAGING_TABLES
    )
    fact_dfs = []
    if fact_events_version < marks[follows(STAGING_EVENTS)]:
        events = warehouse.read_appended(STAGING_EVENTS.name, fact_events_version)
        plays, catalog = prepare_play_batch(events, warehouse.read(STAGING_SONGS.name))
        fact_dfs.append(build_songplay_rows(plays.rows, catalog))
    if fact_songs_version < marks[follows(STAGING_SONGS)]:
        sync_pending_plays(warehouse)
        new_songs = select_valid_songs(
            warehouse.read_appended(STAGING_SONGS.name, fact_songs_version)
        )
        backfilled_plays = sieved_join(
            warehouse.read(PENDING_PLAYS.name), new_songs, CATALOG_JOIN_KEY
        )
        fact_dfs.append(backfilled_plays.select(*SONGPLAYS.input_columns))
    if fact_dfs:
        warehouse.append(SONGPLAYS.name, reduce(DataFrame.union, fact_dfs), marks=marks)
