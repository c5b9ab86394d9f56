"""Access to the folder of input tables that the named queries read."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.dates import is_on_dates
from playledger.sources import records
from playledger.star.dimensions import build_star_rows
from playledger.star.facts import Facts, StagedFacts
from playledger.tables import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playledger.warehouse import TableSpec, Warehouse


class Dataset:
    """A warehouse root, or a folder of exports named like ``staging_events.parquet``.

    ``log_lines.parquet`` and ``song_files.parquet`` hold a packed delivery: the text of JSON files
    that have not been loaded yet.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, folder)

    def stores(self, *tables: TableSpec) -> bool:
        """Return whether the folder is a warehouse containing all of ``tables``."""
        return all(self.warehouse.exists(spec.name) for spec in tables)

    def events_on(self, dates: Collection[dt.date | None]) -> DataFrame:
        """Return the events on ``dates``, pruning partitions if the staging table exists."""
        if self.stores(STAGING_EVENTS):
            return self.warehouse.read(STAGING_EVENTS.name, dates).select(
                *STAGING_EVENTS.columns
            )
        return self.events.filter(is_on_dates("ts", dates))

    @cached_property
    def events(self) -> DataFrame:
        return self._staging(STAGING_EVENTS)

    @cached_property
    def songs(self) -> DataFrame:
        return self._staging(STAGING_SONGS)

    @cached_property
    def facts(self) -> Facts:
        """The stored fact table if it exists, otherwise facts derived from staging."""
        if self.stores(SONGPLAYS):
            return Facts(self.warehouse.read(SONGPLAYS.name))
        return StagedFacts(self.events, self.songs)

    def dimension(self, spec: TableSpec) -> DataFrame:
        """Read a dimension table if it exists, otherwise derive the rows a load would write."""
        if self.stores(spec):
            return self.warehouse.read(spec.name)
        return build_star_rows(spec.name, self.events, self.songs).dropna(
            subset=spec.required_inputs
        )

    @cached_property
    def log_lines(self) -> DataFrame:
        """The delivered log lines, with columns ``file_path``, ``line_no`` and ``raw_text``."""
        lines = self._export(
            "log_lines", "file_path string, line_no bigint, line_text string"
        )
        return lines.withColumnRenamed("line_text", "raw_text")

    @cached_property
    def song_files(self) -> DataFrame:
        """The delivered song files, with columns ``file_path`` and ``raw_text``."""
        files = self._export("song_files", "file_path string, file_text string")
        return files.withColumnRenamed("file_text", "raw_text")

    @cached_property
    def delivered_events(self) -> DataFrame:
        return records.select_valid_records(records.parse_log_lines(self.log_lines))

    @cached_property
    def delivered_songs(self) -> DataFrame:
        return records.select_valid_records(records.parse_song_files(self.song_files))

    def _staging(self, spec: TableSpec) -> DataFrame:
        if self.stores(spec):
            return self.warehouse.read(spec.name).select(*spec.columns)
        return self._export(spec.name, spec.ddl)

    def _export(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            self.warehouse.root / f"{name}.parquet"
        )
