"""Batch load from JSON folders into staging, and from staging into the star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from playledger.files import HadoopDirectory
from playledger.session import (
    is_large_input,
    run_concurrently,
    source_bytes,
    temporary_scratch,
)
from playledger.sources import folders, records
from playledger.sources.dataset import Dataset
from playledger.sources.manifest import EVENT_MANIFEST, Manifest
from playledger.star.dimensions import build_star_rows
from playledger.star.facts import build_encoded_songplay_rows
from playledger.tables import (
    ALL_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
)
from playledger.warehouse import TableSpec, Warehouse, WriteReport
from playledger.warehouse.writer import (
    REREADABLE_HINTS,
    DEFAULT_SHUFFLE_HINTS,
    ShuffleHints,
)

# Bytes of staged events per star table bucket. About half of that ends up in the fact table.
STAGED_BYTES_PER_BUCKET = 512 * 1024 * 1024
MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class Sources:
    """The log and song JSON folders, and the manifest that maps log records to columns."""

    log_root: str
    song_root: str
    manifest: str = EVENT_MANIFEST.to_json()

    def check(self, spark: SparkSession) -> None:
        """Validate the manifest and source paths before any table is modified."""
        Manifest.from_json(self.manifest).check_fits(STAGING_EVENTS)
        for root in (self.log_root, self.song_root):
            if not HadoopDirectory(spark, root).exists(""):
                raise FileNotFoundError(f"no such folder: {root}")


class Loader:
    """A single attempt to load a warehouse. Each table is committed independently.

    Args:
        mode: ``replace`` makes the load idempotent. ``append`` adds to every table, so reloading
            the same files compounds duplicates: each run appends all of staging to the star tables.
        strict: Fail a table's write if any row is invalid, instead of quarantining those rows.
        load_id: Identifier that makes the load resumable. It is committed with each table, and a
            retry with the same id skips the tables already committed.
        concurrent: Write independent tables in parallel, attempting all of them even if one fails.
            Otherwise write sequentially and stop at the first failure.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        mode: Literal["replace", "append"] = "replace",
        *,
        strict: bool = False,
        load_id: str | None = None,
        concurrent: bool = True,
    ):
        self.warehouse = warehouse
        self._store = {"replace": warehouse.replace, "append": warehouse.append}[mode]
        self._strict = strict
        self._concurrent = concurrent
        self._done = get_load_progress(warehouse, load_id) if load_id else {}
        attempt = max(self._done.values(), default=0) + 1
        self._marks = {_load_mark_key(load_id): attempt} if load_id else {}

    def run(self, sources: Sources) -> list[WriteReport]:
        """Load both source folders into staging, then populate the star schema from staging."""
        return self.copy_sources(sources) + self.fill_star_from_staging()

    def copy_sources(self, sources: Sources) -> list[WriteReport]:
        sources.check(self.warehouse.spark)
        return self._each(
            [
                partial(self.copy_events, sources.log_root, sources.manifest),
                partial(self.copy_songs, sources.song_root),
            ]
        )

    def copy_events(
        self, root: str, manifest: str = Sources.manifest
    ) -> WriteReport | None:
        """Load every log line under ``root`` into event staging, using the JSON manifest."""
        raw_df = folders.read_log_folder(self.warehouse.spark, root)
        parsed_df = records.parse_log_lines(raw_df, Manifest.from_json(manifest))
        with folders.warning_of_hidden_names(self.warehouse.spark, root):
            return self.write(STAGING_EVENTS, parsed_df.drop("file_path"))

    def copy_songs(self, root: str) -> WriteReport | None:
        """Load every song file under ``root`` into song staging, mapping JSON keys to columns."""
        parsed_df = records.parse_song_files(
            folders.read_song_folder(self.warehouse.spark, root)
        )
        with folders.warning_of_hidden_names(self.warehouse.spark, root):
            return self.write(STAGING_SONGS, parsed_df.drop("file_path"))

    def stage(self, events: DataFrame, songs: DataFrame) -> list[WriteReport]:
        """Write already parsed events and songs to the staging tables."""
        write = partial(self.write, transit=REREADABLE_HINTS)
        return self._each(
            [
                partial(write, STAGING_EVENTS, events),
                partial(write, STAGING_SONGS, songs),
            ]
        )

    def fill_star(
        self,
        events: DataFrame,
        songs: DataFrame,
        tables: Sequence[TableSpec] = STAR_TABLES,
        marks: Mapping[str, int] | None = None,
    ) -> list[WriteReport]:
        """Populate star tables from the given staging rows. Each table is built independently."""
        write = partial(
            self.write, marks=marks, min_buckets=choose_bucket_count(events)
        )

        def load_table(spec: TableSpec) -> WriteReport | None:
            if spec.name != SONGPLAYS.name or not is_large_input(events):
                return write(
                    spec,
                    build_star_rows(spec.name, events, songs),
                    transit=REREADABLE_HINTS,
                )
            with temporary_scratch(self.warehouse.spark):
                encoded_df, decode = build_encoded_songplay_rows(events, songs)
                return write(
                    spec,
                    encoded_df,
                    transit=ShuffleHints(rereadable=True, decode=decode),
                )

        return self._each(
            [
                partial(load_table, spec)
                for spec in tables
                if spec.name not in self._done
            ]
        )

    def fill_star_from_staging(
        self, tables: Sequence[TableSpec] = STAR_TABLES
    ) -> list[WriteReport]:
        """Populate star tables from the warehouse's staging tables."""
        marks = get_staging_marks(self.warehouse)
        events = self.warehouse.read(STAGING_EVENTS.name)
        return self.fill_star(
            events, self.warehouse.read(STAGING_SONGS.name), tables, marks
        )

    def write(
        self,
        spec: TableSpec,
        df: DataFrame,
        marks: Mapping[str, int] | None = None,
        min_buckets: int = 1,
        transit: ShuffleHints = DEFAULT_SHUFFLE_HINTS,
    ) -> WriteReport | None:
        """Write a table by column position, or return ``None`` if an earlier attempt wrote it."""
        if spec.name in self._done:
            return None
        self.warehouse.create(spec)
        return self._store(
            spec.name,
            df,
            columns=spec.input_columns,
            strict=self._strict,
            marks={**self._marks, **(marks or {})},
            min_buckets=min_buckets,
            transit=transit,
        )

    def _each(
        self, writes: Sequence[Callable[[], WriteReport | None]]
    ) -> list[WriteReport]:
        if self._concurrent:
            reports = run_concurrently(self.warehouse.spark, writes)
        else:
            reports = [write() for write in writes]
        return [report for report in reports if report]


def follows(staging: TableSpec) -> str:
    """Return the mark key under which a table records the last staging version it processed."""
    return f"follows:{staging.name}"


def get_staging_marks(warehouse: Warehouse) -> dict[str, int]:
    """Return the high-water marks for a table that is up to date with both staging tables."""
    return {
        follows(spec): warehouse.last_addition(spec.name) for spec in STAGING_TABLES
    }


def choose_bucket_count(events: DataFrame) -> int:
    """Return a power-of-two bucket count for the input file size of ``events``; 1 if no files."""
    return min(
        1 << (source_bytes(events) // STAGED_BYTES_PER_BUCKET).bit_length(), MAX_BUCKETS
    )


def get_or_build_star(dataset: Dataset, *tables: TableSpec) -> Warehouse:
    """Return the dataset's warehouse (for reads only) if it has ``tables``, or build a scratch one."""
    return (
        dataset.warehouse
        if dataset.stores(*tables)
        else build_scratch_star(dataset, *tables)
    )


def build_scratch_star(dataset: Dataset, *tables: TableSpec) -> Warehouse:
    """Create a scratch warehouse with the given star tables, built from a dataset's staging data."""
    warehouse = Warehouse.scratch(dataset.spark)
    Loader(warehouse).fill_star(dataset.events, dataset.songs, tables)
    return warehouse


def get_load_progress(warehouse: Warehouse, load_id: str) -> dict[str, int]:
    """Map each table committed under ``load_id`` to the attempt number that committed it."""
    mark_key = _load_mark_key(load_id)
    states = [
        warehouse.state(spec.name) for spec in ALL_TABLES if warehouse.exists(spec.name)
    ]
    return {
        state.spec.name: state.marks[mark_key]
        for state in states
        if mark_key in state.marks
    }


def _load_mark_key(load_id: str) -> str:
    return f"load:{load_id}"
