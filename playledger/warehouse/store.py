"""Warehouse of named, versioned tables stored under one root directory."""

from __future__ import annotations

import dataclasses
import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from playledger.files import HadoopDirectory
from playledger.session import new_scratch_folder, temporary_scratch
from playledger.warehouse.commits import Commit, CommitLog
from playledger.warehouse.spec import Field, TableSpec
from playledger.warehouse.writer import (
    REJECTED_PARTITION,
    REJECTION,
    REJECTION_TYPE,
    REREADABLE_HINTS,
    DEFAULT_SHUFFLE_HINTS,
    RefusedWriteError,
    ShuffleHints,
    WriteReport,
    conform_to_schema,
    partition_folder,
    raise_on_invalid_rows,
    write_files,
)

SMALL_FILE_BYTES = 64 * 1024 * 1024
ROWS_PER_FILE = 1_000_000

BUCKETS_SETTING = "spark.playledger.buckets"
MIN_BUCKETS = 8

# These operations add no rows, so incremental consumers can skip them.
MAINTENANCE_OPERATIONS = ("compact", "erase", "widen")


class MissingTableError(LookupError):
    """Raised when a table was never created or has been dropped."""


class Warehouse:
    """Tables with atomic commits, supporting one writer per table and any number of readers.

    Commits never delete files. A DataFrame keeps reading the snapshot it was created from, and
    :meth:`retired_folders` lists the folders that a retention policy may expire.

    Args:
        root: Any location accessible to all executors.
        buckets: Bucket count for bucketed tables when they are created or reloaded. Defaults to
            the ``spark.playledger.buckets`` setting or, if that is unset, scales with data size.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = HadoopDirectory(spark, root)
        self._buckets = buckets or int(spark.conf.get(BUCKETS_SETTING, "0"))
        self._logs: dict[str, CommitLog] = {}
        self._own_folders: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession, buckets: int | None = None) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_folder(spark, "warehouse"), buckets)

    def tables(self, *, dropped: bool = False) -> list[str]:
        """List the names of existing tables, or of dropped tables if ``dropped`` is true."""
        table_names = (
            name for name in self.root.children("") if self._log(name).latest()
        )
        return [name for name in table_names if self.exists(name) != dropped]

    def exists(self, table: str) -> bool:
        commit = self._log(table).latest()
        return commit is not None and commit.operation != "drop"

    def state(self, table: str) -> Commit:
        """Return the latest commit, which holds the table's spec, folders and progress markers."""
        commit = self._log(table).latest()
        if commit is None or commit.operation == "drop":
            raise MissingTableError(f"no table {table} in {self.root.location}")
        return commit

    def create(self, *specs: TableSpec) -> None:
        """Create an empty table for each spec, skipping tables that already exist."""
        for spec in specs:
            if not self.exists(spec.name):
                log = self._log(spec.name)
                drop_commit = log.latest()
                version = drop_commit.version + 1 if drop_commit else 1
                buckets = self._buckets or MIN_BUCKETS
                log.add(Commit(version, "create", spec, buckets, created_in=version))

    def widen(self, table: str, name: str, data_type: str = "string") -> None:
        """Add a column to the schema if it is missing. Existing rows read it as null."""
        state = self.state(table)
        if name not in state.spec.columns:
            fields = (*state.spec.fields, Field(name, data_type))
            self._commit(
                state, "widen", spec=dataclasses.replace(state.spec, fields=fields)
            )

    def drop(self, *tables: str) -> None:
        """Drop each table if it exists."""
        for table in tables:
            if self.exists(table):
                self._commit(self.state(table), "drop", folders=[], reject_folders=[])

    def read(
        self, table: str, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read the committed rows, optionally limited to the given partition values."""
        state = self.state(table)
        folders = (
            state.folders
            if partitions is None
            else _folders_in_partitions(state.folders, partitions)
        )
        return self._scan(table, folders, state.spec.ddl)

    def read_as_of(self, table: str, version: int) -> DataFrame:
        """Read the table as of a version, including any maintenance commits directly after it."""
        commit, *later_commits = self._history(table, version)
        for next_commit in takewhile(
            lambda c: c.operation in MAINTENANCE_OPERATIONS, later_commits
        ):
            commit = next_commit
        return self._scan(table, commit.folders, commit.spec.ddl)

    def read_appended(
        self, table: str, after_version: int, until_version: int | None = None
    ) -> DataFrame:
        """Read the rows appended after a version, for incremental consumers."""
        if self.was_rewritten(table, after_version):
            raise ValueError(f"{table} was rewritten after version {after_version}")
        folders = []
        for previous, commit in pairwise(
            self._history(table, after_version, until_version)
        ):
            if commit.operation == "append":
                folders += commit.folders[len(previous.folders) :]
        return self._scan(table, folders, self.state(table).spec.ddl)

    def last_addition(self, table: str) -> int:
        """Return the latest non-maintenance version, the last one consumers need to process."""
        commit = self.state(table)
        while commit.operation in MAINTENANCE_OPERATIONS:
            commit = self._log(table).read(commit.version - 1)
        return commit.version

    def was_rewritten(self, table: str, after_version: int) -> bool:
        """Return whether rows were replaced after a version, so consumers need a full refresh."""
        commits = self._history(table, after_version + 1)
        return any(
            commit.operation not in ("append", *MAINTENANCE_OPERATIONS)
            for commit in commits
        )

    def folder_sizes(self, table: str) -> dict[str, int]:
        """Return the size in bytes of each of the table's data folders."""
        return {
            name: self.root.size(f"{table}/{name}")
            for name in self.state(table).folders
        }

    def rejects(self, table: str) -> DataFrame:
        """Read the rejected rows, each with a ``rejection`` struct giving the reason."""
        state = self.state(table)
        rejected_df = self._scan(table, state.reject_folders, _file_schema(state.spec))
        return rejected_df.select(*state.spec.input_columns, REJECTION)

    def append(
        self,
        table: str,
        df: DataFrame,
        *,
        columns: Sequence[str] | None = None,
        strict: bool = False,
        marks: Mapping[str, int] | None = None,
        min_buckets: int = 1,
        transit: ShuffleHints = DEFAULT_SHUFFLE_HINTS,
    ) -> WriteReport:
        """Append rows to a table. Identity values continue from the stored maximum.

        Args:
            columns: Target columns, matched by position. By default columns match by name.
            strict: Raise :class:`RefusedWriteError` and commit nothing if any row is invalid.
                Otherwise invalid rows are quarantined in :meth:`rejects`.
            marks: Progress markers to commit atomically with the rows.
            min_buckets: Minimum bucket count for this data volume. Applies only if the table is
                empty and the warehouse has no fixed bucket count.
            transit: Hints for reducing shuffle size during the write.
        """
        state = self.state(table)
        if not state.folders:
            state = self._resized(state, min_buckets)
        conformed_df = conform_to_schema(df, state.spec, columns)
        report, folders, reject_folders = self._write(
            state, conformed_df, state.next_id, strict, transit
        )
        self._commit(
            state,
            "append",
            folders=state.folders + folders,
            reject_folders=state.reject_folders + reject_folders,
            next_id=_next_id(state.next_id, report),
            marks={**state.marks, **(marks or {})},
        )
        return report

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        columns: Sequence[str] | None = None,
        strict: bool = False,
        marks: Mapping[str, int] | None = None,
        min_buckets: int = 1,
        transit: ShuffleHints = DEFAULT_SHUFFLE_HINTS,
    ) -> WriteReport:
        """Overwrite all rows and rejects. Takes the same arguments as :meth:`append`."""
        state = self._resized(self.state(table), min_buckets)
        conformed_df = conform_to_schema(df, state.spec, columns)
        report, folders, reject_folders = self._write(
            state, conformed_df, 0, strict, transit
        )
        self._commit(
            state,
            "replace",
            folders=folders,
            reject_folders=reject_folders,
            next_id=_next_id(0, report),
            marks={**state.marks, **(marks or {})},
        )
        return report

    def mark(self, table: str, marks: Mapping[str, int]) -> None:
        """Commit progress markers without writing any rows."""
        state = self.state(table)
        self._commit(state, "append", marks={**state.marks, **marks})

    def save(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Create or overwrite a table, then read it back."""
        self.create(spec)
        self.replace(spec.name, df)
        return self.read(spec.name)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partitions: Collection[object],
        *,
        marks: Mapping[str, int] | None = None,
    ) -> WriteReport:
        """Overwrite the given partitions in one commit, leaving all other files untouched."""
        state = self.state(table)
        report, folders, reject_folders = self._write(
            state, conform_to_schema(df, state.spec), state.next_id
        )
        if _folders_outside_partitions(folders, partitions):
            raise ValueError(
                f"rows offered to {table} lie outside the partitions to replace"
            )
        self._commit(
            state,
            "replace",
            folders=_folders_outside_partitions(state.folders, partitions) + folders,
            reject_folders=state.reject_folders + reject_folders,
            next_id=_next_id(state.next_id, report),
            marks={**state.marks, **(marks or {})},
        )
        return report

    def compact(
        self,
        table: str,
        small_file_bytes: float = SMALL_FILE_BYTES,
        file_rows: int = ROWS_PER_FILE,
    ) -> None:
        """Compact small appends into one, preserving rows and IDs. Large appends are skipped."""
        state = self.state(table)
        size_threshold = small_file_bytes * (
            state.buckets if state.spec.distribute_by else 1
        )
        small_folders = [
            name
            for name, size in self.folder_sizes(table).items()
            if size < size_threshold
        ]
        partition_counts = Counter(map(posixpath.basename, small_folders))
        folders_to_compact = [
            name
            for name in small_folders
            if partition_counts[posixpath.basename(name)] > 1
        ]
        self._rewrite(state, "compact", folders_to_compact, lambda df: df, file_rows)

    def erase(self, table: str, join_fn: Callable[[DataFrame, str], DataFrame]) -> None:
        """Delete matching rows and rejects, rewriting only the folders that contain a match.

        Args:
            join_fn: Takes the stored rows (including the ``rejection`` column) and a join type,
                and joins the rows to the keys to delete using that join type.
        """
        state = self.state(table)
        stored_df = self._scan(
            table, state.folders + state.reject_folders, _file_schema(state.spec)
        )
        folder_col = regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)/[^/]+$", 1)
        matched_df = join_fn(stored_df.withColumn("_folder", folder_col), "left_semi")
        folders = sorted(
            name for (name,) in matched_df.select("_folder").distinct().collect()
        )
        self._rewrite(state, "erase", folders, lambda df: join_fn(df, "left_anti"))

    def retired_folders(self, table: str) -> list[str]:
        """List unreferenced data folders: replaced, dropped, or left by refused or incomplete writes.

        The result also includes the folders of any write still in progress.
        """
        commit = self._log(table).latest()
        live_folders = {*commit.folders, *commit.reject_folders} if commit else set()
        retired = []
        for write_dir in self.root.children(table):
            folders = [
                f"{write_dir}/{partition}"
                for partition in self.root.children(f"{table}/{write_dir}")
            ]
            unreferenced = [folder for folder in folders if folder not in live_folders]
            retired += [write_dir] if unreferenced == folders else unreferenced
        return [self.root / f"{table}/{folder}" for folder in retired]

    def free(self, table: str) -> list[str]:
        """Delete the retired folders written by this instance and return the remaining ones.

        The remaining folders come from other runs, so only the operator knows whether they still
        have readers.
        """
        retired = self.retired_folders(table)
        for folder in self._own_folders.intersection(retired):
            HadoopDirectory(self.spark, folder).remove()
        return [folder for folder in retired if folder not in self._own_folders]

    def _log(self, table: str) -> CommitLog:
        return self._logs.setdefault(table, CommitLog(self.root, table))

    def _history(
        self, table: str, start_version: int, end_version: int | None = None
    ) -> list[Commit]:
        versions = range(start_version, (end_version or self.state(table).version) + 1)
        return [self._log(table).read(version) for version in versions]

    def _resized(self, state: Commit, min_buckets: int) -> Commit:
        return dataclasses.replace(
            state, buckets=self._buckets or max(state.buckets, min_buckets)
        )

    def _scan(self, table: str, folders: Sequence[str], schema: str) -> DataFrame:
        paths = [self.root / f"{table}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        state: Commit,
        df: DataFrame,
        first_id: int,
        strict: bool = False,
        transit: ShuffleHints = DEFAULT_SHUFFLE_HINTS,
        file_rows: int | None = None,
    ) -> tuple[WriteReport, list[str], list[str]]:
        """Write uncommitted files and return the report, data folders and reject folders."""
        if strict and transit.rereadable:
            raise_on_invalid_rows(df, state.spec)
        table = state.spec.name
        write_dir = f"write-{uuid.uuid4().hex}"
        location = self.root / f"{table}/{write_dir}"
        with temporary_scratch(self.spark):
            report = write_files(
                df, state.spec, location, state.buckets, first_id, file_rows, transit
            )
        folders = [
            f"{write_dir}/{partition}"
            for partition in self.root.children(f"{table}/{write_dir}")
        ]
        self._own_folders.update(
            self.root / f"{table}/{name}" for name in [write_dir, *folders]
        )
        if strict and report.rejected_rows:
            raise RefusedWriteError(report)
        return (
            report,
            _folders_outside_partitions(folders, [REJECTED_PARTITION]),
            _folders_in_partitions(folders, [REJECTED_PARTITION]),
        )

    def _rewrite(
        self,
        state: Commit,
        operation: str,
        old_folders: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        file_rows: int | None = None,
    ) -> None:
        if not old_folders:
            return
        df = transform(
            self._scan(state.spec.name, old_folders, _file_schema(state.spec))
        )
        _, folders, reject_folders = self._write(
            state, df, state.next_id, transit=REREADABLE_HINTS, file_rows=file_rows
        )
        replaced = set(old_folders)
        self._commit(
            state,
            operation,
            folders=[name for name in state.folders if name not in replaced] + folders,
            reject_folders=[
                name for name in state.reject_folders if name not in replaced
            ]
            + reject_folders,
        )

    def _commit(self, state: Commit, operation: str, **changes: object) -> None:
        commit = dataclasses.replace(
            state, version=state.version + 1, operation=operation, **changes
        )
        self._log(state.spec.name).add(commit)


def _next_id(first_id: int, report: WriteReport) -> int:
    return first_id if report.max_id is None else max(first_id, report.max_id + 1)


def _file_schema(spec: TableSpec) -> str:
    return f"{spec.ddl}, {REJECTION} {REJECTION_TYPE}"


def _folders_in_partitions(
    folders: Sequence[str], partitions: Collection[object]
) -> list[str]:
    partition_names = {partition_folder(value) for value in partitions}
    return [
        folder for folder in folders if posixpath.basename(folder) in partition_names
    ]


def _folders_outside_partitions(
    folders: Sequence[str], partitions: Collection[object]
) -> list[str]:
    excluded = set(_folders_in_partitions(folders, partitions))
    return [folder for folder in folders if folder not in excluded]
