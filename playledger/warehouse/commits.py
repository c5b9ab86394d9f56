"""The commit log, which records the folders that make up each version of a table.

Spark's built-in overwrite deletes the old files before the new ones exist, and its append is not
idempotent on retry. Every write therefore goes to a new folder and becomes visible only once a
versioned commit file references it.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field

from playledger.files import HadoopDirectory
from playledger.warehouse.spec import TableSpec


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's metadata at one version.

    Attributes:
        operation: The name of the warehouse method that made the commit, such as ``append``.
        created_in: The version that created this table, which distinguishes it from a dropped
            table with the same name.
        marks: Writer progress markers, such as the last stream batch ID. They are committed
            atomically with the data, so a restarted job knows exactly what it has processed.
    """

    version: int
    operation: str
    spec: TableSpec
    buckets: int
    created_in: int
    folders: list[str] = field(default_factory=list)
    reject_folders: list[str] = field(default_factory=list)
    next_id: int = 0
    marks: dict[str, int] = field(default_factory=dict)


class CommitLog:
    """The commit files of one table, numbered from 1 without gaps."""

    def __init__(self, root: HadoopDirectory, table: str):
        self._root = root
        self._table = table
        self._latest: Commit | None = None

    def latest(self) -> Commit | None:
        """Return the latest commit, using exponential search to avoid listing a long history."""
        cached_version = self._latest.version if self._latest else 0
        step = 1
        while self._exists(cached_version + step):
            step *= 2
        if step > 1:
            versions = range(cached_version + step // 2, cached_version + step)
            first_missing_index = bisect_left(
                versions, True, key=lambda v: not self._exists(v)
            )
            self._latest = self.read(versions[first_missing_index - 1])
        return self._latest

    def read(self, version: int) -> Commit:
        data = json.loads(self._root.read_text(self._file(version)))
        return Commit(**{**data, "spec": TableSpec.from_json(data["spec"])})

    def add(self, commit: Commit) -> None:
        """Publish ``commit``; raises ``FileExistsError`` if another writer committed its version."""
        self._root.publish_text(self._file(commit.version), json.dumps(asdict(commit)))
        self._latest = commit

    def _exists(self, version: int) -> bool:
        return self._root.exists(self._file(version))

    def _file(self, version: int) -> str:
        return f"{self._table}/_commits/{version:010d}.json"
