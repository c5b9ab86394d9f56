"""Small-file and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system. Name arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create(self) -> None:
        self._fs.mkdirs(self._path(""))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        """List the entries of subdirectory ``name``, excluding hidden ones as Spark does."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files in subdirectory ``name``."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        if not self.exists(name):
            raise FileNotFoundError(f"no such file: {self / name}")
        with closing(self._fs.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, never overwriting an existing file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._path(temp_name), False)) as stream:
            stream.write(text.encode("utf-8"))
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        target = self._path(new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path(name), target):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def hidden_names(self) -> list[str]:
        """Recursively list the paths that Spark's readers skip for their ``_`` or ``.`` prefix."""
        hidden_paths, glob_prefix = [], ""
        while self._fs.globStatus(self._pattern(f"{glob_prefix}*")):
            statuses = self._fs.globStatus(self._pattern(f"{glob_prefix}[_.]*"))
            hidden_paths += [
                status.getPath().toString()[len(self.location) + 1 :]
                for status in statuses
            ]
            glob_prefix += "[^_.]*/"
        return hidden_paths

    def remove(self) -> None:
        """Delete the directory recursively. Use only on a directory the caller named and created."""
        self._fs.delete(self._path(""), True)

    def _pattern(self, glob: str):
        return self._path_class(
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.location) + f"/{glob}"
        )

    def _path(self, name: str):
        return self._path_class(self / name)


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    directory, name = posixpath.split(location)
    return HadoopDirectory(spark, directory or ".").read_text(name)
