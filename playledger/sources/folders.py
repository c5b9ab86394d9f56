"""Read folders of JSON files as raw records, and unpack deliveries into such folders.

Spark skips files and folders whose names start with ``_`` or ``.``, so loads warn about them.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import shutil
import uuid
import warnings
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from playledger.files import HadoopDirectory
from playledger.operators.joins import LookupTable
from playledger.session import new_scratch_folder, task_count, temporary_scratch

# Matches the date prefix of a log file name, as in 2025/01/2025-01-26-events.json.
FILE_DATE_PATTERN = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$"

LINES_PER_CHUNK = 250_000


def file_date() -> Column:
    """Extract a log's arrival date from its file name, or null if the name has no valid date."""
    return regexp_extract("file_path", FILE_DATE_PATTERN, 1).try_cast("date")


def read_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the files under ``root`` as one raw record per line."""
    return _to_raw_records(spark.read.text(root, recursiveFileLookup=True), root)


def read_song_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the files under ``root`` as one raw record per file.

    The result is coalesced because Spark would otherwise create a task for every 32 of these small
    files, and a downstream write would produce one small output file per task.
    """
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    return _to_raw_records(files, root).coalesce(task_count(spark))


def stream_log_folder(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_log_folder`. Creates the folder if it does not exist.

    Warns about hidden paths present at startup; any added later are reported on the next start.
    """
    HadoopDirectory(spark, root).create()
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    with warning_of_hidden_names(spark, root):
        return _to_raw_records(reader.text(root, recursiveFileLookup=True), root)


@contextmanager
def warning_of_hidden_names(spark: SparkSession, root: str) -> Iterator[None]:
    """Scan ``root`` in the background for hidden paths that Spark skips, and warn on exit."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(HadoopDirectory(spark, root).hidden_names)
        yield
        if names := future.result():
            warnings.warn(
                f"{len(names)} hidden names under {root} were not read: {names[:20]}"
            )


def unpack_log_lines(
    log_lines: DataFrame, root: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write rows of ``file_path``, ``line_no`` and ``raw_text`` as whole files under ``root``.

    Very long logs are first sorted and written to temporary part files in parallel, so the single
    task that writes each final file only has to concatenate bytes.
    """
    lines = log_lines.select("file_path", "line_no", concat("raw_text", lit("\n")))
    lines = lines.toDF("path", "position", "text")
    long_log_paths = lines.filter(col("position") > lines_per_piece).select("path")
    if long_log_paths.isEmpty():
        _write_chunks(lines, root)
        return
    with temporary_scratch(lines.sparkSession):
        long_logs = LookupTable(long_log_paths.distinct(), octet_length("path"))
        _write_chunks(long_logs.join_to(lines, "path", "left_anti"), root)
        part_index = floor((col("position") - 1) / lines_per_piece)
        part_path = concat_ws("/", "path", part_index)
        long_log_lines = long_logs.join_to(lines, "path")
        parts_folder = new_scratch_folder(lines.sparkSession, "drafts")
        _write_chunks(long_log_lines.withColumn("path", part_path), parts_folder)
        parts = (
            long_log_lines.select("path", part_index, part_path)
            .toDF(*lines.columns)
            .distinct()
        )
        _write_chunks(parts, root, parts_folder)


def unpack_song_files(song_files: DataFrame, root: str) -> None:
    """Write rows of ``file_path`` and ``raw_text`` as one file each under ``root``."""
    chunks = song_files.select("file_path", lit(0), "raw_text").toDF(
        "path", "position", "text"
    )
    _write_chunks(chunks, root)


def _to_raw_records(df: DataFrame, root: str) -> DataFrame:
    """Select the text and its file path relative to ``root``, decoded from Spark's file URL."""
    depth = len(
        [
            name
            for name in HadoopDirectory(df.sparkSession, root).location.split("/")
            if name
        ]
    )
    relative_path = regexp_replace("_metadata.file_path", rf"^([^/]+/+){{{depth}}}", "")
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return df.select(decoded_path.alias("file_path"), col("value").alias("raw_text"))


def _to_url(spark: SparkSession, location: str) -> str:
    return quote(
        re.sub(r"^s3a:", "s3:", HadoopDirectory(spark, location).location), safe="/:@"
    )


def _write_chunks(
    chunks: DataFrame, root: str, parts_folder: str | None = None
) -> None:
    """Write one file per path, concatenating its chunks in ``position`` order.

    Tasks write the files directly because Spark's writers cannot set file names. Each file is
    written under a temporary name and renamed when complete, and task retries are idempotent.

    Args:
        parts_folder: If set, each ``text`` value names a part file in this folder, whose contents
            are written instead.
    """
    HadoopDirectory(chunks.sparkSession, root).create()
    root_url = _to_url(chunks.sparkSession, root)
    parts_url = parts_folder and _to_url(chunks.sparkSession, parts_folder)

    def copy_parts(names: Iterator[bytes], stream: pa.NativeFile) -> None:
        fs, base_path = FileSystem.from_uri(parts_url)
        for name in names:
            with fs.open_input_stream(
                f"{base_path}/{name.decode()}", compression=None
            ) as part:
                shutil.copyfileobj(part, stream, 1 << 22)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_url)
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["text"].to_pylist())
        )
        files_written = 0
        for path, file_chunks in itertools.groupby(rows, key=lambda row: row[0]):
            if any(not name or name.startswith((".", "_")) for name in path.split("/")):
                raise ValueError(f"not a plain relative file path: {path!r}")
            target_path = posixpath.join(base_path, path)
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f".{uuid.uuid4().hex}"
            )
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                if parts_url:
                    copy_parts((name for _, name in file_chunks), stream)
                else:
                    stream.writelines(text for _, text in file_chunks)
            fs.move(temp_path, target_path)
            files_written += 1
        yield pa.record_batch({"files": [files_written]})

    (
        chunks.repartition(task_count(chunks.sparkSession), "path")
        .sortWithinPartitions("path", "position")
        .select("path", col("text").cast("binary"))
        .mapInArrow(write_files, "files bigint")
        .write.format("noop")
        .mode("append")
        .save()
    )
