"""Shuffle rows in compressed columnar bundles.

Spark compresses shuffle data in row format, which leaves wide rows several times larger than in a
table. Rows with the same target partition can instead be shuffled together as one Parquet payload.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from playledger.session import source_bytes

ROUTING_KEY_COLUMN = "_address"
CHUNK_BYTES = 32 << 20
BATCH_ROWS = 10_000
TASK_ROWS = 500_000

# Targets per join task: build-side (right) rows held in memory and probe-side (left) input bytes.
HELD_ROWS = 125_000
STREAMING_THRESHOLD_BYTES = 128 << 20

# Splitting a chunk into more bundles than this leaves too few rows in each to compress well.
MAX_JOIN_TASKS = 2048

# Types with the same equality semantics in Arrow and Spark.
SUPPORTED_KEY_TYPES = {"string", "int", "bigint"}


def serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="zstd", write_statistics=False)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)


def bundle_rows(df: DataFrame, routing_key: Column) -> DataFrame:
    """Serialize rows into one ``payload`` per chunk and ``routing_key`` (a non-null number)."""

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            chunk = chunk.sort_by(ROUTING_KEY_COLUMN)
            routing_keys, offsets = np.unique(
                chunk[ROUTING_KEY_COLUMN].to_numpy(), return_index=True
            )
            chunk = chunk.drop_columns(ROUTING_KEY_COLUMN)
            payloads = [
                serialize_table(chunk[start:end])
                for start, end in pairwise([*offsets, len(chunk)])
            ]
            yield pa.record_batch(
                {ROUTING_KEY_COLUMN: routing_keys, "payload": payloads}
            )

    routed = df.withColumn(ROUTING_KEY_COLUMN, routing_key.cast("long"))
    return routed.mapInArrow(
        bundle_partition, f"{ROUTING_KEY_COLUMN} long, payload binary"
    )


def colocate_by_key(df: DataFrame, key: str, salt_column: str) -> DataFrame:
    """Repartition by ``key``, a non-null, low-cardinality string column such as a date.

    Rows are counted first, so the input is read twice. Small groups share a partition. Large groups
    are salted across several by ``salt_column``, and by the input partition id in case that column
    is constant.
    """
    spark = df.sparkSession
    counts = dict(sorted(df.groupBy(key).count().collect()))
    if not counts:
        return df
    *offsets, total_rows = accumulate(counts.values(), initial=0)
    rows_per_task = min(
        total_rows // spark.sparkContext.defaultParallelism + 1, TASK_ROWS
    )
    task_ranges = {
        key: list(counts),
        "_first_task": [offset // rows_per_task for offset in offsets],
        "_tasks": [math.ceil(count / rows_per_task) for count in counts.values()],
    }
    salt = pmod(xxhash64(salt_column, spark_partition_id()), col("_tasks"))
    routed = df.join(
        broadcast(spark.createDataFrame(pa.table(task_ranges))), key, "left"
    ).select(
        *df.columns,
        coalesce(col("_first_task") + salt, lit(0)).alias(ROUTING_KEY_COLUMN),
    )

    def unbundle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["payload"]:
                yield from deserialize_table(payload).to_batches(BATCH_ROWS)

    return (
        bundle_rows(routed, col(ROUTING_KEY_COLUMN))
        .repartitionById(
            total_rows // rows_per_task + 1, col(ROUTING_KEY_COLUMN).cast("int")
        )
        .mapInArrow(unbundle_partition, df.schema)
    )


def batched_shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], hot_keys: Sequence[int] = ()
) -> DataFrame:
    """Inner join two DataFrames, shuffling both sides in bundles.

    ``right`` is counted first. Each task holds its partition of ``right`` in memory and probes it
    with the streamed left rows. Falls back to Spark's native join if the key types differ or are
    not in ``SUPPORTED_KEY_TYPES``, or if ``right`` needs more than ``MAX_JOIN_TASKS`` tasks.

    Args:
        hot_keys: Key hashes from ``find_hot_keys`` for either side. Their rows use Spark's native
            join, which can split and spill them.
    """
    keys = list(on)
    native_join = left.join(right, keys)
    key_types = dict(left.select(*keys).dtypes)
    if key_types != dict(
        right.select(*keys).dtypes
    ) or not SUPPORTED_KEY_TYPES.issuperset(key_types.values()):
        return native_join
    left = left.dropna(subset=keys)
    right = right.dropna(subset=keys)
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(
        max(parallelism, source_bytes(left) // STREAMING_THRESHOLD_BYTES),
        MAX_JOIN_TASKS,
    )
    num_tasks = max(min_tasks, math.ceil(right.count() / HELD_ROWS))
    if num_tasks > MAX_JOIN_TASKS:
        return native_join
    output_columns = native_join.columns
    key_hash = xxhash64(*keys)
    is_hot = key_hash.isin(list(hot_keys))

    def bundle_side(df: DataFrame, is_left: bool) -> DataFrame:
        bundles = bundle_rows(df.filter(~is_hot), pmod(key_hash, lit(num_tasks)))
        return bundles.withColumn("is_left", lit(is_left))

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = (
            row for batch in batches for row in zip(batch["is_left"], batch["payload"])
        )
        build_table = None
        for is_left, side_bundles in groupby(bundles, lambda row: row[0].as_py()):
            side_batches = (
                batch
                for _, payload in side_bundles
                for batch in deserialize_table(payload).to_batches()
            )
            if not is_left:
                build_table = pa.Table.from_batches(side_batches)
            elif build_table is not None:
                for joined_chunk in _probe_hash_join(
                    _coalesce_batches(side_batches), build_table, keys
                ):
                    yield from joined_chunk.select(output_columns).to_batches()

    joined = (
        bundle_side(left, True)
        .union(bundle_side(right, False))
        .repartitionById(num_tasks, col(ROUTING_KEY_COLUMN).cast("int"))
        .sortWithinPartitions("is_left")
        .mapInArrow(join_partition, native_join.schema)
    )
    return (
        joined.union(left.filter(is_hot).join(right.filter(is_hot), keys))
        if hot_keys
        else joined
    )


def _probe_hash_join(
    probe_chunks: Iterable[pa.Table], build_table: pa.Table, keys: list[str]
) -> Iterator[pa.Table]:
    """Inner join ``probe_chunks`` to ``build_table``, yielding up to ``BATCH_ROWS`` rows at a time."""

    def select_indexed_keys(table: pa.Table) -> pa.Table:
        return table.select(keys).append_column("_row", pa.array(np.arange(len(table))))

    build_table = build_table.sort_by(
        [(key, "ascending") for key in keys]
    ).combine_chunks()
    groups = select_indexed_keys(build_table).group_by(keys, use_threads=False)
    key_ranges = groups.aggregate([("_row", "max"), ("_row", "count")])
    build_values = build_table.drop_columns(keys)
    for chunk in map(pa.Table.combine_chunks, probe_chunks):
        matches = select_indexed_keys(chunk).join(
            key_ranges, keys, join_type="inner", use_threads=False
        )
        # Keep output rows with the same key contiguous so that they compress well downstream.
        matches = matches.sort_by("_row_max")
        probe_idx, build_ends, match_counts = (
            matches[name].to_numpy() for name in ("_row", "_row_max", "_row_count")
        )
        output_ends = np.cumsum(match_counts) - 1
        total_rows = match_counts.sum()
        for start in range(0, total_rows, BATCH_ROWS):
            output_idx = np.arange(start, min(start + BATCH_ROWS, total_rows))
            match_idx = np.searchsorted(output_ends, output_idx)
            left = chunk.take(probe_idx[match_idx])
            right = build_values.take(
                build_ends[match_idx] - output_ends[match_idx] + output_idx
            )
            yield pa.table(
                left.columns + right.columns, left.column_names + right.column_names
            )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
