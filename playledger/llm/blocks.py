"""Self-joins on a bucket key in bounded-size blocks, returning spanning forests instead of pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playledger.operators.joins import lookup_join


def assign_blocks(
    df: DataFrame, bucket_cols: Sequence[str], member_col: str, tile_rows: int
) -> DataFrame:
    """Add ``tile``, ``low_tile`` and ``high_tile``; the bucket key and the last two identify a block.

    Most buckets have a single tile and block. A skewed bucket is hash-partitioned into tiles of
    about ``tile_rows`` rows, and each tile forms a block with itself and with every other tile. Any
    two rows in a bucket therefore still share a block, and no block holds more than two tiles.
    """
    skewed_buckets_df = (
        df.groupBy(*bucket_cols)
        .agg(ceil(count("*") / tile_rows).cast("int").alias("tiles"))
        .filter(col("tiles") > 1)
    )
    num_tiles = coalesce("tiles", lit(1))
    tiled_df = lookup_join(df, skewed_buckets_df, bucket_cols, "left").select(
        *df.columns,
        pmod(xxhash64(member_col), num_tiles).cast("int").alias("tile"),
        explode(sequence(lit(0), num_tiles - 1)).alias("partner"),
    )
    return tiled_df.withColumns(
        {
            "low_tile": F.least("tile", "partner"),
            "high_tile": greatest("tile", "partner"),
        }
    ).drop("partner")


def align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch], block_col: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by ``block_col`` so that no block spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        block_ids = batch[block_col].to_numpy()
        last_block_start = np.searchsorted(block_ids, block_ids[-1])
        pending = [batch.slice(last_block_start)]
        yield batch.slice(0, last_block_start)
    yield from pending


class UnionFind:
    """Disjoint sets over ``range(size)``, with vectorised unions over arrays of edges."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            roots_differ = left != right
            left, right = (
                np.maximum(left, right)[roots_differ],
                np.minimum(left, right)[roots_differ],
            )
            np.minimum.at(self._parents, left, right)

    def least(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each element's set."""
        roots = self._roots(np.arange(len(labels)))
        min_labels = labels.copy()
        np.minimum.at(min_labels, roots, labels)
        return min_labels[roots]

    def _roots(self, elements: np.ndarray) -> np.ndarray:
        parents = self._parents
        roots = parents[elements]
        while not np.array_equal(next_roots := parents[roots], roots):
            parents[elements] = roots = next_roots
        return roots
