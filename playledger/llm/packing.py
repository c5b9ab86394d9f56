"""Sum-of-squares bin packing of pieces into training sequences (Csirik et al., 2006).

Let ``N(g)`` be the number of open sequences with a gap of ``g`` unused tokens. Each piece is placed
to minimise the sum of ``N(g)**2``. This keeps a wide range of gap sizes available, so later pieces
are likely to find an exact fit.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from playledger.llm.frames import row_as_struct
from playledger.llm.pieces import SEQUENCE_LENGTH
from playledger.operators.joins import lookup_join
from playledger.session import checkpoint_and_measure

PIECES_PER_GROUP = 50_000


def pack_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` by bin packing the rows on ``length``.

    Rows are hash-partitioned into groups of about ``group_pieces``, so every task sees the corpus's
    full length distribution. Each group leaves about one sequence partially filled. Duplicate rows
    are packed separately, and ties go to the smallest gap.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    length = col("length").cast("long")
    rows, metrics = checkpoint_and_measure(
        pieces.select(
            row_as_struct(pieces), length, monotonically_increasing_id().alias("item")
        ),
        pieces=count("*"),
        fitting=count_if(length.between(1, capacity)),
    )
    if metrics["fitting"] < metrics["pieces"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    n_groups = max(math.ceil(metrics["pieces"] / group_pieces), 1)

    def pack_group(items: pa.Table) -> pa.Table:
        # Sort so that task retries are deterministic.
        items = items.sort_by([("draw", "ascending"), ("item", "ascending")])
        bins, offsets = pack_lengths(items["length"].to_numpy(), capacity)
        sequence_ids = bins * n_groups + items["group"].to_numpy()
        return pa.table(
            {"item": items["item"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        rows.select("item", "length", xxhash64("item").alias("draw"))
        .withColumn("group", pmod("draw", lit(n_groups)))
        # The rows are small but costly to pack, so fix the partition count to stop AQE coalescing.
        .repartition(2 * n_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "item long, sequence_id long, offset long")
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return lookup_join(rows, assignments, "item").select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset from the better of two sum-of-squares packings.

    The first uses input order and may open a new bin even if the item fits an existing one, which
    suits a narrow range of lengths. The second uses decreasing length and opens a bin only if no
    gap is large enough, which avoids surplus open bins. It is also used to repack the bins that the
    first left partially filled.
    """

    def pack_decreasing(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return pack_sum_of_squares(
            sizes, np.argsort(-sizes, kind="stable"), capacity, open_freely=False
        )

    bins, offsets = pack_sum_of_squares(
        lengths, np.arange(len(lengths)), capacity, open_freely=True
    )
    in_partial_bin = np.bincount(bins, lengths)[bins] < capacity
    new_bins, offsets[in_partial_bin] = pack_decreasing(lengths[in_partial_bin])
    bins[in_partial_bin] = len(lengths) + new_bins
    packings = (
        (np.unique(bins, return_inverse=True)[1], offsets),
        pack_decreasing(lengths),
    )
    return min(packings, key=lambda packing: packing[0].max(initial=0))


def pack_sum_of_squares(
    lengths: np.ndarray, order: np.ndarray, capacity: int, open_freely: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in ``order``, greedily minimising the sum of squared bin counts per gap."""
    gap_counts = np.zeros(capacity, np.int32)
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    n_bins = 0
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        gap = _find_best_gap(gap_counts, length, open_freely)
        if gap is None:
            bin_id, gap = n_bins, capacity
            n_bins += 1
        else:
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        bins[item], offsets[item] = bin_id, capacity - gap
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
    return bins, offsets


def _find_best_gap(
    gap_counts: np.ndarray, length: int, open_freely: bool
) -> int | None:
    """Return the best gap size for an item of ``length``, or None to open a new bin."""
    candidate_counts = gap_counts[length:]
    remainders = np.flatnonzero(candidate_counts > 0)
    if not len(remainders):
        return None
    # The old gap's count drops by one and the new gap's rises by one, unless the bin is now full.
    cost_deltas = (1 - 2 * candidate_counts[remainders]) + (
        2 * gap_counts[remainders] + (remainders > 0)
    )
    best = cost_deltas.argmin()
    if open_freely and 2 * gap_counts[len(gap_counts) - length] + 1 < cost_deltas[best]:
        return None
    return length + int(remainders[best])
