"""Near-duplicate vector search by collision counting with query-aware LSH (Huang et al., 2015).

Vectors are sorted along many random projections. On each projection, a vector collides with those
in a window centred on it. Cosine similarity is computed only for pairs with enough collisions. The
required count is the highest that still meets the recall target for a pair at the threshold.

Unrelated vectors collide on a third of the projections, so counting across the whole dataset would
be quadratic. Random hyperplanes therefore partition it into buckets (``cell``) of bounded size in
each of several hash tables (``cutting``), and collisions are counted within buckets. The number of
hash tables is derived from the same recall target.

Only a sketch is replicated to every hash table: the projections, quantized to one byte each. The
full vector is shuffled only to buckets where its sketch has enough collisions with another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from playledger.llm.blocks import UnionFind, assign_blocks
from playledger.operators.graphs import component_roots
from playledger.operators.joins import lookup_join, skew_join
from playledger.session import checkpoint, checkpoint_and_count

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
WINDOW_STD_DEVS = 1.5

# Collisions are counted for this many queries at a time, to fit in the CPU cache.
STRIP_ROWS = 64

# Steps per unit. A unit vector's projections are standard normal, so int8 covers +/-4 std devs.
QUANTIZATION_STEPS = 32

BUCKET_KEY = ["width", "cutting", "cell"]
BLOCK_KEY = [*BUCKET_KEY, "low_tile", "high_tile"]


class SearchPlan(NamedTuple):
    threshold: float
    projections: int
    half_window: float
    min_collisions: int
    planes: int
    cuttings: int
    seed: int


def plan_search(
    n_vectors: int,
    threshold: float,
    recall: float,
    projections: int,
    cell_rows: int,
    seed: int = 0,
) -> SearchPlan:
    """Choose LSH parameters that find a pair at ``threshold`` with probability >= ``recall``.

    Such a pair's difference on each projection is normal, so its collision count is binomial. A
    hyperplane separates the pair with probability ``angle / pi``. The false negative budget,
    ``1 - recall``, is split evenly between bucketing and collision counting.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < projections < 256):
        raise ValueError(
            "threshold and recall lie between 0 and 1, and projections below 256"
        )
    max_miss_rate = (1 - recall) / 2
    p_collision = math.erf(WINDOW_STD_DEVS / math.sqrt(2))
    pmf = [
        math.comb(projections, n)
        * p_collision**n
        * (1 - p_collision) ** (projections - n)
        for n in range(projections + 1)
    ]
    min_collisions = int(np.searchsorted(np.cumsum(pmf), max_miss_rate, side="right"))
    n_planes = math.ceil(math.log2(max(n_vectors / cell_rows, 1)))
    p_same_bucket = (1 - math.acos(threshold) / math.pi) ** n_planes
    n_tables = (
        math.ceil(math.log(max_miss_rate) / math.log1p(-p_same_bucket))
        if n_planes
        else 1
    )
    half_window = WINDOW_STD_DEVS * math.sqrt(2 - 2 * threshold)
    return SearchPlan(
        threshold, projections, half_window, min_collisions, n_planes, n_tables, seed
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    projections: int = 48,
    cell_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected component)
    and ``kept`` (whether the row has that id) for every row. Every link is verified in double
    precision. Pairs above the threshold are found with probability higher than ``recall``, and
    exact duplicates are always found.

    Vectors that are null, empty, zero or contain a null or non-finite value are never linked, nor
    are vectors of different dimensions. Duplicate rows count as one vector and each get its result.
    A row with a null id has no links and no component, and is kept.
    """
    is_float32 = dict(vectors.select("embedding").dtypes).popitem()[1] == "array<float>"
    embedding_type = "array<float>" if is_float32 else "array<double>"
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(embedding_type)
    )
    is_valid = coalesce(
        col("vec_id").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0),
        lit(False),
    )
    # Deduplicate on a 128-bit hash so that identical vectors are searched only once.
    hashes = (xxhash64(lit(salt), "embedding").alias(salt) for salt in ("high", "low"))
    rows = rows.withColumn("digest", when(is_valid, struct(*hashes)))
    id_digests = checkpoint(rows.select("vec_id", "digest"))
    by_digest = id_digests.dropna().distinct().groupBy("digest")
    nodes, n_nodes = checkpoint_and_count(
        by_digest.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    plan = plan_search(n_nodes, threshold, recall, projections, cell_rows, seed)
    deduped = (
        rows.select("digest", "embedding")
        .dropDuplicates(["digest"])
        .join(nodes, "digest")
    )
    matches = checkpoint(
        _find_links(deduped.drop("digest"), plan, tile_rows=2 * cell_rows)
    )

    edges = matches.select(col("node").alias("high"), col("least").alias("low"))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    results = nodes.join(link_counts, "node", "left").join(
        component_roots(edges), "node", "left"
    )
    component_id = coalesce("root", "node", "vec_id")
    return skew_join(id_digests, results, "digest", "left").select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def count_collisions(
    queries: np.ndarray, candidates: np.ndarray, plan: SearchPlan
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the collision counts between two sets of unit vectors, in batches of queries.

    Each item is ``(row offset, column offset, counts)``. If both sets are the same object, counts
    on and below the diagonal are zero or omitted.
    """
    query_proj = _project(queries, plan)
    candidate_proj = query_proj if candidates is queries else _project(candidates, plan)
    return _count_window_collisions(query_proj, candidate_proj, plan.half_window)


def _count_window_collisions(
    query_proj: np.ndarray, candidate_proj: np.ndarray, half_window: float
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Compute :func:`count_collisions` from projected values, with one row per projection."""
    n_queries = query_proj.shape[1]
    n_candidates = candidate_proj.shape[1]
    rank_dtype = np.min_scalar_type(n_candidates)
    ranks = np.empty(candidate_proj.shape, rank_dtype)
    starts, widths = np.empty((2, *query_proj.shape, 1), rank_dtype)
    for i, order in enumerate(np.argsort(candidate_proj)):
        ranks[i, order] = np.arange(n_candidates)
        sorted_values = candidate_proj[i, order]
        start = np.searchsorted(sorted_values, query_proj[i] - half_window)
        end = np.searchsorted(sorted_values, query_proj[i] + half_window, side="right")
        starts[i, :, 0], widths[i, :, 0] = start, end - start
    for row in range(0, n_queries, STRIP_ROWS):
        query_slice = slice(row, row + STRIP_ROWS)
        column = row if candidate_proj is query_proj else 0
        counts = np.zeros(
            (min(STRIP_ROWS, n_queries - row), n_candidates - column), np.uint8
        )
        for i in range(len(candidate_proj)):
            # Unsigned subtraction wraps around, so one comparison checks both window bounds.
            in_window = (
                ranks[i, column:] - starts[i, query_slice] < widths[i, query_slice]
            )
            counts += in_window.view(np.uint8)
        yield row, column, (
            np.triu(counts, 1) if candidate_proj is query_proj else counts
        )


def _find_links(vectors: DataFrame, plan: SearchPlan, tile_rows: int) -> DataFrame:
    """Bucket rows of ``embedding``, ``node`` and ``copies``, then apply :func:`_search_block`."""

    def filter_candidates(block: pa.Table) -> pa.Table:
        return _filter_block_candidates(block, plan)

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block, plan)

    input_ddl = ", ".join(map(" ".join, vectors.dtypes))
    sketched = vectors.mapInArrow(
        lambda batches: _add_sketches(batches, plan),
        f"{input_ddl}, width int, sketch binary, cells array<long>",
    )
    sketched = checkpoint(sketched.withColumn("member", monotonically_increasing_id()))
    buckets = posexplode("cells").alias("cutting", "cell")
    members = sketched.select("member", "sketch", "width", buckets)
    blocks = assign_blocks(members, BUCKET_KEY, "member", tile_rows)
    candidates = blocks.groupBy(*BLOCK_KEY).applyInArrow(
        filter_candidates, blocks.drop("sketch").schema
    )
    full_vectors = sketched.select("member", *vectors.columns)
    return (
        lookup_join(full_vectors, candidates, "member", sparse=True)
        .groupBy(*BLOCK_KEY)
        .applyInArrow(search, "node long, links long, least long")
    )


def _project(unit_vectors: np.ndarray, plan: SearchPlan) -> np.ndarray:
    return (
        _generate_random_directions(
            plan.seed, 0, plan.projections, unit_vectors.shape[1]
        )
        @ unit_vectors.T
    )


def _generate_random_directions(
    seed: int, stream_id: int, count: int, dim: int
) -> np.ndarray:
    return np.random.default_rng([seed, stream_id, dim]).standard_normal((count, dim))


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to float64, scaling each row by a power of two so squares don't under/overflow."""
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _compute_lsh_cells(
    matrix: np.ndarray, plan: SearchPlan, n_tables: int
) -> np.ndarray:
    """Return each vector's bucket in the first ``n_tables`` hash tables, one bit per hyperplane."""
    normals = _generate_random_directions(
        plan.seed, 1, n_tables * plan.planes, matrix.shape[1]
    )
    sign_bits = (matrix @ normals.T > 0).reshape(len(matrix), n_tables, plan.planes)
    return sign_bits @ (1 << np.arange(plan.planes))


def _add_sketches(
    batches: Iterator[pa.RecordBatch], plan: SearchPlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.append_column("width", batch["embedding"].value_lengths())
        for dim in batch["width"].unique():
            group = batch.filter(pc.equal(batch["width"], dim))
            matrix = _to_scaled_matrix(group["embedding"])
            projected = _project(
                matrix / np.linalg.norm(matrix, axis=1, keepdims=True), plan
            )
            quantized = (
                np.floor(projected.T * QUANTIZATION_STEPS)
                .clip(-128, 127)
                .astype(np.int8)
            )
            group = group.append_column(
                "sketch", pa.array([row.tobytes() for row in quantized])
            )
            yield group.append_column(
                "cells", pa.array(list(_compute_lsh_cells(matrix, plan, plan.cuttings)))
            )


def _find_high_tile_start(block: pa.Table) -> int:
    """Return the offset of the high tile in a sorted block, or 0 if both tiles are the same."""
    return int(np.searchsorted(block["tile"].to_numpy(), block["high_tile"][0].as_py()))


def _filter_block_candidates(block: pa.Table, plan: SearchPlan) -> pa.Table:
    """Keep the rows whose sketch has enough collisions with at least one other sketch.

    The window is rounded up to whole quantization steps, so no true collision is missed.
    """
    block = block.sort_by("tile")
    sketches = np.frombuffer(b"".join(block["sketch"].to_numpy()), np.int8).reshape(
        len(block), -1
    )
    query_proj = candidate_proj = np.ascontiguousarray(sketches.T, np.int16)
    split = _find_high_tile_start(block)
    if block["low_tile"][0] != block["high_tile"][0]:
        query_proj = candidate_proj[:, :split]
        candidate_proj = candidate_proj[:, split:]
    is_candidate = np.zeros(len(block), bool)
    half_window = math.ceil(plan.half_window * QUANTIZATION_STEPS)
    for row, column, counts in _count_window_collisions(
        query_proj, candidate_proj, half_window
    ):
        pair_mask = counts >= max(plan.min_collisions, 1)
        is_candidate[row : row + len(pair_mask)] |= pair_mask.any(1)
        is_candidate[split + column :] |= pair_mask.any(0)
    return block.drop_columns("sketch").filter(is_candidate)


def _search_block(block: pa.Table, plan: SearchPlan) -> pa.Table:
    """Return the added link count and minimum reachable node for each vector with a new link.

    A pair counts only in the first hash table where it shares a bucket, so pairs never have to be
    materialized for deduplication.
    """
    block = block.sort_by("tile")
    matrix = _to_scaled_matrix(block["embedding"])
    sq_norms = np.einsum("ij,ij->i", matrix, matrix)
    normalized = matrix / np.sqrt(sq_norms)[:, None]
    nodes = block["node"].to_numpy()
    copies = block["copies"].to_numpy()
    table_idx, low, high = (
        block[name][0].as_py() for name in ("cutting", "low_tile", "high_tile")
    )
    split = _find_high_tile_start(block)
    queries, candidates = (
        (normalized, normalized)
        if low == high
        else (normalized[:split], normalized[split:])
    )

    previous_buckets = _compute_lsh_cells(matrix, plan, table_idx).T.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for row, column, counts in count_collisions(queries, candidates, plan):
        pair_mask = counts >= max(plan.min_collisions, 1)
        row_idx = np.flatnonzero(pair_mask.any(1))
        col_idx = np.flatnonzero(pair_mask.any(0))
        left = row + row_idx
        right = split + column + col_idx
        cosines = (
            matrix[left]
            @ matrix[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
        )
        matches = np.nonzero(
            pair_mask[np.ix_(row_idx, col_idx)] & (cosines >= plan.threshold)
        )
        left, right = left[matches[0]], right[matches[1]]
        for buckets in previous_buckets:
            is_new = buckets[left] != buckets[right]
            left, right = left[is_new], right[is_new]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    result = pa.table(
        {"node": nodes, "links": link_counts, "least": union_find.least(nodes)}
    )
    return result.filter(link_counts > 0)
