"""Test LSH collision counting against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import collisions
from playledger.llm.collisions import find_near_duplicate_vectors, plan_search
from playledger.llm.queries import embedding_near_duplicates
from tests.llm.corpus import (
    collect_by_id,
    reference_connected_components,
    collect_records,
    create_df_from_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return unit vectors whose cosine similarity to the given unit vectors is exactly ``cosine``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def exact_adjacency_matrix(matrix):
    return (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )


def test_collision_counts_use_query_centred_windows():
    rng = np.random.default_rng(0)
    queries, targets = (l2_normalize(rng.standard_normal((n, 8))) for n in (100, 255))
    plan = plan_search(1, 0.9, 0.99, projections=20, cell_rows=1)
    projected_diffs = (
        queries[:, None] - targets
    ) @ collisions._generate_random_directions(0, 0, 20, 8).T
    count_chunks = [
        counts for _, _, counts in collisions.count_collisions(queries, targets, plan)
    ]
    assert (
        np.vstack(count_chunks)
        == (np.abs(projected_diffs) <= plan.half_window).sum(axis=2)
    ).all()


@pytest.mark.parametrize("threshold", [0.9, 0.999])
@pytest.mark.parametrize("high_tile", [0, 1])
def test_sketch_filter_keeps_all_candidates_with_few_false_positives(
    threshold, high_tile
):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.standard_normal((1800, 64)))
    matrix = np.vstack([base, rotate_to_cosine(rng, base[:200], threshold**1.3)])
    plan = plan_search(1, threshold, 0.995, projections=48, cell_rows=1)
    split = 1000 * high_tile
    sides = (matrix[:split], matrix[split:]) if split else (matrix, matrix)
    candidates = set()
    for row_offset, column_offset, counts in collisions.count_collisions(*sides, plan):
        pairs = np.argwhere(counts >= plan.min_collisions) + (
            row_offset,
            split + column_offset,
        )
        candidates.update(pairs.ravel().tolist())

    tiles = {"low_tile": 0, "high_tile": high_tile}
    block = pa.RecordBatch.from_pylist(
        [
            {
                "member": n,
                "embedding": vector,
                "tile": high_tile * (n >= split),
                **tiles,
            }
            for n, vector in enumerate(matrix)
        ]
    )
    sketched = pa.Table.from_batches(collisions._add_sketches([block], plan))
    retained_ids = set(
        collisions._filter_block_candidates(sketched, plan)["member"].to_pylist()
    )
    assert (
        candidates <= retained_ids and 300 < len(candidates) and len(retained_ids) < 500
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((1500, 64)))
    above = rotate_to_cosine(rng, base[:1000], 0.901)
    below = rotate_to_cosine(rng, base[1000:], 0.899)
    matrix = np.vstack([base, above, below])
    vectors_df = create_df_from_rows(
        spark, VECTORS_SCHEMA, enumerate(matrix * rng.uniform(0.1, 9, (3000, 1)))
    )
    results = collect_by_id(
        find_near_duplicate_vectors(vectors_df, cell_rows=400), "vec_id"
    )
    n_links = [results[n]["n_links"] for n in range(3000)]
    expected = exact_adjacency_matrix(matrix).sum(axis=1)
    assert (n_links <= expected).all() and sum(n_links) >= 0.98 * expected.sum()


def test_dense_cluster_and_chain_match_brute_force(spark, large_lookups):
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.standard_normal((300, 32)))
    cluster = rotate_to_cosine(rng, np.repeat(background[:1], 200, axis=0), 0.99)
    angles = np.arange(12) * 0.25
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    matrix = rng.permutation(
        np.vstack([background, cluster, cluster[:5], cluster[:5], chain])
    )
    adjacency = exact_adjacency_matrix(matrix)
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    result_df = find_near_duplicate_vectors(
        create_df_from_rows(spark, VECTORS_SCHEMA, enumerate(matrix)), cell_rows=40
    )
    assert to_multiset(result_df) == to_multiset(
        (n, adjacency[n].sum(), min_id, n == min_id) for n, min_id in components.items()
    )


def test_handles_edge_case_vectors(spark):
    isolated = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    isolated += [[3.0, 1.0, 0.0], [-3.0, -1.0]]
    duplicates = [
        (20, [3.0, 1.0]),
        (20, [3.0, 1.0]),
        (21, [3e200, 1e200]),
        (22, [3e-200, 1e-200]),
    ]
    at_threshold = [(30, [3.0, 1.0, 0.0, 0.0]), (31, [3.0, 0.0, 1.0, 0.0])]
    rows = [*enumerate(isolated), *duplicates, *at_threshold, (None, [3.0, 1.0])]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(create_df_from_rows(spark, VECTORS_SCHEMA, rows))
    )
    assert to_multiset(result_df) == to_multiset(
        [
            *((n, 0, n, True) for n in [*range(len(isolated)), None]),
            *((n, 2, 20, n == 20) for n, _ in duplicates),
            *((n, 1, 30, n == 30) for n, _ in at_threshold),
        ]
    )


def test_handles_stored_embeddings_and_empty_input(spark, data_dir):
    stored_rows = collect_records(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    expected_degrees = exact_adjacency_matrix(
        np.array([row["embedding"] for row in stored_rows])
    ).sum(axis=1)
    result_df = embedding_near_duplicates(spark, data_dir).select("vec_id", "n_links")
    assert to_multiset(result_df) == to_multiset(
        (row["vec_id"], n) for row, n in zip(stored_rows, expected_degrees)
    )
    assert (
        collect_records(
            find_near_duplicate_vectors(create_df_from_rows(spark, VECTORS_SCHEMA, []))
        )
        == []
    )


def test_plan_search_limits_work_per_vector_and_validates_parameters():
    assert plan_search(10**9, 0.9, 0.995, 48, 2048).cuttings < 120
    with pytest.raises(ValueError, match="between 0 and 1"):
        plan_search(10, 0.9, 1.0, 48, 2048)
