"""Near-duplicate detection using 64-bit SimHash fingerprints and Golay-code bucket keys.

A fingerprint has three segments of two halves each. A bucket key concatenates a nearby codeword of
one segment, which tolerates two bit errors there, with other bits that must match exactly. With up
to three bit errors, there are only two cases:

- Some segment has no errors, and then one such segment is followed by one with at most two.
- Every segment has exactly one error, and therefore an error-free half.

``KEY_TABLES`` covers both, so there are no false negatives. Each fingerprint gets about 37 keys of
at least 32 bits, which limits random collisions to a few hundred per document even among tens of
billions of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, xxhash64

from playledger.llm.blocks import UnionFind, assign_blocks, align_batches_to_blocks
from playledger.llm.frames import Columns, select_id_and_text, map_chunks, row_as_struct
from playledger.llm.golay import INDEX_BITS, find_nearby_codewords
from playledger.llm.words import HASH_SEED
from playledger.operators.graphs import component_roots
from playledger.operators.joins import lookup_join, skew_join
from playledger.session import checkpoint, checkpoint_and_count

MAX_HAMMING_DISTANCE = 3

# Each fingerprint explodes into many keys, so input size in bytes underestimates a task's work.
FINGERPRINTS_PER_TASK = 50_000

# Bit fields of a fingerprint, as (bit offset, width).
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SECOND_SEGMENT_HALVES = ((22, 11), (33, 10))
THIRD_SEGMENT_HALVES = ((43, 11), (54, 10))

# For each key table: the segment to decode, and the bit fields that must match exactly.
KEY_TABLES = (
    *((SEGMENTS[i], (SEGMENTS[i - 1],)) for i in range(3)),
    *(
        (SEGMENTS[0], halves)
        for halves in product(SECOND_SEGMENT_HALVES, THIRD_SEGMENT_HALVES)
    ),
)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as
    one shingle, a text without words has fingerprint 0, and tied bits are set to 0.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        packed = b"".join(_compute_simhash(text, shingle_words) for text in texts)
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": np.frombuffer(packed, np.int64),
        }

    return map_chunks(
        select_id_and_text(docs), fingerprint_chunk, "doc_id long, fingerprint long"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_rows: int = 512,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The result is
    exact. Fingerprints are deduplicated before the search, and hot keys are spread across tasks in
    tiles of ``tile_rows``. A row with a null id adds no edges and gets a null component.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the keys find every link only at 0 to {MAX_HAMMING_DISTANCE} differing bits"
        )
    fingerprints = checkpoint(fingerprints.select("doc_id", "fingerprint"))
    nodes, n_nodes = checkpoint_and_count(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    repartitioned = nodes.repartition(n_nodes // FINGERPRINTS_PER_TASK + 1)
    keyed = repartitioned.mapInArrow(
        _add_bucket_keys, "fingerprint long, node long, key long"
    )
    blocks = assign_blocks(keyed, ["key"], "fingerprint", tile_rows).select(
        xxhash64("key", "low_tile", "high_tile").alias("block"), "fingerprint", "node"
    )
    edges = (
        blocks.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            lambda batches: _join_and_verify(batches, max_distance),
            "high long, low long",
        )
    )
    with_roots = nodes.join(component_roots(edges), "node", "left")
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "node"))
    return skew_join(fingerprints, with_roots, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Null and empty texts have fingerprint 0 and are clustered like any other text.
    """
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = (
        components.filter(col("doc_id") == col("component_id"))
        .groupBy("doc_id")
        .count()
    )
    rows = docs.select(col("doc_id").cast("long"), row_as_struct(docs))
    canonical_rows = lookup_join(rows, canonical_ids, "doc_id")
    # Only rows with a duplicate id go through the deduplication shuffle.
    deduplicated = canonical_rows.filter(col("count") > 1).dropDuplicates(["doc_id"])
    return (
        canonical_rows.filter(col("count") == 1)
        .unionByName(deduplicated)
        .select("row.*")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    windows = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    shingles = map(b" ".join, windows)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _extract_bit_field(fingerprints: np.ndarray, offset: int, width: int) -> np.ndarray:
    return (fingerprints >> offset) & ((1 << width) - 1)


def _add_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for table_id, (segment, exact_fields) in enumerate(KEY_TABLES):
            rows, keys = find_nearby_codewords(
                _extract_bit_field(fingerprints, *segment)
            )
            used_bits = INDEX_BITS
            for offset, width in exact_fields:
                keys |= (
                    _extract_bit_field(fingerprints[rows], offset, width) << used_bits
                )
                used_bits += width
            yield batch.take(rows).append_column(
                "key", pa.array(keys * len(KEY_TABLES) + table_id)
            )


def _join_and_verify(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprint pairs within each block, and yield at most one edge per row."""
    for batch in align_batches_to_blocks(batches, "block"):
        blocks = batch["block"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        union_find = UnionFind(len(nodes))
        block_ends = np.searchsorted(blocks, blocks, side="right")
        rows, offset = np.arange(len(batch)), 1
        while len(rows := rows[rows + offset < block_ends[rows]]):
            differing_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            matches = rows[np.bitwise_count(differing_bits) <= max_distance]
            union_find.link(node_indices[matches], node_indices[matches + offset])
            offset += 1
        roots = union_find.least(nodes)
        yield pa.record_batch(
            {"high": nodes[roots < nodes], "low": roots[roots < nodes]}
        )
