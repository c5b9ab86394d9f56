"""Tests that Golay bucket keys miss no near-duplicate pair and components match brute force."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from playledger.llm import golay, simhash
from playledger.llm.blocks import assign_blocks
from playledger.llm.queries import document_near_duplicates
from tests.llm.corpus import (
    collect_by_id,
    documents,
    reference_connected_components,
    edge_case_documents,
    edge_case_rows,
    collect_records,
    create_df_from_rows,
)


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_components(fingerprints, distance=3):
    pairs = combinations(fingerprints, 2)
    return reference_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
        ),
    )


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def test_every_word_has_one_or_six_nearby_codewords():
    positions, indices = golay.find_nearby_codewords(np.arange(1 << golay.CHECK_BITS))
    assert np.bincount(np.bincount(positions)).tolist() == [0, 277, 0, 0, 0, 0, 1771]
    assert 0 <= indices.min() and indices.max() < 4096


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_bucket_key(seed):
    base = random.Random(seed).getrandbits(64) * (seed > 0)
    bit_flips = (
        bits for weight in range(4) for bits in combinations(range(64), weight)
    )
    fingerprints = to_signed_int64(
        [base ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    )
    keyed_table = pa.Table.from_batches(
        simhash._add_bucket_keys([pa.record_batch({"fingerprint": fingerprints})])
    )
    row_fingerprints = keyed_table["fingerprint"].to_numpy()
    keys = keyed_table["key"].to_numpy()
    assert set(
        row_fingerprints[np.isin(keys, keys[row_fingerprints == fingerprints[0]])]
    ) == set(fingerprints)


def test_document_components_match_brute_force(spark, data_dir, stored_documents):
    fingerprints = {
        doc_id: plain_fingerprint(row["text"])
        for doc_id, row in stored_documents.items()
    }
    assert collect_by_id(document_near_duplicates(spark, data_dir)) == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
        }
        for doc_id, component_id in reference_simhash_components(fingerprints).items()
    }


@pytest.mark.parametrize("distance", [2, 3])
def test_chains_and_skewed_keys_match_brute_force(spark, configure, distance):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64)]
    for _ in range(150):
        values.append(flip_random_bits(values[-1], rng.randint(0, 4)))
    values += [flip_random_bits(values[0], rng.randint(2, 5)) for _ in range(200)]
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    fingerprints_df = create_df_from_rows(
        spark,
        "doc_id long, fingerprint long",
        zip(fingerprints, to_signed_int64(values)),
    )
    actual = collect_by_id(
        simhash.cluster_fingerprints(fingerprints_df, distance, tile_rows=16)
    )
    components = {doc_id: row["component_id"] for doc_id, row in actual.items()}
    assert components == reference_simhash_components(fingerprints, distance)


def test_skewed_bucket_is_split_into_small_blocks_covering_all_pairs(spark):
    bucket_df = spark.range(200).selectExpr("id", "0 AS key")
    blocks = defaultdict(list)
    for row in collect_records(assign_blocks(bucket_df, ["key"], "id", tile_rows=20)):
        blocks[row["low_tile"], row["high_tile"]].append(row["id"])
    assert max(map(len, blocks.values())) < 70
    covered_pairs = {
        pair for block in blocks.values() for pair in combinations(sorted(block), 2)
    }
    assert covered_pairs == set(combinations(range(200), 2))


def test_short_and_edge_case_fingerprints_match_reference(spark):
    texts = [
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        *(row[1] for row in edge_case_rows()),
    ]
    actual = collect_by_id(simhash.compute_fingerprints(documents(spark, texts)))
    expected = to_signed_int64(list(map(plain_fingerprint, texts))).tolist()
    assert [actual[n]["fingerprint"] for n in range(len(texts))] == expected


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in collect_records(deduplicated_df)) == [
        -8,
        1,
        4,
        5,
        6,
        7,
    ]


def test_empty_table_and_unsupported_distance(spark):
    assert collect_records(simhash.find_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError, match="differing bits"):
        simhash.find_near_duplicates(documents(spark, []), max_distance=4)
