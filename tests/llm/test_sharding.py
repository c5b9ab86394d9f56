"""Tests that shards are balanced, contain each row once and split on the widest dimension."""

import zlib
from collections import Counter, defaultdict

import pytest

from playledger.llm.queries import document_shards
from playledger.llm.sharding import assign_shards, fit_kd_tree, write_shards
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    collect_records,
    create_df_from_rows,
)
from tests.support import to_multiset


def assert_contiguous_slots(rows):
    row_counts = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard, count in row_counts.items() for slot in range(count)
    ]
    assert to_multiset((row["shard"], row["slot"]) for row in rows) == to_multiset(
        expected
    )


def test_documents_are_stored_once_in_balanced_shards(
    spark, data_dir, stored_documents
):
    actual = collect_records(document_shards(spark, data_dir))
    texts = {doc_id: doc["text"].encode() for doc_id, doc in stored_documents.items()}
    assert to_multiset(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in actual
    ) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_contiguous_slots(actual)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in actual:
        shard_sizes[row["shard"]] += row["size"]
        shards_by_text[texts[row["doc_id"]]].add(row["shard"])
    assert sorted(shard_sizes) == list(range(8)) and set(
        map(len, shards_by_text.values())
    ) == {1}
    max_doc_size = max(row["size"] for row in actual)
    assert all(
        abs(size - shard_sizes.total() / 8) <= max_doc_size
        for size in shard_sizes.values()
    )


def test_grid_is_split_into_quadrants_of_target_bytes(spark):
    cells = [(n, f"{n:03}", n // 10, str(n % 10)) for n in range(100)]
    docs = create_df_from_rows(
        spark, "doc_id long, text string, year int, source string", cells
    )
    tree = fit_kd_tree(docs, ["year", "source"], target_bytes=100)
    for row in collect_records(assign_shards(docs, tree)):
        assert row["shard"] == 2 * (row["year"] >= 5) + (row["source"] >= "5")


def test_heavily_duplicated_text_is_distributed_evenly_across_shards(spark):
    docs = documents(spark, ["the same text"] * 300)
    sharded_df = assign_shards(docs, fit_kd_tree(docs, ["lang", "n_chars"], shards=3))
    assert Counter(row["shard"] for row in collect_records(sharded_df)) == {
        0: 100,
        1: 100,
        2: 100,
    }


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path, large_lookups):
    docs = edge_case_documents(spark)
    tree = fit_kd_tree(docs, ["lang", "source", "n_chars"], shards=4)
    stored_df = write_shards(docs, tree, str(tmp_path / "shards"))
    data_columns = [name for name in docs.columns if name not in ("shard", "slot")]
    assert to_multiset(stored_df.select(*data_columns)) == to_multiset(
        docs.select(*data_columns)
    )
    assert_contiguous_slots(collect_records(stored_df))


def test_empty_table_and_missing_target(spark, tmp_path):
    docs = documents(spark, [])
    tree = fit_kd_tree(docs, ["lang"], shards=2)
    assert collect_records(write_shards(docs, tree, str(tmp_path / "shards"))) == []
    with pytest.raises(ValueError, match="either shards or target_bytes"):
        fit_kd_tree(docs, ["lang"])
