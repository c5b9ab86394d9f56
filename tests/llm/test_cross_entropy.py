"""Tests for sharded n-gram scoring against pure-Python target and background models."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from playledger.llm.cross_entropy import compute_cross_entropy_difference
from playledger.llm.queries import document_cross_entropy
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_documents,
    generate_text,
    collect_records,
    create_df_from_rows,
)
from tests.support import physical_plan

PRIOR = 5.0


def ngrams_per_token(tokens, order):
    """Return the n-grams of length 1 to ``order`` ending at each token."""
    padded = ["<edge>"] * (order - 1) + tokens
    ends = range(order, len(padded) + 1)
    return [[tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends]


def reference_loss(tokens, training_docs, order, matched_size, vocabulary_size):
    counts = Counter(
        gram
        for doc in training_docs
        for grams in ngrams_per_token(doc, order)
        for gram in grams
    )
    context_counts = Counter()
    for gram, count in counts.items():
        context_counts[gram[:-1]] += count
    scale = matched_size / context_counts[()]
    loss = 0.0
    for unigram, *higher_order_grams in ngrams_per_token(tokens, order):
        probability = (scale * counts[unigram] + 1) / (matched_size + vocabulary_size)
        for gram in higher_order_grams:
            context_count = scale * context_counts[gram[:-1]]
            probability = (scale * counts[gram] + PRIOR * probability) / (
                context_count + PRIOR
            )
        loss -= math.log2(probability)
    return loss / len(tokens)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_leave_one_out_reference(spark, order):
    texts = [
        generate_text(n, 3 * n, "a B" if n % 3 else "a c d") for n in range(30)
    ] + [None, "A", "A"]
    target_ids = set(range(0, 33, 3)) | {31}
    words = [(text or "").lower().split() for text in texts]
    word_counts = Counter(word for n in target_ids for word in words[n])
    vocabulary = {word for word, count in word_counts.items() if count > 1}
    tokens = [
        [w if w in vocabulary else "<other>" for w in doc] + ["<edge>"] for doc in words
    ]

    target_df = create_df_from_rows(
        spark, "doc_id long", [(n,) for n in [*target_ids, 0, None, 99]]
    )
    scored_df = compute_cross_entropy_difference(
        documents(spark, texts),
        target_df,
        order,
        PRIOR,
        block_bytes=400,
        shard_tokens=300,
    )
    actual = collect_by_id(scored_df)
    assert len(actual) == len(texts)
    for doc_id, row in actual.items():
        other_docs = {n: doc for n, doc in enumerate(tokens) if n != doc_id}
        target_docs = [doc for n, doc in other_docs.items() if n in target_ids]
        losses = [
            reference_loss(
                tokens[doc_id],
                training_docs,
                order,
                sum(map(len, target_docs)),
                len(vocabulary) + 2,
            )
            for training_docs in (target_docs, other_docs.values())
        ]
        assert [row["target_loss"], row["background_loss"]] == pytest.approx(losses)
        assert row["score"] == pytest.approx(losses[0] - losses[1])


def test_grouping_blocks_into_bands_preserves_scores(spark):
    docs = documents(spark, [generate_text(n, 40, "a b c") for n in range(10)])
    target_df = docs.filter("doc_id < 4")
    size_options = {"block_bytes": 100, "shard_tokens": 200}
    direct_df = compute_cross_entropy_difference(docs, target_df, 3, **size_options)
    banded_df = compute_cross_entropy_difference(
        docs, target_df, 3, **size_options, band_blocks=3
    )
    assert physical_plan(banded_df).count("_answer_band") == 2
    assert collect_by_id(banded_df) == collect_by_id(direct_df)


def test_high_quality_documents_score_lower_than_low_quality(spark, data_dir):
    actual = collect_by_id(document_cross_entropy(spark, data_dir))
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    low_quality, high_quality = (
        [
            actual[label["doc_id"]]["score"]
            for label in labels
            if label["quality"] == value
        ]
        for value in (0, 1)
    )
    assert sum(a < b for a in high_quality for b in low_quality) >= 0.85 * len(
        high_quality
    ) * len(low_quality)


@pytest.mark.parametrize("target", ["doc_id > 4", "false"])
def test_edge_case_scores_are_finite_and_zero_for_empty_target(
    spark, large_lookups, target
):
    docs = edge_case_documents(spark)
    actual = collect_records(
        compute_cross_entropy_difference(docs, docs.filter(target))
    )
    assert sorted(row["n_tokens"] for row in actual) == [
        1,
        1,
        1,
        6,
        7,
        31,
        31,
        41,
        41,
        60_001,
    ]
    assert all(math.isfinite(row["score"]) for row in actual)
    assert any(row["score"] for row in actual) == (target != "false")


def test_empty_table(spark):
    assert (
        collect_records(
            compute_cross_entropy_difference(documents(spark, []), documents(spark, []))
        )
        == []
    )


def test_large_partition_is_written_in_small_row_groups(spark):
    text_expr = (
        "array_join(transform(sequence(1, 50000), n -> pmod(hash(id, n), 5000)), ' ')"
    )
    docs = spark.range(40, numPartitions=1).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    scored_df = compute_cross_entropy_difference(
        docs, docs.filter("doc_id < 2"), block_bytes=200_000
    )
    (metadata,) = map(pq.read_metadata, scored_df.inputFiles())
    assert metadata.num_rows == 40
    assert (
        max(
            metadata.row_group(n).total_byte_size
            for n in range(metadata.num_row_groups)
        )
        < 2 << 20
    )
