"""Tests that pieces match the tokenizer's ids and are each packed once with minimal padding."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playledger.llm import packing
from playledger.llm.pieces import TextEncoder, tokenize_and_split, get_tokenizer_path
from playledger.llm.queries import TOKENIZER_FILENAME, packed_documents
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    collect_records,
    create_df_from_rows,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILENAME))


def reference_token_chunks(tokenizer, text, length):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    return [
        np.array(ids[n : n + length], "<u4").tobytes()
        for n in range(0, len(ids), length)
    ]


def validate_and_count_sequences(placements, capacity):
    """Return the sequence count after checking placements for gaps and overflow.

    Each placement is a (sequence, offset, length) tuple.
    """
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_documents_are_split_correctly_and_packed_tightly(
    spark, data_dir, stored_documents, tokenizer
):
    actual = collect_records(packed_documents(spark, data_dir))
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert sorted([row[name] for name in columns] for row in actual) == sorted(
        [doc_id, n, n * 2048, len(ids) // 4, zlib.crc32(ids)]
        for doc_id, doc in stored_documents.items()
        for n, ids in enumerate(reference_token_chunks(tokenizer, doc["text"], 2048))
    )
    placements = [(row["sequence_id"], row["offset"], row["length"]) for row in actual]
    assert (
        validate_and_count_sequences(placements, 2048)
        <= math.ceil(sum(x[2] for x in placements) / 2048) + 1
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)]
)
def test_per_word_encoding_is_used_only_when_exact(monkeypatch, name, by_word):
    monkeypatch.setattr("playledger.llm.pieces.CACHED_WORDS", 20)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(reference_tokenizer)
    assert encoder.by_word == by_word
    edge_case_text = "It's  ΟΔΟΣ ́a b\x85c   x<|endoftext|>y 'LL 12,5\r\n"
    separator_text = f"{generate_text(2, 12)} \x02 a\x02"
    for texts in (
        [""],
        [edge_case_text, "", generate_text(1, 50)],
        [generate_text(2, 9), edge_case_text],
        [separator_text],
    ):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(n * n for gap, n in Counter(gaps).items() if 0 < gap < 20)

    lengths = np.random.default_rng(0).integers(1, 21, 300)
    bins, _ = packing.pack_sum_of_squares(lengths, np.arange(300), 20, open_freely=True)
    gaps = [20] * (bins.max() + 2)
    for length, assigned_bin in zip(lengths, bins):
        candidate_bins = (n for n, gap in enumerate(gaps) if gap >= length)
        min_cost = min(
            sum_of_squares([*gaps[:n], gaps[n] - length, *gaps[n + 1 :]])
            for n in candidate_bins
        )
        gaps[assigned_bin] -= length
        assert sum_of_squares(gaps) == min_cost


@pytest.mark.parametrize(("low", "high"), [(100, 100), (300, 700), (1, 2048)])
def test_padding_overhead_is_low_for_narrow_and_wide_length_ranges(low, high):
    lengths = np.random.default_rng(0).integers(low, high + 1, 5_000)
    placements = zip(*packing.pack_lengths(lengths, 2048), lengths)
    assert validate_and_count_sequences(placements, 2048) <= 1.03 * lengths.sum() / 2048


def test_edge_case_documents_round_trip_across_multiple_packing_groups(
    spark, tokenizer
):
    pieces_df = tokenize_and_split(
        edge_case_documents(spark),
        get_tokenizer_path(TOKENIZER_FILENAME),
        max_length=100,
    )
    actual = Counter()
    for row in collect_records(
        packing.assemble_sequences(
            packing.pack_sequences(pieces_df, 100, group_pieces=400)
        )
    ):
        assert len(row["ids"]) == 4 * row["length"] <= 400
        spans = zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], row["length"]]
        )
        actual.update(
            (doc_id, row["ids"][4 * start : 4 * end]) for doc_id, start, end in spans
        )
    expected = (
        (row[0], ids)
        for row in edge_case_rows()
        for ids in reference_token_chunks(tokenizer, row[1], 100)
    )
    assert actual == Counter(expected)


def test_empty_table_conflicting_columns_and_oversized_pieces(spark):
    assert (
        collect_records(
            packing.pack_sequences(
                tokenize_and_split(
                    documents(spark, []), get_tokenizer_path(TOKENIZER_FILENAME)
                )
            )
        )
        == []
    )
    pieces_df = create_df_from_rows(
        spark, "length int, item string, offset string", [(3, "mine", "stale")]
    )
    expected = {"length": 3, "item": "mine", "sequence_id": 0, "offset": 0}
    assert collect_records(packing.pack_sequences(pieces_df, capacity=3)) == [expected]
    with pytest.raises(ValueError, match="from 1 to 2"):
        packing.pack_sequences(pieces_df, capacity=2)
