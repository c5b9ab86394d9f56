"""Tests for the chunking, word splitting and union-find helpers shared by the operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm.blocks import UnionFind, align_batches_to_blocks
from playledger.llm.frames import iter_chunks
from playledger.llm.words import find_words, split_words
from tests.llm.corpus import reference_connected_components

TEXTS_STRATEGY = st.lists(
    st.text("aBé1, \t\n\x0b\x0c\r\x1f \x00", max_size=20), max_size=5
)
hypothesis_settings = settings(database=None, deadline=None)


def to_word_lists(words):
    word_lists = [[] for _ in range(words.n_texts)]
    for word, text_index in zip(
        words.distinct.take(words.ids).to_pylist(), words.owners
    ):
        word_lists[text_index].append(word)
    return word_lists


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_splits_words_only_on_ascii_whitespace(texts):
    array = pa.array(["skipped", *texts], pa.string()).slice(1)
    assert to_word_lists(split_words(array)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    letter_runs = [re.findall("[abé]+", text.lower()) for text in texts]
    assert to_word_lists(find_words(array, r"\p{L}+")) == letter_runs


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_find_returns_minimum_element_of_each_set(edges):
    union_find = UnionFind(30)
    for edge_batch in (edges[:10], edges[10:]):
        union_find.link(*np.array(edge_batch, int).reshape(-1, 2).T)
    assert dict(
        enumerate(union_find.least(np.arange(30)))
    ) == reference_connected_components(range(30), edges)


def test_chunks_are_bounded_and_do_not_split_long_texts():
    batch = pa.record_batch({"text": ["aaaa", "", "b" * 50, "cc", "dd"]})
    actual = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([batch, batch[:0]], chunk_bytes=10)
    ]
    assert actual == [["aaaa", "", "b" * 50], ["cc", "dd"]]


def test_no_block_spans_two_batches():
    batches = (
        pa.record_batch({"block": block_ids})
        for block_ids in ([1, 2], [2, 2], [2, 3, 4])
    )
    actual = [
        batch["block"].to_pylist()
        for batch in align_batches_to_blocks(batches, "block")
    ]
    assert [block_ids for block_ids in actual if block_ids] == [
        [1],
        [2, 2, 2, 2, 3],
        [4],
    ]
