"""Tokenize chunks of texts into flat arrays, and count words across a corpus."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import Columns, map_chunks

# The seed of Spark's xxhash64, so that a word has the same hash in Python and in Spark SQL.
HASH_SEED = 42

# An odd multiplier for polynomial hashes modulo 2**64.
ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: token ``i`` is ``distinct[ids[i]]``, from text ``owners[i]``."""

    distinct: pa.StringArray
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's token count, or the sum of its per-token ``weights`` if given."""
        return np.bincount(self.owners, weights, self.n_texts)

    def keys(self) -> np.ndarray:
        """Return the hash of each distinct word, matching Spark's ``xxhash64``."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = [xxhash.xxh64_intdigest(word, HASH_SEED) for word in words]
        return np.array(hashes, np.uint64).view(np.int64)


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(non_empty)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices.to_numpy(),
        len(texts),
    )


def find_words(texts: pa.StringArray, pattern: str) -> TokenizedTexts:
    """Tokenize texts into the lowercase matches of ``pattern``.

    The pattern must match runs of letters in full and never match whitespace. It is applied once
    per distinct whitespace-delimited token rather than to every occurrence.
    """
    raw_tokens = split_words(texts)
    find_all = regex.compile(pattern).findall
    lowercased = pc.utf8_lower(raw_tokens.distinct).to_numpy(zero_copy_only=False)
    matches = [[token] if token.isalpha() else find_all(token) for token in lowercased]
    match_lists = pa.array(matches, pa.list_(pa.string()))
    encoded = match_lists.flatten().dictionary_encode()
    ids = pa.ListArray.from_arrays(match_lists.offsets, encoded.indices).take(
        raw_tokens.ids
    )
    text_indices = np.repeat(raw_tokens.owners, ids.value_lengths().to_numpy())
    return TokenizedTexts(
        encoded.dictionary, ids.flatten().to_numpy(), text_indices, len(texts)
    )


def count_words(
    labelled: DataFrame, tokenize: Callable[[pa.StringArray], TokenizedTexts]
) -> DataFrame:
    """Return ``label``, ``word`` and ``count`` from rows with ``text`` and a non-null ``label``."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens = tokenize(chunk["text"])
        labels = chunk["label"].dictionary_encode()
        n_labels = len(labels.dictionary)
        pair_ids = (
            tokens.ids.astype(np.int64) * n_labels
            + labels.indices.to_numpy()[tokens.owners]
        )
        pair_ids, counts = np.unique(pair_ids, return_counts=True)
        return {
            "label": labels.dictionary.take(pair_ids % n_labels),
            "word": tokens.distinct.take(pair_ids // n_labels),
            "count": counts,
        }

    schema = f"label {dict(labelled.dtypes)['label']}, word string, count long"
    partial_counts = map_chunks(labelled.select("text", "label"), count_chunk, schema)
    return partial_counts.groupBy("label", "word").agg(F.sum("count").alias("count"))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
