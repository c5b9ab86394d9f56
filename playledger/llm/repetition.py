"""Quality filters based on the fraction of a text covered by duplicate word n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playledger.llm.frames import Columns, per_text
from playledger.llm.words import ROLLING_BASE, TokenizedTexts, split_words

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 5

# Maximum fraction of word characters in duplicate n-grams, keyed by n. For n >= 5 these are twice
# the thresholds of Rae et al. (2021), since the first occurrence is also counted here.
MAX_NGRAM_COVERAGE = {
    2: 0.6,
    3: 0.5,
    4: 0.4,
    5: 0.3,
    6: 0.28,
    7: 0.26,
    8: 0.24,
    9: 0.22,
    10: 0.2,
}

# Long prose repeats short n-grams by chance. Duplicate bigrams cover about half of a text of
# HALF_COVERAGE_WORDS words, and each increment of n multiplies that length by WORDS_FACTOR.
HALF_COVERAGE_WORDS = 20_000
WORDS_FACTOR = 25.0

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Reference implementation of the counts and the base rule in DuckDB SQL.
REPETITION_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, start, words[start:start + 4] AS gram
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM windows)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines,
       coalesce(repeated.n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id) LEFT JOIN lines USING (doc_id)
"""


class RepetitionThresholds(NamedTuple):
    """Thresholds for the word-based base rule and for duplicate line and n-gram coverage."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_coverage: float = 0.3
    max_gram_coverage: Mapping[int, float] = MAX_NGRAM_COVERAGE


def evaluate_repetition(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics and rule flags over each row's full text, with no shuffle.

    All metrics are zero for a text without words. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` and ``n_symbols``; words are split on ASCII whitespace.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in a five-word window that occurs more than once.
    - ``line_coverage`` and ``gram_coverage_<n>``: the fraction of word characters in lines or
      n-grams that occur more than once. First occurrences count, and overlaps count once.
    - ``base_failed``: the text is too short (including null or empty) or repeats too many words.
    - ``kept``: the text passes the base rule and every coverage is at or below its threshold.
      N-gram thresholds apply to the fraction not expected to repeat by chance, so long texts are
      not penalised for their length.
    """
    metrics = col("measures")
    with_metrics = docs.select(
        "doc_id", _build_metrics_column(docs, thresholds).alias("measures")
    )
    return with_metrics.select(
        "doc_id", "measures.*", *_build_rule_flags(metrics, thresholds)
    )


def drop_repetitive(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_repetition`, preserving all columns."""
    _, passes_rules = _build_rule_flags(
        _build_metrics_column(docs, thresholds), thresholds
    )
    return docs.filter(passes_rules)


def _build_metrics_column(docs: DataFrame, thresholds: RepetitionThresholds) -> Column:
    ngram_sizes = sorted(thresholds.max_gram_coverage)
    coverage_cols = ["line_coverage", *(f"gram_coverage_{n}" for n in ngram_sizes)]
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in coverage_cols
    ]
    return per_text(
        docs, lambda texts: _compute_metrics(texts, ngram_sizes), ", ".join(fields)
    )


def _build_rule_flags(
    metrics: Column, thresholds: RepetitionThresholds
) -> tuple[Column, Column]:
    n_words = metrics["n_words"]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    passes_rules = ~base_failed & (
        metrics["line_coverage"] <= thresholds.max_line_coverage
    )
    for n, threshold in thresholds.max_gram_coverage.items():
        expected_coverage = n_words / (
            n_words + HALF_COVERAGE_WORDS * WORDS_FACTOR ** (n - 2)
        )
        passes_rules &= (
            metrics[f"gram_coverage_{n}"]
            <= threshold + (1 - threshold) * expected_coverage
        )
    return base_failed.alias("base_failed"), passes_rules.alias("kept")


def _compute_metrics(texts: pa.StringArray, ngram_sizes: Sequence[int]) -> Columns:
    words = split_words(texts)
    word_lengths = _get_word_lengths(words)
    word_chars = words.per_text(word_lengths).astype(np.int64)
    divisor = np.maximum(word_chars, 1)
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    columns = {
        "n_words": words.per_text(),
        "word_chars": word_chars,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": n_dup_lines,
        "line_coverage": dup_line_chars / divisor,
    }
    for n, covered in _find_duplicate_ngrams(words, max([BASE_WINDOW, *ngram_sizes])):
        text_indices = words.owners[covered]
        columns[f"gram_coverage_{n}"] = (
            np.bincount(text_indices, word_lengths[covered], len(texts)) / divisor
        )
        if n == BASE_WINDOW:
            columns["n_repeat_words"] = np.bincount(text_indices, minlength=len(texts))
    return columns


def _find_duplicate_ngrams(
    words: TokenizedTexts, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n with the positions of the words in n-grams that repeat within the same text.

    Each distinct word gets a random 64-bit code, and each window's rolling hash is extended by one
    word per iteration. The prefix of a duplicate n-gram is also a duplicate, so only duplicate
    windows are extended.
    """
    rng = np.random.default_rng(0).bit_generator
    codes = rng.random_raw(len(words.distinct))[words.ids]
    hashes = rng.random_raw(words.n_texts)[words.owners]
    text_ends = np.cumsum(words.per_text())[words.owners]
    starts = np.arange(len(codes))
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_BASE + codes[starts + n - 1]
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        hashes = hashes[is_duplicate]
        covered = np.zeros(len(codes), bool)
        for offset in range(n):
            covered[starts + offset] = True
        yield n, np.flatnonzero(covered)


def _count_duplicate_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate line count and the word characters in those lines.

    First occurrences are excluded from the line count but included in the character count.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    keys = lines.indices.to_numpy().astype(np.int64) * len(texts) + text_indices
    keys, counts = np.unique(keys, return_counts=True)
    (line_ids, text_indices), counts = (
        np.divmod(keys[counts > 1], len(texts)),
        counts[counts > 1],
    )
    words = split_words(lines.dictionary.take(line_ids))
    line_chars = words.per_text(_get_word_lengths(words))
    n_dup_lines = np.bincount(text_indices, (counts - 1) * (line_chars > 0), len(texts))
    return n_dup_lines.astype(np.int64), np.bincount(
        text_indices, counts * line_chars, len(texts)
    )


def _get_word_lengths(words: TokenizedTexts) -> np.ndarray:
    return pc.utf8_length(words.distinct).to_numpy()[words.ids]
