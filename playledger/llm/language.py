"""Language identification with word-to-n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. Any other word backs off to
the mean log frequency of its known character n-grams, using the longest length that has a match.
The predicted language is the one with the highest total score over all words in the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log, octet_length, xxhash64

from playledger.llm.frames import (
    Columns,
    map_chunks,
    per_text,
    release_memory,
    sanitize_text,
)
from playledger.llm.words import (
    ROLLING_BASE,
    TokenizedTexts,
    count_words,
    find_words,
    concat_ranges,
)
from playledger.operators.joins import lookup_join
from playledger.session import checkpoint

UNDETERMINED = "und"
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"

# Sentinel n-gram length for whole-word features.
WHOLE_WORD = 0

# Words in a text are not independent, so cap the effective word count used for the confidence.
EVIDENCE_WORDS = 16


class FrequencyTable(NamedTuple):
    """Log frequencies with one entry per observed (feature, language) pair, sorted by key."""

    keys: np.ndarray
    languages: np.ndarray
    log_frequencies: np.ndarray


class LanguageModel(NamedTuple):
    """Frequency tables for language identification, where ``tables[n]`` holds the n-grams.

    Log frequencies are relative to that of an unseen feature. Languages are sorted by descending
    training data size, so ties go to the language with more data.
    """

    languages: list[str]
    tables: list[FrequencyTable]


def fit_language_model(
    labelled_docs: DataFrame, max_ngram_length: int = 5, max_entries: int = 1_000_000
) -> LanguageModel:
    """Fit a model on all rows of ``text`` and ``lang``, ignoring rows with a null ``lang``.

    Args:
        max_entries: Maximum model size, at 16 bytes per entry. The rarest features are pruned
            until the model fits, and then back off to shorter n-grams like unseen features.
    """
    rows = labelled_docs.select(
        sanitize_text(), col("lang").cast("string").alias("label")
    ).dropna()
    word_counts = checkpoint(count_words(rows, _extract_words))
    ngram_counts = map_chunks(
        word_counts,
        lambda chunk: _count_ngrams(chunk, max_ngram_length),
        "label string, length int, key long, count long",
        column="word",
    )
    features = checkpoint(
        ngram_counts.groupBy("label", "length", "key").agg(
            F.sum("count").alias("count")
        )
    ).union(word_counts.select("label", lit(WHOLE_WORD), xxhash64("word"), "count"))
    totals = features.groupBy("label", "length").agg(F.sum("count").alias("total"))
    features = lookup_join(
        features, totals, ["label", "length"], variable_bytes=octet_length("label")
    ).withColumn("log_frequency", log(col("count") / col("total")))
    model = _build_model(
        _select_top_features(features, max_entries).drop("count").toArrow(),
        max_ngram_length,
    )
    release_memory()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, using its full text and no shuffle.

    ``score`` is the predicted language's posterior times the fraction of words the model could
    score. Text in an unknown script gets the language with the most training data and a score of 0.
    If the text is null, empty or has no letters, or the model is empty, the result is ``und``
    with a score of 0.
    """
    predictions = docs.select(
        "doc_id", _build_prediction_column(docs, model).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose :func:`identify_languages` score is at least ``min_score``.

    All input columns are preserved. An empty model cannot rule out any language, so it keeps every
    text that contains a letter.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(WORD_PATTERN))
    return docs.filter(_build_prediction_column(docs, model)["score"] >= min_score)


def _build_prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    ddl = "lang_pred string, score double"
    return per_text(docs, lambda texts: _predict(model, _extract_words(texts)), ddl)


def _extract_words(texts: pa.StringArray) -> TokenizedTexts:
    return find_words(texts, WORD_PATTERN)


def _hash_ngrams(words: pa.StringArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every character n-gram and the index of the word it came from.

    For ``length > 1``, words are padded with spaces to mark their boundaries.
    """
    padding = " " * (length > 1)
    padded = [padding + word + padding for word in words.to_numpy(zero_copy_only=False)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    ngrams_per_word = np.maximum(sizes - length + 1, 0)
    starts = concat_ranges(np.cumsum(sizes) - sizes, ngrams_per_word)
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        keys = keys * ROLLING_BASE + code_points[starts + offset]
    return keys.view(np.int64), np.repeat(np.arange(len(padded)), ngrams_per_word)


def _count_ngrams(word_counts: pa.RecordBatch, max_ngram_length: int) -> Columns:
    parts = []
    for length in range(1, max_ngram_length + 1):
        keys, word_idx = _hash_ngrams(word_counts["word"], length)
        ngrams = (
            pa.table(word_counts.select(["label", "count"]))
            .take(word_idx)
            .append_column("key", [keys])
        )
        sums = ngrams.group_by(["label", "key"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        parts.append(
            sums.append_column("length", [np.full(len(sums), length, np.int32)])
        )
    table = pa.concat_tables(parts).rename_columns({"count_sum": "count"})
    return {name: table[name].combine_chunks() for name in table.column_names}


def _select_top_features(features: DataFrame, max_entries: int) -> DataFrame:
    """Keep the most frequent features, in whole log-frequency bins, up to ``max_entries``."""
    frequency_bin = floor(-4 * col("log_frequency"))
    n_entries = 0
    for bin_id, bin_size in sorted(features.groupBy(frequency_bin).count().collect()):
        n_entries += bin_size
        if n_entries > max_entries:
            return features.filter(frequency_bin < bin_id)
    return features


def _build_model(features: pa.Table, max_ngram_length: int) -> LanguageModel:
    sizes = features.group_by("label").aggregate([("total", "max")])
    languages = sizes.sort_by([("total_max", "descending"), ("label", "ascending")])[
        "label"
    ]
    unseen_log_frequency = features["log_frequency"].to_numpy().min(initial=0.0) - 1
    tables = []
    for length in range(max_ngram_length + 1):
        entries = features.filter(pc.field("length") == length).sort_by("key")
        tables.append(
            FrequencyTable(
                entries["key"].to_numpy(),
                pc.index_in(entries["label"], languages).to_numpy(),
                (entries["log_frequency"].to_numpy() - unseen_log_frequency).astype(
                    np.float32
                ),
            )
        )
    return LanguageModel(languages.to_pylist(), tables)


def _score_words(model: LanguageModel, words: TokenizedTexts) -> np.ndarray:
    """Return a score matrix with one row per language and one column per distinct word.

    A column is all zeros if the model knows no feature of that word, including single letters.
    """
    scores = np.zeros((len(model.languages), len(words.distinct)), np.float32)
    pending = np.arange(len(words.distinct))
    for length in (WHOLE_WORD, *range(len(model.tables) - 1, 0, -1)):
        if length == WHOLE_WORD:
            keys, word_idx = words.keys(), pending
        else:
            keys, word_idx = _hash_ngrams(words.distinct.take(pending), length)
        table = model.tables[length]
        starts = np.searchsorted(table.keys, keys)
        n_entries = np.searchsorted(table.keys, keys, side="right") - starts
        n_known = np.bincount(word_idx[n_entries > 0], minlength=len(pending))
        entry_idx = concat_ranges(starts, n_entries)
        word_idx = np.repeat(word_idx, n_entries)
        contributions = (table.log_frequencies[entry_idx] / n_known[word_idx]).astype(
            np.float32
        )
        np.add.at(
            scores, (table.languages[entry_idx], pending[word_idx]), contributions
        )
        pending = pending[n_known == 0]
    return scores


def _predict(model: LanguageModel, words: TokenizedTexts) -> Columns:
    if not model.languages:
        return {
            "lang_pred": [UNDETERMINED] * words.n_texts,
            "score": np.zeros(words.n_texts),
        }
    scores = _score_words(model, words)
    totals = np.array(
        [words.per_text(language_scores[words.ids]) for language_scores in scores]
    )
    n_words = words.per_text()
    n_scored = words.per_text(scores.any(axis=0)[words.ids])
    logits = totals * EVIDENCE_WORDS / np.maximum(n_scored, EVIDENCE_WORDS)
    posterior = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    labels = pa.array([*model.languages, UNDETERMINED])
    return {
        "lang_pred": labels.take(
            np.where(n_words > 0, totals.argmax(axis=0), len(labels) - 1)
        ),
        "score": posterior * n_scored / np.maximum(n_words, 1),
    }
