"""Score toxicity by matching clauses against the abuse grammar.

Labels are optional. They are used to extend the insult lexicon with words from the corpus's own
languages, and to calibrate the mapping from a text's matched weight to a probability.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    length,
    lit,
    log,
    log1p,
    substring,
    when,
)

from playledger.llm.abuse_grammar import (
    END,
    INSULT,
    PAUSE,
    QUOTE,
    TOKEN_PATTERN,
    VIOLENCE,
    WORD,
    WORD_CLASSES,
    WORD_SYMBOLS,
    GrammarWeights,
    build_grammar,
    score_clause,
)
from playledger.llm.frames import Columns, select_id_and_text, map_chunks
from playledger.llm.transducers import Transducer
from playledger.llm.words import ROLLING_BASE, TokenizedTexts, count_words, find_words
from playledger.operators.joins import lookup_join, skew_join
from playledger.session import checkpoint, checkpoint_and_measure

KNOWN_INSULTS = WORD_CLASSES[INSULT].split()
STEM_LENGTH = 5
MAX_TERM_LENGTH = 40

# Density is matched weight per 100 words, smoothed by adding this many words to each text's length.
DAMPING_WORDS = 20


class TermThresholds(NamedTuple):
    """A term's minimum toxic-to-clean frequency ratio and log-likelihood ratio (``surprise``)."""

    rate_ratio: float
    surprise: float


# A word needs strong evidence to be learned as an insult, or less if its stem is significant too.
WORD_BAR = TermThresholds(10, 12)
STEM_BAR = TermThresholds(3, 12)
INFLECTION_BAR = TermThresholds(10, 2)

# Out-of-vocabulary forms fall back to their stem only if they are more likely toxic than not.
MIN_STEM_STRENGTH = 0.5


class ToxicityModel(NamedTuple):
    """The lexicon, grammar weights and calibration used to score toxicity.

    ``insults`` maps each insult to a strength from 0 to 1, and ``stems`` gives the fallback for
    unlisted forms. ``coefficients`` are the logistic regression intercept and the slopes for a
    text's log matched weight and log density. The defaults form a model that needs no labels.
    """

    insults: Mapping[str, float] = dict.fromkeys(KNOWN_INSULTS, 1.0)
    weights: GrammarWeights = GrammarWeights()
    coefficients: tuple[float, float, float] = (-4.0, 2.0, 1.5)
    stems: Mapping[str, float] = {}


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each row by matching every clause of its full text, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``n_clauses`` (matched clauses), their total ``weight``, and a
    ``score`` from 0 to 1. Null and empty texts get the same low score as any text with no match.
    """
    return _apply_grammar(select_id_and_text(docs), model).withColumn(
        "score", _predict_probability(model.coefficients)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    weights: GrammarWeights = GrammarWeights(),
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on all rows whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null labels are ignored, and conflicting labels resolve to the maximum. With no labels, the
    default model is returned.

    Args:
        max_terms: The maximum number of words and stems to learn, highest confidence first.
    """
    doc_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("int")).alias("label"))
    labelled = lookup_join(
        select_id_and_text(docs), doc_labels, "doc_id", sparse=True, reread=True
    )
    examples = labelled.select("label", "text")
    insults, stems = _learn_insults(examples, max_terms)
    model = ToxicityModel(insults, weights, stems=stems)
    binned_features = [F.round(feature, 1) for feature in _build_feature_columns()]
    bins = (
        _apply_grammar(examples, model)
        .groupBy(*binned_features)
        .agg(F.sum("label"), count("*"))
        .collect()
    )
    return model._replace(coefficients=_calibrate(np.array(bins), model.coefficients))


def _tokenize(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize texts, treating line breaks as clause boundaries and normalizing apostrophes."""
    texts = pc.replace_substring(pc.replace_substring(texts, "\n", " ; "), "’", "'")
    return find_words(texts, TOKEN_PATTERN)


def _extract_stems(words: pa.StringArray) -> pa.StringArray:
    return pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)


def _lookup_values(
    words: pa.StringArray, mapping: Mapping[str, float], default: float
) -> np.ndarray:
    indices = pc.index_in(words, pa.array(list(mapping), pa.string())).fill_null(
        len(mapping)
    )
    return np.array([*mapping.values(), default])[indices.to_numpy()]


def _apply_grammar(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text``, the second of two columns, with its grammar match statistics."""
    grammar = build_grammar(model.weights)
    key_col, key_type = df.dtypes[0]
    return map_chunks(
        df,
        lambda chunk: {
            key_col: chunk[key_col],
            **_match_clauses(_tokenize(chunk["text"]), model, grammar),
        },
        f"{key_col} {key_type}, n_words long, n_clauses long, weight double",
    )


def _match_clauses(
    tokens: TokenizedTexts, model: ToxicityModel, grammar: Transducer
) -> Columns:
    classes = _lookup_values(tokens.distinct, WORD_SYMBOLS, WORD)
    word_strengths = _lookup_values(tokens.distinct, model.insults, 0.0)
    strengths = np.where(
        word_strengths > 0,
        word_strengths,
        _lookup_values(_extract_stems(tokens.distinct), model.stems, 0.0),
    )
    classes[(classes == WORD) & (strengths > 0)] = INSULT
    symbols = classes[tokens.ids]
    strengths = np.where(classes == INSULT, strengths, 1.0)

    # Only clauses containing an insult or a violent verb can match, so skip the rest.
    text_ends = np.cumsum(tokens.per_text())
    boundaries = np.unique(
        np.concatenate([[0], text_ends, np.flatnonzero(symbols == END)])
    )
    triggers = np.flatnonzero((symbols == INSULT) | (symbols == VIOLENCE))
    clauses = np.unique(np.searchsorted(boundaries, triggers, side="right"))
    starts = boundaries[clauses - 1]
    ends = boundaries[clauses]
    text_indices = tokens.owners[starts]
    quoted = _is_inside_quotation(
        np.flatnonzero(symbols == QUOTE), starts, text_ends, text_indices
    )
    weights = np.zeros(len(clauses))
    for i, (start, end, is_quoted) in enumerate(zip(starts, ends, quoted.tolist())):
        weights[i] = score_clause(
            grammar,
            [QUOTE] * is_quoted + symbols[start:end].tolist(),
            [1.0] * is_quoted + strengths[tokens.ids[start:end]].tolist(),
        )
    return {
        "n_words": tokens.per_text(~np.isin(symbols, (END, PAUSE, QUOTE))).astype(
            np.int64
        ),
        "n_clauses": np.bincount(text_indices[weights > 0], minlength=tokens.n_texts),
        "weight": np.bincount(text_indices, weights, tokens.n_texts).astype(np.float64),
    }


def _is_inside_quotation(
    quote_positions: np.ndarray,
    positions: np.ndarray,
    text_ends: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Return whether each position lies between an opening and a closing quote in the same text."""
    quote_offsets = np.searchsorted(quote_positions, np.concatenate([[0], text_ends]))
    n_before = np.searchsorted(quote_positions, positions)
    return ((n_before - quote_offsets[text_indices]) % 2 == 1) & (
        n_before < quote_offsets[text_indices + 1]
    )


def _learn_insults(
    examples: DataFrame, max_terms: int
) -> tuple[dict[str, float], dict[str, float]]:
    """Return the strengths of the known and learned insults, and those of the learned stems.

    Candidates are selected by raw counts. Each is then scored by its number of distinct contexts
    (left and right neighbour pairs), so that duplicate texts and shared passages count once.
    """
    insults = dict.fromkeys(KNOWN_INSULTS, 1.0)
    counts, totals = checkpoint_and_measure(
        count_words(examples, _tokenize), **_sum_by_label("count")
    )
    if not (totals["toxic"] and totals["clean"]):
        return insults, {}
    prior = totals["toxic"] / (totals["toxic"] + totals["clean"])
    word = col("word")
    stem = substring("word", 1, STEM_LENGTH)
    is_new = (length(word) <= MAX_TERM_LENGTH) & ~word.isin(*WORD_SYMBOLS)

    def collect_top_terms(terms: DataFrame) -> list[Row]:
        return terms.orderBy(desc("surprise"), "term").limit(max_terms).collect()

    candidates = [
        pa.array(
            [
                row.term
                for row in collect_top_terms(
                    _select_discriminative_terms(
                        counts.filter(is_new), *criteria, prior
                    )
                )
            ],
            "str",
        )
        for criteria in ((word, WORD_BAR), (stem, STEM_BAR))
    ]
    occurrences = map_chunks(
        examples,
        lambda chunk: _extract_contexts(chunk, *candidates),
        "label int, word string, neighbours long",
    )
    context_counts = checkpoint(occurrences.distinct().groupBy("label", "word").count())

    new_words = context_counts.filter(is_new)
    stems = _select_discriminative_terms(new_words, stem, STEM_BAR, prior)
    inflections = skew_join(
        new_words.withColumn("term", stem), stems, "term", "left_semi"
    ).drop("term")
    learned = _select_discriminative_terms(new_words, word, WORD_BAR, prior).union(
        _select_discriminative_terms(inflections, word, INFLECTION_BAR, prior)
    )
    for term, toxic, clean, _ in collect_top_terms(learned.distinct()):
        insults[term] = toxic / (toxic + clean + 1)
    # Known insults start at full strength and are discounted by occurrences in clean texts.
    for term, toxic, clean in _aggregate_term_counts(
        context_counts.filter(word.isin(*KNOWN_INSULTS)), word
    ).collect():
        insults[term] = (toxic + 2) / (toxic + clean + 2)
    return insults, _find_productive_stems(
        _aggregate_term_counts(inflections, word), max_terms
    )


def _find_productive_stems(form_counts: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the stems likely to have toxic forms that do not appear in the labelled texts.

    Forms seen only once give a Good-Turing estimate of the unseen forms (Good, 1953). This is
    weighed against all clean occurrences of the stem, so a stem is excluded once its toxic forms
    are known or if it is often harmless.
    """
    n_singletons = count_if((col("toxic") == 1) & (col("clean") == 0))
    stems = form_counts.groupBy(substring("term", 1, STEM_LENGTH).alias("stem")).agg(
        (n_singletons / (n_singletons + F.sum("clean") + 1)).alias("strength")
    )
    strong_stems = stems.filter(col("strength") > MIN_STEM_STRENGTH)
    return dict(
        strong_stems.orderBy(desc("strength"), "stem").limit(max_terms).collect()
    )


def _sum_by_label(value_col: str) -> dict[str, Column]:
    label = col("label")
    return {
        "toxic": F.sum(label * col(value_col)),
        "clean": F.sum((1 - label) * col(value_col)),
    }


def _aggregate_term_counts(counts: DataFrame, term: Column) -> DataFrame:
    sums = (total.alias(name) for name, total in _sum_by_label("count").items())
    return counts.groupBy(term.alias("term")).agg(*sums)


def _select_discriminative_terms(
    counts: DataFrame, term: Column, thresholds: TermThresholds, prior: float
) -> DataFrame:
    """Return terms that meet ``thresholds``; ``prior`` is the fraction of words in toxic texts."""
    toxic, clean = col("toxic"), col("clean")
    llr = sum(
        when(
            observed > 0, observed * log(observed / (toxic + clean) / class_prior)
        ).otherwise(0.0)
        for observed, class_prior in ((toxic, prior), (clean, 1 - prior))
    )
    overrepresented = _aggregate_term_counts(counts, term).filter(
        toxic / prior >= thresholds.rate_ratio * clean / (1 - prior)
    )
    return overrepresented.withColumn("surprise", llr).filter(
        col("surprise") >= thresholds.surprise
    )


def _extract_contexts(
    chunk: pa.RecordBatch, words: pa.StringArray, stems: pa.StringArray
) -> Columns:
    tokens = _tokenize(chunk["text"])
    matches_word = pc.is_in(
        tokens.distinct, pa.concat_arrays([words, pa.array(KNOWN_INSULTS)])
    )
    matches_stem = pc.is_in(_extract_stems(tokens.distinct), stems)
    positions = np.flatnonzero(
        pc.or_(matches_word, matches_stem).to_numpy(zero_copy_only=False)[tokens.ids]
    )
    word_hashes = tokens.keys().view(np.uint64)
    context_hashes = np.zeros(len(positions), np.uint64)
    for offset in (-1, 1):
        adjacent = np.clip(positions + offset, 0, len(tokens.ids) - 1)
        in_same_text = (adjacent != positions) & (
            tokens.owners[adjacent] == tokens.owners[positions]
        )
        context_hashes = (
            context_hashes * ROLLING_BASE
            + word_hashes[tokens.ids[adjacent]] * in_same_text
        )
    return {
        "label": chunk["label"].take(tokens.owners[positions]),
        "word": tokens.distinct.take(tokens.ids[positions]),
        "neighbours": context_hashes.view(np.int64),
    }


def _build_feature_columns() -> list[Column]:
    density = 100 * col("weight") / (col("n_words") + DAMPING_WORDS)
    return [log1p("weight"), log1p(density)]


def _predict_probability(coefficients: tuple[float, ...]) -> Column:
    intercept, *slopes = coefficients
    log_odds = sum(
        (slope * x for slope, x in zip(slopes, _build_feature_columns())),
        lit(intercept),
    )
    return 1 / (1 + exp(-log_odds))


def _calibrate(bins: np.ndarray, prior_mean: tuple[float, ...]) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior centred on ``prior_mean``.

    Each row of ``bins`` holds the feature values, the toxic count and the total count.
    """
    if not len(bins):
        return prior_mean
    design_matrix = np.column_stack([np.ones(len(bins)), bins[:, :-2]])
    toxic, total = bins[:, -2], bins[:, -1]
    coefficients = np.array(prior_mean)
    for _ in range(100):
        probs = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        gradient = design_matrix.T @ (total * probs - toxic) + coefficients - prior_mean
        hessian = design_matrix.T * (
            total * probs * (1 - probs)
        ) @ design_matrix + np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())
