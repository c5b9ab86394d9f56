"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier is trained on a labelled table and predicts a posterior over the domains
for each document. A document of ``t`` tokens sampled at rate ``r`` contributes ``r * t * p(d)``
expected tokens to each domain ``d``, and projected gradient descent finds the nonnegative rates
that bring these totals closest to their targets. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    map_keys,
    nvl,
    pmod,
    replace,
    sequence,
    shiftrightunsigned,
    split,
    transform,
    when,
    xxhash64,
)

from playledger.llm.frames import select_id_and_text, row_as_struct, sanitize_text
from playledger.operators.joins import lookup_join
from playledger.session import checkpoint, checkpoint_and_measure

OTHER_DOMAIN = "other"
WHITESPACE = "\t\n\x0b\x0c\r"

# Words are not independent, so a text's log-likelihood is scaled to at most this many words.
EVIDENCE_WORDS = 8

# Smoothing towards the pooled distribution stops rare words from favouring small domains.
POOLED_SHARE = 0.1

STEPS_PER_CHECKPOINT = 6


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes domain model.

    ``weights`` has one row per ``feature``, with its per-domain log-likelihoods in ``log_chances``.
    """

    domains: Sequence[str]
    token_shares: Sequence[float]
    weights: DataFrame
    n_features: int


def fit_domain_classifier(
    labelled_docs: DataFrame, n_features: int = 1 << 16, max_domains: int = 64
) -> DomainClassifier:
    """Fit naive Bayes on the hashed word counts of ``text``, ignoring rows with a null ``domain``.

    ``n_features`` and ``max_domains`` bound the model size. If there are more than ``max_domains``
    domains, the smallest are merged into ``other``.
    """
    rows = labelled_docs.select(col("domain").cast("string"), sanitize_text()).dropna()
    words = rows.select("domain", _words()).select(
        "domain", _hash_word_feature(n_features)
    )
    counts = checkpoint(words.groupBy("domain", "feature").count())
    sizes = _get_largest_domains(counts, max_domains + 1)
    if len(sizes) > max_domains:
        top_domain = when(
            col("domain").isin(list(sizes)[: max_domains - 1]), col("domain")
        )
        counts = counts.withColumn("domain", top_domain.otherwise(OTHER_DOMAIN))
        sizes = _get_largest_domains(counts, max_domains)
    total = sum(sizes.values())

    def log_likelihood(domain: str) -> Column:
        freq = (
            F.sum(when(col("domain") == domain, col("count")).otherwise(0))
            / sizes[domain]
        )
        return log((1 - POOLED_SHARE) * freq + POOLED_SHARE * F.sum("count") / total)

    weights = counts.groupBy("feature").agg(
        array(*map(log_likelihood, sizes)).cast("array<double>").alias("log_chances")
    )
    shares = [size / total for size in sizes.values()]
    return DomainClassifier(list(sizes), shares, checkpoint(weights), n_features)


def predict_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return one row per ``doc_id`` with ``tokens`` and ``posteriors`` (domain to probability).

    Tokens are split on ASCII whitespace and summed over duplicate rows. A text with no known words,
    including null or empty text, gets the prior: each domain's share of the labelled tokens.
    """
    feature = when(col("word") != "", _hash_word_feature(classifier.n_features)).alias(
        "feature"
    )
    words = (
        select_id_and_text(docs).select("doc_id", _words()).select("doc_id", feature)
    )
    # Small enough to broadcast: at most n_features rows of max_domains values.
    scored = words.join(broadcast(classifier.weights), "feature", "left")
    domain_indices = range(len(classifier.domains))
    sums = scored.groupBy("doc_id").agg(
        count("feature").alias("tokens"),
        count("log_chances").alias("known"),
        *(F.sum(col("log_chances")[i]).alias(f"sum_{i}") for i in domain_indices),
    )
    evidence_scale = EVIDENCE_WORDS / greatest("known", lit(EVIDENCE_WORDS))
    logits = (
        math.log(share) + evidence_scale * coalesce(f"sum_{i}", lit(0.0))
        for i, share in zip(domain_indices, classifier.token_shares)
    )
    domain_names = array(*map(lit, classifier.domains)).cast("array<string>")
    return (
        sums.select(
            "doc_id", "tokens", array(*logits).cast("array<double>").alias("logits")
        )
        .withColumn("odds", transform("logits", lambda x: exp(x - array_max("logits"))))
        .withColumn("norm", aggregate("odds", lit(0.0), lambda acc, x: acc + x))
        .withColumn("chances", transform("odds", lambda x: x / col("norm")))
        .select(
            "doc_id",
            "tokens",
            map_from_arrays(domain_names, "chances").alias("posteriors"),
        )
    )


def fit_sampling_rates(
    posteriors: DataFrame,
    targets: Mapping[str, float],
    budget_share: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling ``rate`` (expected copies) to the output of :func:`predict_domain_posteriors`.

    Minimises the squared errors of the domains' expected token counts, each divided by the domain's
    size, which makes a unit step size safe. Each step is one aggregation over all documents and
    collects only per-domain totals. Momentum follows Beck and Teboulle (2009) and restarts when the
    loss increases. Targets that are infeasible under ``max_rate`` are met as closely as possible.

    Args:
        targets: Relative domain weights. Omitted domains get 0, and domains without tokens are
            ignored. If no weight remains, every rate is ``budget_share``.
        budget_share: The size of the mixture as a fraction of the corpus's token count.
        tolerance: Stop once no domain's error exceeds this fraction of the budget, or the change
            in the rates is negligible.
    """
    if min(targets.values(), default=0) < 0 or budget_share <= 0 or max_rate <= 0:
        raise ValueError(
            "weights must not be negative, and the budget and the limit be positive"
        )
    posteriors, metrics = checkpoint_and_measure(
        posteriors.select("doc_id", "tokens", "posteriors"),
        domains=F.max(map_keys("posteriors")),
    )
    domains = metrics["domains"] or []
    prob_cols = [col(f"chance_{i}") for i in range(len(domains))]
    initial_rate = lit(float(min(budget_share, max_rate)))
    state = posteriors.withColumns(
        {f"chance_{i}": col("posteriors")[name] for i, name in enumerate(domains)}
        | {"rate": initial_rate, "previous": initial_rate}
    )
    _, sizes = _compute_step_totals(state.withColumn("rate", lit(1.0)), prob_cols)
    weights = [
        targets.get(name, 0.0) * (size > 0) for name, size in zip(domains, sizes)
    ]
    if any(weights):
        budget = budget_share * sum(sizes)
        target_tokens = [budget * weight / sum(weights) for weight in weights]
        state = _optimize_rates(
            state,
            prob_cols,
            sizes,
            target_tokens,
            max_rate,
            tolerance * budget,
            max_steps,
        )
    return state.select(*posteriors.columns, "rate")


def sample_copy_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` by unbiased stochastic rounding of ``rate``, using a hash of ``doc_id``."""
    uniform = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / float(1 << 53)
    return rates.withColumn("copies", floor(col("rate") + uniform).cast("int"))


def replicate_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` ``copies`` times. Rows with a null id share one copy count."""
    join_key = [
        col("doc_id").isNull().alias("no_id"),
        nvl(col("doc_id").cast("long"), lit(0)),
    ]
    rows = docs.select(*join_key, row_as_struct(docs)).toDF("no_id", "id", "row")
    sampled = (
        copy_counts.filter(col("copies") > 0)
        .select(*join_key, "copies")
        .toDF("no_id", "id", "copies")
    )
    joined = lookup_join(rows, sampled, ["no_id", "id"])
    return joined.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _get_largest_domains(counts: DataFrame, limit: int) -> dict[str, int]:
    sizes = counts.groupBy("domain").agg(F.sum("count").alias("size"))
    return dict(sizes.orderBy(desc("size"), "domain").limit(limit).collect())


def _words() -> Column:
    """Explode ``text`` on whitespace. Words may be empty, so each text yields at least one row."""
    text = col("text")
    for space in WHITESPACE:
        text = replace(text, lit(space), lit(" "))
    return explode(split(text, " ")).alias("word")


def _hash_word_feature(n_features: int) -> Column:
    return pmod(F.hash("word"), lit(n_features)).alias("feature")


def _compute_step_totals(
    state: DataFrame, prob_cols: Sequence[Column]
) -> tuple[float, list[float]]:
    """Return the last step's token-weighted rate change and each domain's expected token count."""
    tokens, rate = col("tokens"), col("rate")
    terms = [F.abs(rate - col("previous")), *(rate * prob for prob in prob_cols)]
    delta, *totals = (
        x or 0.0 for x in state.agg(*(F.sum(tokens * x) for x in terms)).first()
    )
    return delta, totals


def _optimize_rates(
    state: DataFrame,
    prob_cols: Sequence[Column],
    sizes: Sequence[float],
    target_tokens: Sequence[float],
    max_rate: float,
    abs_tolerance: float,
    max_steps: int,
) -> DataFrame:
    def loss(totals: Sequence[float]) -> float:
        return sum(
            (x - target) ** 2 / size
            for x, target, size in zip(totals, target_tokens, sizes)
            if size
        )

    _, totals = _compute_step_totals(state, prob_cols)
    prev_totals, steps_since_restart = totals, 0
    for step in range(1, max_steps + 1):
        if (
            max(abs(total - target) for total, target in zip(totals, target_tokens))
            <= abs_tolerance
        ):
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        # Totals are linear in the rates, so extrapolating them needs no extra pass over the data.
        gradient = sum(
            prob * ((total + momentum * (total - prev_total) - target) / size)
            for prob, total, prev_total, target, size in zip(
                prob_cols, totals, prev_totals, target_tokens, sizes
            )
            if size
        )
        extrapolated = (1 + momentum) * col("rate") - momentum * col("previous")
        projected = least(
            greatest(extrapolated - gradient, lit(0.0)), lit(float(max_rate))
        )
        state = state.withColumns({"rate": projected, "previous": col("rate")})
        if step % STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
        prev_totals, (delta, totals) = totals, _compute_step_totals(state, prob_cols)
        if delta <= abs_tolerance / 10:
            break
        steps_since_restart = (
            0 if loss(totals) > loss(prev_totals) else steps_since_restart + 1
        )
    return state
