"""Artist recommendations from a mixture model of listener tastes.

Each taste (mixture component) is a probability distribution over artists. Expectation-maximisation
alternates between soft-assigning listeners to tastes based on their plays (E-step) and
re-estimating the tastes from those assignments (M-step). Both steps aggregate over listener-artist
matrices that are tiled once up front, and the model remains a distributed DataFrame.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    least,
    lit,
    log1p,
    posexplode,
    sequence,
)

from playledger.functions.dates import timestamp_literal
from playledger.operators.joins import prevent_broadcast, skew_join
from playledger.operators.link_matrix import LinkMatrix
from playledger.operators.numbering import number_rows
from playledger.operators.ranking import top_n_per_group
from playledger.session import checkpoint, checkpoint_and_measure
from playledger.sources.dataset import Dataset
from playledger.star.facts import Facts

TRAINING_END = dt.datetime(2025, 1, 13)

# Additive smoothing: this fraction of an artist's total interest is spread evenly across tastes,
# so no probability is zero.
SMOOTHING = 0.1

# Tempers the log-likelihood, because a listener's artists are not independent observations. It also
# keeps early iterations from locking in poor assignments.
EVIDENCE_DISCOUNT = 0.5

# Candidate ranks are generated in chunks to avoid a huge array for an account, such as a venue,
# that has played every artist.
RANKS_PER_CHUNK = 1024


@dataclass(frozen=True)
class TasteModel:
    """A mixture model where P(artist | taste) is the artist's mass divided by the taste's total.

    Attributes:
        masses: ``artist_id`` and one column of unnormalised weights per taste.
        totals: The sum of each taste column, keyed by column name.
    """

    masses: DataFrame
    totals: dict[str, float]

    def log_chances(self) -> DataFrame:
        log_probs = (
            f"ln({taste} / {total!r}D) AS {taste}"
            for taste, total in self.totals.items()
        )
        return self.masses.selectExpr("artist_id", *log_probs)

    def each(self, template: str) -> list[str]:
        """Return one SQL expression per taste, aliased to its column name, which fills ``{0}``."""
        return [f"{template.format(taste)} AS {taste}" for taste in self.totals]


def compute_listener_interests(facts: Facts, before: dt.datetime) -> DataFrame:
    """Compute ``interest`` per listener and artist, log-scaling counts to damp repeated plays."""
    training_plays = facts.of_listeners.filter(
        col("start_time") < timestamp_literal(before)
    )
    interest = log1p(count("*")).alias("interest")
    return checkpoint(training_plays.groupBy("user_id", "artist_id").agg(interest))


def fit_taste_model(
    interests: DataFrame, num_tastes: int = 20, iterations: int = 8, seed: int = 0
) -> TasteModel:
    """Fit the mixture model, initialising each taste with pseudo-random weights."""
    taste_columns = [f"taste_{i}" for i in range(num_tastes)]
    noise = (
        f"999 + pmod(xxhash64(artist_id, '{name}', {seed}), 999) AS {name}"
        for name in taste_columns
    )
    initial_masses = (
        interests.select("artist_id").distinct().selectExpr("artist_id", *noise)
    )
    model = TasteModel(initial_masses, dict.fromkeys(taste_columns, 1.0))
    to_listeners = LinkMatrix(interests, "artist_id", "user_id", "interest")
    to_artists = LinkMatrix(interests, "user_id", "artist_id", "interest")
    for _ in range(iterations):
        model = _run_em_step(model, to_listeners, to_artists)
    return model


def generate_recommendations(
    interests: DataFrame, model: TasteModel, top_n: int = 10
) -> DataFrame:
    """Return the most probable unplayed artists under each listener's best-fitting taste.

    Artists are ranked once per taste. For a listener who has played ``n`` artists, the results are
    always within the first ``n + top_n`` ranks, which avoids a listener-artist cross join.
    """
    taste_values = array(*model.totals)
    artist_count = model.masses.count()
    scores = model.log_chances().select(
        "artist_id", posexplode(taste_values).alias("taste", "log")
    )
    ranking = number_rows(scores.orderBy("taste", desc("log"), "artist_id"), "place")

    first_rank = (
        array_position(taste_values, array_max(taste_values)) - 1
    ) * artist_count
    candidate_count = least(col("artists_heard") + top_n, lit(artist_count))
    chunk_end = least(col("run") + RANKS_PER_CHUNK - 1, "last")
    candidate_ranks = (
        _compute_listener_log_likelihoods(model, interests)
        .select(
            "user_id",
            first_rank.alias("first"),
            (first_rank + candidate_count - 1).alias("last"),
        )
        .withColumn("run", explode(sequence("first", "last", lit(RANKS_PER_CHUNK))))
        .select("user_id", explode(sequence("run", chunk_end)).alias("place"))
    )
    candidates = skew_join(prevent_broadcast(candidate_ranks), ranking, "place")
    unplayed = skew_join(candidates, interests, ["user_id", "artist_id"], "left_anti")
    recommendations = top_n_per_group(
        unplayed, ["user_id"], ["place"], top_n, "choice_no"
    )
    return recommendations.select(
        "user_id", "choice_no", "artist_id", exp("log").alias("score")
    )


def recommend_artists(
    spark: SparkSession, data_dir: str, before: dt.datetime = TRAINING_END
) -> DataFrame:
    """Recommend ten unplayed artists per listener, using only plays earlier than ``before``."""
    interests = compute_listener_interests(Dataset(spark, data_dir).facts, before)
    return generate_recommendations(interests, fit_taste_model(interests))


def _compute_listener_log_likelihoods(
    model: TasteModel, interests: DataFrame
) -> DataFrame:
    """Compute the log-likelihood of each listener's artists under each taste."""
    return (
        skew_join(interests, model.log_chances(), "artist_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("artists_heard"),
            *map(expr, model.each("sum(interest * {0})")),
        )
    )


def _run_em_step(
    model: TasteModel, to_listeners: LinkMatrix, to_artists: LinkMatrix
) -> TasteModel:
    """Run one iteration of expectation-maximisation."""
    responsibilities = (
        to_listeners.sums(model.log_chances())
        .withColumn("best_fit", array_max(array(*model.totals)))
        .selectExpr(
            "user_id", *model.each(f"exp({EVIDENCE_DISCOUNT} * ({{0}} - best_fit))")
        )
        .withColumn("all_odds", expr(" + ".join(model.totals)))
        .selectExpr(
            "user_id",
            *model.each(f"{{0}} / all_odds + {SMOOTHING / len(model.totals)}"),
        )
    )
    return TasteModel(
        *checkpoint_and_measure(
            to_artists.sums(responsibilities).drop("n_links"),
            **{taste: expr(f"coalesce(sum({taste}), 1D)") for taste in model.totals},
        )
    )
