"""Artist and listener affinity: co-occurrence, frequent itemsets, similarity and PageRank."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    get,
    lit,
    sort_array,
    stack,
)

from playledger.operators.baskets import FrequentItemsetMiner
from playledger.operators.graphs import page_rank
from playledger.operators.ranking import top_n_per_group
from playledger.operators.set_similarity import set_similarity_join
from playledger.sources.dataset import Dataset
from playledger.star.facts import Facts, session_plays_and_window


def build_session_baskets(facts: Facts) -> DataFrame:
    """Build a basket of artists per session. Session ids are numeric, so the key is unique."""
    session_key = concat_ws(":", "session_id", "user_id")
    return facts.of_listeners.select(
        session_key.alias("basket"), col("artist_id").alias("item")
    )


def find_similar_artists(
    miner: FrequentItemsetMiner, neighbours: int = 10
) -> DataFrame:
    """Return each artist's nearest neighbours by the Jaccard similarity of their sessions."""
    intersection_size = col("baskets")
    union_size = col("item_1.support") + col("item_2.support") - intersection_size
    symmetric_pairs = stack(
        lit(2), "item_1.item", "item_2.item", "item_2.item", "item_1.item"
    )
    scored = miner.frequent_pairs(best=neighbours).select(
        symmetric_pairs.alias("artist_id", "other_artist_id"),
        intersection_size.alias("shared_sessions"),
        (intersection_size / union_size).alias("similarity"),
    )
    order_by = [desc("similarity"), "other_artist_id"]
    ranked = top_n_per_group(
        scored, ["artist_id"], order_by, neighbours, "neighbour_no"
    )
    return ranked.select("artist_id", "neighbour_no", *scored.columns[1:])


def find_frequent_itemsets(miner: FrequentItemsetMiner, max_size: int = 4) -> DataFrame:
    """Return all frequent itemsets of two to ``max_size`` artists, with ids in ascending order."""

    def flatten_itemsets(size: int, itemsets: DataFrame) -> DataFrame:
        artist_ids = sort_array(array(*(f"item_{i + 1}.item" for i in range(size))))
        return itemsets.select(
            *(get(artist_ids, i).alias(f"artist_{i + 1}") for i in range(max_size)),
            lit(size).alias("set_size"),
            col("baskets").alias("session_count"),
        )

    itemsets_by_size = enumerate(miner.frequent_sets(max_size), start=2)
    return reduce(
        DataFrame.union,
        (flatten_itemsets(size, itemsets) for size, itemsets in itemsets_by_size),
    )


def count_artist_transitions(facts: Facts) -> DataFrame:
    """Count in-session transitions from a ``source`` artist to a different ``target`` artist.

    A session's first play and consecutive plays of the same artist produce a zero-weight self-loop.
    """
    plays, session_window = session_plays_and_window(facts, "artist_id")
    source = coalesce("before", "artist_id")
    target = col("artist_id")
    return (
        session_window.with_previous(plays, "artist_id", "before")
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count_if(source != target).alias("weight"))
    )


def find_similar_listener_pairs(
    facts: Facts, threshold: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Return all listener pairs whose song sets have Jaccard similarity >= ``threshold``."""
    user_songs = facts.of_listeners.select("user_id", "song_id").toDF("owner", "item")
    pairs = set_similarity_join(user_songs, threshold, min_songs)
    return pairs.toDF("user_a", "user_b", "shared_songs", "similarity")


def artist_co_listening(
    spark: SparkSession, data_dir: str, min_sessions: int = 3
) -> DataFrame:
    """Return the ten most similar artists for each artist, based on session co-occurrence."""
    return find_similar_artists(
        FrequentItemsetMiner(
            build_session_baskets(Dataset(spark, data_dir).facts), min_sessions
        )
    )


def frequent_artist_sets(
    spark: SparkSession, data_dir: str, min_sessions: int = 20
) -> DataFrame:
    """Return sets of two to four artists that often co-occur in sessions, to seed playlists."""
    return find_frequent_itemsets(
        FrequentItemsetMiner(
            build_session_baskets(Dataset(spark, data_dir).facts), min_sessions
        )
    )


def artist_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute artist PageRank over the graph of transitions between consecutive plays."""
    edges = count_artist_transitions(Dataset(spark, data_dir).facts)
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "artist_id")


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listener pairs who play mostly the same songs, e.g. households or second accounts."""
    return find_similar_listener_pairs(Dataset(spark, data_dir).facts)
