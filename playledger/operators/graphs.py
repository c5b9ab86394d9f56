"""Iterative graph algorithms built on joins and aggregations, checkpointed after each iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from playledger.operators.joins import skew_join
from playledger.session import checkpoint, checkpoint_and_count, checkpoint_and_measure

LINKS_PER_SHARD = 500_000


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node reachable through shared ``link`` values.

    Takes rows of ``node`` and ``link``, where a null link creates no edge, and returns ``node`` and
    ``component``. Nodes that share a link are connected to its smallest node rather than pairwise.
    """
    memberships = checkpoint(memberships.distinct())
    min_nodes = memberships.groupBy("link").agg(F.min("node").alias("low"))
    edges = skew_join(memberships, min_nodes, "link").select(
        col("node").alias("high"), "low"
    )
    with_roots = (
        memberships.select("node")
        .distinct()
        .join(component_roots(edges), "node", "left")
    )
    return with_roots.select("node", coalesce("root", "node").alias("component"))


def component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Takes rows of ``high`` and ``low``, the larger and smaller endpoints of an edge. Applies
    alternating large-star and small-star steps (Kiveris et al., 2014), which converge in few
    iterations even for long chains and never increase the number of edges.
    """
    edges = _dedupe_and_checkpoint_edges(edges)
    while not _is_star_forest(edges):
        edges = _dedupe_and_checkpoint_edges(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def page_rank(
    links: DataFrame,
    iterations: int,
    damping: float,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank as rows of ``node`` and ``score``.

    Takes rows of ``source``, ``target`` and ``weight``. A link of weight 0 only adds its endpoints
    to the graph. A dangling node (no outgoing weight) distributes its score evenly over all nodes.

    The links are partitioned once, and only the scores are shuffled in each iteration. The links
    of a high-degree node are split into shards, and its score is replicated to each shard.
    """
    links, link_count = checkpoint_and_count(links)
    endpoints = links.select("source", "weight").union(links.select("target", lit(0)))
    nodes, node_count = checkpoint_and_count(
        endpoints.groupBy("source").agg(
            F.sum("weight").alias("out_weight"),
            (floor(count_if(col("weight") > 0) / links_per_shard) + 1).alias("shards"),
        )
    )
    uniform_score = 1 / max(node_count, 1)
    normalised_links = skew_join(
        links.filter(col("weight") > 0), nodes, "source"
    ).select(
        "source",
        pmod(xxhash64("target"), "shards").alias("shard"),
        "target",
        (col("weight") / col("out_weight")).alias("share"),
        lit(1).alias("target_shards"),
    )
    # A zero-weight self-loop keeps each node, and its shard count, in every iteration.
    self_loops = nodes.select("source", lit(0), "source", lit(0.0), "shards")
    num_partitions = (link_count + node_count) // LINKS_PER_SHARD + 1
    transitions = (
        normalised_links.union(self_loops)
        .repartition(num_partitions, "source", "shard")
        .persist()
    )

    scores = nodes.select("source", "shards", lit(uniform_score).alias("score"))
    try:
        for _ in range(iterations):
            shard = explode(sequence(lit(0), col("shards") - 1))
            contributions = transitions.join(
                scores.withColumn("shard", shard), ["source", "shard"]
            )
            inflows, metrics = checkpoint_and_measure(
                contributions.groupBy(col("target").alias("source")).agg(
                    F.max("target_shards").alias("shards"),
                    F.sum(col("score") * col("share")).alias("inflow"),
                ),
                inflow=coalesce(F.sum("inflow"), lit(0.0)),
            )
            teleport_score = (1 - damping * metrics["inflow"]) * uniform_score
            scores = inflows.withColumn(
                "score", damping * col("inflow") + teleport_score
            )
    finally:
        transitions.unpersist()
    return scores.select(col("source").alias("node"), "score")


def _dedupe_and_checkpoint_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.filter(col("high") != col("low")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has only that neighbour, its root."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    not_converged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with the minimum of that node and its neighbours."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, parents, "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))
