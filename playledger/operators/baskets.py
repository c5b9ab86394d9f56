"""Exact frequent itemset mining for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from playledger.functions.arrays import elements_after
from playledger.operators.joins import prevent_broadcast, skew_join, tiled_join
from playledger.operators.numbering import number_rows
from playledger.operators.ranking import top_n_per_group
from playledger.session import checkpoint, checkpoint_and_count

# Set above the number of distinct artists a venue plays in 24 hours.
MAX_SHORT_BASKET_SIZE = 512
PAIR_COLUMNS = ["item_1", "item_2"]
CHUNK_BITS = 64


class FrequentItemsetMiner:
    """Find itemsets in at least ``min_support`` baskets, given rows of ``basket`` and ``item``.

    Items below the minimum support are dropped first. Short baskets are then exploded into pairs,
    at most ``short_basket / 2`` per item. Long baskets are not exploded: each item gets a bitmap of
    the long baskets containing it, and a candidate pair is counted by intersecting its two bitmaps.

    Returned items are structs of ``support`` and ``item``, in ascending order of support.
    """

    def __init__(
        self,
        basket_items: DataFrame,
        min_support: int,
        short_basket: int = MAX_SHORT_BASKET_SIZE,
    ):
        self._min_support = min_support
        basket_items = checkpoint(basket_items.select("basket", "item").distinct())
        supports = basket_items.groupBy("item").agg(count("*").alias("support"))
        frequent_items = checkpoint(
            skew_join(
                basket_items, supports.filter(col("support") >= min_support), "item"
            ).select("basket", struct("support", "item").alias("item"))
        )
        basket_sizes = frequent_items.groupBy("basket").agg(count("*").alias("size"))
        long_baskets, long_count = checkpoint_and_count(
            basket_sizes.filter(col("size") > short_basket)
        )
        self._short = frequent_items
        self._long = None
        self._long_count = long_count
        if long_count:
            self._short = skew_join(frequent_items, long_baskets, "basket", "left_anti")
            self._numbers = number_rows(long_baskets, "number")
            self._long = checkpoint(skew_join(frequent_items, self._numbers, "basket"))
            chunk = floor(col("number") / CHUNK_BITS).alias("chunk")
            bits = bit_or(expr(f"shiftleft(1L, int(number % {CHUNK_BITS}))")).alias(
                "bits"
            )
            self._bitmaps = checkpoint(self._long.groupBy("item", chunk).agg(bits))

    def frequent_pairs(self, best: int | None = None) -> DataFrame:
        """Return ``item_1``, ``item_2`` and the number of ``baskets`` containing both.

        If ``best`` is set, a pair may be pruned when it is provably outside both items' top
        ``best`` neighbours by Jaccard similarity, with ties broken by ascending item.
        """
        pair_counts = (
            self._short_pairs().groupBy(*PAIR_COLUMNS).agg(count("*").alias("baskets"))
        )
        if self._long_count >= self._min_support:
            long_basket_pairs = self._pairs_of_long_baskets(best).withColumn(
                "baskets", lit(0)
            )
            pair_counts = _sum_pair_counts(pair_counts.union(long_basket_pairs))
        if self._long_count:
            pair_counts = checkpoint(self._within_reach(pair_counts))
            pair_counts = _sum_pair_counts(
                pair_counts.union(self._count_in_long_baskets(pair_counts))
            )
        return pair_counts.filter(col("baskets") >= self._min_support)

    def frequent_sets(self, max_size: int) -> list[DataFrame]:
        """Return one DataFrame of frequent itemsets for each size from 2 to ``max_size``.

        Each has ``item_1`` to ``item_<size>`` and their number of ``baskets``. Apriori pruning
        applies: an itemset is counted in a basket only if the subsets without its first item and
        without its last item are both frequent and both present in that basket.
        """
        levels = [checkpoint(self.frequent_pairs())]
        occurrences = skew_join(
            self._short_pairs(), levels[0], PAIR_COLUMNS, "left_semi"
        )
        if self._long_count:
            occurrences = occurrences.unionByName(self._long_baskets_of(levels[0]))
        for size in range(3, max_size + 1):
            item_columns = [f"item_{position}" for position in range(1, size + 1)]
            prefixes = checkpoint(occurrences.select("basket", *item_columns[:-1]))
            candidates = skew_join(
                prefixes,
                prefixes.toDF("basket", *item_columns[1:]),
                ["basket", *item_columns[1:-1]],
            )
            counts = candidates.groupBy(*item_columns).agg(count("*").alias("baskets"))
            levels.append(
                checkpoint(counts.filter(col("baskets") >= self._min_support))
            )
            occurrences = skew_join(candidates, levels[-1], item_columns, "left_semi")
        return levels

    def _short_pairs(self) -> DataFrame:
        return (
            self._short.groupBy("basket")
            .agg(sort_array(collect_list("item")).alias("items"))
            .select("basket", "items", posexplode("items").alias("index", "item_1"))
            .select(
                "basket",
                "item_1",
                explode(elements_after("items", "index")).alias("item_2"),
            )
        )

    def _within_reach(self, pair_counts: DataFrame) -> DataFrame:
        """Prune pairs that cannot reach the minimum support given each item's long-basket count."""
        long_supports = self._long.groupBy("item").count()
        for item_column in PAIR_COLUMNS:
            joined = skew_join(
                pair_counts,
                long_supports.toDF(item_column, "held"),
                item_column,
                "left",
            )
            pair_counts = joined.filter(
                col("baskets") + zeroifnull("held") >= self._min_support
            )
            pair_counts = pair_counts.select(*PAIR_COLUMNS, "baskets")
        return pair_counts

    def _intersect(self, pairs: DataFrame) -> DataFrame:
        """Return the ``bits`` of the long baskets containing both items, per pair and ``chunk``."""
        first_bitmaps, second_bitmaps = (
            self._bitmaps.toDF(column, "chunk", f"{column}_bits")
            for column in PAIR_COLUMNS
        )
        with_first = skew_join(pairs.select(*PAIR_COLUMNS), first_bitmaps, "item_1")
        bits = col("item_1_bits").bitwiseAND(col("item_2_bits"))
        overlapping = skew_join(with_first, second_bitmaps, ["item_2", "chunk"]).filter(
            bits != 0
        )
        return overlapping.select(*PAIR_COLUMNS, "chunk", bits.alias("bits"))

    def _count_in_long_baskets(self, pairs: DataFrame) -> DataFrame:
        return self._intersect(pairs).select(
            *PAIR_COLUMNS, bit_count("bits").alias("baskets")
        )

    def _long_baskets_of(self, pairs: DataFrame) -> DataFrame:
        bit_positions = F.filter(
            lit(list(range(CHUNK_BITS))), lambda n: bit_get("bits", n) == 1
        )
        basket_number = (col("chunk") * CHUNK_BITS + col("place")).alias("number")
        occurrences = (
            self._intersect(pairs)
            .withColumn("place", explode(bit_positions))
            .select(*PAIR_COLUMNS, basket_number)
        )
        return skew_join(
            prevent_broadcast(occurrences), self._numbers, "number"
        ).select("basket", *PAIR_COLUMNS)

    def _pairs_of_long_baskets(self, best: int | None) -> DataFrame:
        """Return the pairs that reach the minimum support in long baskets alone.

        Items in exactly the same long baskets form an equivalence class with one representative
        (``leader``). Within a class, the items with the lowest support are the most similar to any
        other item, so keeping ``best + 1`` of them is enough.
        """
        fingerprint = struct(
            *(bit_xor(xxhash64(lit(seed), "basket")) for seed in (1, 2))
        )
        frequent_items = (
            self._long.groupBy("item")
            .agg(count("*").alias("baskets"), fingerprint.alias("footprint"))
            .filter(col("baskets") >= self._min_support)
        )
        representatives = frequent_items.groupBy("footprint").agg(
            F.min("item").alias("leader")
        )
        class_members = checkpoint(
            skew_join(frequent_items, representatives, "footprint").select(
                "leader", "item"
            )
        )
        neighbours = class_members
        if best is not None:
            neighbours = top_n_per_group(
                class_members, ["leader"], ["item"], best + 1, "place"
            ).drop("place")

        class_pairs = self._leaders_that_meet(
            class_members.filter(col("item") == col("leader"))
        )
        symmetric_pairs = (
            class_pairs.union(class_pairs.select(*reversed(PAIR_COLUMNS)))
            .distinct()
            .toDF("own", "leader")
        )
        probes = skew_join(class_members.toDF("own", "seeker"), symmetric_pairs, "own")
        return (
            tiled_join(probes, neighbours, "leader")
            .filter(col("seeker") != col("item"))
            .select(least("seeker", "item"), greatest("seeker", "item"))
            .toDF(*PAIR_COLUMNS)
        )

    def _leaders_that_meet(self, representatives: DataFrame) -> DataFrame:
        """Return pairs of representatives, including self-pairs, that are frequent in long baskets.

        Uses prefix filtering: such a pair must share a basket outside each item's
        ``min_support - 1`` longest, so those baskets are skipped when generating candidates.
        """
        basket_items = skew_join(self._long, representatives, "item", "left_semi")
        by_size = [desc("size"), "basket"]
        longest = top_n_per_group(
            basket_items, ["item"], by_size, self._min_support - 1, "place"
        )
        remaining = checkpoint(
            skew_join(basket_items, longest, ["basket", "item"], "left_anti").select(
                "basket", "item"
            )
        )
        candidates = (
            tiled_join(
                remaining.toDF("basket", "item_1"),
                remaining.toDF("basket", "item_2"),
                "basket",
            )
            .filter(col("item_1") <= col("item_2"))
            .select(*PAIR_COLUMNS)
            .distinct()
        )
        pair_counts = _sum_pair_counts(self._count_in_long_baskets(candidates))
        return checkpoint(
            pair_counts.filter(col("baskets") >= self._min_support).select(
                *PAIR_COLUMNS
            )
        )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))
