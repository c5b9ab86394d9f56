"""An exact Jaccard similarity self-join that compares only sets sharing two rare items.

With items globally ordered by ascending frequency, two sufficiently similar sets must share
``g + 1`` items in their prefixes. If items are hashed into ``g`` buckets, two of those fall in the
same bucket. Pairs of prefix items within a bucket therefore form signatures with no false
negatives (based on the k-wise signatures of Wang et al., 2016). A set has only a few signatures
per item, and the most popular items sort too late to appear in them.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playledger.functions.arrays import elements_after
from playledger.operators.joins import skew_join, tiled_join
from playledger.operators.sequences import SlicedWindow
from playledger.session import checkpoint

# An item's rarity key packs floor(log2(frequency)) above this many bits of its hash.
HASH_BITS = 56

# Sets above this size are ranked in 2**SLICE_BITS slices per log2 frequency class.
LARGE_SET = 100_000
SLICE_BITS = 10


def set_similarity_join(
    members: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    Takes rows of ``owner`` and ``item``, ignoring sets with fewer than ``min_size`` items. Returns
    ``owner_a``, ``owner_b``, ``shared`` and ``similarity``, with ``owner_a < owner_b``.
    """
    ratio = Fraction(str(threshold))
    if not 0 < ratio <= 1 or math.ceil(2 * min_size * ratio / (1 + ratio)) < 2:
        raise ValueError(
            "the threshold and minimum size must imply at least two shared items"
        )
    ranked = checkpoint(_rank_by_frequency(members, min_size))

    # Each candidate pair is generated in the size class of its smaller set.
    size = col("size")
    min_partner_size = _ceil_multiply(col("size"), ratio)
    as_smaller = ranked.withColumns(
        {"size_class": _floor_log2(size), "partner_size": size}
    )
    partner_classes = sequence(_floor_log2(min_partner_size), _floor_log2(size))
    as_larger = ranked.withColumn("size_class", explode(partner_classes)).withColumn(
        "partner_size", greatest(min_partner_size, _size_class_lower_bound())
    )
    smaller = checkpoint(_build_signatures(as_smaller, ratio)).toDF(
        "signature", "small", "small_size"
    )
    larger = _build_signatures(as_larger, ratio).toDF(
        "signature", "large", "large_size"
    )
    candidates = (
        tiled_join(larger, smaller, "signature")
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(col("small_size") >= _ceil_multiply(col("large_size"), ratio))
        .drop("signature")
        .distinct()
    )
    return _verify_candidates(candidates, ranked.select("owner", "item"), ratio)


def _rank_by_frequency(members: DataFrame, min_size: int) -> DataFrame:
    members = checkpoint(members.select("owner", "item").distinct())
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    tiebreaker = shiftrightunsigned(xxhash64("item"), 64 - HASH_BITS)
    rarity_keys = members.groupBy("item").agg(
        (shiftleft(_floor_log2(F.count("*")), HASH_BITS) + tiebreaker).alias("rarity")
    )
    with_sizes = skew_join(members, sizes.filter(col("size") >= min_size), "owner")
    slice_id = shiftright("rarity", HASH_BITS - SLICE_BITS)
    window = SlicedWindow(
        ["owner"],
        ["rarity", "item"],
        when(col("size") > LARGE_SET, slice_id).otherwise(0),
    )
    return window.with_row_number(
        skew_join(with_sizes, rarity_keys, "item"), "place"
    ).drop("rarity")


def _build_signatures(ranked: DataFrame, ratio: Fraction) -> DataFrame:
    num_buckets = greatest(floor(_size_class_lower_bound() * float(ratio) / 4), lit(1))
    min_overlap = _ceil_multiply(col("size") + col("partner_size"), ratio / (1 + ratio))
    return (
        ranked.filter(col("place") <= col("size") - min_overlap + num_buckets + 1)
        .groupBy(
            "owner",
            "size",
            "size_class",
            pmod(F.hash("item"), num_buckets).alias("hand"),
        )
        .agg(sort_array(collect_list(xxhash64("item"))).alias("items"))
        .select("*", posexplode("items").alias("index", "first"))
        .withColumn("second", explode(elements_after("items", "index")))
        .select(
            xxhash64("size_class", "first", "second").alias("signature"),
            "owner",
            "size",
        )
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, ratio: Fraction
) -> DataFrame:
    """Keep pairs that meet the threshold, looking up the smaller set's items in the larger set."""
    items = skew_join(candidates, members.toDF("small", "item"), "small")
    shared = skew_join(
        items, members.toDF("large", "item"), ["large", "item"], "left_semi"
    )
    union_size = col("small_size") + col("large_size") - col("shared")
    return (
        shared.groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") >= _ceil_multiply(union_size, ratio))
        .select(
            least("small", "large").alias("owner_a"),
            greatest("small", "large").alias("owner_b"),
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )


def _floor_log2(count: Column) -> Column:
    """Return the base-2 logarithm of ``count``, rounded down."""
    return (length(F.bin(count)) - 1).cast("bigint")


def _size_class_lower_bound() -> Column:
    return F.pow(2, "size_class").cast("bigint")


def _ceil_multiply(count: Column, ratio: Fraction) -> Column:
    return ceil(count * ratio.numerator / ratio.denominator)
