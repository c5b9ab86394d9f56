"""An exact edit-distance join that compares only strings sharing an unedited segment.

If a target is split into ``k + 1`` segments, at least one is unchanged after ``k`` edits and stays
close to its original position (Li et al., 2011, Pass-Join). These segments are the blocking keys.
A block that is oversized on both sides, e.g. due to a common suffix like "(Live)", is blocked
again on the remainder of its strings, which must still be within ``k`` edits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    left,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from playledger.operators.joins import prevent_broadcast, skew_join
from playledger.session import checkpoint, checkpoint_and_count

MAX_BLOCK_SIZE = 128


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    max_edits: int,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return pairs of strings in the same group at most ``max_edits`` code-point edits apart.

    Both inputs have two non-null columns, the group and the text. Returns ``group``, ``probe``,
    ``target`` and ``edits``.
    """
    probes = _init_blocks(probes)
    targets = _init_blocks(targets)
    pairs = []
    while True:
        probes = _block_by_segment(
            checkpoint(probes), _probe_segment_specs(max_edits), max_edits
        )
        targets = _block_by_segment(
            checkpoint(targets), [(0, i, 0) for i in range(max_edits + 1)], max_edits
        )
        splittable = targets.filter(length("rest") > max_edits)
        oversized, oversized_count = checkpoint_and_count(
            _oversized_blocks(probes, max_block_size).intersect(
                _oversized_blocks(splittable, max_block_size)
            )
        )
        ready_targets = (
            skew_join(targets, oversized, "block", "left_anti")
            if oversized_count
            else targets
        )
        pairs.append(_compare_within_blocks(probes, ready_targets, max_edits))
        if not oversized_count:
            return reduce(DataFrame.union, pairs).distinct()
        probes = skew_join(probes, oversized, "block", "left_semi").distinct()
        targets = skew_join(targets, oversized, "block", "left_semi")


def _init_blocks(texts: DataFrame) -> DataFrame:
    deduped = texts.toDF("group", "text").distinct()
    return deduped.withColumns({"block": xxhash64("group"), "rest": col("text")})


def _probe_segment_specs(max_edits: int) -> list[tuple[int, int, int]]:
    """List each (length difference, segment index, shift) at which a probe may match a segment.

    Some unedited segment ``i`` has at most ``i`` edits before it and the remaining edits after it.
    """
    return [
        (length_diff, segment_index, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]


def _block_by_segment(
    texts: DataFrame, specs: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """For each spec, remove one segment from ``rest`` and hash it into the ``block`` key."""
    length_diff, segment_index, shift = (col("cut")[i] for i in range(3))
    remainder = col("rest")
    target_length = length(remainder) - length_diff

    def segment_offset(index: Column) -> Column:
        return floor(target_length * index / (max_edits + 1)).cast("int") + shift

    start = segment_offset(segment_index)
    end = segment_offset(segment_index + 1)
    segment = remainder.substr(start + 1, end - start)
    return (
        texts.withColumn("cut", explode(lit([list(spec) for spec in specs])))
        .filter((target_length >= 0) & (start >= 0) & (end <= length(remainder)))
        .select(
            "group",
            "text",
            xxhash64("block", target_length, segment_index, segment).alias("block"),
            concat(left(remainder, start), substr(remainder, end + 1)).alias("rest"),
        )
    )


def _oversized_blocks(texts: DataFrame, max_size: int) -> DataFrame:
    return (
        texts.groupBy("block").count().filter(col("count") > max_size).select("block")
    )


def _compare_within_blocks(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    candidates = skew_join(
        prevent_broadcast(probes.select("block", "group", col("text").alias("probe"))),
        targets.select("block", "group", col("text").alias("target")),
        ["block", "group"],
    )
    edits = levenshtein("probe", "target", max_edits).alias("edits")
    return candidates.select("group", "probe", "target", edits).filter(
        col("edits") >= 0
    )
