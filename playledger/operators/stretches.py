"""Gapless ID assignment within the same shuffle that range-partitions a table.

Rows are counted per bucket and minute, which reads only a few columns. Consecutive minutes are
merged into task-sized ranges (the ``STRETCH`` column), and the counts give each range's first ID.
A row's range depends only on its values, so a retried task gets the same rows and the same IDs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    floor,
    hour,
    least,
    lit,
    minute,
    row_number,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from playledger.functions.dates import to_event_date
from playledger.operators.joins import lookup_join
from playledger.operators.numbering import number_in_order, running_totals, prefix_sum
from playledger.session import checkpoint_and_measure, task_count

MIN_STRETCH_ROWS = 250_000
MAX_RANGE_ROWS = 4_000_000

BUCKET = "_bucket"
DAY = "_day"
MINUTE = "_minute"
STRETCH = "_stretch"
FLOOD_PLACE = "_flood_place"

# Sentinel that sorts null buckets and timestamps last.
MAX_INT32 = 2**31 - 1


def number_rows_by_range(
    df: DataFrame,
    bucket: Column,
    time_col: str,
    output_col: str,
    start: int = 0,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Number the rows from ``start``, ordered by ``bucket``, ``time_col`` and ``ties``.

    ``bucket`` is a small non-negative integer. Each output partition holds whole ranges of the sort
    order. ``df`` is evaluated more than once and must be deterministic. Only the rows of hot keys
    (one minute of one bucket that is too large for a task) are checkpointed first, because
    duplicate rows cannot be split across tasks by value.
    """
    key_exprs = {
        BUCKET: bucket,
        DAY: unix_date(to_event_date(time_col)),
        MINUTE: hour(time_col) * 60 + minute(time_col),
    }
    keyed = df.withColumns(
        {key: coalesce(value, lit(MAX_INT32)) for key, value in key_exprs.items()}
    )
    counts, metrics = checkpoint_and_measure(
        keyed.groupBy(*key_exprs).count(), busiest=F.max("count")
    )
    bucket_sizes = dict(sorted(counts.groupBy(BUCKET).sum("count").collect()))
    total_rows = sum(bucket_sizes.values())
    rows_per_task = min(total_rows // task_count(df.sparkSession) + 1, MAX_RANGE_ROWS)
    range_size = max(rows_per_task, MIN_STRETCH_ROWS)

    if max(bucket_sizes.values(), default=0) <= range_size:
        with_range = keyed.withColumn(STRETCH, _unsplit_range_id(bucket_sizes))
    else:
        started_ranges = F.filter(
            "_starts", lambda entry: entry["minute"] <= col(MINUTE)
        )
        with_range = lookup_join(
            keyed,
            _starts(counts, range_size),
            [BUCKET, DAY],
            variable_bytes=48 * size("_starts"),
        ).select(
            *keyed.columns, element_at(started_ranges, -1)["stretch"].alias(STRETCH)
        )
    order_by = [BUCKET, DAY, time_col, *ties]
    range_id = col(STRETCH)

    index_in_range = (
        row_number().over(Window.partitionBy("_task", "_first").orderBy(*order_by)) - 1
    )
    numbered = (
        with_range.filter(~range_id["is_flood"])
        .withColumn("_first", range_id["first"])
        .withColumn("_task", (col("_first") / rows_per_task).cast("int"))
        .repartitionById(total_rows // rows_per_task + 1, "_task")
        .select(*df.columns, (start + col("_first") + index_in_range).alias(output_col))
    )
    if (metrics["busiest"] or 0) <= range_size:
        return numbered
    hot_rows = number_in_order(
        with_range.filter(range_id["is_flood"]), order_by, FLOOD_PLACE, start
    )
    return numbered.union(
        hot_rows.select(*df.columns, range_id["first"] + col(FLOOD_PLACE))
    )


def _unsplit_range_id(bucket_sizes: dict[int, int]) -> Column:
    """Return a row's range when no bucket needs to be split."""
    bucket_ids = range(max(bucket_sizes.keys() - {MAX_INT32}, default=-1) + 1)
    bucket_index = least(BUCKET, lit(len(bucket_ids)))
    offset = prefix_sum(
        [bucket_sizes.get(bucket, 0) for bucket in bucket_ids], bucket_index
    )
    return struct(offset.alias("first"), lit(False).alias("is_flood"))


def _starts(counts: DataFrame, range_size: int) -> DataFrame:
    """For each bucket and day, list the overlapping ranges and each one's first minute that day.

    A range's ``first`` is the number of rows before it. Hot-key rows (``is_flood``) are numbered
    separately, so for them it counts only the preceding rows that do not belong to a hot key.
    """
    count = col("count")
    running_count = col("reach")
    running_hot_count = col("flooded")
    is_hot_key = count > range_size
    cumulative_counts = running_totals(
        counts,
        [BUCKET, DAY, MINUTE],
        reach=count,
        flooded=when(is_hot_key, count).otherwise(0),
    )
    window = Window.partitionBy(
        floor((running_count - count) / range_size), running_hot_count, is_hot_key
    )
    offset = when(is_hot_key, running_count - running_hot_count).otherwise(
        F.min(running_count - count).over(window)
    )
    range_id = struct(offset.alias("first"), is_hot_key.alias("is_flood"))
    return (
        cumulative_counts.withColumn("stretch", range_id)
        .groupBy(BUCKET, DAY, "stretch")
        .agg(F.min(MINUTE).alias("minute"))
        .groupBy(BUCKET, DAY)
        .agg(sort_array(collect_list(struct("minute", "stretch"))).alias("_starts"))
    )
