"""Global row numbers and running totals without a single-partition window.

Each partition counts its own rows, then adds the total of the preceding partitions as an offset.
The rows are checkpointed in between, so a retried task cannot assign different numbers.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from playledger.session import checkpoint

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above.
ROW_BITS = 33
POSITION = "_position"


def number_rows(
    df: DataFrame,
    output_col: str,
    start: int = 0,
    step: int = 1,
    only: Column | None = None,
) -> DataFrame:
    """Add ``output_col`` with values ``start``, ``start + step``, ... in the current row order.

    Rows that fail the ``only`` condition are excluded from the sequence and get unique numbers
    that precede ``start``.
    """
    is_included = lit(True) if only is None else only
    if only is not None:
        df = df.sortWithinPartitions(only.desc())
    positioned = checkpoint(with_position(df))
    row_index, _ = global_row_index(positioned.filter(is_included))
    offset = when(is_included, row_index).otherwise(-1 - col(POSITION))
    return positioned.withColumn(output_col, start + offset * step).drop(POSITION)


def number_in_order(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    step: int = 1,
) -> DataFrame:
    """Number all rows sorted by ``order_by``.

    A checkpointed position breaks ties, so the sort can spread even identical rows across tasks.
    """
    positioned = checkpoint(with_position(df))
    return number_rows(
        positioned.orderBy(*order_by, POSITION).drop(POSITION), output_col, start, step
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive cumulative sum column for each integer amount, ordered by ``order_by``."""
    positioned = checkpoint(with_position(df.orderBy(*order_by)))
    cumulative_window = (
        Window.partitionBy(_partition_id())
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = _partition_sums(positioned, list(amounts.values()))
    totals = {
        name: prefix_sum(partition_sums, _partition_id())
        + F.sum(amount).over(cumulative_window)
        for (name, amount), partition_sums in zip(amounts.items(), sums)
    }
    return positioned.withColumns(totals).drop(POSITION)


def with_position(df: DataFrame) -> DataFrame:
    """Add a column that packs each row's partition ID and its index within that partition."""
    return df.withColumn(POSITION, monotonically_increasing_id())


def global_row_index(positioned: DataFrame) -> tuple[Column, int]:
    """Return the zero-based row index and the row count for the output of :func:`with_position`."""
    (partition_sizes,) = _partition_sums(positioned, [lit(1)])
    local_index = col(POSITION).bitwiseAND((1 << ROW_BITS) - 1)
    return prefix_sum(partition_sizes, _partition_id()) + local_index, sum(
        partition_sizes
    )


def prefix_sum(amounts: list[int], index: Column) -> Column:
    """Return the sum of the ``amounts`` before ``index``."""
    offsets = json.dumps(list(accumulate(amounts, initial=0)))
    return get(from_json(lit(offsets), "array<bigint>"), index)


def _partition_id() -> Column:
    return shiftright(POSITION, ROW_BITS).cast("int")


def _partition_sums(
    positioned: DataFrame, amounts: Sequence[Column]
) -> list[list[int]]:
    """Return the per-partition sums of each amount, collecting only one row per partition."""
    rows = positioned.groupBy(_partition_id()).agg(*map(F.sum, amounts)).collect()
    num_partitions = max((row[0] for row in rows), default=-1) + 1
    sums = [[0] * num_partitions for _ in amounts]
    for partition_id, *values in rows:
        for per_partition, value in zip(sums, values):
            per_partition[partition_id] = value or 0
    return sums
