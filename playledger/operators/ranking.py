"""Top-N, max and min rows per group, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies a filter on ``row_number`` before the shuffle (``WindowGroupLimit``, for
    limits up to 1,000), so each task emits at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the maximum tuple of the ``order_by`` columns per key, plus any ``aggregates``.

    Columns are compared left to right. Strings compare by code point, and nulls sort lowest.
    """
    return _aggregate_per_key(df, keys, F.max(struct(*order_by)), aggregates)


def min_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Like :func:`max_per_key`, but return the minimum tuple."""
    return _aggregate_per_key(df, keys, F.min(struct(*order_by)), aggregates)


def _aggregate_per_key(
    df: DataFrame, keys: Sequence[str], struct_agg: Column, aggregates: Sequence[Column]
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(struct_agg.alias("_winner"), *aggregates)
    return aggregated.select(*keys, "_winner.*", *aggregated.columns[len(keys) + 1 :])
