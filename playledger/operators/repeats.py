"""Deduplication of wide rows when duplicates are rare."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from playledger.operators.joins import find_hot_keys
from playledger.session import is_large_input, source_bytes

# Rows take about 15 times their on-disk size once loaded into a hash table.
TASK_SOURCE_BYTES = 4 << 20


def distinct_wide_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``df.distinct()`` with bounded task sizes, given high-cardinality ``keys``.

    Spark's partial aggregation makes each task hold all the rows it reads. That only pays off for
    hot keys, so all other rows are repartitioned first, with a partition count based on input size.
    """
    if not is_large_input(df):
        return df.distinct()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(source_bytes(df) // TASK_SOURCE_BYTES + 1, parallelism)
    (hot_key_hashes,) = find_hot_keys(df.select(*keys), keys)
    is_hot_key = xxhash64(*keys).isin(hot_key_hashes) if hot_key_hashes else lit(False)
    non_skewed = df.filter(~is_hot_key).repartition(num_partitions, *keys).distinct()
    return non_skewed.union(df.filter(is_hot_key).distinct())
