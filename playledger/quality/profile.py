"""Column profiling: null counts, distinct counts, empty strings and maximum value lengths."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lit,
    octet_length,
    posexplode,
    when,
)

from playledger.sources.dataset import Dataset
from playledger.tables import STAGING_EVENTS, STAGING_SONGS


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column of the given tables, scanning each table once.

    Rows are pre-aggregated by column and value. This distributes each column across all tasks, and
    partial aggregation reduces a heavily skewed value to one row per task before the shuffle.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    spark = next(iter(tables.values())).sparkSession

    # Add a zero-weight placeholder row per column so that empty tables are still reported.
    unpivoted_dfs = [
        spark.range(len(columns), numPartitions=1).select("id", lit(None), lit(0))
    ]
    column_offset = 0
    for df in tables.values():
        values = array(*(_to_comparable_string(*column) for column in df.dtypes))
        exploded = df.select(posexplode(values))
        unpivoted_dfs.append(exploded.select(col("pos") + column_offset, "col", lit(1)))
        column_offset += len(df.columns)

    value, weight = col("value"), col("weight")
    stats = (
        reduce(DataFrame.union, unpivoted_dfs)
        .toDF("column_no", "value", "weight")
        .groupBy("column_no", "value")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("column_no")
        .agg(
            F.sum(weight).alias("row_count"),
            F.sum(when(value.isNull(), weight).otherwise(0)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.sum(when(value == "", weight).otherwise(0)).alias("empty_count"),
            F.max(octet_length(value)).cast("bigint").alias("max_bytes"),
        )
    )
    table_name, column_name, data_type = (
        get(lit(list(labels)), col("column_no").cast("int")) for labels in zip(*columns)
    )
    return stats.select(
        table_name.alias("table_name"),
        column_name.alias("column_name"),
        "row_count",
        "null_count",
        "distinct_count",
        when(data_type == "string", col("empty_count")).alias("empty_count"),
        when(data_type == "string", col("max_bytes")).alias("max_bytes"),
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both staging tables as a data quality check before loading the star schema."""
    dataset = Dataset(spark, data_dir)
    return profile_columns(
        {STAGING_EVENTS.name: dataset.events, STAGING_SONGS.name: dataset.songs}
    )


def _to_comparable_string(name: str, data_type: str) -> Column:
    """Cast a column to string, preserving equality. Adding zero normalises -0.0 to 0.0."""
    return (col(name) + 0.0 if data_type == "double" else col(name)).cast("string")
