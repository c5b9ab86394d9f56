"""Data quality checks on the loaded star schema: rejects, join cardinality and bucket skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, zeroifnull

from playledger.plans.loader import get_or_build_star
from playledger.sources.dataset import Dataset
from playledger.star.facts import Facts
from playledger.tables import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS
from playledger.warehouse import TableSpec, Warehouse
from playledger.warehouse.catalog import bucket_of_file
from playledger.warehouse.writer import REJECTION


def count_rejects(warehouse: Warehouse) -> DataFrame:
    """Count the rejected rows of each star schema table by reason and first invalid column."""
    reject_dfs = (
        warehouse.rejects(table).select(
            lit(table).alias("table_name"), f"{REJECTION}.*"
        )
        for table in (spec.name for spec in STAR_TABLES)
    )
    return (
        reduce(DataFrame.union, reject_dfs)
        .groupBy("table_name", "reason", "column_name")
        .agg(count("*").alias("rejected_count"))
    )


def measure_join_cardinality(
    facts: Facts, spec: TableSpec, dimension: DataFrame
) -> DataFrame:
    """Count the facts matching zero, one or multiple dimension rows, and the total joined rows."""
    (key,) = spec.key
    rows_per_key = dimension.groupBy(key).agg(count("*").alias("matches"))
    match_count = zeroifnull("matches")

    def weighted_fact_count(weight: Column) -> Column:
        return zeroifnull(F.sum(col("songplay_count") * weight.cast("bigint")))

    return (
        facts.count_by(key)
        .join(rows_per_key, key, "left")
        .select(
            lit(spec.name).alias("dimension"),
            weighted_fact_count(match_count == 0).alias("orphan_count"),
            weighted_fact_count(match_count == 1).alias("single_count"),
            weighted_fact_count(match_count > 1).alias("multiplied_count"),
            weighted_fact_count(match_count).alias("joined_rows"),
        )
    )


def measure_bucket_skew(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return the row count, key count and most frequent key for each bucket of a bucketed table."""
    key = spec.distribute_by
    rows_per_key = col("count")
    return (
        warehouse.read(spec.name)
        .groupBy(bucket_of_file("_metadata.file_name").alias("bucket"), key)
        .count()
        .groupBy(lit(spec.name).alias("table_name"), "bucket")
        .agg(
            F.sum(rows_per_key).alias("row_count"),
            count("*").alias("key_count"),
            min_by(key, struct(-rows_per_key, key)).alias("heaviest_key"),
            F.max(rows_per_key).alias("heaviest_key_rows"),
        )
    )


def star_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected from each stored star schema table, per required column."""
    return count_rejects(get_or_build_star(Dataset(spark, data_dir), *STAR_TABLES))


def dimension_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fact rows a join to each dimension would drop or duplicate."""
    dataset = Dataset(spark, data_dir)
    dimensions = (USERS, SONGS, ARTISTS, TIME)
    audits = (
        measure_join_cardinality(dataset.facts, spec, dataset.dimension(spec))
        for spec in dimensions
    )
    return reduce(DataFrame.union, audits)


def bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data skew across the buckets of the stored tables bucketed by artist id."""
    bucketed_specs = (SONGPLAYS, SONGS, ARTISTS)
    warehouse = get_or_build_star(Dataset(spark, data_dir), *bucketed_specs)
    return reduce(
        DataFrame.union,
        (measure_bucket_skew(warehouse, spec) for spec in bucketed_specs),
    )
