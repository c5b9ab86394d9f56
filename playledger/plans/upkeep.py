"""Maintenance jobs that rewrite tables: fact table compaction and erasure of closed accounts.

Both delete superseded files written by the current run, and return the obsolete folders left by
earlier runs. The operator must delete those; an erasure is not complete until they are gone.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    regexp_extract,
    row_number,
    struct,
    xxhash64,
)

from playledger.functions.events import (
    CLOSE_ACCOUNT_PAGE,
    is_known_user,
    user_id_or_null,
)
from playledger.operators.joins import LookupTable, lookup_join
from playledger.plans.incremental import copy_warehouse, update_star
from playledger.session import checkpoint, run_concurrently, temporary_scratch
from playledger.sources.dataset import Dataset
from playledger.tables import ALL_TABLES, SONGPLAYS, STAGING_EVENTS, STAR_TABLES
from playledger.warehouse import TableSpec, Warehouse
from playledger.warehouse.catalog import bucket_of_file
from playledger.warehouse.store import ROWS_PER_FILE
from playledger.warehouse.writer import REJECTION

USER_COLUMNS = ("userid", "user_id")

# A malformed log line that cannot be parsed may still contain a user id.
RAW_USER_ID_PATTERN = r'"userId"\s*:\s*"?([^\s",}]+)[\s",}]'


def compact_facts(warehouse: Warehouse, file_rows: int = ROWS_PER_FILE) -> list[str]:
    """Compact all appends to the fact table into one time-sorted sequence of files per bucket."""
    warehouse.compact(SONGPLAYS.name, small_file_bytes=math.inf, file_rows=file_rows)
    return warehouse.free(SONGPLAYS.name)


def read_facts_with_file_positions(warehouse: Warehouse) -> DataFrame:
    """Read facts with ``bucket_no``, ``file_no`` (time order within the bucket) and ``row_no``."""
    facts = warehouse.read(SONGPLAYS.name).select(
        "*",
        xxhash64("_metadata.file_path").alias("file"),
        bucket_of_file("_metadata.file_name").alias("bucket_no"),
        col("_metadata.row_index").alias("row_no"),
    )
    time_range = struct(F.min("start_time"), F.max("start_time")).alias("span")
    file_no = (
        row_number().over(Window.partitionBy("bucket_no").orderBy("span", "file")) - 1
    )
    files = (
        facts.groupBy("bucket_no", "file")
        .agg(time_range)
        .select("file", file_no.alias("file_no"))
    )
    joined_df = lookup_join(facts, files, "file")
    return joined_df.select(*SONGPLAYS.columns, "bucket_no", "file_no", "row_no")


def erase_accounts(warehouse: Warehouse) -> list[str]:
    """Erase the rows and rejects of closed accounts from every table that has a user column.

    Closed accounts are identified from event staging, so that table is processed last: a retry
    after a failure finds the same users and completes the erasure.
    """
    update_star(warehouse)
    tables = [
        name
        for name in warehouse.tables()
        if _find_user_column(warehouse.state(name).spec)
    ]
    with temporary_scratch(warehouse.spark):
        events = warehouse.read(STAGING_EVENTS.name)
        closure_events = events.filter(
            (col("page") == CLOSE_ACCOUNT_PAGE) & is_known_user()
        )
        closed_users = LookupTable(
            closure_events.select("userid").distinct().toDF("_user"),
            octet_length("_user"),
        )

        def join_closed_users(df: DataFrame, how: str) -> DataFrame:
            raw_user_id = regexp_extract(
                f"{REJECTION}.raw_text", RAW_USER_ID_PATTERN, 1
            )
            user_id = coalesce(_find_user_column(df), raw_user_id)
            return closed_users.join_to(
                df.withColumn("_user", user_id), "_user", how
            ).drop("_user")

        derived_tables = (name for name in tables if name != STAGING_EVENTS.name)
        run_concurrently(
            warehouse.spark,
            [partial(warehouse.erase, t, join_closed_users) for t in derived_tables],
        )
        warehouse.erase(STAGING_EVENTS.name, join_closed_users)
    return [folder for table in tables for folder in warehouse.free(table)]


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, erase closed accounts, and return before and after counts per table."""
    warehouse = copy_warehouse(Dataset(spark, data_dir), *STAR_TABLES)
    counts_before = checkpoint(
        _count_users_per_table(warehouse).toDF(
            "table_name", "rows_before", "users_before"
        )
    )
    erase_accounts(warehouse)
    counts_after = _count_users_per_table(warehouse).toDF(
        "table_name", "rows_after", "users_after"
    )
    return counts_before.join(counts_after, "table_name").select(
        "table_name", "rows_before", "rows_after", "users_before", "users_after"
    )


def _find_user_column(table: DataFrame | TableSpec) -> str | None:
    return next((name for name in USER_COLUMNS if name in table.columns), None)


def _count_users_per_table(warehouse: Warehouse) -> DataFrame:
    def count_rows_and_users(name: str, df: DataFrame) -> DataFrame:
        user_column = _find_user_column(df)
        user_count = (
            count_distinct(user_id_or_null(user_column))
            if user_column
            else lit(None).cast("bigint")
        )
        return df.select(lit(name), count("*"), user_count)

    tables = {spec.name: warehouse.read(spec.name) for spec in ALL_TABLES}
    tables[f"rejected_{SONGPLAYS.name}"] = warehouse.rejects(SONGPLAYS.name)
    return reduce(DataFrame.union, map(count_rows_and_users, tables, tables.values()))
