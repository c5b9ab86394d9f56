"""Registration of warehouse tables in Spark's catalog, for SQL access and shuffle-free joins.

Every entry is an external table or a view, so dropping one never deletes data files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract

from playledger.warehouse.commits import Commit
from playledger.warehouse.store import Warehouse

# Maximum bytes that a single task should read from one table.
HOT_BUCKET_BYTES = 1024 * 1024 * 1024

# Spark ends the name of a bucket file with the bucket number, as in part-0-uuid_00007.c000.parquet.
BUCKET_NUMBER_PATTERN = r"_([0-9]+)\.[^/]*$"


def publish_views(warehouse: Warehouse, database: str) -> None:
    """Make each table's committed rows queryable as ``database.table``.

    Each view is replaced atomically and pinned to one table version, so call this after every load.
    """
    sql = warehouse.spark.sql
    sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table in warehouse.tables(dropped=True):
        sql(f"DROP VIEW IF EXISTS `{database}`.`{table}`")
    for table in warehouse.tables():
        state = warehouse.state(table)
        columns = ", ".join(f"`{name}`" for name in state.spec.columns)
        qualified_name = _register_table_version(warehouse, state, database)
        sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS SELECT {columns} FROM {qualified_name}"
        )
        _drop_older_versions(warehouse, state, database)


def apply_colocated(
    warehouse: Warehouse,
    tables: Sequence[str],
    transform: Callable[..., DataFrame],
    hot_bucket_bytes: int = HOT_BUCKET_BYTES,
) -> DataFrame:
    """Apply ``transform`` to bucketed ``tables``; it must process each key value independently.

    Each bucket is read by one task, so grouping and joining on the distribution key need no
    shuffle. Skewed buckets larger than ``hot_bucket_bytes`` are read separately, as splittable
    files that Spark shuffles as usual.
    """
    states = [warehouse.state(table) for table in tables]
    if len({state.buckets for state in states}) > 1:
        return transform(*map(warehouse.read, tables))
    sizes = reduce(
        DataFrame.union, (get_bucket_sizes(warehouse, table) for table in tables)
    )
    hot_buckets = sorted(
        {row.bucket for row in sizes.filter(col("bytes") > hot_bucket_bytes).collect()}
    )
    is_hot = (
        bucket_of_file("_metadata.file_name").isin(hot_buckets)
        if hot_buckets
        else lit(False)
    )

    def read_bucketed(state: Commit) -> DataFrame:
        qualified_name = _register_table_version(
            warehouse, state, warehouse.spark.catalog.currentDatabase()
        )
        return (
            warehouse.spark.table(qualified_name)
            .filter(~is_hot)
            .select(*state.spec.columns)
        )

    result = transform(*map(read_bucketed, states))
    if hot_buckets:
        result = result.union(
            transform(*(warehouse.read(table).filter(is_hot) for table in tables))
        )
    return result


def bucket_of_file(path_col: str) -> Column:
    return regexp_extract(path_col, BUCKET_NUMBER_PATTERN, 1).cast("int")


def get_bucket_sizes(warehouse: Warehouse, table: str) -> DataFrame:
    """Return ``bucket``, ``files`` and ``bytes`` for a bucketed table, using only file listings."""
    paths = [
        warehouse.root / f"{table}/{folder}"
        for folder in warehouse.state(table).folders
    ]
    files = warehouse.spark.read.format("binaryFile").load(paths)
    return files.groupBy(bucket_of_file("path").alias("bucket")).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _register_table_version(warehouse: Warehouse, state: Commit, database: str) -> str:
    """Register a table version with one catalog partition per folder; return its qualified name."""
    spec, sql = state.spec, warehouse.spark.sql
    table_path = warehouse.root / spec.name
    qualified_name = (
        f"`{database}`.`{_table_name_prefix(warehouse, state)}{state.version}`"
    )
    columns = ", ".join(
        f"`{field.name}` {field.data_type}{' NOT NULL' if field.required else ''}"
        for field in spec.fields
    )
    bucket_clause = ""
    if spec.distribute_by:
        sort_columns = ", ".join(spec.sort_by or [spec.distribute_by])
        bucket_clause = f"CLUSTERED BY ({spec.distribute_by}) SORTED BY ({sort_columns}) INTO {state.buckets} BUCKETS"
    sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns}, folder_no int) USING parquet "
        f"PARTITIONED BY (folder_no) {bucket_clause} LOCATION {_quote_sql_string(table_path)} "
        f"TBLPROPERTIES ('key' = '{', '.join(spec.key)}')"
    )
    partitions = " ".join(
        f"PARTITION (folder_no = {folder_no}) LOCATION {_quote_sql_string(f'{table_path}/{folder}')}"
        for folder_no, folder in enumerate(state.folders)
    )
    if partitions:
        sql(f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {partitions}")
    return qualified_name


def _drop_older_versions(warehouse: Warehouse, state: Commit, database: str) -> None:
    prefix = _table_name_prefix(warehouse, state)
    for table in warehouse.spark.catalog.listTables(database, f"{prefix}*"):
        if table.name != f"{prefix}{state.version}":
            warehouse.spark.sql(f"DROP TABLE `{database}`.`{table.name}`")


def _table_name_prefix(warehouse: Warehouse, state: Commit) -> str:
    digest = hashlib.sha256(warehouse.root.location.encode("utf-8")).hexdigest()[:12]
    return f"playledger_{state.spec.name}_{digest}_v"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
