"""Single-pass Parquet writer: conform, validate, assign IDs, repartition and collect metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat_ws,
    count,
    lit,
    pmod,
    struct,
    when,
)

from playledger.functions.dates import to_event_date
from playledger.operators.bundles import colocate_by_key
from playledger.operators.numbering import number_rows
from playledger.operators.stretches import number_rows_by_range
from playledger.session import ZSTD_WRITE_OPTIONS, is_large_input
from playledger.warehouse.spec import Field, TableSpec

# Null for valid rows; holds the rejection reason for invalid rows.
REJECTION = "rejection"
REJECTION_TYPE = (
    "struct<reason:string,column_name:string,file_path:string,raw_text:string>"
)

# Each write has a subfolder for rejects, plus one per partition value (one if unpartitioned).
PARTITION_COLUMN = "part"
REJECTED_PARTITION = "rejected"
DEFAULT_PARTITION = "all"
NULL_PARTITION = "null"


@dataclass(frozen=True)
class ShuffleHints:
    """Caller-provided hints about the input that let a write reduce its shuffle size.

    Attributes:
        rereadable: The input is cheap to scan twice, so rows can be counted and colocated by date,
            and a strict write can validate them before shuffling.
        decode: Restores dictionary-encoded columns after the shuffle. The encoded columns must
            not be used for partitioning, bucketing or sorting.
    """

    rereadable: bool = False
    decode: Callable[[DataFrame], DataFrame] | None = None


DEFAULT_SHUFFLE_HINTS = ShuffleHints()
REREADABLE_HINTS = ShuffleHints(rereadable=True)


@dataclass(frozen=True)
class WriteReport:
    """Metrics for one write. ``faults`` lists each distinct rejection reason with its column."""

    table: str
    offered_rows: int
    rejected_rows: int
    faults: tuple[str, ...]
    max_id: int | None = None

    @property
    def stored_rows(self) -> int:
        return self.offered_rows - self.rejected_rows


class RefusedWriteError(ValueError):
    """Raised when a strict write encounters invalid rows. The table is left unchanged."""

    def __init__(self, report: WriteReport):
        super().__init__(
            f"write to {report.table} refused: {report.rejected_rows} of {report.offered_rows} "
            f"rows are faulty ({'; '.join(report.faults)})"
        )
        self.report = report


def rejection(
    reason: str,
    column_name: Column | None = None,
    file_path: Column | None = None,
    raw_text: Column | None = None,
) -> Column:
    """Build a struct value for the ``rejection`` column."""
    details = [
        lit(None) if col is None else col for col in (column_name, file_path, raw_text)
    ]
    return struct(lit(reason), *details).cast(REJECTION_TYPE)


def partition_folder(value: object) -> str:
    """Return the subfolder name for a partition value."""
    return (
        f"{PARTITION_COLUMN}={NULL_PARTITION if value is None else str(value).lower()}"
    )


def conform_to_schema(
    df: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Conform ``df`` like SQL's ``INSERT INTO table (columns)`` and flag nulls in required columns.

    Input columns map to ``columns`` by position, or by name if no list is given. Values are cast
    to the declared types, and missing columns are filled with null. The identity column is
    generated during the write unless the input provides it.
    """
    source_columns = [name for name in df.columns if name != REJECTION]
    targets = list(source_columns if columns is None else columns)
    if len(set(targets)) != len(source_columns) or not set(targets) <= set(
        spec.columns
    ):
        raise ValueError(
            f"{len(source_columns)} values cannot fill the columns {targets} of {spec.name}"
        )
    column_map = {
        target: F.col(source)
        for target, source in zip(targets, source_columns, strict=True)
    }
    if REJECTION in df.columns:
        column_map[REJECTION] = F.col(REJECTION)
    data_fields = spec.fields if spec.identity in column_map else spec.input_fields
    fields = [*data_fields, Field(REJECTION, REJECTION_TYPE)]
    typed_df = df.select(
        *(
            column_map.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type, _ in fields
        )
    )
    null_checks = [
        when(F.col(name).isNull(), rejection("required_null", lit(name)))
        for name in spec.required_inputs
    ]
    return typed_df.withColumn(REJECTION, coalesce(REJECTION, *null_checks))


def raise_on_invalid_rows(df: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`RefusedWriteError` if any conformed row is invalid, without writing files."""
    if df.filter(F.col(REJECTION).isNotNull()).isEmpty():
        return
    input_count, rejected_count, reasons = df.agg(*_write_metrics()).first()
    raise RefusedWriteError(
        WriteReport(spec.name, input_count, rejected_count, tuple(sorted(reasons)))
    )


def write_files(
    df: DataFrame,
    spec: TableSpec,
    location: str,
    buckets: int,
    first_id: int,
    file_rows: int | None = None,
    transit: ShuffleHints = DEFAULT_SHUFFLE_HINTS,
) -> WriteReport:
    """Write conformed rows and their rejects to the new folder ``location``.

    A single job writes both, so they can be committed atomically.

    Args:
        file_rows: Maximum rows per file, intended for rewrites of stored data, which is cheap to
            count. For a table with an identity column, each bucket then gets at most twice the
            minimum number of files.
    """
    df = df.withColumn(PARTITION_COLUMN, _partition_value(spec))
    is_valid = F.col(REJECTION).isNull()
    needs_ids = spec.identity is not None and spec.identity not in df.columns
    if needs_ids and spec.distribute_by and spec.time_column:
        bucket = when(is_valid, _bucket(spec, buckets))
        partitioned_df = number_rows_by_range(
            df, bucket, spec.time_column, spec.identity, first_id
        )
    else:
        if needs_ids:
            df = number_rows(df, spec.identity, first_id, only=is_valid)
        partitioned_df = _repartition_for_write(
            df, spec, buckets, file_rows, transit.rereadable
        )
    if transit.decode:
        partitioned_df = transit.decode(partitioned_df)

    identity = F.col(spec.identity) if spec.identity else lit(None).cast("bigint")
    observation = Observation()
    observed_df = partitioned_df.select(
        *spec.columns, REJECTION, PARTITION_COLUMN
    ).observe(
        observation,
        *_write_metrics(),
        F.max(when(is_valid, identity)).alias("max_id"),
        F.sum(when(is_valid, identity.cast("decimal(38,0)"))).alias("id_sum"),
    )
    if not spec.distribute_by:
        observed_df = observed_df.sortWithinPartitions(PARTITION_COLUMN, *spec.sort_by)
    writer = observed_df.write.partitionBy(PARTITION_COLUMN).options(
        maxRecordsPerFile=file_rows or 0, **ZSTD_WRITE_OPTIONS
    )
    if spec.distribute_by:
        _write_buckets(df.sparkSession, writer, spec, location, buckets)
    else:
        writer.parquet(location)
    metrics = observation.get
    reasons = tuple(sorted(metrics["faults"]))
    report = WriteReport(
        spec.name, metrics["offered"], metrics["rejected"], reasons, metrics["max_id"]
    )
    expected_id_sum = report.stored_rows * (2 * first_id + report.stored_rows - 1) // 2
    if needs_ids and (metrics["id_sum"] or 0) != expected_id_sum:
        raise RuntimeError(
            f"the rows offered to {spec.name} changed while they were numbered"
        )
    return report


def _write_metrics() -> list[Column]:
    reason = concat_ws(" in ", f"{REJECTION}.reason", f"{REJECTION}.column_name")
    return [
        count("*").alias("offered"),
        count(REJECTION).alias("rejected"),
        collect_set(when(F.col(REJECTION).isNotNull(), reason)).alias("faults"),
    ]


def _partition_value(spec: TableSpec) -> Column:
    data_partition = lit(DEFAULT_PARTITION)
    if spec.partition_by:
        data_partition = coalesce(
            to_event_date(spec.partition_by).cast("string"), lit(NULL_PARTITION)
        )
    return when(F.col(REJECTION).isNull(), data_partition).otherwise(REJECTED_PARTITION)


def _bucket(spec: TableSpec, buckets: int) -> Column:
    return pmod(F.hash(spec.distribute_by), lit(buckets))


def _repartition_for_write(
    df: DataFrame,
    spec: TableSpec,
    buckets: int,
    file_rows: int | None,
    rereadable: bool,
) -> DataFrame:
    """Colocate rows by bucket or partition so that tasks write a few large files.

    A plain ``repartition`` would send a skewed bucket, such as the most popular artist's, to one
    task. Range partitioning splits it evenly by sort key, which also enables file skipping. Without
    an identity column to break ties between duplicates, a rebalance splits skewed groups instead.
    """
    if spec.distribute_by and spec.identity:
        num_partitions_arg = (
            [max(df.count() // (2 * file_rows), 1)] if file_rows else []
        )
        return df.repartitionByRange(
            *num_partitions_arg, _bucket(spec, buckets), *spec.sort_by, spec.identity
        )
    if spec.distribute_by:
        return df.hint("rebalance", buckets, spec.distribute_by)
    if spec.partition_by and rereadable and is_large_input(df):
        return colocate_by_key(df, PARTITION_COLUMN, spec.partition_by)
    if spec.partition_by:
        return df.hint("rebalance", PARTITION_COLUMN)
    return df


def _write_buckets(
    spark: SparkSession,
    writer: DataFrameWriter,
    spec: TableSpec,
    location: str,
    buckets: int,
) -> None:
    """Write bucketed files via a temporary external table, as ``bucketBy`` requires the catalog."""
    temp_table = f"playledger_{spec.name}_{uuid.uuid4().hex}"
    writer = writer.format("parquet").bucketBy(buckets, spec.distribute_by)
    try:
        writer.sortBy(*(spec.sort_by or [spec.distribute_by])).saveAsTable(
            temp_table, path=location
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
