"""Helpers for processing text with NumPy in bounded chunks and passing input columns through."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text(), *extra_cols)


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``CHUNK_BYTES``, unless the session already sets a limit.

    Both the JVM and the Python worker keep off-heap buffers several times the largest batch size.
    """
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, CHUNK_BYTES)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``chunk_bytes`` of ``column``, excluding their last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Return unused Arrow memory to the OS, since a long-lived process would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, as split by :func:`iter_chunks`.

    ``func`` must return the columns declared in ``ddl``.
    """
    schema = ddl_to_arrow_schema(ddl)
    limit_arrow_batch_size(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column, chunk_bytes):
            yield pa.RecordBatch.from_pydict(func(chunk), schema)

    return df.mapInArrow(process_batches, ddl)


def per_text(
    df: DataFrame, func: Callable[[pa.StringArray], Columns], ddl: str
) -> Column:
    """Apply ``func`` to ``text`` in chunks and return its output fields as a struct column.

    Only the text is serialized to Python, so rows can be filtered on the result within the JVM.
    """
    schema = ddl_to_arrow_schema(ddl)
    limit_arrow_batch_size(df.sparkSession)

    @arrow_udf(ddl)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(pa.record_batch({"text": texts}) for texts in batches):
            yield pa.RecordBatch.from_pydict(
                func(chunk["text"]), schema
            ).to_struct_array()

    return process_texts(sanitize_text())
