"""Dictionary encoding of frequently repeated strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    substr,
)

from playledger.session import checkpoint

SAMPLE = 0.01
MAX_ENTRIES = 16_384
MAX_TEXT_BYTES = 512

# Codes are numeric; a string missing from the dictionary is stored verbatim after this prefix.
LITERAL_PREFIX = "="


class DictionaryEncoder:
    """Lossless encoder for the strings that take up the most bytes in a sample of ``columns``."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        text_bytes = octet_length("_text")
        self._entries = checkpoint(
            df.select(*columns)
            .sample(SAMPLE, seed=0)
            .select(explode(array(*columns)).alias("_text"))
            .filter(text_bytes <= MAX_TEXT_BYTES)
            .groupBy("_text")
            .agg(F.sum(text_bytes).alias("bytes"))
            .orderBy(desc("bytes"), "_text")
            .limit(MAX_ENTRIES)
            .select(
                "_text", monotonically_increasing_id().cast("string").alias("_code")
            )
        )

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Encode the strings in ``columns``, preserving nulls."""
        for name in columns:
            joined = df.join(
                broadcast(self._entries), col(name) == col("_text"), "left"
            )
            code = coalesce("_code", concat(lit(LITERAL_PREFIX), name))
            df = joined.withColumn(name, code).drop("_text", "_code")
        return df

    def decode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Reverse :meth:`encode` without shuffling or reordering the rows."""
        for name in columns:
            joined = df.join(
                broadcast(self._entries), col(name) == col("_code"), "left"
            )
            literal = substr(col(name).cast("binary"), lit(2)).cast("string")
            df = joined.withColumn(name, coalesce("_text", literal)).drop(
                "_text", "_code"
            )
        return df
