"""Equi-joins that stay parallel when the join keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from playledger.session import checkpoint, checkpoint_and_measure, task_count

KEY_HASH = "_key_hash"
SALT = "_salt"
HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 100
TILE_ROWS = 1024
MAX_BROADCAST_BYTES = 32 << 20

# Bloom filter size in 64-bit words, and the number of bits each key sets within one word. The false
# positive rate is about 1% at five million keys and about a third at MAX_SIEVE_KEYS.
BLOOM_FILTER_WORDS = 1 << 20
BLOOM_FILTER_HASHES = 3
MAX_SIEVE_KEYS = 25_000_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join whose hot keys adaptive execution (AQE) can split.

    Spark splits a skewed join partition only if both inputs come straight from a shuffle and no
    later step relies on the join's partitioning. So a side that was just aggregated on the key,
    or a ``groupBy`` on the key afterwards, silently puts a hot key into one task. Joining on the
    key's hash as well gives the join its own partitioning, which avoids both problems.
    Spark still broadcasts a side that it finds to be small.

    Args:
        on: Join key columns, with the same names and types on both sides.
        nulls_equal: Whether to use null-safe equality, so that null keys match.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"the join keys {keys} must have the same types on both sides")
    left = left.withColumn(KEY_HASH, xxhash64(*keys))
    right = right.withColumn(KEY_HASH, xxhash64(*keys))
    if not nulls_equal:
        return left.join(right, [KEY_HASH, *keys], how).drop(KEY_HASH)
    aliases = {key: f"_right_{key}" for key in [KEY_HASH, *keys]}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        KEY_HASH, *aliases.values()
    )


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[list[int]]:
    """For each list of key columns, return the hashes of keys with over one task's share of rows.

    A single pass over a sample finds at most ``MAX_HOT_KEYS`` per list. The hashes are only a
    performance hint for :func:`salted_join`.
    """
    hashes = posexplode(array(*(xxhash64(*columns) for columns in keys)))
    counts, metrics = checkpoint_and_measure(
        df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .select(hashes)
        .groupBy("pos", "col")
        .count(),
        total=coalesce(F.sum("count"), lit(0)),
    )
    threshold = (
        metrics["total"] / len(keys) / min(task_count(df.sparkSession), MAX_HOT_KEYS)
    )
    hot_keys = counts.filter(col("count") > threshold).collect()
    return [
        [row.col for row in hot_keys if row.pos == index] for index in range(len(keys))
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot_key_hashes: Sequence[int],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
) -> DataFrame:
    """Run a salted :func:`skew_join`, for duplicates that compress too well for AQE to detect skew.

    Left rows with a hot key (see :func:`find_hot_keys`) are salted by input partition ID, and the
    right rows for those keys are replicated once per salt value.
    """
    num_salts = when(
        xxhash64(*on).isin(list(hot_key_hashes)), task_count(left.sparkSession)
    ).otherwise(1)
    salted = left.withColumn(SALT, spark_partition_id() % num_salts)
    replicated = right.withColumn(SALT, explode(sequence(lit(0), num_salts - 1)))
    return skew_join(
        salted, replicated, [*on, SALT], how, nulls_equal=nulls_equal
    ).drop(SALT)


def split_by_bloom_filter(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``left`` into rows that may have a match in ``right`` and rows that definitely do not.

    The right keys are broadcast as a blocked Bloom filter (Putze et al., 2007) of at most ``words``
    rows, regardless of the number of keys. Null keys are treated as equal.
    """
    key_hash = xxhash64(*([on] if isinstance(on, str) else on))
    word_index = shiftrightunsigned(key_hash, 6 * BLOOM_FILTER_HASHES) % words
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BLOOM_FILTER_HASHES)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)

    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = left.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )
    return candidates, unmatched


def sieved_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Run an inner or left :func:`skew_join` with a Bloom filter applied to the left side.

    :func:`split_by_bloom_filter` keeps most unmatched left rows out of the shuffle. A left join
    reads ``left`` twice.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can be sieved")
    candidates, unmatched = split_by_bloom_filter(left, right, on, words)
    joined = skew_join(candidates, right, on, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


class LookupTable:
    """A narrow table, checkpointed and sized so that wide rows can join to it without a shuffle.

    It is broadcast up to ``MAX_BROADCAST_BYTES``; beyond that, joins use :func:`skew_join`.

    Args:
        variable_bytes: The size in bytes of a row's strings and arrays, if it has any.
        sparse: Whether few rows are expected to match. If so, :func:`sieved_join` is used as long
            as the keys fit in the Bloom filter.
    """

    def __init__(
        self,
        table: DataFrame,
        variable_bytes: Column | None = None,
        *,
        sparse: bool = False,
    ):
        row_bytes = lit(8 * (len(table.columns) + 1))
        if variable_bytes is not None:
            row_bytes += coalesce(variable_bytes, lit(0))
        self._table, metrics = checkpoint_and_measure(
            table, size=F.sum(row_bytes), keys=count("*")
        )
        self.is_small = (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        self._is_sieved = sparse and metrics["keys"] <= MAX_SIEVE_KEYS

    def join_to(
        self, df: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        if self.is_small:
            return df.join(
                broadcast(self._table), on if isinstance(on, str) else list(on), how
            )
        return (sieved_join if self._is_sieved else skew_join)(df, self._table, on, how)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    variable_bytes: Column | None = None,
    sparse: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Join ``df`` to a single-use :class:`LookupTable`.

    Args:
        reread: Whether the result will be read several times. If so, it is checkpointed when the
            join requires a shuffle.
    """
    lookup = LookupTable(table, variable_bytes, sparse=sparse)
    joined = lookup.join_to(df, on, how)
    return checkpoint(joined) if reread and not lookup.is_small else joined


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Prevent a join from broadcasting ``df``, whose size estimate does not reflect ``explode``."""
    return df.hint("merge")


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join on keys that may have many rows on both sides.

    AQE detects skew from a partition's input size, so it misses keys whose output is large. The
    right rows of such a key are hashed into tiles, and each tile is joined independently.
    """
    num_tiles = coalesce("_tiles", lit(1))
    hot_keys = (
        right.groupBy(on)
        .agg(ceil(count("*") / tile_rows).alias("_tiles"))
        .filter(num_tiles > 1)
    )
    tiled = skew_join(right, hot_keys, on, "left").select(
        *right.columns, pmod(xxhash64(*right.columns), num_tiles).alias("_tile")
    )
    replicated = skew_join(left, hot_keys, on, "left").select(
        *left.columns, explode(sequence(lit(0), num_tiles - 1)).alias("_tile")
    )
    return skew_join(prevent_broadcast(replicated), tiled, [on, "_tile"]).drop("_tile")
