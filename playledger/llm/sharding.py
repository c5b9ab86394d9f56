"""Split documents into size-balanced shards with narrow metadata ranges, using a k-d tree.

Each node is split at the weighted median of its widest dimension until every leaf holds one
shard's worth of bytes. The medians are exact and take one distributed sort of the metadata per
level. The texts are then routed through the fitted tree and shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from playledger.llm.frames import row_as_struct
from playledger.operators.joins import LookupTable, lookup_join
from playledger.operators.numbering import running_totals
from playledger.session import checkpoint, checkpoint_and_measure, task_count

# Duplicate texts with the same metadata are split up only if they exceed this fraction of a shard.
MAX_GROUP_SHARE = 0.01

TARGET_FILE_BYTES = 256 << 20


@dataclass(frozen=True)
class KdTree:
    """A fitted k-d tree in which each node is identified by the index of its first shard.

    Each level has one row per split, holding the ``node``, the ``axis`` (an index into
    ``dimensions``), and the ``cut``: the smallest key routed to the child node ``upper``.
    """

    dimensions: Sequence[Column | str]
    levels: Sequence[LookupTable]
    shards: int
    total_bytes: int


def document_size_bytes() -> Column:
    """Return the UTF-8 size of the text (0 if null), plus one byte for the row itself."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def fit_kd_tree(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> KdTree:
    """Compute the split points for a given number of ``shards``, or for ``target_bytes`` per shard.

    A dimension's width within a node is its range if numeric and its cardinality otherwise,
    normalized by that of the whole table. Nulls sort first, and the earlier dimension wins a tie.
    Equal values are ordered by text hash and then by id, so a heavily skewed value is split as
    evenly as any other. Rows with identical sort keys stay in the same shard.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    if not dimensions:
        raise ValueError("give at least one dimension")
    coordinates, metrics = checkpoint_and_measure(
        docs.select(
            *_build_coordinate_columns(dimensions),
            document_size_bytes().alias("weight"),
        ),
        total=coalesce(F.sum("weight"), lit(0)),
    )
    total_bytes = metrics["total"]
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    points = _group_duplicate_texts(coordinates, MAX_GROUP_SHARE * total_bytes / shards)
    points = checkpoint(points.withColumns({"node": lit(0), "end": lit(shards)}))
    extents = [
        _finite_range(field) for field in coordinates.schema.fields[: len(dimensions)]
    ]
    global_extents = points.agg(*extents).first()
    widths = array(
        *(extent / (scale or 1) for extent, scale in zip(extents, global_extents))
    )

    levels = []
    for _ in range((shards - 1).bit_length()):
        points, splits = _split_level(
            points, widths, len(dimensions), total_bytes / shards
        )
        levels.append(splits)
    return KdTree(dimensions, levels, shards, total_bytes)


def assign_shards(docs: DataFrame, tree: KdTree) -> DataFrame:
    """Add a ``shard`` column to ``docs``, replacing any existing column of that name."""
    df = docs.select(row_as_struct(docs), *_build_coordinate_columns(tree.dimensions))
    # Always 0, but a literal join key would turn the first join into a nested loop join.
    df = df.withColumn("node", (col("text_hash") % 1).cast("int"))
    for splits in tree.levels:
        node = when(_is_in_upper_split(len(tree.dimensions)), col("upper")).otherwise(
            col("node")
        )
        df = (
            splits.join_to(df, "node", "left")
            .withColumn("node", node)
            .select(*df.columns)
        )
    return df.select(col("row").withField("shard", col("node")).alias("row")).select(
        "row.*"
    )


def write_shards(docs: DataFrame, tree: KdTree, output_dir: str) -> DataFrame:
    """Write ``docs`` to a new ``output_dir`` as evenly sized Parquet files, partitioned by shard.

    Returns the written rows with ``shard`` and ``slot``, the zero-based position within the shard;
    existing columns of those names are replaced. Duplicate rows each get their own slot. A shard
    can be empty if there are few rows or a single row exceeds the shard size.
    """
    assigned = assign_shards(docs, tree).drop("slot")
    n_files = max(
        math.ceil(tree.total_bytes / TARGET_FILE_BYTES), task_count(docs.sparkSession)
    )
    files_per_shard = math.ceil(n_files / tree.shards)
    partition_id = col("shard") * files_per_shard + pmod(
        F.hash("doc_id"), lit(files_per_shard)
    )
    partitioned = assigned.repartitionById(tree.shards * files_per_shard, partition_id)
    partitioned.sortWithinPartitions("shard", "doc_id").write.partitionBy(
        "shard"
    ).parquet(output_dir, compression="zstd")

    written = docs.sparkSession.read.schema(assigned.schema).parquet(output_dir)
    file_metadata = written.metadataColumn("_metadata")
    rows = written.select(
        row_as_struct(written),
        "shard",
        regexp_extract(file_metadata["file_name"], r"\d+", 0)
        .cast("long")
        .alias("file"),
        file_metadata["row_index"].alias("place"),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("file"))
    file_counts = rows.groupBy("shard", "file").count()
    offsets = file_counts.select(
        "shard", "file", (running_count - col("count")).alias("first")
    )
    row_with_slot = col("row").withField("slot", col("first") + col("place"))
    return (
        lookup_join(rows, offsets, ["shard", "file"])
        .select(row_with_slot.alias("row"))
        .select("row.*")
    )


def _build_coordinate_columns(dimensions: Sequence[Column | str]) -> list[Column]:
    columns = (col(dim) if isinstance(dim, str) else dim for dim in dimensions)
    return [
        *(column.alias(f"x{axis}") for axis, column in enumerate(columns)),
        xxhash64("text").alias("text_hash"),
        col("doc_id").cast("long").alias("id"),
    ]


def _group_duplicate_texts(df: DataFrame, max_weight: float) -> DataFrame:
    """Collapse each group of duplicate texts weighing at most ``max_weight`` into one point.

    The point has a null id, so it sorts before all the rows it represents.
    """
    group_cols = [name for name in df.columns if name not in ("id", "weight")]
    text_flags = df.groupBy("text_hash").agg(
        (F.sum("weight") > max_weight).alias("heavy")
    )
    flagged = lookup_join(df, text_flags.filter("heavy"), "text_hash", "left")
    id_if_heavy = when(col("heavy"), col("id")).alias("id")
    return flagged.groupBy(*group_cols, id_if_heavy).agg(
        F.sum("weight").alias("weight")
    )


def _finite_range(field: StructField) -> Column:
    if not isinstance(field.dataType, NumericType):
        return greatest(approx_count_distinct(field.name) - 1.0, lit(0.0))
    halved = col(field.name).cast("double") / 2
    finite = when(F.abs(halved) < math.inf, halved)
    return coalesce(F.max(finite) - F.min(finite), lit(0.0))


def _key(n_dimensions: int) -> list[Column]:
    """Return the sort key within a node: the split axis (others nulled), then the tie-breakers."""
    values = (
        when(col("axis") == axis, col(f"x{axis}")) for axis in range(n_dimensions)
    )
    return [*values, col("text_hash"), col("id")]


def _is_in_upper_split(n_dimensions: int) -> Column:
    return struct(*_key(n_dimensions)) >= col("cut")


def _split_level(
    points: DataFrame, widths: Column, n_dimensions: int, shard_bytes: float
) -> tuple[DataFrame, LookupTable]:
    """Split every node that spans multiple shards, and return the reassigned points and the splits.

    Each split targets the cumulative size of all preceding shards, so that errors do not
    accumulate across levels.
    """
    widest_axis = array_position(widths, array_max(widths)) - 1
    with_axes = lookup_join(
        points, points.groupBy("node").agg(widest_axis.alias("axis")), "node"
    )
    sort_key = _key(n_dimensions)
    with_totals = running_totals(with_axes, ["node", *sort_key], reach=col("weight"))
    upper_node = shiftright(col("node") + col("end"), 1)
    is_past_median = col("reach") - col("weight") / 2 >= upper_node * shard_bytes
    splits = LookupTable(
        with_totals.filter(upper_node > col("node"))
        .groupBy("node", "axis", upper_node.alias("upper"))
        .agg(F.min(when(is_past_median, struct(*sort_key))).alias("cut")),
        variable_bytes=octet_length(col("cut").cast("string")),
    )
    is_upper = _is_in_upper_split(n_dimensions)
    reassigned = splits.join_to(
        with_totals.select(*points.columns), "node", "left"
    ).withColumns(
        {
            "node": when(is_upper, col("upper")).otherwise(col("node")),
            "end": when(is_upper, col("end")).otherwise(coalesce("upper", "end")),
        }
    )
    return reassigned.select(*points.columns), splits
