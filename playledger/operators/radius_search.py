"""Exact neighbour counts and nearest neighbours within a great-circle radius.

Each point probes the grid cells that its search radius can overlap. Points are compared pairwise
only in sparse cells. A dense cell is counted as a whole if it lies inside the radius, pruned if it
lies outside, and otherwise subdivided, so a dense city never causes an all-pairs comparison.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from playledger.functions.geo import (
    to_cartesian_km,
    arc_to_chord_km,
    haversine_distance_km,
)
from playledger.operators.joins import prevent_broadcast, skew_join
from playledger.session import checkpoint, checkpoint_and_count

AXES = ("x", "y", "z")
POINT_COLUMNS = ["label", "latitude", "longitude", *AXES]

MAX_CELL_POINTS = 128
CELL_SUBDIVISIONS = 4

# Floating-point tolerance for classifying cells. Cells smaller than this are not subdivided.
TOLERANCE_KM = 1e-9


def search_radius(
    points: DataFrame, radius_km: float, max_cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Find the total weight and the nearest neighbour within ``radius_km`` of each point.

    Takes distinct points as rows of ``label``, ``latitude``, ``longitude`` and ``weight``.
    Returns each ``label`` with ``weight_within``, which includes its own weight, and the
    ``nearest_label`` and ``nearest_km`` of another point in range; ties go to the smallest label.
    """
    chord_km = arc_to_chord_km(radius_km)
    cell_size = 2 * (chord_km + TOLERANCE_KM)
    targets = checkpoint(
        points.withColumns(to_cartesian_km(col("latitude"), col("longitude")))
    )
    probes = targets.select(
        *POINT_COLUMNS, lit(False).alias("counted"), _neighbour_cells(cell_size)
    )

    results = []
    while True:
        targets = targets.withColumn("cell", _cell_index(cell_size))
        dense_cells, dense_count = checkpoint_and_count(
            _find_dense_cells(targets, cell_size, max_cell_points)
        )
        if not dense_count or cell_size < TOLERANCE_KM:
            results.append(_compare_points(probes, targets, radius_km))
            break
        sparse_targets = skew_join(targets, dense_cells, "cell", "left_anti")
        classified = checkpoint(_classify_dense_cells(probes, dense_cells, chord_km))
        results += [
            _compare_points(probes, sparse_targets, radius_km),
            _count_contained_cells(classified),
        ]
        probes = _expand_to_subcells(classified)
        targets = checkpoint(skew_join(targets, dense_cells, "cell", "left_semi"))
        cell_size /= CELL_SUBDIVISIONS

    nearest = F.min("candidate")
    return (
        reduce(DataFrame.union, results)
        .groupBy("label")
        .agg(
            F.sum("weight").alias("weight_within"),
            nearest["other_label"].alias("nearest_label"),
            nearest["km"].alias("nearest_km"),
        )
    )


def _cell_index(cell_size: float, offsets: tuple[float, ...] = (0, 0, 0)) -> Column:
    indexes = (
        floor(col(axis) / cell_size + offset) for axis, offset in zip(AXES, offsets)
    )
    return array(*indexes)


def _neighbour_cells(cell_size: float) -> Column:
    """Explode to the eight cells that cover everything within ``cell_size / 2`` of the point."""
    corners = product((-0.5, 0.5), repeat=len(AXES))
    return explode(
        array(*(_cell_index(cell_size, corner) for corner in corners))
    ).alias("cell")


def _find_dense_cells(
    targets: DataFrame, cell_size: float, max_cell_points: int
) -> DataFrame:
    cells = targets.groupBy("cell").agg(
        count("*").alias("points"),
        F.sum("weight").alias("weight"),
        collect_set(_cell_index(cell_size / CELL_SUBDIVISIONS)).alias("subcells"),
        *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
    )
    return cells.filter(col("points") > max_cell_points)


def _compare_points(
    probes: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    others = targets.select(
        "cell", "weight", *(col(name).alias(f"other_{name}") for name in POINT_COLUMNS)
    )
    km = haversine_distance_km(
        *map(col, ("latitude", "longitude", "other_latitude", "other_longitude"))
    )
    is_other = col("other_label") != col("label")
    return (
        skew_join(prevent_broadcast(probes), others, "cell")
        .withColumn("km", km)
        .filter(col("km") <= radius_km)
        .select(
            "label",
            when(~col("counted"), col("weight")).alias("weight"),
            when(is_other, struct("km", "other_label")).alias("candidate"),
        )
    )


def _classify_dense_cells(
    probes: DataFrame, dense_cells: DataFrame, chord_km: float
) -> DataFrame:
    """Join probes to the dense cells in range and classify each cell by its bounding box.

    Flags whether the cell is fully inside the radius and whether it may hold the nearest neighbour.
    """
    below = [col(f"min_{axis}") - col(axis) for axis in AXES]
    above = [col(axis) - col(f"max_{axis}") for axis in AXES]
    min_distance = _euclidean_norm(
        [greatest(low, high, lit(0.0)) for low, high in zip(below, above)]
    )
    max_distance = _euclidean_norm(
        [least(low, high) for low, high in zip(below, above)]
    )
    nearest_upper_bound = F.min("farthest").over(Window.partitionBy("label"))
    return (
        skew_join(prevent_broadcast(probes), dense_cells, "cell")
        .withColumns(
            {
                "closest": min_distance - TOLERANCE_KM,
                "farthest": max_distance + TOLERANCE_KM,
            }
        )
        .filter(col("closest") <= chord_km)
        .select(
            *POINT_COLUMNS,
            "counted",
            "weight",
            "subcells",
            (col("farthest") <= chord_km).alias("inside"),
            (col("closest") <= nearest_upper_bound).alias("may_hold_nearest"),
        )
    )


def _count_contained_cells(classified: DataFrame) -> DataFrame:
    return classified.filter(col("inside") & ~col("counted")).select(
        "label", "weight", lit(None)
    )


def _expand_to_subcells(classified: DataFrame) -> DataFrame:
    return classified.filter(~col("inside") | col("may_hold_nearest")).select(
        *POINT_COLUMNS,
        col("inside").alias("counted"),
        explode("subcells").alias("cell"),
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
