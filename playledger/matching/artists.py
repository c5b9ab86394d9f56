"""Find related artists by shared names and by geographic proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, when

from playledger.functions.events import all_not_null
from playledger.functions.geo import normalize_longitude
from playledger.operators.graphs import connected_components
from playledger.operators.joins import skew_join
from playledger.operators.radius_search import search_radius
from playledger.operators.ranking import max_per_key, top_n_per_group
from playledger.session import checkpoint
from playledger.sources.dataset import Dataset

COORDINATE_COLUMNS = ["latitude", "longitude"]


def cluster_by_name(songs: DataFrame) -> DataFrame:
    """Cluster artist ids by shared names, returning each id with its cluster's min id and size."""
    name_links = songs.filter(all_not_null("artist_id")).select(
        col("artist_id").alias("node"), nullif("artist_name", lit("")).alias("link")
    )
    clusters = connected_components(name_links).toDF("artist_id", "cluster_id")
    sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return skew_join(clusters, sizes, "cluster_id").select(
        *clusters.columns, "cluster_size"
    )


def get_artist_coordinates(songs: DataFrame) -> DataFrame:
    """Return the maximum valid (latitude, longitude) pair for each artist."""
    latitude = col("artist_latitude")
    longitude = col("artist_longitude")
    is_valid = (
        all_not_null("artist_id")
        & latitude.between(-90, 90)
        & longitude.between(-180, 180)
    )
    return max_per_key(
        songs.filter(is_valid), ["artist_id"], [latitude, longitude]
    ).select(
        "artist_id",
        latitude.alias("latitude"),
        normalize_longitude(latitude, longitude).alias("longitude"),
    )


def find_neighbours(songs: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Return each geolocated artist's neighbour count and nearest neighbour within ``radius_km``.

    Artists in the same town share coordinates, so the search runs over distinct locations. Each
    location is labelled with its smallest artist id, and stores the second smallest as that
    artist's nearest neighbour.
    """
    artists = checkpoint(get_artist_coordinates(songs))
    second_artists = (
        top_n_per_group(artists, COORDINATE_COLUMNS, ["artist_id"], 2, "seat")
        .filter(col("seat") == 2)
        .select(*COORDINATE_COLUMNS, col("artist_id").alias("second_id"))
    )
    locations = checkpoint(
        artists.groupBy(*COORDINATE_COLUMNS)
        .agg(F.min("artist_id").alias("label"), count("*").alias("weight"))
        .join(second_artists, COORDINATE_COLUMNS, "left")
    )
    neighbour_stats = locations.join(
        search_radius(locations.drop("second_id"), radius_km), "label"
    )
    is_only_artist = col("weight") == 1
    nearest_id = (
        when(is_only_artist, col("nearest_label"))
        .when(col("artist_id") == col("label"), col("second_id"))
        .otherwise(col("label"))
    )
    return skew_join(artists, neighbour_stats, COORDINATE_COLUMNS).select(
        "artist_id",
        (col("weight_within") - 1).alias("neighbour_count"),
        nearest_id.alias("nearest_artist_id"),
        when(is_only_artist, col("nearest_km")).otherwise(0.0).alias("nearest_km"),
    )


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of artist ids linked by shared names, as candidates for merging."""
    return cluster_by_name(Dataset(spark, data_dir).songs)


def nearby_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's neighbour count and nearest neighbour within 10 km."""
    return find_neighbours(Dataset(spark, data_dir).songs)
