"""Resolve the artist credits in the logs and catalogue to one record per act.

Names alone are not enough for entity resolution: one act can have many spellings and appear as a
guest of others, while different acts can share a name. Song titles and artist locations are used
to disambiguate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    isnull,
    length,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from playledger.functions.events import all_not_null, is_play
from playledger.functions.text import parse_credited_names, loose_text, name_key
from playledger.operators.edit_distance import edit_distance_join
from playledger.operators.graphs import connected_components
from playledger.operators.joins import skew_join
from playledger.operators.ranking import min_per_key
from playledger.session import checkpoint
from playledger.sources.dataset import Dataset

MAX_TYPO_EDITS = 2
CHARS_PER_EDIT = 3
UNLISTED_PREFIX = "unlisted:"


def count_credits(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count the catalogue ``rows`` and logged ``plays`` of each distinct credit and title."""
    catalog_counts = songs.groupBy(
        col("artist_name").alias("credit"),
        "title",
        "artist_id",
        loose_text("artist_location").alias("home"),
    ).agg(count("*").alias("rows"))
    play_counts = (
        events.filter(is_play())
        .groupBy(col("artist").alias("credit"), col("song").alias("title"))
        .agg(count("*").alias("plays"))
    )
    key_columns = {
        f"{column}_key": _null_if_empty(name_key(column))
        for column in ("credit", "title")
    }
    combined = catalog_counts.unionByName(play_counts, allowMissingColumns=True)
    return combined.fillna(0, ["rows", "plays"]).withColumns(key_columns)


def correct_typos(credits: DataFrame) -> DataFrame:
    """Replace unknown credit keys with the closest fuzzy catalogue match that shares a title."""
    catalog_keys = credits.filter(col("rows") > 0).select("credit_key").distinct()
    title_credits = credits.select("title_key", "credit_key").dropna()
    unknown, known = (
        skew_join(title_credits, catalog_keys, "credit_key", how).select(
            *title_credits.columns
        )
        for how in ("left_anti", "left_semi")
    )
    candidates = edit_distance_join(unknown, known, MAX_TYPO_EDITS)
    valid_candidates = candidates.filter(
        col("edits") * CHARS_PER_EDIT < length("target")
    )
    corrections = min_per_key(valid_candidates, ["probe"], ["edits", "target"]).select(
        col("probe").alias("credit_key"), "target"
    )
    joined = skew_join(credits, corrections, "credit_key", "left")
    return joined.withColumn("credit_key", coalesce("target", "credit_key")).drop(
        "target"
    )


def split_credits(credits: DataFrame) -> DataFrame:
    """Explode credits into one mention per name. Only the lead keeps the artist id and location."""
    name_keys = parse_credited_names("credit_key")
    raw_names = parse_credited_names("credit")
    name = when(size(name_keys) == size(raw_names), get(raw_names, col("billing")))
    is_lead = coalesce("billing", lit(0)) == 0
    return (
        credits.select("*", posexplode_outer(name_keys).alias("billing", "name_key"))
        .filter((col("name_key") != "") | (is_lead & all_not_null("artist_id")))
        .select(
            "credit",
            "title",
            _null_if_empty(name).alias("name"),
            _null_if_empty(col("name_key")).alias("name_key"),
            "title_key",
            is_lead.alias("is_lead"),
            when(is_lead, col("artist_id")).alias("artist_id"),
            when(is_lead, _null_if_empty(col("home"))).alias("home"),
            "rows",
            "plays",
        )
    )


def assign_acts(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Assign each mention an ``act_id``: the act's lowest artist id, or else a name-based key.

    A mention without an artist id is matched to an act by name and title, falling back to the act
    of that name with the most catalogue rows.
    """
    credits = correct_typos(checkpoint(count_credits(events, songs)))
    mentions = checkpoint(split_credits(credits))
    with_id = mentions.filter(all_not_null("artist_id"))
    identified = checkpoint(skew_join(with_id, _merge_artist_ids(with_id), "artist_id"))
    without_id = mentions.filter(isnull("artist_id"))

    for keys, match_column in (
        (["name_key", "title_key"], "by_title"),
        (["name_key"], "by_name"),
    ):
        act_sizes = identified.groupBy(*keys, "act_id").agg(
            (-F.sum("rows")).alias("fewest_rows")
        )
        largest_acts = min_per_key(
            act_sizes, keys, ["fewest_rows", col("act_id").alias(match_column)]
        )
        without_id = skew_join(
            without_id, largest_acts.drop("fewest_rows"), keys, "left"
        )
    fallback_id = concat(lit(UNLISTED_PREFIX), "name_key")
    assigned = without_id.withColumn(
        "act_id", coalesce("by_title", "by_name", fallback_id)
    )
    return identified.union(assigned.select(*identified.columns))


def summarise_acts(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions into one record per act.

    The act's name is its most frequent spelling in the catalogue, falling back to the logs.
    """
    mentions = checkpoint(mentions)

    def sum_by_role(column: str, as_lead: bool) -> Column:
        return F.sum(when(col("is_lead") == as_lead, col(column)).otherwise(0))

    spellings = (
        mentions.filter(all_not_null("name"))
        .groupBy("act_id", "name", "name_key")
        .agg(struct(-F.sum("rows"), -F.sum("plays")).alias("rarity"))
    )
    canonical_names = min_per_key(spellings, ["act_id"], ["rarity", "name", "name_key"])
    acts_per_name = spellings.groupBy("name_key").agg(
        count_distinct("act_id").alias("bearers")
    )
    acts = mentions.groupBy("act_id").agg(
        count_distinct("artist_id").alias("artist_id_count"),
        count_distinct("name").alias("spelling_count"),
        sum_by_role("rows", as_lead=True).alias("catalog_rows"),
        sum_by_role("rows", as_lead=False).alias("guest_catalog_rows"),
        sum_by_role("plays", as_lead=True).alias("play_count"),
        sum_by_role("plays", as_lead=False).alias("guest_play_count"),
    )
    namesake_count = coalesce(col("bearers") - 1, lit(0)).alias("namesake_count")
    named_acts = acts.join(
        skew_join(canonical_names, acts_per_name, "name_key", "left"), "act_id", "left"
    )
    return named_acts.select("act_id", "name", namesake_count, *acts.columns[1:])


def resolve_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per act, with counts of spellings, namesakes, and lead and guest credits."""
    data = Dataset(spark, data_dir)
    return summarise_acts(assign_acts(data.events, data.songs))


def _merge_artist_ids(mentions: DataFrame) -> DataFrame:
    """Map artist ids to acts, merging ids that share a name and either a location or a title."""
    match_keys = (
        when(all_not_null("name_key", column), array("name_key", lit(column), column))
        for column in ("home", "title_key")
    )
    links = mentions.select("artist_id", explode(array(*match_keys))).toDF(
        "node", "link"
    )
    return connected_components(links).toDF("artist_id", "act_id")


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)
