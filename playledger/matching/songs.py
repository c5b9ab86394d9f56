"""Match plays to catalogue songs when an exact join returns multiple matches or none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    struct,
    when,
)

from playledger.functions.events import all_not_null, is_play
from playledger.functions.text import loose_text
from playledger.operators.edit_distance import edit_distance_join
from playledger.operators.joins import find_hot_keys, salted_join, skew_join
from playledger.operators.ranking import min_per_key
from playledger.operators.sequences import SlicedWindow
from playledger.quality.reconciliation import (
    PLAYED_SONG_KEY,
    rename_to_log_columns,
    count_plays,
    filter_not_in_catalog,
)
from playledger.session import checkpoint
from playledger.sources.dataset import Dataset
from playledger.star.facts import CATALOG_IDS

# The columns that fully determine which song a play is matched to.
LOOKUP_KEY = [*PLAYED_SONG_KEY, "length"]


def match_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return every play with its best catalogue match, if any, and the ``match_kind``.

    An ``exact`` match on artist and title takes priority over a ``loose`` one, which ignores case
    and surrounding spaces. Ties are broken by closest duration, then by lowest ids. Matching runs
    once per distinct lookup key and is joined back, so the join never duplicates plays.
    """
    plays = events.filter(is_play()).select("ts", "userid", "sessionid", *LOOKUP_KEY)
    lookups = (
        plays.filter(all_not_null(*PLAYED_SONG_KEY)).select(*LOOKUP_KEY).distinct()
    )
    best_matches = _select_best_songs(
        lookups,
        rename_to_log_columns(songs).filter(
            all_not_null(*CATALOG_IDS, *PLAYED_SONG_KEY)
        ),
    )
    (hot_keys,) = find_hot_keys(plays, LOOKUP_KEY)
    return salted_join(
        plays, best_matches, LOOKUP_KEY, hot_keys, "left", nulls_equal=True
    ).select(
        "ts",
        "userid",
        "sessionid",
        *PLAYED_SONG_KEY,
        "ids.*",
        coalesce("match_kind", lit("none")).alias("match_kind"),
    )


def suggest_titles(
    events: DataFrame, songs: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each unmatched title, suggest the same artist's closest title within ``max_edits``."""
    unmatched = checkpoint(
        filter_not_in_catalog(count_plays(events).dropna(subset=PLAYED_SONG_KEY), songs)
    )
    titles = checkpoint(
        songs.filter(all_not_null("artist_name", "title", "song_id"))
        .groupBy(col("artist_name").alias("artist"), "title")
        .agg(F.min("song_id").alias("song_id"))
    )
    candidates = edit_distance_join(
        unmatched.select(*PLAYED_SONG_KEY), titles.select("artist", "title"), max_edits
    )
    best_matches = min_per_key(
        candidates.toDF(*PLAYED_SONG_KEY, "title", "edits"),
        PLAYED_SONG_KEY,
        ["edits", "title"],
    )
    return skew_join(
        best_matches.join(unmatched, PLAYED_SONG_KEY), titles, ["artist", "title"]
    ).select(*PLAYED_SONG_KEY, "song_id", "title", "edits", "play_count")


def best_match_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each play at most one catalogue song."""
    data = Dataset(spark, data_dir)
    return match_plays(data.events, data.songs)


def fuzzy_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalogue song for each misspelled title in the play logs."""
    data = Dataset(spark, data_dir)
    return suggest_titles(data.events, data.songs)


def _build_match_key(kind: str) -> Column:
    """Build the join key for an ``exact`` or ``loose`` match."""
    normalise = col if kind == "exact" else loose_text
    return struct(
        lit(kind).alias("kind"),
        *(normalise(name).alias(name) for name in PLAYED_SONG_KEY),
    )


def _select_best_songs(lookups: DataFrame, catalog: DataFrame) -> DataFrame:
    match_keys = explode(
        array(_build_match_key("exact"), _build_match_key("loose"))
    ).alias("listing")
    versions = checkpoint(
        catalog.select(match_keys, "duration", struct(*CATALOG_IDS).alias("ids"))
        .groupBy("listing", "duration")
        .agg(F.min("ids").alias("ids"))
    )
    catalog_index = versions.groupBy("listing").agg(
        F.min("ids").alias("ids"), (count("*") > 1).alias("has_rivals")
    )
    candidates = skew_join(lookups.select("*", match_keys), catalog_index, "listing")
    matches = checkpoint(
        min_per_key(candidates, LOOKUP_KEY, ["listing", "ids", "has_rivals"])
    )

    needs_tiebreak = col("has_rivals") & all_not_null("length")
    direct_matches = matches.filter(~needs_tiebreak).select(
        *LOOKUP_KEY, "listing", "ids"
    )
    duration_matches = _find_closest_durations(matches.filter(needs_tiebreak), versions)
    return direct_matches.union(duration_matches).select(
        *LOOKUP_KEY, "ids", col("listing.kind").alias("match_kind")
    )


def _find_closest_durations(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Match each lookup to the song version with the closest duration.

    Play lengths and catalogue durations are sorted together per match key, so only the preceding
    and following versions need to be compared.
    """
    candidates = skew_join(
        versions, lookups.select("listing").distinct(), "listing", "left_semi"
    )
    durations = candidates.filter(all_not_null("duration")).select(
        "listing",
        col("duration").alias("length"),
        struct("duration", "ids").alias("version"),
    )
    combined = checkpoint(
        lookups.select("listing", *LOOKUP_KEY).unionByName(
            durations, allowMissingColumns=True
        )
    )
    length_window = SlicedWindow(
        ["listing"], ["length", *PLAYED_SONG_KEY], floor("length")
    )
    with_neighbours = length_window.with_nearest_known(
        combined, "version", "shorter", "longer"
    )

    def gap_sort_key(version: Column) -> Column:
        gap = F.abs(version["duration"] - col("length")).alias("gap")
        return when(version.isNotNull(), struct(gap, version["ids"].alias("ids")))

    closest = least(gap_sort_key(col("shorter")), gap_sort_key(col("longer")))
    return with_neighbours.filter(isnull("version")).select(
        *LOOKUP_KEY, "listing", closest["ids"]
    )
