"""Test numbering, window and join operators against plain Spark, and their plans under skew."""

import datetime as dt
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, spark_partition_id

from playledger.functions.dates import get_covering_date_ranges, is_on_dates
from playledger.operators import batches
from playledger.operators.joins import find_hot_keys, salted_join, skew_join, tiled_join
from playledger.operators.numbering import number_in_order, number_rows, running_totals
from playledger.operators.ranking import top_n_per_group
from playledger.operators.stretches import number_rows_by_range
from playledger.plans.star_tables import build_songplays
from playledger.sources.dataset import Dataset
from playledger.star.facts import build_songplay_rows
from tests.support import (
    at,
    to_multiset,
    executed_plan,
    create_df,
    physical_plan,
    collect_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of which have key 0."""
    df = spark.range(30_000, numPartitions=8)
    return df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload")


def test_number_rows_follows_start_and_step_and_skips_excluded_rows(spark):
    numbered_df = number_rows(
        spark.range(40, numPartitions=7), "n", 100, 5, only=col("id") % 4 > 0
    )
    numbers = dict(collect_tuples(numbered_df))
    excluded = {numbers.pop(row_id) for row_id in range(0, 40, 4)}
    assert len(excluded) == 10 and max(excluded) < 100
    assert sorted(numbers.values()) == list(range(100, 250, 5))


def test_number_in_order_spreads_duplicate_keys_across_partitions(skewed, as_if_large):
    numbered_df = number_in_order(skewed.select("key"), ["key"], "n")
    assert collect_tuples(numbered_df.orderBy("n")) == [
        (key, n)
        for n, (key,) in enumerate(sorted(collect_tuples(skewed.select("key"))))
    ]
    assert (
        max(
            size
            for _, size in collect_tuples(
                numbered_df.groupBy(spark_partition_id()).count()
            )
        )
        < 7000
    )


def test_number_rows_by_range_preserves_order_and_spreads_hot_keys(
    spark, monkeypatch, as_if_large, large_lookups
):
    monkeypatch.setattr("playledger.operators.stretches.MIN_STRETCH_ROWS", 1)
    seconds_expr = (
        "CASE WHEN id % 3 = 0 THEN 500 * (id % 2) WHEN id % 50 > 0 THEN id * 97 END"
    )
    df = spark.range(3_000).selectExpr(
        "int(nullif(id % 3, 2)) AS bucket",
        f"timestampadd(SECOND, {seconds_expr}, TIMESTAMP_NTZ '2024-03-09') AS ts",
    )
    numbered_df = number_rows_by_range(df, col("bucket"), "ts", "n", start=10)
    actual = collect_tuples(numbered_df.withColumn("task", spark_partition_id()))
    sorted_rows = collect_tuples(
        df.orderBy(asc_nulls_last("bucket"), asc_nulls_last("ts"))
    )
    assert {n: (bucket, ts) for bucket, ts, n, _ in actual} == dict(
        enumerate(sorted_rows, 10)
    )
    assert max(to_multiset(row[-1] for row in actual).values()) < 500


def test_full_width_facts_are_written_only_once(spark, test_data, written):
    build_songplays(spark, str(test_data / "sf0.001"))
    assert sum("user_agent" in df.columns for df in written) == 1


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, as_if_large, configure
):
    configure({"spark.sql.adaptive.skewJoin.enabled": False})
    keys_df = skewed.select("key")
    lookup_df = spark.range(9).selectExpr("id AS key", "-id AS name")
    (hot_keys,) = find_hot_keys(keys_df, ["key"])
    joined_df = salted_join(keys_df, lookup_df, ["key"], hot_keys, "left")
    actual = collect_tuples(joined_df.withColumn("task", spark_partition_id()))
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        keys_df.join(lookup_df, "key", "left")
    )
    assert (
        len(hot_keys) == 1
        and max(to_multiset(row[2] for row in actual).values()) < 8_000
    )


def test_running_totals_match_global_window(spark, as_if_large):
    df = spark.range(500).selectExpr("id", "id * 7 % 13 AS amount")
    order_by = [desc("amount"), "id"]
    expected = df.withColumn("total", F.sum("amount").over(Window.orderBy(*order_by)))
    assert to_multiset(
        running_totals(df, order_by, total=col("amount"))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("how", "nulls_equal", "expected"),
    [
        ("inner", False, [(1, "a", "x")]),
        ("inner", True, [(1, "a", "x"), (None, "c", "y")]),
        ("left", True, [(1, "a", "x"), (2, "b", None), (None, "c", "y")]),
        ("left_semi", False, [(1, "a")]),
        ("left_anti", False, [(2, "b"), (None, "c")]),
        ("left_anti", True, [(2, "b")]),
    ],
)
def test_skew_join_results(spark, how, nulls_equal, expected):
    left = create_df(spark, "key int, mine string", [(1, "a"), (2, "b"), (None, "c")])
    right = create_df(spark, "key int, theirs string", [(1, "x"), (None, "y")])
    assert to_multiset(
        skew_join(left, right, "key", how, nulls_equal=nulls_equal)
    ) == to_multiset(expected)


def test_skew_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        skew_join(
            create_df(spark, "key int", []), create_df(spark, "key bigint", []), "key"
        )


def test_skew_join_splits_hot_key_when_plain_join_cannot(skewed, as_if_large):
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in executed_plan(skewed.join(counts_df, "key"))
    aggregated_df = (
        skew_join(skewed, counts_df, "key").groupBy("key", "count").max("payload")
    )
    assert "skew=true" in executed_plan(aggregated_df)


def test_fact_join_splits_skewed_song_key(skewed, as_if_large):
    events_df = skewed.selectExpr(
        "'NextSong' AS page",
        *(f"string(key) AS {name}" for name in ("artist", "song")),
        *(f"payload AS {name}" for name in ("ts", "userid", "level", "sessionid")),
        *(f"'' AS {name}" for name in ("location", "useragent")),
    )
    songs_df = skewed.sparkSession.range(30_000).selectExpr(
        *(
            f"string(id) AS {name}"
            for name in ("artist_name", "title", "song_id", "artist_id")
        )
    )
    assert "skew=true" in executed_plan(build_songplay_rows(events_df, songs_df))


def test_fact_counts_prune_columns_and_aggregate_before_join(
    spark, test_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    plan = physical_plan(
        Dataset(spark, str(test_data / "sf0.01")).facts.count_by("level")
    )
    scan = next(line for line in plan.splitlines() if "staging_events" in line)
    assert "EqualTo(page,NextSong)" in scan and "useragent" not in scan
    assert "partial_count" in plan.split("Join", 1)[1]


def test_tiled_join_matches_plain_join(spark):
    left = spark.range(40).selectExpr("least(id, 9) AS key", "id AS mine")
    right = spark.range(5, 60).selectExpr("least(id, 9) AS key", "id % 20 AS theirs")
    assert to_multiset(tiled_join(left, right, "key", tile_rows=4)) == to_multiset(
        left.join(right, "key")
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], ["payload"], 3, "place")
    assert "Partial" in executed_plan(top_df).split("Exchange")[1]
    assert top_df.filter("key = 0").count() == 3


def test_only_small_batches_are_broadcast(spark, monkeypatch):
    schema = "key int, ts timestamp_ntz"
    batch = batches.CheckpointedBatch.of(
        create_df(spark, schema, [(1, at()), (None, None)])
    )
    history_df = create_df(spark, "key int", [(1,), (2,), (None,)])
    assert (batch.size, batch.days) == (2, {at().date(), None})
    assert to_multiset(batch.thin_out(history_df, ["key"])) == to_multiset(
        [(1,), (None,)]
    )
    monkeypatch.setattr(batches, "MAX_BROADCAST_HASHES", 1)
    assert batch.thin_out(history_df, ["key"]) is history_df


def test_date_filter_is_exact_when_ranges_are_merged(spark):
    timestamps = [at(hours=12 * step, microseconds=-1) for step in range(200)] + [None]
    df = create_df(spark, "ts timestamp_ntz", [(ts,) for ts in timestamps])
    dates = {at(days=2 * n).date() for n in range(40)}
    expected = [(ts,) for ts in timestamps if ts and ts.date() in dates]
    assert to_multiset(df.filter(is_on_dates("ts", dates))) == to_multiset(expected)
    assert to_multiset(df.filter(is_on_dates("ts", {None}))) == to_multiset([(None,)])


def test_date_ranges_split_at_largest_gaps():
    dates = [dt.date(2025, 1, day) for day in (1, 2, 4, 20, 21)]
    assert get_covering_date_ranges(dates, limit=2) == [
        (dates[0], dates[2]),
        (dates[3], dates[4]),
    ]
