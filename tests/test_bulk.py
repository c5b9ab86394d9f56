"""Tests that batched shuffles and dictionary encoding leave the results of large loads unchanged."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from playledger.operators.batches import CheckpointedBatch
from playledger.operators.bundles import batched_shuffle_join, colocate_by_key
from playledger.operators.codebook import DictionaryEncoder
from playledger.operators.joins import find_hot_keys
from playledger.operators.repeats import distinct_wide_rows
from playledger.plans import incremental, star_tables, upkeep
from playledger.plans.loader import Loader
from playledger.reports.sessions import session_summary
from playledger.sources.dataset import Dataset
from playledger.statements import load_statement
from playledger.tables import SONGPLAYS, STAR_TABLES
from playledger.warehouse import RefusedWriteError
from tests.awkward import write_edge_case_dataset
from tests.support import (
    assert_tables_equal,
    to_multiset,
    make_event,
    create_df,
    physical_plan,
    run_sql,
    song,
    collect_tuples,
    write_dataset,
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


def get_plans_with_columns(written_dfs, *columns):
    return [physical_plan(df) for df in written_dfs if set(columns) <= set(df.columns)]


def test_dictionary_encoding_uses_short_codes_and_round_trips(spark, as_if_bulky):
    values = ["a long and frequent text"] * 9 + [
        None,
        "",
        "0",
        "1",
        "=",
        "=0",
        "é",
        "x" * 600,
    ]
    df = create_df(spark, "a string, b string", zip(values, reversed(values)))
    encoder = DictionaryEncoder(df, ["a", "b"])
    encoded_df = encoder.encode(df, ["a", "b"])
    assert to_multiset(encoded_df.select("a"))[("0",)] == 9
    assert to_multiset(encoder.decode(encoded_df, ["a", "b"])) == to_multiset(df)


def test_colocate_by_key_keeps_small_groups_together_and_splits_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr("playledger.operators.bundles.TASK_ROWS", 100)
    df = spark.range(2000).selectExpr("string(least(id div 5, 40)) AS key", "id")
    actual = collect_tuples(
        colocate_by_key(df, "key", "id").withColumn("task", spark_partition_id())
    )
    assert to_multiset(row[:2] for row in actual) == to_multiset(df)
    assert (
        len({(key, partition_id) for key, _, partition_id in actual if key != "40"})
        == 40
    )
    assert max(to_multiset(partition_id for *_, partition_id in actual).values()) < 200


def test_bulk_load_uses_batched_shuffle_and_joins_once(
    spark, test_data, as_if_bulky, written
):
    data_dir = str(test_data / "sf0.001")
    data = Dataset(spark, data_dir)
    warehouse = incremental.copy_warehouse(data, SONGPLAYS)
    (staging_plan,) = get_plans_with_columns(written, "useragent")
    assert "unbundle" in staging_plan and "REBALANCE" not in staging_plan
    assert sum("NextSong" in plan for plan in get_plans_with_columns(written)) == 1

    assert to_multiset(warehouse.read("staging_events")) == to_multiset(data.events)
    facts = warehouse.read("songplays").toArrow()
    assert_tables_equal(
        facts.drop_columns("songplay_id"), run_sql(data_dir, load_statement("facts"))
    )
    assert sorted(facts["songplay_id"].to_pylist()) == list(range(len(facts)))


def test_large_deliveries_are_prefiltered_and_produce_same_facts(
    spark, awkward, as_if_bulky, large_lookups, monkeypatch, written
):
    monkeypatch.setattr("playledger.operators.batches.MAX_BROADCAST_HASHES", 0)
    actual = incremental.apply_deliveries(spark, awkward).drop("songplay_id").toArrow()
    assert_tables_equal(actual, run_sql(awkward, load_statement("facts_by_delivery")))
    _, *delivery_plans = get_plans_with_columns(written, "useragent", "part")
    assert len(delivery_plans) == 2 and all("bit_or" in plan for plan in delivery_plans)


def test_history_is_prefiltered_when_batch_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("playledger.operators.batches.MAX_BROADCAST_HASHES", 0)
    batch = CheckpointedBatch(
        create_df(spark, "key bigint", [(1,), (None,)]), 2, frozenset()
    )
    history_df = create_df(spark, "key bigint", [(n,) for n in [None, 1, *range(50)]])
    assert to_multiset(batch.sieve(history_df, ["key"])) == to_multiset(
        [(None,), (1,), (1,)]
    )


def test_pending_plays_sync_shuffles_only_unmatched_plays(
    spark, tmp_path, large_lookups, written
):
    unmatched_keys = [
        ("Beta", "Ann"),
        ("Beta", "Ann"),
        (None, "Ann"),
        ("Alpha", None),
        (None, None),
    ]
    events = [
        make_event(),
        *(make_event(song=title, artist=artist) for title, artist in unmatched_keys),
    ]
    songs = [song(), song(title=None)]
    data_dir = write_dataset(tmp_path, staging_events=events, staging_songs=songs)
    warehouse = incremental.copy_warehouse(Dataset(spark, data_dir), SONGPLAYS)
    incremental.sync_pending_plays(warehouse)
    assert to_multiset(
        warehouse.read("waiting_plays").select("title", "artist_name")
    ) == to_multiset(unmatched_keys)
    (pending_plan,) = get_plans_with_columns(written, "user_agent", "title")
    assert "bit_or" in pending_plan


def test_bulk_erasure_rewrites_staging_with_batched_shuffle(
    spark, tmp_path, as_if_bulky, written
):
    events = [
        make_event(page="CloseAccount", ts=None),
        make_event(),
        make_event(userid="2"),
        make_event(userid=None),
    ]
    data_dir = write_dataset(tmp_path, staging_events=events, staging_songs=[song()])
    actual = upkeep.erase_closed_accounts(spark, data_dir).toArrow()
    assert_tables_equal(
        actual, run_sql(data_dir, load_statement("erase_closed_accounts"))
    )
    _, rewrite_plan = get_plans_with_columns(written, "useragent")
    assert "unbundle" in rewrite_plan and "REBALANCE" not in rewrite_plan


def test_backfill_prefilters_pending_plays_before_shuffle(spark, awkward, written):
    actual = incremental.late_catalog_backfill(spark, awkward).toArrow()
    assert_tables_equal(
        actual, run_sql(awkward, load_statement("late_catalog_backfill"))
    )
    _, backfill_plan = get_plans_with_columns(written, "songplay_id")
    assert "bit_or" in backfill_plan


def test_strict_bulk_load_joins_once_and_keeps_existing_facts_on_rejection(
    spark, tmp_path, warehouse, as_if_bulky, written
):
    events = [make_event(location="Here", useragent="0"), make_event(sessionid=None)]
    data_dir = write_dataset(
        tmp_path / "data", staging_events=events, staging_songs=[song()]
    )
    data = Dataset(spark, data_dir)
    star_tables.load_star_strict(
        warehouse, data.events.dropna(subset="sessionid"), data.songs
    )
    written.clear()
    report = star_tables.load_star_strict(warehouse, data.events, data.songs)
    assert ("songplays", 2, 1, True, 1) in collect_tuples(report)
    assert collect_tuples(
        warehouse.read("songplays").select("location", "user_agent")
    ) == [("Here", "0")]
    assert sum("NextSong" in plan for plan in get_plans_with_columns(written)) == 1


def test_rejected_writes_report_violations_and_leave_no_files(
    spark, tmp_path, warehouse, as_if_bulky
):
    events = [
        make_event(),
        make_event(ts=None, sessionid=None),
        make_event(userid=None),
    ]
    songs = [song(), song(artist_id=None)]
    data_dir = write_dataset(
        tmp_path / "data", staging_events=events, staging_songs=songs
    )
    data = Dataset(spark, data_dir)
    expected = {
        "songplays": (6, 5, ["artist_id", "start_time", "user_id"]),
        "users": (2, 1, ["user_id"]),
        "songs": (2, 1, ["artist_id"]),
        "artists": (2, 1, ["artist_id"]),
        "time": (3, 1, ["start_time"]),
    }
    for spec in STAR_TABLES:
        with pytest.raises(RefusedWriteError, match=f"{spec.name} refused") as exc_info:
            Loader(warehouse, strict=True).fill_star(data.events, data.songs, [spec])
        report = exc_info.value.report
        null_columns = [
            violation.removeprefix("required_null in ") for violation in report.faults
        ]
        assert (report.offered_rows, report.rejected_rows, null_columns) == expected[
            spec.name
        ]
        assert warehouse.retired_folders(spec.name) == []


def test_songplays_use_batched_join_for_large_catalog(
    spark, awkward, as_if_bulky, as_if_large, written
):
    facts = star_tables.build_songplays(spark, awkward).toArrow()
    assert_tables_equal(
        facts.drop_columns("songplay_id"), run_sql(awkward, load_statement("facts"))
    )
    (join_plan,) = (
        plan for plan in get_plans_with_columns(written) if "NextSong" in plan
    )
    assert "pair_up" in join_plan


def test_batched_join_matches_inner_join_on_duplicate_null_and_unmatched_keys(spark):
    edge_case_keys = [
        ("a", "bc"),
        ("ab", "c"),
        ("", ""),
        ("é", "c"),
        (None, "c"),
        ("a", None),
    ]
    duplicate_keys = [("x", "y")] * 150

    def create_join_input(value_column, keys):
        rows = [(*key, index or None) for index, key in enumerate(keys)]
        return create_df(spark, f"a string, b string, {value_column} int", rows)

    left_df = create_join_input("m", [*edge_case_keys, ("A", "bc"), *duplicate_keys])
    right_df = create_join_input(
        "n", [*edge_case_keys, *edge_case_keys, *duplicate_keys]
    )
    unmatched_df = create_join_input("n", [("x", str(n)) for n in range(100)])
    for lhs, rhs in (
        (left_df, right_df),
        (left_df, unmatched_df),
        (unmatched_df, left_df.limit(1)),
    ):
        assert to_multiset(batched_shuffle_join(lhs, rhs, ["a", "b"])) == to_multiset(
            lhs.join(rhs, ["a", "b"])
        )


def test_batched_join_spreads_hot_key_across_partitions(spark, as_if_large):
    left_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 4 = 0, id, 0) AS key", "xxhash64(id) a"
    )
    right_df = spark.range(40_000).selectExpr("id AS key", "-id AS b")
    (hot_keys,) = find_hot_keys(left_df, ["key"])
    actual = collect_tuples(
        batched_shuffle_join(left_df, right_df, ["key"], hot_keys).select(
            "*", spark_partition_id()
        )
    )
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        left_df.join(right_df, "key")
    )
    assert (
        max(to_multiset(partition_id for *_, partition_id in actual).values()) < 10_000
    )


def test_batched_join_falls_back_to_native_join_for_oversized_table(spark, monkeypatch):
    monkeypatch.setattr("playledger.operators.bundles.HELD_ROWS", 1)
    df = spark.range(3000)
    joined_df = batched_shuffle_join(df, df.withColumn("b", -col("id")), ["id"])
    assert "pair_up" not in physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset((n, -n) for n in range(3000))


def test_batched_join_matches_native_join_on_mixed_type_and_nan_keys(spark):
    for key_exprs in (["int(id)", "id"], ["double('nan')"] * 2):
        left_df, right_df = (
            spark.range(50).selectExpr(f"{key_expr} AS key") for key_expr in key_exprs
        )
        assert (
            batched_shuffle_join(left_df, right_df, ["key"]).count()
            == left_df.join(right_df, "key").count()
        )


def test_bulk_session_summary_repartitions_before_aggregating(
    spark, awkward, as_if_bulky
):
    summary_df = session_summary(spark, awkward)
    assert (
        "REPARTITION_BY_NUM"
        in physical_plan(summary_df).split("FileScan")[0].split("Aggregate")[-1]
    )
    assert_tables_equal(
        summary_df.toArrow(), run_sql(awkward, load_statement("session_summary"))
    )


def test_distinct_wide_rows_deduplicates_hot_and_rare_keys(spark, as_if_bulky):
    df = spark.range(20_000).selectExpr(
        "nullif(least(id div 2, 900), 7) AS key", "id % 4 div 3"
    )
    assert to_multiset(distinct_wide_rows(df, ["key"])) == to_multiset(df.distinct())
