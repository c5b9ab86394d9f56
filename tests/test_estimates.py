"""Tests that sketch-based estimates stay within their documented error bounds."""

import math

import pytest

from playledger.reports import estimates
from playledger.statements import load_statement
from tests.awkward import write_edge_case_dataset
from tests.support import run_sql, collect_tuples


@pytest.fixture(scope="module", params=["usual", "awkward"])
def data(request, test_data, tmp_path_factory):
    if request.param == "usual":
        return str(test_data / "sf0.1")
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


def test_approx_listener_counts_are_within_five_percent(spark, data):
    sql = f"""
        SELECT artist_id, period, count(*), count(DISTINCT user_id)
        FROM ({load_statement("facts")}), unnest([strftime(start_time, '%Y-%m'), 'all']) periods(period)
        WHERE user_id <> '' GROUP BY ALL ORDER BY ALL
    """
    actual = sorted(collect_tuples(estimates.approx_artist_listeners(spark, data)))
    for estimate, exact in zip(actual, collect_tuples(run_sql(data, sql)), strict=True):
        assert estimate == (*exact[:3], pytest.approx(exact[3], rel=0.05, abs=2))


def test_percentile_rank_error_is_within_half_a_percent(spark, data):
    sql = """
        SELECT week, list(seconds ORDER BY seconds) FROM (
            SELECT CAST(date_trunc('week', min(ts)) AS DATE) AS week,
                   (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
            FROM staging_events WHERE userid <> '' AND sessionid IS NOT NULL AND ts IS NOT NULL
            GROUP BY userid, sessionid
        ) GROUP BY week
    """
    durations_by_week = dict(collect_tuples(run_sql(data, sql)))
    actual = collect_tuples(estimates.approx_session_percentiles(spark, data))
    assert sorted(row[:2] for row in actual) == [
        (w, p) for w in sorted(durations_by_week) for p in (50, 90, 99)
    ]
    for week, percentile, count, seconds in actual:
        low, high = (
            math.ceil(count * (percentile + margin) / 100) - 1 for margin in (-0.5, 0.5)
        )
        assert (
            count == len(durations_by_week[week])
            and durations_by_week[week][low] <= seconds <= durations_by_week[week][high]
        )


def assert_heavy_hitter_songs(events_df):
    plays_df = events_df.filter("page = 'NextSong'").dropna(subset=["artist", "song"])
    exact_counts = {
        row[:2]: row[2]
        for row in collect_tuples(plays_df.groupBy("artist", "song").count())
    }
    total = sum(exact_counts.values())
    actual = collect_tuples(estimates.estimate_heavy_hitters(events_df))
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for artist, song, estimate, total_plays in actual:
        assert total_plays == total and exact_counts[artist, song] >= 0.001 * total
        assert abs(estimate - exact_counts[artist, song]) <= 0.0005 * total


def test_finds_all_heavy_hitters_within_error_bound(spark, data):
    assert_heavy_hitter_songs(spark.read.parquet(f"{data}/staging_events.parquet"))


def test_finds_heavy_hitters_after_merging_many_saturated_sketches(spark, monkeypatch):
    monkeypatch.setattr(estimates, "TASKS_PER_SKETCH_MERGE", 4)
    title_expr = "IF(id % 5 = 0, concat('hit 😀', id % 500), string(id)) AS song"
    events_df = spark.range(400_000, numPartitions=16)
    assert_heavy_hitter_songs(
        events_df.selectExpr("'NextSong' AS page", "'Ann' AS artist", title_expr)
    )
