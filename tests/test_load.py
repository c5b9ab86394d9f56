"""End-to-end batch load tests, from files to reports, on synthetic data with hand-computed results."""

import datetime as dt
import json

import pytest

from playledger import cli
from playledger.plans import star_tables
from playledger.plans.loader import Loader, Sources, choose_bucket_count
from playledger.quality.star import (
    bucket_balance,
    measure_bucket_skew,
    star_load_rejects,
)
from playledger.reports import plays
from playledger.sources.manifest import EVENT_KEYS, Manifest
from playledger.star import keyed
from playledger.tables import ARTISTS, SONGPLAYS
from playledger.warehouse import RefusedWriteError, Warehouse
from tests.support import (
    to_multiset,
    make_event,
    events_frame,
    executed_plan,
    log_line,
    song,
    songs_frame,
    collect_tuples,
    write_files,
)

SUNDAY = dt.datetime(2018, 11, 11)
END_OF_SATURDAY = SUNDAY - dt.timedelta(milliseconds=1)
NEW_YEARS_EVE = dt.datetime(2018, 12, 31)

SONGS = [
    song(artist_location="Oslo"),
    song(song_id="SO2", artist_location="Oslo", year=0),
    song(song_id="SO3", title="Beta", artist_id="AR2", artist_name="Bo"),
    song(song_id="SO4", title="Gamma", artist_id="AR2", artist_name="Bo feat. Cy"),
    song(song_id="SO5", title="Delta", artist_id="AR3", artist_location="Rome"),
]
EVENTS = [
    make_event(ts=END_OF_SATURDAY),
    make_event(ts=SUNDAY, level="paid", song="Beta", artist="Bo"),
    make_event(ts=END_OF_SATURDAY, userid="2", page="Home", song=None, artist=None),
    make_event(
        ts=SUNDAY.replace(second=1), userid="", page="Login", song=None, artist=None
    ),
    make_event(ts=SUNDAY.replace(second=2), userid="2", song="alpha"),
    make_event(
        ts=SUNDAY.replace(second=3), userid="2", page="Home", song="Beta", artist="Bo"
    ),
    make_event(ts=NEW_YEARS_EVE, userid="2", song="Delta"),
]
EXPECTED_ROW_COUNTS = {"songplays": 4, "users": 4, "songs": 5, "artists": 4, "time": 7}


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    lines = [*map(log_line, EVENTS), "", '{"artist": "cut off on purp']
    log_files = {
        "2018/11/a.json": "\n".join(lines[:4]),
        "2018/12/b.json": "\n".join(lines[4:]),
    }
    song_files = {
        f"A/B/{n}/TR{n}.json": json.dumps(row, indent=n) for n, row in enumerate(SONGS)
    }
    root = tmp_path_factory.mktemp("delivery")
    return Sources(
        write_files(root / "logs", log_files), write_files(root / "songs", song_files)
    )


@pytest.fixture(scope="module")
def loaded(spark, sources, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    Loader(warehouse).run(sources)
    return warehouse


def test_calendar_fields_and_placeholders(loaded):
    time_row_counts = to_multiset(loaded.read("time"))
    assert time_row_counts[END_OF_SATURDAY, 23, 10, 45, 11, 2018, "6"] == 2
    assert time_row_counts[SUNDAY, 0, 11, 45, 11, 2018, "0"] == 1
    assert time_row_counts[NEW_YEARS_EVE, 0, 31, 1, 12, 2018, "1"] == 1
    assert ("SO2", "Alpha", "AR1", "0", 200.0) in collect_tuples(loaded.read("songs"))


def test_reports_run_on_persisted_warehouse(spark, loaded):
    root = loaded.root.location
    top_artists_df = plays.top_artists(spark, root)
    assert collect_tuples(top_artists_df) == [
        ("Ann", 2),
        ("Ann", 1),
        ("Bo", 1),
        ("Bo feat. Cy", 1),
    ]
    assert not any("staging_" in path for path in top_artists_df.inputFiles())
    assert dict(collect_tuples(plays.plays_by_level(spark, root))) == {
        "free": 3,
        "paid": 1,
    }
    assert plays.plays_on_weekday(spark, root).count() == 4
    keyed_time_df = keyed.time_by_key(spark, root)
    assert plays.join_weekday(loaded.read("songplays"), keyed_time_df, 6).count() == 2


def test_adjacent_time_ranges_are_disjoint_and_pushed_down(loaded):
    earlier_df = star_tables.read_plays_between(loaded, END_OF_SATURDAY, SUNDAY)
    later_df = star_tables.read_plays_between(loaded, SUNDAY, NEW_YEARS_EVE)
    assert (earlier_df.count(), later_df.count()) == (2, 1)
    assert "GreaterThanOrEqual(start_time" in executed_plan(later_df)


def test_artist_summary_joins_three_tables_without_a_shuffle(loaded, as_if_large):
    summary_df = star_tables.summarise_artists(loaded)
    assert "Exchange" not in executed_plan(summary_df)
    assert to_multiset(summary_df) == to_multiset(
        [("AR1", 1, 2, 2, 2), ("AR2", 2, 2, 1, 1), ("AR3", 1, 1, 1, 1)]
    )


def test_top_artists_on_persisted_warehouse_shuffles_only_to_sort(
    spark, loaded, as_if_large
):
    assert "hashpartitioning" not in executed_plan(
        plays.top_artists(spark, loaded.root.location)
    )


def test_bucket_skew_report_matches_artist_hash_buckets(loaded):
    num_buckets = loaded.state("songplays").buckets
    for spec in (SONGPLAYS, ARTISTS):
        df = loaded.read(spec.name).selectExpr(
            f"pmod(hash(artist_id), {num_buckets})", "artist_id"
        )
        counts_by_bucket = {}
        for (bucket, artist_id), row_count in sorted(to_multiset(df).items()):
            counts_by_bucket.setdefault(bucket, {})[artist_id] = row_count
        assert to_multiset(measure_bucket_skew(loaded, spec)) == to_multiset(
            (
                spec.name,
                bucket,
                sum(counts.values()),
                len(counts),
                max(counts, key=counts.get),
                max(counts.values()),
            )
            for bucket, counts in counts_by_bucket.items()
        )


def test_bucket_count_scales_with_staged_bytes(spark, test_data, monkeypatch):
    monkeypatch.setattr("playledger.plans.loader.STAGED_BYTES_PER_BUCKET", 100_000)
    path = test_data / "sf0.1/staging_events.parquet"
    num_buckets = choose_bucket_count(spark.read.parquet(str(path)))
    assert (
        num_buckets.bit_count() == 1
        and num_buckets / 2 <= path.stat().st_size / 100_000 < num_buckets
    )


def test_strict_load_rejects_entire_folder_on_malformed_line(warehouse, sources):
    with pytest.raises(RefusedWriteError, match="staging_events.*malformed"):
        Loader(warehouse, strict=True).run(sources)
    assert warehouse.read("staging_events").isEmpty() and not warehouse.exists(
        "songplays"
    )


def test_strict_star_load_rejects_tables_independently(spark, warehouse):
    songs_df = songs_frame(spark, SONGS)
    star_tables.load_star_strict(warehouse, events_frame(spark, EVENTS[:1]), songs_df)
    events_with_null_ts_df = events_frame(spark, [*EVENTS, make_event(ts=None)])
    assert collect_tuples(
        star_tables.load_star_strict(warehouse, events_with_null_ts_df, songs_df)
    ) == [
        ("songplays", 6, 2, True, 2),
        ("users", 4, 0, False, 4),
        ("songs", 5, 0, False, 5),
        ("artists", 4, 0, False, 4),
        ("time", 8, 1, True, 1),
    ]


def test_cli_commands_run_independently_on_shared_warehouse(
    spark, sources, tmp_path, capsys
):
    remapped_keys = ["userId" if key == "level" else key for key in EVENT_KEYS]
    (tmp_path / "paths.json").write_text(Manifest.of_keys(remapped_keys).to_json())
    root = str(tmp_path / "warehouse")
    output = str(tmp_path / "levels")
    warehouse_args = ["--warehouse", root]
    load_args = [
        "load",
        *warehouse_args,
        "--logs",
        sources.log_root,
        "--songs",
        sources.song_root,
    ]

    assert cli.main(["counts", *warehouse_args]) == 1
    assert cli.main(["reset", *warehouse_args]) == 0
    assert cli.main([*load_args, "--manifest", str(tmp_path / "paths.json")]) == 0
    assert cli.main(["counts", *warehouse_args]) == 0
    assert (
        cli.main(["query", "plays_by_level", "--data", root, "--output", output]) == 0
    )
    assert cli.main(["list"]) == 0

    captured = capsys.readouterr()
    assert "no table songplays" in captured.err
    assert "staging_events: 7 stored, 1 rejected" in captured.out
    assert (
        "|songplays |4" in captured.out
        and "top_artists: All played artists" in captured.out
    )
    assert dict(collect_tuples(spark.read.parquet(output))) == {"1": 3, "2": 1}
