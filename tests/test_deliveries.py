"""Tests that upserts and incremental loads are idempotent and safe to interrupt between commits."""

import json

import pytest

from playledger.plans import daily_summary, merges
from playledger.plans.incremental import (
    apply_delivery,
    sync_pending_plays,
    unseen_events,
)
from playledger.plans.loader import Loader, get_staging_marks
from playledger.sources.dataset import Dataset
from playledger.tables import ARTISTS, SONGS, TIME, USERS
from playledger.warehouse import RefusedWriteError
from tests.support import (
    at,
    to_multiset,
    make_event,
    events_frame,
    create_df,
    log_line,
    physical_plan,
    song,
    songs_frame,
    collect_tuples,
    write_dataset,
)

RAW_SCHEMA = "file_path string, raw_text string"


def read_songplay_song_ids(warehouse):
    return sorted(
        collect_tuples(warehouse.read("songplays").select("songplay_id", "song_id"))
    )


@pytest.mark.parametrize(
    ("upsert", "build", "stored", "delivered", "expected"),
    [
        (
            merges.upsert_users,
            events_frame,
            [make_event(), make_event(userid="2")],
            [
                make_event(ts=at(days=-1), level="paid"),
                make_event(userid="2", level="paid"),
                make_event(userid="3"),
            ],
            [
                ("1", None, None, None, "free", at(), "kept"),
                ("2", None, None, None, "paid", at(), "updated"),
                ("3", None, None, None, "free", at(), "inserted"),
            ],
        ),
        (
            merges.upsert_songs,
            songs_frame,
            [song(), song(song_id="SO2", year=999), song(song_id="SO2", year=2000)],
            [song(title=None, year=0), song(song_id="SO3", artist_id=None)],
            [
                ("SO1", None, "AR1", "0", 200.0, "updated"),
                ("SO2", "Alpha", "AR1", "2000", 200.0, "kept"),
            ],
        ),
        (
            merges.upsert_artists,
            songs_frame,
            [song(artist_location="Oslo", artist_latitude=1.0, artist_longitude=2.0)],
            [song(artist_name="Anne", artist_location="", artist_latitude=9.0)],
            [("AR1", "Anne", "Oslo", 1.0, 2.0, "updated")],
        ),
    ],
    ids=["users", "songs", "artists"],
)
def test_upsert_is_idempotent(
    spark, warehouse, upsert, build, stored, delivered, expected
):
    upsert(warehouse, build(spark, stored))
    assert to_multiset(upsert(warehouse, build(spark, delivered))) == to_multiset(
        expected
    )
    expected_on_rerun = [(*row[:-1], "kept") for row in expected]
    (table,) = warehouse.tables()
    rows_before = to_multiset(warehouse.read(table))
    rerun_df = upsert(warehouse, build(spark, delivered))
    assert to_multiset(rerun_df) == to_multiset(
        expected_on_rerun
    ) and "Join" not in physical_plan(rerun_df)
    assert to_multiset(warehouse.read(table)) == rows_before


@pytest.fixture
def loaded(spark, warehouse):
    """Load a warehouse with a play of Alpha, a null-timestamp play and two unmatched plays."""
    events = [
        make_event(),
        make_event(ts=None),
        make_play_event("Beta", -1),
        make_play_event("Gamma", -2),
    ]
    loader = Loader(warehouse)
    loader.stage(events_frame(spark, events), songs_frame(spark, [song()]))
    loader.fill_star_from_staging()
    return warehouse


def make_play_event(title, day_offset):
    return make_event(song=title, artist="Bo", userid=title, ts=at(days=day_offset))


def log_lines(spark, *events):
    lines = [*map(log_line, events), "made-up junk"]
    return create_df(spark, RAW_SCHEMA, [("2024/11/a.json", line) for line in lines])


def song_files(spark, title):
    song_record = song(song_id=title, title=title, artist_id="AR2", artist_name="Bo")
    records = [
        song_record,
        {**song_record, "year": 1999},
        song(),
        song(song_id=None),
        [],
    ]
    return create_df(
        spark, RAW_SCHEMA, [(f"{n}.json", json.dumps(x)) for n, x in enumerate(records)]
    )


def assert_no_orphans(warehouse):
    facts = warehouse.read("songplays").toArrow()
    for spec in (USERS, SONGS, ARTISTS, TIME):
        dimension_keys_df = warehouse.read(spec.name).select(*spec.key)
        assert set(collect_tuples(facts.select(spec.key))) <= set(
            collect_tuples(dimension_keys_df)
        )


def test_delivery_prunes_date_partitions_and_supports_strict_mode(spark, loaded):
    delivery_df = events_frame(
        spark, [make_event(), make_event(ts=None), make_event(ts=at(days=-1461))]
    )
    scanned_files = [
        path
        for path in unseen_events(loaded, delivery_df).inputFiles()
        if "staging" in path
    ]
    assert {path.split("/")[-2] for path in scanned_files} == {
        "part=2024-11-09",
        "part=null",
    }
    single_day_df = Dataset(spark, loaded.root.location).events_on([at().date()])
    assert len(single_day_df.inputFiles()) == 1

    marks_before = get_staging_marks(loaded)
    valid_songs_df = song_files(spark, "Beta").filter("raw_text <> '[]'")
    with pytest.raises(
        RefusedWriteError, match="staging_events refused: 1 of 2 .*malformed"
    ):
        apply_delivery(
            loaded,
            log_lines(spark, make_play_event("Beta", 1)),
            valid_songs_df,
            strict=True,
        )
    assert get_staging_marks(loaded) == marks_before


def test_summary_refresh_rewrites_only_affected_partitions(spark, warehouse, tmp_path):
    events = [make_event(ts=at(days=day)) for day in range(3)]
    history = Dataset(spark, write_dataset(tmp_path / "history", staging_events=events))
    delivery_df = events_frame(
        spark,
        [make_event(), make_event(userid="2"), make_event(ts=at(days=5), userid="")],
    )
    daily_summary.rebuild_summary(warehouse, history.events)
    unaffected_dates = [at(days=1).date(), at(days=2).date()]
    files_before = set(warehouse.read("daily_plays", unaffected_dates).inputFiles())

    for _ in range(2):
        affected_dates = daily_summary.refresh_summary(warehouse, history, delivery_df)
        assert affected_dates == {at().date(), at(days=5).date()}
        assert to_multiset(warehouse.read("daily_plays")) == to_multiset(
            (at(days=day).date(), "free", plays, listeners)
            for day, plays, listeners in [(0, 2, 2), (1, 1, 1), (2, 1, 1), (5, 1, 0)]
        )
    assert (
        set(warehouse.read("daily_plays", unaffected_dates).inputFiles())
        == files_before
    )
