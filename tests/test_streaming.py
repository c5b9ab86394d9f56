"""Test streaming jobs with late events, duplicate events and mid-batch failures."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from playledger.sources import folders
from playledger.streaming import counts, ingest, reactions, spells
from playledger.streaming.sink import MicroBatch, run_available_now, build_table_writer
from playledger.tables import STAGING_EVENTS
from tests.support import (
    Stopped,
    create_arrow_table,
    at,
    to_multiset,
    make_event,
    log_line,
    song,
    songs_frame,
    fail_before_commit,
    collect_tuples,
    write_files,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes events to the stream source and runs a job on them.

    If ``crash_at`` is set, the job first fails before committing to that table, then restarts.
    """
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    stream_df = spark.readStream.schema(STAGING_EVENTS.ddl).parquet(str(source_dir))

    def run_job(job, *events, crash_at=None):
        file_name = f"{len(list(source_dir.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(STAGING_EVENTS, events), source_dir / file_name
        )
        if crash_at:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_available_now(
                    job(stream_df, fail_before_commit(warehouse, crash_at))
                )
        run_available_now(job(stream_df, warehouse))

    return run_job


def test_committed_but_unacknowledged_batch_is_not_written_twice(warehouse, deliver):
    def job(stream_df, warehouse):
        def append_batch(batch: MicroBatch):
            warehouse.append(STAGING_EVENTS.name, batch.rows, marks=batch.marks)
            if batch.number == 0:
                raise Stopped

        return build_table_writer(stream_df, warehouse, STAGING_EVENTS, append_batch)

    with pytest.raises(StreamingQueryException, match="Stopped"):
        deliver(job, make_event(userid="1"))
    deliver(job, make_event(userid="2"))
    assert to_multiset(
        warehouse.read(STAGING_EVENTS.name).select("userid")
    ) == to_multiset([("1",), ("2",)])


def test_log_files_and_rejects_are_ingested_exactly_once(spark, warehouse, tmp_path):
    def ingest_all(target):
        run_available_now(
            ingest.ingest_logs(
                folders.stream_log_folder(spark, log_dir, files_per_batch=1), target
            )
        )

    line = log_line(make_event())
    log_dir = write_files(tmp_path / "logs", {"2024/11/a.json": f"{line}\n{line}"})
    ingest_all(warehouse)
    later_files = {"2024/12/b.json": f"made-up junk\n\n{line}", "2020/c.json": line}
    write_files(tmp_path / "logs", later_files)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_all(fail_before_commit(warehouse, "staging_events"))
    ingest_all(warehouse)

    counts_df = warehouse.read("staging_events").groupBy("file_path").count()
    assert dict(collect_tuples(counts_df)) == {
        "2024/11/a.json": 2,
        "2024/12/b.json": 1,
        "2020/c.json": 1,
    }
    rejects_df = warehouse.rejects("staging_events").select(
        "file_path", "rejection.raw_text"
    )
    assert collect_tuples(rejects_df) == [("2024/12/b.json", "made-up junk")]


def test_small_batch_does_not_rewrite_existing_user_files(warehouse, deliver):
    deliver(ingest.track_users, *(make_event(userid=str(n**3)) for n in range(3_000)))
    files_before = set(warehouse.read("live_users").inputFiles())
    deliver(ingest.track_users, make_event(level="paid", ts=at(days=1)))
    assert files_before < set(warehouse.read("live_users").inputFiles())
    users = collect_tuples(ingest.read_live_users(warehouse))
    assert (
        len(users) == 3_000 and ("1", None, None, None, "paid", at(days=1), 2) in users
    )

    for _ in range(2):
        deliver(
            ingest.track_users, *(make_event(userid=str(n**3)) for n in range(3_000))
        )
    assert warehouse.read("live_users").count() == 3_000


def test_compaction_preserves_streamed_fact_ids(spark, warehouse, deliver, monkeypatch):
    monkeypatch.setattr("playledger.streaming.sink.BATCHES_PER_COMPACTION", 2)
    job = partial(ingest.feed_songplays, songs=songs_frame(spark, [song()]))
    deliver(job, make_event())
    deliver(
        job,
        make_event(ts=at(days=-400)),
        make_event(sessionid=None),
        crash_at="songplays",
    )
    facts_df = warehouse.read("songplays").select("songplay_id", "start_time")
    assert to_multiset(facts_df) == to_multiset([(0, at()), (1, at(days=-400))])
    assert len(warehouse.state("songplays").folders) == 1


def test_late_event_is_counted_but_does_not_overwrite_user(warehouse, deliver):
    deliver(ingest.track_users, make_event(level="free"))
    deliver(
        ingest.track_users,
        make_event(level="paid", ts=at(days=-1)),
        crash_at="live_users",
    )
    expected = [("1", None, None, None, "free", at(), 2)]
    assert collect_tuples(ingest.read_live_users(warehouse)) == expected

    warehouse.drop("live_users")
    deliver(ingest.track_users)
    assert collect_tuples(ingest.read_live_users(warehouse)) == expected


@pytest.mark.parametrize("crash_at", ["hourly_plays", "counted_plays"])
def test_hourly_counts_deduplicate_plays_and_listeners(warehouse, deliver, crash_at):
    deliver(
        counts.count_hourly_plays, make_event(), make_event(userid=None, level=None)
    )
    second_batch = [
        make_event(),
        make_event(userid=None, level=None),
        make_event(ts=at(minutes=5)),
        make_event(userid="2"),
    ]
    deliver(counts.count_hourly_plays, *second_batch, crash_at=crash_at)
    assert to_multiset(warehouse.read("hourly_plays")) == to_multiset(
        [(at(), "free", 3, 2), (at(), None, 1, 0)]
    )


def test_late_plays_update_sliding_window_chart(spark, warehouse, deliver):
    songs_df = songs_frame(spark, [song(), song(artist_id="AR2", artist_name="Bo")])
    job = partial(counts.count_artist_panes, songs=songs_df)
    deliver(job, make_event())
    deliver(
        job, *[make_event(artist="Bo", ts=at(hours=-13))] * 2, crash_at="artist_panes"
    )
    chart_df = counts.build_sliding_chart(warehouse.read("artist_panes"), size=1)
    assert to_multiset(chart_df) == to_multiset(
        (at(hours=hours), 1, *(("AR2", 2) if hours <= -18 else ("AR1", 1)))
        for hours in range(-36, 1, 6)
    )


def test_late_play_merges_session_windows_ending_on_different_days(warehouse, deliver):
    multi_day_plays = [make_event(ts=at(minutes=30 * step)) for step in range(2, 200)]
    isolated_play = make_event(ts=at(minutes=-30, milliseconds=-1))
    deliver(spells.track_spells, isolated_play, make_event(), *multi_day_plays)
    assert warehouse.read("listening_spells").count() == 3

    deliver(
        spells.track_spells, make_event(ts=at(minutes=30)), crash_at="listening_spells"
    )
    assert to_multiset(
        warehouse.read("listening_spells").drop("end_date")
    ) == to_multiset(
        [
            ("1", isolated_play["ts"], isolated_play["ts"], 1),
            ("1", at(), multi_day_plays[-1]["ts"], 200),
        ]
    )


@pytest.mark.parametrize("crash_at", ["play_reactions", "session_plays"])
def test_reaction_matches_play_across_midnight_in_either_arrival_order(
    warehouse, deliver, crash_at
):
    played_at = at(hours=11, minutes=55)
    liked_at = at(hours=12, minutes=5)
    deliver(
        reactions.track_reactions,
        make_event(userid="waits", page="Like", ts=liked_at),
        make_event(userid="early", ts=played_at),
        make_event(userid="quiet", ts=played_at),
        make_event(userid="quiet", page="Like", ts=liked_at),
    )
    deliver(
        reactions.track_reactions,
        make_event(userid="waits", ts=played_at),
        crash_at=crash_at,
    )
    out_of_window_ts = at(hours=12, minutes=5, milliseconds=1)
    likes = (
        make_event(userid="early", page="Like", ts=ts)
        for ts in (liked_at, out_of_window_ts)
    )
    deliver(reactions.track_reactions, *likes)

    reactions_df = warehouse.read("play_reactions").select(
        "user_id", "reacted_at", "played_at"
    )
    attributed = [
        (user_id, liked_at, played_at) for user_id in ("waits", "early", "quiet")
    ]
    assert to_multiset(reactions_df) == to_multiset(
        [*attributed, ("early", out_of_window_ts, None)]
    )
