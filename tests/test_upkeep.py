"""Test compaction and account erasure.

Both must preserve unaffected rows, recover from failures, and delete only their own files.
"""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from playledger.plans import incremental, upkeep
from playledger.plans.loader import Loader
from playledger.tables import SONGPLAYS
from playledger.warehouse import Warehouse
from tests.support import (
    Stopped,
    at,
    to_multiset,
    make_event,
    events_frame,
    create_staged_facts,
    create_df,
    log_line,
    song,
    songs_frame,
    fail_before_commit,
    collect_tuples,
)

RAW_SCHEMA = "file_path string, raw_text string"


def test_compaction_writes_few_sorted_files_and_preserves_rows(spark, warehouse):
    catalog = [song(artist_id=name, artist_name=name) for name in "ABCDE"]
    warehouse.create(SONGPLAYS)
    for batch_index in range(3):
        plays = [
            make_event(artist="AAAABCDE"[n % 8], ts=at(minutes=n // 3 + batch_index))
            for n in range(80)
        ]
        warehouse.append("songplays", create_staged_facts(spark, plays, catalog).rows)
    rows_before = to_multiset(warehouse.read("songplays"))

    with pytest.raises(Stopped):
        upkeep.compact_facts(fail_before_commit(warehouse, "songplays"))
    assert to_multiset(warehouse.read("songplays")) == rows_before
    orphaned_folders = warehouse.retired_folders("songplays")
    for _ in range(2):
        assert upkeep.compact_facts(warehouse, file_rows=25) == orphaned_folders
    assert warehouse.retired_folders("songplays") == orphaned_folders

    rows_with_positions = sorted(
        collect_tuples(upkeep.read_facts_with_file_positions(warehouse)),
        key=lambda row: row[-3:],
    )
    assert to_multiset(row[:-3] for row in rows_with_positions) == rows_before
    buckets = defaultdict(list)
    for row in rows_with_positions:
        buckets[row[-3]].append(row)
    for rows in buckets.values():
        start_times = [row[1] for row in rows]
        rows_per_file = Counter(row[-2] for row in rows)
        assert start_times == sorted(start_times)
        assert max(rows_per_file.values()) <= 25 and len(rows_per_file) <= 2 * -(
            -len(rows) // 25
        )
    assert warehouse.state("songplays").next_id == 240


def test_erasure_resumes_after_failure_and_incremental_loads_continue(
    spark, warehouse, tmp_path
):
    closed_account = {"userid": "closer", "firstname": "Closer"}
    retained_events = [
        make_event(),
        make_event(userid=""),
        make_event(userid=None),
        make_event(userid="", page="CloseAccount"),
    ]
    erased_event_overrides = [
        {},
        {"sessionid": None},
        {"song": "Beta"},
        {"page": "CloseAccount", "ts": None},
    ]
    events_df = events_frame(
        spark,
        retained_events
        + [
            make_event(**closed_account, **overrides)
            for overrides in erased_event_overrides
        ],
    )
    loader = Loader(warehouse)
    loader.stage(events_df, songs_frame(spark, [song()]))
    loader.fill_star_from_staging()
    # This line is deliberately truncated after the user ID.
    incremental.apply_delivery(
        warehouse, create_df(spark, RAW_SCHEMA, [("a", '{"userId": "closer", "pa')])
    )
    expected_facts = to_multiset(
        warehouse.read("songplays").filter("user_id <> 'closer'")
    )

    with pytest.raises(Stopped):
        upkeep.erase_accounts(fail_before_commit(warehouse, "users"))
    assert upkeep.erase_accounts(Warehouse(spark, warehouse.root.location))
    table_states = list(map(warehouse.state, warehouse.tables()))
    upkeep.erase_accounts(warehouse)
    assert list(map(warehouse.state, warehouse.tables())) == table_states

    assert to_multiset(warehouse.read("songplays")) == expected_facts
    assert to_multiset(warehouse.read("staging_events")) == to_multiset(
        events_frame(spark, retained_events)
    )
    for path in (tmp_path / "warehouse").rglob("*.parquet"):
        assert "closer" not in str(pq.ParquetFile(path).read().to_pylist())

    logs_df = create_df(spark, RAW_SCHEMA, [("b", log_line(make_event(ts=at(days=1))))])
    song_json = (
        '{"song_id": "SO2", "artist_id": "AR1", "title": "Beta", "artist_name": "Ann"}'
    )
    inserted_df = incremental.apply_delivery(
        warehouse, logs_df, create_df(spark, RAW_SCHEMA, [("c", song_json)])
    )
    assert collect_tuples(inserted_df.select("songplay_id", "user_id")) == [(3, "1")]
