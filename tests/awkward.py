"""Generate a small synthetic dataset of edge cases.

Values are drawn from short lists, so ties, duplicates and nulls occur in every combination. One
skewed session holds a third of the events, and timestamps fall around hour, day, week and year
boundaries and a daylight-saving gap. The malformed JSON records are intentional.
"""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path
from random import Random

from tests.support import log_line, write_dataset

NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "Bo",
    "Bo feat. Ann",
    "Cy",
    "Dé",
    "Eve",
    "Ｚ",
    "😀",
    "",
    None,
]
TITLES = ["Alpha", "alpha", " Alpha", "Alpah", "Beta", 'Say "hi"\\', "12", "", None]
PAGES = [
    "Home",
    "Like",
    "Dislike",
    "SaveSong",
    "Upgrade",
    "ConfirmUpgrade",
    "nextsong",
    "",
    None,
]
COORDINATES = [
    (10.0, 179.98),
    (10.0, -179.97),
    (10.0, 180.0),
    (10.0, -180.0),
    (90.0, 15.0),
    (89.97, -120.0),
    (0.0, 0.0),
    (0.01, 0.02),
    (91.0, 0.0),
    (5.0, None),
    (None, None),
]
BOUNDARY_TIMESTAMPS = [
    dt.datetime(1969, 12, 31, 23, 50),
    dt.datetime(2024, 3, 10, 2),
    *(dt.datetime(2024, 12, 1, 23, 30) + dt.timedelta(weeks=week) for week in range(4)),
    dt.datetime(2024, 12, 24, 17, 30),
    dt.datetime(2024, 12, 28, 23, 30),
    *[dt.datetime(2024, 12, 31, 23, 30)] * 4,
    dt.datetime(2025, 1, 2, 5, 30),
    dt.datetime(2025, 1, 19, 23, 30),
]
MALFORMED_JSON = [
    "",
    "  ",
    "[]",
    "null",
    "oops",
    '{"ts": 1',
    '{"ts": "soon", "year": [1]}',
    "{} {}",
]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    songs = _with_duplicates(rng, [_random_song(rng) for _ in range(90)])
    events = _with_duplicates(rng, [_random_event(rng, songs) for _ in range(1500)])
    lines = [*map(log_line, rng.sample(events, 60)), *MALFORMED_JSON]
    lines += (
        log_line({**_random_event(rng, songs), "userid": str(n % 45)})
        for n in range(200)
    )
    song_texts = [*map(json.dumps, rng.sample(songs, 15)), *MALFORMED_JSON]
    song_texts += (json.dumps(_random_song(rng), indent=1) for _ in range(60))
    log_paths = ["2024/12/2024-12-31-events.json", "2025/01/2025-01-02-events-1.json"]
    return write_dataset(
        folder,
        staging_events=events,
        staging_songs=songs,
        log_lines=[
            {"file_path": rng.choice(log_paths), "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(_with_duplicates(rng, lines), start=1)
        ],
        song_files=[
            {"file_path": f"A/B/{index % 3}/TRAB{index}.json", "file_text": text}
            for index, text in enumerate(song_texts)
        ],
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(all_rows, len(all_rows))


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.04 else value


def _random_song(rng: Random) -> dict:
    artist_index = rng.randrange(24)
    latitude, longitude = rng.choice(
        [COORDINATES[artist_index % len(COORDINATES)]] * 4 + COORDINATES[-5:]
    )
    return {
        "song_id": _maybe_null(rng, f"SO{rng.randrange(40)}"),
        "title": rng.choice(TITLES),
        "artist_id": _maybe_null(rng, f"AR{artist_index}"),
        "artist_name": rng.choice([NAMES[artist_index % len(NAMES)]] * 60 + NAMES),
        "artist_location": rng.choice(["Oslo", "Rome", "", None]),
        "artist_latitude": latitude,
        "artist_longitude": longitude,
        "duration": rng.choice([100.0, 199.5, 200.5, 300.0, None]),
        "num_songs": _maybe_null(rng, 1),
        "year": rng.choice([0, -1, 999, 1999, 2000, None]),
    }


def _random_event(rng: Random, songs: list[dict]) -> dict:
    song = rng.choice(songs)
    in_hot_session = rng.random() < 1 / 3
    user_id = "1" if in_hot_session else rng.choice(["", *map(str, range(30))])
    offset = dt.timedelta(
        minutes=10 * rng.randrange(9), milliseconds=rng.choice([0, 0, 1])
    )
    return {
        "artist": rng.choice([song["artist_name"]] * 40 + NAMES),
        "song": rng.choice([song["title"]] * 30 + TITLES),
        "length": rng.choice(
            [-1.0, 0.0, 0.2, 200.0, 600.0, 1200.0, 86400.0, 86400.5, None]
        ),
        "page": rng.choice(["NextSong"] * 18 + PAGES),
        "userid": _maybe_null(rng, user_id),
        "sessionid": _maybe_null(
            rng, 2**40 if in_hot_session else rng.choice([-1, 9, 10])
        ),
        "iteminsession": rng.choice(
            [*map(str, range(9)), "007", "70000", "1\n", "x", "", None]
        ),
        "ts": _maybe_null(rng, rng.choice(BOUNDARY_TIMESTAMPS) + offset),
        "level": rng.choice(["free", "free", "paid", "paid", "Paid", None]),
        "firstname": rng.choice(["Kim", "kim", None]),
        "lastname": rng.choice(["Ｚ", "😀", None]),
        "gender": rng.choice(["F", "M", None]),
        "location": rng.choice(["Here", "There", "", None]),
        "useragent": rng.choice(['"app/1"', None]),
        "status": rng.choice([200, 404]),
    }
