"""Tests for entity resolution of synthetic artist credits into acts."""

import unicodedata
from random import Random

import pytest

from playledger.matching.credits import (
    assign_acts,
    correct_typos,
    count_credits,
    split_credits,
    summarise_acts,
)
from tests.support import (
    to_multiset,
    make_event,
    events_frame,
    song,
    songs_frame,
    collect_tuples,
)

CATALOG = [
    ("AR1", "Zoé Lark", "Alpha", "Oslo"),
    ("AR1", "Zoé Lark feat. Bo & Cy", "Duet", "Oslo"),
    ("AR2", "ZOE LARK", "Beta", "oslo"),
    ("AR3", "Zoé Lark", "Gamma", "Rome"),
    ("AR4", "Bo & Cy", "Delta", ""),
    ("AR5", "Bo & Cy", "Delta", None),
    ("AR6", None, None, None),
    (None, "Bo & Cy (ft. Newcomer)", "Epsilon", ""),
]

EXPECTED_ARTIST_BY_PLAY = {
    (" zoé  lark", "Alpha"): "AR1",
    ("Zoé Lark", "Beta"): "AR1",
    ("Zoé Lark", "gamma"): "AR3",
    ("Zoé Lark", "Not listed"): "AR1",
    ("Zoé Lrak", "Gamma"): "AR3",
    ("Zoé Park", "Own song"): "unlisted:zoe park",
    ("Bo & Cy featuring Zoé Lark", "Delta"): "AR4",
}


@pytest.fixture(scope="module")
def assigned(spark):
    columns = ("artist_id", "artist_name", "title", "artist_location")
    songs_df = songs_frame(spark, [song(**dict(zip(columns, row))) for row in CATALOG])
    blank_artist_plays = [(None, None), (" ", "Alpha")]
    plays = [
        make_event(artist=artist, song=title)
        for artist, title in [*EXPECTED_ARTIST_BY_PLAY, *blank_artist_plays]
    ]
    return assign_acts(events_frame(spark, plays), songs_df)


def test_plays_resolve_to_expected_acts(assigned):
    leads_df = assigned.filter("is_lead AND plays > 0").select(
        "credit", "title", "act_id"
    )
    assert to_multiset(leads_df) == to_multiset(
        (*play_key, act_id) for play_key, act_id in EXPECTED_ARTIST_BY_PLAY.items()
    )


def test_summary_has_one_record_per_act(assigned):
    acts_df = summarise_acts(assigned)
    assert sorted(collect_tuples(acts_df)) == [
        ("AR1", "Zoé Lark", 1, 2, 3, 3, 0, 3, 1),
        ("AR3", "Zoé Lark", 1, 1, 2, 1, 0, 2, 0),
        ("AR4", "Bo & Cy", 0, 2, 1, 3, 1, 1, 0),
        ("AR6", None, 0, 1, 0, 1, 0, 0, 0),
        ("unlisted:newcomer", "Newcomer", 0, 0, 1, 0, 1, 0, 0),
        ("unlisted:zoe park", "Zoé Park", 0, 0, 1, 0, 0, 1, 0),
    ]


def test_corrects_typos_in_featured_artists_separators_and_unlisted_songs(spark):
    credit = "Zoé Lark feat. Bo & Cy"
    typos = [("Zoé Lark feat. Bo &Cy", "Duet"), ("Zoé Lark featy Bo & Cy", "Duet")]
    unlisted_song_plays = [
        (credit, "New single"),
        ("Zoé Lrk feat. Bo & Cy", "New single"),
    ]
    plays_df = events_frame(
        spark, [make_event(artist=a, song=t) for a, t in typos + unlisted_song_plays]
    )
    catalog_df = songs_frame(spark, [song(artist_name=credit, title="Duet")])
    mentions_df = split_credits(correct_typos(count_credits(plays_df, catalog_df)))
    totals_df = mentions_df.groupBy("name_key", "is_lead").sum("plays")
    assert to_multiset(totals_df) == to_multiset(
        [("zoe lark", True, 4), ("bo & cy", False, 4)]
    )


def test_generated_name_variants_resolve_to_ground_truth_acts(spark):
    rng = Random(4)

    def random_word():
        return "".join(
            rng.choices("ba né ri to lü sa mi ko ve da".split(), k=3)
        ).title()

    def generate_variants(name):
        index = rng.randrange(len(name))
        typos = (name[:index] + letter + name[index + 1 :] for letter in ("", "x"))
        decomposed = unicodedata.normalize("NFD", name)
        return [
            name.upper(),
            f" {name} ",
            decomposed,
            f"{name} feat. {random_word()}",
            *typos,
        ]

    names = [f"{random_word()} {random_word()}" for _ in range(120)]
    catalog, ground_truth = [], {}
    for i, name in enumerate(names + names[:30]):
        act_id, location = f"AR{i:03}", f"Town {i}"
        for artist_id in (act_id, f"{act_id}b"):
            title = f"{random_word()} {random_word()}"
            artist_fields = {
                "artist_id": artist_id,
                "artist_name": name,
                "artist_location": location,
            }
            catalog.append(song(title=title, **artist_fields))
            ground_truth |= {
                (credit, title): act_id for credit in generate_variants(name)
            }
    plays_df = events_frame(
        spark, [make_event(artist=credit, song=title) for credit, title in ground_truth]
    )
    leads_df = assign_acts(plays_df, songs_frame(spark, catalog)).filter(
        "is_lead AND plays > 0"
    )
    actual = collect_tuples(leads_df.select("credit", "title", "act_id"))
    assert len(actual) == len(ground_truth)
    assert sum(
        ground_truth[credit, title] == act_id for credit, title, act_id in actual
    ) >= 0.99 * len(ground_truth)
