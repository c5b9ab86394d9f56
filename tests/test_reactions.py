"""Test attribution of reactions to plays across hour boundaries."""

from playledger.streaming.reactions import attribute_reactions
from tests.support import at, to_multiset, make_event, events_frame, physical_plan


def test_reactions_match_plays_from_previous_hour_in_one_shuffle(spark):
    plays = [
        make_event(ts=at(minutes=50), song=title) for title in ("a", None, "b", "b")
    ]
    plays += [
        make_event(ts=at(minutes=120), song="c"),
        make_event(ts=at(minutes=59), sessionid=8),
    ]
    likes = [
        make_event(page="Like", ts=at(minutes=minute))
        for minute in (49, 55, 60, 60, 61, 120)
    ]
    reactions_df = events_frame(spark, likes).select(
        "userid", "sessionid", "ts", "page"
    )
    attributed_df = attribute_reactions(reactions_df, events_frame(spark, plays))
    assert physical_plan(attributed_df).count("Exchange") == 1
    song_by_minute = {49: None, 55: "b", 60: "b", 61: None, 120: "c"}
    expected = ((at(minutes=minute), title) for minute, title in song_by_minute.items())
    assert to_multiset(attributed_df.select("reacted_at", "song")) == to_multiset(
        expected
    )
