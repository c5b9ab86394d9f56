"""Tests that models beat simple baselines on held-out weeks, without data leakage."""

from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from playledger.functions.dates import timestamp_literal
from playledger.models import churn, forecast, segments, tastes
from playledger.sources.dataset import Dataset
from tests.support import (
    at,
    to_multiset,
    make_event,
    events_frame,
    create_staged_facts,
    song,
    collect_tuples,
)


@pytest.fixture(scope="module")
def data(spark, test_data):
    return Dataset(spark, str(test_data / "sf0.1"))


def user_artist_pairs(pdf):
    return set(zip(pdf.user_id, pdf.artist_id))


def compute_auc(positive_scores, negative_scores):
    ranks = pd.Series([*positive_scores, *negative_scores]).rank()[
        : len(positive_scores)
    ]
    return (ranks.mean() - (len(positive_scores) + 1) / 2) / len(negative_scores)


def test_recommendations_beat_popularity_baseline(data):
    interests_df = tastes.compute_listener_interests(data.facts, tastes.TRAINING_END)
    recs_pdf = (
        tastes.generate_recommendations(
            interests_df, tastes.fit_taste_model(interests_df)
        )
        .toArrow()
        .to_pandas()
    )

    facts_pdf = data.facts.of_listeners.toArrow().to_pandas()
    is_train = facts_pdf.start_time < tastes.TRAINING_END
    train_pairs = user_artist_pairs(facts_pdf[is_train])
    holdout_pairs = user_artist_pairs(facts_pdf[~is_train])
    listener_counts = facts_pdf[is_train].groupby("artist_id").user_id.nunique()
    popular_artists = list(
        listener_counts.sort_values(ascending=False, kind="stable").index
    )
    users = {user for user, _ in train_pairs}
    baseline = set()
    for user in users:
        baseline.update(
            islice(
                ((user, a) for a in popular_artists if (user, a) not in train_pairs), 10
            )
        )

    recommended = user_artist_pairs(recs_pdf)
    assert (
        len(recs_pdf) == len(recommended) == 10 * len(users)
        and not recommended & train_pairs
    )
    assert (
        recs_pdf.sort_values("choice_no")
        .groupby("user_id")
        .score.is_monotonic_decreasing.all()
    )
    assert len(recommended & holdout_pairs) >= 1.8 * len(baseline & holdout_pairs)


def test_recommends_all_unplayed_artists_when_candidates_are_few(spark):
    catalog = [song(artist_id=name, artist_name=name) for name in "ABCD"]
    plays = [make_event(userid="all", artist=name) for name in "ABC"] + [
        make_event(userid="one", artist="A")
    ]
    plays += [
        make_event(userid="", artist="D"),
        make_event(userid="new", artist="D", ts=at(days=1)),
    ]
    interests_df = tastes.compute_listener_interests(
        create_staged_facts(spark, plays, catalog), at(days=1)
    )
    actual = collect_tuples(
        tastes.generate_recommendations(
            interests_df, tastes.fit_taste_model(interests_df, iterations=2)
        )
    )
    assert sorted(row[:2] for row in actual) == [("one", 1), ("one", 2)]
    assert {row[2] for row in actual} == {"B", "C"}


def test_churn_scores_meet_auc_threshold_without_leakage(data):
    scored_pdf = (
        churn.score_churn(data.events).toArrow().to_pandas().set_index("user_id")
    )
    events_pdf = (
        data.events.where("userid <> ''").select("userid", "ts").toArrow().to_pandas()
    )
    days_from_cutoff = (events_pdf.ts - pd.Timestamp(churn.CUTOFF_DATE)).dt.days
    active_users, retained_users = (
        set(events_pdf.userid[days_from_cutoff.between(*window)])
        for window in ((-28, -1), (0, 13))
    )
    assert scored_pdf.churned.to_dict() == {
        user: user not in retained_users for user in active_users
    }

    scores = scored_pdf.churn_score
    assert scores.between(0, 1).all()
    assert compute_auc(scores[scored_pdf.churned], scores[~scored_pdf.churned]) >= 0.7

    pre_cutoff_scores_df = churn.score_churn(
        data.events.where(col("ts") < timestamp_literal(churn.CUTOFF_DATE))
    )
    assert (
        dict(collect_tuples(pre_cutoff_scores_df.select("user_id", "churn_score")))
        == scores.to_dict()
    )


def test_segments_explain_most_of_the_variance(data):
    segments_pdf = (
        segments.segment_listeners(segments.compute_daypart_shares(data.events))
        .toArrow()
        .to_pandas()
    )
    plays = data.events.where("page = 'NextSong' AND userid <> '' AND ts IS NOT NULL")
    plays = plays.select("userid", "ts").toArrow().to_pandas()
    counts = pd.crosstab(plays.userid, plays.ts.dt.hour // 6).loc[
        lambda c: c.sum(axis=1) >= 10
    ]
    shares = segments_pdf.set_index("user_id").sort_index()
    labels = shares.pop("segment")
    assert np.allclose(shares, counts.div(counts.sum(axis=1), axis=0))

    within_cluster_sse = (
        ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
    )
    assert set(labels) == {0, 1, 2, 3}
    assert within_cluster_sse <= 0.45 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_listeners_with_identical_features_share_a_segment(spark):
    plays = [make_event(userid=user) for user in "12" * 10] + [
        make_event(userid="too few")
    ] * 9
    segments_df = segments.segment_listeners(
        segments.compute_daypart_shares(events_frame(spark, plays))
    )
    assert to_multiset(segments_df) == to_multiset(
        (user, 0.0, 0.0, 1.0, 0.0, 0) for user in "12"
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(data):
    sort_keys = ["hour_start", "level"]
    forecast_pdf = (
        forecast.forecast_week(data.events).orderBy(*sort_keys).toArrow().to_pandas()
    )
    plays_pdf = (
        data.events.where("page = 'NextSong'")
        .select("ts", "level")
        .toArrow()
        .to_pandas()
    )
    hourly_counts = plays_pdf.groupby([plays_pdf.ts.dt.floor("h"), "level"]).size()

    def get_counts_at(hours):
        return hourly_counts.reindex(
            list(zip(hours, forecast_pdf.level)), fill_value=0
        ).to_numpy()

    actual = get_counts_at(forecast_pdf.hour_start)
    naive = get_counts_at(forecast_pdf.hour_start - pd.Timedelta(days=7))
    assert len(forecast_pdf) == 336 and (forecast_pdf.actual_count == actual).all()
    assert (forecast_pdf.forecast_count >= 0).all()
    assert (
        abs(forecast_pdf.forecast_count - actual).mean()
        <= 0.85 * abs(naive - actual).mean()
    )

    train_df = data.events.where(col("ts") < timestamp_literal(forecast.FORECAST_START))
    train_only_forecast_pdf = (
        forecast.forecast_week(train_df).orderBy(*sort_keys).toArrow().to_pandas()
    )
    assert np.allclose(
        train_only_forecast_pdf.forecast_count, forecast_pdf.forecast_count
    )


def test_forecast_uses_history_of_any_age(spark):
    plays_df = events_frame(
        spark, [make_event(ts=at(weeks=-week)) for week in range(3)] * 5
    )
    totals_df = forecast.forecast_week(plays_df).groupBy("level").sum("forecast_count")
    assert dict(collect_tuples(totals_df)) == pytest.approx({"free": 5, "paid": 0})


def test_churn_model_respects_training_weeks(spark):
    events = [make_event(userid="left")] + [
        make_event(ts=at(days=day)) for day in range(0, 70, 5)
    ]
    events_df = events_frame(spark, events)
    short_window_row, long_window_row = (
        churn.score_churn(events_df, training_weeks=n).first() for n in (1, 8)
    )
    assert short_window_row.churn_score == 0 < long_window_row.churn_score
