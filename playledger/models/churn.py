"""Churn prediction for recently active users."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    ln,
    log1p,
    min_by,
    when,
)

from playledger.functions.dates import to_event_date
from playledger.functions.events import CLOSE_ACCOUNT_PAGE, all_not_null, is_known_user
from playledger.session import checkpoint, checkpoint_and_measure
from playledger.sources.dataset import Dataset

CUTOFF_DATE = dt.date(2025, 1, 13)
ACTIVITY_WINDOW_DAYS = 28
CHURN_WINDOW_DAYS = 14
TRAINING_WEEKS = 3

FEATURE_COLUMNS = [
    "days_since_visit",
    "visits_last_week",
    "visits_last_month",
    "visit_rate",
    "events_last_month",
    "is_paying",
    "closed_account",
]


def aggregate_daily_visits(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per user and active day."""
    return (
        events.filter(is_known_user() & all_not_null("ts"))
        .groupBy(col("userid").alias("user_id"), to_event_date("ts").alias("day"))
        .agg(
            count("*").alias("events"),
            (count_if(col("level") == "paid") > 0).alias("paid"),
            (count_if(col("page") == CLOSE_ACCOUNT_PAGE) > 0).alias("closed"),
        )
    )


def build_feature_snapshot(visits: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build features and the ``churned`` label for users recently active as of ``cutoff``.

    Features use only visits before the cutoff; the label uses visits on or after it.
    """
    days_ago = datediff(lit(cutoff), "day")
    is_past = days_ago > 0
    in_last_month = days_ago.between(1, ACTIVITY_WINDOW_DAYS)
    past_days_ago = when(is_past, days_ago)
    user_features = visits.groupBy("user_id").agg(
        (count_if(days_ago.between(1 - CHURN_WINDOW_DAYS, 0)) == 0).alias("churned"),
        F.min(past_days_ago).alias("days_since_visit"),
        log1p(count_if(days_ago.between(1, 7))).alias("visits_last_week"),
        log1p(count_if(in_last_month)).alias("visits_last_month"),
        ln(count(past_days_ago) / (F.max(past_days_ago) + CHURN_WINDOW_DAYS)).alias(
            "visit_rate"
        ),
        log1p(F.sum(when(in_last_month, col("events")))).alias("events_last_month"),
        min_by("paid", past_days_ago).alias("is_paying"),
        bool_or(is_past & col("closed")).alias("closed_account"),
    )
    return user_features.filter(col("days_since_visit") <= ACTIVITY_WINDOW_DAYS)


def score_churn(
    events: DataFrame,
    cutoff: dt.date = CUTOFF_DATE,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Estimate each active user's probability of having no events in the two weeks from ``cutoff``.

    A logistic regression is trained on earlier weekly snapshots whose labels were complete by the
    cutoff, so later events affect only the ``churned`` column. If the training data has only one
    class, every user's score is the training churn rate.

    Args:
        training_weeks: Number of weekly snapshots to train on, most recent first. This caps the
            labelled rows per user; their features still cover all earlier events.
    """
    if training_weeks < 1:
        raise ValueError("at least one training week is needed")
    visits = checkpoint(aggregate_daily_visits(events))
    training_cutoffs = (
        cutoff - dt.timedelta(days=CHURN_WINDOW_DAYS, weeks=n)
        for n in range(training_weeks)
    )
    snapshots = reduce(
        DataFrame.union,
        (build_feature_snapshot(visits, day) for day in training_cutoffs),
    )
    training_data, metrics = checkpoint_and_measure(
        snapshots.select(
            *FEATURE_COLUMNS, col("churned").cast("double").alias("label")
        ),
        churn_rate=coalesce(avg("label"), lit(0.0)),
    )
    probability = (
        _fit_churn_probability(training_data)
        if 0 < metrics["churn_rate"] < 1
        else lit(metrics["churn_rate"])
    )
    # Round because the last digits depend on the order in which task results are summed.
    score = F.round(probability, 6).alias("churn_score")
    return build_feature_snapshot(visits, cutoff).select("user_id", "churned", score)


def predict_listener_churn(
    spark: SparkSession, data_dir: str, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Score recently active users by their risk of being inactive for the next two weeks."""
    return score_churn(Dataset(spark, data_dir).events, training_weeks=training_weeks)


def _fit_churn_probability(training_data: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    assembled = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(training_data)
    model = LogisticRegression(regParam=0.01, maxIter=25).fit(assembled)
    weights = zip(FEATURE_COLUMNS, model.coefficients.toArray().tolist())
    weighted_sum = sum(col(name).cast("double") * weight for name, weight in weights)
    return 1 / (1 + exp(-(model.intercept + weighted_sum)))
