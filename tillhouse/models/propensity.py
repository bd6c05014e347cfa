"""Propensity models for session conversion and repeat purchases."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit, log1p, when

from tillhouse.functions.events import has, is_cart, is_purchase, is_view
from tillhouse.functions.times import (
    DAY,
    WEEK,
    as_utc,
    timestamp_literal,
    seconds_between,
)
from tillhouse.schemas import PLATFORMS
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.scratch import materialize


def fit_probability(
    examples_df: DataFrame,
    label: str,
    features: Sequence[Column],
    reg_param: float = 0.01,
) -> Column:
    """Fit a logistic regression and return a probability expression for any DataFrame with the same columns.

    Examples whose features match to one decimal place are aggregated into one weighted example, so the optimiser
    iterates over a small grid instead of the full table. A pseudo-count for each class keeps the fit finite when
    the training data is empty or contains only one class.
    """
    rounded_features = array(
        *(F.round(feature.cast("double"), 1) for feature in features)
    )
    grid_df = examples_df.groupBy(
        rounded_features.alias("point"), col(label).cast("double").alias("label")
    ).count()
    prior_rows = [([0.0] * len(features), outcome, 0.5) for outcome in (0.0, 1.0)]
    prior_df = create_dataframe(
        examples_df.sparkSession,
        prior_rows,
        "point array<double>, label double, count double",
    )
    training_df = materialize(grid_df.unionByName(prior_df)).withColumn(
        "features", array_to_vector("point")
    )
    model = LogisticRegression(weightCol="count", regParam=reg_param).fit(training_df)
    log_odds = sum(
        (
            feature.cast("double") * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        start=lit(model.intercept),
    )
    # Round off floating-point noise that depends on task completion order.
    return F.round(1 / (1 + exp(-log_odds)), 6)


def session_propensity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the purchase probability of each session that starts browsing at or after ``cutoff``.

    Features come from the session's own view and cart events. ``purchased`` is the actual outcome.
    """
    valid_df = events.filter(has("session_id", "event_timestamp"))
    before_cutoff = col("event_timestamp") < timestamp_literal(cutoff)
    features = [log1p("views"), log1p("carts"), col("carts") > 0, *map(col, PLATFORMS)]
    probability = fit_probability(
        _build_session_features(valid_df.filter(before_cutoff)), "purchased", features
    )
    scoring_df = _build_session_features(valid_df).filter(
        col("started_at") >= timestamp_literal(cutoff)
    )
    return scoring_df.select(
        "session_id", probability.alias("probability"), "purchased"
    )


def _build_session_features(events: DataFrame) -> DataFrame:
    is_browsing = is_view() | is_cart()
    sessions_df = events.groupBy("session_id").agg(
        F.min(when(is_browsing, col("event_timestamp"))).alias("started_at"),
        count_if(is_view()).alias("views"),
        count_if(is_cart()).alias("carts"),
        *(
            (count_if(is_browsing & (col("platform") == name)) > 0).alias(name)
            for name in PLATFORMS
        ),
        (count_if(is_purchase()) > 0).alias("purchased"),
    )
    return sessions_df.filter(has("started_at"))


def repeat_buyers(
    events: DataFrame, cutoff: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Predict the probability that each user who bought before ``cutoff`` buys again within ``horizon`` after it.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the cutoff.
    """
    features = [log1p("recent_events"), log1p("recent_purchases"), log1p("idle_days")]
    probability = fit_probability(
        _build_buyer_features(events, as_utc(cutoff) - horizon, horizon),
        "bought_again",
        features,
    )
    buyers_df = _build_buyer_features(events, as_utc(cutoff), horizon)
    return buyers_df.select(
        "user_id", "past_purchases", probability.alias("probability"), "bought_again"
    )


def _build_buyer_features(
    events: DataFrame, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Build features and labels for existing buyers at ``as_of``. Event weights have a half-life of ``horizon``."""
    age = col("age")
    weight = when(age > 0, F.pow(0.5, age / horizon.total_seconds()))
    return (
        events.filter(
            has("user_id")
            & (col("event_timestamp") < timestamp_literal(as_of + horizon))
        )
        .withColumn("age", seconds_between("event_timestamp", timestamp_literal(as_of)))
        .groupBy("user_id")
        .agg(
            count_if(is_purchase() & (age > 0)).alias("past_purchases"),
            F.sum(weight).alias("recent_events"),
            F.sum(when(is_purchase(), weight)).alias("recent_purchases"),
            (F.min(when(age > 0, age)) / DAY.total_seconds()).alias("idle_days"),
            (count_if(is_purchase() & (age <= 0)) > 0).alias("bought_again"),
        )
        .filter(col("past_purchases") > 0)
    )
