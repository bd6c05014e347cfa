"""Model evaluation on holdout data after the training cutoff, and checks for data leakage."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.brute_force import roc_auc
from tests.builders import at, event, make_silver_df
from tests.compare import assert_same_rows, sorted_rows
from tillhouse.functions.events import is_purchase
from tillhouse.functions.times import DAY, HOUR, WEEK, as_utc, timestamp_literal
from tillhouse.models import forecast, propensity, recommendations, segments
from tillhouse.queries import predictions
from tillhouse.schemas import CATEGORIES, EVENT_TYPES
from tillhouse.sources.datasets import get_dataset_path, load

CUTOFF = as_utc(predictions.CUTOFF)


@pytest.fixture(scope="module")
def result_of(spark, data_root):
    return lambda query: query(spark, str(data_root / "sf0.1")).toArrow().to_pandas()


@pytest.fixture(scope="module")
def events(data_root) -> pd.DataFrame:
    return pd.read_parquet(get_dataset_path(data_root / "sf0.1", "silver_events"))


@pytest.fixture(scope="module")
def purchases(events) -> pd.DataFrame:
    return events[events.event_type == "purchase"]


def test_session_propensity_meets_auc_threshold_and_is_calibrated(
    result_of, events, purchases
):
    scored = result_of(predictions.session_purchase_propensity)
    session_starts = (
        events[events.event_type.isin(["view_item", "add_to_cart"])]
        .groupby("session_id")
        .event_timestamp.min()
    )
    assert sorted(scored.session_id) == sorted(
        session_starts[session_starts >= CUTOFF].index
    )
    assert (
        scored.purchased
        == scored.session_id.isin(purchases.dropna(subset="event_timestamp").session_id)
    ).all()
    assert roc_auc(scored.probability, scored.purchased) >= 0.72
    assert scored.probability.mean() == pytest.approx(scored.purchased.mean(), abs=0.03)


def test_repeat_buyer_prediction_meets_auc_threshold(result_of, purchases):
    scored = result_of(predictions.repeat_buyer_prediction)
    time_since_cutoff = purchases.event_timestamp - CUTOFF
    assert (
        dict(zip(scored.user_id, scored.past_purchases))
        == purchases[time_since_cutoff < 0 * DAY].user_id.value_counts().to_dict()
    )
    next_week_buyers = purchases[
        time_since_cutoff.between(0 * DAY, WEEK, inclusive="left")
    ].user_id
    assert (scored.bought_again == scored.user_id.isin(next_week_buyers)).all()
    assert roc_auc(scored.probability, scored.bought_again) >= 0.70


def test_recommendations_outperform_popularity_baseline(result_of, events, purchases):
    recommendations_by_user = (
        result_of(predictions.product_recommendations)
        .sort_values("place")
        .groupby("user_id")
    )
    history = events[
        (events.event_timestamp < CUTOFF) & events.event_type.isin(EVENT_TYPES)
    ]
    history = history.dropna(subset=["user_id", "product_id"])
    past_purchases = (
        history[history.event_type == "purchase"].groupby("user_id").product_id.agg(set)
    )
    holdout_purchases = (
        purchases[purchases.event_timestamp >= CUTOFF]
        .groupby("user_id")
        .product_id.agg(set)
    )
    popular_products = list(
        history.groupby("product_id")
        .user_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    assert set(recommendations_by_user.groups) == set(history.user_id)
    hits = baseline_hits = 0
    for user_id, recommended in recommendations_by_user:
        already_purchased, relevant = past_purchases.get(
            user_id, set()
        ), holdout_purchases.get(user_id, set())
        assert (
            list(recommended.place) == list(range(1, 11))
            and recommended.score.is_monotonic_decreasing
        )
        assert len(set(recommended.product_id) - already_purchased) == 10
        hits += not relevant.isdisjoint(recommended.product_id)
        baseline_hits += not relevant.isdisjoint(
            [
                p
                for p in popular_products[: 10 + len(already_purchased)]
                if p not in already_purchased
            ][:10]
        )
    assert hits > 1.2 * baseline_hits


def test_segments_have_low_within_cluster_variance(result_of, purchases):
    buyers = result_of(predictions.buyer_segments)
    assert (
        dict(zip(buyers.user_id, buyers.purchases))
        == purchases.user_id.value_counts().to_dict()
    )
    log_features = np.log1p(buyers[["views", "purchases", "total_spend"]].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[buyers.index, buyers.segment].sum()
        <= 0.30 * (scaled_features**2).to_numpy().sum()
    )


def test_forecast_outperforms_mean_baseline(result_of, purchases):
    hourly_forecast = result_of(predictions.category_revenue_forecast).set_index(
        ["category", "hour_start"]
    )
    assert sorted(hourly_forecast.index) == [
        (category, CUTOFF + n * HOUR)
        for category in sorted(CATEGORIES)
        for n in range(168)
    ]
    actual_revenue = purchases.groupby(
        ["category", purchases.event_timestamp.dt.floor("h")]
    ).price.sum()
    assert np.allclose(
        hourly_forecast.actual_revenue,
        actual_revenue.reindex(hourly_forecast.index, fill_value=0),
    )
    recent_purchases = purchases[
        purchases.event_timestamp.between(CUTOFF - 21 * DAY, CUTOFF, inclusive="left")
    ]
    baseline = recent_purchases.groupby("category").price.sum() / 504
    total_abs_error = (
        (hourly_forecast.forecast_revenue - hourly_forecast.actual_revenue).abs().sum()
    )
    assert (
        total_abs_error
        <= 0.8
        * hourly_forecast.actual_revenue.sub(baseline, level="category").abs().sum()
    )


@pytest.mark.parametrize(
    ("model", "outcome", "may_see_browsing"),
    [
        (propensity.session_propensity, "purchased", True),
        (propensity.repeat_buyers, "bought_again", False),
        (recommendations.recommend, "", False),
        (forecast.revenue_forecast, "actual_revenue", False),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, awkward_dir, model, outcome, may_see_browsing
):
    events_df = load(spark, awkward_dir, "silver_events")
    is_holdout = (col("event_timestamp") >= timestamp_literal(CUTOFF)) & (
        is_purchase() | lit(not may_see_browsing)
    )
    predicted = model(events_df, CUTOFF).drop(outcome).toArrow()
    assert len(predicted) > 0 and not any(
        column.null_count for column in predicted.columns
    )
    assert_same_rows(
        model(events_df.where(~is_holdout.eqNullSafe(True)), CUTOFF).drop(outcome),
        predicted,
    )


def test_models_handle_empty_training_data(spark):
    post_cutoff_df = make_silver_df(
        spark, event(day=5, event_type="view_item"), event(day=5)
    )
    cutoff = at("00:00", day=2)
    assert sorted_rows(propensity.session_propensity(post_cutoff_df, cutoff)) == [
        ("s", 0.5, True)
    ]
    assert propensity.repeat_buyers(post_cutoff_df, cutoff).isEmpty()
    assert recommendations.recommend(post_cutoff_df, cutoff).isEmpty()
    assert (
        sorted_rows(
            forecast.revenue_forecast(post_cutoff_df, cutoff).select("forecast_revenue")
        )
        == [(0.0,)] * 840
    )
    assert sorted_rows(segments.segment_buyers(post_cutoff_df)) == [
        ("u", 1, 1, 10.0, 0)
    ]


def test_recommends_only_unpurchased_products_when_few_remain(spark):
    other_user_view = partial(
        event, user_id="other", session_id="t", event_type="view_item"
    )
    purchased_product_events = [
        make_event(product_id=str(n))
        for n in range(15)
        for make_event in (event, other_user_view)
    ]
    history_df = make_silver_df(
        spark,
        *purchased_product_events,
        other_user_view(product_id="rare", session_id="alone"),
    )
    recommended_df = recommendations.recommend(history_df, at("00:00", day=2)).where(
        "user_id = 'u'"
    )
    assert sorted_rows(recommended_df.select("place", "product_id")) == [(1, "rare")]


def test_top_3_recommendations_are_prefix_of_top_10(spark, data_root):
    history_df = load(spark, str(data_root / "sf0.01"), "silver_events")
    top_10_df = recommendations.recommend(history_df, CUTOFF, places=10)
    assert_same_rows(
        recommendations.recommend(history_df, CUTOFF, places=3),
        top_10_df.where("place <= 3"),
    )


def test_forecast_uses_old_purchases_and_handles_1970_timestamps(spark):
    def forecast_hourly_revenue(*purchase_ages) -> list[float]:
        history_df = make_silver_df(
            spark, *(event(event_timestamp=CUTOFF - age) for age in purchase_ages)
        )
        forecast_df = forecast.revenue_forecast(history_df, CUTOFF, ["Books"]).select(
            "hour_start", "forecast_revenue"
        )
        return [revenue for _, revenue in sorted_rows(forecast_df)]

    recent_forecast = forecast_hourly_revenue(2 * DAY)
    full_history_forecast = forecast_hourly_revenue(
        2 * DAY, 60 * DAY + HOUR, 20_000 * DAY
    )
    assert (
        recent_forecast != full_history_forecast
        and len(full_history_forecast) == 168
        and sum(recent_forecast) == pytest.approx(10)
    )
