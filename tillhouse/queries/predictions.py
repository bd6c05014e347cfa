"""Queries that train on events before a cutoff and return predictions alongside actual outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import forecast, propensity, recommendations, segments
from tillhouse.sources.datasets import load

CUTOFF = datetime(2025, 3, 24)


def session_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the purchase probability of each session after the cutoff from its browsing activity."""
    return propensity.session_propensity(load(spark, data_dir, "silver_events"), cutoff)


def repeat_buyer_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each existing buyer's probability of a repeat purchase in the week after the cutoff."""
    return propensity.repeat_buyers(load(spark, data_dir, "silver_events"), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten products per user based on all users' view, cart and purchase events."""
    return recommendations.recommend(load(spark, data_dir, "silver_events"), cutoff)


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast hourly revenue per category for the week after the cutoff."""
    return forecast.revenue_forecast(load(spark, data_dir, "silver_events"), cutoff)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all buyers into five segments by browsing activity, purchases and spend."""
    return segments.segment_buyers(load(spark, data_dir, "silver_events"))
