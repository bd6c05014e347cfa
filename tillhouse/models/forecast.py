"""Seasonal forecasting of hourly revenue."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tillhouse.functions import ColumnOrName
from tillhouse.functions.money import money_sum
from tillhouse.functions.times import (
    DAY,
    HOUR,
    as_utc,
    timestamp_literal,
    micros,
    seconds_between,
)
from tillhouse.operators.gold import purchases
from tillhouse.schemas import CATEGORIES
from tillhouse.sources.scratch import materialize

# Weight of the most recent day. Weighted medians require integer weights, and the minimum daily weight is 1.
_FULL_WEIGHT = 1000


def revenue_forecast(
    events: DataFrame,
    cutoff: datetime,
    categories: Sequence[str] = CATEGORIES,
    half_life_days: float = 28,
    forecast_days: int = 7,
) -> DataFrame:
    """Return forecast and actual hourly revenue per category from ``cutoff`` on, fitted on all earlier purchases.

    The forecast is category level * weekday factor * hourly share of the day. Weekly and daily seasonality are
    estimated from store-wide purchase counts, which are less noisy than a single category's revenue. Daily weights
    halve every ``half_life_days``, and days with no sales are treated as closed. Medians and clipped counts make the
    model robust to flash sales and mistyped prices. Everything is computed on a grid with one row per category and
    hour of each trading day, so its size is independent of the number of events.
    """
    hour, is_past = col("hour"), col("hour") < 0
    day = floor(hour / 24)
    hour_of_day = pmod(hour, 24)
    weight = greatest(
        ceil(_FULL_WEIGHT * F.pow(2, least(day + 1, lit(0)) / half_life_days)), lit(1)
    )

    def over_category(aggregate: Column, *keys: Column) -> Column:
        return aggregate.over(Window.partitionBy("category", *keys))

    def weighted_median(value: ColumnOrName, *keys: Column) -> Column:
        return over_category(percentile(value, 0.5, weight), *keys)

    return (
        _build_hourly_grid(events, cutoff, categories, forecast_days)
        .withColumn(
            "traffic",
            F.sum(when(is_past, col("purchases"))).over(Window.partitionBy(hour)),
        )
        .repartition("category")
        .withColumn("day_traffic", over_category(F.sum("traffic"), day))
        .withColumn(
            "day_revenue",
            over_category(F.sum(when(is_past, col("actual_revenue"))), day),
        )
        .withColumn("weekday_factor", weighted_median("day_traffic", pmod(day, 7)))
        .withColumn(
            "calm_traffic",
            when(
                is_past,
                least("traffic", 2 * weighted_median("traffic", hour_of_day) + 2),
            ),
        )
        .withColumn(
            "hour_weight",
            over_category(F.sum(weight * col("calm_traffic")), hour_of_day),
        )
        .withColumn(
            "hour_share",
            try_divide("hour_weight", 24 * over_category(avg("hour_weight"))),
        )
        .withColumn(
            "level", weighted_median(try_divide("day_revenue", "weekday_factor"))
        )
        .filter(~is_past)
        .select(
            "category",
            timestamp_micros(
                unix_micros(timestamp_literal(cutoff)) + hour * micros(HOUR)
            ).alias("hour_start"),
            greatest(expr("level * weekday_factor * hour_share"), lit(0.0)).alias(
                "forecast_revenue"
            ),
            "actual_revenue",
        )
    )


def _build_hourly_grid(
    events: DataFrame, cutoff: datetime, categories: Sequence[str], forecast_days: int
) -> DataFrame:
    """Aggregate purchases and revenue by category and ``hour`` offset from the cutoff, on trading and forecast days."""
    event_time = col("event_timestamp")
    hour = floor(
        seconds_between(timestamp_literal(cutoff), event_time) / HOUR.total_seconds()
    ).alias("hour")
    in_scope = (
        event_time < timestamp_literal(as_utc(cutoff) + forecast_days * DAY)
    ) & col("category").isin(*categories)
    aggregates = count("*").alias("purchases"), money_sum("price").alias(
        "actual_revenue"
    )
    sales_df = materialize(
        purchases(events).filter(in_scope).groupBy("category", hour).agg(*aggregates)
    )
    days_df = events.sparkSession.range(forecast_days, numPartitions=1).union(
        sales_df.select(floor(col("hour") / 24))
    )
    hours_df = days_df.distinct().select(
        explode(sequence(col("id") * 24, col("id") * 24 + 23)).alias("hour")
    )
    grid_df = hours_df.withColumn("category", explode(lit(list(categories))))
    return grid_df.join(sales_df, ["category", "hour"], "left").fillna(0)
