"""Sales time series. Events are pre-aggregated by hour or day, so window sizes are bounded by the time range."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    sqrt,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from tillhouse.functions.events import has, is_cart, is_purchase, is_view
from tillhouse.functions.money import to_cents, money_sum, to_rounded_cents
from tillhouse.functions.times import (
    HOUR,
    MINUTE,
    micros,
    add_duration,
    time_bucket_start,
    time_bucket,
    utc_date,
)
from tillhouse.operators.gold import SALES_WINDOW, purchases


def _hour_start(hour: Column) -> Column:
    return timestamp_micros(hour * micros(HOUR))


def compute_revenue_trend(events: DataFrame) -> DataFrame:
    """Return daily revenue per category with its 7-day rolling sum, running total and week-over-week ratio."""
    daily_window = Window.partitionBy("category").orderBy(unix_date("event_date"))

    def sum_revenue_between(start: int, end: int) -> Column:
        return (
            F.sum(to_cents("revenue")).over(daily_window.rangeBetween(start, end)) / 100
        )

    week_ago_revenue = sum_revenue_between(-7, -7)
    return (
        purchases(events, "event_timestamp")
        .groupBy("category", utc_date("event_timestamp").alias("event_date"))
        .agg(money_sum("price").alias("revenue"))
        .withColumns(
            {
                "revenue_7d": sum_revenue_between(-6, 0),
                "revenue_to_date": sum_revenue_between(Window.unboundedPreceding, 0),
                "week_ratio": when(
                    to_rounded_cents(week_ago_revenue) != 0,
                    col("revenue") / week_ago_revenue,
                ),
            }
        )
    )


def detect_hourly_anomalies(
    events: DataFrame, history_days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Find hours when a category's purchase count deviates from the same hour over the previous ``history_days``.

    The score is the deviation from the historical mean in Poisson standard deviations. A day is evaluated only if
    it and every lookback day had a purchase in some category. Each count is exploded to the later hours whose
    baseline includes it, which also covers hours with no purchases without needing a date spine.
    """
    if not 1 <= history_days <= 62:
        raise ValueError("history_days must be from 1 to 62")
    days_later = col("days_later")
    counts_with_baseline = (
        purchases(events, "event_timestamp")
        .groupBy("category", time_bucket("event_timestamp", HOUR).alias("hour"))
        .count()
        .withColumn("days_later", explode(sequence(lit(0), lit(history_days))))
        .groupBy("category", (col("hour") + 24 * days_later).alias("hour"))
        .agg(
            F.sum(when(days_later == 0, col("count")).otherwise(0)).alias("purchases"),
            (
                F.sum(when(days_later > 0, col("count")).otherwise(0)) / history_days
            ).alias("expected"),
            bit_or(expr("shiftleft(1L, days_later)")).alias("days_seen"),
        )
    )
    trading_days = bit_count(
        bit_or("days_seen").over(Window.partitionBy(floor(col("hour") / 24)))
    )
    score = (col("purchases") - col("expected")) / sqrt(col("expected") + 1)
    return (
        counts_with_baseline.withColumns({"trading_days": trading_days, "score": score})
        .filter(
            (col("trading_days") > history_days)
            & (F.round(F.abs("score"), 6) > threshold)
        )
        .select(
            "category",
            _hour_start(col("hour")).alias("hour_start"),
            "purchases",
            "expected",
            "score",
        )
    )


def find_sales_gaps(events: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive hours with traffic but no purchases."""
    hours_without_sales = (
        events.filter(has("event_timestamp"))
        .groupBy(time_bucket("event_timestamp", HOUR).alias("hour"))
        .agg(
            count("*").alias("event_count"),
            count_if(is_view()).alias("views"),
            count_if(is_cart()).alias("carts"),
            count_if(is_purchase()).alias("purchases"),
        )
        .filter(col("purchases") == 0)
    )
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    return (
        hours_without_sales.withColumn(
            "run", col("hour") - row_number().over(Window.orderBy("hour"))
        )
        .groupBy("run")
        .agg(
            _hour_start(F.min("hour")).alias("run_start"),
            _hour_start(F.max("hour") + 1).alias("run_end"),
            count("*").alias("dry_hours"),
            *(F.sum(name).alias(name) for name in ("event_count", "views", "carts")),
        )
        .drop("run")
    )


def late_purchases(
    silver: DataFrame,
    delay_minutes: Sequence[int] = (10, 60, 1440),
    window_duration: timedelta = SALES_WINDOW,
) -> DataFrame:
    """Return the purchases and revenue that the sales stream would drop, per processing date and watermark delay.

    A purchase is late if its window ended at or before the watermark: the maximum event time of previously
    processed purchases, minus the delay. That running maximum is computed within each processing hour and then
    combined with the maximum from all earlier hours.
    """
    purchase_events = purchases(silver, "event_timestamp")
    processing_hour = time_bucket("processed_at", HOUR)
    arrivals = (
        purchase_events.groupBy(
            "processed_at",
            add_duration(
                time_bucket_start("event_timestamp", window_duration), window_duration
            ).alias("window_end"),
        )
        .agg(
            count("*").alias("rows"),
            money_sum("price").alias("revenue"),
            F.max("event_timestamp").alias("last"),
        )
        .withColumn("hour", processing_hour)
    )
    prior_hours_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_event_times = (
        purchase_events.groupBy(processing_hour.alias("hour"))
        .agg(F.max("event_timestamp").alias("last"))
        .select("hour", F.max("last").over(prior_hours_window).alias("front"))
    )
    hour_window = Window.partitionBy("hour").orderBy(unix_micros("processed_at"))
    max_event_time = greatest(
        "front",
        F.max("last").over(hour_window.rangeBetween(Window.unboundedPreceding, -1)),
    )
    lateness_micros = unix_micros("front") - unix_micros("window_end")
    is_late = lateness_micros >= col("delay_minutes").cast("long") * micros(MINUTE)
    return (
        arrivals.join(prior_max_event_times, "hour")
        .withColumn("front", max_event_time)
        .withColumn("delay_minutes", explode(lit(list(delay_minutes))))
        .groupBy(utc_date("processed_at").alias("processed_date"), "delay_minutes")
        .agg(
            F.sum("rows").alias("purchases"),
            F.sum(when(is_late, col("rows")).otherwise(0)).alias("late_purchases"),
            money_sum(when(is_late, col("revenue"))).alias("late_revenue"),
        )
    )
