"""Gold sales aggregates. Every purchase row is counted, and null keys form their own groups."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping_id

from tillhouse.functions.events import distinct_count, has, is_purchase
from tillhouse.functions.money import money_sum, to_rounded_cents
from tillhouse.functions.times import (
    HOUR,
    MINUTE,
    add_duration,
    time_bucket_start,
    utc_date,
)
from tillhouse.operators.ranking import top

SALES_WINDOW = 10 * MINUTE


def purchases(events: DataFrame, *required_cols: str) -> DataFrame:
    """Filter ``events`` to purchases with non-null values in all ``required_cols``."""
    return events.filter(is_purchase() & has("event_type", *required_cols))


def sales_measures(exact: bool) -> list[Column]:
    """Return aggregate expressions for revenue, transactions and buyers. ``exact`` affects only the buyer count."""
    return [
        money_sum("price").alias("total_revenue"),
        count("*").alias("total_transactions"),
        distinct_count("user_id", exact).alias("unique_buyers"),
    ]


def with_hour_bounds(events: DataFrame) -> DataFrame:
    """Add the start and end of each event's UTC hour. Both are null if the timestamp is null."""
    start = time_bucket_start("event_timestamp", HOUR)
    return events.withColumns(
        {"hour_start": start, "hour_end": add_duration(start, HOUR)}
    )


def category_sales(events: DataFrame, exact: bool = False) -> DataFrame:
    """Aggregate sales by hour and category. Approximate buyer counts avoid shuffling every hour's buyer IDs."""
    return (
        with_hour_bounds(purchases(events))
        .groupBy("hour_start", "hour_end", "category")
        .agg(*sales_measures(exact))
    )


def product_sales(events: DataFrame) -> DataFrame:
    """Aggregate revenue and units by product and category. A product sold in two categories produces two rows."""
    return (
        purchases(events)
        .groupBy("product_id", "category")
        .agg(money_sum("price").alias("total_revenue"), count("*").alias("units_sold"))
    )


def user_stats(events: DataFrame, exact: bool = True) -> DataFrame:
    """Compute each user's total spend, purchase count and number of sessions with a purchase.

    Session counts are exact by default: most users have few sessions, so their IDs take less space than a sketch.
    """
    return (
        purchases(events)
        .groupBy("user_id")
        .agg(
            money_sum("price").alias("total_spend"),
            count("*").alias("purchase_count"),
            distinct_count("session_id", exact).alias("session_count"),
        )
    )


def revenue_sort_order(
    revenue_col: str, tiebreakers: Sequence[str]
) -> list[Column | str]:
    """Return a deterministic sort order: ``revenue_col`` in whole cents descending, then ``tiebreakers``."""
    return [to_rounded_cents(revenue_col).desc(), *tiebreakers]


def top_products(sales: DataFrame, places: int = 20) -> DataFrame:
    return top(
        sales, revenue_sort_order("total_revenue", ["product_id", "category"]), places
    )


def top_users(stats: DataFrame, places: int = 20) -> DataFrame:
    return top(stats, revenue_sort_order("total_spend", ["user_id"]), places)


def window_sales(
    events: DataFrame, width: timedelta = SALES_WINDOW, exact: bool = False
) -> DataFrame:
    """Aggregate sales by tumbling window and category like the sales stream, but including open windows."""
    start = time_bucket_start("event_timestamp", width)
    return (
        purchases(events, "event_timestamp")
        .groupBy(
            start.alias("window_start"),
            add_duration(start, width).alias("window_end"),
            "category",
        )
        .agg(*sales_measures(exact))
    )


def find_undercounted_windows(
    published: DataFrame, events: DataFrame, width: timedelta = SALES_WINDOW
) -> DataFrame:
    """Return windows where the ``published`` stream output undercounts purchases in ``events``, with the shortfall.

    Windows after the last published one are excluded because they may still be open.
    """
    keys = ["window_start", "window_end", "category"]
    expected = window_sales(events, width).filter(
        col("window_end") <= published.select(F.max("window_end")).scalar()
    )
    return (
        expected.select(*keys, "total_transactions", "total_revenue")
        .union(
            published.select(*keys, -col("total_transactions"), -col("total_revenue"))
        )
        .groupBy(*keys)
        .agg(
            F.sum("total_transactions").alias("missed_transactions"),
            money_sum("total_revenue").alias("missed_revenue"),
        )
        .filter(col("missed_transactions") != 0)
    )


def latest_window_sales(
    events: DataFrame, width: timedelta = SALES_WINDOW, places: int = 20
) -> DataFrame:
    """Return sales for the most recent windows, with each window's categories in descending revenue order."""
    sales = window_sales(events, width).drop("window_end", "unique_buyers")
    return top(
        sales,
        [desc("window_start"), *revenue_sort_order("total_revenue", ["category"])],
        places,
    )


def sales_cube(events: DataFrame) -> DataFrame:
    """Aggregate sales by day, category and platform, including all subtotals.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions: day (4), category (2) and platform (1).
    """
    dimensions = ["event_date", "category", "platform"]
    return (
        purchases(events)
        .withColumn("event_date", utc_date("event_timestamp"))
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("level"), *sales_measures(exact=True))
        .select(
            "level", *dimensions, "total_revenue", "total_transactions", "unique_buyers"
        )
    )
