"""Session and visit analytics. Crawlers and shared accounts cause heavy skew in session and visit sizes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lag,
    lit,
    struct,
    when,
)

from tillhouse.functions.events import (
    has,
    is_cart,
    is_purchase,
    is_view,
    purchase_revenue,
)
from tillhouse.functions.money import money_sum
from tillhouse.functions.times import MINUTE, add_duration, time_bucket, utc_date
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

VISIT_INACTIVITY_GAP = 30 * MINUTE


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its start and end times, activity counts, revenue and entry product.

    Events are pre-aggregated by (session, product) and by (session, user). This spreads a skewed session across
    many tasks and reduces the distinct counts to row counts.
    """
    partial_aggs = (
        events.filter(has("session_id"))
        .groupingSets(
            [["session_id", "product_id"], ["session_id", "user_id"]],
            "session_id",
            "product_id",
            "user_id",
        )
        .agg(
            (grouping("product_id") == 0).alias("by_product"),
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            count("*").alias("event_count"),
            count_if(is_view()).alias("views"),
            count_if(is_cart()).alias("carts"),
            count_if(is_purchase()).alias("purchases"),
            purchase_revenue().alias("revenue"),
        )
    )

    def get_product_measure(measure: str) -> Column:
        return when(col("by_product"), col(measure))

    entry_candidate = when(
        has("started_at", "product_id"), struct("started_at", "product_id")
    )
    return partial_aggs.groupBy("session_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(
            F.sum(get_product_measure(name)).alias(name)
            for name in ("event_count", "views", "carts", "purchases")
        ),
        count("user_id").alias("users"),
        count("product_id").alias("products"),
        money_sum(get_product_measure("revenue")).alias("revenue"),
        F.min(entry_candidate)["product_id"].alias("entry_product"),
    )


def compute_conversion_funnel(events: DataFrame) -> DataFrame:
    """Count sessions reaching each funnel step (view, cart, purchase) by the date and platform of their first view.

    A session converts if and only if it has a cart event between its first view and last purchase, so no
    per-session sort is needed. The first and last cart events are almost always enough to decide this. The other
    cart events are only looked up when those two fall on opposite sides of the interval.
    """
    valid_events = events.filter(has("session_id", "event_timestamp"))
    event_time = col("event_timestamp")
    viewed_at, first_cart, last_cart, bought_at = map(
        col, ("viewed_at", "first_cart", "last_cart", "bought_at")
    )
    sessions = (
        valid_events.groupBy("session_id")
        .agg(
            F.min(
                when(is_view(), struct(event_time.alias("viewed_at"), "platform"))
            ).alias("entry"),
            F.min(when(is_cart(), event_time)).alias("first_cart"),
            F.max(when(is_cart(), event_time)).alias("last_cart"),
            F.max(when(is_purchase(), event_time)).alias("bought_at"),
        )
        .filter(has("entry"))
        .select("*", "entry.*", utc_date("entry.viewed_at").alias("entry_date"))
    )
    needs_cart_lookup = (
        (first_cart < viewed_at) & (viewed_at <= bought_at) & (bought_at < last_cart)
    )
    unresolved_session = when(
        needs_cart_lookup, struct("session_id", viewed_at, bought_at)
    ).alias("unsettled")
    counts = materialize(
        sessions.groupBy("entry_date", "platform", unresolved_session).agg(
            count("*").alias("viewed"),
            count_if(last_cart >= viewed_at).alias("carted"),
            count_if(
                first_cart.between(viewed_at, bought_at)
                | last_cart.between(viewed_at, bought_at)
            ).alias("purchased"),
        )
    )
    unresolved_intervals = counts.filter(has("unsettled")).select(
        "entry_date", "platform", "unsettled.*"
    )
    cart_events = valid_events.filter(is_cart()).select("session_id", event_time)
    converted_sessions = (
        lookup(
            cart_events,
            unresolved_intervals,
            ["session_id"],
            where=event_time.between(viewed_at, bought_at),
        )
        .select("session_id", "entry_date", "platform", lit(1).alias("purchased"))
        .distinct()
    )
    return (
        counts.unionByName(converted_sessions, allowMissingColumns=True)
        .groupBy("entry_date", "platform")
        .agg(*(F.sum(step).alias(step) for step in ("viewed", "carted", "purchased")))
        .withColumn("conversion", col("purchased") / col("viewed"))
    )


def sessionize_visits(
    events: DataFrame, gap: timedelta = VISIT_INACTIVITY_GAP
) -> DataFrame:
    """Sessionize each user's events into visits, starting a new visit after more than ``gap`` of inactivity.

    Events are grouped into time buckets of length ``gap``. A bucket cannot span two visits, so each user's buckets
    are sorted instead of their events. A session is counted once per visit, in the first bucket of that visit in
    which it appears.
    """
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    event_count = F.sum("event_count").alias("event_count")
    revenue = money_sum("revenue").alias("revenue")
    previous_bucket = lag("slot").over(
        Window.partitionBy("user_id", "session_id").orderBy("slot")
    )
    buckets = (
        events.filter(has("user_id", "event_timestamp"))
        .groupBy(
            "user_id", "session_id", time_bucket("event_timestamp", gap).alias("slot")
        )
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            count("*").alias("event_count"),
            purchase_revenue().alias("revenue"),
        )
        .withColumn("previous_slot", previous_bucket)
        .groupBy("user_id", "slot", "previous_slot")
        .agg(*time_bounds, event_count, count("session_id").alias("sessions"), revenue)
    )

    user_window = Window.partitionBy("user_id").orderBy("started_at", "previous_slot")
    preceding_window, running_window = (
        user_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    is_new_visit = coalesce(
        col("started_at") > add_duration(F.max("ended_at").over(preceding_window), gap),
        lit(True),
    )
    new_sessions = when(col("previous_slot") >= col("first_slot"), 0).otherwise(
        col("sessions")
    )
    return (
        buckets.withColumn("opening_slot", when(is_new_visit, col("slot")))
        .withColumns(
            {
                "visit_no": count("opening_slot").over(running_window),
                "first_slot": F.max("opening_slot").over(running_window),
            }
        )
        .groupBy("user_id", "visit_no")
        .agg(*time_bounds, event_count, F.sum(new_sessions).alias("sessions"), revenue)
    )
