"""Cross-session user journeys: view-to-purchase attribution and cart abandonment."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    lit,
    struct,
    when,
)

from tillhouse.functions.events import has, is_cart, is_purchase, is_view
from tillhouse.functions.money import money_sum
from tillhouse.functions.times import (
    DAY,
    HOUR,
    WEEK,
    seconds_between,
    add_duration,
    time_bucket,
)
from tillhouse.operators.gold import purchases
from tillhouse.operators.joins import lookup
from tillhouse.operators.sequences import with_last_non_null

_USER_PRODUCT_KEYS = ("user_id", "product_id")


def abandoned_carts(silver: DataFrame, timeout: timedelta = DAY) -> DataFrame:
    """Return cart events where the user did not buy the product within ``timeout``.

    Carts whose timeout has not yet elapsed are excluded. Events are grouped into time buckets of length
    ``timeout``, so only two purchases need checking: the last in the cart's bucket and the first in the next.
    Each cart therefore joins to at most one summary row, however often the product was bought.
    """
    event_time = col("event_timestamp")
    bucket = time_bucket("event_timestamp", timeout)
    purchase_bounds = (
        purchases(silver, *_USER_PRODUCT_KEYS, "event_timestamp")
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy(*_USER_PRODUCT_KEYS, (bucket - col("ahead")).alias("slot"))
        .agg(
            F.max(when(col("ahead") == 0, event_time)).alias("last_in_slot"),
            F.min(when(col("ahead") == 1, event_time)).alias("first_in_next"),
        )
    )
    deadline = add_duration("carted_at", timeout)
    carts = (
        silver.filter(is_cart() & has(*_USER_PRODUCT_KEYS, "event_timestamp"))
        .select(
            "event_id",
            *_USER_PRODUCT_KEYS,
            event_time.alias("carted_at"),
            "price",
            bucket.alias("slot")
        )
        .filter(deadline <= silver.select(F.max("processed_at")).scalar())
    )
    is_converted = (col("last_in_slot") >= col("carted_at")) | (
        col("first_in_next") <= deadline
    )
    return lookup(
        carts,
        purchase_bounds,
        [*_USER_PRODUCT_KEYS, "slot"],
        "left_anti",
        where=is_converted,
    ).drop("slot")


def last_view_attribution(
    events: DataFrame, lookback: timedelta = WEEK, segment: timedelta = HOUR
) -> DataFrame:
    """Attribute purchases and revenue to the platform of the buyer's last view of the product within ``lookback``.

    ``segment`` limits the time range of events that a single task sorts for each user and product.
    """
    is_attributable = has(*_USER_PRODUCT_KEYS, "event_timestamp")
    grouped_events = (
        events.filter(is_attributable & (is_view() | is_purchase()))
        .groupBy(
            *_USER_PRODUCT_KEYS,
            "event_timestamp",
            is_purchase().alias("bought"),
            "platform"
        )
        .agg(count("*").alias("rows"), money_sum("price").alias("price"))
    )
    # On timestamp ties, views sort before purchases, and the smallest platform sorts last to count as the latest.
    with_last_view = with_last_non_null(
        grouped_events,
        keys=_USER_PRODUCT_KEYS,
        order=["event_timestamp", "bought", desc_nulls_last("platform")],
        segment=time_bucket("event_timestamp", segment),
        value=when(~col("bought"), struct("event_timestamp", "platform")),
        wanted=col("bought"),
    )
    unattributable = (
        purchases(events)
        .filter(~is_attributable)
        .select("platform", "price", lit(1).alias("rows"))
    )
    is_within_lookback = col("event_timestamp") <= add_duration(
        "latest.event_timestamp", lookback
    )
    lag_seconds = seconds_between("source.event_timestamp", "event_timestamp")
    return (
        with_last_view.withColumn("source", when(is_within_lookback, col("latest")))
        .unionByName(unattributable, allowMissingColumns=True)
        .groupBy(
            has("source").alias("attributed"),
            col("source.platform").alias("view_platform"),
            col("platform").alias("purchase_platform"),
        )
        .agg(
            F.sum("rows").alias("purchases"),
            money_sum("price").alias("revenue"),
            (F.sum(lag_seconds * col("rows")) / F.sum("rows")).alias(
                "mean_lag_seconds"
            ),
        )
    )
