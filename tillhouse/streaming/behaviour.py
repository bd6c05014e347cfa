"""Real-time shopper behaviour analytics: trending products, closed sessions and cart conversions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    session_window,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.events import (
    has,
    is_cart,
    is_purchase,
    is_view,
    purchase_revenue,
)
from tillhouse.functions.times import HOUR, MINUTE, format_duration, time_bucket
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.sessions import VISIT_INACTIVITY_GAP
from tillhouse.sources.tables import Table
from tillhouse.streaming.combine import collect_duplicates_within_batch
from tillhouse.streaming.runner import (
    StreamOptions,
    require_empty_unless_resuming,
    start_append_stream,
    start_batches,
)
from tillhouse.streaming.watermarks import (
    ALLOWED_LATENESS,
    restore_timestamp,
    with_shifted_watermark,
    get_window_bounds,
)

TRENDING_SPAN = HOUR
TRENDING_EVERY = 10 * MINUTE


def start_trending_products(
    silver: DataFrame,
    table: Table,
    options: StreamOptions,
    span: timedelta = TRENDING_SPAN,
    every: timedelta = TRENDING_EVERY,
    places: int = 3,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append the most viewed products of each sliding window once it has closed.

    All counts for a window are emitted in the same micro-batch, so ranking within that batch is final.
    Each view belongs to ``span / every`` windows. Views are repartitioned evenly to the state partition count before
    this expansion, so ``options.state_partitions`` bounds the counts per task regardless of source partitioning.
    """
    num_partitions = options.state_partitions or int(
        silver.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    views_df = silver.filter(is_view() & has("product_id", "event_timestamp")).select(
        "product_id", "event_timestamp"
    )
    counts_df = (
        with_shifted_watermark(
            views_df.repartition(num_partitions), "event_timestamp", lateness
        )
        .groupBy(
            window("event_timestamp", format_duration(span), format_duration(every)),
            "product_id",
        )
        .agg(count("*").alias("views"))
        .select(*get_window_bounds(), "product_id", "views")
    )

    def get_top_products(closed_windows_df: DataFrame) -> DataFrame:
        ranked_df = top_per_group(
            closed_windows_df, ["window_start"], [desc("views"), "product_id"], places
        )
        return ranked_df.select(
            "window_start", "window_end", "place", "product_id", "views"
        )

    require_empty_unless_resuming(options, table)
    table.create(get_top_products(counts_df).schema)
    return start_batches(
        counts_df,
        lambda batch: batch.append(table, get_top_products(batch.rows)),
        options,
    )


def start_closed_sessions(
    silver: DataFrame,
    table: Table,
    options: StreamOptions,
    silence: timedelta = VISIT_INACTIVITY_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append a summary of each session window after an inactivity gap of ``silence``, then evict its state."""
    sessions_df = (
        with_shifted_watermark(
            silver.filter(has("session_id", "event_timestamp")),
            "event_timestamp",
            lateness,
        )
        .groupBy(
            "session_id", session_window("event_timestamp", format_duration(silence))
        )
        .agg(
            restore_timestamp(F.min("event_timestamp")).alias("started_at"),
            restore_timestamp(F.max("event_timestamp")).alias("ended_at"),
            count("*").alias("event_count"),
            count_if(is_purchase()).alias("purchases"),
            purchase_revenue().alias("revenue"),
        )
    )
    return start_append_stream(sessions_df.drop("session_window"), table, options)


def start_cart_conversions(
    silver: DataFrame,
    table: Table,
    options: StreamOptions,
    within: timedelta = 30 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
    salts: int = 4,
) -> StreamingQuery:
    """Append each cart event paired with every purchase of that product in the same session up to ``within`` later.

    The cart event's time bucket is part of the join key, and each purchase joins to its own bucket and the previous
    one, so only rows close in time are compared. Cart events are salted across ``salts`` keys and purchases are
    replicated to every salt, which spreads a hot session and product key over that many tasks. For an existing
    checkpoint, ``salts`` may be increased but not decreased.
    """
    keys = ["session_id", "product_id"]

    def prepare_join_side(condition: Column, id_col: str, time_col: str) -> DataFrame:
        events_df = silver.filter(condition & has(*keys, "event_timestamp")).select(
            *keys, "event_id", "event_timestamp"
        )
        grouped_df = collect_duplicates_within_batch(
            events_df.toDF(*keys, id_col, time_col), id_col
        )
        return with_shifted_watermark(
            grouped_df.withColumn("slot", time_bucket(time_col, within)),
            time_col,
            lateness,
        )

    carts_df = prepare_join_side(is_cart(), "cart_event_id", "carted_at")
    purchases_df = prepare_join_side(is_purchase(), "purchase_event_id", "purchased_at")
    exploded_purchases_df = purchases_df.withColumn(
        "slot", explode(array(col("slot") - 1, "slot"))
    )
    conversions_df = (
        carts_df.withColumn("salt", pmod(F.hash("carted_at", "cart_event_id"), salts))
        .join(
            exploded_purchases_df.withColumn("salt", explode(lit(list(range(salts))))),
            [*keys, "slot", "salt"],
        )
        .filter(
            col("purchased_at").between(
                col("carted_at"), col("carted_at") + lit(within)
            )
        )
        .withColumns(
            {name: restore_timestamp(name) for name in ("carted_at", "purchased_at")}
        )
        .withColumn("cart_event_id", explode("cart_event_id"))
        .withColumn("purchase_event_id", explode("purchase_event_id"))
        .select(
            "cart_event_id", "purchase_event_id", *keys, "carted_at", "purchased_at"
        )
    )
    return start_append_stream(conversions_df, table, options)
