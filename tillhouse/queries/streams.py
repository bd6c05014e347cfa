"""Queries that run the sales and behaviour streams until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from tillhouse.functions.times import utc_date, week_start
from tillhouse.operators.gold import find_undercounted_windows
from tillhouse.queries.inputs import build_drain_options
from tillhouse.queries.sql_parts import (
    EVENT_TIME_EXPR,
    FEED_CTE,
    PARSED_MESSAGES_CTE,
    PURCHASES_CTE,
    REVENUE_EXPR,
    TIMESTAMPED_PURCHASES_CTE,
)
from tillhouse.sources.datasets import load, load_stream
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import behaviour, gold
from tillhouse.streaming.chain import WINDOW_SALES_TABLE, start_chain
from tillhouse.streaming.replay import ReplayDataset
from tillhouse.streaming.runner import StreamJob


def _drain_to_table(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    start_stream: StreamJob,
    table_name: str,
    fan_out: int = 1,
) -> Table:
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(table_name)
    options = build_drain_options(warehouse, table_name, data_dir, dataset, fan_out)
    start_stream(
        load_stream(spark, data_dir, dataset), table, options
    ).awaitTermination()
    return table


_CLOSED_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, event_timestamp) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, category,
       {REVENUE_EXPR} AS total_revenue, count(*) AS total_transactions, count(DISTINCT user_id) AS unique_buyers
FROM purchases GROUP BY window_start, category
HAVING window_end <= (SELECT max(event_timestamp) FROM purchases) - INTERVAL 10 MINUTE"""


def gold_stream_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per category for each finalized 10-minute window of the Silver stream."""
    return _drain_to_table(
        spark, data_dir, "silver_events", gold.start_window_sales, WINDOW_SALES_TABLE
    ).read()


EXACT_WINDOW_SALES_SQL = f"WITH {TIMESTAMPED_PURCHASES_CTE} {_CLOSED_WINDOWS_SQL}"


def stream_topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through Bronze, Silver and Gold and return the 10-minute sales windows."""
    warehouse = Warehouse.scratch(spark)
    options = build_drain_options(warehouse, "chain", data_dir, "topic_messages")
    start_chain(load_stream(spark, data_dir, "topic_messages"), warehouse, options)
    return warehouse.table(WINDOW_SALES_TABLE).read()


EXACT_TOPIC_SALES_SQL = f"""
WITH {PARSED_MESSAGES_CTE}, silver AS (
    SELECT * REPLACE ({EVENT_TIME_EXPR} AS event_timestamp) FROM parsed WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, partition_id, msg_offset) = 1
), purchases AS (FROM silver WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL)
{_CLOSED_WINDOWS_SQL}"""


def gold_stream_late_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver through the sales stream, restarting it for each week, and return the emitted windows."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(WINDOW_SALES_TABLE)
    options = build_drain_options(warehouse, "gold", data_dir, "silver_events")
    silver_df = load(spark, data_dir, "silver_events").drop(
        "event_id", "session_id", "product_id", "platform"
    )
    replay = ReplayDataset(silver_df, unix_date(week_start(utc_date("processed_at"))))
    table.create(gold.aggregate_finalized_window_sales(replay.stream).schema)
    for week in replay.periods():
        replay.release(week)
        gold.start_window_sales(replay.stream, table, options).awaitTermination()
    return table.read().drop("unique_buyers")


GOLD_STREAM_LATE_RESTART_SQL = f"""
WITH arrivals AS (
    SELECT *, max(event_timestamp) OVER (
                  ORDER BY date_trunc('week', processed_at) GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) - INTERVAL 10 MINUTE AS watermark
    FROM silver_events WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
), purchases AS (
    FROM arrivals
    WHERE watermark IS NULL OR time_bucket(INTERVAL 10 MINUTE, event_timestamp) + INTERVAL 10 MINUTE > watermark
)
SELECT * EXCLUDE (unique_buyers) FROM ({_CLOSED_WINDOWS_SQL})"""


def gold_stream_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and revenue dropped as late data from each window of the weekly replay."""
    return find_undercounted_windows(
        gold_stream_late_restart(spark, data_dir),
        load(spark, data_dir, "silver_events"),
    )


GOLD_STREAM_SHORTFALL_SQL = f"""
WITH published AS ({GOLD_STREAM_LATE_RESTART_SQL}), due AS ({EXACT_WINDOW_SALES_SQL})
SELECT due.window_start, due.window_end, due.category,
       due.total_transactions - coalesce(published.total_transactions, 0) AS missed_transactions,
       due.total_revenue - coalesce(published.total_revenue, 0) AS missed_revenue
FROM due LEFT JOIN published
  ON published.window_start = due.window_start AND published.category IS NOT DISTINCT FROM due.category
WHERE missed_transactions <> 0 AND due.window_end <= (SELECT max(window_end) FROM published)"""


def stream_live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the purchase feed and return the dashboard's running totals, overall and per category."""
    return _drain_to_table(
        spark, data_dir, "purchase_feed", gold.start_live_totals, "live_totals"
    ).read()


EXACT_LIVE_TOTALS_SQL = f"""
WITH {FEED_CTE}
SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category, coalesce(sum(price), 0) AS total_revenue,
       count(*) AS transactions, count(DISTINCT user_id) AS unique_buyers
FROM feed GROUP BY ROLLUP (category) HAVING transactions > 0 AND (scope = 'all' OR category IS NOT NULL)"""


def stream_user_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's lifetime spend, upserted from the Silver stream."""
    return gold.get_latest_user_spend(
        _drain_to_table(
            spark, data_dir, "silver_events", gold.start_user_spend, "user_spend"
        )
    )


STREAM_USER_STATS_UPSERT_SQL = f"""
WITH {PURCHASES_CTE}
SELECT user_id, {REVENUE_EXPR} AS total_spend, count(*) AS purchase_count,
       min(event_timestamp) AS first_purchase_at, max(event_timestamp) AS last_purchase_at
FROM purchases GROUP BY ALL"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed products per one-hour window, sliding every ten minutes."""
    start_stream = behaviour.start_trending_products
    windows_per_view = behaviour.TRENDING_SPAN // behaviour.TRENDING_EVERY
    return _drain_to_table(
        spark,
        data_dir,
        "silver_events",
        start_stream,
        "trending_products",
        windows_per_view,
    ).read()


STREAM_TRENDING_PRODUCTS_SQL = """
WITH viewed AS (
    FROM silver_events WHERE event_type = 'view_item' AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
), counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_timestamp) - to_minutes(10 * step) AS window_start,
           product_id, count(*) AS views
    FROM viewed, range(6) AS steps(step) GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY views DESC, product_id)::INT AS place, product_id, views
FROM counts WHERE window_end <= (SELECT max(event_timestamp) FROM viewed) - INTERVAL 10 MINUTE QUALIFY place <= 3"""


def stream_session_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session window closed by a 30-minute inactivity gap."""
    return _drain_to_table(
        spark,
        data_dir,
        "silver_events",
        behaviour.start_closed_sessions,
        "closed_sessions",
    ).read()


STREAM_SESSION_CLOSE_SQL = f"""
WITH used AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY session_id ORDER BY event_timestamp) AS pause
    FROM silver_events WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY session_id ORDER BY event_timestamp) AS stretch
    FROM used
)
SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases, {REVENUE_EXPR} AS revenue
FROM numbered GROUP BY session_id, stretch
HAVING ended_at + INTERVAL 40 MINUTE <= (SELECT date_trunc('millisecond', max(event_timestamp)) FROM used)"""


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming cart events to the purchases that follow within 30 minutes."""
    return _drain_to_table(
        spark,
        data_dir,
        "silver_events",
        behaviour.start_cart_conversions,
        "cart_conversions",
    ).read()


STREAM_CART_CONVERSION_SQL = """
SELECT cart.event_id AS cart_event_id, bought.event_id AS purchase_event_id, session_id, product_id,
       cart.event_timestamp AS carted_at, bought.event_timestamp AS purchased_at
FROM silver_events AS cart JOIN silver_events AS bought USING (session_id, product_id)
WHERE cart.event_type = 'add_to_cart' AND bought.event_type = 'purchase'
  AND purchased_at BETWEEN carted_at AND carted_at + INTERVAL 30 MINUTE"""
