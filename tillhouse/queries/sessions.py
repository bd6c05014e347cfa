"""Session, visit, conversion funnel and attribution queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import journeys, sessions
from tillhouse.queries.sql_parts import REVENUE_EXPR
from tillhouse.sources.datasets import load


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its start and end times, activity counts, entry product and revenue."""
    return sessions.summarize_sessions(load(spark, data_dir, "silver_events"))


SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'view_item') AS views, count(*) FILTER (event_type = 'add_to_cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products, {REVENUE_EXPR} AS revenue,
       first(product_id ORDER BY event_timestamp, product_id)
           FILTER (event_timestamp IS NOT NULL AND product_id IS NOT NULL) AS entry_product
FROM silver_events WHERE session_id IS NOT NULL GROUP BY ALL"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered session conversion funnel (view, cart, purchase) by day and platform."""
    return sessions.compute_conversion_funnel(load(spark, data_dir, "silver_events"))


SESSION_FUNNEL_SQL = """
WITH entries AS (
    SELECT session_id, event_timestamp AS viewed_at, platform FROM silver_events
    WHERE event_type = 'view_item' AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, platform NULLS FIRST) = 1
), carts AS (
    SELECT *, (SELECT min(event_timestamp) FROM silver_events WHERE session_id = entries.session_id
               AND event_type = 'add_to_cart' AND event_timestamp >= viewed_at) AS carted_at
    FROM entries
), steps AS (
    SELECT *, (SELECT min(event_timestamp) FROM silver_events WHERE session_id = carts.session_id
               AND event_type = 'purchase' AND event_timestamp >= carted_at) AS purchased_at
    FROM carts
)
SELECT viewed_at::DATE AS entry_date, platform, count(*) AS viewed, count(carted_at) AS carted,
       count(purchased_at) AS purchased, purchased / viewed AS conversion
FROM steps GROUP BY entry_date, platform"""


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits with a 30-minute inactivity timeout, regardless of session ID."""
    return sessions.sessionize_visits(load(spark, data_dir, "silver_events"))


USER_VISITS_SQL = f"""
WITH used AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS pause
    FROM silver_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit_no
    FROM used
)
SELECT user_id, visit_no, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS event_count, count(DISTINCT session_id) AS sessions, {REVENUE_EXPR} AS revenue
FROM numbered GROUP BY ALL"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-to-cart events where the user did not purchase the product within 24 hours."""
    return journeys.abandoned_carts(load(spark, data_dir, "silver_events"))


ABANDONED_CARTS_SQL = """
SELECT event_id, user_id, product_id, event_timestamp AS carted_at, price
FROM silver_events AS cart
WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND event_timestamp <= (SELECT max(processed_at) FROM silver_events) - INTERVAL 24 HOUR
  AND NOT EXISTS (
      FROM silver_events WHERE event_type = 'purchase' AND user_id = cart.user_id AND product_id = cart.product_id
       AND event_timestamp BETWEEN cart.event_timestamp AND cart.event_timestamp + INTERVAL 24 HOUR
  )"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the platform of the buyer's last view of the product, with a seven-day lookback."""
    return journeys.last_view_attribution(load(spark, data_dir, "silver_events"))


PURCHASE_ATTRIBUTION_SQL = f"""
WITH bought AS (SELECT *, row_number() OVER () AS purchase_no FROM silver_events WHERE event_type = 'purchase'),
traced AS (
    SELECT bought.*, seen.event_timestamp AS viewed_at, seen.platform AS view_platform
    FROM bought LEFT JOIN (FROM silver_events WHERE event_type = 'view_item') AS seen
      ON seen.user_id = bought.user_id AND seen.product_id = bought.product_id
     AND seen.event_timestamp BETWEEN bought.event_timestamp - INTERVAL 168 HOUR AND bought.event_timestamp
    QUALIFY row_number() OVER (PARTITION BY purchase_no ORDER BY viewed_at DESC, view_platform NULLS FIRST) = 1
)
SELECT viewed_at IS NOT NULL AS attributed, view_platform, platform AS purchase_platform, count(*) AS purchases,
       {REVENUE_EXPR} AS revenue, avg(epoch_us(event_timestamp) - epoch_us(viewed_at)) / 1e6 AS mean_lag_seconds
FROM traced GROUP BY ALL"""
