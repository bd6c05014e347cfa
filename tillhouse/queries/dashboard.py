"""Dashboard queries over the live purchase feed and the Gold exports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import dashboard
from tillhouse.operators.silver import clean
from tillhouse.plans.gold import CATEGORY_SALES, TOP_PRODUCTS, USER_STATS, GoldTable
from tillhouse.queries.gold import GOLD_TOP_PRODUCTS_SQL, GOLD_TOP_USERS_SQL
from tillhouse.queries.sql_parts import (
    CLEANED_EVENTS_CTE,
    FEED_CTE,
    PRICE_IS_NAN_EXPR,
    PURCHASES_CTE,
    REVENUE_EXPR,
    TIMESTAMPED_PURCHASES_CTE,
)
from tillhouse.schemas import FEED_LINE_SCHEMA
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import get_dataset_path, load
from tillhouse.sources.files import Location
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.warehouse import Warehouse


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the purchase feed. It isn't written until the first purchase, so treat a missing feed as empty."""
    if not Location(spark, get_dataset_path(data_dir, "purchase_feed")).exists():
        return dashboard.parse_feed(create_dataframe(spark, [], FEED_LINE_SCHEMA))
    return dashboard.parse_feed(load(spark, data_dir, "purchase_feed"))


def _export_and_read(
    spark: SparkSession, data_dir: str, gold_table: GoldTable, warehouse: Warehouse
) -> DataFrame:
    gold_table.write_export(
        gold_table.compute(load(spark, data_dir, "silver_events")), warehouse
    )
    return gold_table.export_in(warehouse).read()


def purchase_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned Bronze purchases to the CSV feed, then read it back and return it."""
    feed = Warehouse.scratch(spark).feed
    feed.append_once(
        dashboard.feed_rows(clean(load(spark, data_dir, "bronze_events"))),
        commit="backlog",
    )
    return feed.read()


PURCHASE_FEED_EXPORT_SQL = f"""
WITH {CLEANED_EVENTS_CTE}
SELECT event_timestamp::TIMESTAMP::TEXT AS event_timestamp, nullif(category, '') AS category,
       CASE WHEN NOT {PRICE_IS_NAN_EXPR} THEN price END AS price, nullif(user_id, '') AS user_id
FROM cleaned WHERE event_type = 'purchase'"""


def live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, transactions and distinct buyers for the whole feed, as numbers and formatted strings."""
    return dashboard.live_kpis(_read_feed(spark, data_dir))


LIVE_KPIS_SQL = f"""
WITH {FEED_CTE}
SELECT coalesce(sum(price), 0) AS total_revenue, count(*) AS transactions, count(DISTINCT user_id) AS unique_buyers,
       format('${{:,.2f}}', total_revenue) AS revenue_text, format('{{:,}}', transactions) AS transactions_text,
       format('{{:,}}', unique_buyers) AS buyers_text
FROM feed"""


def live_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category from the feed."""
    return dashboard.live_category_revenue(_read_feed(spark, data_dir))


LIVE_CATEGORY_REVENUE_SQL = f"""
WITH {FEED_CTE}
SELECT category, coalesce(sum(price), 0) AS total_revenue FROM feed WHERE category IS NOT NULL GROUP BY ALL"""


def live_latest_purchases(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the latest ``limit`` purchases in the feed."""
    return dashboard.latest_purchases(_read_feed(spark, data_dir), limit)


LIVE_LATEST_PURCHASES_SQL = f"""
WITH {FEED_CTE}
SELECT row_number() OVER (
           ORDER BY event_timestamp DESC NULLS LAST, category NULLS FIRST, price NULLS FIRST, user_id NULLS FIRST
       )::INT AS place, *
FROM feed QUALIFY place <= 10"""


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed against Silver and return missing, corrupted or duplicated purchases."""
    return dashboard.reconcile_feed(
        _read_feed(spark, data_dir), load(spark, data_dir, "silver_events")
    )


FEED_RECONCILIATION_SQL = rf"""
WITH {FEED_CTE}, {PURCHASES_CTE}, sides AS (
    SELECT CASE WHEN regexp_full_match(event_timestamp, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(event_timestamp AS TIMESTAMPTZ) END AS event_timestamp,
           category, price, user_id, true AS fed
    FROM feed
    UNION ALL
    SELECT event_timestamp, nullif(category, ''), CASE WHEN isfinite(price) THEN price END, nullif(user_id, ''), false
    FROM purchases
)
SELECT * EXCLUDE (fed), count(*) FILTER (fed) AS feed_rows, count(*) FILTER (NOT fed) AS silver_rows
FROM sides GROUP BY ALL HAVING feed_rows <> silver_rows"""


def dashboard_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly revenue by category with each hour's total, read back from the Gold export."""
    return dashboard.hourly_revenue(
        _export_and_read(spark, data_dir, CATEGORY_SALES, Warehouse.scratch(spark))
    )


DASHBOARD_HOURLY_REVENUE_SQL = f"""
WITH {TIMESTAMPED_PURCHASES_CTE}, hours AS (
    SELECT date_trunc('hour', event_timestamp) AS hour_start, nullif(category, '') AS category,
           {REVENUE_EXPR} AS total_revenue
    FROM purchases GROUP BY ALL
)
SELECT *, sum(total_revenue) OVER (PARTITION BY hour_start) AS hour_revenue FROM hours"""


def dashboard_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue and top 10 users by spend, read back from the top-20 exports."""
    warehouse = Warehouse.scratch(spark)
    products, users = run_concurrently(
        spark,
        lambda: _export_and_read(spark, data_dir, TOP_PRODUCTS, warehouse),
        lambda: _export_and_read(spark, data_dir, USER_STATS, warehouse),
    )
    return dashboard.leaderboards(products, users)


DASHBOARD_LEADERS_SQL = f"""
SELECT 'products' AS board, place, nullif(product_id, '') AS leader_id, nullif(category, '') AS category,
       total_revenue AS revenue, units_sold AS purchases
FROM ({GOLD_TOP_PRODUCTS_SQL}) WHERE place <= 10
UNION ALL
SELECT 'users', place, nullif(user_id, ''), NULL, total_spend, purchase_count
FROM ({GOLD_TOP_USERS_SQL}) WHERE place <= 10"""
