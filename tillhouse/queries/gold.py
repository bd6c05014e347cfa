"""Batch queries for the Gold sales aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators import gold
from tillhouse.plans.gold import compute_output_totals, publish, upsert_category_sales
from tillhouse.plans.silver import DAY_COLUMN
from tillhouse.queries.sql_parts import (
    PURCHASES_CTE,
    REVENUE_EXPR,
    TIMESTAMPED_PURCHASES_CTE,
)
from tillhouse.sources.datasets import load
from tillhouse.sources.warehouse import Warehouse


def gold_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly revenue, transactions and exact distinct buyer counts per category."""
    return gold.category_sales(load(spark, data_dir, "silver_events"), exact=True)


def gold_category_sales_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sales per category with approximate distinct buyer counts, as published by the batch job."""
    return gold.category_sales(load(spark, data_dir, "silver_events"))


_HOURLY_COLUMNS = f"""
date_trunc('hour', event_timestamp) AS hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, category,
{REVENUE_EXPR} AS total_revenue, count(*) AS total_transactions, count(DISTINCT user_id) AS unique_buyers"""

GOLD_CATEGORY_SALES_SQL = f"WITH {PURCHASES_CTE} SELECT {_HOURLY_COLUMNS} FROM purchases GROUP BY hour_start, category"


def gold_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units sold per product and category."""
    return gold.product_sales(load(spark, data_dir, "silver_events"))


GOLD_PRODUCT_SALES_SQL = f"""
WITH {PURCHASES_CTE}
SELECT product_id, category, {REVENUE_EXPR} AS total_revenue, count(*) AS units_sold FROM purchases GROUP BY ALL"""


def gold_top_products(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` products by revenue."""
    return gold.top_products(gold_product_sales(spark, data_dir), limit)


GOLD_TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (
           ORDER BY round(total_revenue * 100) DESC, product_id NULLS FIRST, category NULLS FIRST
       )::INT AS place, *
FROM ({GOLD_PRODUCT_SALES_SQL}) QUALIFY place <= 20"""


def gold_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's total spend, purchase count and number of sessions with a purchase."""
    return gold.user_stats(load(spark, data_dir, "silver_events"))


GOLD_USER_STATS_SQL = f"""
WITH {PURCHASES_CTE}
SELECT user_id, {REVENUE_EXPR} AS total_spend, count(*) AS purchase_count, count(DISTINCT session_id) AS session_count
FROM purchases GROUP BY ALL"""


def gold_top_users(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` users by total spend."""
    return gold.top_users(gold_user_stats(spark, data_dir), limit)


GOLD_TOP_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(total_spend * 100) DESC, user_id NULLS FIRST)::INT AS place, *
FROM ({GOLD_USER_STATS_SQL}) QUALIFY place <= 20"""


def gold_batch_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three Gold tables and their CSV exports, and return the totals of each written output."""
    warehouse = Warehouse.scratch(spark)
    publish(load(spark, data_dir, "silver_events"), warehouse)
    return compute_output_totals(warehouse)


GOLD_BATCH_PUBLISH_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, '{output_kind}' AS output_kind, count(*) AS row_count,
           coalesce(sum({revenue_column}), 0) AS total_revenue, coalesce(sum({purchases_column}), 0)::BIGINT AS purchases
    FROM ({subquery})"""
    for table_name, output_kind, revenue_column, purchases_column, subquery in (
        (
            "gold_category_sales",
            "table",
            "total_revenue",
            "total_transactions",
            GOLD_CATEGORY_SALES_SQL,
        ),
        (
            "gold_category_sales",
            "csv",
            "total_revenue",
            "total_transactions",
            GOLD_CATEGORY_SALES_SQL,
        ),
        (
            "gold_top_products",
            "table",
            "total_revenue",
            "units_sold",
            GOLD_PRODUCT_SALES_SQL,
        ),
        (
            "gold_top_products",
            "csv",
            "total_revenue",
            "units_sold",
            GOLD_TOP_PRODUCTS_SQL,
        ),
        (
            "gold_user_stats",
            "table",
            "total_spend",
            "purchase_count",
            GOLD_USER_STATS_SQL,
        ),
        ("gold_user_stats", "csv", "total_spend", "purchase_count", GOLD_TOP_USERS_SQL),
    )
)


def gold_incremental_upsert(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 3, 24)
) -> DataFrame:
    """Build hourly sales as of ``since``, incrementally upsert from later Silver rows, and return the table."""
    sales_table = Warehouse.scratch(spark).table("gold_hourly_sales")
    silver = load(spark, data_dir, "silver_events")
    upsert_category_sales(
        silver.filter(col("processed_at") < timestamp_literal(since)), sales_table
    )
    upsert_category_sales(silver, sales_table, since)
    return sales_table.read().drop(DAY_COLUMN)


GOLD_INCREMENTAL_UPSERT_SQL = f"""
WITH {PURCHASES_CTE}
SELECT {_HOURLY_COLUMNS},
       CASE WHEN max(processed_at) < '2025-03-24' THEN 'unchanged'
            WHEN min(processed_at) >= '2025-03-24' THEN 'inserted' ELSE 'updated' END AS outcome
FROM purchases GROUP BY hour_start, category"""


def gold_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per category for every 10-minute window, to backfill or audit the stream.

    Distinct buyer counts are exact, and late-arriving purchases are included.
    """
    return gold.window_sales(load(spark, data_dir, "silver_events"), exact=True)


GOLD_WINDOW_SALES_SQL = f"""
WITH {TIMESTAMPED_PURCHASES_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, event_timestamp) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, category,
       {REVENUE_EXPR} AS total_revenue, count(*) AS total_transactions, count(DISTINCT user_id) AS unique_buyers
FROM purchases GROUP BY window_start, category"""


def gold_window_preview(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the latest 10-minute sales windows directly from Silver, including windows that are still open."""
    return gold.latest_window_sales(
        load(spark, data_dir, "silver_events"), places=limit
    )


GOLD_WINDOW_PREVIEW_SQL = f"""
SELECT row_number() OVER (
           ORDER BY window_start DESC, round(total_revenue * 100) DESC, category NULLS FIRST
       )::INT AS place, * EXCLUDE (window_end, unique_buyers)
FROM ({GOLD_WINDOW_SALES_SQL}) QUALIFY place <= 20"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by day, category and platform with all subtotals, for drill-down."""
    return gold.sales_cube(load(spark, data_dir, "silver_events"))


SALES_CUBE_SQL = f"""
WITH {PURCHASES_CTE}
SELECT grouping(event_date, category, platform)::INT AS level, event_date, category, platform,
       {REVENUE_EXPR} AS total_revenue, count(*) AS total_transactions, count(DISTINCT user_id) AS unique_buyers
FROM (SELECT *, event_timestamp::DATE AS event_date FROM purchases)
GROUP BY CUBE (event_date, category, platform) HAVING count(*) > 0"""
