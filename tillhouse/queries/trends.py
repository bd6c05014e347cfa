"""Queries about sales over time."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import trends
from tillhouse.queries.sql_parts import REVENUE_EXPR, TIMESTAMPED_PURCHASES_CTE
from tillhouse.sources.datasets import load


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with its 7-day rolling sum, running total and week-over-week ratio."""
    return trends.compute_revenue_trend(load(spark, data_dir, "silver_events"))


CATEGORY_REVENUE_TREND_SQL = f"""
WITH {TIMESTAMPED_PURCHASES_CTE}, daily AS (
    SELECT category, event_timestamp::DATE AS event_date, {REVENUE_EXPR} AS revenue FROM purchases GROUP BY ALL
)
SELECT today.*, sum(past.revenue) FILTER (past.event_date > today.event_date - 7) AS revenue_7d,
       sum(past.revenue) AS revenue_to_date,
       max(today.revenue / past.revenue)
           FILTER (past.event_date = today.event_date - 7 AND round(past.revenue * 100) <> 0) AS week_ratio
FROM daily AS today
JOIN daily AS past ON past.category IS NOT DISTINCT FROM today.category AND past.event_date <= today.event_date
GROUP BY ALL"""


def hourly_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous hourly purchase counts per category, relative to the same hour of the previous seven days."""
    return trends.detect_hourly_anomalies(load(spark, data_dir, "silver_events"))


HOURLY_SALES_ANOMALIES_SQL = f"""
WITH {TIMESTAMPED_PURCHASES_CTE}, counts AS (
    SELECT category, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS n FROM purchases GROUP BY ALL
), grid AS (
    SELECT category, midnight + to_hours(h) AS hour_start
    FROM (SELECT DISTINCT category FROM counts), range(24) AS hours(h),
         (SELECT DISTINCT date_trunc('day', hour_start) AS midnight FROM counts)
), compared AS (
    SELECT grid.*, coalesce(n, 0) AS purchases, coalesce(sum(n) OVER week, 0) / 7 AS expected
    FROM grid LEFT JOIN counts
      ON counts.category IS NOT DISTINCT FROM grid.category AND counts.hour_start = grid.hour_start
    WINDOW week AS (
        PARTITION BY grid.category, hour(grid.hour_start) ORDER BY grid.hour_start
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
    QUALIFY count(*) OVER week = 7
)
SELECT *, (purchases - expected) / sqrt(expected + 1) AS score FROM compared WHERE round(abs(score), 6) > 3"""


def hours_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive hours with traffic but no purchases, which explain gaps in hourly Gold sales."""
    return trends.find_sales_gaps(load(spark, data_dir, "silver_events"))


HOURS_WITHOUT_SALES_SQL = """
WITH dry AS (
    SELECT *, date_trunc('hour', event_timestamp) AS hour_start FROM silver_events WHERE event_timestamp IS NOT NULL
    QUALIFY count(*) FILTER (event_type = 'purchase') OVER (PARTITION BY hour_start) = 0
)
SELECT min(hour_start) AS run_start, max(hour_start) + INTERVAL 1 HOUR AS run_end,
       count(DISTINCT hour_start) AS dry_hours, count(*) AS event_count,
       count(*) FILTER (event_type = 'view_item') AS views, count(*) FILTER (event_type = 'add_to_cart') AS carts
FROM (SELECT *, hour_start - to_hours(dense_rank() OVER (ORDER BY hour_start)) AS run FROM dry) GROUP BY run"""


def late_purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales the stream would drop with watermark delays of ten minutes, one hour and one day."""
    return trends.late_purchases(load(spark, data_dir, "silver_events"))


LATE_PURCHASE_AUDIT_SQL = f"""
WITH {TIMESTAMPED_PURCHASES_CTE}, arrivals AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_timestamp) + INTERVAL 10 MINUTE AS window_end,
           max(event_timestamp) OVER (ORDER BY processed_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM purchases
), judged AS (
    SELECT *, window_end <= front - to_minutes(delay_minutes) AS late
    FROM arrivals, (VALUES (10), (60), (1440)) AS delays(delay_minutes)
)
SELECT processed_at::DATE AS processed_date, delay_minutes, count(*) AS purchases,
       count(*) FILTER (late) AS late_purchases,
       coalesce(sum(price) FILTER (late AND isfinite(price)), 0) AS late_revenue
FROM judged GROUP BY ALL"""
