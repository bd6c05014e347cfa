"""User and buyer analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import buyers
from tillhouse.queries.sql_parts import (
    PURCHASES_CTE,
    REVENUE_EXPR,
    TIMESTAMPED_PURCHASES_CTE,
)
from tillhouse.schemas import CATEGORIES
from tillhouse.sources.datasets import load
from tillhouse.sources.warehouse import Warehouse


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and revenue for buyer cohorts, grouped by week of first purchase."""
    return buyers.cohort_retention(load(spark, data_dir, "silver_events"))


BUYER_COHORT_RETENTION_SQL = f"""
WITH {TIMESTAMPED_PURCHASES_CTE}, members AS (
    SELECT *, date_trunc('week', event_timestamp)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM purchases WHERE user_id IS NOT NULL
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, cohort_size, count(DISTINCT user_id) AS buyers,
       buyers / cohort_size AS retention, {REVENUE_EXPR} AS revenue
FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_week) AS cohort_size FROM members)
GROUP BY cohort_week, week_no, cohort_size"""


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend (RFM), relative to all buyers."""
    return buyers.rfm_scores(load(spark, data_dir, "silver_events"))


BUYER_RFM_SCORES_SQL = f"""
WITH {TIMESTAMPED_PURCHASES_CTE}, buyers AS (
    SELECT user_id, max(event_timestamp) AS last_purchase_at, count(*) AS purchase_count, {REVENUE_EXPR} AS total_spend
    FROM purchases WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase_at) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY round(total_spend * 100)) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active user counts across all event types, not just purchases."""
    return buyers.active_users(load(spark, data_dir, "silver_events"))


ROLLING_ACTIVE_USERS_SQL = """
WITH activity AS (
    SELECT user_id, event_type, event_timestamp::DATE AS seen, min(seen) OVER (PARTITION BY user_id) AS first_seen
    FROM silver_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT event_date, count(DISTINCT user_id) FILTER (seen = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (seen > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (seen = event_date AND event_type = 'purchase') AS buyers_1d,
       count(DISTINCT user_id) FILTER (first_seen = event_date) AS new_users
FROM (SELECT DISTINCT seen AS event_date FROM activity) JOIN activity ON seen BETWEEN event_date - 27 AND event_date
GROUP BY ALL"""


def buyer_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per week, per category and overall by merging stored daily sketches."""
    daily_sketches = Warehouse.scratch(spark).table("daily_reach")
    daily_sketches.replace(buyers.daily_reach(load(spark, data_dir, "silver_events")))
    return buyers.reach_rollup(daily_sketches.read())


EXACT_BUYER_REACH_SQL = f"""
WITH {TIMESTAMPED_PURCHASES_CTE}
SELECT ['week_category', 'week', 'category', 'all'][1 + grouping(week_start, category)] AS scope,
       week_start, category, count(*) AS purchases, count(DISTINCT user_id) AS unique_buyers
FROM (SELECT *, date_trunc('week', event_timestamp)::DATE AS week_start FROM purchases WHERE user_id IS NOT NULL)
GROUP BY CUBE (week_start, category) HAVING count(*) > 0"""


def category_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of the shop's categories."""
    return buyers.category_overlap(load(spark, data_dir, "silver_events"))


EXACT_BUYER_OVERLAP_SQL = f"""
WITH {PURCHASES_CTE}, categories AS (SELECT unnest({list(CATEGORIES)}) AS name),
tastes AS (SELECT list(category) AS bought FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT a.name AS category_a, b.name AS category_b,
       count(*) FILTER (list_has_any(bought, [a.name, b.name])) AS buyers_either,
       count(*) FILTER (list_has_all(bought, [a.name, b.name])) AS buyers_both
FROM categories AS a JOIN categories AS b ON a.name < b.name LEFT JOIN tastes ON true GROUP BY ALL"""


def linked_accounts(
    spark: SparkSession, data_dir: str, guest_account: str = "U00000001"
) -> DataFrame:
    """Resolve accounts connected by shared sessions to a single customer id."""
    return buyers.link_accounts(load(spark, data_dir, "silver_events"), [guest_account])


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE logins AS (
    SELECT DISTINCT user_id, nullif(session_id, '') AS session_id FROM silver_events
    WHERE user_id NOT IN ('', 'U00000001')
), links AS (SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM logins a JOIN logins b USING (session_id)),
reachable(user_id, here) AS (
    SELECT user_id, user_id FROM logins
    UNION
    SELECT user_id, there FROM reachable JOIN links USING (here)
)
SELECT user_id, min(here) AS customer_id, count(*) AS accounts FROM reachable GROUP BY ALL"""
