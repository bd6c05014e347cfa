"""Product sales, pricing and navigation queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import baskets, products
from tillhouse.queries.sql_parts import (
    PURCHASES_CTE,
    REVENUE_EXPR,
    TIMESTAMPED_PURCHASES_CTE,
)
from tillhouse.sources.datasets import load


def daily_category_leaders(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each day and category."""
    return products.get_daily_top_products(
        load(spark, data_dir, "silver_events"), top_n
    )


DAILY_CATEGORY_LEADERS_SQL = f"""
WITH {TIMESTAMPED_PURCHASES_CTE}, sales AS (
    SELECT event_timestamp::DATE AS event_date, category, product_id, {REVENUE_EXPR} AS total_revenue,
           count(*) AS units_sold
    FROM purchases WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT event_date, category,
       row_number() OVER (
           PARTITION BY event_date, category ORDER BY round(total_revenue * 100) DESC, product_id
       )::INT AS place,
       product_id, total_revenue, units_sold
FROM sales QUALIFY place <= 3"""


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and compute their cumulative revenue share."""
    return products.compute_revenue_concentration(
        load(spark, data_dir, "silver_events")
    )


PRODUCT_REVENUE_CONCENTRATION_SQL = f"""
WITH {PURCHASES_CTE}, earners AS (
    SELECT product_id, {REVENUE_EXPR} AS total_revenue FROM purchases WHERE product_id IS NOT NULL
    GROUP BY ALL HAVING round(total_revenue * 100) > 0
)
SELECT product_id, row_number() OVER best_first AS place, total_revenue,
       sum(total_revenue) OVER best_first / sum(total_revenue) OVER () AS cumulative_share
FROM earners WINDOW best_first AS (ORDER BY round(total_revenue * 100) DESC, product_id)"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in at least two sessions, with their lift."""
    return baskets.find_frequent_pairs(load(spark, data_dir, "silver_events"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {PURCHASES_CTE}, items AS (
    SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets FROM purchases
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL GROUP BY session_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT session_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's SCD Type 2 price history from its cart and purchase events."""
    return products.price_history(load(spark, data_dir, "silver_events"))


PRODUCT_PRICE_HISTORY_SQL = """
WITH observed AS (
    SELECT *,
           price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_timestamp, price) AS changed
    FROM silver_events
    WHERE event_type IN ('add_to_cart', 'purchase') AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY product_id ORDER BY event_timestamp, price) AS version_no
    FROM observed
)
SELECT product_id, version_no, price, min(event_timestamp) AS valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to, count(*) AS observations
FROM numbered GROUP BY product_id, version_no, price"""


def product_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart and purchase events whose price differs from the product's modal price by a factor of 10 or more."""
    return products.find_price_outliers(load(spark, data_dir, "silver_events"))


PRODUCT_PRICE_OUTLIERS_SQL = """
WITH priced AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, price) AS seen FROM silver_events
    WHERE event_type IN ('add_to_cart', 'purchase') AND product_id IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT event_id, event_timestamp, event_type, product_id, price,
       first(price) OVER (PARTITION BY product_id ORDER BY seen DESC, price) AS usual_price
FROM priced QUALIFY price >= 10 * usual_price OR usual_price >= 10 * price"""


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over product-to-product view transitions."""
    return products.compute_product_pagerank(load(spark, data_dir, "silver_events"))


VIEW_SUCCESSIONS_SQL = """
SELECT lag(product_id) OVER (PARTITION BY session_id ORDER BY event_timestamp, product_id) AS previous, product_id
FROM silver_events
WHERE event_type = 'view_item' AND session_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL"""
