"""Dashboard metrics computed from the live purchase feed and the Gold exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    format_number,
    from_csv,
    inline,
    lit,
    nanvl,
    nullif,
    regexp_replace,
    when,
)

from tillhouse.functions.events import has
from tillhouse.functions.money import dollar_text, finite_or_null, to_cents, money_sum
from tillhouse.functions.times import parse_utc_text, utc_text
from tillhouse.operators import gold
from tillhouse.operators.ranking import top
from tillhouse.schemas import FEED_SCHEMA

_FEED_STRING_SCHEMA = ", ".join(f"{name} string" for name in FEED_SCHEMA.names)
_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"


def feed_rows(events: DataFrame) -> DataFrame:
    """Select the purchases from cleaned ``events`` and convert them to the feed format."""
    return gold.purchases(events).select(
        utc_text("event_timestamp").alias("event_timestamp"),
        "category",
        nanvl("price", lit(None)).alias("price"),
        "user_id",
    )


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``csv_line`` into a purchase row.

    Missing fields, empty fields and prices that are not finite numbers become null. Extra fields are ignored.
    """
    # If a line is truncated right after an opening quote, strip the quote so the field parses as empty, not as '"'.
    line = regexp_replace("csv_line", r'(?<![^,])"\z', "")
    fields = from_csv(line, lit(_FEED_STRING_SCHEMA), {"escape": '"'})
    price = when(
        col("price").rlike(_DECIMAL_NUMBER),
        finite_or_null(col("price").try_cast("double")),
    )
    return (
        lines.filter(col("csv_line").rlike(r"\S"))
        .select(inline(array(fields)))
        .withColumn("price", price)
    )


def live_kpis(feed: DataFrame) -> DataFrame:
    """Return one row with revenue, transactions and exact distinct buyers, as numbers and formatted strings."""
    return feed.agg(
        money_sum("price").alias("total_revenue"),
        count("*").alias("transactions"),
        count_distinct("user_id").alias("unique_buyers"),
    ).withColumns(
        {
            "revenue_text": dollar_text("total_revenue"),
            "transactions_text": format_number("transactions", 0),
            "buyers_text": format_number("unique_buyers", 0),
        }
    )


def live_category_revenue(feed: DataFrame) -> DataFrame:
    return (
        feed.filter(has("category"))
        .groupBy("category")
        .agg(money_sum("price").alias("total_revenue"))
    )


def live_totals(feed: DataFrame) -> DataFrame:
    """Compute totals per category and overall (scope ``all``). Buyer counts are approximate to support streaming."""
    scope = col("scope")
    return (
        feed.withColumn("scope", explode(lit(["all", "category"])))
        .filter((scope == "all") | has("category"))
        .groupBy(scope, when(scope == "category", col("category")).alias("category"))
        .agg(*gold.sales_measures(exact=False))
        .withColumnRenamed("total_transactions", "transactions")
    )


def latest_purchases(feed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent purchases. The feed's timestamp strings sort chronologically."""
    return top(feed, [desc("event_timestamp"), "category", "price", "user_id"], limit)


def reconcile_feed(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """Return purchases whose row counts differ between the feed and Silver. The result is empty if they match."""
    feed_purchases = feed.withColumns(
        {"event_timestamp": parse_utc_text("event_timestamp"), "fed": lit(True)}
    )
    silver_purchases = gold.purchases(silver).select(
        "event_timestamp",
        nullif("category", lit("")).alias("category"),
        finite_or_null("price").alias("price"),
        nullif("user_id", lit("")).alias("user_id"),
        lit(False).alias("fed"),
    )
    return (
        feed_purchases.unionByName(silver_purchases)
        .groupBy(*FEED_SCHEMA.names)
        .agg(
            count_if("fed").alias("feed_rows"),
            count_if(~col("fed")).alias("silver_rows"),
        )
        .filter(col("feed_rows") != col("silver_rows"))
    )


def hourly_revenue(category_sales: DataFrame) -> DataFrame:
    """Compute revenue per hour and category, with each hour's total across categories in ``hour_revenue``.

    Rows are re-aggregated because empty and null categories are indistinguishable after a CSV round trip.
    """
    return (
        category_sales.filter(has("hour_start"))
        .groupBy("hour_start", "category")
        .agg(money_sum("total_revenue").alias("total_revenue"))
        .withColumn(
            "hour_revenue",
            F.sum(to_cents("total_revenue")).over(Window.partitionBy("hour_start"))
            / 100,
        )
    )


def leaderboards(
    product_sales: DataFrame, user_stats: DataFrame, limit: int = 10
) -> DataFrame:
    """Union the top products and top spenders. Both are re-ranked because file reads do not guarantee row order."""
    columns = ("board", "place", "leader_id", "category", "revenue", "purchases")
    products = gold.top_products(product_sales, limit).select(
        lit("products"),
        "place",
        "product_id",
        "category",
        "total_revenue",
        "units_sold",
    )
    users = gold.top_users(user_stats, limit).select(
        lit("users"),
        "place",
        "user_id",
        lit(None).cast("string"),
        "total_spend",
        "purchase_count",
    )
    return products.toDF(*columns).unionByName(users.toDF(*columns))
