"""Product analytics: top sellers, revenue concentration, pricing and view transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    when,
)

from tillhouse.functions.events import has, is_cart, is_purchase, is_view
from tillhouse.functions.money import to_cents, is_finite, money_sum, to_rounded_cents
from tillhouse.functions.times import HOUR, time_bucket, utc_date
from tillhouse.operators.gold import revenue_sort_order, purchases
from tillhouse.operators.graphs import page_rank
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import (
    first_per_group,
    top_per_group,
    with_running_totals,
)
from tillhouse.operators.sequences import neighbours
from tillhouse.sources.scratch import materialize


def get_daily_top_products(events: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by revenue for each day and category."""
    sales = (
        purchases(events, "product_id", "event_timestamp")
        .groupBy(
            utc_date("event_timestamp").alias("event_date"), "category", "product_id"
        )
        .agg(money_sum("price").alias("total_revenue"), count("*").alias("units_sold"))
    )
    ranked = top_per_group(
        sales,
        ["event_date", "category"],
        revenue_sort_order("total_revenue", ["product_id"]),
        n,
    )
    return ranked.select(
        "event_date", "category", "place", "product_id", "total_revenue", "units_sold"
    )


def compute_revenue_concentration(events: DataFrame) -> DataFrame:
    """Rank products with positive revenue and compute their cumulative share of total revenue."""
    product_revenue = (
        purchases(events, "product_id")
        .groupBy("product_id")
        .agg(money_sum("price").alias("total_revenue"))
        .filter(to_rounded_cents("total_revenue") > 0)
    )
    cents = to_cents("total_revenue")
    order = revenue_sort_order("total_revenue", ["product_id"])
    ranked = with_running_totals(
        product_revenue, [], order, {"place": lit(1), "earned": cents}
    )
    share = col("earned") / ranked.select(F.max("earned")).scalar()
    return ranked.select(
        "product_id", "place", "total_revenue", share.alias("cumulative_share")
    )


def _filter_priced_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return cart and purchase events with a product ID, a positive finite price and non-null ``required_cols``."""
    is_valid_price = (col("price") > 0) & is_finite("price")
    return events.filter(
        (is_cart() | is_purchase()) & has("product_id", *required_cols) & is_valid_price
    )


def find_price_outliers(events: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return cart and purchase events priced at least ``factor`` times above or below the product's modal price.

    A price in the wrong unit passes the quality gate and can outweigh a full day of the product's real sales.
    """
    price_counts = (
        _filter_priced_events(events)
        .groupBy("product_id", col("price").alias("usual_price"))
        .count()
    )
    modal_prices = first_per_group(
        price_counts, ["product_id"], [desc("count"), "usual_price"]
    )
    is_outlier = greatest("price", "usual_price") >= factor * least(
        "price", "usual_price"
    )
    outliers = lookup(
        _filter_priced_events(events), modal_prices, ["product_id"], where=is_outlier
    )
    return outliers.select(
        "event_id",
        "event_timestamp",
        "event_type",
        "product_id",
        "price",
        "usual_price",
    )


def price_history(events: DataFrame, segment: timedelta = HOUR) -> DataFrame:
    """Build an SCD Type 2 price history for each product from its cart and purchase events.

    Constant-price runs are computed within each time ``segment``. Only a segment's first and last runs can cross
    a segment boundary, so only those are sorted per product. Interior runs are numbered relative to the first.
    """
    runs = _build_price_intervals(events, segment)
    run_no = col("run_no")
    is_boundary_run = (run_no == 1) | col("valid_to").isNull()

    product_window = Window.partitionBy("product_id").orderBy("segment", "run_no")
    is_same_price = col("price") == lag("price").over(product_window)
    boundary_runs = (
        runs.filter(is_boundary_run)
        .withColumn(
            "new_versions",
            when(run_no > 1, run_no - 1).when(is_same_price, 0).otherwise(1),
        )
        .withColumns(
            {
                "version_no": F.sum("new_versions").over(product_window),
                "valid_to": coalesce(
                    "valid_to", lead("valid_from").over(product_window)
                ),
            }
        )
    )
    merged_runs = boundary_runs.groupBy("product_id", "version_no", "price").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "segment").alias("valid_to"),
        F.sum("observations").alias("observations"),
    )
    first_versions = boundary_runs.filter(run_no == 1).select(
        "product_id", "segment", "version_no"
    )
    interior_runs = (
        runs.filter(~is_boundary_run)
        .join(first_versions, ["product_id", "segment"])
        .withColumn("version_no", col("version_no") + run_no - 1)
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns))


def _build_price_intervals(events: DataFrame, segment: timedelta) -> DataFrame:
    """Return constant-price runs numbered per product and segment. A segment's last run has a null ``valid_to``."""
    price = col("price")
    segment_window = Window.partitionBy("product_id", "segment")
    ordered_window = segment_window.orderBy("event_timestamp", price)
    return materialize(
        _filter_priced_events(events, "event_timestamp")
        .groupBy("product_id", "event_timestamp", price)
        .count()
        .withColumn("segment", time_bucket("event_timestamp", segment))
        .withColumn("changed", ~price.eqNullSafe(lag(price).over(ordered_window)))
        .withColumn("run_no", count_if("changed").over(ordered_window))
        .groupBy("product_id", "segment", "run_no", price)
        .agg(
            F.min("event_timestamp").alias("valid_from"),
            F.sum("count").alias("observations"),
        )
        .withColumn(
            "valid_to", lead("valid_from").over(segment_window.orderBy("run_no"))
        )
    )


def _filter_view_events(events: DataFrame) -> DataFrame:
    columns = ("session_id", "event_timestamp", "product_id")
    return events.filter(is_view() & has(*columns)).select(*columns)


def count_product_transitions(
    events: DataFrame, segment: timedelta = HOUR
) -> DataFrame:
    """Count in-session view transitions from a ``source`` product to a different ``target``, as ``weight``."""
    order = ["event_timestamp", "product_id"]
    return (
        neighbours(
            _filter_view_events(events).distinct(),
            ["session_id"],
            order,
            time_bucket("event_timestamp", segment),
        )
        .groupBy(
            col("before.product_id").alias("source"),
            col("after.product_id").alias("target"),
        )
        .agg(count("*").alias("weight"))
        .filter(col("source") != col("target"))
    )


def compute_product_pagerank(
    events: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    segment: timedelta = HOUR,
) -> DataFrame:
    """Compute each viewed product's PageRank over the graph of in-session view transitions."""
    edges = materialize(count_product_transitions(events, segment))
    nodes = materialize(
        _filter_view_events(events).select(col("product_id").alias("node")).distinct()
    )
    inbound_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        page_rank(nodes, edges, iterations, damping)
        .join(inbound_weights, "node", "left")
        .select(
            col("node").alias("product_id"),
            coalesce("moves_in", lit(0)).alias("moves_in"),
            "score",
        )
    )
