"""Market basket analysis of products purchased in the same session.

Pair generation is quadratic in basket size, and a crawler or shared session can contain most of the catalogue.
However, a frequent pair must occur in at least two baskets, so it occurs in one that is not the largest basket of
either product. Each product is therefore excluded from its largest basket before pairs are generated, as in prefix
filtering for set-similarity joins. The largest basket overall then generates no pairs, and neither does a product
purchased only once. This misses at most one shared basket per pair, which is looked up afterwards, so the counts
are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.gold import purchases
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize


def find_frequent_pairs(
    events: DataFrame, min_baskets: int = 2, block_size: int = 1000
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    Baskets with more than ``block_size`` products are split into blocks to spread pair generation across tasks.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    purchases_df = (
        purchases(events, "session_id", "product_id")
        .select("session_id", "product_id")
        .distinct()
    )
    basket_sizes_df = purchases_df.groupBy("session_id").agg(count("*").alias("size"))
    items_df = materialize(lookup(purchases_df, basket_sizes_df, ["session_id"]))
    product_stats_df = items_df.groupBy("product_id").agg(
        count("*").alias("baskets"),
        F.max(struct("size", "session_id")).alias("largest"),
    )
    filtered_df = lookup(
        items_df,
        product_stats_df.filter(col("baskets") >= min_baskets),
        ["product_id"],
        where=col("session_id") != col("largest.session_id"),
    )
    pairs_df = _count_pairs(filtered_df, block_size).filter(
        col("shared") >= min_baskets - 1
    )
    for side in "ab":
        side_stats_df = product_stats_df.toDF(
            f"product_{side}", f"baskets_{side}", f"largest_{side}"
        )
        pairs_df = lookup(pairs_df, side_stats_df, [f"product_{side}"])

    total_baskets = items_df.select(count_distinct("session_id")).scalar()
    lift = col("baskets_both") / col("baskets_a") * total_baskets / col("baskets_b")
    return (
        _add_excluded_basket(pairs_df, items_df)
        .filter(col("baskets_both") >= min_baskets)
        .select(
            "product_a",
            "product_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )


def _count_pairs(items_df: DataFrame, block_size: int) -> DataFrame:
    num_blocks = ceil(col("size") / block_size)

    def build_join_side(product_col: str, block: Column) -> DataFrame:
        return items_df.select(
            "session_id", col("product_id").alias(product_col), block.alias("block")
        )

    salted_df = build_join_side("product_a", pmod(xxhash64("product_id"), num_blocks))
    replicated_df = build_join_side(
        "product_b", explode(sequence(lit(0), num_blocks - 1))
    )
    return (
        salted_df.hint("merge")
        .join(replicated_df, ["session_id", "block"])
        .filter(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("shared"))
    )


def _add_excluded_basket(pairs_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Count the shared basket the prefix filter may have missed: the smaller of the two products' largest baskets."""
    a_is_smaller = col("largest_a") <= col("largest_b")
    probes_df = pairs_df.withColumns(
        {
            "session_id": least("largest_a", "largest_b")["session_id"],
            "product_id": when(a_is_smaller, col("product_b")).otherwise(
                col("product_a")
            ),
        }
    )
    joined_df = lookup(probes_df, items_df, ["session_id", "product_id"], "left")
    return joined_df.withColumn(
        "baskets_both", col("shared") + col("size").isNotNull().cast("long")
    )
