"""Product recommendations."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    mode,
    sequence,
    when,
)

from tillhouse.functions.events import has, is_purchase
from tillhouse.functions.times import HOUR, timestamp_literal
from tillhouse.operators.joins import lookup
from tillhouse.operators.products import count_product_transitions
from tillhouse.operators.ranking import top_per_group, with_running_totals
from tillhouse.schemas import CATEGORIES, EVENT_TYPES
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

_RANKS_PER_CHUNK = 10_000


def recommend(
    events: DataFrame,
    cutoff: datetime,
    places: int = 10,
    own_weight: float = 0.1,
    related_weight: float = 0.25,
    audience_weight: float = 0.5,
    categories: Sequence[str] = CATEGORIES,
    segment: timedelta = HOUR,
) -> DataFrame:
    """For each user with events before ``cutoff``, recommend the top products they had not purchased by then.

    Users are grouped into audiences by which of the ``categories`` they browse most, with one more for the rest. A
    product's ``appeal`` to an audience blends the share of that audience who interacted with it and the share of all
    users who did, then adds the popularity propagated to it in one step over the product transition graph. A user's
    score also adds their own views and carts. All interactions and transitions are used, and scores are independent
    of ``places``.

    This avoids a cross join of users and products: a product the user has not interacted with ranks on ``appeal``
    alone, so each user gets just enough of their audience's top products to fill the list after excluding purchases.
    """
    history_df = events.filter(
        has("user_id", "product_id")
        & col("event_type").isin(*EVENT_TYPES)
        & (col("event_timestamp") < timestamp_literal(cutoff))
    )
    engagement_aggs = count("*").alias("touches"), bool_or(is_purchase()).alias(
        "bought"
    )
    top_category = mode(
        coalesce(array_position(lit(list(categories)), col("category")), lit(0)), True
    )
    interactions_df, audiences_df, transitions_df = run_concurrently(
        events.sparkSession,
        lambda: materialize(
            history_df.groupBy("user_id", "product_id").agg(*engagement_aggs)
        ),
        lambda: materialize(
            history_df.groupBy("user_id").agg(top_category.alias("audience"))
        ),
        lambda: materialize(count_product_transitions(history_df, segment)),
    )
    ranked_df = _rank_products_by_audience(
        materialize(
            _compute_blended_popularity(interactions_df, audiences_df, audience_weight)
        ),
        transitions_df,
        related_weight,
    )
    candidates_df = (
        interactions_df.unionByName(
            _select_top_candidates(interactions_df, audiences_df, ranked_df, places),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "product_id")
        .agg(
            coalesce(F.sum("touches"), lit(0)).alias("touches"),
            count_if("bought").alias("bought"),
        )
        .filter(col("bought") == 0)
    )
    enriched_df = lookup(
        lookup(candidates_df, audiences_df, ["user_id"]),
        ranked_df,
        ["audience", "product_id"],
    )
    scored_df = enriched_df.withColumn(
        "score", col("appeal") + own_weight * col("touches")
    )
    top_df = top_per_group(
        scored_df, ["user_id"], [desc("score"), "product_id"], places
    )
    return top_df.select("user_id", "place", "product_id", "score")


def _compute_blended_popularity(
    interactions_df: DataFrame, audiences_df: DataFrame, audience_weight: float
) -> DataFrame:
    """For each audience and product, blend the audience's interaction rate with the rate across all users."""
    audience_sizes = dict(audiences_df.groupBy("audience").count().collect()) or {0: 1}
    audience_size = lit(
        [audience_sizes.get(audience, 1) for audience in range(max(audience_sizes) + 1)]
    )[col("audience")]
    counts_df = (
        lookup(interactions_df, audiences_df, ["user_id"])
        .groupBy("audience", "product_id")
        .count()
    )
    same_audience_weight = when(
        col("audience") == col("viewer"), audience_weight / audience_size
    ).otherwise(0)
    return (
        counts_df.withColumn("viewer", explode(lit(list(audience_sizes))))
        .withColumn(
            "share",
            col("count")
            * (
                same_audience_weight
                + (1 - audience_weight) / sum(audience_sizes.values())
            ),
        )
        .groupBy(col("viewer").alias("audience"), "product_id")
        .agg(F.sum("share").alias("reach"))
    )


def _rank_products_by_audience(
    popularity_df: DataFrame, transitions_df: DataFrame, related_weight: float
) -> DataFrame:
    """Compute each product's ``appeal`` and ``rank`` per audience. Sums are cast to float so they tie reliably."""
    totals_df = transitions_df.groupBy("source").agg(F.sum("weight").alias("total"))
    edges_df = lookup(
        lookup(transitions_df, totals_df, ["source"]),
        popularity_df.withColumnRenamed("product_id", "source"),
        ["source"],
    )
    propagated_df = edges_df.select(
        "audience",
        "target",
        related_weight * col("reach") * col("weight") / col("total"),
    )
    scores_df = (
        popularity_df.union(propagated_df)
        .groupBy("audience", "product_id")
        .agg(F.sum("reach").cast("float").alias("appeal"))
    )
    sort_order = [desc("appeal"), "product_id"]
    return materialize(
        with_running_totals(
            materialize(scores_df), ["audience"], sort_order, {"rank": lit(1)}
        )
    )


def _select_top_candidates(
    interactions_df: DataFrame,
    audiences_df: DataFrame,
    ranked_df: DataFrame,
    top_n: int,
) -> DataFrame:
    depths_df = (
        interactions_df.groupBy("user_id")
        .agg((top_n + count_if("bought")).alias("depth"))
        .join(audiences_df, "user_id")
    )
    # A shared account may have bought most of the catalogue, so explode its ranks in chunks across tasks to avoid skew.
    chunks_df = depths_df.withColumn(
        "first", explode(sequence(lit(1), "depth", lit(_RANKS_PER_CHUNK)))
    )
    last_rank = least(col("first") + _RANKS_PER_CHUNK - 1, "depth")
    user_ranks_df = chunks_df.repartition("user_id", "first").withColumn(
        "rank", explode(sequence("first", last_rank))
    )
    return lookup(user_ranks_df, ranked_df, ["audience", "rank"]).select(
        "user_id", "product_id"
    )
