"""User analytics: cohort retention, RFM scores, active users, reach and identity resolution."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_micros,
    when,
    xxhash64,
)

from tillhouse.functions.events import has, is_purchase
from tillhouse.functions.money import money_sum, to_rounded_cents
from tillhouse.functions.times import utc_date, week_start
from tillhouse.operators.gold import purchases
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.schemas import CATEGORIES
from tillhouse.sources.scratch import materialize

# Sketches with 2**14 entries have a standard error of 0.8%. They ignore empty strings, so IDs are hashed first.
_SKETCH_BITS = 14


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly buyers, retention and revenue for each cohort, defined by the week of first purchase."""
    # Every cohort member buys in the first week, so the maximum weekly buyer count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_week"))
    return (
        purchases(events, "user_id", "event_timestamp")
        .groupBy("user_id", week_start(utc_date("event_timestamp")).alias("week"))
        .agg(money_sum("price").alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("buyers"), money_sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("buyers") / col("cohort_size"))
        .select(
            "cohort_week", "week_no", "cohort_size", "buyers", "retention", "revenue"
        )
    )


def rfm_scores(events: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to ``num_quantiles``.

    A score depends on the fraction of buyers with a smaller value, so only the exact lower bound of each quantile
    is needed. These thresholds come from cumulative counts over the distinct values, which allows buyers to be
    scored without a sort or a join.
    """
    buyers = materialize(
        purchases(events, "user_id", "event_timestamp")
        .groupBy("user_id")
        .agg(
            F.max("event_timestamp").alias("last_purchase_at"),
            count("*").alias("purchase_count"),
            money_sum("price").alias("total_spend"),
        )
    )
    # Timestamps need all 64 bits and spend needs a double's range, so the common sort key is a struct of both.
    sort_key_type = "struct<whole: bigint, real: double>"
    measures = {
        "recency_score": struct(unix_micros("last_purchase_at"), lit(0)).cast(
            sort_key_type
        ),
        "frequency_score": struct("purchase_count", lit(0)).cast(sort_key_type),
        "spend_score": struct(lit(0), to_rounded_cents("total_spend")).cast(
            sort_key_type
        ),
    }
    values = buyers.withColumns(measures).unpivot([], list(measures), "score", "value")
    cumulative_counts = with_running_totals(
        values.groupBy("score", "value").count(),
        ["score"],
        ["value"],
        {"up_to": col("count")},
    )
    thresholds = (
        cumulative_counts.withColumn("buyers", buyers.select(count("*")).scalar())
        .groupBy(
            "score",
            expr(f"int(1 + {num_quantiles} * (up_to - `count`) div buyers)").alias(
                "grade"
            ),
        )
        .agg(F.min("value").alias("start"))
        .collect()
    )

    def assign_quantile(score_name: str) -> Column:
        candidates = [
            when(
                measures[score_name]
                >= struct(*map(lit, row.start)).cast(sort_key_type),
                row.grade,
            )
            for row in thresholds
            if row.score == score_name
        ]
        return array_max(array(lit(1), *candidates))

    return buyers.withColumns(
        {score_name: assign_quantile(score_name) for score_name in measures}
    )


def active_users(events: DataFrame, window_days: Sequence[int] = (7, 28)) -> DataFrame:
    """Count exact distinct users per day and per rolling window, along with daily buyers and new users.

    Each user is counted through their most recent active day, which is valid until their next one. User-days are
    pre-aggregated by validity length, so only the aggregated counts are exploded across the following days.
    """
    max_window_days = max(window_days)
    age = col("age")
    user_window = Window.partitionBy("user_id").orderBy("day")
    activity_counts = (
        events.filter(has("user_id", "event_timestamp"))
        .groupBy("user_id", utc_date("event_timestamp").alias("day"))
        .agg(bool_or(is_purchase()).alias("bought"))
        .withColumns(
            {
                "stands": least(
                    datediff(lead("day").over(user_window), "day"), lit(max_window_days)
                ),
                "is_new": lag("day").over(user_window).isNull(),
            }
        )
        .groupBy("day", "stands")
        .agg(
            count("*").alias("users"),
            count_if("bought").alias("buyers"),
            count_if("is_new").alias("new"),
        )
    )

    def rolling_sum(days: int, count_col: str) -> Column:
        return F.sum(when(age < days, col(count_col)))

    return (
        activity_counts.withColumn("age", explode(sequence(lit(0), col("stands") - 1)))
        .groupBy(date_add("day", age).alias("event_date"))
        .agg(
            *(
                rolling_sum(days, "users").alias(f"users_{days}d")
                for days in sorted({1, *window_days})
            ),
            rolling_sum(1, "buyers").alias("buyers_1d"),
            rolling_sum(1, "new").alias("new_users"),
        )
        .filter(has("users_1d"))
    )


def daily_reach(events: DataFrame) -> DataFrame:
    """Compute the purchase count and a mergeable HLL sketch of buyers (up to about 16 KB) per day and category."""
    return (
        purchases(events, "user_id", "event_timestamp")
        .groupBy(utc_date("event_timestamp").alias("event_date"), "category")
        .agg(
            count("*").alias("purchases"),
            hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS).alias("buyers"),
        )
    )


def reach_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Roll up purchases and estimated distinct buyers by week and category, by week, by category and overall."""
    scope = lit(["week_category", "week", "category", "all"])[grouping_id().cast("int")]
    return (
        daily_sketches.withColumn("week_start", week_start("event_date"))
        .cube("week_start", "category")
        .agg(
            scope.alias("scope"),
            F.sum("purchases").alias("purchases"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("unique_buyers"),
        )
        .select("scope", "week_start", "category", "purchases", "unique_buyers")
    )


def category_overlap(
    events: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Estimate the buyer union and intersection sizes for each pair of ``categories`` using theta sketches."""
    sketches = (
        purchases(events, "user_id")
        .filter(col("category").isin(*categories))
        .groupBy("category")
        .agg(theta_sketch_agg(xxhash64("user_id"), _SKETCH_BITS).alias("buyers"))
    )
    buyer_sketches = {
        name: theta_union_agg(
            when(col("category") == name, col("buyers")), _SKETCH_BITS
        )
        for name in categories
    }

    def estimate_overlap(a: str, b: str) -> Column:
        union_size = theta_sketch_estimate(
            theta_union(buyer_sketches[a], buyer_sketches[b], _SKETCH_BITS)
        )
        intersection_size = theta_sketch_estimate(
            theta_intersection(buyer_sketches[a], buyer_sketches[b])
        )
        return struct(
            lit(a).alias("category_a"),
            lit(b).alias("category_b"),
            union_size.alias("buyers_either"),
            least(intersection_size, union_size).alias("buyers_both"),
        )

    pairs = array(
        *(estimate_overlap(a, b) for a, b in combinations(sorted(categories), 2))
    )
    return sketches.agg(pairs.alias("pairs")).select(inline("pairs"))


def link_accounts(events: DataFrame, shared_accounts: Sequence[str] = ()) -> DataFrame:
    """Map each account to a customer, defined as a connected component of accounts linked by shared sessions.

    The customer ID is the smallest user ID in the component. ``shared_accounts``, such as a guest login, are
    excluded because they would link unrelated users. Each account in a session is linked to the session's smallest
    user ID rather than to every other account.
    """
    user_id = col("user_id")
    logins = events.filter(~user_id.isin("", *shared_accounts)).select(
        "user_id", "session_id"
    )
    shared_sessions = (
        logins.filter(col("session_id") != "")
        .groupBy("session_id")
        .agg(F.min(user_id).alias("least"), F.max(user_id).alias("greatest"))
        .filter(col("least") != col("greatest"))
        .drop("greatest")
    )
    edges = lookup(logins, materialize(shared_sessions), ["session_id"]).select(
        user_id, "least"
    )
    members = connected_components(edges.toDF("source", "target")).withColumnRenamed(
        "node", "user_id"
    )
    customers = members.groupBy("component").agg(
        F.min(user_id).alias("customer_id"), count("*").alias("accounts")
    )
    return (
        logins.select(user_id)
        .distinct()
        .join(lookup(members, customers, ["component"]), "user_id", "left")
        .select(
            user_id,
            coalesce("customer_id", user_id).alias("customer_id"),
            coalesce("accounts", lit(1)).alias("accounts"),
        )
    )
