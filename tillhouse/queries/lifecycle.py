"""Queries that simulate lifecycle operations on a running warehouse: compaction, rebuilds and user erasure."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.events import purchase_revenue
from tillhouse.functions.money import money_sum
from tillhouse.functions.times import DAY, EPOCH, timestamp_literal, time_bucket
from tillhouse.operators.dashboard import feed_rows
from tillhouse.operators.messages import POSITION_COLUMNS
from tillhouse.plans import erasure, gold, silver
from tillhouse.plans.bronze import backfill
from tillhouse.plans.compaction import CompactionError, compact_tables
from tillhouse.queries.inputs import build_drain_options
from tillhouse.queries.sql_parts import (
    DETAILS_SORT_KEYS,
    CLEANED_EVENTS_CTE,
    PARSED_MESSAGES_CTE,
    REVENUE_EXPR,
)
from tillhouse.schemas import BRONZE_SCHEMA
from tillhouse.sources.datasets import load
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.chain import WINDOW_SALES_TABLE
from tillhouse.streaming.gold import (
    get_latest_user_spend,
    start_versioned_user_spend,
    start_versioned_window_sales,
)
from tillhouse.streaming.replay import ReplayDataset
from tillhouse.streaming.silver import start_cleaning

_FIRST_ARRIVALS_CTE = f"""
firsts AS (
    FROM bronze_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, {DETAILS_SORT_KEYS}) = 1
)"""
_MAINTENANCE_REPORT_SCHEMA = (
    "week_start date, row_count bigint, streamed_purchases bigint, streamed_revenue double, "
    "files_before bigint, bytes_before bigint, files_after bigint"
)


def streamed_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into Silver day by day and Silver into user spend, compacting Silver after each week.

    Returns weekly row counts, file statistics and user spend totals. Compaction must not affect those totals.
    """
    warehouse = Warehouse.scratch(spark)
    report_rows = []
    spend_table = warehouse.table("user_spend")
    options = build_drain_options(warehouse, "streams", data_dir, "bronze_events")
    daily_replay = ReplayDataset(
        load(spark, data_dir, "bronze_events"), time_bucket("ingested_at", DAY)
    )
    silver_options = replace(
        options.within("silver"), drain=False, interval=timedelta(0)
    )
    for week_start, days_in_week in groupby(
        daily_replay.periods(), lambda day: day - (day + EPOCH.weekday()) % 7
    ):
        daily_replay.play(
            start_cleaning(daily_replay.stream, warehouse.silver, silver_options),
            days_in_week,
        )
        start_versioned_user_spend(
            warehouse.silver, spend_table, options.within("spend")
        ).awaitTermination()
        compaction_result = compact_tables(spark, [warehouse.silver]).first()
        if compaction_result.error:
            raise CompactionError(compaction_result.error)
        totals = get_latest_user_spend(spend_table).agg(
            coalesce(F.sum("purchase_count"), lit(0)), money_sum("total_spend")
        )
        file_stats = (
            compaction_result.files_before,
            compaction_result.bytes_before,
            compaction_result.files_after,
        )
        report_rows.append(
            (
                (EPOCH + week_start * DAY).date(),
                warehouse.silver.read().count(),
                *totals.first(),
                *file_stats,
            )
        )
    return create_dataframe(spark, report_rows, _MAINTENANCE_REPORT_SCHEMA)


WEEKLY_SILVER_TOTALS_SQL = f"""
WITH {_FIRST_ARRIVALS_CTE},
weeks AS (SELECT DISTINCT date_trunc('week', ingested_at)::DATE AS week_start FROM bronze_events)
SELECT week_start, count(event_id) AS row_count, count(*) FILTER (event_type = 'purchase') AS streamed_purchases,
       {REVENUE_EXPR} AS streamed_revenue
FROM weeks LEFT JOIN firsts ON ingested_at::DATE < week_start + 7 GROUP BY week_start"""


def rebuild_beside_streams(
    spark: SparkSession,
    data_dir: str,
    paused_at: datetime = datetime(2025, 4, 5),
    rebuilt_at: datetime = datetime(2025, 4, 10),
) -> DataFrame:
    """Stream until ``paused_at``, rebuild Silver in batch at ``rebuilt_at``, then resume the streams to catch up.

    Returns each user's Silver row count after the rebuild and at the end, along with their final spend totals.
    """
    warehouse = Warehouse.scratch(spark)
    events = load(spark, data_dir, "bronze_events")
    spend_table = warehouse.table("user_spend")
    options = build_drain_options(warehouse, "streams", data_dir, "bronze_events")
    bronze = warehouse.bronze
    silver_options = options.within("silver")

    def drain_streams() -> None:
        bronze_stream = bronze.stream(silver_options.checkpoint)
        start_cleaning(
            bronze_stream, warehouse.silver, silver_options, warehouse.feed
        ).awaitTermination()
        start_versioned_user_spend(
            warehouse.silver, spend_table, options.within("spend")
        ).awaitTermination()

    def count_rows_per_user(count_column: str) -> DataFrame:
        return (
            warehouse.silver.read()
            .groupBy("user_id")
            .agg(count("*").alias(count_column))
        )

    is_after_pause, is_after_rebuild = (
        col("ingested_at") >= timestamp_literal(cutoff)
        for cutoff in (paused_at, rebuilt_at)
    )
    bronze.create(BRONZE_SCHEMA)
    bronze.append(events.filter(~is_after_pause))
    drain_streams()
    bronze.append(events.filter(is_after_pause & ~is_after_rebuild))
    silver.rebuild(bronze.read(), warehouse.silver)
    counts_after_rebuild = materialize(count_rows_per_user("rebuilt_rows"))
    bronze.append(events.filter(is_after_pause & is_after_rebuild))
    drain_streams()

    metric_dfs = (
        counts_after_rebuild,
        count_rows_per_user("silver_rows"),
        get_latest_user_spend(spend_table),
    )
    user_metrics = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    metric_columns = "rebuilt_rows", "silver_rows", "purchase_count", "total_spend"
    return user_metrics.groupBy("user_id").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns)
    )


REBUILD_BESIDE_STREAMS_SQL = f"""
WITH {_FIRST_ARRIVALS_CTE}
SELECT user_id, count(*) FILTER (ingested_at < '2025-04-10') AS rebuilt_rows, count(*) AS silver_rows,
       count(*) FILTER (event_type = 'purchase') AS purchase_count, {REVENUE_EXPR} AS total_spend
FROM firsts GROUP BY user_id"""


def gold_stream_rebase(
    spark: SparkSession, data_dir: str, paused_at: datetime = datetime(2025, 4, 7)
) -> DataFrame:
    """Stream 10-minute sales from Silver as of ``paused_at``, rebuild Silver from all of Bronze, then resume.

    Returns the stored windows, which include the purchases added by the rebuild.
    """
    warehouse = Warehouse.scratch(spark)
    events = load(spark, data_dir, "bronze_events")
    sales_table = warehouse.table(WINDOW_SALES_TABLE)
    options = build_drain_options(warehouse, "sales", data_dir, "bronze_events")
    for bronze_snapshot in (
        events.filter(col("ingested_at") < timestamp_literal(paused_at)),
        events,
    ):
        silver.rebuild(bronze_snapshot, warehouse.silver)
        start_versioned_window_sales(
            warehouse.silver, sales_table, options
        ).awaitTermination()
    return sales_table.read()


EXACT_REBASED_SALES_SQL = f"""
WITH {CLEANED_EVENTS_CTE}, purchases AS (FROM cleaned WHERE event_type = 'purchase')
SELECT time_bucket(INTERVAL 10 MINUTE, event_timestamp) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, category,
       {REVENUE_EXPR} AS total_revenue, count(*) AS total_transactions, count(DISTINCT user_id) AS unique_buyers
FROM purchases WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(event_timestamp) FROM purchases) GROUP BY ALL"""


def user_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 4, 3)
) -> DataFrame:
    """Erase users last seen before ``cutoff`` from a copy of the warehouse and return each table's totals."""
    warehouse = Warehouse.scratch(spark)
    event_tables = {
        "bronze_events": warehouse.bronze,
        "silver_events": warehouse.silver,
    }
    for name, table in event_tables.items():
        table.replace(load(spark, data_dir, name))
    gold.publish(warehouse.silver.read(), warehouse)
    warehouse.feed.replace(feed_rows(warehouse.silver.read()))

    def compute_totals() -> DataFrame:
        agg_exprs = count("*"), purchase_revenue()
        event_totals = (
            table.read().agg(lit(name), *agg_exprs)
            for name, table in event_tables.items()
        )
        gold_totals = gold.compute_table_totals(warehouse).select(
            "table_name", "row_count", "total_revenue"
        )
        return reduce(DataFrame.union, event_totals, gold_totals)

    counts_before = materialize(
        compute_totals().select("table_name", col("row_count").alias("rows_before"))
    )
    erasure.erase_users(
        erasure.find_inactive_users(
            warehouse.bronze.read(), warehouse.silver.read(), cutoff
        ),
        warehouse,
    )
    return counts_before.join(
        compute_totals().toDF("table_name", "rows_after", "revenue_after"), "table_name"
    )


USER_ERASURE_SQL = f"""
WITH events AS (
    SELECT 'bronze_events' AS table_name, * FROM bronze_events UNION ALL SELECT 'silver_events', * FROM silver_events
), erased AS (
    SELECT user_id FROM events WHERE user_id IS NOT NULL GROUP BY ALL HAVING max(ingested_at) < '2025-04-03'
), keyed AS (
    SELECT table_name, user_id, event_type, price, [(row_number() OVER ())::TEXT] AS key FROM events
    UNION ALL
    SELECT unnest(['gold_category_sales', 'gold_top_products', 'gold_user_stats']), user_id, event_type, price,
           unnest([[date_trunc('hour', event_timestamp)::TEXT, category], [product_id, category], [user_id]])
    FROM silver_events WHERE event_type = 'purchase'
)
SELECT table_name, count(DISTINCT key) AS rows_before, count(DISTINCT key) FILTER (stays) AS rows_after,
       {REVENUE_EXPR} AS revenue_after
FROM (
    SELECT table_name, key, event_type, erased.user_id IS NULL AS stays, if(stays, price, 0) AS price
    FROM keyed LEFT JOIN erased ON keyed.user_id = erased.user_id
) GROUP BY table_name"""


def erased_user_suppression(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 16),
    erased_at: datetime = datetime(2025, 4, 18),
) -> DataFrame:
    """Ingest the topic until ``erased_at``, erase users inactive since ``cutoff``, then replay the whole topic.

    Returns the resulting Bronze messages. For erased users, only messages sent after the erasure are retained.
    """
    warehouse = Warehouse.scratch(spark)
    messages = load(spark, data_dir, "topic_messages")
    bronze = warehouse.bronze
    backfill(messages.filter(col("broker_time") < timestamp_literal(erased_at)), bronze)
    silver.rebuild(bronze.read(), warehouse.silver)
    last_activity = (
        bronze.read().groupBy("user_id").agg(F.max("broker_time").alias("heard_at"))
    )
    erasure.erase_users(
        last_activity.filter(col("heard_at") < timestamp_literal(cutoff)),
        warehouse,
        now=erased_at,
    )
    backfill(messages, bronze, erasures=warehouse.erasures.read())
    return bronze.read().select(*POSITION_COLUMNS, "event_id", "user_id")


ERASED_USER_SUPPRESSION_SQL = f"""
WITH {PARSED_MESSAGES_CTE}, erased AS (
    SELECT user_id FROM parsed WHERE broker_time < '2025-04-18' GROUP BY ALL HAVING max(broker_time) < '2025-04-16'
)
SELECT partition_id, msg_offset, event_id, user_id
FROM parsed ANTI JOIN erased ON parsed.user_id = erased.user_id AND broker_time < '2025-04-18'"""
