"""Queries that build Silver from Bronze and keep it up to date."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillhouse.functions.events import has
from tillhouse.functions.times import DAY, time_bucket
from tillhouse.operators.silver import clean, with_upsert_outcomes, filter_by_min_price
from tillhouse.plans import silver
from tillhouse.queries.inputs import build_drain_options
from tillhouse.queries.sql_parts import (
    DETAILS_SORT_KEYS,
    CLEANED_EVENTS_CTE,
    DETAILS,
    EVENT_TIME_EXPR,
    FIELDS,
    PRICE_IS_NAN_EXPR,
)
from tillhouse.sources.datasets import load, load_stream
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.replay import ReplayDataset
from tillhouse.streaming.silver import start_bounded_dedup, start_cleaning


def silver_batch_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from all of Bronze and return the resulting table."""
    table = Warehouse.scratch(spark).silver
    silver.rebuild(load(spark, data_dir, "bronze_events"), table)
    return table.read()


def silver_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into Silver and the purchase feed, then return the Silver table."""
    warehouse = Warehouse.scratch(spark)
    bronze_stream = load_stream(spark, data_dir, "bronze_events")
    options = build_drain_options(warehouse, "silver", data_dir, "bronze_events")
    start_cleaning(
        bronze_stream, warehouse.silver, options, warehouse.feed
    ).awaitTermination()
    return warehouse.silver.read()


CLEANED_EVENTS_SQL = f"WITH {CLEANED_EVENTS_CTE} FROM cleaned"


def silver_valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events whose price is non-negative and not NaN."""
    return filter_by_min_price(clean(load(spark, data_dir, "bronze_events")))


SILVER_VALID_PRICES_SQL = f"WITH {CLEANED_EVENTS_CTE} FROM cleaned WHERE price >= 0 AND NOT {PRICE_IS_NAN_EXPR}"


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 4, 14)
) -> DataFrame:
    """Merge new events from the Bronze backlog into a copy of Silver and return the copy."""
    warehouse = Warehouse.scratch(spark)
    silver.store(load(spark, data_dir, "silver_events"), warehouse.silver)
    progress_table = warehouse.table("silver_merge_progress")
    silver.merge_backlog(
        load(spark, data_dir, "bronze_events"), warehouse.silver, progress_table, now
    )
    return warehouse.silver.read()


SILVER_INCREMENTAL_MERGE_SQL = f"""
WITH {CLEANED_EVENTS_CTE}
FROM silver_events
UNION ALL
SELECT *, TIMESTAMPTZ '2025-04-14' FROM cleaned ANTI JOIN silver_events USING (event_id)"""


def silver_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze into a copy of Silver and return each event's latest version with its upsert outcome."""
    table = Warehouse.scratch(spark).silver
    silver.store(load(spark, data_dir, "silver_events"), table)
    bronze_df = load(spark, data_dir, "bronze_events")
    outcomes = silver.apply_corrections(bronze_df, table)
    return with_upsert_outcomes(table.read(), outcomes, bronze_df).withColumnRenamed(
        "processed_at", "version_at"
    )


SILVER_UPSERT_CORRECTIONS_SQL = f"""
WITH versions AS (
    SELECT {FIELDS}, processed_at AS version_at, true AS is_stored FROM silver_events
    UNION ALL
    SELECT * REPLACE ({EVENT_TIME_EXPR} AS event_timestamp, coalesce(price, 0) AS price), false
    FROM bronze_events WHERE event_id IS NOT NULL
)
SELECT {FIELDS}, version_at,
       CASE WHEN NOT bool_or(is_stored) OVER (PARTITION BY event_id) THEN 'inserted'
            WHEN bool_or(is_stored) OVER (PARTITION BY event_id, {DETAILS}) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM versions QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY version_at DESC, {DETAILS_SORT_KEYS}) = 1"""


def silver_day_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 3, 29),
    end_date: date = date(2025, 4, 1),
) -> DataFrame:
    """Backfill daily partitions of a Silver copy with late Bronze events and return before/after row counts per day."""
    table = Warehouse.scratch(spark).silver
    silver.store(load(spark, data_dir, "silver_events"), table, by_day=True)
    return silver.backfill_days(
        load(spark, data_dir, "bronze_events"), table, start_date, end_date
    )


SILVER_DAY_BACKFILL_SQL = f"""
WITH {CLEANED_EVENTS_CTE}, events AS (
    SELECT event_id, event_timestamp::DATE AS event_date, true AS is_stored FROM silver_events
    UNION ALL
    SELECT event_id, event_timestamp::DATE, false FROM cleaned ANTI JOIN silver_events USING (event_id)
)
SELECT event_date, count(*) FILTER (is_stored) AS rows_before,
       if(rebuilt, count(DISTINCT event_id), rows_before) AS rows_after, rebuilt
FROM (SELECT *, coalesce(event_date BETWEEN '2025-03-29' AND '2025-04-01', false) AS rebuilt FROM events)
WHERE is_stored OR rebuilt GROUP BY event_date, rebuilt"""


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Bronze through the Silver stream, one ingestion day per micro-batch, and return the batch log."""
    warehouse = Warehouse.scratch(spark)
    batch_log = warehouse.table("silver_batch_log")
    replay = ReplayDataset(
        load(spark, data_dir, "bronze_events"), time_bucket("ingested_at", DAY)
    )
    options = replace(
        build_drain_options(warehouse, "silver", data_dir, "bronze_events"),
        drain=False,
        interval=timedelta(0),
    )
    replay.play(
        start_cleaning(replay.stream, warehouse.silver, options, batch_log=batch_log),
        replay.periods(),
    )
    return batch_log.read()


STREAM_BATCH_COUNTS_SQL = """
WITH arrivals AS (
    SELECT event_id, ingested_at::DATE AS ingest_date,
           row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1 AS is_first
    FROM bronze_events
)
SELECT row_number() OVER (ORDER BY ingest_date) - 1 AS batch_no, ingest_date, count(*) AS input_rows,
       count(*) - count(event_id) AS null_id_rows, count(event_id) FILTER (NOT is_first) AS repeat_rows,
       count(event_id) FILTER (is_first) AS written_rows
FROM arrivals GROUP BY ingest_date"""


def stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Bronze stream with one hour of state and return input and output row counts per event ID."""
    warehouse = Warehouse.scratch(spark)
    bronze_stream = load_stream(spark, data_dir, "bronze_events")
    deduped_table = warehouse.table("bronze_deduplicated")
    start_bounded_dedup(
        bronze_stream,
        deduped_table,
        build_drain_options(warehouse, "dedup", data_dir, "bronze_events"),
    ).awaitTermination()
    input_df = load(spark, data_dir, "bronze_events").select(
        "event_id", lit(False).alias("kept")
    )
    return (
        input_df.filter(has("event_id"))
        .unionByName(deduped_table.read().select("event_id", lit(True).alias("kept")))
        .groupBy("event_id")
        .agg(count_if(~col("kept")).alias("copies"), count_if("kept").alias("written"))
    )


COPIES_AND_SPREAD_SQL = """
SELECT event_id, count(*) AS copies, max(ingested_at) - min(ingested_at) < INTERVAL 1 HOUR AS within_horizon
FROM bronze_events WHERE event_id IS NOT NULL GROUP BY event_id"""
