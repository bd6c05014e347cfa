"""Data profiling queries for Bronze and Silver."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import profiles
from tillhouse.plans.bronze import report_freshness
from tillhouse.queries.inputs import load_as_table
from tillhouse.queries.sql_parts import (
    DETAILS_SORT_KEYS,
    DETAILS,
    EVENT_TIME_EXPR,
    FIELDS,
)
from tillhouse.schemas import EVENT_DETAIL_FIELDS, EVENT_FIELDS
from tillhouse.sources.datasets import load
from tillhouse.sources.tables import read_first_existing
from tillhouse.sources.warehouse import Warehouse


def bronze_verify(
    spark: SparkSession,
    data_dir: str,
    fallback_table_name: str = "default.bronze_events",
) -> DataFrame:
    """Return Bronze's five latest events and total row count to verify ingestion."""
    warehouse = Warehouse.scratch(spark)
    bronze_df = read_first_existing(
        load_as_table(warehouse, data_dir, "bronze_events"),
        warehouse.table(fallback_table_name),
    )
    return profiles.get_latest_events(bronze_df)


BRONZE_VERIFY_SQL = f"""
SELECT row_number() OVER (ORDER BY {EVENT_TIME_EXPR} DESC NULLS LAST, event_id NULLS FIRST, {DETAILS_SORT_KEYS})::INT AS place,
       {FIELDS}, count(*) OVER () AS total_rows
FROM bronze_events QUALIFY place <= 5"""


def bronze_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze's row counts by event date and latest event time, and write them to a text report."""
    warehouse = Warehouse.scratch(spark)
    return report_freshness(
        load_as_table(warehouse, data_dir, "bronze_events"),
        warehouse.report("bronze_freshness"),
    )


BRONZE_FRESHNESS_REPORT_SQL = f"""
SELECT moment::DATE AS event_date, count(*) AS row_count, max(max(moment)) OVER () AS latest_timestamp
FROM (SELECT {EVENT_TIME_EXPR} AS moment FROM bronze_events) GROUP BY event_date"""


def bronze_type_distribution(
    spark: SparkSession, data_dir: str, event_date: date = date(2025, 4, 5)
) -> DataFrame:
    """Count Bronze rows by event type on ``event_date`` to check that purchases are arriving."""
    return profiles.count_by_event_type(
        load(spark, data_dir, "bronze_events"), event_date
    )


BRONZE_TYPE_DISTRIBUTION_SQL = f"""
SELECT event_type, count(*) AS row_count FROM bronze_events WHERE ({EVENT_TIME_EXPR})::DATE = '2025-04-05' GROUP BY ALL"""


def bronze_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated Bronze events and the fields that differ between their copies."""
    return profiles.find_duplicate_events(load(spark, data_dir, "bronze_events"))


_DIFFERING_FIELD_EXPRS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in EVENT_DETAIL_FIELDS
)
BRONZE_DUPLICATE_AUDIT_SQL = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT ({DETAILS})) AS versions,
       list_filter([{_DIFFERING_FIELD_EXPRS}], lambda name: name IS NOT NULL) AS differing_fields,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bronze_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING copies > 1"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Bronze field: null count, empty string count, max length and approximate distinct count."""
    return profiles.profile_columns(load(spark, data_dir, "bronze_events"))


EXACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           if(field_name = 'price', NULL, count(*) FILTER ({name}::TEXT = '')) AS empty_count,
           if(field_name = 'price', NULL, max(length({name}::TEXT)))::INT AS max_length,
           count(DISTINCT {name}) AS distinct_values
    FROM bronze_events""" for name in EVENT_FIELDS)


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from event time to Bronze ingestion."""
    return profiles.compute_ingest_lag(load(spark, data_dir, "bronze_events"))


SORTED_LAGS_SQL = f"""
SELECT ingested_at::DATE AS ingest_date, list(lag ORDER BY lag) AS lags
FROM (SELECT ingested_at, (epoch_us(ingested_at) - epoch_us({EVENT_TIME_EXPR})) / 1e6 AS lag FROM bronze_events)
WHERE lag IS NOT NULL GROUP BY ALL"""


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, sessions and products in at least 1% of Silver rows (e.g. shared accounts, crawlers, bestsellers)."""
    return profiles.find_heavy_hitters(
        load(spark, data_dir, "silver_events"), ["user_id", "session_id", "product_id"]
    )


KEY_COUNTS_SQL = """
SELECT field_name, field_value, count(*) AS row_count, (SELECT count(*) FROM silver_events) AS total_rows
FROM (UNPIVOT silver_events ON user_id, session_id, product_id INTO NAME field_name VALUE field_value)
GROUP BY field_name, field_value"""


def ingest_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in Bronze ingestion longer than 30 minutes."""
    return profiles.find_ingest_stalls(load(spark, data_dir, "bronze_events"))


INGEST_STALLS_SQL = """
SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS stalled_at, ingested_at AS resumed_at,
       (epoch_us(resumed_at) - epoch_us(stalled_at)) / 1e6 AS stall_seconds, count(*) AS catch_up_rows
FROM bronze_events GROUP BY ingested_at QUALIFY stall_seconds > 1800"""


def silver_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of Silver event types, categories, platforms and user IDs to their most common form."""
    fields = ["event_type", "category", "platform", "user_id"]
    return profiles.find_spelling_variants(
        load(spark, data_dir, "silver_events"), fields
    )


SILVER_SPELLING_VARIANTS_SQL = """
SELECT field_name, field_value,
       first(field_value) OVER (
           PARTITION BY field_name, lower(nfc_normalize(trim(field_value))) ORDER BY count(*) DESC, field_value
       ) AS usual_value,
       count(*) AS row_count
FROM (UNPIVOT silver_events ON event_type, category, platform, user_id INTO NAME field_name VALUE field_value)
GROUP BY field_name, field_value QUALIFY field_value <> usual_value"""
