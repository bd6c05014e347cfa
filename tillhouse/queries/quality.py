"""Data quality checks for Silver and Gold, and the refresh queries that depend on them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from tillhouse.functions.events import purchase_revenue
from tillhouse.functions.times import timestamp_literal, parse_iso
from tillhouse.operators import quality
from tillhouse.operators.suites import build_suite_report
from tillhouse.plans import gold
from tillhouse.plans.refresh import refresh
from tillhouse.queries.inputs import build_drain_options
from tillhouse.queries.sql_parts import (
    DETAILS_SORT_KEYS,
    CLEANED_EVENTS_CTE,
    EVENT_TIME_EXPR,
    IS_VALID_EXPR,
    PRICE_IS_NAN_EXPR,
    PURCHASES_CTE,
    REVENUE_EXPR,
)
from tillhouse.sources.datasets import load, load_stream
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.quality import start_quality_monitor

_QUALITY_CHECKS_CTE = f"""
rules(rule_name, field_name) AS (
    VALUES ('event_id_not_null', 'event_id'), ('event_timestamp_not_null', 'event_timestamp'),
           ('event_type_in_set', 'event_type'), ('price_min_zero', 'price')
), checked AS (
    SELECT *, list_filter([
        if(event_id IS NULL, 'event_id_not_null', NULL),
        if(event_timestamp IS NULL, 'event_timestamp_not_null', NULL),
        if(event_type NOT IN ('view_item', 'add_to_cart', 'purchase'), 'event_type_in_set', NULL),
        if(price < 0 OR {PRICE_IS_NAN_EXPR}, 'price_min_zero', NULL)
    ], lambda name: name IS NOT NULL) AS failed_rules
    FROM silver_events
)"""

_GOLD_TABLES_CTE = "tables(table_name) AS (VALUES ('gold_category_sales'), ('gold_top_products'), ('gold_user_stats'))"
_GROUP_KEY_EXPR = """
CASE table_name WHEN 'gold_category_sales' THEN [date_trunc('hour', event_timestamp)::TEXT, category]
                WHEN 'gold_top_products' THEN [product_id, category] ELSE [user_id] END"""


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate Silver against the four quality rules and report whether the Gold refresh can proceed."""
    return quality.build_quality_gate_report(load(spark, data_dir, "silver_events"))


SILVER_QUALITY_GATE_SQL = f"""
WITH {_QUALITY_CHECKS_CTE}
SELECT rule_name, field_name, count(failed_rules) AS element_count,
       count(*) FILTER (rule_name IN failed_rules) AS unexpected_count, unexpected_count = 0 AS success,
       count(*) FILTER (len(failed_rules) > 0) = 0 AS gate_passed
FROM rules LEFT JOIN checked ON true GROUP BY rule_name, field_name"""


def quality_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid Silver rows, each with the names of the rules it failed."""
    return quality.split_by_rules(load(spark, data_dir, "silver_events"))[1]


QUALITY_FAILED_ROWS_SQL = (
    f"WITH {_QUALITY_CHECKS_CTE} FROM checked WHERE len(failed_rules) > 0"
)


def quality_rule_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured rule suites on Silver and return violation counts per rule and pass/fail per suite."""
    return build_suite_report(
        load(spark, data_dir, "silver_events"), load(spark, data_dir, "quality_rules")
    )


QUALITY_RULE_SUITES_SQL = """
WITH cells AS (
    FROM (SELECT COLUMNS(*)::TEXT FROM silver_events) UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
), counted AS (
    SELECT rule_id, suite_name, field_name, rule_kind, (SELECT count(*) FROM silver_events) AS element_count,
           CASE WHEN rule_kind = 'not_null' AND column_type IS NOT NULL THEN count(*) - count(cell)
                WHEN rule_kind = 'in_set' AND column_type = 'VARCHAR'
                THEN count(cell) FILTER (NOT coalesce(list_contains(value_set, cell), false))
                WHEN rule_kind = 'between' AND column_type = 'DOUBLE'
                THEN count(*) FILTER (isnan(number) OR number < min_value OR number > max_value)
           END AS unexpected_count
    FROM quality_rules
    LEFT JOIN (SELECT *, try_cast(cell AS DOUBLE) AS number FROM cells) USING (field_name)
    LEFT JOIN (DESCRIBE silver_events) ON column_name = field_name
    GROUP BY rule_id, suite_name, field_name, rule_kind, column_type
)
SELECT *, coalesce(unexpected_count = 0, false) AS success,
       bool_and(success) OVER (PARTITION BY suite_name) AS suite_passed
FROM counted"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the Silver stream, quarantine invalid rows and return daily counts per rule."""
    warehouse = Warehouse.scratch(spark)
    valid_table, quarantine_table, metrics_table = map(
        warehouse.table, ("silver_checked", "stream_quarantine", "quality_metrics")
    )
    options = build_drain_options(warehouse, "quality", data_dir, "silver_events")
    silver_stream = load_stream(spark, data_dir, "silver_events")
    start_quality_monitor(
        silver_stream, valid_table, quarantine_table, metrics_table, options
    ).awaitTermination()
    return metrics_table.read().drop("last_commit")


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {_QUALITY_CHECKS_CTE}
SELECT processed_at::DATE AS processed_date, rule_name, count(*) AS element_count,
       count(*) FILTER (rule_name IN failed_rules) AS unexpected_count, unexpected_count = 0 AS success
FROM rules, checked GROUP BY processed_date, rule_name"""


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new warehouse from valid Bronze rows, then from all rows, and return table totals after each run.

    If Bronze is dirty, the second run fails the quality gate: Silver is overwritten and Gold is left unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    bronze_df = load(spark, data_dir, "bronze_events")
    parsed_df = bronze_df.withColumns(
        {"as_sent": struct("*"), "event_timestamp": parse_iso("event_timestamp")}
    )
    valid_df = quality.split_by_rules(parsed_df)[0].select("as_sent.*")
    report_rows = []
    for run_no, input_df in enumerate([valid_df, bronze_df], start=1):
        gate_passed = refresh(input_df, warehouse)
        silver_totals_df = warehouse.silver.read().agg(
            lit("silver_events"), count("*"), purchase_revenue()
        )
        totals_df = (
            gold.compute_table_totals(warehouse)
            .select("table_name", "row_count", "total_revenue")
            .union(silver_totals_df)
        )
        report_rows += [
            (run_no, name, gate_passed, row_count, revenue)
            for name, row_count, revenue in totals_df.collect()
        ]
    schema = "run_no int, table_name string, gate_passed boolean, row_count bigint, total_revenue double"
    return create_dataframe(spark, report_rows, schema)


HOURLY_REFRESH_SQL = f"""
WITH typed AS (
    SELECT * REPLACE ({EVENT_TIME_EXPR} AS event_timestamp, coalesce(price, 0) AS price)
    FROM (SELECT *, row_number() OVER (ORDER BY ingested_at, {DETAILS_SORT_KEYS}) AS arrival FROM bronze_events)
), runs(run_no) AS (VALUES (1), (2)),
silver AS (
    SELECT *, {IS_VALID_EXPR} AS is_valid FROM typed, runs WHERE event_id IS NOT NULL AND (run_no = 2 OR is_valid)
    QUALIFY row_number() OVER (PARTITION BY run_no, event_id ORDER BY arrival) = 1
), gates AS (
    SELECT run_no, count(*) FILTER (NOT is_valid) = 0 AS gate_passed, count(event_id) AS row_count,
           {REVENUE_EXPR} AS total_revenue
    FROM runs LEFT JOIN silver USING (run_no) GROUP BY run_no
), {_GOLD_TABLES_CTE}
SELECT run_no, 'silver_events' AS table_name, * EXCLUDE (run_no) FROM gates
UNION ALL
SELECT gates.run_no, table_name, gate_passed, count(DISTINCT {_GROUP_KEY_EXPR}) FILTER (is_valid), {REVENUE_EXPR}
FROM (SELECT run_no, gate_passed, table_name FROM gates, tables) AS gates
LEFT JOIN silver ON silver.run_no = if(gate_passed, gates.run_no, 1) AND event_type = 'purchase' GROUP BY ALL"""


def hourly_refresh_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from Bronze, quarantining invalid rows, and return the published hourly sales."""
    warehouse = Warehouse.scratch(spark)
    bronze_df = load(spark, data_dir, "bronze_events")
    refresh(
        bronze_df,
        warehouse,
        quarantine=warehouse.table("silver_quarantine"),
        exact_buyers=True,
    )
    return warehouse.table(gold.CATEGORY_SALES.name).read()


HOURLY_REFRESH_QUARANTINE_SQL = f"""
WITH {CLEANED_EVENTS_CTE}
SELECT date_trunc('hour', event_timestamp) AS hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, category,
       {REVENUE_EXPR} AS total_revenue, count(*) AS total_transactions, count(DISTINCT user_id) AS unique_buyers
FROM cleaned WHERE event_type = 'purchase' AND {IS_VALID_EXPR} GROUP BY hour_start, category"""


def gold_validation(
    spark: SparkSession, data_dir: str, published_at: datetime = datetime(2025, 3, 30)
) -> DataFrame:
    """Publish Gold as of ``published_at`` and reconcile it against all of Silver to measure its staleness."""
    warehouse = Warehouse.scratch(spark)
    silver_df = load(spark, data_dir, "silver_events")
    gold.publish(
        silver_df.filter(col("processed_at") < timestamp_literal(published_at)),
        warehouse,
        exports=False,
    )
    return gold.validate(silver_df, warehouse)


GOLD_VALIDATION_SQL = f"""
WITH {PURCHASES_CTE}, {_GOLD_TABLES_CTE}, gold AS (
    SELECT table_name, {_GROUP_KEY_EXPR} AS group_key, {REVENUE_EXPR} AS revenue, count(*) AS purchases
    FROM tables, purchases WHERE processed_at < '2025-03-30' GROUP BY ALL
), totals AS (
    SELECT table_name, count(group_key) AS row_count,
           count(*) FILTER (list_count(group_key) < len(group_key)) AS null_key_rows,
           count(*) FILTER (round(revenue * 100) < 0) AS negative_rows,
           coalesce(sum(revenue), 0) AS gold_revenue, coalesce(sum(purchases), 0)::BIGINT AS gold_purchases
    FROM tables LEFT JOIN gold USING (table_name) GROUP BY ALL
)
SELECT *, null_key_rows = 0 AND negative_rows = 0 AND gold_purchases = silver_purchases
          AND round(gold_revenue * 100) = round(silver_revenue * 100) AS passed
FROM totals, (SELECT {REVENUE_EXPR} AS silver_revenue, count(*) AS silver_purchases FROM purchases)"""
