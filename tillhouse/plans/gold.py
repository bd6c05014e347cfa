"""Publish, update and validate the Gold tables and their CSV exports."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.events import has, is_in_null_safe
from tillhouse.functions.money import money_sum, to_rounded_cents
from tillhouse.functions.times import day_range_predicate, timestamp_literal
from tillhouse.operators import gold
from tillhouse.operators.joins import lookup
from tillhouse.plans.silver import DAY_COLUMN, with_event_date
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import CsvExport
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class GoldTable:
    """Definition of a Gold table: its schema, transformation, key and measure columns, and export row limit."""

    name: str
    schema: StructType
    compute: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    revenue: str
    purchases: str
    exported_places: int | None = None

    def export_in(self, warehouse: Warehouse) -> CsvExport:
        return warehouse.export(self.name, self.schema)

    def write_export(self, rows: DataFrame, warehouse: Warehouse) -> None:
        if self.exported_places:
            rows = rows.orderBy(
                *gold.revenue_sort_order(self.revenue, self.keys)
            ).limit(self.exported_places)
        self.export_in(warehouse).replace(rows)

    def measure(self, rows: DataFrame) -> DataFrame:
        """Return one row with the row count, totals, and counts of rows with null keys or negative revenue."""
        return rows.agg(
            lit(self.name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(~has(*self.keys)).alias("null_key_rows"),
            count_if(to_rounded_cents(self.revenue) < 0).alias("negative_rows"),
            money_sum(self.revenue).alias("total_revenue"),
            coalesce(F.sum(self.purchases), lit(0)).alias("purchases"),
        )


CATEGORY_SALES = GoldTable(
    name="gold_category_sales",
    schema=schemas.CATEGORY_SALES_SCHEMA,
    compute=gold.category_sales,
    keys=("hour_start", "category"),
    revenue="total_revenue",
    purchases="total_transactions",
)
TOP_PRODUCTS = GoldTable(
    name="gold_top_products",
    schema=schemas.PRODUCT_SALES_SCHEMA,
    compute=gold.product_sales,
    keys=("product_id", "category"),
    revenue="total_revenue",
    purchases="units_sold",
    exported_places=20,
)
USER_STATS = GoldTable(
    name="gold_user_stats",
    schema=schemas.USER_STATS_SCHEMA,
    compute=gold.user_stats,
    keys=("user_id",),
    revenue="total_spend",
    purchases="purchase_count",
    exported_places=20,
)
GOLD_TABLES = (CATEGORY_SALES, TOP_PRODUCTS, USER_STATS)


def publish(
    silver: DataFrame,
    warehouse: Warehouse,
    exports: bool = True,
    exact_buyers: bool = False,
) -> None:
    """Overwrite the three Gold tables and their exports. Exports read from the tables to avoid recomputation."""

    def publish_table(definition: GoldTable) -> None:
        table = warehouse.table(definition.name)
        table.replace(definition.compute(silver))
        if exports:
            definition.write_export(table.read(), warehouse)

    hourly_sales = replace(
        CATEGORY_SALES, compute=partial(gold.category_sales, exact=exact_buyers)
    )
    run_concurrently(
        warehouse.spark,
        *(
            partial(publish_table, definition)
            for definition in (hourly_sales, TOP_PRODUCTS, USER_STATS)
        )
    )


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row of totals per stored Gold table."""
    return reduce(
        DataFrame.union,
        (
            definition.measure(warehouse.table(definition.name).read())
            for definition in GOLD_TABLES
        ),
    )


def compute_output_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row of totals per stored Gold table and per CSV export."""
    exports = reduce(
        DataFrame.union,
        (
            definition.measure(definition.export_in(warehouse).read())
            for definition in GOLD_TABLES
        ),
    )
    return (
        compute_table_totals(warehouse)
        .withColumn("output_kind", lit("table"))
        .unionByName(exports.withColumn("output_kind", lit("csv")))
        .select("table_name", "output_kind", "row_count", "total_revenue", "purchases")
    )


def validate(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate each Gold table. ``passed`` requires no null keys, no negative revenue and totals matching Silver."""
    silver_totals = gold.purchases(silver).select(
        struct(
            money_sum("price").alias("silver_revenue"),
            count("*").alias("silver_purchases"),
        )
    )
    gold_totals = compute_table_totals(warehouse).withColumnsRenamed(
        {"total_revenue": "gold_revenue", "purchases": "gold_purchases"}
    )
    passed = (
        (col("null_key_rows") + col("negative_rows") == 0)
        & (col("gold_purchases") == col("silver_purchases"))
        & (to_rounded_cents("gold_revenue") == to_rounded_cents("silver_revenue"))
    )
    comparison = gold_totals.withColumn("expected", silver_totals.scalar()).select(
        *gold_totals.columns, "expected.*"
    )
    return comparison.withColumn("passed", passed)


def upsert_category_sales(
    silver: DataFrame, sales_table: Table, since: datetime | None = None
) -> None:
    """Incrementally update hourly category sales from Silver rows processed at or after ``since``.

    Affected groups are recomputed from Silver rather than incremented, so buyer counts stay exact and reruns are
    idempotent. The table is partitioned by day, and only affected partitions are read and written. ``outcome``
    records the last upsert's effect on a row. Runs a full refresh if ``since`` is None or the table does not exist.
    """
    purchase_events = gold.with_hour_bounds(with_event_date(gold.purchases(silver)))
    keys = [DAY_COLUMN, "hour_start", "hour_end", "category"]
    if since is None or not sales_table.exists():
        hourly_sales = purchase_events.groupBy(*keys).agg(
            *gold.sales_measures(exact=True), lit("unchanged").alias("outcome")
        )
        sales_table.replace(hourly_sales, partition_by=DAY_COLUMN)
        return

    is_new = col("processed_at") >= timestamp_literal(since)
    affected_keys = materialize(purchase_events.filter(is_new).select(*keys).distinct())
    affected_days = [
        day for (day,) in affected_keys.select(DAY_COLUMN).distinct().collect()
    ]
    outcome = when(bool_and(is_new), "inserted").otherwise("updated").alias("outcome")
    partition_filter = is_in_null_safe(DAY_COLUMN, affected_days) & day_range_predicate(
        "event_timestamp", affected_days
    )
    affected_purchases = lookup(
        purchase_events.filter(partition_filter), affected_keys, keys, "left_semi"
    )
    sales_table.upsert(
        affected_purchases.groupBy(*keys).agg(
            *gold.sales_measures(exact=True), outcome
        ),
        keys,
    )
