"""CLI commands that print reports without modifying warehouse tables."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.cli.arguments import (
    CommandRegistry,
    key_value,
    option,
    parse_query_arguments,
)
from tillhouse.operators import dashboard, gold, profiles
from tillhouse.plans.bronze import report_freshness
from tillhouse.plans.gold import CATEGORY_SALES, TOP_PRODUCTS, USER_STATS
from tillhouse.queries.index import all_queries
from tillhouse.sources.csv_files import PurchaseFeed
from tillhouse.sources.tables import read_first_existing
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.chain import WINDOW_SALES_TABLE
from tillhouse.streaming.gold import get_latest_user_spend

command = CommandRegistry()

ROWS = option("--rows", "how many rows to print", type=int, default=50)


def show(rows: DataFrame, args: Namespace) -> None:
    rows.show(args.rows, truncate=100)


@command(
    option(
        "--other-name",
        "table to read if Bronze is missing",
        action="append",
        default=[],
    ),
    ROWS,
)
def verify_bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Show the Bronze row count and the five latest events."""
    show(
        profiles.get_latest_events(
            read_first_existing(
                warehouse.bronze, *map(warehouse.table, args.other_name)
            )
        ),
        args,
    )


@command(ROWS)
def freshness(warehouse: Warehouse, args: Namespace) -> None:
    """Show daily Bronze row counts and write them to reports/bronze_freshness.txt."""
    show(
        report_freshness(
            warehouse.bronze, warehouse.report("bronze_freshness")
        ).orderBy("event_date"),
        args,
    )


@command(option("day", "the UTC event day", type=date.fromisoformat), ROWS)
def event_types(warehouse: Warehouse, args: Namespace) -> None:
    """Show Bronze row counts by event type for a given day."""
    show(
        profiles.count_by_event_type(warehouse.bronze.read(), args.day).orderBy(
            "event_type"
        ),
        args,
    )


@command(ROWS)
def preview_sales(warehouse: Warehouse, args: Namespace) -> None:
    """Show the latest 10-minute sales windows, computed directly from Silver."""
    show(gold.latest_window_sales(warehouse.silver.read()), args)


@command(ROWS)
def audit_sales(warehouse: Warehouse, args: Namespace) -> None:
    """Show windows in gold_window_sales that are missing late-arriving purchases, highest missed revenue first."""
    undercounted_df = gold.find_undercounted_windows(
        warehouse.table(WINDOW_SALES_TABLE).read(), warehouse.silver.read()
    )
    show(undercounted_df.orderBy("missed_revenue", ascending=False), args)


@command(ROWS)
def show_spend(warehouse: Warehouse, args: Namespace) -> None:
    """Show the users who have spent most, by the table that stream-users keeps."""
    show(
        get_latest_user_spend(warehouse.table("user_spend")).orderBy(
            "total_spend", ascending=False
        ),
        args,
    )


@command(
    option("--feed", "CSV file or folder to read instead of the warehouse's feed"), ROWS
)
def show_dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Show the dashboard's live and batch panels."""
    source = PurchaseFeed(warehouse.spark, args.feed) if args.feed else warehouse.feed
    feed_df = dashboard.parse_feed(source.lines())
    hourly_df, products_df, users_df = (
        gold_table.export_in(warehouse).read()
        for gold_table in (CATEGORY_SALES, TOP_PRODUCTS, USER_STATS)
    )
    panels = {
        "Live totals": dashboard.live_kpis(feed_df),
        "Live revenue per category": dashboard.live_category_revenue(feed_df).orderBy(
            "category"
        ),
        "Latest purchases": dashboard.latest_purchases(feed_df),
        "Hourly revenue": dashboard.hourly_revenue(hourly_df).orderBy(
            "hour_start", "category", ascending=[False, True]
        ),
        "Leaders": dashboard.leaderboards(products_df, users_df).orderBy(
            "board", "place"
        ),
    }
    for title, panel_df in panels.items():
        print(title)
        show(panel_df, args)


@command(
    option(
        "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="name"
    ),
    option("data_dir", "folder with the shop's tables as NAME.parquet"),
    option(
        "--arg",
        "a day or time for the query",
        action="append",
        default=[],
        type=key_value,
        metavar="NAME=ISO",
    ),
    option(
        "--output",
        "new folder to write the whole result to as Parquet, instead of printing it",
    ),
    ROWS,
)
def query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined query against a directory of tables."""
    query_fn = all_queries()[args.name]
    result_df = query_fn(
        warehouse.spark,
        args.data_dir,
        **parse_query_arguments(query_fn, dict(args.arg))
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        show(result_df, args)
