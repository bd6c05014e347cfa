"""CLI commands that run streaming queries until stopped or, with ``--drain``, until all available input is processed."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.cli import arguments
from tillhouse.cli.arguments import (
    EXTRA_FIELDS,
    payload_schema_from_args,
    topic_from_args,
    flag,
    option,
    topic_options,
)
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import behaviour, gold
from tillhouse.streaming.bronze import start_ingest
from tillhouse.streaming.chain import WINDOW_SALES_TABLE, start_chain
from tillhouse.streaming.quality import start_quality_monitor
from tillhouse.streaming.runner import (
    StreamJob,
    StreamOptions,
    await_termination_or_source_replacement,
)
from tillhouse.streaming.silver import start_bounded_dedup, start_cleaning

command = arguments.CommandRegistry()

STREAM = (
    flag("--drain", "process what is there, then stop"),
    option("--interval", "seconds between micro-batches", type=arguments.seconds),
    option(
        "--checkpoint",
        "checkpoint folder; a new one makes the stream read its source from the start",
    ),
    option(
        "--state-partitions",
        "tasks to spread the state over; fixed by the first run",
        type=int,
    ),
    arguments.READ_OPTIONS,
)


def _build_stream_options(
    warehouse: Warehouse, args: Namespace, stream_name: str
) -> StreamOptions:
    checkpoint = args.checkpoint or warehouse.checkpoint(stream_name)
    return StreamOptions(checkpoint, args.drain, args.interval, args.state_partitions)


def _read_append_stream(
    table: Table, args: Namespace, options: StreamOptions
) -> DataFrame:
    return table.stream(options.checkpoint, **dict(args.read_option))


def _run_stream_from_silver(
    start: StreamJob, table_name: str, warehouse: Warehouse, args: Namespace
) -> None:
    options = _build_stream_options(warehouse, args, table_name)
    query = start(
        _read_append_stream(warehouse.silver, args, options),
        warehouse.table(table_name),
        options,
    )
    await_termination_or_source_replacement(query, warehouse.silver)


@command(topic_options, EXTRA_FIELDS, *STREAM)
def stream_bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest the topic into Bronze."""
    messages_df = topic_from_args(warehouse.spark, args).stream()
    options = _build_stream_options(warehouse, args, "bronze_events")
    erasures_df = warehouse.erasures.read_if_exists()
    start_ingest(
        messages_df,
        warehouse.bronze,
        options,
        payload_schema_from_args(args),
        erasures_df,
    ).awaitTermination()


@command(
    flag("--batch-log", "also store each batch's counts in silver_batch_log"), *STREAM
)
def stream_silver(warehouse: Warehouse, args: Namespace) -> None:
    """Clean Bronze events and write them to Silver and the purchase feed."""
    options = _build_stream_options(warehouse, args, "silver_events")
    bronze_df = _read_append_stream(warehouse.bronze, args, options)
    batch_log_table = warehouse.table("silver_batch_log") if args.batch_log else None
    await_termination_or_source_replacement(
        start_cleaning(
            bronze_df, warehouse.silver, options, warehouse.feed, batch_log_table
        ),
        warehouse.bronze,
    )


@command(
    flag(
        "--rebase",
        "count each rebuilt Silver afresh, replacing the windows published before",
    ),
    *STREAM
)
def stream_gold(warehouse: Warehouse, args: Namespace) -> None:
    """Publish closed 10-minute sales windows to gold_window_sales."""
    if not args.rebase:
        _run_stream_from_silver(
            gold.start_window_sales, WINDOW_SALES_TABLE, warehouse, args
        )
        return
    if args.read_option:
        raise ValueError(
            "--rebase takes no --read-option: reading Silver in parts would drop stored purchases as late"
        )
    sales_table = warehouse.table(WINDOW_SALES_TABLE)
    options = _build_stream_options(warehouse, args, WINDOW_SALES_TABLE)
    await_termination_or_source_replacement(
        gold.start_versioned_window_sales(warehouse.silver, sales_table, options),
        warehouse.silver,
    )


@command(topic_options, *STREAM)
def stream_all(warehouse: Warehouse, args: Namespace) -> None:
    """Run the Bronze, Silver and Gold streams together; if one fails, the others are stopped."""
    queries = start_chain(
        topic_from_args(warehouse.spark, args).stream(),
        warehouse,
        _build_stream_options(warehouse, args, ""),
    )
    try:
        if not args.drain:
            await_termination_or_source_replacement(
                queries[-1],
                warehouse.silver,
                warehouse.spark.streams.awaitAnyTermination,
            )
    finally:
        for query in queries:
            query.stop()


@command(
    option(
        "--horizon-hours",
        "how long ids are remembered",
        type=arguments.hours,
        default="1",
    ),
    *STREAM
)
def stream_dedup(warehouse: Warehouse, args: Namespace) -> None:
    """Deduplicate Bronze into bronze_deduplicated with bounded state."""
    deduplicated_table = warehouse.table("bronze_deduplicated")
    options = _build_stream_options(warehouse, args, "bronze_deduplicated")
    bronze_df = _read_append_stream(warehouse.bronze, args, options)
    await_termination_or_source_replacement(
        start_bounded_dedup(bronze_df, deduplicated_table, options, args.horizon_hours),
        warehouse.bronze,
    )


@command(*STREAM)
def stream_quality(warehouse: Warehouse, args: Namespace) -> None:
    """Validate Silver rows, route them to silver_checked or stream_quarantine, and update quality_metrics."""
    tables = map(
        warehouse.table, ("silver_checked", "stream_quarantine", "quality_metrics")
    )
    options = _build_stream_options(warehouse, args, "quality_metrics")
    await_termination_or_source_replacement(
        start_quality_monitor(
            _read_append_stream(warehouse.silver, args, options), *tables, options
        ),
        warehouse.silver,
    )


@command(*STREAM)
def stream_totals(warehouse: Warehouse, args: Namespace) -> None:
    """Maintain live_totals from the purchase feed, recomputing from scratch if the feed is overwritten."""
    options = _build_stream_options(warehouse, args, "live_totals").within(
        warehouse.feed.last_replacement()
    )
    lines_df = warehouse.feed.stream_lines(options.checkpoint, **dict(args.read_option))
    await_termination_or_source_replacement(
        gold.start_live_totals(lines_df, warehouse.table("live_totals"), options),
        warehouse.feed,
    )


@command(*STREAM)
def stream_users(warehouse: Warehouse, args: Namespace) -> None:
    """Maintain each user's lifetime spend in user_spend, recomputing from scratch if Silver is rebuilt."""
    spend_table = warehouse.table("user_spend")
    options = _build_stream_options(warehouse, args, "user_spend")
    await_termination_or_source_replacement(
        gold.start_versioned_user_spend(
            warehouse.silver, spend_table, options, **dict(args.read_option)
        ),
        warehouse.silver,
    )


@command(*STREAM)
def stream_trending(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the past hour's most viewed products to trending_products."""
    _run_stream_from_silver(
        behaviour.start_trending_products, "trending_products", warehouse, args
    )


@command(*STREAM)
def stream_sessions(warehouse: Warehouse, args: Namespace) -> None:
    """Write summaries of sessions closed by inactivity to closed_sessions."""
    _run_stream_from_silver(
        behaviour.start_closed_sessions, "closed_sessions", warehouse, args
    )


@command(
    option(
        "--salts",
        "tasks that share one session and product; never lower it",
        type=int,
        default=4,
    ),
    *STREAM
)
def stream_conversions(warehouse: Warehouse, args: Namespace) -> None:
    """Join cart events to subsequent purchases and write the results to cart_conversions."""
    _run_stream_from_silver(
        partial(behaviour.start_cart_conversions, salts=args.salts),
        "cart_conversions",
        warehouse,
        args,
    )
