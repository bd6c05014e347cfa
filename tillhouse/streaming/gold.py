"""Streaming sales aggregations for the Gold layer."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import money_sum
from tillhouse.functions.times import format_duration
from tillhouse.operators.dashboard import live_totals, parse_feed
from tillhouse.operators.gold import SALES_WINDOW, purchases, sales_measures
from tillhouse.operators.ranking import first_per_group
from tillhouse.sources.files import Location
from tillhouse.sources.tables import Table
from tillhouse.streaming.runner import (
    MicroBatch,
    StreamOptions,
    start_append_stream,
    start_batches,
)
from tillhouse.streaming.watermarks import (
    ALLOWED_LATENESS,
    with_shifted_watermark,
    get_window_bounds,
)

SALES_INTERVAL = timedelta(seconds=30)
DASHBOARD_INTERVAL = timedelta(seconds=10)


def aggregate_finalized_window_sales(
    silver: DataFrame,
    width: timedelta = SALES_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate sales by event-time window and category.

    A window is finalized once purchase event time is ``lateness`` past its end, after which late purchases for it
    are dropped. Other event types don't advance the watermark.
    """
    sales = (
        with_shifted_watermark(
            purchases(silver, "event_timestamp"), "event_timestamp", lateness
        )
        .groupBy(window("event_timestamp", format_duration(width)), "category")
        .agg(*sales_measures(exact=False))
    )
    return sales.select(*get_window_bounds(), "*").drop("window")


def start_window_sales(
    silver: DataFrame,
    table: Table,
    options: StreamOptions,
    width: timedelta = SALES_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each finalized window to ``table`` exactly once. Open windows remain in checkpointed state."""
    if _get_rebase_marker(table, options).exists():
        raise ValueError(
            f"a rebasing stream has taken over {table.name}; this one would publish its windows twice"
        )
    return start_append_stream(
        aggregate_finalized_window_sales(silver, width, lateness),
        table,
        options,
        SALES_INTERVAL,
    )


def start_versioned_window_sales(
    silver: Table, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Like :func:`start_window_sales`, but recompute the same ``table`` when Silver has been rebuilt.

    Each Silver version has its own checkpoint. The first batch reads all of Silver, so no stored purchase is
    late, and only initializes the watermark. The second emits every finalized window and overwrites the table, which
    serves the previous version's windows until then. Later windows are appended as they are finalized.
    """
    _get_rebase_marker(table, options).write_text(table.name)
    options = options.within(silver.last_replacement())
    sales = aggregate_finalized_window_sales(silver.stream(options.checkpoint))

    def write_batch(batch: MicroBatch) -> None:
        # With no purchases the watermark doesn't advance, so no second batch would run to clear the stale windows.
        if batch.number == 1 or (
            batch.number == 0 and purchases(silver.read(), "event_timestamp").isEmpty()
        ):
            table.replace(batch.rows)
        else:
            batch.append(table, batch.rows)

    table.create(sales.schema)
    return start_batches(sales, write_batch, options, SALES_INTERVAL)


def _get_rebase_marker(table: Table, options: StreamOptions) -> Location:
    return Location(table.spark, options.checkpoint) / "rebased"


def start_user_spend(
    silver: DataFrame, table: Table, options: StreamOptions, fold_every: int = 120
) -> StreamingQuery:
    """Maintain each user's lifetime spend in ``table``. Read it with :func:`get_latest_user_spend`.

    Running totals are kept in the state store. Each batch appends only the updated totals, tagged with its batch
    number, so retries are idempotent. Every ``fold_every`` batches the table is compacted to drop superseded rows.
    The first batch of a new checkpoint overwrites the table, because the aggregation restarts from scratch.
    """
    spend = (
        purchases(silver)
        .groupBy("user_id")
        .agg(
            money_sum("price").alias("total_spend"),
            count("*").alias("purchase_count"),
            F.min("event_timestamp").alias("first_purchase_at"),
            F.max("event_timestamp").alias("last_purchase_at"),
        )
    )

    def with_batch_number(totals: DataFrame, batch_number: int) -> DataFrame:
        return totals.withColumn("batch_no", lit(batch_number).cast("long"))

    def upsert(batch: MicroBatch) -> None:
        updated_totals = with_batch_number(batch.rows, batch.number).hint("rebalance")
        if batch.number == 0:
            table.replace(updated_totals)
            return
        batch.append(table, updated_totals)
        if batch.number % fold_every == 0:
            table.replace(with_batch_number(get_latest_user_spend(table), batch.number))

    table.create(with_batch_number(spend, 0).schema)
    return start_batches(spend, upsert, options, mode="update")


def start_versioned_user_spend(
    silver: Table, table: Table, options: StreamOptions, **read_options: str
) -> StreamingQuery:
    """Run :func:`start_user_spend` with one checkpoint per Silver version, so totals are recomputed after a rebuild."""
    options = options.within(silver.last_replacement())
    return start_user_spend(
        silver.stream(options.checkpoint, **read_options), table, options
    )


def get_latest_user_spend(table: Table) -> DataFrame:
    """Return the latest row written by :func:`start_user_spend` for each user."""
    return first_per_group(table.read(), ["user_id"], [desc("batch_no")]).drop(
        "batch_no"
    )


def start_live_totals(
    feed_lines: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Aggregate the feed incrementally and overwrite ``table`` with the running totals after each batch."""
    totals = live_totals(parse_feed(feed_lines))
    table.create(totals.schema)
    return start_batches(
        totals,
        lambda batch: table.replace(batch.rows),
        options,
        DASHBOARD_INTERVAL,
        "complete",
    )
