"""End-to-end streaming pipeline: topic to Bronze, Bronze to Silver and the purchase feed, and Silver to Gold."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.bronze import start_ingest
from tillhouse.streaming.gold import start_window_sales
from tillhouse.streaming.runner import StreamOptions
from tillhouse.streaming.silver import start_cleaning

WINDOW_SALES_TABLE = "gold_window_sales"


def start_chain(
    messages_df: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> list[StreamingQuery]:
    """Start all three stages. With ``options.drain``, each finishes before the next starts.

    The stages share only tables, and each has its own directory under ``options.checkpoint``, so they
    can also be stopped and started independently.
    """
    queries = []
    try:
        for query in _stages(messages_df, warehouse, options):
            queries.append(query)
            if options.drain:
                query.awaitTermination()
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def _stages(
    messages_df: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> Iterator[StreamingQuery]:
    bronze_opts, silver_opts, gold_opts = map(
        options.within, ("bronze_events", "silver_events", WINDOW_SALES_TABLE)
    )
    yield start_ingest(
        messages_df,
        warehouse.bronze,
        bronze_opts,
        erasures=warehouse.erasures.read_if_exists(),
    )
    yield start_cleaning(
        warehouse.bronze.stream(silver_opts.checkpoint),
        warehouse.silver,
        silver_opts,
        warehouse.feed,
    )
    yield start_window_sales(
        warehouse.silver.stream(gold_opts.checkpoint),
        warehouse.table(WINDOW_SALES_TABLE),
        gold_opts,
    )
