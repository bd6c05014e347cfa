"""Streaming ingestion from the event topic into Bronze."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.operators.messages import to_bronze
from tillhouse.operators.suppression import drop_erased_rows
from tillhouse.schemas import EVENT_SCHEMA
from tillhouse.sources.tables import Table
from tillhouse.streaming.runner import MicroBatch, StreamOptions, start_batches

INGEST_INTERVAL = timedelta(seconds=10)


def start_ingest(
    messages_df: DataFrame,
    bronze_table: Table,
    options: StreamOptions,
    event_schema: StructType = EVENT_SCHEMA,
    erasures: DataFrame | None = None,
) -> StreamingQuery:
    """Append one row per message to Bronze, creating the table or adding columns from ``event_schema`` if needed.

    Batch IDs restart from 0 after a checkpoint is lost, so Spark's file sink would silently skip batches.
    Commit IDs here also identify the checkpoint, so the topic can be replayed into the same table. Messages that
    match ``erasures`` are dropped.
    """

    def ingest_batch(batch: MicroBatch) -> None:
        batch.append(bronze_table, drop_erased_rows(batch.rows, erasures))

    bronze_df = to_bronze(messages_df, event_schema)
    bronze_table.create(bronze_df.schema)
    bronze_table.add_columns(bronze_df.schema)
    return start_batches(bronze_df, ingest_batch, options, INGEST_INTERVAL)
