"""Stream deduplicated Bronze events into Silver and the live purchase feed."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.events import has
from tillhouse.functions.times import HOUR, MINUTE, timestamp_literal, utc_date
from tillhouse.operators.dashboard import feed_rows
from tillhouse.operators.silver import (
    get_arrival_order_columns,
    with_processed_at,
    find_existing_ids,
    normalize_events,
)
from tillhouse.schemas import EVENT_FIELDS, SILVER_SCHEMA
from tillhouse.sources.csv_files import PurchaseFeed
from tillhouse.sources.files import Location
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import Table
from tillhouse.streaming.combine import deduplicate_within_batch
from tillhouse.streaming.runner import (
    MicroBatch,
    StreamOptions,
    start_append_stream,
    start_batches,
)
from tillhouse.streaming.watermarks import restore_timestamp, with_shifted_watermark

log = logging.getLogger(__name__)

CLEANING_INTERVAL = timedelta(seconds=5)

# Maximum amount by which the Bronze ingestion clock may run ahead of the local clock.
_CLOCK_SKEW = 5 * MINUTE
_BATCH_LOG_SCHEMA = "batch_no bigint, ingest_date date, input_rows bigint, null_id_rows bigint, repeat_rows bigint, written_rows bigint"


def start_cleaning(
    bronze: DataFrame,
    silver: Table,
    options: StreamOptions,
    feed: PurchaseFeed | None = None,
    batch_log: Table | None = None,
) -> StreamingQuery:
    """Deduplicate events, appending each one's first arrival to Silver and, if it is a purchase, to ``feed``.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all rows for an ID to one task.
    Instead, the state is a count per ID, partially aggregated before the shuffle: an ID is new if all its occurrences
    so far are in the current batch. State is never evicted, so duplicates are dropped however late they arrive.
    Each batch's row counts are logged, and also appended to ``batch_log`` if provided.

    Batch jobs may write to Silver while the stream is paused, and a new checkpoint may start with a non-empty Silver.
    In both cases the stream skips events that already exist and rebuilds the feed from Silver.
    """
    silver.create(SILVER_SCHEMA)
    if batch_log:
        batch_log.create(StructType.fromDDL(_BATCH_LOG_SCHEMA))
    arrivals = bronze.select(
        "event_id", struct(*get_arrival_order_columns(bronze)).alias("arrival")
    )
    id_counts = (
        bronze.filter(has("event_id"))
        .groupBy("event_id")
        .agg(count("*").alias("copies_so_far"))
    )
    count_columns = _build_batch_count_columns(bronze)

    def write_batch(batch: MicroBatch) -> None:
        ids = _select_first_arrivals(batch.rows)
        loaded_until = _catch_up_with_batch_jobs(silver, feed, options)
        if loaded_until is None:
            write_new_events(batch, ids)
        else:
            with _check_ids_against_silver(silver, ids, loaded_until) as checked_ids:
                write_new_events(batch, checked_ids)

    def write_new_events(batch: MicroBatch, ids: DataFrame) -> None:
        observation = Observation()
        batch.append(
            silver,
            with_processed_at(
                normalize_events(
                    ids.observe(observation, *count_columns).filter("is_new")
                ).select(*EVENT_FIELDS)
            ),
        )
        log.info("Silver batch %d: %s", batch.number, observation.get)
        if feed and (appended_df := silver.read_commit(batch.commit)):
            feed.append_once(feed_rows(appended_df), batch.commit)
        elif feed:
            feed.replace(feed_rows(silver.read()))
        if batch_log:
            log_entry = create_dataframe(
                silver.spark,
                [(batch.number, *observation.get.values())],
                _BATCH_LOG_SCHEMA,
            )
            batch_log.append_once(log_entry, batch.commit)

    arrivals_and_counts = arrivals.unionByName(id_counts, allowMissingColumns=True)
    return start_batches(
        arrivals_and_counts, write_batch, options, CLEANING_INTERVAL, mode="update"
    )


def _catch_up_with_batch_jobs(
    silver: Table, feed: PurchaseFeed | None, options: StreamOptions
) -> datetime | None:
    """Return the ingestion-time cutoff for Bronze rows that other writers may have loaded into Silver, if any."""
    marker_file = Location(silver.spark, options.checkpoint) / "silver.json"
    last_load = silver.last_load()
    marker = marker_file.read_note()
    if marker.get("load") != last_load:
        silver_df = silver.read()
        marker = {
            "load": last_load,
            "until": (
                None
                if silver_df.isEmpty()
                else (datetime.now(UTC) + _CLOCK_SKEW).isoformat()
            ),
        }
        if feed and marker["until"]:
            feed.replace(feed_rows(silver_df))
        elif feed and feed.exists() and not feed.lines().isEmpty():
            raise ValueError(
                f"{feed.path} has lines but {silver.name} is empty; give the stream a new feed too"
            )
        marker_file.write_note(marker)
    return marker["until"] and datetime.fromisoformat(marker["until"])


@contextmanager
def _check_ids_against_silver(
    silver: Table, ids: DataFrame, loaded_until: datetime
) -> Iterator[DataFrame]:
    """Yield ``ids`` with ``is_new`` set to false for IDs that already exist in Silver.

    Silver is no longer read once the stream is past ``loaded_until``.
    """
    ingested_at = col("ingested_at") if "ingested_at" in ids.columns else lit(None)
    with materialized(ids, silver.spark) as ids:
        possible_duplicates = ids.filter("is_new").filter(
            ingested_at.isNull() | (ingested_at <= timestamp_literal(loaded_until))
        )
        if possible_duplicates.isEmpty():
            yield ids
        else:
            existing_ids = find_existing_ids(
                silver.read(), possible_duplicates
            ).withColumn("known", lit(True))
            yield ids.join(existing_ids, "event_id", "left").withColumn(
                "is_new", col("is_new") & ~has("known")
            )


def _select_first_arrivals(arrivals_and_counts: DataFrame) -> DataFrame:
    ids = arrivals_and_counts.groupBy("event_id").agg(
        F.min("arrival").alias("arrival"),
        count("arrival").alias("copies"),
        (count("arrival") == F.max("copies_so_far")).alias("is_new"),
    )
    return ids.select("event_id", "arrival.*", "copies", "is_new")


def _build_batch_count_columns(bronze: DataFrame) -> list[Column]:
    def count_input_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("copies"))), lit(0))

    min_ingested_at = (
        F.min("ingested_at")
        if "ingested_at" in bronze.columns
        else lit(None).cast("timestamp")
    )
    return [
        utc_date(min_ingested_at).alias("ingest_date"),
        count_input_rows(lit(True)).alias("input_rows"),
        count_input_rows(~has("event_id")).alias("null_id_rows"),
        (count_input_rows(has("event_id")) - count_if("is_new")).alias("repeat_rows"),
        count_if("is_new").alias("written_rows"),
    ]


def start_bounded_dedup(
    bronze: DataFrame, table: Table, options: StreamOptions, state_ttl: timedelta = HOUR
) -> StreamingQuery:
    """Deduplicate by event ID and append to ``table``, evicting IDs after ``state_ttl`` to keep state bounded.

    The watermark uses ingestion time. Using event time would drop events that are late or have no timestamp.
    """
    watermarked_df = with_shifted_watermark(
        deduplicate_within_batch(bronze.filter(has("event_id")), "event_id"),
        "ingested_at",
        state_ttl,
    )
    deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(
        ["event_id"]
    ).withColumn("ingested_at", restore_timestamp("ingested_at"))
    return start_append_stream(deduplicated_df, table, options, CLEANING_INTERVAL)
