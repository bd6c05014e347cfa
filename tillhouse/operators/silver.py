"""Silver transformations: deduplicate and normalize raw Bronze rows into one typed row per event."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    current_timestamp,
    isnan,
    isnull,
    least,
    lit,
    octet_length,
    struct,
    unix_micros,
    when,
)

from tillhouse.functions.events import fingerprint, has
from tillhouse.functions.times import timestamp_literal, parse_iso
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ranking import first_per_group
from tillhouse.schemas import EVENT_DETAIL_FIELDS, EVENT_FIELDS

# Columns that determine arrival order, highest precedence first. Any of them may be missing from a Bronze table.
ARRIVAL_COLUMNS = ("ingested_at", "broker_time", "partition_id", "msg_offset")


def get_arrival_order_columns(bronze: DataFrame) -> list[str]:
    """Return the sort columns for deduplication. The raw fields break ties so the result is deterministic."""
    return [name for name in ARRIVAL_COLUMNS if name in bronze.columns] + list(
        EVENT_DETAIL_FIELDS
    )


def normalize_events(bronze: DataFrame) -> DataFrame:
    """Drop rows without an event ID, parse the timestamp (null if unparseable) and default a missing price to 0."""
    return bronze.filter(has("event_id")).withColumns(
        {
            "event_timestamp": parse_iso("event_timestamp"),
            "price": coalesce("price", lit(0.0)),
        }
    )


def clean(bronze: DataFrame) -> DataFrame:
    """Deduplicate by event ID, keeping the first arrival, and normalize. Invalid values are left for quality rules."""
    return normalize_events(
        first_per_group(bronze, ["event_id"], get_arrival_order_columns(bronze))
    ).select(*EVENT_FIELDS)


def with_processed_at(events: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add a ``processed_at`` column set to ``now``, defaulting to the query execution time."""
    return events.withColumn(
        "processed_at", timestamp_literal(now) if now else current_timestamp()
    )


def filter_by_min_price(events: DataFrame, min_price: float = 0.0) -> DataFrame:
    """Return events priced at or above ``min_price``, excluding null and NaN prices."""
    return events.filter((col("price") >= min_price) & ~isnan("price"))


def build_id_filter(events: DataFrame) -> DataFrame:
    """Return distinct event IDs for a semi or anti join, broadcast if small to avoid shuffling the other side."""
    ids = events.select("event_id").filter(has("event_id"))
    size_estimate = (
        ids.agg(F.sum(ceil(octet_length("event_id") / 64) + 1)).first()[0] or 0
    )
    return broadcast_if_small(ids.distinct(), size_estimate)


def find_existing_ids(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Return the distinct IDs of ``events`` already present in ``existing``, reading only its ID column."""
    return (
        existing.select("event_id")
        .join(build_id_filter(events), "event_id", "left_semi")
        .distinct()
    )


def get_latest_versions(existing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each event's latest version across ``existing`` and ``bronze``, breaking ties by smallest field values.

    ``processed_at`` is the timestamp of the selected version. ``outcome`` is the upsert result: ``inserted``,
    ``updated``, or ``unchanged`` if an existing row matches the selected version.

    Versions are shuffled once. Only Bronze rows that supersede an existing row are then joined back to ``existing``.
    """
    target = existing.select(*EVENT_FIELDS, "processed_at", lit(True).alias("stored"))
    source = normalize_events(bronze).select(*EVENT_FIELDS, "ingested_at", lit(False))
    version = struct(
        (-unix_micros("processed_at")).alias("age"),
        *EVENT_DETAIL_FIELDS,
        "processed_at"
    )
    version_nulls_last = struct(isnull("processed_at"), version.alias("version"))
    candidates = (
        target.union(source)
        .groupBy("event_id")
        .agg(
            F.min(when(col("stored"), version)).alias("kept"),
            F.min(when(~col("stored"), version_nulls_last))["version"].alias("resent"),
        )
    )
    outcome = (
        when(~has("kept"), "inserted")
        .when(col("resent") < col("kept"), "updated")
        .otherwise("unchanged")
    )
    latest = candidates.select(
        "event_id", least("kept", "resent").alias("winner"), outcome.alias("outcome")
    )
    latest = latest.select("event_id", "winner.*", "outcome").drop("age")

    content_hash = fingerprint(*EVENT_DETAIL_FIELDS).alias("content")
    is_update = col("outcome") == "updated"
    existing_hashes = (
        existing.select("event_id", content_hash)
        .distinct()
        .withColumn("known", lit(True))
    )
    checked_updates = (
        latest.filter(is_update)
        .select("*", content_hash)
        .join(existing_hashes, ["event_id", "content"], "left")
        .withColumn("outcome", when(col("known"), "unchanged").otherwise("updated"))
    )
    return latest.filter(~is_update).unionByName(
        checked_updates.drop("content", "known")
    )


def with_upsert_outcomes(
    events: DataFrame, outcomes: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Add ``outcome`` to ``events`` after an upsert from ``bronze``, defaulting to ``unchanged``.

    Versions processed before the earliest Bronze row already existed, so they skip the join and are not shuffled.
    """
    min_ingested_micros = bronze.agg(unix_micros(F.min("ingested_at"))).first()[0]
    predates_batch = (
        unix_micros("processed_at") < lit(min_ingested_micros)
    ).eqNullSafe(True)
    recent = events.filter(~predates_batch).join(outcomes, "event_id", "left")
    return recent.unionByName(
        events.filter(predates_batch), allowMissingColumns=True
    ).fillna({"outcome": "unchanged"})
