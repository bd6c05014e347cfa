"""Bronze-to-Silver load strategies: full rebuild, incremental append, corrections and date-range backfill."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tillhouse.functions.events import is_in_null_safe
from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.ranking import first_per_group
from tillhouse.operators.silver import (
    clean,
    build_id_filter,
    get_latest_versions,
    with_processed_at,
    find_existing_ids,
    normalize_events,
)
from tillhouse.schemas import EVENT_DETAIL_FIELDS, SILVER_SCHEMA
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table

DAY_COLUMN = "event_date"


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC date of each event. An existing date column is kept to preserve partition pruning."""
    return (
        events
        if DAY_COLUMN in events.columns
        else events.withColumn(DAY_COLUMN, utc_date("event_timestamp"))
    )


def store(events: DataFrame, silver: Table, by_day: bool = False) -> None:
    """Overwrite Silver with ``events``, preserving any existing partitioning by day."""
    if by_day or (silver.exists() and DAY_COLUMN in silver.read().columns):
        silver.replace(with_event_date(events), partition_by=DAY_COLUMN)
    else:
        silver.replace(events)


def rebuild(
    bronze: DataFrame, silver: Table, now: datetime | None = None, by_day: bool = False
) -> None:
    """Overwrite Silver with the cleaned Bronze rows."""
    store(with_processed_at(clean(bronze), now), silver, by_day)


def merge_backlog(
    bronze: DataFrame,
    silver: Table,
    watermark_table: Table,
    now: datetime | None = None,
) -> None:
    """Append events missing from Silver, reading Bronze from the previous run's high watermark.

    ``watermark_table`` is written last and existing ids are skipped, so a run interrupted at any point is safe to
    retry. The commit at the watermark is reread in case the previous run saw only part of it.
    """
    ingested_at = col("ingested_at")
    start_micros = (
        _get_max_timestamp_micros(watermark_table.read(), "read_until")
        if watermark_table.exists()
        else None
    )
    backlog = (
        bronze
        if start_micros is None
        else bronze.filter(ingested_at >= timestamp_micros(lit(start_micros)))
    )
    end_micros = _get_max_timestamp_micros(backlog, "ingested_at")
    silver.create(SILVER_SCHEMA)
    if end_micros is None:
        return

    existing = silver.read()
    backlog = backlog.filter(ingested_at <= timestamp_micros(lit(end_micros)))
    new_events = with_processed_at(
        clean(backlog).join(
            find_existing_ids(existing, backlog), "event_id", "left_anti"
        ),
        now,
    )
    silver.append(
        with_event_date(new_events) if DAY_COLUMN in existing.columns else new_events
    )
    watermark = create_dataframe(silver.spark, [(end_micros,)], "micros bigint")
    watermark_table.replace(
        watermark.select(timestamp_micros("micros").alias("read_until"))
    )


def _get_max_timestamp_micros(df: DataFrame, column: str) -> int | None:
    return df.agg(unix_micros(F.max(column))).first()[0]


def apply_corrections(bronze: DataFrame, silver: Table) -> DataFrame:
    """Keep only the latest version of each Silver event. Return the ``outcome`` of each resent or duplicated id.

    A Bronze row replaces a Silver row only if it was ingested after the Silver row was processed. Only rows with
    resent or duplicated ids are compared. If the table is partitioned by day, only their partitions are rewritten.
    """
    existing = silver.read()
    merge_candidates, unaffected_rows = _split_merge_candidates(existing, bronze)
    merge_result = materialize(get_latest_versions(merge_candidates, bronze))
    latest_events = merge_result.drop("outcome")
    if DAY_COLUMN in existing.columns:
        latest_events = with_event_date(latest_events)
        changed_days = merge_candidates.select(DAY_COLUMN).union(
            latest_events.select(DAY_COLUMN)
        )
        _overwrite_changed_days(
            unaffected_rows.unionByName(latest_events, allowMissingColumns=True),
            silver,
            changed_days,
        )
    else:
        silver.replace(
            unaffected_rows.unionByName(latest_events, allowMissingColumns=True)
        )
    return merge_result.select("event_id", "outcome")


def _split_merge_candidates(
    existing: DataFrame, bronze: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows whose id is duplicated or also in ``bronze``, and all remaining rows.

    Rows are prefiltered by id hash, then matched on the exact id. New events add no hashes to the filter, so a large
    backlog doesn't prevent broadcasting it, which avoids shuffling Silver.
    """
    id_hash = xxhash64("event_id")
    all_hashes = existing.select(
        id_hash.alias("_hash"), lit(True).alias("stored")
    ).union(bronze.select(id_hash, lit(False)))
    flagged_hashes = all_hashes.groupBy("_hash").agg(
        (bool_or("stored") & (count("*") > 1)).alias("recurs")
    )
    duplicate_hashes = materialize(flagged_hashes.filter("recurs").select("_hash"))
    duplicate_hashes = broadcast_if_small(duplicate_hashes, duplicate_hashes.count())
    join_condition = id_hash == col("_hash")

    hash_matches = materialize(
        existing.join(duplicate_hashes, join_condition, "left_semi")
    )
    duplicate_ids = (
        hash_matches.groupBy("event_id").count().filter(col("count") > 1).drop("count")
    )
    affected_ids = build_id_filter(
        materialize(
            duplicate_ids.union(
                bronze.select("event_id").join(
                    duplicate_hashes, join_condition, "left_semi"
                )
            )
        )
    )
    unaffected_rows = existing.join(
        duplicate_hashes, join_condition, "left_anti"
    ).unionByName(hash_matches.join(affected_ids, "event_id", "left_anti"))
    return hash_matches.join(affected_ids, "event_id", "left_semi"), unaffected_rows


def _overwrite_changed_days(
    events: DataFrame, silver: Table, changed_days: DataFrame
) -> None:
    """Update Silver to match ``events``, assuming they differ only in the ``changed_days`` partitions."""
    days = [day for (day,) in changed_days.distinct().collect()]
    partition_rows = events.filter(is_in_null_safe(DAY_COLUMN, days))
    # A partition overwrite can't empty a partition, so fall back to a full overwrite if a day has no events left.
    if partition_rows.select(DAY_COLUMN).distinct().count() < len(days):
        store(events, silver)
    elif days:
        silver.replace_partitions(partition_rows)


def backfill_days(
    bronze: DataFrame,
    silver: Table,
    start_date: date,
    end_date: date,
    now: datetime | None = None,
) -> DataFrame:
    """Backfill the daily Silver partitions from ``start_date`` to ``end_date``, inclusive.

    Each partition in the range is deduplicated and receives its cleaned Bronze events whose ids are not already in
    any partition. Returns the row counts before and after for every day in the table.
    """
    existing = silver.read()
    in_date_range = col(DAY_COLUMN).between(start_date, end_date)
    if DAY_COLUMN not in existing.columns:
        raise ValueError(f"{silver.name} is not partitioned by {DAY_COLUMN}")
    counts_before = materialize(
        existing.groupBy(DAY_COLUMN).agg(count("*").alias("rows_before"))
    )

    deduplicated = first_per_group(
        existing.filter(in_date_range),
        [DAY_COLUMN, "event_id"],
        ["processed_at", *EVENT_DETAIL_FIELDS],
    )
    # Only ids with at least one record in the date range can end up in it, so deduplicate just those ids.
    candidate_ids = materialize(
        with_event_date(normalize_events(bronze))
        .filter(in_date_range)
        .select("event_id")
    )
    cleaned_events = with_event_date(
        with_processed_at(
            clean(bronze.join(build_id_filter(candidate_ids), "event_id", "left_semi")),
            now,
        )
    )
    late_events = cleaned_events.filter(in_date_range).join(
        find_existing_ids(existing, candidate_ids), "event_id", "left_anti"
    )
    silver.replace_partitions(
        deduplicated.unionByName(late_events, allowMissingColumns=True)
    )

    counts_after = silver.read().groupBy(DAY_COLUMN).agg(count("*").alias("rows_after"))
    daily_counts = lookup(counts_after, counts_before, [DAY_COLUMN], "left").fillna(
        0, ["rows_before"]
    )
    return daily_counts.select(
        DAY_COLUMN,
        "rows_before",
        "rows_after",
        in_date_range.eqNullSafe(True).alias("rebuilt"),
    )
