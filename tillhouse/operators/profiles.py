"""Data profiling for event tables: volume, freshness, duplicates, lag and key skew. Inputs are not cleaned first."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    min_by,
    percentile_approx,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tillhouse.functions.events import has
from tillhouse.functions.times import (
    DAY,
    MINUTE,
    parse_iso,
    seconds_between,
    time_bucket,
    utc_date,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import first_per_group, top
from tillhouse.schemas import EVENT_DETAIL_FIELDS, EVENT_FIELDS

_SKETCH_SHARDS = 256


def get_latest_events(bronze: DataFrame, n: int = 5) -> DataFrame:
    """Return the latest ``n`` raw events by parsed event time, with the table's row count as ``total_rows``."""
    parsed = bronze.select(*EVENT_FIELDS, parse_iso("event_timestamp").alias("moment"))
    latest_events = top(parsed, [desc("moment"), *EVENT_FIELDS], n).drop("moment")
    return latest_events.withColumn("total_rows", bronze.select(count("*")).scalar())


def freshness(bronze: DataFrame) -> DataFrame:
    """Count rows per UTC event date (null if unparseable) and add the table's ``latest_timestamp``."""
    daily_stats = (
        bronze.select(parse_iso("event_timestamp").alias("moment"))
        .groupBy(utc_date("moment").alias("event_date"))
        .agg(count("*").alias("row_count"), F.max("moment").alias("latest"))
    )
    # The unpartitioned window covers only one row per day and avoids a second table scan.
    return daily_stats.select(
        "event_date", "row_count", expr("max(latest) OVER ()").alias("latest_timestamp")
    )


def count_by_event_type(bronze: DataFrame, event_date: date) -> DataFrame:
    """Count rows per event type for one UTC event date."""
    # UTC offsets never exceed a day, and a range filter on the raw string lets the scan skip row groups.
    in_date_range = col("event_timestamp").between(
        str(event_date - DAY), str(event_date + 2 * DAY)
    )
    day_events = bronze.filter(
        in_date_range & (utc_date(parse_iso("event_timestamp")) == lit(event_date))
    )
    return day_events.groupBy("event_type").agg(count("*").alias("row_count"))


def find_duplicate_events(bronze: DataFrame) -> DataFrame:
    """Return duplicated event IDs with their row count, distinct version count and differing fields.

    Fields are only compared for equality, so they are shuffled as 64-bit hashes rather than strings.
    """
    versions = (
        bronze.filter(has("event_id"))
        .groupBy(
            "event_id", *(xxhash64(name).alias(name) for name in EVENT_DETAIL_FIELDS)
        )
        .agg(
            count("*").alias("copies"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
    )
    differing_fields = array(
        *(when(F.min(name) != F.max(name), name) for name in EVENT_DETAIL_FIELDS)
    )
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            differing_fields.alias("differing_fields"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
        .filter(col("copies") > 1)
        .withColumn("differing_fields", array_compact("differing_fields"))
    )


def compute_ingest_lag(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute ingestion lag percentiles in seconds per ingest date, with a relative rank error of 1/``accuracy``."""
    lags = bronze.select(
        utc_date("ingested_at").alias("ingest_date"),
        seconds_between(parse_iso("event_timestamp"), "ingested_at").alias("lag"),
    )
    quantiles = percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    daily_stats = lags.groupBy("ingest_date").agg(
        count("lag").alias("row_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))),
        F.max("lag").alias("max_lag"),
    )
    return daily_stats.filter(col("row_count") > 0)


def find_ingest_stalls(
    bronze: DataFrame, threshold: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return Bronze ingestion gaps longer than ``threshold``, with the row count of the commit after each gap.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last commits are compared.
    """
    buckets = (
        bronze.groupBy("ingested_at")
        .count()
        .groupBy(time_bucket("ingested_at", threshold).alias("slot"))
        .agg(
            F.min("ingested_at").alias("resumed_at"),
            F.max("ingested_at").alias("last"),
            min_by("count", "ingested_at").alias("catch_up_rows"),
        )
    )
    gap_seconds = seconds_between("stalled_at", "resumed_at")
    return (
        buckets.withColumn("stalled_at", lag("last").over(Window.orderBy("slot")))
        .filter(gap_seconds > threshold.total_seconds())
        .select(
            "stalled_at",
            "resumed_at",
            gap_seconds.alias("stall_seconds"),
            "catch_up_rows",
        )
    )


def find_spelling_variants(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent ``usual_value`` only in case, surrounding spaces or Unicode form.

    Reports do not normalize strings, so each variant splits what should be a single group.
    """
    value_counts = (
        df.unpivot([], list(fields), "field_name", "field_value")
        .filter(has("field_value"))
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("row_count"))
        .withColumn("meaning", collate(trim("field_value"), "UNICODE_CI"))
    )
    join_keys = ["field_name", "meaning"]
    canonical_values = first_per_group(
        value_counts, join_keys, [desc("row_count"), "field_value"]
    )
    return (
        lookup(
            value_counts,
            canonical_values.select(
                *join_keys, col("field_value").alias("usual_value")
            ),
            join_keys,
        )
        .filter(col("field_value") != col("usual_value"))
        .select("field_name", "field_value", "usual_value", "row_count")
    )


def _group_by_sketch_shard(df: DataFrame) -> GroupedData:
    """Group rows into shards for a two-stage sketch merge, so no task merges a sketch from every input partition."""
    return df.withColumn("_shard", spark_partition_id() % _SKETCH_SHARDS).groupBy(
        "_shard"
    )


def profile_columns(df: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Profile ``fields`` in one pass: null count, empty string count, max length and distinct count (~1% error)."""
    string_fields = {
        name for name in fields if isinstance(df.schema[name].dataType, StringType)
    }

    def build_shard_stats(name: str) -> Column:
        length = F.length(name) if name in string_fields else lit(None).cast("int")
        # Hash values first because the HLL sketch does not support doubles and ignores empty strings.
        sketch = hll_sketch_agg(when(has(name), xxhash64(name)), 14)
        return struct(
            count(name).alias("filled"),
            count_if(length == 0).alias("empty"),
            F.max(length).alias("longest"),
            sketch.alias("sketch"),
        ).alias(name)

    def merge_shard_stats(name: str) -> Column:
        stats = col(name)
        row_count = _sum_counts(col("_rows"))
        return struct(
            lit(name).alias("field_name"),
            row_count.alias("row_count"),
            (row_count - _sum_counts(stats["filled"])).alias("null_count"),
            when(lit(name in string_fields), _sum_counts(stats["empty"])).alias(
                "empty_count"
            ),
            F.max(stats["longest"]).alias("max_length"),
            hll_sketch_estimate(hll_union_agg(stats["sketch"])).alias(
                "distinct_values"
            ),
        )

    shard_stats = _group_by_sketch_shard(df).agg(
        count("*").alias("_rows"), *map(build_shard_stats, fields)
    )
    return shard_stats.agg(
        array(*map(merge_shard_stats, fields)).alias("fields")
    ).select(inline("fields"))


def _sum_counts(counts: Column) -> Column:
    return coalesce(F.sum(counts), lit(0))


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values of ``fields`` that occur in at least ``min_share`` of the rows, using frequent-item sketches.

    Sketches are sized to keep the error below 10% of ``min_share``, and the reporting threshold is 90% of it,
    so there are no false negatives. Input rows are not shuffled.
    """
    max_items_tracked = math.ceil(35 / min_share)
    top_k = math.ceil(2 / min_share)

    def build_sketch(name: str) -> Column:
        return call_function(
            "approx_top_k_accumulate", col(name).cast("string"), lit(max_items_tracked)
        ).alias(name)

    def merge_sketches(name: str) -> Column:
        merged = call_function(
            "approx_top_k_combine", col(name), lit(max_items_tracked)
        )
        items = call_function("approx_top_k_estimate", merged, lit(top_k))
        return struct(lit(name).alias("field_name"), items.alias("items"))

    return (
        _group_by_sketch_shard(df)
        .agg(count("*").alias("_rows"), *map(build_sketch, fields))
        .groupBy(lit(True))
        .agg(
            F.sum("_rows").alias("total_rows"),
            array(*map(merge_sketches, fields)).alias("fields"),
        )
        .select("total_rows", inline("fields"))
        .select(
            "field_name",
            inline("items").alias("field_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            has("field_value")
            & (col("estimated_rows") >= 0.9 * min_share * col("total_rows"))
        )
    )
