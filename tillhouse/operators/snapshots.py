"""Snapshot history of versioned tables, derived from commit metadata and the files each commit references."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, try_divide, when

from tillhouse.functions.events import has
from tillhouse.functions.times import timestamp_literal, seconds_between
from tillhouse.operators.graphs import depths_from_heads
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_per_group


def get_latest_snapshots(snapshots: DataFrame, n: int = 1) -> DataFrame:
    """Return the latest ``n`` snapshots of each table. The current snapshot has ``place`` 1."""
    latest = top_per_group(
        snapshots, ["table_name"], [desc("committed_at"), desc("snapshot_id")], n
    )
    return latest.select("table_name", "snapshot_id", "committed_at", "place")


def get_current_files(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Return the distinct files in each table's current snapshot, with each file's maximum size and record count."""
    return (
        lookup(files, get_latest_snapshots(snapshots), ["snapshot_id"])
        .groupBy("table_name", "file_path", "snapshot_id")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.max("record_count").alias("record_count"),
        )
    )


def with_stored_bytes(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Add each file's size from the storage ``listing`` as ``stored_bytes``, or null if the file is missing."""
    stored_sizes = listing.select("file_path", col("size_bytes").alias("stored_bytes"))
    return files.join(stored_sizes, "file_path", "left")


def get_files_as_of(
    snapshots: DataFrame, files: DataFrame, listing: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each table's files at the ``as_of`` timestamp and whether they still exist in storage."""
    snapshot_files = get_current_files(
        snapshots.filter(col("committed_at") <= timestamp_literal(as_of)), files
    )
    return with_stored_bytes(snapshot_files, listing).select(
        "table_name",
        "file_path",
        "snapshot_id",
        "record_count",
        has("stored_bytes").alias("still_stored"),
    )


def summarize_commit_activity(
    snapshots: DataFrame, now: datetime, stall_factor: float = 10.0
) -> DataFrame:
    """Summarize commits per table. A table is ``stalled`` if idle for over ``stall_factor`` times its mean gap."""
    first_commit = F.min("committed_at")
    last_commit = F.max("committed_at")
    return (
        snapshots.groupBy("table_name")
        .agg(
            F.count("*").alias("commits"),
            last_commit.alias("last_commit_at"),
            try_divide(
                seconds_between(first_commit, last_commit), F.count("*") - 1
            ).alias("mean_gap_seconds"),
            seconds_between(last_commit, timestamp_literal(now)).alias("idle_seconds"),
        )
        .withColumn(
            "stalled", col("idle_seconds") > stall_factor * col("mean_gap_seconds")
        )
    )


def diff_snapshots(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Count the files and records each commit added and removed. These are null if the parent snapshot has expired.

    Only files shared with the parent are joined, and the remaining counts are derived from the two snapshots'
    totals. This avoids duplicating a parent's file list for each of its children.
    """
    live_files = files.groupBy("snapshot_id", "file_path").agg(
        F.max("record_count").alias("records")
    )
    diff_counts = (
        lookup(
            live_files, snapshots.select("snapshot_id", "parent_id"), ["snapshot_id"]
        )
        .transform(
            lookup,
            live_files.toDF("parent_id", "file_path", "old_records"),
            ["parent_id", "file_path"],
            "left",
        )
        .groupBy("snapshot_id")
        .agg(
            F.count("*").alias("live_files"),
            F.count("old_records").alias("kept_files"),
            F.sum("old_records").alias("kept_records"),
            F.sum(when(~has("old_records"), col("records"))).alias("new_records"),
        )
    )
    totals = live_files.groupBy("snapshot_id").agg(
        F.count("*").alias("files"), F.sum("records").alias("records")
    )
    parent_totals = (
        snapshots.select("snapshot_id", lit(True).alias("known"))
        .join(totals, "snapshot_id", "left")
        .toDF("parent_id", "parent_known", "parent_files", "parent_records")
    )

    def null_if_parent_expired(count: Column) -> Column:
        return when(col("parent_id").isNull() | col("parent_known"), count)

    return (
        lookup(
            snapshots.join(diff_counts, "snapshot_id", "left"),
            parent_totals,
            ["parent_id"],
            "left",
        )
        .fillna(0, [*diff_counts.columns[1:], "parent_files", "parent_records"])
        .select(
            "snapshot_id",
            "table_name",
            "commit_type",
            "live_files",
            null_if_parent_expired(col("live_files") - col("kept_files")).alias(
                "added_files"
            ),
            null_if_parent_expired(col("parent_files") - col("kept_files")).alias(
                "removed_files"
            ),
            null_if_parent_expired(col("new_records")).alias("added_records"),
            null_if_parent_expired(col("parent_records") - col("kept_records")).alias(
                "removed_records"
            ),
        )
    )


def compute_ancestry(snapshots: DataFrame) -> DataFrame:
    """Compute each snapshot's ``depth`` from its table's current snapshot, or null if orphaned by a rollback."""
    valid_parents = snapshots.select(
        "table_name", col("snapshot_id").alias("parent_id")
    )
    edges = snapshots.join(
        valid_parents, ["table_name", "parent_id"], "left_semi"
    ).select(col("snapshot_id").alias("source"), col("parent_id").alias("target"))
    heads = snapshots.groupBy("table_name").agg(
        F.max(struct("committed_at", "snapshot_id"))["snapshot_id"].alias("node"),
        F.count("*").alias("reach"),
    )
    depths = depths_from_heads(edges, heads).withColumnRenamed("node", "snapshot_id")
    return snapshots.join(depths, "snapshot_id", "left").select(
        "snapshot_id", "table_name", has("depth").alias("on_line"), "depth"
    )
