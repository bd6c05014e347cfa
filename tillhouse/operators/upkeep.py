"""Table maintenance planning: snapshot expiration, orphan file removal and compaction.

These functions only build plans. They never delete or rewrite data.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    translate,
    when,
)

from tillhouse.functions.events import has
from tillhouse.functions.times import DAY, as_utc, timestamp_literal
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.snapshots import get_latest_snapshots, with_stored_bytes

MIB = 1024 * 1024
TARGET_FILE_BYTES = 512 * MIB


@dataclass(frozen=True)
class MaintenancePolicy:
    """Retention settings for snapshots and orphan files, and thresholds for compaction."""

    retention: timedelta = DAY
    keep_snapshots: int = 1
    orphan_grace: timedelta = 3 * DAY
    target_file_bytes: int = TARGET_FILE_BYTES
    min_small_files: int = 5

    def __post_init__(self):
        if self.keep_snapshots < 1:
            raise ValueError("a table must keep at least its current snapshot")

    @property
    def small_file_bytes(self) -> int:
        return self.target_file_bytes * 3 // 4


def plan_snapshot_retention(
    snapshots: DataFrame, now: datetime, policy: MaintenancePolicy = MaintenancePolicy()
) -> DataFrame:
    """Assign each snapshot a ``verdict``: ``current``, ``recent``, ``kept`` (for the minimum count) or ``expire``."""
    retention_status = (
        when(col("place") == 1, "current")
        .when(
            col("committed_at") >= timestamp_literal(as_utc(now) - policy.retention),
            "recent",
        )
        .when(has("place"), "kept")
        .otherwise("expire")
    )
    # Avoid a join: Spark estimates its size as the product of its inputs and would broadcast the files, not this plan.
    return (
        snapshots.unionByName(
            get_latest_snapshots(snapshots, policy.keep_snapshots),
            allowMissingColumns=True,
        )
        .groupBy("snapshot_id", "table_name", "committed_at")
        .agg(F.max("place").alias("place"))
        .select(
            "snapshot_id",
            "table_name",
            "committed_at",
            retention_status.alias("verdict"),
        )
    )


def _get_file_references(retention_plan: DataFrame, files: DataFrame) -> DataFrame:
    return lookup(files, retention_plan, ["snapshot_id"]).withColumn(
        "stays", col("verdict") != "expire"
    )


def find_expired_files(retention_plan: DataFrame, files: DataFrame) -> DataFrame:
    """Return files referenced only by snapshots that ``retention_plan`` expires."""
    return (
        _get_file_references(retention_plan, files)
        .groupBy("file_path")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            count_distinct(when(~col("stays"), col("snapshot_id"))).alias(
                "snapshot_count"
            ),
            F.max("committed_at").alias("last_used_at"),
            bool_or("stays").alias("needed"),
        )
        .filter(~col("needed"))
        .drop("needed")
    )


def find_expired_files_by_table(
    retention_plan: DataFrame, files: DataFrame
) -> DataFrame:
    """Return files referenced only by expiring snapshots, with one row per file and referencing table."""
    references = (
        _get_file_references(retention_plan, files)
        .groupBy("table_name", "file_path")
        .agg(bool_or("stays").alias("needed"))
    )
    retained_files = references.filter("needed").select("file_path").distinct()
    return lookup(
        references.filter(~col("needed")), retained_files, ["file_path"], "left_anti"
    ).drop("needed")


def orphans(
    listing: DataFrame,
    files: DataFrame,
    now: datetime,
    policy: MaintenancePolicy = MaintenancePolicy(),
) -> DataFrame:
    """Return stored files that no snapshot references, skipping recent ones whose commit may still be in progress."""
    old_files = listing.filter(
        col("modified_at") < timestamp_literal(as_utc(now) - policy.orphan_grace)
    )
    return old_files.join(
        files.select("file_path").distinct(), "file_path", "left_anti"
    )


def with_owning_table(
    stored_files: DataFrame, tables: DataFrame, root: str
) -> DataFrame:
    """Return the files under each table's directory (``root/a/b/`` for table ``a.b``), with their ``table_name``.

    Each path is exploded into its ancestor directories, which turns the prefix match into an equi-join.
    """
    table_path = concat(lit(f"{root.rstrip('/')}/"), translate("table_name", ".", "/"))
    table_locations = tables.select("table_name", table_path.alias("folder"))
    levels = sequence(lit(1), regexp_count("file_path", lit("/")))
    return (
        stored_files.filter(col("file_path").contains("/"))
        .withColumn("level", explode(levels))
        .withColumn("folder", expr("substring_index(file_path, '/', level)"))
        .join(table_locations, "folder")
        .select("table_name", *stored_files.columns)
    )


def estimate_storage_savings(
    table_files: DataFrame, expired_files: DataFrame, orphan_files: DataFrame
) -> DataFrame:
    """Return each table's storage usage and the bytes that snapshot expiration and orphan removal would reclaim."""
    removable_files = expired_files.select(
        "file_path", lit("expired").alias("fate")
    ).union(orphan_files.select("file_path", lit("orphan")))

    def sum_removable_bytes(reason: str) -> Column:
        return F.sum(when(col("fate") == reason, col("size_bytes")).otherwise(0))

    return (
        table_files.join(removable_files, "file_path", "left")
        .groupBy("table_name")
        .agg(
            count("*").alias("stored_files"),
            F.sum("size_bytes").alias("stored_bytes"),
            sum_removable_bytes("expired").alias("expired_bytes"),
            sum_removable_bytes("orphan").alias("orphan_bytes"),
        )
    )


def find_damaged_files(
    snapshots: DataFrame, files: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return files referenced by snapshots that are missing from storage or differ from their recorded size."""
    referenced_files = (
        lookup(files, get_latest_snapshots(snapshots), ["snapshot_id"], "left")
        .groupBy("file_path")
        .agg(
            F.max("size_bytes").alias("recorded_bytes"),
            count_distinct("snapshot_id").alias("snapshot_count"),
            bool_or(has("place")).alias("breaks_current"),
        )
    )
    problem = (
        when(has("stored_bytes"), "size_differs").otherwise("missing").alias("problem")
    )
    return (
        with_stored_bytes(referenced_files, listing)
        .filter(~col("recorded_bytes").eqNullSafe(col("stored_bytes")))
        .select(
            "file_path",
            problem,
            "recorded_bytes",
            "stored_bytes",
            "snapshot_count",
            "breaks_current",
        )
    )


def find_compaction_candidates(
    live_files: DataFrame, policy: MaintenancePolicy = MaintenancePolicy()
) -> DataFrame:
    """Return the small live files of tables that have at least ``policy.min_small_files`` of them."""
    small_files = live_files.filter(col("size_bytes") < policy.small_file_bytes)
    eligible_tables = (
        small_files.groupBy("table_name")
        .count()
        .filter(col("count") >= policy.min_small_files)
    )
    return lookup(small_files, eligible_tables, ["table_name"], "left_semi").select(
        "table_name", "file_path", "size_bytes"
    )


def assign_rewrite_tasks(
    small_files: DataFrame, policy: MaintenancePolicy = MaintenancePolicy()
) -> DataFrame:
    """Bin-pack each table's ``small_files`` into tasks of at most the target size, with a 1-based ``task_no``.

    Files are sorted largest first, and a new task starts whenever their cumulative padded size reaches a multiple
    of the target. A file of size s is padded to s * target / (target - s), which reserves just enough room for a
    task's last file to cross the boundary. Tasks of tiny files are nearly full, average utilization is 50% at
    worst, and packing takes a running sum instead of a loop over a table's files.
    """
    target = policy.target_file_bytes
    size = greatest("size_bytes", lit(0))
    padded_size = least(ceil(size / (target - size) * target), 2 * size)
    padded_files = small_files.withColumn(
        "length", when(2 * size < target, padded_size).otherwise(target)
    )
    cumulative_sizes = with_running_totals(
        padded_files,
        ["table_name"],
        [desc("size_bytes"), "file_path"],
        {"reached": col("length")},
    )
    return cumulative_sizes.select(
        *small_files.columns,
        expr(f"int(1 + (reached - length) div {target})").alias("task_no"),
    )
