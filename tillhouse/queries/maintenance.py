"""Snapshot history and table maintenance queries for a warehouse's versioned tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import snapshots, upkeep
from tillhouse.plans.maintenance import Inventory, sweep
from tillhouse.sources.datasets import load
from tillhouse.sources.warehouse import Warehouse

NOW = datetime(2025, 4, 21)

_RETENTION_PLAN_CTE = """
plan AS (
    SELECT snapshot_id, table_name, committed_at,
           CASE WHEN row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) = 1
                THEN 'current' WHEN committed_at < '2025-04-20' THEN 'expire' ELSE 'recent' END AS verdict
    FROM table_snapshots
)"""


def load_inventory(spark: SparkSession, data_dir: str) -> Inventory:
    dataset_names = ("table_snapshots", "snapshot_files", "storage_listing")
    return Inventory(*(load(spark, data_dir, name) for name in dataset_names))


def snapshot_retention_plan(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Determine which snapshots expire under the 24-hour retention policy."""
    return upkeep.plan_snapshot_retention(load(spark, data_dir, "table_snapshots"), now)


SNAPSHOT_RETENTION_PLAN_SQL = f"WITH {_RETENTION_PLAN_CTE} FROM plan"


def expired_files(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the data files referenced only by expiring snapshots."""
    return upkeep.find_expired_files(
        snapshot_retention_plan(spark, data_dir, now),
        load(spark, data_dir, "snapshot_files"),
    )


EXPIRED_FILES_SQL = f"""
WITH {_RETENTION_PLAN_CTE}
SELECT file_path, max(size_bytes) AS size_bytes, count(DISTINCT snapshot_id) AS snapshot_count,
       max(committed_at) AS last_used_at
FROM snapshot_files JOIN plan USING (snapshot_id) GROUP BY file_path HAVING bool_and(verdict = 'expire')"""


def orphan_files(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return stored files that no snapshot references and that are older than the three-day grace period."""
    return upkeep.orphans(
        load(spark, data_dir, "storage_listing"),
        load(spark, data_dir, "snapshot_files"),
        now,
    )


ORPHAN_FILES_SQL = "FROM storage_listing ANTI JOIN snapshot_files USING (file_path) WHERE modified_at < '2025-04-18'"


def maintenance_savings(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each table's storage size and the bytes that snapshot expiration and orphan removal would reclaim."""
    snapshots_df, _, listing_df, root = load_inventory(spark, data_dir)
    table_files_df = upkeep.with_owning_table(
        listing_df, snapshots_df.select("table_name").distinct(), root
    )
    return upkeep.estimate_storage_savings(
        table_files_df,
        expired_files(spark, data_dir, now),
        orphan_files(spark, data_dir, now),
    )


MAINTENANCE_SAVINGS_SQL = f"""
WITH expired AS ({EXPIRED_FILES_SQL}), orphans AS ({ORPHAN_FILES_SQL})
SELECT table_name, count(*) AS stored_files, sum(size_bytes)::BIGINT AS stored_bytes,
       sum(if(file_path IN (SELECT file_path FROM expired), size_bytes, 0))::BIGINT AS expired_bytes,
       sum(if(file_path IN (SELECT file_path FROM orphans), size_bytes, 0))::BIGINT AS orphan_bytes
FROM (SELECT DISTINCT table_name FROM table_snapshots)
JOIN storage_listing ON starts_with(file_path, 'warehouse/' || replace(table_name, '.', '/') || '/')
GROUP BY table_name"""


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data files referenced by snapshots that are missing from storage or differ from their recorded size."""
    inventory = load_inventory(spark, data_dir)
    return upkeep.find_damaged_files(
        inventory.snapshots, inventory.files, inventory.listing
    )


MISSING_FILES_SQL = f"""
WITH {_RETENTION_PLAN_CTE}
SELECT file_path, if(listed.size_bytes IS NULL, 'missing', 'size_differs') AS problem,
       max(snapshot_files.size_bytes) AS recorded_bytes, listed.size_bytes AS stored_bytes,
       count(DISTINCT snapshot_id) AS snapshot_count, count(*) FILTER (verdict = 'current') > 0 AS breaks_current
FROM snapshot_files LEFT JOIN plan USING (snapshot_id) LEFT JOIN storage_listing AS listed USING (file_path)
GROUP BY file_path, listed.size_bytes HAVING recorded_bytes IS DISTINCT FROM stored_bytes"""


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each table's small live files into rewrite tasks of up to 512 MiB."""
    live_files_df = snapshots.get_current_files(
        load(spark, data_dir, "table_snapshots"),
        load(spark, data_dir, "snapshot_files"),
    )
    return upkeep.assign_rewrite_tasks(upkeep.find_compaction_candidates(live_files_df))


SMALL_LIVE_FILES_SQL = f"""
WITH {_RETENTION_PLAN_CTE}, live AS (
    SELECT table_name, file_path, max(size_bytes) AS size_bytes
    FROM snapshot_files JOIN plan USING (snapshot_id) WHERE verdict = 'current' GROUP BY ALL
)
FROM live WHERE size_bytes < 384 * 1024 * 1024 QUALIFY count(*) OVER (PARTITION BY table_name) >= 5"""


def table_maintenance_sweep(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Plan expiration, orphan removal and compaction per table and return each step's status and file count."""
    return sweep(load_inventory(spark, data_dir), Warehouse.scratch(spark), now)


TABLE_MAINTENANCE_SWEEP_SQL = f"""
WITH {_RETENTION_PLAN_CTE}, names AS (SELECT DISTINCT table_name FROM plan),
uses AS (SELECT DISTINCT table_name, verdict, file_path FROM snapshot_files JOIN plan USING (snapshot_id)),
freed AS (FROM uses WHERE file_path NOT IN (SELECT file_path FROM uses WHERE verdict <> 'expire')),
live AS (FROM uses LEFT JOIN storage_listing USING (file_path) WHERE verdict = 'current'),
compactable AS (
    SELECT table_name, count(file_path) > count(size_bytes) AS failed,
           count(*) FILTER (size_bytes < 384 * 1024 * 1024) AS small
    FROM names LEFT JOIN live USING (table_name) GROUP BY ALL
)
SELECT table_name, 'expire' AS step, 'ok' AS status, count(file_path) AS file_count
FROM names LEFT JOIN freed USING (table_name) GROUP BY ALL
UNION ALL
SELECT table_name, 'orphans', 'ok', count(file_path)
FROM names LEFT JOIN ({ORPHAN_FILES_SQL})
  ON starts_with(file_path, 'warehouse/' || replace(table_name, '.', '/') || '/')
GROUP BY ALL
UNION ALL
SELECT table_name, 'compact', if(failed, 'failed', 'ok'), CASE WHEN NOT failed THEN if(small >= 5, small, 0) END
FROM compactable"""


def table_commit_activity(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Summarize each table's commit frequency and flag writers that appear to have stalled."""
    return snapshots.summarize_commit_activity(
        load(spark, data_dir, "table_snapshots"), now
    )


TABLE_COMMIT_ACTIVITY_SQL = """
SELECT table_name, count(*) AS commits, max(committed_at) AS last_commit_at, avg(gap) AS mean_gap_seconds,
       epoch(TIMESTAMPTZ '2025-04-21' - last_commit_at) AS idle_seconds, idle_seconds > 10 * avg(gap) AS stalled
FROM (
    SELECT *, epoch(committed_at - lag(committed_at) OVER (PARTITION BY table_name ORDER BY committed_at)) AS gap
    FROM table_snapshots
)
GROUP BY table_name"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and records added and removed by each commit."""
    return snapshots.diff_snapshots(
        load(spark, data_dir, "table_snapshots"),
        load(spark, data_dir, "snapshot_files"),
    )


SNAPSHOT_CHANGES_SQL = """
WITH live AS (SELECT snapshot_id, file_path, max(record_count) AS records FROM snapshot_files GROUP BY ALL),
inherited AS (
    SELECT child.snapshot_id, file_path, records AS old_records
    FROM table_snapshots AS child JOIN live ON live.snapshot_id = child.parent_id
), commits AS (
    SELECT *, CASE WHEN parent_id IS NULL OR parent_id IN (SELECT snapshot_id FROM table_snapshots) THEN 0 END AS base
    FROM table_snapshots
)
SELECT snapshot_id, table_name, commit_type, count(records) AS live_files,
       base + count(records) FILTER (old_records IS NULL) AS added_files,
       base + count(old_records) FILTER (records IS NULL) AS removed_files,
       base + coalesce(sum(records) FILTER (old_records IS NULL), 0)::BIGINT AS added_records,
       base + coalesce(sum(old_records) FILTER (records IS NULL), 0)::BIGINT AS removed_records
FROM commits LEFT JOIN (FROM live FULL JOIN inherited USING (snapshot_id, file_path)) USING (snapshot_id)
GROUP BY snapshot_id, table_name, commit_type, base"""


def table_files_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 4, 19, 12)
) -> DataFrame:
    """Return each table's data files at time ``as_of`` and whether they still exist in storage."""
    inventory = load_inventory(spark, data_dir)
    return snapshots.get_files_as_of(
        inventory.snapshots, inventory.files, inventory.listing, as_of
    )


TABLE_FILES_AS_OF_SQL = """
WITH chosen AS (
    FROM table_snapshots WHERE committed_at <= '2025-04-19 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) = 1
)
SELECT table_name, file_path, snapshot_id, max(record_count) AS record_count,
       file_path IN (SELECT file_path FROM storage_listing) AS still_stored
FROM chosen JOIN snapshot_files USING (snapshot_id) GROUP BY table_name, file_path, snapshot_id"""


def snapshot_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the ancestry of each table's current snapshot and identify rolled-back commits."""
    return snapshots.compute_ancestry(load(spark, data_dir, "table_snapshots"))


SNAPSHOT_ANCESTRY_SQL = f"""
WITH RECURSIVE {_RETENTION_PLAN_CTE}, line(table_name, snapshot_id, depth) AS (
    SELECT table_name, snapshot_id, 0::BIGINT FROM plan WHERE verdict = 'current'
    UNION ALL
    SELECT table_name, parent_id, depth + 1 FROM line JOIN table_snapshots USING (table_name, snapshot_id)
    WHERE depth < (SELECT count(*) FROM table_snapshots)
)
SELECT snapshot_id, table_name, count(depth) > 0 AS on_line, min(depth) AS depth
FROM table_snapshots LEFT JOIN line USING (table_name, snapshot_id) GROUP BY snapshot_id, table_name"""
