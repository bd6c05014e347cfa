"""CLI commands that run a batch job once, intended to be called by a scheduler."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql.functions import col

from tillhouse.cli import arguments
from tillhouse.cli.arguments import (
    NOW,
    READ_OPTIONS,
    payload_schema_from_args,
    topic_from_args,
    flag,
    option,
    topic_options,
)
from tillhouse.cli.reports import ROWS, show
from tillhouse.operators.messages import to_json_messages
from tillhouse.operators.repairs import REPAIRS
from tillhouse.operators.suites import build_suite_report
from tillhouse.operators.upkeep import MIB, TARGET_FILE_BYTES, MaintenancePolicy
from tillhouse.plans import bronze, compaction, erasure, gold, maintenance, silver
from tillhouse.plans.refresh import passes_quality_gate, refresh
from tillhouse.queries.maintenance import load_inventory
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

command = arguments.CommandRegistry()

TARGET_SIZE = option(
    "--target-mib",
    "size of a compacted file",
    type=int,
    default=TARGET_FILE_BYTES // MIB,
)
POLICY = (
    option(
        "--retention-hours",
        "age at which snapshots expire",
        type=arguments.hours,
        default=MaintenancePolicy.retention,
    ),
    option(
        "--keep-snapshots",
        "snapshots that stay at any age",
        type=int,
        default=MaintenancePolicy.keep_snapshots,
    ),
    option(
        "--grace-hours",
        "age at which stray files are orphans",
        type=arguments.hours,
        default=MaintenancePolicy.orphan_grace,
    ),
    TARGET_SIZE,
    NOW,
)
EXACT_BUYERS = flag(
    "--exact-buyers", "count hourly buyers exactly instead of estimating them"
)


def _policy_from_args(args: Namespace) -> MaintenancePolicy:
    return MaintenancePolicy(
        args.retention_hours,
        args.keep_snapshots,
        args.grace_hours,
        args.target_mib * MIB,
    )


@command(
    topic_options,
    READ_OPTIONS,
    arguments.EXTRA_FIELDS,
    flag("--dead-letters", "keep messages without an event id in dead_letters instead"),
)
def backfill_bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill Bronze with topic messages that have not been ingested yet."""
    if args.folder:
        raise ValueError(
            "lines in a folder have no offsets to recognise them by; use stream-bronze --drain"
        )
    dead_letter_table = warehouse.table("dead_letters") if args.dead_letters else None
    messages_df = topic_from_args(warehouse.spark, args).read()
    bronze.backfill(
        messages_df,
        warehouse.bronze,
        payload_schema_from_args(args),
        dead_letter_table,
        warehouse.erasures.read_if_exists(),
    )


@command(
    option(
        "--repairs", "the repairs to try", nargs="+", choices=REPAIRS, default=REPAIRS
    ),
    arguments.EXTRA_FIELDS,
)
def redrive_letters(warehouse: Warehouse, args: Namespace) -> None:
    """Redrive repairable dead-letter messages into Bronze."""
    erasures_df = warehouse.erasures.read_if_exists()
    bronze.redrive_dead_letters(
        warehouse.table("dead_letters"),
        warehouse.bronze,
        args.repairs,
        payload_schema_from_args(args),
        erasures_df,
    )


@command(
    topic_options,
    READ_OPTIONS,
    option("--source", "table to publish", default="bronze_events"),
)
def publish_events(warehouse: Warehouse, args: Namespace) -> None:
    """Publish stored events to a topic as JSON messages."""
    if args.archive:
        raise ValueError("an archive can only be read; publish to Kafka or to a folder")
    topic_from_args(warehouse.spark, args).publish(
        to_json_messages(warehouse.table(args.source).read())
    )


@command(NOW, flag("--by-day", "partition Silver by event day"))
def rebuild_silver(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite Silver with the cleaned Bronze rows."""
    silver.rebuild(warehouse.bronze.read(), warehouse.silver, args.now, args.by_day)


@command(NOW)
def merge_silver(warehouse: Warehouse, args: Namespace) -> None:
    """Merge Bronze events ingested since the last run into Silver, skipping existing events."""
    silver.merge_backlog(
        warehouse.bronze.read(),
        warehouse.silver,
        warehouse.table("silver_merge_progress"),
        args.now,
    )


@command(ROWS)
def correct_silver(warehouse: Warehouse, args: Namespace) -> None:
    """Deduplicate Silver, keeping the latest version of each event from Silver or Bronze."""
    show(
        silver.apply_corrections(warehouse.bronze.read(), warehouse.silver)
        .groupBy("outcome")
        .count(),
        args,
    )


@command(
    option("first", "first event day to rebuild", type=date.fromisoformat),
    option("last", "last event day to rebuild", type=date.fromisoformat),
    NOW,
    ROWS,
)
def backfill_days(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild a date range of a Silver table that is partitioned by day."""
    days_df = silver.backfill_days(
        warehouse.bronze.read(), warehouse.silver, args.first, args.last, args.now
    )
    show(days_df.filter("rebuilt").orderBy(silver.DAY_COLUMN), args)


@command(
    option(
        "--rules", "table of declared rules to use instead of the four standard ones"
    ),
    ROWS,
)
def check_silver(warehouse: Warehouse, args: Namespace) -> bool:
    """Validate Silver against the data quality rules; fail if any row violates a rule."""
    if not args.rules:
        return passes_quality_gate(warehouse.silver)
    report_df = materialize(
        build_suite_report(warehouse.silver.read(), warehouse.table(args.rules).read())
    )
    show(report_df.orderBy("success", "rule_id"), args)
    return report_df.filter(~col("success")).isEmpty()


@command(EXACT_BUYERS)
def publish_gold(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the three Gold tables and their CSV exports."""
    gold.publish(warehouse.silver.read(), warehouse, exact_buyers=args.exact_buyers)


@command(
    option(
        "--since",
        "apply the Silver rows processed from then on; else rebuild",
        type=arguments.moment,
    )
)
def update_gold(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert into gold_hourly_sales, rewriting only the days that changed."""
    gold.upsert_category_sales(
        warehouse.silver.read(), warehouse.table("gold_hourly_sales"), args.since
    )


@command(ROWS)
def validate_gold(warehouse: Warehouse, args: Namespace) -> bool:
    """Reconcile the Gold tables with Silver; fail if any table is stale or malformed."""
    report_df = materialize(gold.validate(warehouse.silver.read(), warehouse))
    show(report_df, args)
    return report_df.filter(~col("passed")).isEmpty()


@command(
    flag("--quarantine", "move rule-breaking rows to silver_quarantine"),
    EXACT_BUYERS,
    NOW,
)
def refresh_all(warehouse: Warehouse, args: Namespace) -> bool:
    """Rebuild Silver and publish Gold if the quality checks pass; fail otherwise."""
    quarantine_table = warehouse.table("silver_quarantine") if args.quarantine else None
    return refresh(
        warehouse.bronze.read(),
        warehouse,
        quarantine_table,
        exact_buyers=args.exact_buyers,
        now=args.now,
    )


@command(
    option(
        "inventory", "folder with table_snapshots, snapshot_files and storage_listing"
    ),
    option("tables", "tables to plan for; by default all", nargs="*"),
    option(
        "--listing-root",
        "folder under which the listed paths hold the tables",
        default="warehouse",
    ),
    flag("--list-storage", "list that folder now instead of reading storage_listing"),
    *POLICY,
    ROWS,
)
def plan_maintenance(warehouse: Warehouse, args: Namespace) -> bool:
    """List the files to expire, remove and compact as a dry run; fail if any table is corrupt."""
    inventory = load_inventory(warehouse.spark, args.inventory)._replace(
        root=args.listing_root
    )
    if args.list_storage:
        inventory = inventory.listed_now()
    report_df = materialize(
        maintenance.sweep(
            inventory, warehouse, args.now, args.tables or None, _policy_from_args(args)
        )
    )
    show(report_df.orderBy("status", "table_name", "step"), args)
    return report_df.filter(col("status") != "ok").isEmpty()


@command(option("tables", "tables to maintain", nargs="+"), *POLICY, ROWS)
def maintain(warehouse: Warehouse, args: Namespace) -> bool:
    """Run Iceberg snapshot expiration, orphan file removal and compaction; fail if any table fails."""
    table_names = [warehouse.table(name).name for name in args.tables]
    report_df = maintenance.run_iceberg_maintenance(
        warehouse.spark, table_names, args.now, _policy_from_args(args)
    )
    show(report_df, args)
    return report_df.filter(col("status") != "ok").isEmpty()


@command(
    option("source", "folder of a Parquet table"),
    option("destination", "new folder for the compacted copy"),
    option(
        "--partition-by",
        "the table's partition columns, in order",
        nargs="+",
        default=[],
    ),
    TARGET_SIZE,
    ROWS,
)
def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Write a compacted copy of a Parquet table and verify it."""
    source_df = warehouse.spark.read.parquet(
        args.source, mergeSchema=True, recursiveFileLookup=not args.partition_by
    )
    show(
        compaction.compact(
            source_df, args.destination, args.partition_by, args.target_mib * MIB
        ),
        args,
    )


@command(
    option(
        "tables", "tables to compact, such as bronze_events silver_events", nargs="+"
    ),
    TARGET_SIZE,
    ROWS,
)
def compact_tables(warehouse: Warehouse, args: Namespace) -> bool:
    """Compact small files in the warehouse's Parquet tables while their streams are paused; fail if any table fails."""
    report_df = compaction.compact_tables(
        warehouse.spark, list(map(warehouse.table, args.tables)), args.target_mib * MIB
    )
    show(report_df, args)
    return report_df.filter(col("error").isNotNull()).isEmpty()


def _add_erasure_arguments(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--users", metavar="TABLE", help="a table with their user_id")
    group.add_argument(
        "--last-seen-before",
        type=arguments.moment,
        help="all users without a row since then",
    )


@command(
    _add_erasure_arguments,
    option(
        "--also",
        "further tables with a user_id, such as user_spend",
        nargs="+",
        default=[],
    ),
)
def erase_users(warehouse: Warehouse, args: Namespace) -> None:
    """Delete users from Bronze, Silver, Gold, the exports and the feed, then verify the erasure."""
    if args.users:
        users_df = warehouse.table(args.users).read()
    else:
        users_df = erasure.find_inactive_users(
            warehouse.bronze.read(), warehouse.silver.read(), args.last_seen_before
        )
    erasure.erase_users(users_df, warehouse, list(map(warehouse.table, args.also)))
