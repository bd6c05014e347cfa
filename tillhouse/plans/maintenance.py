"""Plan maintenance for multiple tables from their inventory, or run it through an Iceberg catalog."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, format_string, lit, when

from tillhouse.functions.events import has
from tillhouse.functions.times import as_utc
from tillhouse.operators import upkeep
from tillhouse.operators.joins import lookup
from tillhouse.operators.snapshots import get_current_files, with_stored_bytes
from tillhouse.operators.upkeep import MaintenancePolicy
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.listing import is_metadata_file, list_storage, qualify_path
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import to_sql_literal
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAINTENANCE_STEPS = ("expire", "orphans", "compact")


class Inventory(NamedTuple):
    """Snapshots of a set of versioned tables, the files they reference, and the storage listing under ``root``."""

    snapshots: DataFrame
    files: DataFrame
    listing: DataFrame
    root: str = "warehouse"

    def listed_now(self) -> "Inventory":
        """Return a copy with a fresh listing of the data files under ``root`` and all paths fully qualified."""
        spark = self.files.sparkSession
        root = Location(spark, self.root).absolute_path()
        files = self.files.withColumn(
            "file_path", qualify_path(spark, "file_path", root)
        )
        listing = list_storage(spark, root).filter(~is_metadata_file("file_path", root))
        return Inventory(self.snapshots, files, listing, root)


def sweep(
    inventory: Inventory,
    output: Warehouse,
    now: datetime,
    table_names: Sequence[str] | None = None,
    policy: MaintenancePolicy = MaintenancePolicy(),
) -> DataFrame:
    """Plan snapshot expiration, orphan removal and compaction for ``table_names`` (default: all). Nothing is deleted.

    Each step's file list is written to the ``maintenance_<step>`` table in ``output``, and per-table failures to
    ``maintenance_errors``. Returns one row per table and step. All tables are planned in the same joins, so a
    corrupt table is reported in the result and does not block the others.
    """
    snapshots, files, listing, root = inventory
    table_filter = (
        lit(True) if table_names is None else col("table_name").isin(list(table_names))
    )
    tables = snapshots.filter(table_filter).select("table_name").distinct()

    # Evaluate retention across all tables, because an unselected table may still reference a file.
    expired_files = upkeep.find_expired_files_by_table(
        upkeep.plan_snapshot_retention(snapshots, now, policy), files
    )
    output.table("maintenance_expire").replace(expired_files.filter(table_filter))

    orphan_files = upkeep.orphans(listing, files, now, policy)
    output.table("maintenance_orphans").replace(
        upkeep.with_owning_table(orphan_files, tables, root)
    )

    live_files = materialize(
        with_stored_bytes(
            get_current_files(snapshots.filter(table_filter), files), listing
        )
    )
    errors = _build_missing_file_errors(live_files)
    if table_names is not None:
        errors = errors.unionByName(_build_unknown_table_errors(tables, table_names))
    readable_files = lookup(
        live_files, errors.select("table_name"), ["table_name"], "left_anti"
    )
    small_files = upkeep.find_compaction_candidates(
        readable_files.withColumn("size_bytes", col("stored_bytes")), policy
    )
    run_concurrently(
        output.spark,
        partial(output.table("maintenance_compact").replace, small_files),
        partial(output.table("maintenance_errors").replace, errors),
    )
    return _build_maintenance_report(tables, output)


def _build_missing_file_errors(live_files: DataFrame) -> DataFrame:
    error = format_string(
        "%d current files are not in storage, such as %s",
        count("*"),
        F.min("file_path"),
    )
    missing_files = live_files.filter(~has("stored_bytes"))
    return missing_files.groupBy("table_name").agg(
        lit("compact").alias("step"), error.alias("error")
    )


def _build_unknown_table_errors(
    known_tables: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    requested_tables = create_dataframe(
        known_tables.sparkSession,
        [(name,) for name in table_names],
        "table_name string",
    )
    return _explode_steps(requested_tables.subtract(known_tables)).withColumn(
        "error", lit("the table has no snapshots")
    )


def _explode_steps(tables: DataFrame) -> DataFrame:
    return tables.withColumn("step", explode(lit(list(MAINTENANCE_STEPS))))


def _build_maintenance_report(tables: DataFrame, output: Warehouse) -> DataFrame:
    report_inputs = [_explode_steps(tables), output.table("maintenance_errors").read()]
    for step in MAINTENANCE_STEPS:
        report_inputs.append(
            output.table(f"maintenance_{step}").read().withColumn("step", lit(step))
        )
    succeeded = count("error") == 0
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_inputs)
        .groupBy("table_name", "step")
        .agg(
            when(succeeded, "ok").otherwise("failed").alias("status"),
            when(succeeded, count("file_path")).alias("file_count"),
        )
    )


def build_procedure_calls(
    table_name: str, now: datetime, policy: MaintenancePolicy = MaintenancePolicy()
) -> dict[str, str]:
    """Build each step's Iceberg ``CALL`` statement for a table named ``catalog.namespace.table``."""
    catalog, _, table = table_name.partition(".")

    def build_call(procedure: str, **arguments: object) -> str:
        arguments_sql = "".join(
            f", {name} => {value}" for name, value in arguments.items()
        )
        return f"CALL {catalog}.system.{procedure}(table => {to_sql_literal(table)}{arguments_sql})"

    snapshot_cutoff, orphan_cutoff = (
        f"TIMESTAMP '{as_utc(now) - age}'"
        for age in (policy.retention, policy.orphan_grace)
    )
    rewrite_options = (
        f"map('target-file-size-bytes', '{policy.target_file_bytes}', "
        f"'min-input-files', '{policy.min_small_files}', 'partial-progress.enabled', 'true')"
    )
    return {
        "expire": build_call(
            "expire_snapshots",
            older_than=snapshot_cutoff,
            retain_last=policy.keep_snapshots,
        ),
        "orphans": build_call("remove_orphan_files", older_than=orphan_cutoff),
        "compact": build_call("rewrite_data_files", options=rewrite_options),
    }


def run_iceberg_maintenance(
    spark: SparkSession,
    table_names: Sequence[str],
    now: datetime,
    policy: MaintenancePolicy = MaintenancePolicy(),
) -> DataFrame:
    """Run the three Iceberg maintenance procedures on each table. Writers can keep appending concurrently.

    If a step has ``failed``, that table's remaining steps are ``skipped`` and processing moves on to the next table.
    """
    results = []
    for name in table_names:
        failed = False
        for step, statement in build_procedure_calls(name, now, policy).items():
            if failed:
                results.append((name, step, "skipped", None))
                continue
            try:
                spark.sql(statement)
                results.append((name, step, "ok", None))
            except Exception as error:
                log.warning("step %s failed for %s: %s", step, name, error)
                results.append((name, step, "failed", str(error)))
                failed = True
    return create_dataframe(
        spark, results, "table_name string, step string, status string, error string"
    )
