"""Erase user data from a warehouse, on request or after a period of inactivity."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.events import has
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.dashboard import feed_rows
from tillhouse.operators.joins import lookup
from tillhouse.operators.suppression import build_erasure_records
from tillhouse.plans import gold
from tillhouse.plans.silver import store
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


class IncompleteErasureError(RuntimeError):
    """Raised when an output still contains a user who should have been erased."""


def find_inactive_users(
    bronze: DataFrame, silver: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each ``user_id`` whose latest Bronze or Silver row was loaded before ``cutoff``."""
    activity = bronze.select("user_id", "ingested_at").union(
        silver.select("user_id", "processed_at")
    )
    last_seen = (
        activity.filter(has("user_id"))
        .groupBy("user_id")
        .agg(F.max("ingested_at").alias("seen_at"))
    )
    return last_seen.filter(col("seen_at") < timestamp_literal(cutoff)).select(
        "user_id"
    )


def erase_users(
    users: DataFrame,
    warehouse: Warehouse,
    extra_tables: Sequence[Table] = (),
    now: datetime | None = None,
) -> None:
    """Delete all rows for each ``user_id`` from Bronze, Silver, ``extra_tables`` and the derived outputs.

    Gold, its exports and the purchase feed are rebuilt from the remaining data, and the outputs are then checked
    for the erased users. Parquet tables are rewritten until their previous version is also purged; Iceberg
    snapshots retain the data until they expire. Every step is idempotent, so an interrupted run is safe to retry.
    Rows without a user are kept. The topic, dead letters and streaming checkpoints are not modified; streams that
    read a changed table need new checkpoints afterwards.

    The erasure is first recorded in ``warehouse.erasures`` as of ``now`` (default: the current time). Loads given
    that table skip these users' earlier messages, so replaying the topic does not restore their data.
    """
    tables = [warehouse.bronze, warehouse.silver, *extra_tables]
    with materialized(
        users.select("user_id").filter(has("user_id")).distinct(), warehouse.spark
    ) as user_ids:
        _record(
            build_erasure_records(user_ids, now or datetime.now(UTC)),
            warehouse.erasures,
        )
        # Process Bronze and Silver last, since a retry may need them to determine which users to erase.
        for table in reversed(tables):
            _erase_users_from_table(table, user_ids)
        silver = warehouse.silver.read()
        user_stats = warehouse.table(gold.USER_STATS.name)
        gold.publish(silver, warehouse)
        warehouse.feed.replace(feed_rows(silver))
        _erase_users_from_table(user_stats, user_ids)

        csv_outputs = {
            export.path: export.read()
            for export in (warehouse.feed, gold.USER_STATS.export_in(warehouse))
        }
        _verify_users_erased(
            user_ids,
            {table.name: table.read() for table in (*tables, user_stats)} | csv_outputs,
        )


def _record(records: DataFrame, erasures: Table) -> None:
    if erasures.exists():
        erasures.append(records.subtract(erasures.read()))
    else:
        erasures.replace(records)


def _erase_users_from_table(table: Table, users: DataFrame) -> None:
    for read_version in (table.read, table.read_previous):
        if (df := read_version()) and not lookup(
            df, users, ["user_id"], "left_semi"
        ).isEmpty():
            store(lookup(table.read(), users, ["user_id"], "left_anti"), table)


def _verify_users_erased(users: DataFrame, outputs: dict[str, DataFrame]) -> None:
    users_per_output = (
        df.select(lit(name).alias("output"), "user_id") for name, df in outputs.items()
    )
    remaining_users = reduce(DataFrame.union, users_per_output).distinct()
    failed_outputs = (
        lookup(remaining_users, users, ["user_id"], "left_semi")
        .select("output")
        .distinct()
        .collect()
    )
    if failed_outputs:
        raise IncompleteErasureError(
            f"erased users still show in {', '.join(sorted(name for (name,) in failed_outputs))}"
        )
