"""Load Bronze from stored messages and report on its freshness."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.types import StructType

from tillhouse.functions.events import has
from tillhouse.functions.times import utc_text
from tillhouse.operators.messages import POSITION_COLUMNS, dead_letters, to_bronze
from tillhouse.operators.profiles import freshness
from tillhouse.operators.repairs import REPAIRS, repair_dead_letters
from tillhouse.operators.suppression import drop_erased_rows
from tillhouse.schemas import EVENT_SCHEMA
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table


def backfill(
    messages: DataFrame,
    bronze: Table,
    event_schema: StructType = EVENT_SCHEMA,
    rejects: Table | None = None,
    erasures: DataFrame | None = None,
) -> None:
    """Append messages whose topic offsets are not yet in Bronze, excluding those suppressed by ``erasures``.

    New fields in ``event_schema`` are added to the table first and read as null for existing rows. If a ``rejects``
    table is given, messages without an event ID are routed there instead, with their raw bytes and rejection reason.
    """
    bronze_rows = drop_erased_rows(to_bronze(messages, event_schema), erasures)
    if rejects is None:
        _append_new_offsets(bronze_rows, bronze)
        return
    rejected_rows = dead_letters(messages)
    if bronze.exists() and "repairs" in bronze.read().columns:
        rejected_rows = rejected_rows.join(
            bronze.read().filter(has("repairs")).select(*POSITION_COLUMNS),
            list(POSITION_COLUMNS),
            "left_anti",
        )
    run_concurrently(
        bronze.spark,
        lambda: _append_new_offsets(bronze_rows.filter(has("event_id")), bronze),
        lambda: _append_new_offsets(rejected_rows, rejects),
    )


def redrive_dead_letters(
    rejects: Table,
    bronze: Table,
    repairs: Collection[str] = REPAIRS,
    event_schema: StructType = EVENT_SCHEMA,
    erasures: DataFrame | None = None,
) -> None:
    """Move dead letters that ``repairs`` can fix into Bronze, recording the fixes applied in its ``repairs`` column.

    The rest stay in ``rejects`` unchanged. Bronze is written first and skips offsets it already has, so an
    interrupted run is safe to retry. A repaired message suppressed by ``erasures`` is kept in neither table.
    """
    repaired_rows = materialize(
        repair_dead_letters(rejects.read(), repairs, event_schema)
    )
    _append_new_offsets(drop_erased_rows(repaired_rows, erasures), bronze)
    if not repaired_rows.isEmpty():
        rejects.replace(
            rejects.read().join(
                repaired_rows.select(*POSITION_COLUMNS),
                list(POSITION_COLUMNS),
                "left_anti",
            )
        )


def _append_new_offsets(df: DataFrame, table: Table) -> None:
    if not table.exists():
        table.replace(df)
        return
    table.add_columns(df.schema)
    table.append(
        df.join(
            table.read().select(*POSITION_COLUMNS), list(POSITION_COLUMNS), "left_anti"
        )
    )


def report_freshness(bronze: Table, report_path: str) -> DataFrame:
    """Return Bronze's daily row counts and write them to a text report. Read errors are reported and re-raised."""
    report = Location(bronze.spark, report_path)
    try:
        daily_stats = materialize(freshness(bronze.read()))
        sorted_stats = daily_stats.orderBy(asc_nulls_last("event_date"))
        rows = sorted_stats.select(
            col("event_date").cast("string"), "row_count", utc_text("latest_timestamp")
        ).collect()
    except Exception as error:
        report.write_text(f"Could not read {bronze.name}: {error}\n")
        raise
    latest_timestamp = next(
        (f"{timestamp} UTC" for _, _, timestamp in rows if timestamp), "none"
    )
    count_lines = "".join(f"{day or 'unknown'}: {count}\n" for day, count, _ in rows)
    report.write_text(
        f"Latest event in {bronze.name}: {latest_timestamp}\n\n{count_lines}"
    )
    return daily_stats
