"""Streaming data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import utc_date
from tillhouse.operators.quality import (
    SILVER_RULES,
    Rule,
    build_rule_report,
    split_by_rules,
    rule_passed,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Table
from tillhouse.streaming.runner import (
    MicroBatch,
    StreamOptions,
    require_empty_unless_resuming,
    start_batches,
)

_COUNT_COLUMNS = ("element_count", "unexpected_count")


def start_quality_monitor(
    silver: DataFrame,
    valid_table: Table,
    quarantine_table: Table,
    metrics_table: Table,
    options: StreamOptions,
    rules: Sequence[Rule] = SILVER_RULES,
) -> StreamingQuery:
    """Route rows to ``valid_table`` or ``quarantine_table``, and track counts per processing date and rule.

    ``metrics_table`` is overwritten atomically with the counts and the commit ID of the last batch they include.
    That ID is used to detect a retried batch.
    """

    def build_metrics(
        df: DataFrame, previous_metrics: DataFrame | None, commit_id: str
    ) -> DataFrame:
        counts = build_rule_report(
            df.withColumn("processed_date", utc_date("processed_at")),
            rules,
            ["processed_date"],
        )
        if previous_metrics is not None:
            counts = counts.unionByName(previous_metrics, allowMissingColumns=True)
        totals = counts.groupBy("processed_date", "rule_name").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        return totals.withColumns(
            {"success": rule_passed(), "last_commit": lit(commit_id)}
        )

    def update_metrics(batch: MicroBatch) -> None:
        previous_metrics = metrics_table.read()
        if previous_metrics.filter(col("last_commit") == batch.commit).isEmpty():
            metrics_table.replace(
                build_metrics(batch.rows, previous_metrics, batch.commit)
            )

    def write_batch(batch: MicroBatch) -> None:
        valid_df, invalid_df = split_by_rules(batch.rows, rules)
        run_concurrently(
            metrics_table.spark,
            lambda: valid_table.append_once(valid_df, batch.commit),
            lambda: quarantine_table.append_once(invalid_df, batch.commit),
            lambda: update_metrics(batch),
        )

    require_empty_unless_resuming(options, valid_table, quarantine_table, metrics_table)
    outputs = (*split_by_rules(silver, rules), build_metrics(silver, None, ""))
    for table, df in zip((valid_table, quarantine_table, metrics_table), outputs):
        table.create(df.schema)
    return start_batches(silver, write_batch, options)
