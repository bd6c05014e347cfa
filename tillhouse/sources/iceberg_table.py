"""Tables in an Iceberg catalog, where every write is one atomic commit."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, max_by

from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import Table

_COMMIT_PROPERTY = "tillhouse-commit"


class IcebergTable(Table):
    """An Iceberg table identified by ``catalog.namespace.table``."""

    format = "iceberg"

    def last_replacement(self) -> str:
        return self._last_snapshot(
            col("operation").isin("overwrite", "delete") | col("parent_id").isNull()
        )

    def last_load(self) -> str:
        return self._last_snapshot(
            (col("operation") != "replace") & col("summary")[_COMMIT_PROPERTY].isNull()
        )

    def replace(self, df: DataFrame, partition_by: str | None = None) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.rpartition('.')[0]}")
        writer = df.writeTo(self.name).using(self.format)
        (
            writer.partitionedBy(col(partition_by)) if partition_by else writer
        ).createOrReplace()

    def append(self, df: DataFrame) -> None:
        self._with_all_columns(df).writeTo(self.name).append()

    def append_once(self, df: DataFrame, commit: str) -> bool:
        """Append ``df`` with ``commit`` in the snapshot summary, so retries are idempotent until the snapshot expires."""
        df = self._with_all_columns(df)
        if self._snapshot_of(commit):
            return False
        df.writeTo(self.name).option(
            f"snapshot-property.{_COMMIT_PROPERTY}", commit
        ).append()
        return True

    def read_commit(self, commit: str) -> DataFrame:
        snapshot = self._snapshot_of(commit)
        reader = self.spark.read.format(self.format)
        if snapshot.parent_id is None:
            return reader.option("versionAsOf", snapshot.snapshot_id).load(self.name)
        snapshot_range = {
            "start-snapshot-id": snapshot.parent_id,
            "end-snapshot-id": snapshot.snapshot_id,
        }
        return reader.options(**snapshot_range).load(self.name)

    def replace_partitions(self, df: DataFrame) -> None:
        if "partition" not in self.spark.table(f"{self.name}.partitions").columns:
            raise ValueError(f"{self.name} is not partitioned")
        self._with_all_columns(df).writeTo(self.name).overwritePartitions()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        merge_condition = reduce(
            and_,
            (
                col(f"{self.name}.{key}").eqNullSafe(col(f"updates.{key}"))
                for key in keys
            ),
        )
        # Materialize the source: MERGE scans it twice, and a stateful micro-batch should only be computed once.
        with materialized(self._with_all_columns(df), self.spark) as updates_df:
            merge_writer = updates_df.alias("updates").mergeInto(
                self.name, merge_condition
            )
            merge_writer.whenMatched().updateAll().whenNotMatched().insertAll().merge()

    def _snapshot_of(self, commit: str) -> Row | None:
        return (
            self._snapshots().filter(col("summary")[_COMMIT_PROPERTY] == commit).first()
        )

    def _last_snapshot(self, condition: Column) -> str:
        return str(
            self._snapshots()
            .filter(condition)
            .agg(max_by("snapshot_id", "committed_at"))
            .first()[0]
            or ""
        )

    def _snapshots(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(f"{self.name}.snapshots")

    def _with_all_columns(self, df: DataFrame) -> DataFrame:
        return df.to(self.read().schema)
